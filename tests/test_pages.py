"""Whole pages: every section present, every record a JSON object."""

from __future__ import annotations

import json

from dockflow.plans import pages


def _json_key(record) -> str:
    return json.dumps(record, sort_keys=True)


def _sections(df):
    out = {}
    for row in df.collect():
        out.setdefault(row["section"], []).append(json.loads(row["record"]))
    return out


def test_dashboard_page(spark, data_dir):
    got = _sections(pages.dashboard_page_job(spark, f"{data_dir}/sf0.01", hours=48))
    assert set(got) == {"stations_by_status", "status_counts", "idle_station_count", "station_idle_list",
                        "system_series", "system_series_extent", "system_series_last"}
    assert sorted(r["status"] for r in got["status_counts"]) == [1, 2, 3]
    assert len(got["idle_station_count"]) == 1
    assert {r["series_group"] for r in got["system_series_extent"]} == {"docks_bikes", "stations"}


def test_station_page_for_one_station(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    llid = spark.read.parquet(f"{src}/stations.parquet").orderBy("llid").first()["llid"]
    got = _sections(pages.station_page_job(spark, src, llids=[llid]))
    assert {r["llid"] for rows in got.values() for r in rows} == {llid}
    assert len(got["station_meta"]) == 1
    assert all(set(r) >= {"chart", "label"} for r in got["station_series_last"])


def test_map_page(spark, data_dir):
    got = _sections(pages.map_page_job(spark, f"{data_dir}/sf0.01"))
    assert len(got["board"]) == len(got["map_layer"]) > 0
    # Records keep null fields, so every board row has all twelve columns.
    assert all(len(r) == 12 for r in got["board"])
    assert {r["state"] for r in got["refresh"]} <= {"updated", "kept", "new"}


def _as_records(df):
    """Rows as the page writes them: JSON objects, times as text."""
    out = []
    for row in df.collect():
        record = {}
        for key, value in row.asDict().items():
            if hasattr(value, "strftime"):
                value = value.strftime("%Y-%m-%d %H:%M:%S")
            record[key] = value
        out.append(record)
    return sorted(out, key=lambda r: json.dumps(r, sort_keys=True))


def _same(section_rows, df):
    assert sorted(section_rows, key=lambda r: json.dumps(r, sort_keys=True)) == _as_records(df)


def test_page_sections_equal_their_jobs(spark, data_dir):
    from dockflow.plans import jobs

    src = f"{data_dir}/sf0.01"
    dashboard = _sections(pages.dashboard_page_job(spark, src))
    for name in ("stations_by_status", "status_counts", "idle_station_count", "station_idle_list",
                 "system_series", "system_series_extent", "system_series_last"):
        _same(dashboard[name], getattr(jobs, f"{name}_job")(spark, src))
    board = _sections(pages.map_page_job(spark, src))
    _same(board["board"], jobs.board_fullness_job(spark, src))
    _same(board["map_layer"], jobs.map_layer_job(spark, src))
    _same(board["refresh"], jobs.refresh_board_with_new_job(spark, src))


def test_map_page_selects_requested_stations(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    got = _sections(pages.map_page_job(spark, src))
    wanted = sorted({r["id"] for r in got["map_layer"]})[:2]
    selected = _sections(pages.map_page_job(spark, src, llids=wanted))["selected"]
    # Stations sharing a cell give several rows under one id.
    expected = [r for r in got["map_layer"] if r["id"] in wanted]
    assert sorted(selected, key=_json_key) == sorted(expected, key=_json_key)
