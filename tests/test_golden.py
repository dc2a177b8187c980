"""The three-snapshot fixture end to end: ingest, then every dashboard view."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import fixture as fx
from dockflow.operators import board, station
from dockflow.operators.windows import resolve_range
from dockflow.plans.ingest import ingest_batch
from dockflow.sources import store


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden-store"))
    store.create_store(spark, root)
    result = ingest_batch(spark, fx.feed(spark), root)
    return root, result


def test_ingest_loads_thirteen_facts_and_four_stations(spark, loaded):
    root, result = loaded
    assert result.facts.count() == 13
    assert store.read_facts(spark, root).count() == 13
    registered = {r["llid"]: r["stationName"] for r in store.read_stations(spark, root).collect()}
    assert registered == {
        fx.LLID["A"]: "Quarry Rd & 3 Av",
        fx.LLID["B"]: "Harbor, North",
        fx.LLID["C"]: "Future Plaza",
        fx.LLID["D"]: "Depot",
    }


def test_rounding_tie_rounds_away_from_zero(spark, loaded):
    root, _ = loaded
    keys = {r["llid"] for r in store.read_facts(spark, root).select("llid").distinct().collect()}
    assert 4073173991 in keys
    assert 4065273949 in keys


def test_status_report(spark, loaded):
    root, _ = loaded
    rows = {r["stamp"]: r for r in store.read_report(spark, root).collect()}
    cols = ["availBikes", "availDocks", "nullDocks", "totalDocks", "fullStations",
            "emptyStations", "plannedStations", "inactiveStations"]
    got = {k.strftime("%H:%M"): tuple(r[c] for c in cols) for k, r in rows.items()}
    assert got == {
        "11:00": (26, 33, 5, 64, 1, 0, 1, 1),
        "11:20": (26, 34, 4, 64, 1, 0, 1, 1),
        "11:40": (45, 58, 1, 104, 1, 1, 1, 0),
    }
    assert {r["geo_id"] for r in rows.values()} == {1}


def test_latest_board_and_bins(spark, loaded):
    root, _ = loaded
    facts, stations = store.read_facts(spark, root), store.read_stations(spark, root)
    b = board.station_locations(facts, stations, store.read_report(spark, root))
    rows = b.collect()
    assert len(rows) == 5
    assert sum(1 for r in rows if r["stationName"] == "Depot") == 2
    flags = {r["id"]: (r["fullFlag"], r["emptyFlag"]) for r in rows if r["id"] in (fx.LLID["A"], fx.LLID["B"])}
    assert flags == {fx.LLID["A"]: (0, 1), fx.LLID["B"]: (1, 0)}
    bins = sorted((r["id"], r["totalDocks"], r["bin"]) for r in board.board_fullness(b).collect())
    assert sorted(x[2] for x in bins if x[2] is not None) == [0, 3, 4, 6]
    assert [x for x in bins if x[0] == fx.LLID["C"]][0][2] is None
    layer = {(r["id"], r["bin"]): r for r in board.map_layer(board.board_fullness(b)).collect()}
    a = layer[(fx.LLID["A"], 0)]
    assert (a["outline"], a["fill"], a["weight"], a["notes"]) == ("#FF0000", "#bcbddc", 1.0, ["Station is empty"])
    c = layer[(fx.LLID["C"], None)]
    assert (c["outline"], c["fill"], c["radius"], c["weight"]) == ("#0033dd", "transparent", 75.0, 2.25)
    assert c["notes"] == ["Planned station"]


def test_station_activity_and_meta(spark, loaded):
    root, _ = loaded
    facts, stations = store.read_facts(spark, root), store.read_stations(spark, root)
    act = station.station_activity(facts, resolve_range(fx.NOW), [fx.LLID["A"]])
    got = [(r["Available_Docks"], r["Available_Bikes"], r["Null_Docks"]) for r in act.collect()]
    assert got == [(33, 6, 5), (34, 6, 4), (42, 0, 2)]
    meta = {r["llid"]: r["totalDocks"] for r in station.station_meta(facts, stations).collect()}
    assert meta[fx.LLID["D"]] == 30
    assert meta[fx.LLID["A"]] == 44


def test_weekly_pattern_mirrors_the_week(spark, loaded):
    root, _ = loaded
    pat = station.station_pattern(store.read_facts(spark, root), fx.NOW, [fx.LLID["A"]])
    got = sorted((r["datetime"], r["weekday"], r["avgDocks"], r["avgBikes"], r["avgNullDocks"]) for r in pat.collect())
    assert got == [("2024-01-26 11:00", 2, 33.5, 6.0, 4.5), ("2024-01-26 11:30", 2, 42.0, 0.0, 2.0)]


def test_refresh_board_keeps_updates_and_adds(spark):
    from dockflow.schemas import STATION_STATUS, STATIONS
    import datetime as dt

    # Made-up boards: station 1 in both, 2 only before, 3 only after.
    t1, t2 = dt.datetime(2024, 1, 31, 11, 0), dt.datetime(2024, 1, 31, 11, 20)
    facts = spark.createDataFrame(
        [(1, 5, 10, "In Service", 1, 5, None, t1, None), (2, 3, 10, "In Service", 1, 7, None, t1, None),
         (1, 0, 10, "In Service", 1, 10, None, t2, None), (3, 4, 8, "In Service", 1, 4, None, t2, None)],
        STATION_STATUS,
    )
    stations = spark.createDataFrame(
        [(k, k, f"S{k}", 40.0, -73.0, "", "", "", "", "", 0, "", None, None, t1) for k in (1, 2, 3)], STATIONS
    )
    before = board.station_board(facts, stations, t1)
    after = board.station_board(facts, stations, t2)
    kept = {r["id"]: (r["state"], r["availableBikes"]) for r in board.refresh_board(before, after).collect()}
    assert kept == {1: ("updated", 10), 2: ("kept", 7)}
    full = {r["id"]: r["state"] for r in board.refresh_board(before, after, include_new=True).collect()}
    assert full == {1: "updated", 2: "kept", 3: "new"}


def test_rerun_changes_nothing(spark, loaded):
    root, _ = loaded
    again = ingest_batch(spark, fx.feed(spark), root)
    assert again.facts.count() == 0
    assert again.stations.count() == 0
    assert again.report.count() == 0
    assert store.read_facts(spark, root).count() == 13
    assert store.read_report(spark, root).count() == 3
    assert store.read_facts(spark, root).where(F.col("stamp_date").isNull()).count() == 0
