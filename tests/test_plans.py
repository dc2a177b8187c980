"""Physical plans: filters reach the scan, stations are broadcast, no Python."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from dockflow.operators import feed
from dockflow.operators.station import latest_capacity
from dockflow.plans import jobs, pages
from dockflow.sources import store
from dockflow.sources.tables import load_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_overview_pushes_the_window_and_broadcasts_stations(spark, data_dir):
    text = plan(jobs.station_overview_job(spark, f"{data_dir}/sf0.01"))
    assert "GreaterThan(stamp," in text
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_station_series_reads_only_needed_columns(spark, data_dir):
    text = plan(jobs.station_activity_job(spark, f"{data_dir}/sf0.01"))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "lastCommunicationTime" not in scan and "statusValue" not in scan
    assert "LessThan(stamp," in text and "GreaterThan(stamp," in text


def test_hourly_trips_aggregate_before_the_join(spark, data_dir):
    text = plan(jobs.station_trips_job(spark, f"{data_dir}/sf0.01"))
    assert text.count("HashAggregate") >= 4
    assert "partial_count" in text


def test_store_system_series_reads_only_the_report(spark, data_dir, scratch):
    root = os.path.join(scratch, "store")
    jobs.migrate_store(spark, f"{data_dir}/sf0.001", root)
    text = plan(jobs.system_activity_job(spark, root, now="2024-03-18 00:00:00", hours=6))
    scans = [line for line in text.splitlines() if "Location:" in line]
    assert scans and all("status_report" in line for line in scans)
    assert "PartitionFilters: [isnotnull(stamp_date#" in text


def test_store_departures_prune_start_dates(spark, data_dir, scratch):
    root = os.path.join(scratch, "store")
    jobs.migrate_store(spark, f"{data_dir}/sf0.001", root)
    store.append_trips(load_table(spark, f"{data_dir}/sf0.001", "trips"), root)
    text = plan(jobs.hourly_departures_job(spark, root, now="2024-03-18 00:00:00"))
    assert "PartitionFilters: [isnotnull(start_date#" in text and ">= 2024-03-04" in text


def test_store_arrivals_prune_end_dates(spark, data_dir, scratch):
    root = os.path.join(scratch, "store")
    jobs.migrate_store(spark, f"{data_dir}/sf0.001", root)
    store.append_trips(load_table(spark, f"{data_dir}/sf0.001", "trips"), root)
    text = plan(jobs.hourly_arrivals_job(spark, root, now="2024-03-18 00:00:00"))
    assert "PartitionFilters: [isnotnull(end_date#" in text and ">= 2024-03-04" in text


def test_store_capacities_need_no_facts(spark, data_dir, scratch):
    root = os.path.join(scratch, "store")
    jobs.migrate_store(spark, f"{data_dir}/sf0.001", root)
    scans = [line for line in plan(jobs.station_meta_job(spark, root)).splitlines() if "Location:" in line]
    assert scans and not any("station_status" in line for line in scans)


def test_station_page_sections_share_their_series(spark, data_dir, scratch):
    """What is left to read are the page's trips and names; the facts were read before, once for each series."""
    root = os.path.join(scratch, "store")
    jobs.migrate_store(spark, f"{data_dir}/sf0.001", root)
    store.append_trips(load_table(spark, f"{data_dir}/sf0.001", "trips"), root)
    scans = [line for line in plan(pages.station_page_job(spark, root)).splitlines() if "Location:" in line]
    assert scans and not any("station_status" in line for line in scans)


def test_latest_capacities_never_hold_all_facts_in_a_task(spark, data_dir):
    """Small files can hold very many facts, which must not be broadcast for their size on disk."""
    text = plan(latest_capacity(jobs.status_table(spark, f"{data_dir}/sf0.01")))
    assert "SortMergeJoin" in text and "Broadcast" not in text


@pytest.mark.parametrize(("operator", "parses"), [(feed.decode_feed, 1), (feed.feed_entries, 2)])
def test_each_feed_body_is_parsed_once(spark, operator, parses):
    """One parse for the document, one for its entries where they are needed."""
    files = spark.createDataFrame([("a", "{}", None)], "file_name string, body string, landed_at timestamp")
    plan = operator(files)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == parses
