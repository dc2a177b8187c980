"""The fact store: idempotent steps, healing after a failure, compaction."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import fixture as fx
from dockflow.operators.station import latest_capacity
from dockflow.plans.ingest import ingest_batch
from dockflow.schemas import FACT_COLUMNS
from dockflow.sources import store


def _facts(spark, root):
    return collections.Counter(tuple(r) for r in store.read_facts(spark, root).select(*FACT_COLUMNS).collect())


def test_failure_after_stations_heals_on_rerun(spark, scratch):
    root = os.path.join(scratch, "store")
    store.create_store(spark, root)
    feed = fx.feed(spark)
    # A run that registered stations and then stopped: only its first step landed.
    first = ingest_batch(spark, feed.where("file_name like '%1100'"), root)
    assert first.stations.count() == 4
    healed = ingest_batch(spark, feed, root)
    assert healed.stations.count() == 0
    assert healed.facts.count() == 9
    assert store.read_report(spark, root).count() == 3
    assert sum(_facts(spark, root).values()) == 13


def test_missing_report_rows_heal(spark, scratch):
    root = os.path.join(scratch, "store")
    store.create_store(spark, root)
    feed = fx.feed(spark)
    result = ingest_batch(spark, feed, root)
    assert result.report.count() == 3
    # Facts of a snapshot written without their report row (a stop between
    # the two appends): the next run of the same files adds just that row.
    other = os.path.join(scratch, "other")
    store.create_store(spark, other)
    store.append_facts(store.read_facts(spark, root).drop("stamp_date"), other)
    healed = ingest_batch(spark, feed, other)
    assert healed.facts.count() == 0
    assert healed.report.count() == 3


def test_each_snapshot_is_in_one_file(spark, scratch):
    root = os.path.join(scratch, "store")
    store.create_store(spark, root)
    ingest_batch(spark, fx.feed(spark), root)
    files = (
        store.read_facts(spark, root)
        .select("stamp", F.col("_metadata.file_path").alias("path"))
        .groupBy("stamp").agg(F.countDistinct("path").alias("files"))
        .collect()
    )
    assert {r["files"] for r in files} == {1}


def test_compaction_keeps_every_row_and_is_stable(spark, scratch):
    root = os.path.join(scratch, "store")
    store.create_store(spark, root)
    feed = fx.feed(spark)
    for name in ("%1100", "%1120", "%1140"):
        ingest_batch(spark, feed.where(f"file_name like '{name}'"), root)
    before = _facts(spark, root)
    done = store.compact_store(spark, root, "2024-02-01 00:00:00")
    assert done == ["2024-01-31"]
    assert _facts(spark, root) == before
    keys = [(r.llid or 0, r.stamp) for r in store.read_facts(spark, root).collect()]
    assert keys == sorted(keys)
    assert store.compact_store(spark, root, "2024-02-01 00:00:00") == []
    assert _facts(spark, root) == before


def test_open_dates_are_left_alone(spark, scratch):
    root = os.path.join(scratch, "store")
    store.create_store(spark, root)
    feed = fx.feed(spark)
    for name in ("%1100", "%1120"):
        ingest_batch(spark, feed.where(f"file_name like '{name}'"), root)
    assert store.compact_store(spark, root, "2024-01-31 23:00:00") == []


def test_compaction_splits_a_date_of_many_small_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "TARGET_FILE_ROWS", 100)
    root = os.path.join(scratch, "store")
    stamp = F.timestamp_seconds(F.lit(1706659200) + F.col("id") * 60)
    store.create_store(spark, root, spark.range(1000).select((F.col("id") % 50).alias("llid"), stamp.alias("stamp")))
    before = _facts(spark, root)
    store.compact_store(spark, root, "2024-02-01 00:00:00")
    sizes = [r[1] for r in store.read_facts(spark, root).groupBy("_metadata.file_name").count().collect()]
    assert len(sizes) > 5 and max(sizes) < 300
    assert _facts(spark, root) == before


def test_stopped_compactions_change_nothing(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "store")
    store.create_store(spark, root)
    ingest_batch(spark, fx.feed(spark), root)
    before = _facts(spark, root)

    def stop(*_):
        raise InterruptedError

    for _ in range(2):
        with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
            stopped.setattr(store, "_commit_compaction", stop)
            store.compact_store(spark, root, "2024-02-01 00:00:00")
        assert _facts(spark, root) == before
    assert store.compact_store(spark, root, "2024-02-01 00:00:00") == ["2024-01-31"]
    assert _facts(spark, root) == before


def test_facts_appended_during_compaction_stay(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "store")
    store.create_store(spark, root)
    feed = fx.feed(spark)
    ingest_batch(spark, feed.where("file_name like '%1100'"), root)
    commit = store._commit_compaction

    def append_first(*args):
        monkeypatch.setattr(store, "_commit_compaction", commit)
        ingest_batch(spark, feed, root)
        commit(*args)

    monkeypatch.setattr(store, "_commit_compaction", append_first)
    store.compact_store(spark, root, "2024-02-01 00:00:00")
    assert sum(_facts(spark, root).values()) == 13
    # The late file is taken up by the next run, which also moves replaced files aside.
    assert store.compact_store(spark, root, "2024-02-01 00:00:00") == ["2024-01-31"]
    assert store.compact_store(spark, root, "2024-02-01 00:00:00") == []
    assert sum(_facts(spark, root).values()) == 13


def test_compaction_rewrites_the_report_too(spark, scratch):
    root = os.path.join(scratch, "store")
    store.create_store(spark, root)
    feed = fx.feed(spark)
    for name in ("%1100", "%1120", "%1140"):
        ingest_batch(spark, feed.where(f"file_name like '{name}'"), root)
    before = sorted(tuple(r) for r in store.read_report(spark, root).collect())
    store.compact_store(spark, root, "2024-02-01 00:00:00")
    stamps = [r.stamp for r in store.read_report(spark, root).collect()]
    assert stamps == sorted(stamps)
    assert sorted(tuple(r) for r in store.read_report(spark, root).collect()) == before


def test_capacities_follow_the_latest_facts(spark, scratch):
    """Invented facts of two stations: late snapshots, shared stamps and null capacities."""
    schema = "llid long, stamp timestamp, totalDocks int"
    at = lambda minute: dt.datetime(2024, 1, 31, 8, minute, tzinfo=dt.timezone.utc)
    root = store.create_store(spark, os.path.join(scratch, "store"), spark.createDataFrame([(1, at(5), 10), (2, at(5), None), (None, at(9), 99)], schema))
    capacities = lambda: {r.llid: (r.stamp.minute, r.totalDocks) for r in store.read_capacities(spark, root).collect()}
    assert capacities() == {1: (5, 10), 2: (5, None)}
    late = spark.createDataFrame([(1, at(4), 50), (2, at(5), 7), (3, at(1), 1)], schema)
    for _ in range(2):
        store.update_capacities(late, root)
        assert capacities() == {1: (5, 10), 2: (5, 7), 3: (1, 1)}
    store.update_capacities(spark.createDataFrame([(1, at(6), 8), (1, at(6), None), (2, at(7), None)], schema), root)
    assert capacities() == {1: (6, 8), 2: (7, None), 3: (1, 1)}


def test_ingest_keeps_capacities(spark, scratch):
    root = store.create_store(spark, os.path.join(scratch, "store"))
    for name in ("%1140", "%1100", "%1120"):
        ingest_batch(spark, fx.feed(spark).where(f"file_name like '{name}'"), root)
    kept = {tuple(r) for r in store.read_capacities(spark, root).collect()}
    assert kept and kept == {tuple(r) for r in latest_capacity(store.read_facts(spark, root)).collect()}


def test_trips_and_their_ends_appear_together(spark, scratch, monkeypatch):
    """Invented rides: one over midnight, one without an end."""
    root = store.create_store(spark, os.path.join(scratch, "store"))
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
    rides = spark.createDataFrame([(1, 2, at(1, 23), at(2, 1), "Customer"), (1, None, at(1, 8), None, "Customer")], "startid long, endid long, starttime timestamp, endtime timestamp, usertype string")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(store, "_commit_compaction", stop)
        store.append_trips(rides, root)
    assert store.read_trips(spark, root).count() + store.read_arrivals(spark, root).count() == 0
    for times in (1, 2):
        store.append_trips(rides, root)
        assert store.read_trips(spark, root).count() == 2 * times
        assert [(r.endid, str(r.end_date)) for r in store.read_arrivals(spark, root).collect()] == [(2, "2024-01-02")] * times
    store.compact_store(spark, root, "2024-02-01 00:00:00")
    assert store.read_trips(spark, root).count() == 4 and store.read_arrivals(spark, root).count() == 2
    assert {r.n for r in store.read_trips(spark, root).groupBy("start_date").agg(F.countDistinct("_metadata.file_name").alias("n")).collect()} == {1}


def test_capacities_are_worked_out_by_many_tasks(spark, scratch):
    stations = spark.range(0, 100, 1, 4).select(
        F.col("id").alias("llid"), F.lit(dt.datetime(2024, 1, 31, 11)).alias("stamp"), F.spark_partition_id().alias("totalDocks")
    )
    store.write_capacities(stations, scratch)
    assert {r.totalDocks for r in store.read_capacities(spark, scratch).collect()} == {0, 1, 2, 3}
