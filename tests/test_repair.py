"""Repair of half-written and doubled snapshots of an invented feed."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from dockflow.plans.repair import repair_store
from dockflow.sources import store

SCHEMA = "llid long, availableBikes int, availableDocks int, totalDocks int, statusKey int, stamp timestamp"


def at(minute):
    return dt.datetime(2024, 1, 31, 8, minute, tzinfo=dt.timezone.utc)


def feed(spark, files):
    """Invented feed files: name, minute and (station, bikes) pairs."""
    beans = lambda stations: [{"latitude": k / 1000, "longitude": -73.0, "statusKey": 1, "availableBikes": b, "availableDocks": 1, "totalDocks": 10} for k, b in stations]
    rows = [(name, json.dumps({"executionTime": f"2024-01-31 08:{minute:02}:00 AM", "stationBeanList": beans(stations)}), at(59)) for name, minute, stations in files]
    return spark.createDataFrame(rows, "file_name string, body string, landed_at timestamp")


def facts(spark, root):
    return Counter((r.stamp.minute, r.llid, r.availableBikes) for r in store.read_facts(spark, root).collect())


def test_damaged_snapshots_are_replaced_whole(spark, scratch, monkeypatch):
    a, b = 400073000, 410073000
    stored = [(a, 1, 1, 1, 1, at(1)), (None, 1, 1, 1, 1, at(1)), (a, 2, 1, 1, 1, at(2)), (a, 2, 1, 1, 1, at(2)), (b, 2, 1, 1, 1, at(2)), (a, 3, 1, 1, 1, at(3)), (b, 9, 1, 1, 1, at(3)), (a, 4, 1, 1, 1, at(4))]
    root = store.create_store(spark, os.path.join(scratch, "store"), spark.createDataFrame(stored, SCHEMA))
    raw = feed(spark, [("1", 1, [(4000, 1), (4100, 5)]), ("2", 2, [(4000, 6), (4100, 7)]), ("2-b", 2, [(4000, 8)]), ("3", 3, [(4000, 0), (4100, 0)]), ("5", 5, [(4000, 0)])])
    before = facts(spark, root)

    publish = store._commit_compaction
    calls = []

    def stop_at_facts(*args):
        calls.append(args)
        if len(calls) > 1:
            raise InterruptedError
        publish(*args)

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(store, "_commit_compaction", stop_at_facts)
        repair_store(spark, raw, root)
    assert facts(spark, root) == before

    assert sorted(r.stamp.minute for r in repair_store(spark, raw, root).collect()) == [1, 2]
    mended = {(1, a, 1): 1, (1, b, 5): 1, (2, a, 6): 1, (2, b, 7): 1, (3, a, 3): 1, (3, b, 9): 1, (4, a, 4): 1}
    assert facts(spark, root) == mended
    assert {r.stamp.minute: r.availBikes for r in store.read_report(spark, root).collect()} == {1: 6, 2: 13, 3: 12, 4: 4}
    assert repair_store(spark, raw, root).isEmpty()
    store.compact_store(spark, root, "2024-02-01 00:00:00")
    assert facts(spark, root) == mended
