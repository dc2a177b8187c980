"""Alerts over an invented landing folder, however its files are split and wherever the stream stops."""

from __future__ import annotations

import json
import os

import pytest

from dockflow.streaming import alerts


def land(folder, name, minute, at, stations):
    """Write an invented feed file: ``stations`` has (key, status, bikes, docks)."""
    beans = [{"latitude": 40 + key / 1000, "longitude": -73.0, "statusKey": status, "availableBikes": bikes, "availableDocks": docks} for key, status, bikes, docks in stations]
    path = os.path.join(folder, name)
    with open(path, "w") as file:
        json.dump({"executionTime": f"2024-01-31 08:{minute:02}:00 AM", "stationBeanList": beans}, file)
    os.utime(path, (1_700_000_000 + at, 1_700_000_000 + at))


FILES = [
    ("a", 1, [(1, 1, 5, 5), (2, 1, 0, 9)]),
    ("b", 2, [(1, 1, 0, 9), (2, 1, 0, 9)]),
    ("late", 1, [(1, 1, 9, 0), (2, 1, 9, 0)]),
    ("c", 3, [(2, 3, 0, 0), (2, 1, 0, 9)]),
    ("d", 4, [(1, 3, 0, 0), (2, 1, 4, 0)]),
    ("again", 4, [(1, 1, 5, 5)]),
    ("e", 5, [(1, 3, 0, 0), (2, 1, 4, 4), (3, 1, 0, 0)]),
]
EXPECTED = [("40001", 2, "clear", "empty"), ("40001", 4, "empty", "out"), ("40002", 3, "empty", "clear"), ("40002", 4, "clear", "full"), ("40002", 5, "full", "clear")]


def run(spark, scratch, **options):
    alerts.stream_alerts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint", trigger="availableNow", **options).awaitTermination()
    return sorted((str(r.llid)[:5], int(f"{r.stamp:%M}"), r.previous, r.state) for r in alerts.read_alerts(spark, f"{scratch}/out").collect())


@pytest.mark.parametrize("files", [1, 3, None])
def test_alerts_do_not_depend_on_batches(spark, scratch, files):
    os.makedirs(f"{scratch}/landing")
    for at, (name, minute, stations) in enumerate(FILES):
        land(f"{scratch}/landing", name, minute, at, stations)
    assert run(spark, scratch, max_files_per_trigger=files) == EXPECTED


def test_a_stopped_batch_neither_loses_nor_repeats_alerts(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/landing")
    for at, (name, minute, stations) in enumerate(FILES[:3]):
        land(f"{scratch}/landing", name, minute, at, stations)
    assert run(spark, scratch) == EXPECTED[:1]
    for at, (name, minute, stations) in enumerate(FILES[3:], 3):
        land(f"{scratch}/landing", name, minute, at, stations)
    changes = alerts.state_changes

    def stop_between(*tables):
        # The alerts are written, the states can't be.
        found, after = changes(*tables)
        return found, after.selectExpr("llid", "stamp", "raise_error('stopped') as state")

    with monkeypatch.context() as stopped, pytest.raises(Exception, match="stopped"):
        stopped.setattr(alerts, "state_changes", stop_between)
        run(spark, scratch)
    assert run(spark, scratch) == EXPECTED
    assert run(spark, scratch) == EXPECTED
