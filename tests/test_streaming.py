"""Streams over a landing folder of made-up feed files."""

from __future__ import annotations

import datetime as dt
import os

import fixture as fx
from dockflow.sources import store
from dockflow.streaming.ingest import current_board, read_board, stream_dedup, stream_ingest


def _land(folder: str, name: str, body: str, landed: dt.datetime) -> None:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write(body)
    epoch = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (epoch, epoch))


def test_late_older_snapshot_never_replaces_the_board(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    root = os.path.join(scratch, "store")
    store.create_store(spark, root)
    checkpoint = os.path.join(scratch, "checkpoint")
    # The 11:40 snapshot lands first; 11:00 lands an hour late.
    _land(landing, "station-feed-240131-1140", fx.document("11:40"), fx.at("11:40") + dt.timedelta(seconds=30))
    stream_ingest(spark, landing, root, checkpoint, trigger="availableNow").awaitTermination()
    assert current_board(spark, root)[0] == fx.at("11:40")
    _land(landing, "station-feed-240131-1100", fx.document("11:00"), fx.at("12:40"))
    stream_ingest(spark, landing, root, checkpoint, trigger="availableNow").awaitTermination()
    assert current_board(spark, root)[0] == fx.at("11:40")
    assert read_board(spark, root).count() == 5
    stamps = {r["stamp"] for r in store.read_report(spark, root).collect()}
    assert stamps == {fx.at("11:00"), fx.at("11:40")}


def test_stream_quarantines_empty_files_once(spark, scratch):
    landing, root, checkpoint = (os.path.join(scratch, name) for name in ("landing", "store", "checkpoint"))
    os.makedirs(landing)
    store.create_store(spark, root)
    _land(landing, "station-feed-240131-1101", "", fx.at("11:01"))
    for minute in ("11:00", "11:40"):
        _land(landing, f"feed-{minute[-2:]}", fx.document(minute), fx.at(minute))
        stream_ingest(spark, landing, root, checkpoint, trigger="availableNow").awaitTermination()
    files = store.read_quarantine(spark, root).where("pos is null").collect()
    assert [r["file_name"] for r in files] == ["station-feed-240131-1101"]


def test_dedup_keeps_the_first_landed_copy_across_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    doc = fx.document("11:20")
    _land(landing, "copy-b", doc, fx.at("11:21"))
    _land(landing, "copy-a", doc, fx.at("11:21"))
    _land(landing, "copy-c", doc, fx.at("11:50"))
    _land(landing, "other", fx.document("11:40"), fx.at("11:41"))
    out = os.path.join(scratch, "dedup")
    checkpoint = os.path.join(scratch, "checkpoint")
    stream_dedup(spark, landing, out, checkpoint, trigger="availableNow", max_files_per_trigger=2).awaitTermination()
    _land(landing, "copy-d", doc, fx.at("12:30"))
    stream_dedup(spark, landing, out, checkpoint, trigger="availableNow").awaitTermination()
    got = sorted((r["stamp"], r["file_name"]) for r in spark.read.parquet(out).collect())
    assert got == [(fx.at("11:20"), "copy-a"), (fx.at("11:40"), "other")]
    assert spark.read.parquet(out).columns == ["file_name", "stamp", "landed_at"]
    assert all(name.startswith("2024-01-31-") for name in os.listdir(out) if name.endswith(".parquet"))
