"""Continuous ingest of a landing folder, the live board and stream dedup.

The landing folder is read with Spark's file stream source, oldest
modification time first; its checkpoint records which files each
micro-batch took. Each micro-batch runs the batch ingest (``ingest_batch``)
against the store. That step is idempotent, so a micro-batch replayed after
a crash or restart (Structured Streaming replays the last uncommitted
batch) appends nothing twice, and a stop at any point loses nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockflow.functions import date_lit, wall_text
from dockflow.operators.board import station_board
from dockflow.operators.feed import parse_feed
from dockflow.plans.ingest import ingest_batch
from dockflow.session import shared_dir, use_wall_clock, wall_times
from dockflow.sources import store
from dockflow.sources.landing import empty_files, read_feed_stream

ONE_MINUTE = "1 minute"

BOARD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("stationName", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("availableDocks", T.IntegerType()),
        T.StructField("availableBikes", T.IntegerType()),
        T.StructField("totalDocks", T.IntegerType()),
        T.StructField("fullFlag", T.IntegerType()),
        T.StructField("emptyFlag", T.IntegerType()),
        T.StructField("statusValue", T.StringType()),
    ]
)


def _start(writer, checkpoint: str, trigger: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _board_path(root: str) -> str:
    return f"{root.rstrip('/')}/board"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _latest_child(fs, folder, prefix: str, committed: bool = False):
    """The child folder ``prefix<value>`` with the greatest value, or None.

    With ``committed``, the greatest one whose job wrote ``_SUCCESS``; the
    folders are checked newest first, so usually only one is.
    """
    if not fs.exists(folder):
        return None
    children = sorted(
        (
            (status.getPath().getName()[len(prefix):], status.getPath())
            for status in fs.listStatus(folder)
            if status.isDirectory() and status.getPath().getName().startswith(prefix)
        ),
        key=lambda child: child[0],
        reverse=True,
    )
    for value, path in children:
        if not committed or fs.exists(path.suffix("/_SUCCESS")):
            return value, path
    return None


def current_board(spark: SparkSession, root: str):
    """``(stamp, path)`` of the board shown now, or None before the first one.

    Versions live in ``board/day=<date>/version=<yyyyMMddHHmmss>-<attempt>/``;
    the greatest committed version of the greatest day is current. Two listings
    find it, however many versions have accumulated.
    """
    _, fs, board = _fs(spark, _board_path(root))
    days = sorted(
        (s.getPath() for s in fs.listStatus(board) if s.isDirectory() and s.getPath().getName().startswith("day=")),
        key=lambda p: p.getName(),
        reverse=True,
    ) if fs.exists(board) else []
    for day in days:
        found = _latest_child(fs, day, "version=", committed=True)
        if found is not None:
            return dt.datetime.strptime(found[0][:14], "%Y%m%d%H%M%S"), found[1].toString()
    return None


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """The live board: rows of the current version, read by its own path."""
    found = current_board(spark, root)
    if found is None:
        return spark.createDataFrame([], BOARD_SCHEMA)
    return spark.read.schema(BOARD_SCHEMA).parquet(found[1])


def update_board(spark: SparkSession, root: str) -> bool:
    """Publish the board of the store's newest snapshot if it is newer.

    Each version is written to its own folder and counts once its job has
    committed, so a reader sees a version whole or not at all, and a late,
    older snapshot never replaces a newer board. Old versions are kept for
    the operator's retention policy. Returns whether a version was added.
    """
    shown = current_board(spark, root)
    report = store.read_report(spark, root)
    if shown is not None:
        # Only dates from the shown board's day on can hold a newer snapshot.
        report = report.where(F.col("stamp_date") >= date_lit(shown[0].date()))
    newest = wall_times(report.agg(wall_text(F.max("stamp"))).first())[0]
    if newest is None or (shown is not None and newest <= shown[0]):
        return False
    board = station_board(store.read_facts(spark, root), store.read_stations(spark, root), newest)
    attempt = uuid.uuid4().hex[:8]
    path = f"{_board_path(root)}/day={newest:%Y-%m-%d}/version={newest:%Y%m%d%H%M%S}-{attempt}"
    # Many tasks join facts and stations; only the finished board is gathered.
    board.hint("rebalance").write.mode("errorifexists").parquet(path)
    return True


def stream_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str,
                  trigger: str = ONE_MINUTE, max_files_per_trigger: int | None = None,
                  keep_board: bool = True) -> StreamingQuery:
    """Ingest files as they land into the store at ``root``.

    Among files of one stamp, the earliest landed (then the smaller name)
    loads; a stamp already stored drops the file whole. ``trigger`` is a
    processing-time interval (about once a minute by default) or
    ``"availableNow"`` to drain the folder and stop. With ``keep_board``
    each micro-batch also moves the live board forward. Zero-length files,
    which the stream source skips, are quarantined with the next micro-batch.
    """
    use_wall_clock(spark)
    feed = read_feed_stream(spark, landing, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ingest_batch(session, batch.unionByName(empty_files(session, landing)), root, by_arrival=True)
        if keep_board:
            update_board(session, root)

    return _start(feed.writeStream.foreachBatch(load), checkpoint, trigger)


def _append_by_day(rows: DataFrame, out: str) -> None:
    """Append ``rows`` to the folder ``out`` as files named after the ``stamp_date`` they hold.

    Each file appears whole by one rename. The date is in the name alone, so
    readers of ``out`` see the other columns only.
    """
    spark = rows.sparkSession
    jvm, fs, staging = _fs(spark, f"{out.rstrip('/')}/_staging/{uuid.uuid4().hex}")
    rows.write.partitionBy("stamp_date").parquet(staging.toString())
    for day in fs.listStatus(staging):
        for file in fs.listStatus(day.getPath()) if day.isDirectory() else []:
            name = f"{day.getPath().getName().removeprefix('stamp_date=')}-{file.getPath().getName()}"
            fs.rename(file.getPath(), jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/{name}"))
    fs.delete(staging, True)


def stream_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str,
                 trigger: str = ONE_MINUTE, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write the first landed file of every snapshot stamp to Parquet at ``out``.

    Each micro-batch appends the stamps that ``out`` lacks, so a late file
    with an unseen stamp is kept however late it is, and a repeated
    micro-batch adds nothing twice. Files in ``out`` are named after their
    stamps' date, and a micro-batch reads those of dates that its own files touch.
    """
    use_wall_clock(spark)
    shared_dir(spark)
    feed = read_feed_stream(spark, landing, max_files_per_trigger)

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        valid = parse_feed(batch).where(F.col("reason").isNull())
        first = valid.groupBy("stamp").agg(F.min(F.struct("landed_at", "file_name")).alias("f"))
        first = first.select("f.file_name", "stamp", "f.landed_at")
        dated = store.with_stamp_date(first).checkpoint()
        _, fs, path = _fs(batch.sparkSession, out)
        if fs.exists(path):
            days = [r.stamp_date.isoformat() for r in dated.select("stamp_date").distinct().collect()]
            seen = batch.sparkSession.read.schema(first.schema).parquet(out)
            seen = seen.where(F.substring("_metadata.file_name", 1, 10).isin(days))
            dated = dated.join(seen.select("stamp"), "stamp", "left_anti").select(dated.columns)
        _append_by_day(dated, out)

    return _start(feed.writeStream.foreachBatch(keep_first), checkpoint, trigger)
