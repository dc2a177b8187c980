"""The fact store: Parquet tables in one folder.

Layout under the store root:

- ``station_status/stamp_date=YYYY-MM-DD/`` facts, one file per snapshot
  batch, each snapshot wholly inside one file;
- ``stations/`` registered stations (insert-only);
- ``status_report/stamp_date=.../`` one system-wide row per snapshot;
- ``capacities/group=<n>/version=<n>/`` each station's latest capacity;
- ``trips/start_date=YYYY-MM-DD/`` rides, when loaded with ``append_trips``;
- ``arrivals/end_date=YYYY-MM-DD/`` the ends of the same rides;
- ``quarantine/`` rejected feed files and unkeyable entries;
- ``board/board_version=<epoch seconds>/`` live board versions.

Every write is an append of new files, and each step of an ingest is
guarded by an anti join against what is already stored, so repeating any
step after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.station import latest_capacity
from dockflow.operators.system import status_report
from dockflow.schemas import STATION_STATUS, STATIONS, STATUS_REPORT, TRIPS, conform
from dockflow.session import use_wall_clock

DATE_FIELD = T.StructField("stamp_date", T.DateType())
QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
# Closed dates are rewritten into files of about this size.
TARGET_FILE_BYTES = 256 * 1024 * 1024
# One task sorts a file's rows, and few bytes can hold very many of them.
TARGET_FILE_ROWS = 2_000_000
COMPACTED = "compacted-"
LOADED = "loaded-"
RUN = f"^(?:{COMPACTED}|{LOADED})([0-9a-f]+)-"
"""Files with such a name count once their run is finished."""
CAPACITIES = T.StructType([STATION_STATUS["llid"], STATION_STATUS["stamp"], STATION_STATUS["totalDocks"]])
ARRIVALS = T.StructType([TRIPS["endid"], TRIPS["endtime"], TRIPS["usertype"], T.StructField("end_date", T.DateType())])
VERSIONS_PER_GROUP = 1000


def _path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def with_stamp_date(df: DataFrame) -> DataFrame:
    return df.withColumn("stamp_date", F.to_date("stamp"))


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts with their partition column ``stamp_date``."""
    schema = T.StructType(STATION_STATUS.fields + [DATE_FIELD])
    return _read_current(spark, _path(root, "station_status"), schema, "stamp_date")


def read_stations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STATIONS).parquet(_path(root, "stations"))


def read_report(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType(STATUS_REPORT.fields + [DATE_FIELD])
    return _read_current(spark, _path(root, "status_report"), schema, "stamp_date")


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    """Stored trips with their partition column ``start_date``."""
    schema = T.StructType(TRIPS.fields + [T.StructField("start_date", T.DateType())])
    return _read_current(spark, _path(root, "trips"), schema, "start_date")


def read_arrivals(spark: SparkSession, root: str) -> DataFrame | None:
    """Where, when and by whom stored trips were ended, with the partition column ``end_date``; None without trips."""
    path = _path(root, "arrivals")
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return None
    finished, _ = _compactions(spark, _path(root, "trips"))
    run = F.regexp_extract(F.col("_metadata.file_name"), RUN, 1)
    return spark.read.schema(ARRIVALS).parquet(path).where(run.isin(finished))


def append_trips(trips: DataFrame, root: str, run: str | None = None) -> None:
    """Append trips by the date they started, and their ends by the date they ended, both at one moment.

    Rows are dealt by date; Spark then joins small dates into one task and
    splits large ones, so each date gets few files whatever the batch size.
    Unlike range partitioning, this reads ``trips`` only once.
    """
    spark, run = trips.sparkSession, run or uuid.uuid4().hex
    rows = conform(trips, TRIPS).withColumn("start_date", F.to_date("starttime"))
    rows = rows.hint("rebalance", "start_date").sortWithinPartitions("start_date", "startid", "starttime")
    files = _place(rows, _path(root, "trips"), "start_date", LOADED + run)
    if files:
        ends = _read_files(spark, root, "trips", files).where("endid is not null and endtime is not null")
        ends = ends.select("endid", "endtime", "usertype", F.to_date("endtime").alias("end_date"))
        ends = ends.hint("rebalance", "end_date").sortWithinPartitions("end_date", "endid", "endtime")
        _place(ends, _path(root, "arrivals"), "end_date", LOADED + run)
    _commit_compaction(spark, f"{_path(root, 'trips')}/_compaction/{run}", [])


def _newest_capacities(spark: SparkSession, root: str):
    """Number and path of the newest finished version of the capacities, or None."""
    fs, folder = _fs(spark, _path(root, "capacities"))
    newest_first = lambda at: sorted((s.getPath() for s in fs.listStatus(at)), key=lambda p: p.getName(), reverse=True)
    for group in newest_first(folder) if fs.exists(folder) else []:
        for version in newest_first(group):
            if fs.exists(version.suffix("/_SUCCESS")):
                return int(version.getName().removeprefix("version=").split("-")[0]), version.toString()
    return None


def read_capacities(spark: SparkSession, root: str) -> DataFrame | None:
    """Latest capacity of each station with facts (llid, stamp, totalDocks); None if the store keeps none."""
    newest = _newest_capacities(spark, root)
    return None if newest is None else spark.read.schema(CAPACITIES).parquet(newest[1])


def write_capacities(capacities: DataFrame, root: str) -> None:
    """Publish the whole table anew, one row per station, in a folder that counts once it is finished.

    Readers of an older version are not disturbed; old ones are kept for the
    operator's retention policy. ``capacities`` is worked out by many tasks;
    only its finished rows are gathered into few files.
    """
    newest = _newest_capacities(capacities.sparkSession, root)
    version = 0 if newest is None else newest[0] + 1
    group = f"{_path(root, 'capacities')}/group={version // VERSIONS_PER_GROUP:09d}"
    conform(capacities, CAPACITIES).hint("rebalance").write.parquet(f"{group}/version={version:012d}-{uuid.uuid4().hex}")


def update_capacities(facts: DataFrame, root: str) -> None:
    """Take newly stored ``facts`` into the table of capacities; repeating it changes nothing."""
    spark = facts.sparkSession
    known = read_capacities(spark, root)
    news = read_facts(spark, root) if known is None else known.unionByName(facts.select(CAPACITIES.names))
    write_capacities(latest_capacity(news), root)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows with ``landed_date``, the date their file landed."""
    schema = T.StructType(QUARANTINE.fields + [T.StructField("landed_date", T.DateType())])
    return spark.read.schema(schema).parquet(_path(root, "quarantine"))


def append_facts(facts: DataFrame, root: str) -> None:
    """Append facts, each snapshot wholly inside one file.

    Range partitioning on ``(stamp_date, stamp)`` sends all rows of a snapshot
    to one task, and a task writes one file per date, so a snapshot becomes
    visible whole or not at all when its file is committed. Each task covers
    a contiguous slice of dates, so the files per date stay few.
    """
    rows = with_stamp_date(conform(facts, STATION_STATUS))
    spread = rows.repartitionByRange("stamp_date", "stamp")
    spread.sortWithinPartitions("stamp_date", "stamp", "llid").write.mode("append").partitionBy(
        "stamp_date"
    ).parquet(_path(root, "station_status"))


def append_stations(stations: DataFrame, root: str) -> None:
    conform(stations, STATIONS).coalesce(1).write.mode("append").parquet(_path(root, "stations"))


def append_report(report: DataFrame, root: str) -> None:
    rows = with_stamp_date(conform(report, STATUS_REPORT))
    rows.repartition("stamp_date").write.mode("append").partitionBy("stamp_date").parquet(
        _path(root, "status_report")
    )


def append_quarantine(rows: DataFrame, root: str) -> None:
    """Append quarantined rows, partitioned by the date their file landed.

    A date on which a whole backfill landed is spread over tasks by file name.

    ``rows`` carries ``landed_at`` (or ``landed_date``); without either the
    rows land under a null date.
    """
    if "landed_date" not in rows.columns:
        landed = F.to_date("landed_at") if "landed_at" in rows.columns else F.lit(None).cast("date")
        rows = rows.withColumn("landed_date", landed)
    schema = T.StructType(QUARANTINE.fields + [T.StructField("landed_date", T.DateType())])
    out = conform(rows, schema)
    out.repartitionByRange("landed_date", "file_name").write.mode("append").partitionBy("landed_date").parquet(
        _path(root, "quarantine")
    )


def create_store(spark: SparkSession, root: str, facts: DataFrame | None = None,
                 stations: DataFrame | None = None) -> str:
    """Create a store, optionally migrating existing facts and stations.

    The status report of the migrated facts is rolled up and stored too.
    """
    use_wall_clock(spark)
    empty_facts = spark.createDataFrame([], STATION_STATUS)
    facts = empty_facts if facts is None else conform(facts, STATION_STATUS)
    stations = spark.createDataFrame([], STATIONS) if stations is None else stations
    append_facts(facts, root)
    append_stations(stations, root)
    write_capacities(latest_capacity(read_facts(spark, root)), root)
    append_report(status_report(read_facts(spark, root)), root)
    # An empty table is just its folder: readers pass the schema.
    fs, quarantine = _fs(spark, _path(root, "quarantine"))
    fs.mkdirs(quarantine)
    return root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _date_dirs(spark: SparkSession, table_path: str, part: str) -> dict[str, object]:
    fs, hpath = _fs(spark, table_path)
    out = {}
    if not fs.exists(hpath):
        return out
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{part}="):
            out[name.split("=", 1)[1]] = status.getPath()
    return out


def _data_files(fs, dir_path) -> list:
    return [
        s for s in fs.listStatus(dir_path)
        if s.isFile() and not s.getPath().getName().startswith((".", "_"))
    ]


def _compactions(spark: SparkSession, table_path: str) -> tuple[list[str], dict[str, list[str]]]:
    """Runs whose files count, and the files that each not yet retired run replaced, as ``date/name``."""
    fs, folder = _fs(spark, f"{table_path}/_compaction")
    committed, replaced = [], {}
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        run, _, state = status.getPath().getName().partition(".")
        if state in ("json", "retired"):
            committed.append(run)
        if state == "json":
            stream = fs.open(status.getPath())
            replaced[run] = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
    return committed, replaced


def _is_finished(name: str, committed: list[str]) -> bool:
    """Whether a data file is none of an unfinished compaction."""
    run = re.match(RUN, name)
    return run is None or run[1] in committed


def _read_current(spark: SparkSession, table_path: str, schema: T.StructType, part: str) -> DataFrame:
    """The table without replaced files and files of unfinished compactions."""
    rows = spark.read.schema(schema).parquet(table_path)
    fs, folder = _fs(spark, f"{table_path}/_compaction")
    if not fs.exists(folder):
        return rows
    committed, replaced = _compactions(spark, table_path)
    name = F.col("_metadata.file_name")
    finished = F.regexp_extract(name, RUN, 1).isin("", *committed)
    gone = F.concat_ws("/", F.col(part).cast("string"), name).isin([f for files in replaced.values() for f in files])
    return rows.where(finished & ~gone)


# Date-partitioned tables compaction rewrites: partition column and the
# order rows are sorted in, so per-station reads skip row groups.
COMPACTED_TABLES = {
    "station_status": ("stamp_date", ["llid", "stamp"]),
    "status_report": ("stamp_date", ["stamp"]),
    "trips": ("start_date", ["startid", "starttime"]),
}


SCHEMAS = {"station_status": STATION_STATUS, "status_report": STATUS_REPORT, "trips": TRIPS}


def _with_date(table: str) -> T.StructType:
    return T.StructType([*SCHEMAS[table].fields, T.StructField(COMPACTED_TABLES[table][0], T.DateType())])


def _retire_replaced(spark: SparkSession, path: str, part: str) -> list[str]:
    """Move files that earlier runs replaced aside; returns all finished runs."""
    fs, _ = _fs(spark, path)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    committed, replaced = _compactions(spark, path)
    for run, files in replaced.items():
        for file in files:
            aside = at(f"{path}/_compaction/{run}/replaced/{part}={file}")
            fs.mkdirs(aside.getParent())
            fs.rename(at(f"{path}/{part}={file}"), aside)
        fs.rename(at(f"{path}/_compaction/{run}.json"), at(f"{path}/_compaction/{run}.retired"))
    return committed


def _place(rows: DataFrame, path: str, part: str, prefix: str) -> list[str]:
    """Write ``rows`` into the date folders of a table as files ``<prefix>-<k>``; returns them as ``date/name``."""
    spark = rows.sparkSession
    fs, _ = _fs(spark, path)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staging, files = f"{path}/_compaction/{prefix.split('-')[1]}", []
    rows.write.partitionBy(part).parquet(staging)
    for date, folder in _date_dirs(spark, staging, part).items():
        fs.mkdirs(at(f"{path}/{part}={date}"))
        for k, file in enumerate(_data_files(fs, folder)):
            files.append(f"{date}/{prefix}-{k:05d}.parquet")
            fs.rename(file.getPath(), at(f"{path}/{part}={files[-1]}"))
    return files


def publish_rows(rows: DataFrame, root: str, table: str, replaced: list[str]) -> None:
    """Add ``rows`` to a date-partitioned table and drop the files ``replaced`` (``date/name``), both at one moment.

    ``rows`` come with the table's date column and are written as they are
    dealt and sorted. A run that stops early changes nothing.
    """
    path, run = _path(root, table), uuid.uuid4().hex
    _place(rows, path, COMPACTED_TABLES[table][0], COMPACTED + run)
    _commit_compaction(rows.sparkSession, f"{path}/_compaction/{run}", replaced)


def _read_files(spark: SparkSession, root: str, table: str, files: list[str]) -> DataFrame:
    """Exactly the given files (``date/name``) of a table."""
    path, part = _path(root, table), COMPACTED_TABLES[table][0]
    return spark.read.schema(_with_date(table)).option("basePath", path).parquet(*[f"{path}/{part}={file}" for file in files])


def replace_snapshots(rows: DataFrame, stamps: DataFrame, root: str, table: str) -> None:
    """Replace all rows of ``stamps`` (stamp) in the facts or the report by ``rows``.

    Readers see the old snapshots or the new ones, never a part of either.
    Only the files that hold such a snapshot are written anew; the driver
    lists their names. Like compaction, only one run may be at work at a time.
    """
    spark = rows.sparkSession
    part, order = COMPACTED_TABLES[table]
    _retire_replaced(spark, _path(root, table), part)
    current = _read_current(spark, _path(root, table), _with_date(table), part)
    days = stamps.select(F.to_date("stamp").alias("day")).distinct()
    located = current.select("stamp", part, F.col("_metadata.file_name").alias("file")).join(days, F.col(part) == F.col("day"), "left_semi")
    held = located.join(stamps, "stamp", "left_semi").select(F.concat_ws("/", F.col(part).cast("string"), "file").alias("file")).distinct()
    files = [r.file for r in held.collect()]
    renewed = with_stamp_date(conform(rows, SCHEMAS[table]))
    if files:
        renewed = renewed.unionByName(_read_files(spark, root, table, files).join(stamps, "stamp", "left_anti"))
    publish_rows(renewed.repartitionByRange(part, "stamp").sortWithinPartitions(part, *order), root, table, files)


def _compact_table(spark: SparkSession, root: str, table: str, cutoff: str) -> list[str]:
    part, order = COMPACTED_TABLES[table]
    path = _path(root, table)
    fs, _ = _fs(spark, path)
    committed = _retire_replaced(spark, path, part)
    todo: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}
    for date, dir_path in sorted(_date_dirs(spark, path, part).items()):
        files = [f for f in _data_files(fs, dir_path) if _is_finished(f.getPath().getName(), committed)]
        if date < cutoff and any(not f.getPath().getName().startswith(COMPACTED) for f in files):
            todo[date] = [f.getPath().getName() for f in files]
            sizes[date] = sum(f.getLen() for f in files)
    if not todo:
        return []
    # Exactly the listed files are rewritten, so what is appended meanwhile stays as it is.
    listed = [f"{date}/{name}" for date, names in todo.items() for name in names]
    rows = _read_files(spark, root, table, listed)
    counts = {str(r[0]): r[1] for r in rows.groupBy(F.col(part).cast("string")).count().collect()}
    files_needed = sum(
        max(1, math.ceil(size / TARGET_FILE_BYTES), math.ceil(counts.get(date, 0) / TARGET_FILE_ROWS)) for date, size in sizes.items()
    )
    publish_rows(rows.repartitionByRange(files_needed, part, *order).sortWithinPartitions(part, *order), root, table, listed)
    return list(todo)


def _commit_compaction(spark: SparkSession, staging: str, replaced: list[str]) -> None:
    """Publish a run by one rename: from then on its files count, and those it replaced don't."""
    fs, _ = _fs(spark, staging)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    record = fs.create(at(f"{staging}/record"))
    record.write(bytearray(json.dumps(replaced).encode()))
    record.close()
    fs.rename(at(f"{staging}/record"), at(f"{staging}.json"))


def compact_store(spark: SparkSession, root: str, now) -> list[str]:
    """Rewrite closed dates of the store's tables into few large sorted files.

    A date is closed when it is before ``now``'s date, and is rewritten when
    it holds files that no compaction wrote. Facts are sorted by llid and
    stamp, report rows by stamp, stored trips by start station and time.
    Each table's closed dates are rewritten by one job: rows are
    range-partitioned on (date, sort order) into as many tasks as the dates
    need files by their bytes and rows, so a large date is split across tasks
    and every file holds one sorted slice of one date.

    New files lie beside the old ones, and one record names the files they
    replace. Readers skip replaced files, and new ones without a record, so
    they see a date before or after its rewrite, never between; a run that
    stops early changes nothing. The next run moves replaced files to
    ``<table>/_compaction/<run>/replaced``, so leave time between runs for
    queries to end. Only one run may be at work at a time. Returns the fact
    dates rewritten.
    """
    from dockflow.operators.windows import to_wall_time

    use_wall_clock(spark)
    cutoff = to_wall_time(now).date().isoformat()
    rewritten = _compact_table(spark, root, "station_status", cutoff)
    for table in ("status_report", "trips"):
        _compact_table(spark, root, table, cutoff)
    return rewritten
