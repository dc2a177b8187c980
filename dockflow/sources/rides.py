"""Load the ride files that users bring, CSV or JSON, into the trips table.

Rides may truly repeat, so a repeated load can't be told from their values.
Each load therefore lists the files it read, and the rides and that list
count from the same moment on: a file is loaded once, or not yet.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.schemas import TRIPS
from dockflow.session import shared_dir, use_wall_clock
from dockflow.sources import store

BAD_RIDE = "bad_ride"
MOST_CELLS = 64
"""Columns a CSV file may have; those the trips table lacks are ignored."""
QUOTED_EMPTY = "\x01"
"""Stands for a pair of quotes while reading, since an empty field is null."""
CSV_FORMAT = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": QUOTED_EMPTY}
WALL_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _all_cells(line: Column) -> Column:
    """The cells of one CSV line, up to ``MOST_CELLS``."""
    names = ", ".join(f"cell_{i} string" for i in range(MOST_CELLS))
    parsed = F.to_json(F.from_csv(line, F.lit(names), CSV_FORMAT), {"ignoreNullFields": "false"})
    return F.map_values(F.from_json(parsed, "map<string, string>"))


def _csv_files_by_header(spark: SparkSession, paths: list[str]) -> dict[tuple[str | None, ...], list[str]]:
    """CSV files by the cells of their header line; those without one under an empty header."""
    lines = spark.read.text(paths).where(F.col("value").contains("startid") & F.col("value").contains("starttime"))
    # A generator keeps the optimizer from parsing lines that the filter drops.
    named = lines.select(F.col("_metadata.file_path").alias("path"), F.explode_outer(F.array(_all_cells(F.col("value")))).alias("cells"))
    named = named.where(F.array_contains("cells", "startid") & F.array_contains("cells", "starttime"))
    headers = {r.path: tuple(r.header) for r in named.groupBy("path").agg(F.first("cells").alias("header")).collect()}
    found: dict[tuple[str | None, ...], list[str]] = {}
    for path in paths:
        found.setdefault(headers.get(_as_listed(spark, path), ()), []).append(path)
    return found


def _as_listed(spark: SparkSession, path: str) -> str:
    """The path as the rows of a file name it."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().toString()


def _csv_rides(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of CSV files as text, each named by its own file's header line, which itself has no payload.

    Files with the same header are read together, so that a row's cells are
    known by their place and only those asked for are parsed. Rows with more
    or fewer cells than the header are kept as a whole line for the payload.
    """
    parts = []
    for header, files in _csv_files_by_header(spark, paths).items():
        width = max((i + 1 for i, name in enumerate(header) if name is not None), default=1)
        names = [f"cell_{i}" for i in range(width)]
        schema = ", ".join(f"{n} string" for n in [*names, "line"])
        rows = spark.read.schema(schema).csv(files, columnNameOfCorruptRecord="line", **CSV_FORMAT)

        def cell(name: str) -> Column:
            value = F.col(names[header.index(name)]) if name in header else F.lit(None).cast("string")
            return F.when(value == QUOTED_EMPTY, "").otherwise(value).alias(name)

        def payload(cells: Column, header: tuple[str | None, ...]) -> Column:
            text = F.regexp_replace(F.array_join(cells, ",", ""), ",+$", "")
            return F.when(cells != F.array(*map(F.lit, header)).cast("array<string>"), text)

        text = F.when(F.col("line").isNull(), payload(F.array(*names), header[:width])).otherwise(payload(_all_cells(F.col("line")), header))
        parts.append(rows.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("landed_at"), text.alias("payload"), *map(cell, TRIPS.names)))
    return reduce(DataFrame.unionByName, parts)


def _json_rides(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of JSON files, one object per line, as text."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("payload"))
    ride = F.from_json("payload", ", ".join(f"{n} string" for n in TRIPS.names), {"mode": "PERMISSIVE"})
    # Behind a generator, a line is parsed once, not once for each field.
    return lines.where(F.trim("payload") != "").select("path", "landed_at", "payload", F.inline_outer(F.array(ride)))


def _loaded_files(spark: SparkSession, root: str) -> set[str]:
    """Names of all files that finished loads have read."""
    path = store._path(root, "trips")
    fs, folder = store._fs(spark, f"{path}/_compaction")
    if not fs.exists(folder):
        return set()
    committed, _ = store._compactions(spark, path)
    lists = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().endswith(".loaded")]
    finished = [p.toString() for p in lists if p.getName().split(".")[0] in committed]
    return {r.file_name for r in spark.read.schema("file_name string").parquet(*finished).collect()} if finished else set()


def _ride_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of each CSV and JSON file in ``folder`` and the folders in it, by its name from there."""
    fs, top = store._fs(spark, folder)
    found, files, start = {}, fs.listFiles(top, True), len(fs.getFileStatus(top).getPath().toString()) + 1
    while files.hasNext():
        path = files.next().getPath()
        if path.getName().endswith((".csv", ".json")) and not path.getName().startswith((".", "_")):
            found[path.toString()[start:]] = path.toString()
    return found


def load_rides(spark: SparkSession, folder: str, root: str) -> list[str]:
    """Append the rides of all files in ``folder`` that weren't loaded before to a store; returns the files' names.

    Columns are matched by name. CSV files have a header line; an empty field
    is null, a pair of quotes empty text. Rows whose start station or start
    time can't be read go to the quarantine, an unreadable end becomes null.
    A file counts as loaded by its name, so bring corrected rides under a new
    one. Only one load may be at work at a time.
    """
    use_wall_clock(spark)
    shared_dir(spark)
    path = store._path(root, "trips")
    fs, trips_folder = store._fs(spark, path)
    fs.mkdirs(trips_folder)
    loaded = _loaded_files(spark, root)
    files = {name: at for name, at in _ride_files(spark, folder).items() if name not in loaded}
    if not files:
        return []
    kinds = [(_csv_rides, [p for p in files.values() if p.endswith(".csv")]), (_json_rides, [p for p in files.values() if p.endswith(".json")])]
    texts = [read(spark, paths) for read, paths in kinds if paths]
    text = texts[0] if len(texts) == 1 else texts[0].unionByName(texts[1])
    time = lambda name: F.when(F.col(name).rlike(WALL_TIME), F.col(name).try_cast("timestamp"))
    typed = text.select("path", "landed_at", "payload", *(F.col(n).try_cast("long").alias(n) for n in ("startid", "endid")), *(time(n).alias(n) for n in ("starttime", "endtime")), "usertype")
    readable = F.col("startid").isNotNull() & F.col("starttime").isNotNull()

    # A generator keeps the optimizer from making the payload of readable rows.
    bad = typed.where(~readable).select(F.col("path").alias("file_name"), F.lit(BAD_RIDE).alias("reason"), F.explode_outer(F.array("payload")).alias("payload"), "landed_at").where("payload is not null")
    known = store.read_quarantine(spark, root).where(F.col("reason") == BAD_RIDE).select("file_name").distinct()
    store.append_quarantine(bad.join(known, "file_name", "left_anti").checkpoint(), root)

    run = uuid.uuid4().hex
    spark.createDataFrame([(name,) for name in files], "file_name string").coalesce(1).write.parquet(f"{path}/_compaction/{run}.loaded")
    store.append_trips(typed.where(readable), root, run)
    return sorted(files)
