"""The landing folder: one saved feed document per file, no extension.

Each file becomes a row ``(file_name, body, landed_at)``: its base name, its
whole content as text (never split into lines) and its modification time
to the second. Names starting with '.' or '_' are skipped, as Spark's file
sources do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.schemas import FEED_FILES


def _rows_from_files(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("body"),
        F.date_trunc("second", F.col("_metadata.file_modification_time")).alias("landed_at"),
    )


def empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Zero-length files, which Spark's file sources produce no rows for.

    Found by listing the folder's file statuses (metadata only, as Spark's
    own file index does), so empty feed files still reach validation.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isFile() and status.getLen() == 0 and not name.startswith((".", "_")):
                # An aware datetime converts by its epoch, not the host's zone.
                mtime = dt.datetime.fromtimestamp(status.getModificationTime() // 1000, dt.timezone.utc)
                rows.append((name, "", mtime))
    return spark.createDataFrame(rows, FEED_FILES)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing folder of feed documents as a batch."""
    files = _rows_from_files(spark.read.text(path, wholetext=True))
    return files.unionByName(empty_files(spark, path))


# Files are taken whatever their age: a late file must still load. The
# source remembers every file name it has taken, a few bytes per file.
MAX_FILE_AGE = "36500d"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder as a stream, oldest modification time first.

    Zero-length files produce no rows in a streaming file source; see
    ``empty_files``.
    """
    reader = spark.readStream.option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _rows_from_files(reader.text(path, wholetext=True))
