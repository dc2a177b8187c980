"""Typed scans of tables in a folder, or of an SQL database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.schemas import TABLES, conform


def load_table(spark: SparkSession, root: str, name: str, kind: str = "parquet") -> DataFrame:
    """Scan table ``name`` (``<root>/<name>.<kind>``) with its declared types.

    ``kind`` is ``parquet``, ``csv`` (with a header line) or ``json`` (one
    object per line).

    Columns are selected and cast to the declared schema, so later column
    pruning and filters reach the Parquet scan unchanged.
    """
    path = f"{root}/{name}.{kind}"
    if kind == "json":
        return spark.read.schema(TABLES[name]).json(path)
    return conform(spark.read.csv(path, header=True) if kind == "csv" else spark.read.parquet(path), TABLES[name])


# Column each large table is split on for parallel JDBC reads.
JDBC_SPLIT_COLUMNS = {"station_status": "stamp", "status_report": "stamp", "trips": "starttime"}


def jdbc_read_options(name: str, bounds=None, partitions: int | None = None) -> dict[str, str]:
    """Options for reading table ``name`` over JDBC.

    Large tables with ``bounds`` (two wall times) and ``partitions`` are read
    by that many parallel queries, each over one time range of the split
    column; small tables are read by one query.
    """
    options = {"dbtable": name, "fetchsize": "10000"}
    split = JDBC_SPLIT_COLUMNS.get(name)
    if split and bounds and partitions and partitions > 1:
        low, high = (str(b) for b in bounds)
        options.update(
            partitionColumn=split, lowerBound=low, upperBound=high, numPartitions=str(partitions)
        )
    return options


def load_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                    bounds=None, partitions: int | None = None) -> DataFrame:
    """Typed scan of table ``name`` from an existing SQL database, to migrate it.

    Needs the database's JDBC driver on the classpath. Unsigned and string
    columns are cast to the declared schema, as ``load_table`` does.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in {**(properties or {}), **jdbc_read_options(name, bounds, partitions)}.items():
        reader = reader.option(key, value)
    return conform(reader.load(), TABLES[name])
