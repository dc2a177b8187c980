"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockflow.session import new_run_dir


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` once to a fresh folder of the shared work folder and read it back.

    Later steps then read one fixed result, however often they run or are
    rerun. The folders stay until a retention job removes them.
    """
    path = new_run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
