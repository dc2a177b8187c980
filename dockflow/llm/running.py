"""Running totals over a whole table in a given order, without one task seeing it whole."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.storage import saved


def _partition_totals(values: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, so_far = TaskContext.get().partitionId(), dict.fromkeys(values, 0)
        for batch in batches:
            added = {"part": np.full(len(batch), part)}
            for name in values:
                column = batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)
                ends = so_far[name] + np.cumsum(column)
                added[f"{name}_before"] = ends - column
                so_far[name] = int(ends[-1]) if len(ends) else so_far[name]
            yield pa.record_batch([*batch.columns, *(pa.array(a, pa.int64()) for a in added.values())], [*batch.schema.names, *added])

    return add


def running_totals(rows: DataFrame, order: list[Column], values: list[str], name: str) -> DataFrame:
    """Add ``<value>_before`` for each of ``values``: its sum over all rows that come earlier in ``order``.

    ``values`` are long columns without nulls. Rows are range-partitioned by
    ``order``, so end ``order`` with a unique column if many rows may tie.
    Partitions are totalled on their own and stored; only their totals, one
    row per partition, are then summed in turn.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = T.StructType([*rows.schema.fields, *(T.StructField(n, T.LongType()) for n in ("part", *(f"{v}_before" for v in values)))])
    placed = saved(ordered.mapInArrow(_partition_totals(values), schema), name)
    totals = placed.groupBy("part").agg(*(F.sum(v).alias(f"{v}_total") for v in values))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", *(F.coalesce(F.sum(f"{v}_total").over(earlier), F.lit(0)).alias(f"{v}_offset") for v in values))
    moved = {f"{v}_before": F.col(f"{v}_before") + F.col(f"{v}_offset") for v in values}
    return placed.join(F.broadcast(offsets), "part").withColumns(moved).drop("part", *(f"{v}_offset" for v in values))
