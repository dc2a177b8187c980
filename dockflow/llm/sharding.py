"""Cut a corpus into contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.running import running_totals

ROW_OVERHEAD_BYTES = 8


def text_size(text: Column) -> Column:
    """Bytes a document takes in a shard: its UTF-8 text and the row's overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def shard_by_size(docs: DataFrame, shards: int, id_column: str = "doc_id", size: Column | None = None) -> DataFrame:
    """Add ``shard_size``, ``shard`` (from 0) and ``slot`` (place in the shard, from 0) to each row.

    Rows are taken in the order of ``id_column``, nulls last. The total size
    is divided into equal stretches, and a row belongs to the stretch that
    its middle byte lies in, so shards differ by about one row's size.
    ``size`` defaults to the size of ``text``. An empty table stays empty;
    repeated rows are placed one by one; columns of the added names are
    replaced.
    """
    sized = docs.drop("shard", "slot").withColumns({"shard_size": text_size(F.col("text")) if size is None else size, "shard_row": F.lit(1).cast("long")})
    placed = running_totals(sized, [F.col(id_column).asc_nulls_last()], ["shard_size", "shard_row"], "sharding")
    total = placed.select((F.col("shard_size_before") + F.col("shard_size")).alias("end")).agg(F.max("end").alias("shard_total"))
    middle = (2 * F.col("shard_size_before") + F.col("shard_size")).cast("decimal(38,0)")
    placed = placed.join(F.broadcast(total)).withColumn("shard_middle", middle)
    # Whole numbers keep the last rows of a very large corpus inside the last shard.
    stretch = F.expr(f"coalesce(shard_middle * {shards} div nullif(2 * shard_total, 0), 0)")
    cut = placed.withColumn("shard", F.least(stretch, F.lit(shards - 1)).cast("int"))
    firsts = cut.groupBy("shard").agg(F.min("shard_row_before").alias("shard_first"))
    return (
        cut.join(F.broadcast(firsts), "shard")
        .withColumn("slot", F.col("shard_row_before") - F.col("shard_first"))
        .select(*[c for c in docs.columns if c not in ("shard_size", "shard", "slot")], "shard_size", "shard", "slot")
    )
