"""Repeat or drop whole documents so that each source gets its share of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.running import running_totals
from dockflow.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
OFFSETS = 16
"""Offsets drawn per source; the one that comes nearest to the target counts."""


def text_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Add ``target`` to one row per ``source`` and ``source_size``.

    Sources take ``weights`` in turn, by code point, null last. They share
    the total size by weight; a target stops at ``most_copies`` times its
    source's size, and the excess is shared again by weight.
    """
    numbered = running_totals(sizes.withColumn("one", F.lit(1).cast("long")), [F.col("source").asc_nulls_last()], ["one"], "source-order")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("one_before") % len(weights) + 1).cast("int"))
    weighted = saved(numbered.select("source", "source_size", turn.cast("double").alias("weight")), "source-weights")
    full = F.col("source_size") * F.lit(float(most_copies))
    level, stopped = 0.0, -1
    while True:
        # Each pass stops more sources, so this ends; nearly always after a few.
        over = full <= F.col("weight") * level
        total, capped, open_weight, count = weighted.agg(
            F.sum("source_size"), F.sum(F.when(over, full)), F.sum(F.when(~over, F.col("weight"))), F.count_if(over)
        ).first()
        if count == stopped or not open_weight:
            break
        level, stopped = ((total or 0) - (capped or 0.0)) / open_weight, count
    return weighted.withColumn("target", F.least(full, F.col("weight") * level)).drop("weight")


def mix_sources(docs: DataFrame, weights: tuple[int, ...], most_copies: int, seed: int = 0, size: Column | None = None) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to each row of ``docs``.

    Systematic sampling: every document of a source is expected
    ``target / source_size`` times. From short to long texts, these
    expectations are summed up, starting at one random offset (of
    ``OFFSETS`` draws, the one that ends nearest to the target), and a
    document is taken once for each whole number that its step crosses. So
    no document is taken more than ``most_copies`` times, and equal
    lengths are thinned evenly. ``size`` defaults to the words of
    ``text``, 0 for null; a source without any
    words has target 0 and is not taken. The same rows and ``seed`` give the
    same copies; columns of the added names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    sized = docs.select(*kept, (text_words(F.col("text")) if size is None else size).alias("size"), F.lit(1).cast("long").alias("mix_row"))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    ranked = running_totals(sized, order, ["mix_row"], "mixing")
    sources = ranked.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("mix_row_before").alias("mix_first"))
    targets = source_targets(sources.drop("mix_first"), weights, most_copies)
    plan = targets.withColumnRenamed("source", "mix_source").join(sources.drop("source_size"), F.expr("mix_source <=> source")).drop("source")
    step = F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0)).cast("decimal(14,12)")
    place = (F.col("mix_row_before") - F.col("mix_first")).cast("decimal(18,0)")

    def copies(offset: Column) -> Column:
        # Decimals keep the steps exact, however many documents a source has.
        return (F.floor(step * (place + 1) + offset) - F.floor(step * place + offset)).cast("long")

    def draw(k: int) -> Column:
        return (F.pmod(F.xxhash64("mix_source", F.lit(seed), F.lit(k)), F.lit(1 << 20)) / F.lit(1 << 20)).cast("decimal(12,12)")

    stepped = ranked.join(plan, F.expr("source <=> mix_source"))
    tried = [F.struct(F.abs(F.sum(F.col("size") * copies(draw(k))) - F.first("target")).alias("miss"), F.lit(k).alias("k"), F.first(draw(k)).alias("offset")) for k in range(OFFSETS)]
    offsets = stepped.groupBy("mix_source").agg(F.least(*tried)["offset"].alias("offset")).withColumnRenamed("mix_source", "drawn_for")
    taken = stepped.join(offsets, F.expr("mix_source <=> drawn_for"))
    return taken.select(*kept, "size", "source_size", "target", copies(F.col("offset")).alias("copies"))
