"""Turn a folder of raw documents into sharded training data, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with their columns; the last one adds each row's shard and slot. ``folder``
holds the tables that stages need besides the documents: ``labels`` and
``benchmark``. Documents may have any further columns, whatever their names.
An empty table stays empty in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import mixing, phrases, quality, sharding, similar
from dockflow.llm.queries import KEEP_SCORE, MOST_COPIES, SHARDS, SOURCE_WEIGHTS, held_out, read
from dockflow.llm.storage import saved

KEY = "pipeline_row_key"
ADDED = ("shard_size", "shard", "slot")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that only rows equal in id and text share, so that null and repeated ids do no harm."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def _searched(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col(KEY).alias("doc_id"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network doesn't take for good text.

    It learns from labels outside the held-out quarter. Null texts are scored
    like empty ones; equal texts share their fate.
    """
    network = quality.train_quality(docs, read(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return docs.where(quality.quality_score(network, F.col("text")) >= KEEP_SCORE)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones, and one of rows equal in id and text.

    Texts without words are similar to nothing and stay.
    """
    keyed = _keyed(docs)
    groups = similar.similar_documents(_searched(keyed)).groupBy(F.col("doc_id").alias(KEY))
    groups = groups.agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    # Only rows that repeat or go are listed, so that the texts of all others can stay where they are.
    listed = saved(groups.where(f"first != {KEY} or rows > 1"), "similar-rows")
    single = keyed.join(listed.select(KEY), KEY, "left_anti")
    repeated = keyed.join(listed.where(f"first = {KEY}").select(KEY), KEY, "left_semi").dropDuplicates([KEY])
    return single.unionByName(repeated).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten successive words of a benchmark item, or a whole shorter one. Null texts stay."""
    keyed = _keyed(docs)
    matches = phrases.phrase_matches(_searched(keyed), read(spark, folder, "benchmark"))
    return keyed.join(matches.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source gets its share; a null source is one of its own."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    mixed = mixing.mix_sources(rows, SOURCE_WEIGHTS, MOST_COPIES, size=mixing.text_words(F.col("row.text"))).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the corpus into contiguous shards of nearly equal bytes, by doc_id, nulls last.

    Adds ``shard_size``, ``shard`` and ``slot``, in place of columns of these names.
    """
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    placed = sharding.shard_by_size(rows, SHARDS, size=sharding.text_size(F.col("row.text")))
    return placed.select(*(F.col(f"row.{c}") for c in docs.columns if c not in ADDED), *ADDED)


STAGES = [
    ("quality", keep_good),
    ("similar", keep_one_of_similar),
    ("decontaminate", drop_contaminated),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored before the next stage reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
