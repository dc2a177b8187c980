"""Corpus jobs over a folder of tables: each takes (spark, folder) and covers the whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import archives, copies, lines, mixing, neighbours, phrases, privacy, quality, sharding, similar, token_counts
from dockflow.session import table_path

KEEP_SCORE = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SHARDS = 24


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, kept from training to measure it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def count_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 512."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_counts.token_counts(read(spark, folder, "documents"), file.read(), limit=512)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good text, learned from labelled documents outside the held-out quarter."""
    docs = read(spark, folder, "documents")
    network = quality.train_quality(docs, read(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to packaged archives and read back, equal pages stored once."""
    return archives.archive_pages(spark, read(spark, folder, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def group_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same word sequences."""
    return similar.similar_documents(read(spark, folder, "documents"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies, and which document of each is kept."""
    return copies.near_copies(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_by_product(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that earlier documents already hold, up to small differences."""
    return lines.without_repeated_lines(read(spark, folder, "documents"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2 and 1 in turn."""
    light = read(spark, folder, "documents").select("doc_id", "source", mixing.text_words(F.col("text")).alias("words"))
    mixed = mixing.mix_sources(light, SOURCE_WEIGHTS, MOST_COPIES, size=F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten successive words of a benchmark item, and how many of their words do."""
    found = phrases.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with a digest of the places found by form."""
    found = privacy.personal_data(read(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = (F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in privacy.KINDS)
    return found.select("doc_id", *counts, F.sha2(joined("spans"), 256).alias("base_sha256"), joined(F.concat("spans", "name_spans")).alias("spans"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in 24 contiguous shards of nearly equal bytes."""
    text = F.col("text")
    light = read(spark, folder, "documents").select("doc_id", sharding.text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.shard_by_size(light, SHARDS, size=F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
