"""Join documents whose word n-grams overlap by a given Jaccard similarity, without missing a link.

Most documents are ruled out by counting: one with too many n-grams that no
other document has can't be similar to any. The others fall into clusters
that share rare n-grams, and inside a cluster the overlaps of all documents
are one sparse matrix product, taken block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components
from dockflow.llm.storage import saved
from dockflow.llm.words import mix, shingle_sets

WIDTH = 5
ALIKE = (4, 5)
"""Similarity that links two documents, as a fraction: 4/5."""
BLOCK = 512
COLUMNS = 4096
SHARE = 0.3
"""Share of the n-grams, by hash, that the first count looks at."""

BITMAP_BITS = 32768
"""Size of one bitmap that Spark's bitmap functions build."""
MOST_BITMAPS = 4096
"""16 MB in all: beyond that they only let more other rows through."""

_MISSING = f"n - ceil(n * {ALIKE[0]} / {ALIKE[1]})"
"""How many n-grams of a document may be absent from a similar one."""


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a hash of the set and the n-grams below ``SHARE``, or as many as a similar document could lack and one more."""
    below = np.uint64(int(SHARE * 2**64))
    for batch in batches:
        sets = list(shingle_sets(batch.column(1), WIDTH))
        sizes = np.array([len(s) for s in sets], np.int64)
        least = sizes - -(-sizes * ALIKE[0] // ALIKE[1]) + 1
        low = [s[: max(int(np.searchsorted(s, below)), k)] for s, k in zip(sets, least.tolist(), strict=True)]
        keys = mix(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64) + sizes.astype(np.uint64)).view(np.int64)
        ends = np.cumsum([0, *map(len, low)])
        grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*low, np.zeros(0, np.uint64)]).view(np.int64)))
        yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(keys), grams], ["doc_id", "n", "set_key", "grams"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(1), WIDTH))
        ends = np.cumsum([0, *map(len, sets)])
        grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))
        yield pa.record_batch([batch.column(0), pa.array(np.diff(ends)), grams], ["set_key", "n", "grams"])


def overlaps(grams: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Common n-grams of each document in ``rows`` with each in ``columns``: an incidence matrix times its transpose, by column blocks."""
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    names, place, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = times[place] > 1
    owner, place = owner[shared], np.unique(place[shared], return_inverse=True)[1]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    found = np.zeros((len(rows), len(columns)), np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, COLUMNS):
        span = slice(*np.searchsorted(place, [first, first + COLUMNS]))
        incidence = np.zeros((len(grams), COLUMNS), np.float32)
        incidence[owner[span], place[span] - first] = 1
        found += incidence[rows] @ incidence[columns].T
    return found


def _block_links(frame: pd.DataFrame) -> pd.DataFrame:
    """Of each cluster in ``frame``: every document's number of links, and one link towards the smallest it reaches here."""
    found = []
    for _, part in frame.groupby("cluster"):
        keys, sizes = part["set_key"].to_numpy(), part["n"].to_numpy()
        blocks = part["block"].to_numpy()
        rows, columns = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
        common = overlaps([np.asarray(g) for g in part["grams"]], rows, columns)
        alike = common * (ALIKE[0] + ALIKE[1]) >= ALIKE[0] * (sizes[rows][:, None] + sizes[columns])
        if part["low"].iloc[0] == part["high"].iloc[0]:
            np.fill_diagonal(alike, False)
            links = np.bincount(rows, alike.sum(1), len(part))
        elif blocks.min() == blocks.max():
            continue  # the other block is empty
        else:
            links = np.bincount(rows, alike.sum(1), len(part)) + np.bincount(columns, alike.sum(0), len(part))
        reach = keys.copy()
        a, b = (side[i] for side, i in zip((rows, columns), np.nonzero(alike), strict=True))
        while True:
            before = reach.copy()
            np.minimum.at(reach, a, before[b])
            np.minimum.at(reach, b, before[a])
            if (reach == before).all():
                break
        found.append(pd.DataFrame({"a": keys, "b": reach, "links": links.astype(np.int64)})[links > 0])
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "links": []})


def mostly_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``listed``, and a few others: a filter of bounded size before a join that deals out wide rows."""
    bitmaps = min(MOST_BITMAPS, listed.count() * 32 // BITMAP_BITS + 1)
    place = F.pmod(F.xxhash64(key), F.lit(bitmaps * BITMAP_BITS))
    bucket, bit = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    held = listed.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    found = rows.withColumn("bucket", bucket).join(F.broadcast(held), "bucket").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return found.select(rows.columns)


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles``, ``component_id`` and ``n_links``.

    A document's set holds its distinct 5-word shingles, or its whole word
    sequence if it is shorter. Two documents link if their sets' Jaccard
    similarity is at least 0.8; ``component_id`` is the smallest doc_id
    reachable by links, ``n_links`` the number of other sets linked. Texts
    that are null or have no words link with nothing and keep their own id.
    """
    sketches = saved(docs.select("doc_id", "text").mapInArrow(_sketches, "doc_id long, n long, set_key long, grams array<long>"), "sketches")
    sets = saved(sketches.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.max("n").alias("n")), "sets")

    # An n-gram held by one set only has the same smallest and largest set key.
    grams = sketches.select("set_key", F.explode("grams").alias("gram"))
    holders = grams.groupBy("gram").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last_key"))
    alone = holders.where("set_key = last_key").groupBy("set_key").agg(F.count("*").alias("own"))
    open_sets = sets.join(alone, "set_key", "left").where(f"coalesce(own, 0) <= {_MISSING}")
    # Stored, their size is known before the join, so that Spark deals out all texts only if they are many.
    open_sets = saved(open_sets.select(F.col("first_id").alias("doc_id"), "set_key"), "open-sets")

    # Each set has one doc_id here, by which the rows are dealt already.
    texts = mostly_listed(docs.select("doc_id", "text"), open_sets, "doc_id").join(open_sets, "doc_id").dropDuplicates(["doc_id", "set_key"])
    whole = saved(texts.select("set_key", "text").mapInArrow(_whole_sets, "set_key long, n long, grams array<long>"), "shingles")
    grams = whole.select("set_key", "n", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    by_set = Window.partitionBy("set_key")
    ranked = grams.join(common, "gram").withColumns({"rank": F.row_number().over(by_set.orderBy("sets", "gram")), "shared": F.count("*").over(by_set)})
    # Two similar sets share at least one of these: their rarest n-grams, counting those that no other set has.
    rare = saved(ranked.where(f"rank <= {_MISSING} + 1 - (n - shared)").select("set_key", "gram"), "rare-shingles")
    leaders = rare.groupBy("gram").agg(F.min("set_key").alias("b"))
    clusters = connected_components(rare.join(leaders, "gram").select(F.col("set_key").alias("a"), "b"))

    clusters = saved(clusters.select(F.col("node").alias("set_key"), F.col("root").alias("cluster")), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = whole.join(clusters.join(blocks, "cluster"), "set_key").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    bundles = max(1, clusters.count() // BLOCK)
    bundle = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bundles))).otherwise(F.col("cluster"))
    paired = paired.select("cluster", "set_key", "n", "grams", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), bundle.alias("bundle"))
    links = saved(paired.groupBy("bundle", "low", "high").applyInPandas(_block_links, "a long, b long, links long"), "block-links")

    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "set_key")
    named = sets.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    firsts = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    counts = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("n_links"))
    classes = named.join(firsts, "root").join(counts, "set_key", "left").select("set_key", "component_id", "n_links")
    joined = sketches.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("set_key")).alias("set_key")).join(classes, "set_key", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
