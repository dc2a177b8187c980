"""Find near copies among documents by branching them on shared minwise tokens.

A document's minwise tokens are the n-grams that come first in ``TOKENS``
random orders; two documents share each with a chance equal to their
similarity. A tree starts with one token, which deals all documents into
nodes. Small nodes are compared exhaustively on their whole n-gram sets. Large
ones branch again, on the tokens that a node picks for all its documents, so
that unlike documents part soon. Independent trees are repeated until hardly
any similar pair can have been missed.

A family of thousands of near copies would stay together in every branch. So
large nodes are also cut into pieces that all hold one common leader: whoever
resembles it, or another member of the piece, is linked at once. From then on
only the documents outside a node's largest family count for its size, and
once they are few, each is compared with the whole node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components
from dockflow.llm.storage import saved
from dockflow.llm.words import mix, shingle_sets

WIDTH = 4
ALIKE = 80
"""Percent of all n-grams of two documents that both must have."""
TOKENS = 32
ROUNDS = (2, 4, 6)
"""Trees started in each round. A pair at the least similarity is missed by one tree with a chance of a half at most, even in deep nodes: by all twelve, once in 4,000."""
PIECE_SETS = 200
STRAYS = 1000
GRAMS = 2_000_000
"""A node is small if no more sets than ``STRAYS``, with no more n-grams than this, are outside its largest family."""
COLUMNS = 8192

_MULTIPLIERS = np.random.default_rng(80).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minwise_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """One row of tokens per set of hashes; sets must not be empty."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    together = np.concatenate(sets)
    return np.stack([np.minimum.reduceat(together * m, starts) >> np.uint64(32) for m in _MULTIPLIERS], 1).astype(np.uint32)


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One hash per set."""
    sums = np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)
    return mix(sums).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, hash and tokens of each document's set."""
    for batch in batches:
        sets = list(shingle_sets(batch.column(1), WIDTH))
        sizes = np.array([len(s) for s in sets], np.int64)
        filled = [s for s in sets if len(s)]
        tokens = minwise_tokens(filled).view(np.int32) if filled else np.zeros((0, TOKENS), np.int32)
        ends = np.cumsum([0, *(TOKENS * (sizes > 0))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.ravel()))
        yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(_set_keys(sets)), lists], ["doc_id", "n", "set_key", "tokens"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(0), WIDTH))
        yield pa.record_batch([pa.array(_set_keys(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_key", "grams"])


def common_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two different ones of ``sets`` share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    together = np.concatenate(sets)
    order = np.argsort(together, kind="stable")
    together, owner = together[order], owner[order]
    fresh = np.append(True, together[1:] != together[:-1])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(fresh[shared]) - 1
    found = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        span = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[span], column[span] - first] = 1
        found += holds @ holds.T
    return found


def _links(keys: np.ndarray, labels: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Compare all sets of a node and link each to the smallest label it reaches through similar ones."""
    sizes = np.array([len(s) for s in sets])
    common = common_grams(sets)
    alike = 100 * common >= ALIKE * (sizes[:, None] + sizes - common)
    np.fill_diagonal(alike, False)
    a, b = np.nonzero(alike)
    reach, before = labels.copy(), None
    while before is None or (reach != before).any():
        before = reach.copy()
        np.minimum.at(reach, a, before[b])
    linked = alike.any(1)
    yield from zip(keys[linked].tolist(), reach[linked].tolist(), strict=True)


def _compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes come one after the other; each is compared when its last set has come."""

    def links() -> Iterator[tuple[int, int]]:
        held, node = [], None
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            for at, key, label, grams in zip(*columns, strict=True):
                if at != node and held:
                    yield from flush(held)
                    held = []
                node = at
                held.append((key, label, np.frombuffer(grams, np.uint64)))
        if held:
            yield from flush(held)

    def flush(held: list[tuple]) -> Iterator[tuple[int, int]]:
        keys, labels, sets = zip(*held, strict=True)
        return _links(np.array(keys), np.array(labels), list(sets)) if len(held) > 1 else iter(())

    found = np.array(list(links()), np.int64).reshape(-1, 2)
    yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def _branches(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Deal the sets of each node into nodes below it, by one token or, in every other node, by each of two.

    The largest family only takes the first way, so that it isn't copied on and on.
    """
    token = lambda i: F.pmod(F.xxhash64("node", F.lit(i)), F.lit(TOKENS)).cast("int")
    below = lambda i: F.xxhash64("node", F.lit(i), F.element_at("tokens", token(i) + 1))
    both = F.when((F.pmod(F.xxhash64("node", F.lit(2)), F.lit(2)) == 0) & F.col("stray"), F.array(below(0), below(1))).otherwise(F.array(below(0)))
    return nodes.select("node", "set_key", "stray").join(sets.select("set_key", "tokens"), "set_key").select("set_key", F.explode(both).alias("node"))


def _mixed_nodes(nodes: DataFrame) -> DataFrame:
    """Those of ``nodes`` (node, set_key, n, label) that hold more than one label, with what each set is there."""
    family = nodes.groupBy("node", "label").agg(F.count("*").alias("sets"), F.sum("n").alias("grams"), F.min("set_key").alias("leader"))
    about = family.groupBy("node").agg(F.sum("sets").alias("sets"), F.sum("grams").alias("grams"), F.count("*").alias("labels"), F.max(F.struct("sets", "label", "leader", "grams")).alias("largest"))
    strays, stray_grams = F.col("sets") - F.col("largest.sets"), F.col("grams") - F.col("largest.grams")
    small = ((strays <= STRAYS) & (stray_grams <= GRAMS)) | (F.col("sets") == 2)
    by_count = F.when(small, F.col("largest.sets") / F.greatest(F.lit(PIECE_SETS), strays)).otherwise(F.col("sets") / PIECE_SETS)
    pieces = F.when(F.col("sets") == 2, 1).otherwise(F.greatest(F.ceil(by_count), F.ceil(F.col("grams") / GRAMS)))
    about = about.where("labels > 1").select("node", "largest", small.alias("small"), pieces.alias("pieces"))
    told = nodes.join(about, "node").withColumns({"stray": F.col("label") != F.col("largest.label"), "leads": F.col("set_key") == F.col("largest.leader")})
    return told.drop("largest", "n")


def similar_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that tie each of ``sets`` (set_key, first_id, n, tokens) to all similar ones, directly or through others.

    ``docs`` (doc_id, text) has the text of each first_id.
    """
    starts = F.explode(F.array(*(F.struct(F.lit(t).alias("tree"), F.xxhash64(F.lit(t), F.element_at("tokens", t + 1)).alias("node")) for t in range(sum(ROUNDS)))))
    roots = sets.select("set_key", starts.alias("start")).select("set_key", "start.*")
    met = roots.groupBy("node").agg(F.count("*").alias("sets")).where("sets > 1").select("node")
    roots = saved(roots.join(met, "node", "left_semi"), "tree-roots")
    open_ids = sets.join(roots, "set_key", "left_semi").select("first_id").distinct()
    texts = docs.join(open_ids, F.expr("doc_id <=> first_id"), "left_semi").select("text")
    whole = saved(texts.mapInArrow(_whole_sets, "set_key long, grams binary").dropDuplicates(["set_key"]), "open-sets")
    sizes = sets.select("set_key", "n")

    links, labels, below, begun = [], None, None, 0
    for trees in chain(ROUNDS, iter(int, 1)):
        nodes = roots.where(F.col("tree").between(begun, begun + trees - 1)).select("set_key", "node") if trees else None
        begun += trees
        if below is not None:
            nodes = below if nodes is None else nodes.unionByName(below)
        if nodes is None:
            break
        nodes = nodes.join(sizes, "set_key")
        nodes = nodes.withColumn("label", F.col("set_key")) if labels is None else nodes.join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
        mixed = saved(_mixed_nodes(nodes), "tree-nodes")
        everywhere = F.col("leads") | (F.col("small") & F.col("stray"))
        piece = F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).otherwise(F.array(F.pmod(F.xxhash64("set_key", "node"), "pieces")))
        dealt = mixed.select("node", "set_key", "label", F.explode(piece).alias("piece")).select(F.xxhash64("node", "piece").alias("part"), "set_key", "label")
        compared = dealt.join(whole, "set_key").repartition("part").sortWithinPartitions("part")
        found = saved(compared.select("part", "set_key", "label", "grams").mapInArrow(_compare_nodes, "a long, b long").distinct(), "near-copies")
        links.append(found)
        labels = found if labels is None else labels.select(F.col("set_key").alias("a"), F.col("label").alias("b")).unionByName(found)
        labels = saved(labels.groupBy(F.col("a").alias("set_key")).agg(F.min("b").alias("label")), "labels")
        large = mixed.where("not small")
        below = None if large.isEmpty() else saved(_branches(large, sets), "tree-branches")
    together = links[0]
    for more in links[1:]:
        together = together.unionByName(more)
    return together


def near_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles``, ``component_id`` and ``kept``.

    A document's set holds its distinct 4-word shingles, or its whole word
    sequence if it is shorter. Two documents link if at least 80% of the
    shingles of both are common to both; ``component_id`` is the smallest
    doc_id reachable by links, and only that document is ``kept``. Texts that
    are null or have no words link with nothing. Rows without a doc_id are
    kept only where no similar row has one; texts under one doc_id are
    compared one by one.
    """
    sketches = saved(docs.select("doc_id", "text").mapInArrow(_sketches, "doc_id long, n long, set_key long, tokens array<int>"), "token-sketches")
    sets = saved(sketches.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.max("n").alias("n"), F.first("tokens").alias("tokens")), "token-sets")
    roots = connected_components(similar_sets(sets, docs.select("doc_id", "text"))).withColumnRenamed("node", "set_key")
    named = sets.select("set_key", "first_id").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    firsts = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = named.join(firsts, "root").select("set_key", "component_id")
    joined = sketches.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("set_key")).alias("set_key")).join(classes, "set_key", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.expr("doc_id <=> component_id"))
