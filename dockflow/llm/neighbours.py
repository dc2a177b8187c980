"""Find nearest vectors by inner product with a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.storage import saved

BLOCK_ROWS = 4096
"""Vectors of one leaf that one task scores at once; larger leaves are split."""
TREE_LEAVES = 128


@dataclass
class Forest:
    """Trees over vectors of one length. A node below 0 is a leaf, counted through all trees."""

    longest: float
    normals: list[np.ndarray] = field(default_factory=list)
    cuts: list[float] = field(default_factory=list)
    sides: list[list[int]] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    leaves: int = 0

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """With one more component that gives all vectors one length, so that near means a large inner product."""
        rest = np.maximum(self.longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def grow(self, points: np.ndarray, leaf_rows: int, draw: np.random.Generator) -> int:
        if len(points) > leaf_rows:
            for _ in range(5):
                a, b = points[draw.choice(len(points), 2, replace=False)]
                along = points @ (a - b)
                cut = float(np.median(along))
                left = along <= cut
                if 0 < left.sum() < len(points):
                    node = len(self.cuts)
                    self.normals.append((a - b) / np.linalg.norm(a - b))
                    self.cuts.append(cut / float(np.linalg.norm(a - b)))
                    self.sides.append([0, 0])
                    self.sides[node] = [self.grow(points[left], leaf_rows, draw), self.grow(points[~left], leaf_rows, draw)]
                    return node
        self.leaves += 1
        return -self.leaves

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        lifted, found = self.lifted(vectors), np.repeat(np.array([self.roots]), len(vectors), axis=0)
        normals, cuts, sides = np.array(self.normals), np.array(self.cuts), np.array(self.sides)
        for tree in range(len(self.roots)):
            while (inner := np.flatnonzero(found[:, tree] >= 0)).size:
                node = found[inner, tree]
                right = np.einsum("ij,ij->i", lifted[inner], normals[node]) > cuts[node]
                found[inner, tree] = sides[node, right.astype(int)]
        return found

    def search(self, queries: np.ndarray, most_leaves: int) -> list[list[int]]:
        """Each query's most promising leaves: one queue over all trees, by the least margin on the way."""
        if not self.cuts:
            return [self.roots for _ in queries]
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        margins = lifted @ np.array(self.normals).T - np.array(self.cuts)
        found = []
        for margin in margins:
            queue, leaves = [(0.0, root) for root in self.roots], []
            while queue and len(leaves) < most_leaves:
                miss, node = heapq.heappop(queue)
                while node >= 0:
                    right = bool(margin[node] > 0)
                    heapq.heappush(queue, (max(miss, abs(margin[node])), self.sides[node][not right]))
                    node = self.sides[node][right]
                leaves.append(node)
            found.append(leaves)
        return found


def fit_forest(vectors: np.ndarray, trees: int, leaf_rows: int, seed: int = 11) -> Forest:
    forest, draw = Forest(float(np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0)))), np.random.default_rng(seed)
    points = forest.lifted(vectors)
    forest.roots = [forest.grow(points, leaf_rows, draw) for _ in range(trees)]
    return forest


def leaves_for_recall(places: DataFrame, forest: Broadcast[Forest], count: int, recall: float, trials: int = 200) -> int:
    """How many leaves a query must visit to find the share ``recall`` of its ``count`` nearest.

    Up to ``trials`` queries of ``places`` (place, vector, is_query) are
    compared with every vector. Where their true neighbours lie in the order
    of the search tells how far it has to go.
    """
    drawn = places.where("is_query").select("place", "vector").orderBy(F.xxhash64("place", F.lit("trial"))).limit(trials).toPandas()
    if drawn.empty:
        return 1
    asking, names = np.stack(drawn["vector"]).astype(np.float64), drawn["place"].to_numpy()

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"trial": [], "score": [], "vector": []})
        for frame in (f for f in frames if len(f)):
            scores = asking @ np.stack(frame["vector"]).astype(np.float64).T
            scores[names[:, None] == frame["place"].to_numpy()] = -np.inf
            top = np.argsort(-scores, axis=1)[:, :count]
            found = pd.DataFrame({
                "trial": np.repeat(np.arange(len(names)), top.shape[1]), "score": np.take_along_axis(scores, top, 1).ravel(), "vector": frame["vector"].to_numpy()[top.ravel()],
            })
            found = found[found["score"] > -np.inf]
            best = (pd.concat([best, found]) if len(best) else found).sort_values("score", ascending=False).groupby("trial").head(count)
        if len(best):
            yield best[["trial", "score"]].assign(leaves=list(forest.value.leaves_of(np.stack(best["vector"]).astype(np.float64))))

    found = places.select("place", "vector").mapInPandas(nearest, "trial long, score double, leaves array<long>")
    turn = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score")))
    visits = []
    for trial, group in found.withColumn("turn", turn).where(F.col("turn") <= count).toPandas().groupby("trial"):
        order = forest.value.search(asking[[int(trial)]], forest.value.leaves)[0]
        at = {leaf: k for k, leaf in enumerate(order, 1)}
        visits += [min(at[leaf] for leaf in leaves) for leaves in group["leaves"]]
    return int(np.quantile(visits, recall, method="higher")) if visits else 1


def nearest_by_product(
    table: DataFrame, is_query: Column, count: int, trees: int = 10, leaf_rows: int | None = None, recall: float = 0.95, sample_rows: int = 50_000
) -> DataFrame:
    """For each query row, the ``count`` rows with the largest inner products: query_id, rank, vec_id, score.

    ``table`` has vec_id and embedding; ``is_query`` marks the queries. A
    row isn't its own neighbour; ties go to the smaller vec_id. Embeddings
    that are null, zero, hold a null or a number that isn't finite, or have
    another length than most, take no part. Trees are fitted on at most
    ``sample_rows`` vectors, drawn by a hash of their id; every vector is
    then sent to its leaf in each tree. Leaves hold about ``leaf_rows``
    vectors, by default a ``TREE_LEAVES``-th of them all, so that what a
    query sends to leaves and gets back doesn't grow with the table; up to
    ``BLOCK_ROWS`` vectors are one leaf, and searched whole. A query visits as many leaves as
    finding the share ``recall`` of the nearest takes in this table, and
    scores everything in them exactly, in double precision.
    """
    usable = table.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("is_query")).where(
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    )
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (lengths["n"] if lengths else 0))
    # Equal vectors are searched once; of them, only the smallest ids can be among the nearest.
    firsts = usable.groupBy("vector").agg(F.min("vec_id").alias("place"), F.max("is_query").alias("is_query"))
    places = saved(firsts, "vectors")
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = usable.distinct().withColumn("turn", turn).where(F.col("turn") <= count + 1).join(places.select("vector", "place"), "vector")
    members = members.groupBy("place").agg(F.collect_list("vec_id").alias("ids"))

    total = places.count()
    sample = places.select("vector").orderBy(F.xxhash64("place")).limit(sample_rows).toArrow().column(0).combine_chunks()
    points = np.asarray(sample.flatten()).astype(np.float64).reshape(len(sample), -1) if len(sample) else np.zeros((0, 0))
    if leaf_rows is None:
        leaf_rows = total if total <= BLOCK_ROWS else -(-total // TREE_LEAVES)
    forest = table.sparkSession.sparkContext.broadcast(fit_forest(points, trees, max(8, leaf_rows * len(points) // max(total, 1))))
    most_leaves = leaves_for_recall(places, forest, count, recall)

    def filed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f for f in frames if len(f)):
            leaves = forest.value.leaves_of(np.stack(frame["vector"]).astype(np.float64))
            for tree in range(leaves.shape[1]):
                yield frame[["place", "vector"]].assign(leaf=leaves[:, tree])

    def asked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f for f in frames if len(f)):
            for k in range(0, len(frame), 256):
                part = frame[["place", "vector"]].iloc[k : k + 256]
                yield part.assign(leaf=forest.value.search(np.stack(part["vector"]).astype(np.float64), most_leaves)).explode("leaf").astype({"leaf": "int64"})

    def scored(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or held.empty:
            return pd.DataFrame({"query": [], "place": [], "score": []})
        held = held.sort_values("place", ignore_index=True)
        matrix, names = np.stack(held["vector"]).astype(np.float64), held["place"].to_numpy()
        found = []
        for k in range(0, len(queries), 512):
            part = queries.iloc[k : k + 512]
            # One fixed order of addition, so that a pair scores alike in every leaf.
            scores = np.einsum("ik,jk->ij", np.stack(part["vector"]).astype(np.float64), matrix)
            best = np.argsort(-scores, axis=1, kind="stable")[:, : count + 1]
            found.append(pd.DataFrame({
                "query": np.repeat(part["place"].to_numpy(), best.shape[1]), "place": names[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel(),
            }))
        return pd.concat(found)

    schema = f"place long, vector {dict(usable.dtypes)['vector']}, leaf long"
    index = saved(places.mapInPandas(filed, schema), "leaves")
    blocks = index.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    held = index.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("place"), "blocks")).drop("blocks")
    queries = places.where("is_query").mapInPandas(asked, schema).join(blocks, "leaf")
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    scores = queries.groupBy("leaf", "block").cogroup(held.groupBy("leaf", "block")).applyInPandas(scored, "query long, place long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "place")
    near = scores.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count + 1)
    near = near.join(members, "place").select("query", "score", F.explode("ids").alias("vec_id"))
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= count + 1)
    asking = usable.where("is_query").select("vector", F.col("vec_id").alias("query_id")).join(places.select("vector", F.col("place").alias("query")), "vector")
    mine = asking.select("query_id", "query").join(near.drop("rank"), "query").where("vec_id != query_id")
    ranked = mine.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
