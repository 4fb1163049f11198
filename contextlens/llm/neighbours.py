"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again, at the median
of their projection on a random direction. Every vector then belongs to one
leaf of each tree. A query walks all trees at once: one priority queue holds
the branches not taken yet, nearest boundary first. The leaves it reaches give
its candidates, whose inner products are worked out exactly.

A vector is stored once per tree, whatever the number of queries: a task reads a
leaf's vectors first and then streams the queries that visit it. Equal queries
are answered once.

How many leaves a query visits is settled on the sample itself: the smallest
share that finds nearly all true neighbours of sample queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contextlens.llm.blocks import saved

#: Queries compared with a leaf at once.
QUERY_BLOCK = 256
#: Matrix products of equal vectors can differ by this much, relative to the vectors' lengths.
ROUNDING = 1e-12


@dataclass(frozen=True)
class Forest:
    """``directions`` (trees, levels, dimensions), ``cuts`` (trees, inner nodes in heap order) and ``visits``,
    the leaves that a query visits in all trees together."""

    directions: np.ndarray
    cuts: np.ndarray
    visits: int

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, as (vectors, trees)."""
        trees = np.arange(len(self.cuts))
        node = np.zeros((len(vectors), len(self.cuts)), np.int64)
        for level in range(self.depth):
            heights = vectors @ self.directions[:, level].T
            node = 2 * node + 1 + (heights > self.cuts[trees, node])
        return node - (2**self.depth - 1)

    def search(self, vector: np.ndarray, visits: int | None = None) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs to visit, most promising first."""
        heights = self.directions @ vector
        queue = [(0.0, tree, 0, 0) for tree in range(len(self.cuts))]
        found: list[tuple[int, int]] = []
        while queue and len(found) < (visits or self.visits):
            far, tree, node, level = heapq.heappop(queue)
            while level < self.depth:
                margin = heights[tree, level] - self.cuts[tree, node]
                node, other = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
                level += 1
                heapq.heappush(queue, (max(far, abs(margin)), tree, other, level))
            found.append((tree, node - (2**self.depth - 1)))
        return found


def grow(sample: np.ndarray, depth: int, trees: int, k: int, recall: float, seed: int = 5) -> Forest:
    """A forest of the given depth that finds at least ``recall`` of the true neighbours in the sample."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    cuts = np.zeros((trees, 2**depth - 1))
    for tree in range(trees):
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            heights = sample @ directions[tree, level]
            for own in range(2**level - 1, 2 ** (level + 1) - 1):
                inside = heights[node == own]
                cuts[tree, own] = np.median(inside) if len(inside) else 0.0
            node = 2 * node + 1 + (heights > cuts[tree, node])
    forest = Forest(directions, cuts, trees * 2**depth)
    chosen = np.arange(0, len(sample), max(1, len(sample) // 200))
    near = sample[chosen] @ sample.T
    near[np.arange(len(chosen)), chosen] = -np.inf
    true = np.argsort(-near, axis=1, kind="stable")[:, : min(k, len(sample) - 1)]
    own_leaves = forest.leaves(sample)
    needed = []
    for query, neighbours in zip(chosen, true, strict=True):
        turn = {pair: i + 1 for i, pair in enumerate(forest.search(sample[query]))}
        needed += [min(turn[tree, leaf] for tree, leaf in enumerate(own_leaves[n])) for n in neighbours]
    visits = int(np.quantile(needed, recall, method="higher")) if needed else forest.visits
    return Forest(directions, cuts, visits)


def usable(vectors: DataFrame) -> DataFrame:
    """One row per ``vec_id`` with a usable ``embedding`` (as doubles).

    Left out are null ids, and vectors that are null, empty or zero or hold a null, infinite or
    not-a-number component. Of rows with the same id the smallest vector stays, and only vectors of
    the commonest length can be compared.
    """
    value = F.col("embedding").cast("array<double>")
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select("vec_id", value.alias("embedding")).where("vec_id is not null and size(embedding) > 0")
    rows = rows.where(fine & F.exists("embedding", lambda x: x != 0))
    width = rows.groupBy(F.size("embedding").alias("w")).count().orderBy(F.desc("count"), "w").first()
    if width:
        rows = rows.where(F.size("embedding") == width["w"])
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(ids: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and inner products of its ``k`` nearest vectors, nearest first, ties by place in ``ids``."""
    longest = np.sqrt((own**2).sum(axis=1).max())
    for first in range(0, len(queries), QUERY_BLOCK):
        block = queries[first : first + QUERY_BLOCK]
        for query, rough in zip(block, block @ own.T, strict=True):
            least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
            near = np.flatnonzero(rough >= least - ROUNDING * longest * np.linalg.norm(query))
            score = (own[near] * query).sum(axis=1)
            order = np.argsort(-score, kind="stable")[:k]
            yield ids[near[order]], score[order]


def _meet(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answer queries within each leaf. Rows come leaf by leaf, the vectors (``asks`` 0) before the queries."""
    cell: tuple[int, int] | None = None
    indexed: list[pa.RecordBatch] = []
    own: tuple[np.ndarray, np.ndarray] | None = None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("tree", "leaf", "asks")])
        changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for first, last in pairwise([0, *changes, batch.num_rows] if batch.num_rows else []):
            part = batch.slice(first, last - first)
            tree, leaf, asks = keys[:, first]
            if cell != (tree, leaf):
                cell, indexed, own = (tree, leaf), [], None
            if not asks:
                indexed.append(part)
            elif indexed:
                if own is None:
                    own = np.concatenate([x.column("vec_id").to_numpy() for x in indexed]), np.concatenate([_matrix(x.column("embedding")) for x in indexed])
                near, score = zip(*_best(*own, _matrix(part.column("embedding")), k), strict=True)
                lists = [pa.array(near, pa.list_(pa.int64())), pa.array(score, pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), *lists], names=["asked", "near", "score"])


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 3, leaf: int = 4096, sample: int = 16_000, recall: float = 0.96
) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` nearest vectors of each query, its own id left out.

    Both tables hold ``vec_id, embedding`` as from ``usable``. The forest is grown on up to ``sample``
    vectors; every vector is indexed and every query answered. Equal scores go to the smaller id. Of
    equal vectors only the ``k + 1`` smallest ids can be among the nearest, so only those go on.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("embedding").orderBy("vec_id")
    kept = vectors.select("vec_id", "embedding", F.row_number().over(same).alias("_n")).where(F.col("_n") <= k + 1)
    kept = saved(kept.drop("_n"), "indexed-vectors")
    count = kept.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toPandas()["embedding"]
    depth = max(0, int(np.ceil(np.log2(count / leaf))))
    shared = spark.sparkContext.broadcast(grow(np.stack(drawn.to_list()), depth, trees, k, recall))
    cell = "tree int, leaf int, asks int, vec_id long, embedding array<double>"

    def cells(batch: pa.RecordBatch, tree: np.ndarray, leaf_: np.ndarray, row: np.ndarray, asks: int) -> pa.RecordBatch:
        rows = batch.select(["vec_id", "embedding"]).take(pa.array(row))
        keys = [pa.array(x, pa.int32()) for x in (tree, leaf_, np.full(len(row), asks))]
        return pa.RecordBatch.from_arrays([*keys, *rows.columns], names=["tree", "leaf", "asks", "vec_id", "embedding"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = shared.value.leaves(_matrix(batch.column("embedding")))
            row, tree = map(np.ravel, np.indices(leaves.shape))
            yield cells(batch, tree, leaves.ravel(), row, 0)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(first, QUERY_BLOCK)
                visits = [(tree, own, row) for row, v in enumerate(_matrix(part.column("embedding"))) for tree, own in shared.value.search(v)]
                yield cells(part, *np.array(visits, np.int64).T, 1)

    def merge(parts: pa.Table) -> pa.Table:
        ids, score = (parts[c].combine_chunks().flatten().to_numpy() for c in ("near", "score"))
        ids, first = np.unique(ids, return_index=True)
        order = np.argsort(-score[first], kind="stable")[: k + 1]
        return pa.table({"asked": parts["asked"][:1], "near": [ids[order]], "score": [score[first][order]]})

    distinct = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding")
    met = kept.mapInArrow(index, cell).unionByName(distinct.mapInArrow(ask, cell)).repartition("tree", "leaf")
    found = "asked long, near array<long>, score array<double>"
    parts = met.sortWithinPartitions("tree", "leaf", "asks", "vec_id").mapInArrow(lambda batches: _meet(batches, k + 1), found)
    answers = parts.groupBy("asked").applyInArrow(merge, found)

    # Each query gets the answer to its vector, without itself.
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding").join(distinct.withColumnRenamed("vec_id", "asked"), "embedding")
    others = F.filter(F.arrays_zip("near", "score"), lambda x: x["near"] != F.col("query_id"))
    ranked = asked.select("query_id", "asked").join(answers, "asked").select("query_id", F.posexplode(F.slice(others, 1, k)).alias("_place", "_found"))
    return ranked.select("query_id", (F.col("_place") + 1).alias("rank"), F.col("_found.near").alias("vec_id"), F.col("_found.score").alias("score"))
