"""Exact top-k search by inner product over sharded vectors, with a KD-tree per shard.

Each shard is split at medians along its widest dimension into leaves with tight bounding boxes,
and stored in leaf order. A block of queries visits leaves best first: the largest inner product
that a box allows bounds what its vectors can score, and leaves that can't beat a query's k-th
best score so far are skipped. That score goes on from shard to shard within a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.llm.tables import load
from trueup.operators.lineage import materialize

SHARD_ROWS = 8192
QUERY_ROWS = 512
LEAF_ROWS = 256
SCALE = 1024
#: Whole numbers up to this size are exact as doubles, and so are their sums.
_EXACT = 2.0**53


def kd_order(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows in which leaves lie together, and the leaves' bounds in it."""
    order, bounds, todo = [], [0], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf_rows:
            order.append(rows)
            bounds.append(bounds[-1] + len(rows))
            continue
        spread = points[rows].max(0) - points[rows].min(0)
        middle = len(rows) // 2
        split = rows[np.argpartition(points[rows, int(spread.argmax())], middle)]
        todo += [split[middle:], split[:middle]]
    return np.concatenate(order), np.array(bounds)


def _scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held as doubles; by integers where doubles would round."""
    largest = np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * max(1, queries.shape[1])
    if largest < _EXACT:
        return queries @ points.T
    exact = np.array([[int(x) for x in row] for row in queries], object) @ np.array(
        [[int(x) for x in row] for row in points], object).T
    return np.clip(exact, -(1 << 63), (1 << 63) - 1)


class Best:
    """The k best (score, id) of each query so far; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.found: list[list[tuple[int, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def visit(self, ids: np.ndarray, points: np.ndarray, bounds: np.ndarray) -> None:
        """Search one shard, given in leaf order."""
        low = np.minimum.reduceat(points, bounds[:-1])
        high = np.maximum.reduceat(points, bounds[:-1])
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        limit = up @ high.T + down @ low.T
        limit += np.abs(limit) * 1e-12  # rounding must not hide a leaf
        ranked = np.argsort(-limit, axis=1)
        active = np.arange(len(self.ids))
        for step in range(limit.shape[1]):
            leaves = ranked[active, step]
            open_ = limit[active, leaves] >= self.least[active]
            active, leaves = active[open_], leaves[open_]
            if not len(active):
                return
            for leaf in np.unique(leaves):
                rows = active[leaves == leaf]
                inside = slice(bounds[leaf], bounds[leaf + 1])
                scores = _scores(self.vectors[rows], points[inside])
                for row, found in zip(rows, scores, strict=True):
                    self._add(row, ids[inside], found)

    def _add(self, row: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= self.least[row]) & (ids != self.ids[row])
        if good.any():
            both = self.found[row] + list(zip((-scores[good]).tolist(), ids[good].tolist(), strict=True))
            self.found[row] = sorted(both)[:self.k]
            if len(self.found[row]) == self.k:
                self.least[row] = -self.found[row][-1][0]

    def rows(self) -> pa.RecordBatch:
        flat = [(q, i, int(-s)) for q, found in zip(self.ids.tolist(), self.found, strict=True) for s, i in found]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in flat], pa.int64()) for n in range(3)],
                                          ["query_id", "vec_id", "score"])


def _packed(vectors: DataFrame, rows: int, sort: bool) -> DataFrame:
    """Blocks of at most `rows` vectors: block (a number), ids, points and leaf bounds, as bytes."""
    count = vectors.count()
    blocks = max(1, -(-count // rows))
    numbered = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def pack(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        points = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        order, bounds = kd_order(points) if sort else (np.arange(len(ids)), np.array([0, len(ids)]))
        return pa.table({
            "block": table["block"][:1], "ids": [ids[order].tobytes()], "points": [points[order].tobytes()],
            "bounds": [bounds.tobytes()]})

    return materialize(numbered.groupBy("block").applyInArrow(
        pack, "block int, ids binary, points binary, bounds binary"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k best vectors by inner product, except itself.

    Both frames: vec_id (long) and vector (array of doubles that are whole numbers, none null).
    Shorter vectors count as if they went on with zeros. Ties go to the smaller vec_id. With fewer than k other vectors, all of them are returned; without any, or
    without queries, nothing. Repeated ids are separate vectors.
    """
    longest, shortest = vectors.agg(F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if longest is not None and (longest != shortest or longest == 0):
        full = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(max(1, longest)) - F.size("vector")))
        vectors, queries = vectors.withColumn("vector", full), queries.withColumn("vector", full)
    shards, blocks = _packed(vectors, SHARD_ROWS, True), _packed(queries, QUERY_ROWS, False)
    groups = blocks.agg(F.max("block")).first()[0]
    if groups is None:
        groups = -1
    # every shard goes to every block of queries, as a pair of a shard and a block is one piece of work
    pairs = (shards.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(max(0, groups)))))
             .join(blocks.select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("points").alias("query_points")),
                   "query_block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["query_block"] != block:
                    if best is not None:
                        yield best.rows()
                    ids = np.frombuffer(row["query_ids"], np.int64)
                    block, best = row["query_block"], Best(ids, np.frombuffer(row["query_points"]).reshape(len(ids), -1), k)
                ids = np.frombuffer(row["ids"], np.int64)
                best.visit(ids, np.frombuffer(row["points"]).reshape(len(ids), -1), np.frombuffer(row["bounds"], np.int64))
        if best is not None:
            yield best.rows()

    found = (pairs.repartition("query_block", F.pmod("block", F.lit(16))).sortWithinPartitions("query_block")
             .select("query_block", "query_ids", "query_points", "ids", "points", "bounds")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and `vector`: each component times SCALE, rounded down.

    Rows whose embedding is null or holds a null, infinite or undefined component are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = whole_vectors(load(spark, tables_dir, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)
