"""Prefix tree of conversations: how many share each beginning, and what storing it once saves.

Conversations are sorted by their turns and cut into shards. Each shard holds its part of the tree
as balanced parentheses, one pair for a node. Where a pair closes is found by the excess of opened
over closed ones, with the least excess of blocks of doubling length; it delimits the node's
subtree. Leaves are pairs without content, counted by rank, and savings are differences of a
running sum. The nodes that neighbouring shards share lie on the path between them. Every shard
counts its own part of these, so their figures add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trueup.operators.joins import sized_broadcast
from trueup.operators.lineage import materialize

#: Most turns in one shard, roughly, which bounds a task's memory.
SHARD_TURNS = 1 << 17
#: Bytes of a turn's digest in a path.
STEP = 16

_LOCAL = ("shard int, key string, parent_key string, depth int, conv_id long, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string")


class Parentheses:
    """A balanced sequence of +1 (open) and -1 (close)."""

    def __init__(self, signs: np.ndarray):
        self.half = 1 << max(1, int(len(signs)).bit_length())
        self.low = np.full(2 * self.half, np.iinfo(np.int32).max, np.int32)
        self.low[self.half:self.half + len(signs)] = np.cumsum(signs)
        size = self.half
        while size > 1:  # the least excess of two neighbouring blocks is that of the block of both
            self.low[size // 2:size] = self.low[size:2 * size].reshape(-1, 2).min(axis=1)
            size //= 2

    def excess(self, at: np.ndarray) -> np.ndarray:
        return self.low[self.half + at]

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where the pairs opened at these positions close: the first place of smaller excess."""
        goal, block = self.excess(opens) - 1, self.half + opens + 1
        todo = np.arange(len(opens))
        while len(todo):  # to the right, by the largest block that starts here
            block[todo] //= block[todo] & -block[todo]
            todo = todo[self.low[block[todo]] > goal[todo]]
            block[todo] += 1
        todo = np.flatnonzero(block < self.half)
        while len(todo):  # down to the first place within the block
            block[todo] *= 2
            block[todo] += self.low[block[todo]] > goal[todo]
            todo = todo[block[todo] < self.half]
        return block - self.half


def shard_nodes(paths: list[bytes], ids: np.ndarray, sizes: list[list[int]], left: int, right: int) -> dict:
    """Columns of _LOCAL but `shard`, for sorted conversations.

    left, right: down to which depth the first and the last path are shared with other shards
    (-1: with none). A node that later shards have too leaves it to the last of them to count the
    node itself; members and all below it are counted where they lie.
    """
    depth_of = np.array([len(p) // STEP for p in paths])
    shared = np.full(len(paths), -1)  # turns in common with the conversation before
    for r in range(1, len(paths)):
        a, b, n = paths[r - 1], paths[r], 0
        if a == b:
            n = len(a)
        else:
            while a[n:n + STEP] == b[n:n + STEP]:
                n += STEP
        shared[r] = n // STEP
    closes, opens = np.r_[0, depth_of[:-1]] - shared, depth_of - shared
    closes[0] = 0
    signs = np.repeat(np.r_[np.tile([-1, 1], len(paths)), -1].astype(np.int8),
                      np.r_[np.stack([closes, opens], 1).ravel(), depth_of[-1] + 1])
    tree = Parentheses(signs)

    at = np.flatnonzero(signs > 0)
    close = tree.find_close(at)
    depth = tree.excess(at).astype(np.int64) - 1
    n_nodes = len(at)
    row = np.repeat(np.arange(len(paths)), opens)
    last_row = np.searchsorted(np.cumsum(closes + opens), close, "right")
    members = last_row - row
    nodes_upto = np.r_[0, np.cumsum(signs > 0)]
    after = nodes_upto[close]
    # a node's parent is the latest node before it of the depth above
    by_depth = np.lexsort([depth])
    rank = depth[by_depth] * n_nodes + by_depth
    parent = by_depth[np.maximum(np.searchsorted(rank, (depth - 1) * n_nodes + np.arange(n_nodes)) - 1, 0)]
    parent[0] = -1

    counted, node = np.ones(n_nodes, bool), n_nodes - 1
    spine = []
    while node >= 0:  # the last conversation's path, upwards
        if depth[node] <= right:
            counted[node] = False
            spine.append(node)
        node = parent[node]
    spine = sorted({*spine, *range(left + 1)})

    leaves = np.r_[0, np.cumsum((np.r_[signs[1:], 1][at] < 0) & counted)]
    size = np.array([0 if d == 0 else sizes[r][d - 1] for r, d in zip(row.tolist(), depth.tolist())], np.int64)
    saved = np.r_[0, np.cumsum((members - counted) * size)]
    children = np.bincount(parent[1:][counted[1:]], minlength=n_nodes)

    same_end = np.searchsorted(np.cumsum(opens + closes), np.cumsum(opens + closes), "right")
    ends_here = depth_of[row] == depth
    texts = list(map(str, ids.tolist()))
    ends = [",".join(texts[r:e]) if here else "" for r, e, here in zip(row.tolist(), same_end[row].tolist(), ends_here.tolist())]
    # conversations with equal turns are sorted by id
    smallest = [i if here else None for i, here in zip(ids[row].tolist(), ends_here.tolist())]
    above = parent.tolist()
    for k in range(n_nodes - 1, 0, -1):
        if smallest[above[k]] is None or smallest[k] < smallest[above[k]]:
            smallest[above[k]] = smallest[k]

    keys: list[str | None] = [None] * n_nodes
    for path, nodes in ((paths[0], [k for k in spine if k <= left]), (paths[-1], [k for k in spine if not counted[k]])):
        digest, upto = hashlib.md5(), 0
        for k in nodes:
            while upto < depth[k]:
                digest.update(path[upto * STEP:(upto + 1) * STEP])
                upto += 1
            keys[k] = f"{upto}:{digest.hexdigest()}"
    return {
        "key": keys, "parent_key": [keys[p] if p >= 0 else None for p in above], "depth": depth.astype(np.int32),
        "conv_id": smallest, "parent_conv_id": [smallest[p] if p >= 0 else None for p in above], "n_convs": members,
        "n_children": children, "n_leaves": leaves[after] - leaves[:-1], "saved_tokens": saved[after] - saved[:-1], "ends": ends,
    }


def _common_turns(a: str, b: str) -> Column:
    """How many digests two paths have in common at their start; -1 if one is null."""
    n = f"least(octet_length({a}), octet_length({b})) div {STEP}"
    differs = f"array_position(transform(sequence(1, {n}), i -> substring({a}, {STEP} * i - {STEP - 1}, {STEP}) = substring({b}, {STEP} * i - {STEP - 1}, {STEP})), false)"
    return F.expr(f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN -1 WHEN {n} = 0 THEN 0 "
                  f"WHEN {differs} = 0 THEN {n} ELSE {differs} - 1 END").cast("int")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, path (STEP bytes for each turn, in order) and sizes (bytes of each turn's text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    step = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", step.alias("step")).unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
            .select(F.col("conv_id").cast("long"), F.unhex(F.array_join("steps.digest", "")).alias("path"),
                    F.col("steps.size").alias("sizes")))


def _digests(parts: DataFrame) -> DataFrame:
    """key and ends_sha256 from the `ends` of several shards, read in order in constant memory."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, some = None, hashlib.sha256(), False
        for batch in batches:
            done = []
            for k, ends in zip(batch[0].to_pylist(), batch[2].to_pylist()):
                if k != key:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state, some = k, hashlib.sha256(), False
                if ends:
                    state.update(("," * some + ends).encode())
                    some = True
            yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.string()),
                                              "ends_sha256": pa.array([d for _, d in done], pa.string())})
        if key is not None:
            yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]})

    return (parts.select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
            .mapInArrow(digest, "key string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each different beginning of conversations, from the empty one (the root) on.

    turns: conv_id, turn, role, text; turns are ordered by `turn`, null first, and those with equal
    `turn` in a fixed order of their contents. Null roles and texts read as empty, repeated rows
    are turns of their own, and rows without conv_id are left out. conversations: conv_id of more
    conversations, which may have no turns. Without any conversation there is no row.

    conv_id: the smallest member, which names the node together with depth; parent_conv_id: that
    of its parent; n_convs: members, the conversations that begin so; n_children; n_leaves:
    childless nodes in the subtree, the node included; saved_tokens: bytes of text that members of
    the subtree's nodes repeat; ends_sha256: digest of the ids of the conversations that end here.
    A conversation's turns are held together, at about 50 bytes each.
    """
    paths = materialize(_paths(turns, turns.select("conv_id").limit(0) if conversations is None else conversations))
    count = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // shard_turns))
    placed = materialize(paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                         .withColumn("shard", F.spark_partition_id()))
    order = Window.orderBy("shard")  # one row for each shard
    edges = (placed.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .withColumn("before", F.lag("last").over(order)).withColumn("next", F.lead("first").over(order))
             .select("shard", _common_turns("before", "first").alias("left"), _common_turns("last", "next").alias("right")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        shard = pa.Table.from_batches(rows)
        number, left, right = (shard[c][0].as_py() for c in ("shard", "left", "right"))
        nodes = shard_nodes(shard["path"].to_pylist(), shard["conv_id"].to_numpy(), shard["sizes"].to_pylist(), left, right)
        nodes["shard"] = np.full(len(nodes["depth"]), number, np.int32)
        names = [c.split()[0] for c in _LOCAL.split(", ")]
        types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
        table = pa.Table.from_pydict({n: pa.array(nodes[n], types[c.split()[1]]) for n, c in zip(names, _LOCAL.split(", "))})
        yield from table.to_batches(max_chunksize=10_000)

    local = materialize(placed.join(F.broadcast(edges), "shard").mapInArrow(build, _LOCAL))
    split = local.where("key IS NOT NULL")
    spine = materialize(split.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    names = spine.select("key", F.col("conv_id").alias("_parent"))
    # every shard has its own copy of the names it needs, so a parent of many nodes is no hot key
    copies = sized_broadcast(materialize(split.select("shard", "key").join(names, "key")
                                         .select("shard", F.col("key").alias("parent_key"), "_parent")))
    whole = (local.where("key IS NULL").join(copies, ["shard", "parent_key"], "left")
             .withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id"))
             .withColumn("ends_sha256", F.sha2("ends", 256)))
    merged = (spine.join(_digests(split), "key")
              .join(names.select(F.col("key").alias("parent_key"), F.col("_parent").alias("parent_conv_id")), "parent_key", "left"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return whole.select(*columns).unionByName(merged.select(*columns)).withColumn("depth", F.col("depth").cast("long"))
