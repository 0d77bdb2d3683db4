"""Groups of similar texts: an exact Jaccard join of word shingles, built for very uneven sets.

Equal sets are joined first and count as one. Small sets are linked by enumerating subsets: two of
them are similar exactly when they share a subset of a fixed size. For large sets that would be too
many, and common parts are looked for instead. First an index of all shingles, cut into ranges,
counts how many shingles of each text occur in any other one; a text with too few of them has no
partner and is done. The other sets are cut into more parts than similar ones may differ in, so these
have whole parts in common, which texts that merely share a passage seldom do. Sets with a common
part, directly or through others, form a cluster, and its pairs are compared in blocks.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.llm.components import connected_components
from trueup.llm.shingles import mix, shingle_sets
from trueup.llm.tables import load
from trueup.operators.joins import sized_broadcast
from trueup.operators.lineage import materialize

#: Near copies, unless asked otherwise: five-word shingles, 80 per cent in common.
WORDS, PERCENT = 5, 80
#: Shingles in one range of the index, which one task holds.
RANGE_SHINGLES = 1 << 21
#: Texts whose shingles a task holds at once; for the index, their numbers are kept in 16 bits.
HELD_TEXTS = 2048
#: Sets are cut alike in ranges of sizes, each so many times as wide as its lower end.
SIZE_RANGE = 1.3
#: Most sets in a block, and about their most shingles, but for clusters so large that copying their sets would cost more.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20
#: Clusters of more blocks are cut again. For others that would read their texts several times to spare one copy of their sets.
WHOLE_BLOCKS = 2
#: Rows of a block that are compared with all others at once.
COMPARED_ROWS = 128
#: Shingles of more sets than this are left out when a cluster is cut again; each further cut allows so many times as many.
COMMON_SETS, COMMON_STEP = 4, 16
#: Common shingles are told by so many bits of their hashes.
COMMON_BITS = 25


def small_set_limit(percent: int) -> int:
    """Size up to which enumerating subsets costs less than scanning lists.

    A set of size s shares at least percent * s / 100 shingles with a partner, so all its subsets
    from that size on are enumerated; scanning writes each shingle to the index and once more for
    comparing.
    """
    size = 1
    while sum(comb(size + 1, left_out) for left_out in range((100 - percent) * (size + 1) // 100 + 1)) <= 2 * (size + 1):
        size += 1
    return size


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of `batches`, at most HELD_TEXTS at once."""
    return (b.slice(at, HELD_TEXTS) for b in batches for at in range(0, len(b), HELD_TEXTS))


def _sets(docs: DataFrame, words: int, key: str = "doc_id") -> DataFrame:
    """key, n_shingles and set_key of every text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_key(s)) for _, s in shingle_sets(batch[1], words)]
            yield pa.RecordBatch.from_arrays([batch[0], *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))],
                                             [key, "n_shingles", "set_key"])

    kept = docs.select(key, "text")
    return kept.mapInArrow(scan, f"{key} {kept.schema[key].dataType.simpleString()}, n_shingles long, set_key long")


def _small_links(docs: DataFrame, words: int, percent: int, limit: int) -> DataFrame:
    """a, b, partners: links that connect similar sets of at most `limit` shingles, by shared subsets.

    partners: how many texts are similar to b by this subset; a is null where b needs no link. Two
    similar sets share exactly one of the subsets, so the sum over b's rows counts each text once.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, shingles in shingle_sets(batch[0], words):
                if 0 < len(shingles) <= limit:
                    own, n = mix(shingles), len(shingles)
                    whole = own.sum(dtype=np.uint64)
                    rows.append((_set_key(shingles), n, n, int(whole.view(np.int64))))
                    if (100 - percent) * n >= 100:
                        rows += [(rows[-1][0], n, n - 1, int(part)) for part in (whole - own).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)],
                                             ["set_key", "n", "common", "part"])

    parts = docs.select("text").mapInArrow(scan, "set_key long, n long, common long, part long")
    parts = parts.groupBy("set_key", "n", "common", "part").agg(F.count(F.lit(1)).alias("copies"))
    # of the sets with a common subset, at most one is that subset itself
    hubs = parts.groupBy("common", "part").agg(
        F.count(F.lit(1)).alias("sets"), F.min("set_key").alias("first"),
        F.min(F.when(F.col("n") == F.col("common"), F.col("set_key"))).alias("itself"),
        F.sum(F.when(F.col("n") == F.col("common"), F.col("copies")).otherwise(0)).alias("equal"),
        F.sum(F.when(F.col("n") > F.col("common"), F.col("copies")).otherwise(0)).alias("larger")).where("sets > 1")
    all_similar = 100 * F.col("common") >= percent * (F.col("common") + 2)
    one_similar = 100 * F.col("common") >= percent * (F.col("common") + 1)
    partners = F.when(F.col("n") == F.col("common"), F.when(one_similar, F.col("larger")).otherwise(0)).otherwise(
        F.when(one_similar, F.col("equal")).otherwise(0) + F.when(all_similar, F.col("larger") - F.col("copies")).otherwise(0))
    return (parts.join(hubs, ["common", "part"])
            .select(F.when(all_similar, F.col("first")).when(one_similar, F.col("itself")).alias("a"), F.col("set_key").alias("b"),
                    partners.alias("partners"))
            .where("partners > 0"))


def _with_shared_shingles(docs: DataFrame, words: int, percent: int, least: int, ranges: int) -> DataFrame:
    """set_key of each set of `least` shingles or more that has `percent` per cent of them in common with other texts.

    Shingles go to ranges by their upper bits; within one, 32 more bits tell them apart, so a count
    may be too high by a few in a million, which only costs a comparison later, and so do repeated rows.
    What is shared returns to the batch of texts that it came from and is counted there, packed, so
    the index grows with the number of shingles, however many ranges there are.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _held(batches):
            sets = [s for _, s in shingle_sets(batch[0], words) if len(s) >= least]
            if not sets:
                continue
            keys, sizes = np.array([_set_key(s) for s in sets], np.int64), np.array(list(map(len, sets)), np.uint32)
            name = int(mix(keys.view(np.uint64) + np.arange(len(keys), dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64))
            shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
            part = ((shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            parts, starts = np.unique(part[order], return_index=True)
            inside = list(map(slice, starts, [*starts[1:], len(order)]))
            low, owner, first = shingles[order].astype(np.uint32), owner[order], name % len(parts)
            yield pa.RecordBatch.from_arrays([
                pa.array(parts), pa.array([name] * len(parts)),
                *(pa.array([of.tobytes() if i == first else None for i in range(len(parts))], pa.binary()) for of in (keys, sizes)),
                *(pa.array([of[i].tobytes() for i in inside], pa.binary()) for of in (owner, low)),
            ], ["part", "batch", "keys", "sizes", "owners", "shingles"])

    def count(table: pa.Table) -> pa.Table:
        owners, shingles = (np.frombuffer(b"".join(table[c].to_pylist()), of) for c, of in (("owners", np.uint16), ("shingles", np.uint32)))
        order = np.argsort(shingles)
        equal = np.diff(shingles[order]) == 0
        shared = np.empty(len(order), bool)
        shared[order] = np.r_[False, equal] | np.r_[equal, False]
        ends = np.cumsum([0, *[len(o.as_py()) // 2 for o in table["owners"]]])
        packed = pa.array([owners[a:b][shared[a:b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
        return table.select(["batch", "keys", "sizes"]).append_column("shared", packed)

    def add(table: pa.Table) -> pa.Table:
        # equal batches have one name, and then all sums are as many times too high
        sizes = sum(np.frombuffer(b, np.uint32).astype(np.int64) for b in table["sizes"].drop_null().to_pylist())
        shared = np.bincount(np.frombuffer(b"".join(table["shared"].to_pylist()), np.uint16), minlength=len(sizes))
        keys = np.frombuffer(table["keys"].drop_null()[0].as_py(), np.int64)
        return pa.table({"set_key": keys[100 * shared >= percent * sizes]})

    index = docs.select("text").mapInArrow(scan, "part int, batch long, keys binary, sizes binary, owners binary, shingles binary")
    counted = index.groupBy("part").applyInArrow(count, "batch long, keys binary, sizes binary, shared binary")
    return counted.groupBy("batch").applyInArrow(add, "set_key long").distinct()


def _common_shingles(texts: DataFrame, words: int, sets: int) -> np.ndarray:
    """A bit for each beginning of a hash, set if shingles of more than `sets` texts have it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _held(batches):
            found = [s for _, s in shingle_sets(batch[0], words)]
            if found:
                yield pa.RecordBatch.from_pydict({"shingle": (np.concatenate(found) >> np.uint64(32)).astype(np.uint32).view(np.int32)})

    counted = texts.select("text").mapInArrow(scan, "shingle int").groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"))
    found = counted.where(F.col("sets") > sets).select(F.shiftrightunsigned("shingle", 32 - COMMON_BITS).alias("bit")).distinct()
    bits = np.zeros(1 << COMMON_BITS, bool)
    bits[found.toArrow()["bit"].to_numpy()] = True
    return np.packbits(bits, bitorder="little")


def _signatures(texts: DataFrame, words: int, percent: int, least: int, common: np.ndarray, seed: int = 0) -> DataFrame:
    """signature, set_key: parts of every set of at least `least`, one of which similar sets share.

    Similar sets of at most m shingles differ in d = 2 * m * (100 - percent) / (100 + percent) of them at
    most. Cut into 2 * d + 1 parts by hash, they have more than d parts in common. So both keep one of these
    among their d + 1 largest parts, which are less likely than small ones to be shared by chance. m
    is the upper end of a range of sizes; a set also takes part in those ranges where a larger partner may be.

    `common` shingles are left out of all sets, which makes no two of them differ in more. So texts that
    merely have a widespread passage in common don't share a part with it.
    """
    ends = [least]
    while ends[-1] < 1 << 31:
        ends.append(max(ends[-1] + 1, int(SIZE_RANGE * ends[-1])))

    def parts(shingles: np.ndarray) -> Iterator[np.ndarray]:
        bit = shingles >> np.uint64(64 - COMMON_BITS)
        rare = (common[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 0
        placed = np.sort(mix(shingles[rare] ^ np.uint64(seed)))
        sums = np.r_[np.uint64(0), np.cumsum(mix(placed), dtype=np.uint64)]
        at = int(np.searchsorted(ends, len(shingles), "right")) - 1
        while percent * ends[at] <= 100 * len(shingles):
            most = 2 * (ends[at + 1] - 1) * (100 - percent) // (100 + percent)
            n = np.uint64(2 * most + 1)
            cuts = np.searchsorted(placed >> np.uint64(32), (np.arange(n + np.uint64(1), dtype=np.uint64) << np.uint64(32)) // n)
            largest = np.argsort(np.diff(cuts), kind="stable")[most:]
            yield mix(sums[cuts[largest + 1]] - sums[cuts[largest]] + mix(largest.astype(np.uint64) + np.uint64(at << 32)))
            at += 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _held(batches):
            found, keys = [], []
            for _, shingles in shingle_sets(batch[0], words):
                if len(shingles) >= least:
                    found.append(np.concatenate(list(parts(shingles))))
                    keys.append(_set_key(shingles))
            if found:
                yield pa.RecordBatch.from_pydict({"signature": np.concatenate(found).view(np.int64),
                                                  "set_key": np.repeat(keys, list(map(len, found)))})

    return texts.select("text").mapInArrow(scan, "signature long, set_key long")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    m, sizes = len(sets), list(map(len, sets))
    _, names, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    names, owner = names.astype(np.int32), np.repeat(np.arange(m, dtype=np.int32), sizes)
    out = np.zeros((m, m), np.float32)
    # shingles of many sets are multiplied as a matrix, the others are found through their lists
    often = times > max(16, m // 16)
    column = np.cumsum(often) - 1
    kept = often[names]
    rows, columns = owner[kept], column[names[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    width = max(1, (1 << 20) // m)
    for start in range(0, int(often.sum()), width):
        inside = slice(*np.searchsorted(columns, [start, start + width]))
        block = np.zeros((m, width), np.float32)
        block[rows[inside], columns[inside] - start] = 1
        for row in range(0, m, COMPARED_ROWS):
            out[row:row + COMPARED_ROWS] += block[row:row + COMPARED_ROWS] @ block.T
    few = ~often[names] & (times[names] > 1)
    names, owner = names[few], owner[few]
    order = np.argsort(names, kind="stable")
    names, owner = names[order], owner[order]
    for step in range(1, int(times[~often].max(initial=1))):
        same = names[step:] == names[:-step]
        a, b = owner[:-step][same], owner[step:][same]
        np.add.at(out, (a, b), 1)
        np.add.at(out, (b, a), 1)
    return out


def _compare(table: pa.Table, percent: int, limit: int) -> pa.Table:
    """Links among the sets of one block, or between two: enough of them to connect all that are similar.

    Rows without `a` say how many texts are similar to b; pairs of at most `limit` shingles are left to _small_links.
    """
    _, once = np.unique(table["set_key"].to_numpy(), return_index=True)  # a repeated row gives a set twice
    table = table.take(pa.array(once))
    keys, sides, copies = (table[c].to_numpy() for c in ("set_key", "side", "copies"))
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
    sizes = np.array(list(map(len, sets)))
    common, two_sides = _common(sets), len(np.unique(sides)) > 1
    partners, root, links = np.zeros(len(sets), np.int64), np.arange(len(sets)), []
    for start in range(0, len(sets), COMPARED_ROWS):
        rows = slice(start, start + COMPARED_ROWS)
        similar = (100 + percent) * common[rows].astype(np.int64) >= percent * (sizes[rows, None] + sizes)
        if two_sides:
            similar &= sides[rows, None] != sides
        similar[np.arange(len(similar)), np.arange(start, start + len(similar))] = False
        partners[rows] = (similar & (np.maximum(sizes[rows, None], sizes) > limit)) @ copies
        for i, partner in enumerate(similar, start):
            joined, one_each = np.unique(root[partner], return_index=True)
            new = joined != root[i]
            links += [(keys[i], keys[j]) for j in np.flatnonzero(partner)[one_each[new]]]
            if new.any():
                root[np.isin(root, joined)] = root[i]
    some = np.flatnonzero(partners)
    return pa.table({
        "a": pa.array([*[a for a, _ in links], *[None] * len(some)], pa.int64()),
        "b": pa.array([*[b for _, b in links], *keys[some]], pa.int64()),
        "partners": pa.array([*[0] * len(links), *partners[some]], pa.int64())})


def _clusters(texts: DataFrame, sets: DataFrame, words: int, percent: int, least: int) -> DataFrame:
    """`sets` with the cluster of each and its number of blocks; no two similar sets are in different clusters.

    Sets that share a signature, directly or through others, form a cluster. Sets with passages in common may
    be chained by chance, the more so the more there are, so clusters of many blocks are cut again without
    common shingles. That leaves little of sets with many near copies, so further cuts leave out only more
    common ones, and go on as long as there are any such or a tenth of the sets is taken away.
    """
    left, done, seed, before, limit = sets.withColumn("cluster", F.lit(0).cast("long")), [], 0, None, COMMON_SETS
    while True:
        own = texts.join(sized_broadcast(left.select("doc_id")), "doc_id", "left_semi")
        common = _common_shingles(own, words, limit) if seed else np.zeros(1 << COMMON_BITS - 3, np.uint8)
        signed = _signatures(own, words, percent, least, common, seed)
        same = Window.partitionBy("cluster", "signature").orderBy("set_key")
        links = (signed.join(sized_broadcast(left.select("set_key", "cluster")), "set_key")
                 .select(F.min("set_key").over(same).alias("a"), F.col("set_key").alias("b")).where("a < b").distinct())
        found = connected_components(materialize(links)).select(F.col("node").alias("set_key"), F.col("component").alias("cluster")).join(sets, "set_key")
        n_sets = F.count(F.lit(1))
        needed = F.greatest(n_sets / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)
        blocks = found.groupBy("cluster").agg(F.ceil(F.least(needed, F.sqrt(n_sets) / 2)).cast("int").alias("blocks"))
        found = materialize(found.join(blocks, "cluster"))
        left = found.where(F.col("blocks") > WHOLE_BLOCKS)
        now = left.count()
        if now == 0 or not common.any() and before is not None and now > 0.9 * before:
            return reduce(DataFrame.unionByName, done, found)
        done.append(found.where(F.col("blocks") <= WHOLE_BLOCKS))
        limit = limit * COMMON_STEP if seed else limit
        seed, before = seed + 1, now


def _once(texts: DataFrame, sets: DataFrame, copies: DataFrame) -> DataFrame:
    """`texts` without those whose set another text stands for, so that copies don't pass for texts with common parts.

    sets: with the doc_id that stands for each; copies: all other ids. The shorter list goes to the texts.
    """
    if sets.count() < copies.count():
        return texts.join(sized_broadcast(sets.select("doc_id")), "doc_id", "left_semi")
    return texts.join(sized_broadcast(copies), "doc_id", "left_anti")


def _large_links(texts: DataFrame, sets: DataFrame, copies: DataFrame, words: int, percent: int, limit: int) -> DataFrame:
    """a, b, partners: as from _compare, for all pairs of each cluster of sets.

    A large cluster is dealt into blocks, and each pair of blocks is a task of its own, so no task
    holds a cluster that grows with the data.
    """
    least = -(-percent * (limit + 1) // 100)  # smaller sets have no partner above the limit
    total = sets.agg(F.sum("n")).first()[0] or 0
    shared = _with_shared_shingles(_once(texts, sets, copies), words, percent, least, max(1, -(-total // RANGE_SHINGLES)))
    sets = materialize(sets.join(shared, "set_key"))
    texts = texts.join(sized_broadcast(sets.select("doc_id")), "doc_id", "left_semi")
    clusters = _clusters(texts, sets, words, percent, least)
    dealt = materialize(clusters.withColumn("side", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
                        .select("doc_id", "set_key", "copies", "cluster", "blocks", "side"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _held(batches):
            found = [s for _, s in shingle_sets(batch[5], words)]
            # a doc_id may stand for several texts
            own = pa.array([len(s) > 0 and _set_key(s) == k for s, k in zip(found, batch[0].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array([s.tobytes() for s in found], pa.binary())],
                                             ["set_key", "copies", "cluster", "blocks", "side", "shingles"]).filter(own)

    full = (texts.join(sized_broadcast(dealt), "doc_id").select("set_key", "copies", "cluster", "blocks", "side", "text")
            .mapInArrow(shingles, "set_key long, copies long, cluster long, blocks int, side int, shingles binary")
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("cluster", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "set_key", "copies", "shingles"))
    return full.groupBy("cluster", "i", "j").applyInArrow(lambda t: _compare(t, percent, limit), "a long, b long, partners long")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links for every row of `docs` (doc_id, text).

    Two documents are linked if their sets of word shingles have `percent` per cent of their union in
    common; component_id is the smallest doc_id that links lead to, and n_links how many rows a
    document is linked to. A text with fewer words than a shingle has one shingle, all its words; texts without words (null ones too) have none and are
    linked to nothing. Repeated ids count as copies where texts agree.
    """
    own = materialize(_sets(docs, words))
    sets = materialize(own.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.count(F.lit(1)).alias("copies")))
    copies = materialize(own.where("n_shingles > 0").select("doc_id").join(sets.select("doc_id"), "doc_id", "left_anti"))
    limit = small_set_limit(percent)
    texts = docs.select("doc_id", "text")
    links = materialize(_large_links(texts, sets, copies, words, percent, limit).unionByName(_small_links(texts, words, percent, limit)))
    joined = connected_components(links.where("a is not null")).withColumnRenamed("node", "set_key")
    partners = links.groupBy(F.col("b").alias("set_key")).agg(F.sum("partners").alias("partners"))
    named = sets.join(joined, "set_key", "left").join(partners, "set_key", "left").select(
        "set_key", F.coalesce("component", "set_key").alias("component"), "doc_id",
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(first, "component").select("set_key", "component_id", "n_links")
    return own.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that have 90 per cent of their three-word shingles in common."""
    return similar_documents(load(spark, tables_dir, "documents"), words=3, percent=90)
