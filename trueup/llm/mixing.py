"""Mixing sources to target weights by a splitting tree of exact block quotas.

The words of each source form a line in a random but repeatable order of its documents, cut into
blocks. A source's target is a number of blocks, taken from its line from the start on and, where
the target is larger than the source, from further rounds through it. A tree splits the quotas of
all sources among output shards: each node draws what its left half gets from a multivariate
hypergeometric distribution, so shards differ like random samples but add up exactly. Each shard
takes its own stretch of every line, so no block goes to two shards, and is shuffled locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.llm.tables import load
from trueup.operators.lineage import materialize

#: Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_REPEATS = 3
SHARD_WORDS = 1 << 24
BLOCK_WORDS = 16
SEED = 20240607

_WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are put in order in this many slices, so that no task orders a whole source.
_SLICES = 4096


def target_words(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> list[float]:
    """Share out the sum of sizes by weight; what exceeds `repeats` times a size goes to the others."""
    targets, total = [0.0] * len(sizes), float(sum(sizes))
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    while open_:
        scale = total / sum(weights[i % len(weights)] for i in open_)
        full = [i for i in open_ if scale * weights[i % len(weights)] >= repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else scale * weights[i % len(weights)]
            total -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def split_quotas(quotas: np.ndarray, shards: int, shard: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """(first block, number of blocks) of each source for one shard: the way from the tree's root to it."""
    start, count, low, high = np.zeros_like(quotas), quotas.copy(), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        size = int(count.sum()) * (middle - low) // (high - low)
        draw = np.random.default_rng((seed, low, high)).multivariate_hypergeometric(count, size, method="marginals")
        if shard < middle:
            count, high = draw, middle
        else:
            start, count, low = start + draw, count - draw, middle
    return start, count


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size, target and line number of every source; one row per source is brought to the driver."""
    rows = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = target_words([r["size"] for r in rows])
    return sizes.sparkSession.createDataFrame(
        [(r.source, i, r["size"], t) for i, (r, t) in enumerate(zip(rows, targets, strict=True))],
        "source string, line int, source_size long, target double")


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and `size`, the number of words of each whole text (null: 0)."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))


def draw_pieces(sizes: DataFrame, targets: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """What each output shard takes: doc_id, shard, round, first_word, words and a position in the shard.

    sizes: as from word_counts; targets: as from source_targets. Documents without words are
    never taken, and documents with equal doc_id share an order but are taken separately.
    """
    spark = sizes.sparkSession
    sources = targets.orderBy("line").collect()
    total = sum(r.source_size for r in sources)
    block = max(BLOCK_WORDS, total >> 28)
    # the last block of a quota may be partly taken, so that even the smallest source gets its target
    wanted = np.array([round(r.target) for r in sources], np.int64)
    quotas = -(-wanted // block)
    shards = max(1, -(-total // shard_words))

    order = F.xxhash64("doc_id", F.lit(SEED))
    placed = (sizes.where("size > 0")
              .join(F.broadcast(targets), sizes["source"].eqNullSafe(targets["source"]))
              .select("doc_id", "size", "line", "source_size", order.alias("order"),
                      F.pmod(order, F.lit(_SLICES)).cast("int").alias("slice")))
    slices = placed.groupBy("line", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("line").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("line", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("line", "slice").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (placed.withColumn("upto", F.sum("size").over(inside)).join(slices, ["line", "slice"])
              .withColumn("at", F.col("before") + F.col("upto") - F.col("size")))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch[0].to_pylist():
                start, count = split_quotas(quotas, shards, shard)
                taken = np.flatnonzero(count)
                yield pa.RecordBatch.from_pydict({
                    "shard": np.full(len(taken), shard, np.int64), "line": taken.astype(np.int32),
                    "start": start[taken] * block, "end": np.minimum((start + count) * block, wanted)[taken]})

    # a source is gone through in rounds, and a block may go from one into the next
    cell = F.lit(max(block, shard_words // max(1, len(sources))))
    taken = (spark.range(shards).mapInArrow(stretches, "shard long, line int, start long, end long")
             .join(F.broadcast(targets.select("line", F.col("source_size").alias("length"))), "line")
             .withColumn("round", F.explode(F.expr("sequence(start div length, (end - 1) div length)")))
             .withColumn("from", F.greatest(F.lit(0), F.expr("start - round * length")))
             .withColumn("to", F.least("length", F.expr("end - round * length")))
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") / cell), F.floor((F.col("to") - 1) / cell))))
             .select("line", "shard", "round", "from", "to", "cell"))
    spread = placed.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("at") / cell), F.floor((F.col("at") + F.col("size") - 1) / cell))))
    first, last = F.greatest("from", "at"), F.least(F.col("to"), F.col("at") + F.col("size"))
    return (spread.join(taken, ["line", "cell"]).where((last > first) & (F.floor(first / cell) == F.col("cell")))
            .select("doc_id", "shard", "round", (first - F.col("at")).alias("first_word"), (last - first).alias("words"),
                    F.xxhash64("doc_id", "round", "shard", F.lit(SEED)).alias("position")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus, with the columns of `docs`: each row a document or the piece of it that was taken.

    Rows come in one partition or more per output shard, shuffled. Columns n_chars and text follow
    the piece. Documents that the mix takes repeatedly are repeated. Null texts are never taken.
    """
    sizes = materialize(word_counts(docs))
    pieces = draw_pieces(sizes, source_targets(sizes)).withColumnsRenamed({
        c: f"_mix_{c}" for c in ("doc_id", "shard", "round", "first_word", "words", "position")})
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"{_WORD}[\x20\x09-\x0D]*"), F.lit(0)),
                               (F.col("_mix_first_word") + 1).cast("int"), F.col("_mix_words").cast("int")), "")
    whole = (F.col("_mix_first_word") == 0) & (F.col("_mix_words") == F.regexp_count("text", F.lit(_WORD)))
    mixed = docs.join(pieces, docs["doc_id"] == pieces["_mix_doc_id"]).withColumn(
        "text", F.when(whole, F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return (mixed.repartition("_mix_shard", F.pmod("_mix_position", F.lit(64)))
            .sortWithinPartitions("_mix_shard", "_mix_position").select(*docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's size and target, and how many of its words the mix takes."""
    sizes = materialize(word_counts(load(spark, tables_dir, "documents")))
    targets = source_targets(sizes)
    taken = draw_pieces(sizes, targets).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (sizes.join(F.broadcast(targets), sizes["source"].eqNullSafe(targets["source"]))
            .join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
