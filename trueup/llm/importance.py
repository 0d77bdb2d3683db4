"""Drawing the documents that look most like a target text collection.

Runs of one to three words are hashed into buckets. Buckets that are more frequent in the target
than in the corpus have a positive gain, and a document's weight is the sum of its runs' gains.
Adding a fixed random number to each weight and taking the highest sums draws documents without
replacement, likelier the higher their weight.
"""

from __future__ import annotations

import functools
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.llm.tables import load
from trueup.llm.word_runs import gather, word_runs
from trueup.operators.lineage import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

#: Everything in ASCII but letters and digits parts words.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPLIT_WORDS = 500
_SHORT = 64


@functools.cache
def _splitter():
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Regex, pre_tokenizers
    return pre_tokenizers.Split(Regex(_WORD), "removed", invert=True)


@functools.cache
def _followed() -> np.ndarray:
    """[n, k, v]: what byte k of a checksum, with value v, becomes when n zero bytes follow."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0))
    out = np.empty((_SHORT, 4, 256), np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for n in range(1, _SHORT):
        out[n] = (out[n - 1] >> 8) ^ step[out[n - 1] & 255]
    return out


def _append(checksums: np.ndarray, tails: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Checksums of two byte strings each, from those of both and the size (under _SHORT) of the second."""
    table, out = _followed(), tails.copy()
    for k in range(4):
        out ^= table[sizes, k, (checksums >> np.uint32(8 * k)) & np.uint32(255)]
    return out


def run_buckets(texts: pa.Array, longest: int = LONGEST_RUN, buckets: int = BUCKETS
                ) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Buckets of all runs of words: first row, word bounds by row, and for 1, 2, ... words each word's run.

    A run starts at its word; -1 marks runs that would leave the row. A bucket is the CRC-32 of
    the run's words, joined by blanks, modulo `buckets`. A-Z are lower-cased.
    """
    split = _splitter()
    from tokenizers import PreTokenizedString
    for run in word_runs(pc.ascii_lower(texts.fill_null(""))):
        owners, plain, after_blank, sizes, spelled = [], [], [], [], []
        for at in range(0, len(run.words), _SPLIT_WORDS):
            chunk = run.words[at:at + _SPLIT_WORDS]
            joined = "\n".join(chunk)
            text = PreTokenizedString(joined)
            split.pre_tokenize(text)
            offsets = [o for _, o, _ in text.get_splits("original", "byte")]
            raw = joined.encode()
            found = [raw[a:b] for a, b in offsets]
            starts = np.cumsum([0, *(len(w.encode()) + 1 for w in chunk)])
            owners.append(at + np.searchsorted(starts, np.array([a for a, _ in offsets], np.int64), "right") - 1)
            plain += map(zlib.crc32, found)
            blank = zlib.crc32(b" ")
            after_blank += [zlib.crc32(w, blank) for w in found]
            sizes += map(len, found)
            spelled += found
        owner = np.concatenate(owners) if owners else np.empty(0, np.int64)
        n_found = np.bincount(owner, minlength=len(run.words))
        codes = run.codes.astype(np.int64)
        words = gather((np.cumsum(n_found) - n_found)[codes], n_found[codes])
        bounds = np.r_[0, np.cumsum(n_found[codes])][run.bounds]
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))

        tails, size = np.array(after_blank, np.uint32)[words], np.array(sizes, np.int64)[words] + 1
        current = np.array(plain, np.uint32)[words]
        out = [current.astype(np.int64) % buckets]
        for more in range(1, longest):
            n = max(0, len(words) - more)
            short = size[more:] < _SHORT
            following = _append(current[:n], tails[more:], np.where(short, size[more:], 0))
            for i in np.flatnonzero(~short).tolist():
                following[i] = zlib.crc32(b" " + spelled[words[i + more]], int(current[i]))
            current = following
            inside = np.full(len(words), -1, np.int64)
            inside[:n] = np.where(row[:n] == row[more:], current.astype(np.int64) % buckets, -1)
            out.append(inside)
        yield run.first, bounds, out


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """bucket and n, its runs of words in all values of column `text`; buckets without runs are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, runs in run_buckets(batch[0], buckets=buckets):
                for found in runs:
                    total += np.bincount(found[found >= 0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Each bucket's gain: 1000 times the logarithm of its share in the target over that in the corpus.

    Every bucket counts once more than seen. One count per bucket is brought to the driver.
    """
    def counted(texts: DataFrame) -> list[int]:
        found = dict(map(tuple, bucket_counts(texts, buckets).collect()))
        return [found.get(b, 0) for b in range(buckets)]

    s, t = counted(corpus), counted(target)
    more, fewer = float(sum(s) + buckets), float(sum(t) + buckets)
    return [math.floor(1000 * math.log((b + 1) * more / ((a + 1) * fewer))) for a, b in zip(s, t)]


def document_weights(docs: DataFrame, gains: list[int]) -> DataFrame:
    """doc_id, n_words, n_features (runs of words) and weight (the sum of their gains) of every text.

    Null texts have no words. Repeated rows give repeated rows.
    """
    gain = np.array([*gains, 0], np.int64)  # the last for runs that leave their row

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, runs in run_buckets(batch[1], buckets=len(gains)):
                sums = np.r_[0, np.cumsum(sum(gain[found] for found in runs))]
                n = np.diff(bounds)
                yield pa.RecordBatch.from_arrays([
                    batch[0].slice(first, len(n)), pa.array(n),
                    pa.array(sum(np.maximum(n - k, 0) for k in range(len(runs)))),
                    pa.array(sums[bounds[1:]] - sums[bounds[:-1]]),
                ], ["doc_id", "n_words", "n_features", "weight"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(weigh, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, "
                                  "n_words long, n_features long, weight long")


def ranked_draw(weights: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """`weights` with each row's score and, for the rows drawn, their rank from 1 on.

    Of the rows with at least `least_words` words, `percent` in a hundred are drawn, by the highest
    score, then the smallest doc_id. The random part of a score depends on seed and doc_id alone
    (null reads as empty). Rows are put in order by slices, and only a slice's size leaves its task.
    """
    random = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((random.cast("double") + 0.5) / 4294967296.0)))
    scored = materialize(weights.withColumn("score", F.col("weight") + noise)
                         .withColumn("_long", F.col("n_words") >= least_words))
    order = [F.desc("_long"), F.desc("score"), F.asc("doc_id")]
    placed = materialize(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_at", F.monotonically_increasing_id())
                         .withColumn("_slice", F.shiftright("_at", 33)))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_long").alias("_eligible"))
    drawn = slices.agg(F.floor(F.sum("_eligible") * percent / 100)).first()[0] or 0
    slices = slices.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return (placed.join(F.broadcast(slices), "_slice")
            .withColumn("rank", F.when(F.col("_long") & (rank <= drawn), rank))
            .select(*weights.columns, "score", "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of `docs` (doc_id not null) that are drawn to look like the texts of `target`."""
    drawn = ranked_draw(document_weights(docs, bucket_gains(docs, target)), percent).where("rank IS NOT NULL")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi")


def benchmark_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its likeness to the benchmark texts and its rank among those drawn."""
    docs = load(spark, tables_dir, "documents")
    gains = bucket_gains(docs, load(spark, tables_dir, "benchmark"))
    return ranked_draw(document_weights(docs, gains)).select("doc_id", "n_features", "weight", "score", "rank")
