"""Packing tokenised documents into windows of fixed length by best-fit decreasing.

A document that is longer than a window is first cut into full windows. What is left of each
document is placed from the longest to the shortest, each into the open window that it fills best.
Rows are dealt to shards of a fixed number of pieces, so a shard's memory does not grow with the
corpus, and each shard leaves at most a few windows that are not full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.llm.bpe import vocabulary_path
from trueup.llm.tables import load
from trueup.llm.word_runs import gather, word_runs
from trueup.operators.lineage import materialize

WINDOW = 2048
#: Closes every document.
END_ID = 1
SHARD_PIECES = 1 << 12
#: Memory for words that one Python worker keeps with their token ids.
REMEMBERED_BYTES = 160 << 20
_ENTRY_BYTES = 200


class WordIds:
    """Token ids of words by the tokenizers library; each word is encoded once while it is remembered."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, bytes] = {}
        self.room = REMEMBERED_BYTES

    def _learn(self, words: list[str]) -> None:
        coded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids, of_word = np.array(coded.ids, "<u4"), np.array(coded.word_ids, np.int64)
        ends = np.searchsorted(of_word, np.arange(len(words) + 1)).tolist()
        raw = ids.tobytes()
        self.known.update((w, raw[4 * a:4 * b]) for w, a, b in zip(words, ends, ends[1:]))
        self.room -= len(words) * _ENTRY_BYTES + sum(map(len, words)) + len(raw)

    def encode(self, words: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each word."""
        if self.room < 0:
            self.known, self.room = {}, REMEMBERED_BYTES
        new = [w for w in words if w not in self.known]
        if new:
            self._learn(new)
        return [self.known[w] for w in words]


_WORD_IDS: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Every document's token ids and a closing `end_id`, cut into pieces of at most `window` ids.

    Returns doc_id, start (ids before the piece), length, doc_tokens and token_ids (little-endian
    unsigned 32-bit integers). Null and empty texts have the closing id alone. Repeated rows give
    repeated pieces. Words are encoded apart, which suits vocabularies that drop white space.
    `vocabulary` must be readable under the same path on every executor.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _WORD_IDS:
            _WORD_IDS[vocabulary] = WordIds(vocabulary)
        encoder = _WORD_IDS[vocabulary]
        for batch in batches:
            for run in word_runs(batch[1]):
                words = [*encoder.encode(run.words), end_id.to_bytes(4, "little")]
                sizes = np.fromiter(map(len, words), np.int64, len(words)) // 4
                rows = len(run.bounds) - 1
                codes = np.insert(run.codes.astype(np.int64), run.bounds[1:], len(words) - 1)
                ids = np.frombuffer(b"".join(words), "<u4")[gather((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
                # one more word, the closing id, for each row up to the bound
                row_ends = np.cumsum(sizes[codes])[run.bounds[1:] + np.arange(rows)]
                total = np.diff(row_ends, prepend=0)
                pieces = -(-total // window)
                row = np.repeat(np.arange(rows), pieces)
                start = gather(np.zeros(rows, np.int64), pieces) * window
                length = np.minimum(window, total[row] - start)
                # pieces follow one another, so their ids do too
                offsets = np.r_[0, np.cumsum(length)] * 4
                yield pa.RecordBatch.from_arrays([
                    batch[0].take(pa.array(row + run.first)), pa.array(start), pa.array(length), pa.array(total[row]),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [
                        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary()),
                ], ["doc_id", "start", "length", "doc_tokens", "token_ids"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(cut, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, "
                                "start long, length long, doc_tokens long, token_ids binary")


class OpenWindows:
    """Windows with room left, in a segment tree over the remaining capacity."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.by_room[room].append(window)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least room of at least `length`; returns its room and number."""
        count, node = self.count, self.leaves + length
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.by_room[room].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset for each length (1 to `window`); equal lengths are placed in their order."""
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_, made = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, number = open_.take(length) or (window, made)
        made += number == made
        numbers[i], offsets[i] = number, window - room
        if room > length:
            open_.add(room - length, number)
    return numbers, offsets


def place(pieces: DataFrame, window: int = WINDOW, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """The rows of `pieces` with the sequence that each goes to and its offset there.

    pieces: any columns besides `length` (1 to `window`). Only rows, not token ids, need to be
    given: they are stored once and dealt out evenly, however often an id repeats. Sequences are
    filled from offset 0 without gaps. An empty table gives an empty one.
    """
    stored = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()))
    shards = max(1, -(-stored.count() // shard_pieces))
    columns = pieces.columns

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("_row")
        numbers, offsets = best_fit_decreasing(shard["length"].to_numpy(), window)
        ids = pa.array(numbers * shards + shard["_shard"][0].as_py())
        return shard.select(columns).append_column("sequence_id", ids).append_column("offset", pa.array(offsets))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (stored.withColumn("_shard", F.pmod(F.xxhash64("_row"), F.lit(shards))).groupBy("_shard")
            .applyInArrow(pack, f"{fields}, sequence_id long, offset long"))


def packed_sequences(docs: DataFrame, vocabulary: str, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """The corpus as training sequences: sequence_id, n_tokens and token_ids.

    Sequences are padded to `window` with `pad_id`, except those whose length is a power of two.
    """
    placed = place(token_pieces(docs, vocabulary, window), window)
    whole = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", F.hex("token_ids").alias("ids")))).alias("parts"))
    power = F.expr("n_tokens & (n_tokens - 1)") == 0
    padding = F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), F.when(power, 0).otherwise(window - F.col("n_tokens")).cast("int"))
    return whole.select("sequence_id", "n_tokens",
                        F.unhex(F.concat(F.array_join("parts.ids", ""), padding)).alias("token_ids"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: where it lies in the packed sequences, and a digest of its ids."""
    pieces = token_pieces(load(spark, tables_dir, "documents"), vocabulary_path())
    return place(pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens"))
