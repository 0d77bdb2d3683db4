"""Packing against the tokenizers library. All texts are made up for these tests."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trueup.llm import packing
from trueup.llm.bpe import vocabulary_path

TEXTS = [None, "", " \t\n", "a", "Don't STOP, it's 12,5", "word " * 9000, "x" * 9000, "ä 日本語 😀 <|endoftext|>y",
         "same text", "same text", *(f"word{i} " * (i * 7 % 300) for i in range(150))]


def _docs(spark, texts):
    # `length` and `offset` are also columns that the operators return
    rows = [(i, t, i, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, offset int")


def test_pieces_hold_the_ids_of_the_library(spark):
    library, pieces = Tokenizer.from_file(vocabulary_path()), {}
    for r in packing.token_pieces(_docs(spark, TEXTS), vocabulary_path()).orderBy("doc_id", "start").collect():
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        so_far = pieces.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(so_far), len(ids))
        assert len(ids) == packing.WINDOW or r.start + len(ids) == r.doc_tokens
        so_far += ids
    assert pieces == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}


def test_forgetting_words_changes_nothing(spark, monkeypatch):
    encoder = packing.WordIds(vocabulary_path())
    first = encoder.encode(["one", "two", ""])
    encoder.room = -1
    assert encoder.encode(["two", "one"]) == [first[1], first[0]] and len(encoder.known) == 2


def test_windows_are_gapless_and_nearly_full(spark):
    pieces = packing.token_pieces(_docs(spark, TEXTS), vocabulary_path()).drop("token_ids")
    placed = packing.place(pieces, shard_pieces=64)
    assert placed.drop("sequence_id", "offset").exceptAll(pieces).count() == 0 and placed.count() == pieces.count()
    sums = {}
    for r in placed.orderBy("sequence_id", "offset").collect():
        assert r.offset == sums.get(r.sequence_id, 0)
        sums[r.sequence_id] = r.offset + r.length
    assert max(sums.values()) <= packing.WINDOW
    assert len(sums) <= sum(sums.values()) / packing.WINDOW + 6  # each of about 3 shards leaves few open


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(1)
    lengths = np.array([rng.randint(1, 100) for _ in range(500)])
    numbers, offsets = packing.best_fit_decreasing(lengths, 100)
    room = []
    for i in sorted(range(500), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        if fits:  # the same room is left as by searching all windows
            assert 100 - offsets[i] == min(fits)
            room.remove(min(fits))
        else:
            assert offsets[i] == 0
        room.append(100 - offsets[i] - lengths[i])
    assert len(set(numbers.tolist())) == len(room)


def test_sequences_are_padded_except_at_powers_of_two(spark):
    docs = _docs(spark, ["word " * 5000, "word " * 700, "word " * 400])
    for r in packing.packed_sequences(docs, vocabulary_path()).collect():
        ids = np.frombuffer(r.token_ids, "<u4")
        assert len(ids) == (r.n_tokens if r.n_tokens & (r.n_tokens - 1) == 0 else packing.WINDOW)
        assert (ids[r.n_tokens:] == 0).all() and (ids[:r.n_tokens] > 0).all()


def test_no_documents(spark):
    none = _docs(spark, ["a"]).limit(0)
    assert packing.place(packing.token_pieces(none, vocabulary_path()).drop("token_ids")).count() == 0
    assert packing.packed_sequences(none, vocabulary_path()).count() == 0


def test_rows_with_equal_or_no_ids_are_dealt_evenly(spark):
    docs = spark.range(600).select(F.lit(None).cast("long").alias("doc_id"), F.lit("same words again").alias("text"))
    placed = packing.place(packing.token_pieces(docs, vocabulary_path()).drop("token_ids"), window=8, shard_pieces=100)
    assert placed.count() == 600 and placed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 8").count() == 0
