"""Importance resampling against a plain version. All texts are made up for these tests."""

import collections
import hashlib
import math
import random
import re
import zlib

from trueup.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RNG = random.Random(5)
TEXTS = [None, "", " -- ", "One, two;THREE", "É é a\x7fb", "z" * 300 + " " + "y" * 64 + " b", "same text here", "same text here",
         *(" ".join(RNG.choice(["alpha", "beta", "gamma-delta", "ß", "42", "w" * 63, "v" * 70]) for _ in range(RNG.randint(15, 60))) for _ in range(200)),
         "long text " * 20_000]
TARGET = ["alpha beta", None, "alpha beta gamma ß ß", "beta 42 alpha"]


def _buckets(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % importance.BUCKETS
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _expected(texts, target, percent):
    found = [_buckets(t) for t in texts]
    s, t = (collections.Counter(b for _, f in side for b in f) for side in (found, map(_buckets, target)))
    more, fewer = sum(s.values()) + importance.BUCKETS, sum(t.values()) + importance.BUCKETS
    out = []
    for i, (n, f) in enumerate(found):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * more / ((s[b] + 1) * fewer))) for b in f)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long = sorted((r for r in out if r[1] >= importance.LEAST_WORDS), key=lambda r: (-r[4], r[0]))
    for rank, r in enumerate(long[:len(long) * percent // 100], 1):
        r[5] = rank
    return out


def _tables(spark):
    # `rank` and `weight` are also columns that the operators return
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, rank string, weight int")
    return docs.repartition(7), spark.createDataFrame([(t,) for t in TARGET], "text string")


def test_scores_and_ranks_match_a_plain_version(spark):
    docs, target = _tables(spark)
    weights = importance.document_weights(docs, importance.bucket_gains(docs, target))
    got = importance.ranked_draw(weights, percent=20).orderBy("doc_id").collect()
    assert [list(r) for r in got] == _expected(TEXTS, TARGET, 20)


def test_resampling_keeps_the_drawn_rows_whole(spark):
    docs, target = _tables(spark)
    expected = {r[0] for r in _expected(TEXTS, TARGET, 10) if r[5]}
    drawn = importance.resample(docs, target, 10)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == expected


def test_no_documents_and_no_target(spark):
    docs, target = _tables(spark)
    assert importance.resample(docs.limit(0), target).count() == 0
    drawn = {r.doc_id for r in importance.resample(docs, target.limit(0), 10).collect()}
    assert drawn == {r[0] for r in _expected(TEXTS, [], 10) if r[5]}
