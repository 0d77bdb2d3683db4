from collections import Counter

from trueup.operators.joins import skew_split_join


def _pairs(df):
    return Counter(tuple(r) for r in df.select("k", "a", "b").collect())


def _brute(left_rows, right_rows):
    out = Counter()
    for lk, a in left_rows:
        for rk, b in right_rows:
            if lk is not None and lk == rk:
                out[(lk, a, b)] += 1
    return out


def test_hot_keys_on_both_sides_match_every_pair(spark):
    # Key 1 is hot on both sides, key 2 only on the right; null keys never match.
    left_rows = [(1, i) for i in range(300)] + [(k % 20 + 3, 1000 + k) for k in range(100)]
    left_rows += [(None, 5000), (2, 6000), (2, 6000)]
    right_rows = [(1, -i) for i in range(150)] + [(2, -1000 - i) for i in range(200)]
    right_rows += [(k % 10 + 3, -5000 - k) for k in range(50)] + [(None, -9)]
    left = spark.createDataFrame(left_rows, "k long, a long")
    right = spark.createDataFrame(right_rows, "k long, b long")
    got = skew_split_join(left, right, "k", parts=8)
    assert got.columns == ["k", "a", "b"]
    assert _pairs(got) == _brute(left_rows, right_rows)


def test_no_hot_keys_and_empty_sides(spark):
    left_rows = [(k, k * 10) for k in range(40)]
    right_rows = [(k, -k) for k in range(0, 40, 2)]
    left = spark.createDataFrame(left_rows, "k long, a long")
    right = spark.createDataFrame(right_rows, "k long, b long")
    assert _pairs(skew_split_join(left, right, "k", parts=4)) == _brute(left_rows, right_rows)
    assert skew_split_join(left.limit(0), right, "k", parts=4).count() == 0
