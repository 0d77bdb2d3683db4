from pyspark.sql import Window
from pyspark.sql import functions as F

from trueup.operators.ranking import pair_with_next, row_number_within


def _plain(df, group, order):
    return df.withColumn("rn", F.row_number().over(Window.partitionBy(group).orderBy(*order)))


def _rows(df):
    return sorted(tuple(r) for r in df.select("id", "g", "t", "rn").collect())


def test_numbers_match_plain_window_with_a_hot_group(spark):
    # One hot group holding most rows, a null group, many small groups.
    rows = [(i, "hot", i % 97) for i in range(600)]
    rows += [(1000 + i, None, i) for i in range(40)]
    rows += [(2000 + i, f"g{i % 50}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, g string, t long")
    order = [F.col("t").desc(), F.col("id").desc()]
    got = row_number_within(df, "g", order, "rn", slices=7)
    assert _rows(got) == _rows(_plain(df, "g", order))


def test_hot_group_spread_over_many_slices(spark):
    df = spark.range(0, 5000).select(F.col("id"), F.lit("x").alias("g"), (F.col("id") % 13).alias("t"))
    order = [F.col("t").asc(), F.col("id").asc()]
    got = row_number_within(df, "g", order, "rn", slices=16)
    assert _rows(got) == _rows(_plain(df, "g", order))
    assert got.count() == 5000


def test_every_group_in_its_own_slice_and_empty_input(spark):
    df = spark.createDataFrame([(i, f"k{i}", i) for i in range(30)], "id long, g string, t long")
    order = [F.col("t").asc()]
    got = row_number_within(df, "g", order, "rn", slices=3)
    assert {r["rn"] for r in got.collect()} == {1}
    empty = df.limit(0)
    assert row_number_within(empty, "g", order, "rn", slices=3).count() == 0


def test_pairs_match_plain_lead_with_a_hot_and_a_null_group(spark):
    rows = [(i, "hot", i % 31) for i in range(500)]
    rows += [(1000 + i, None, i) for i in range(25)]
    rows += [(2000 + i, f"g{i % 40}", i) for i in range(120)] + [(3000, "single", 1)]
    df = spark.createDataFrame(rows, "id long, g string, t long")
    order = [F.col("t").asc(), F.col("id").asc()]
    w = Window.partitionBy("g").orderBy(*order)
    plain = df.select("id", F.lead("id").over(w).alias("next_id"), F.lead("t").over(w).alias("next_t"))
    got = pair_with_next(df, "g", order, ["id", "t"]).select("id", "next_id", "next_t")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_numbers_do_not_depend_on_sampled_range_boundaries(spark):
    """Boundaries from very small samples, one group with a third of the rows, and a carried column."""
    from pyspark.sql import Window

    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        rows = spark.range(0, 200_000, 1, 16).select(
            F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997).alias("g"),
            F.xxhash64("id").alias("o"), F.concat(F.lit("row "), F.col("id").cast("string")).alias("carried"))
        got = row_number_within(rows, "g", [F.col("o")], "n")
        right = got.withColumn("m", F.row_number().over(Window.partitionBy("g").orderBy("o")))
        assert right.where("n <> m").count() == 0
        assert got.count() == 200_000

        paired = pair_with_next(rows, "g", [F.col("o")], ["carried"])
        ahead = F.lead("carried").over(Window.partitionBy("g").orderBy("o"))
        wrong = paired.withColumn("m", ahead).where(~F.col("m").eqNullSafe(F.col("next_carried")))
        assert wrong.count() == 0
    finally:
        spark.conf.set(key, before)
