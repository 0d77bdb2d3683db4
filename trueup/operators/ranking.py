"""Ranking operators that stay balanced when one group holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trueup.operators.lineage import materialize


def row_number_within(df: DataFrame, group: str, order, name: str,
                      slices: int | None = None) -> DataFrame:
    """Number each group's rows 1, 2, ... in `order`, without sending a whole group to one task.

    A plain `row_number()` over `Window.partitionBy(group)` sorts every group
    inside a single task, so one group holding a third of the rows becomes a
    third of the job. Here rows are range-partitioned on (group, order), which
    splits a large group over several contiguous slices, and each slice
    numbers its rows locally.

    Only a group that spans more than one slice needs an offset (the number
    of its rows in earlier slices). Such a group is the last group of one
    slice and the first of a later one, so the groups needing offsets are
    found from each slice's first and last group, and the offsets table has
    at most about three rows per slice. That bound (set by the number of
    slices, not by the data) is what allows it to be broadcast to the
    numbered rows without shuffling them again.

    Rows tied on every order column may be numbered in either order. Null
    group values form one group.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries come from a sample, which Spark may draw anew for each branch of a plan;
    # rows are stored with their slice so that counts and numbers refer to the same slices.
    sliced = materialize(df.repartitionByRange(n, F.col(group), *order)
                         .withColumn("_slice", F.spark_partition_id()))

    # First and last group of each slice; the null group, when present, sorts first.
    ends = sliced.groupBy("_slice").agg(
        F.max(F.col(group).isNull()).alias("_has_null"),
        F.min(group).alias("_min"), F.max(group).alias("_max"))
    first = F.when(F.col("_has_null"), F.lit(None)).otherwise(F.col("_min"))
    edges = ends.select("_slice", F.explode(F.array(
        F.struct(first.alias("_g")), F.struct(F.col("_max").alias("_g")))).alias("_e"))
    spanning = (edges.groupBy(F.col("_e._g").alias("_g"))
                .agg(F.count_distinct("_slice").alias("_slices"))
                .where(F.col("_slices") > 1).select("_g"))

    per_slice = (sliced.join(F.broadcast(spanning), F.col(group).eqNullSafe(F.col("_g")), "left_semi")
                 .groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(F.col(group).alias("_og"), F.col("_slice").alias("_os"),
                               F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)))
    joined = local.join(F.broadcast(offsets),
                        F.col(group).eqNullSafe(F.col("_og")) & (F.col("_slice") == F.col("_os")),
                        "left")
    number = F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))
    return joined.withColumn(name, number.cast("int")).drop("_slice", "_local", "_og", "_os", "_offset")


def pair_with_next(df: DataFrame, group: str, order, carry: list[str]) -> DataFrame:
    """Each row of `df` with the `carry` columns of the next row of its group, as `next_<col>`.

    The consecutive-pair counterpart of `lead()`, built so that no task holds
    a whole group: rows are numbered within their group by
    `row_number_within`, and row n meets row n + 1 in an equi-join on
    (group, number), a key that is unique on both sides. The last row of a
    group gets nulls. Null group values form one group.
    """
    numbered = row_number_within(df, group, order, "_n")
    following = numbered.select(
        F.col(group).alias("_ng"), (F.col("_n") - 1).alias("_nn"),
        *[F.col(c).alias(f"next_{c}") for c in carry])
    cond = F.col(group).eqNullSafe(F.col("_ng")) & (F.col("_n") == F.col("_nn"))
    return numbered.join(following, cond, "left").drop("_n", "_ng", "_nn")
