"""Table profiling operators: every measure of a table comes from one scan of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stack_rows(one_row: DataFrame, entries) -> DataFrame:
    """Turn a one-row aggregate into several rows.

    `entries` is a list of lists of Columns (one list per output row) sharing
    field names; the result has one row per entry, in order.
    """
    return one_row.select(F.inline(F.array(*[F.struct(*cols) for cols in entries])))


def union_all(frames) -> DataFrame:
    """Stack frames with the same columns, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_null_counts(df: DataFrame, table: str) -> DataFrame:
    """Null and blank counts of every column (blank: string that is empty or only Unicode white space)."""
    aggs, entries = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(c.rlike("^(?U)\\s*$")).alias(f"b{i}"))
            blank = F.col(f"b{i}")
        else:
            blank = F.lit(None).cast("bigint")
        entries.append([F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"),
                        F.col(f"n{i}").alias("null_count"), blank.alias("blank_count")])
    return stack_rows(df.agg(*aggs), entries)


def rows_with_null(df: DataFrame, table: str) -> DataFrame:
    """Row count and number of rows with a null in any column, one row."""
    any_null = reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.count_if(any_null).alias("rows_with_null")).select(
        F.lit(table).alias("table_name"), "row_count", "rows_with_null")


def key_cardinality(df: DataFrame, table: str, columns, approx: bool = False,
                    rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values of key columns, exact or by HyperLogLog++ sketch.

    The approximate form merges fixed-size sketches and never shuffles the
    keys; with rsd 0.01 an error of 5% is five standard errors away.
    """
    if approx:
        aggs = [F.approx_count_distinct(c, rsd).cast("double").alias(f"d{i}")
                for i, c in enumerate(columns)]
        entries = [[F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                    F.col(f"d{i}").alias("approx_distinct")] for i, c in enumerate(columns)]
        return stack_rows(df.agg(*aggs), entries)
    aggs = [F.count(F.lit(1)).alias("row_count")] + [
        F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(columns)]
    entries = [[F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.col("row_count"), F.col(f"d{i}").alias("distinct_values")]
               for i, c in enumerate(columns)]
    return stack_rows(df.agg(*aggs), entries)


def numeric_summary(df: DataFrame, table: str, value_type="decimal(19,4)") -> DataFrame:
    """Minimum, maximum and mean (as a double) of every decimal column, one row per column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DecimalType)]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.avg(c).alias(f"avg{i}")]
    entries = [[F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(f"lo{i}").cast(value_type).alias("min_value"),
                F.col(f"hi{i}").cast(value_type).alias("max_value"),
                F.col(f"avg{i}").cast("double").alias("mean_value")] for i, c in enumerate(cols)]
    return stack_rows(df.agg(*aggs), entries)


def top_values(df: DataFrame, table: str, column: str, k: int = 5) -> DataFrame:
    """The k most frequent values of a column with their row counts and share of rows.

    Counting is a partial-then-final aggregate, so a value holding a large
    share of rows is combined map-side; the top k are taken by a distributed
    top-k sort (each partition keeps its best k), never by a window over all
    values.
    """
    from pyspark.sql import Window
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("row_count"))
    top = counts.orderBy(F.col("row_count").desc(), F.col("value").asc_nulls_first()).limit(k)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("row_count").desc(), F.col("value").asc_nulls_first())
    return top.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      F.row_number().over(w).alias("rank"), "value", "row_count",
                      (F.col("row_count") / total).cast("double").alias("share"))
