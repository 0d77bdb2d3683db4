"""Idempotent loads of delivered data into partitioned tables.

Two ways to make a re-run or a restart harmless, chosen by what identifies a
delivery:

* keyed appends: rows carry a unique id; a load appends only ids the table does
  not hold yet, so loading the same rows twice, or resuming after a load that
  stopped part way, adds nothing twice;
* partition replacement: a delivery is a whole partition (a report date, an
  accounting period and source system); writing it replaces exactly the
  partitions it has rows for (dynamic partition overwrite) and leaves the rest.

Both are plain Spark writes through the file committer, so a write that dies
before its commit leaves no visible rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at `path` read with `schema`, or None when nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in (e.getCondition() or "") or "Path does not exist" in str(e):
            return None
        raise


def _gathered(rows: DataFrame, partition_by) -> DataFrame:
    """`rows` with those of a partition brought together, so that each partition gets few files.

    Adaptive execution still splits a large partition over several tasks.
    """
    return rows.hint("rebalance", *partition_by)


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, key: str,
                    partition_by=()) -> None:
    """Append the rows of `rows` whose `key` is not yet in the table at `path`.

    `rows` must hold each key once. The existing keys are read from the table
    (only that column is scanned) and removed with an anti join shuffled on
    the key, so neither side is ever collected.
    """
    existing = read_if_exists(spark, path, rows.schema)
    if existing is not None:
        rows = rows.join(existing.select(key), key, "left_anti")
    writer = (_gathered(rows, partition_by) if partition_by else rows).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by) -> None:
    """Write `rows` into the table at `path`, replacing only the partitions they have rows for."""
    (_gathered(rows, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
