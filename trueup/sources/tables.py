"""Loading input tables by name from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trueup.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` under `tables_dir` (one Parquet dataset each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` with its declared schema.

    The result is a lazy scan: only the columns a job uses are read, and its
    filters reach the Parquet reader as pushed predicates.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
