"""Reading corpus tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trueup.sources.tables import table_path


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Corpus table `name` of a tables folder, with the columns its files have."""
    return spark.read.parquet(table_path(tables_dir, name))
