"""Closing gaps and overlaps between the versions of a claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.operators.ranking import pair_with_next
from trueup.sources import read_table
from trueup.sources.sinks import TABLES_DIR_CONF, job_folder


def repair_versions(versions: DataFrame) -> DataFrame:
    """Claim versions that follow one another: each ends when the next one of its claim starts.

    Of versions of a claim that start on the same day, the one with the greatest claim_version_key
    stays. A claim's last version keeps its end. delivered_valid_to is the end as it was given.
    Repairing a repaired dimension changes no end.
    """
    last = F.max(F.struct("claim_version_key", "loss_date_key", "valid_to")).alias("v")
    kept = versions.groupBy("claim_number", "valid_from").agg(last).select("claim_number", "valid_from", "v.*")
    paired = pair_with_next(kept, "claim_number", [F.col("valid_from")], ["valid_from"])
    return paired.select("claim_version_key", "claim_number", "loss_date_key", "valid_from",
                         F.coalesce("next_valid_from", "valid_to").alias("valid_to"), F.col("valid_to").alias("delivered_valid_to"))


def claim_versions_repair(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the repaired claim dimension as a table of its own; the delivered one stays as it is."""
    table_dir = table_dir or job_folder(spark, TABLES_DIR_CONF, "tables", "claim_versions_repaired", tables_dir)
    repair_versions(read_table(spark, tables_dir, "claim_versions")).write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


# Reference SQL (DuckDB) for the query above.
CLAIM_VERSIONS_REPAIR_SQL = """
SELECT claim_version_key, claim_number, loss_date_key, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY claim_number ORDER BY valid_from), valid_to) AS valid_to, valid_to AS delivered_valid_to
FROM (SELECT * FROM claim_versions
      QUALIFY row_number() OVER (PARTITION BY claim_number, valid_from ORDER BY claim_version_key DESC) = 1)
"""
