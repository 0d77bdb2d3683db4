"""Loading delivered feeds and snapshots into the tables the audits read.

* `claim_ledger_ingest`: the raw claim transaction feed becomes a clean
  staging ledger, one row per transaction, partitioned by process month, with
  unusable rows set aside in a quarantine table with their reason.
* `premium_archive_load`: premium snapshot loads are appended to the staging
  archive partitioned by report date; a reloaded date replaces its earlier load.
* `replace_fact_snapshot` / `snapshot_period_replace`: a redelivered warehouse
  snapshot replaces every row of its accounting periods and source systems.

Each job reads with the declared schema, writes through Spark's committer and
can be re-run or resumed after a stop without duplicating or losing rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions import month_text
from trueup.sources import read_table
from trueup.sources.loads import append_new_keys, read_if_exists, replace_partitions
from trueup.sources.schemas import SCHEMAS
from trueup.sources.sinks import TABLES_DIR_CONF, job_folder

NULL_AMOUNT = "null transaction_amount"
FACT_TABLES = ("premium_facts", "claim_facts", "fee_facts")
SNAPSHOT_KEYS = ("accounting_period_key", "source_system_key")


def _folder(spark, table_dir, name, tables_dir):
    return table_dir.rstrip("/") if table_dir else job_folder(spark, TABLES_DIR_CONF, "tables", name, tables_dir)


def ingest_claim_feed(spark: SparkSession, feed: DataFrame, ledger_dir: str) -> DataFrame:
    """Load one delivery of the claim transaction feed into the staging ledger at `ledger_dir`.

    Rows without an amount go to `<ledger_dir>/quarantine` with a `reason`.
    Every other transaction id is accepted once (its repeats are identical
    copies) into `<ledger_dir>/accepted`, partitioned by process month.
    Ids already in either table are skipped, so loading a feed again, or
    resuming after a stop, adds nothing twice. Returns the accepted table.
    """
    columns = SCHEMAS["claim_ledger"].fieldNames()
    bad = F.col("transaction_amount").isNull()
    quarantined = (feed.where(bad).dropDuplicates(["transaction_id"])
                   .select(*columns, F.lit(NULL_AMOUNT).alias("reason")))
    accepted = (feed.where(~bad).dropDuplicates(["transaction_id"])
                .select(*columns, month_text("process_date").alias("process_month")))
    append_new_keys(spark, quarantined, f"{ledger_dir}/quarantine", "transaction_id")
    append_new_keys(spark, accepted, f"{ledger_dir}/accepted", "transaction_id",
                    partition_by=("process_month",))
    return read_accepted_ledger(spark, ledger_dir)


def read_accepted_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The accepted staging ledger, with the feed's columns (the month partition dropped)."""
    df = read_if_exists(spark, f"{ledger_dir}/accepted", SCHEMAS["claim_ledger"])
    if df is None:
        return spark.createDataFrame([], SCHEMAS["claim_ledger"])
    return df.select(*SCHEMAS["claim_ledger"].fieldNames())


def read_quarantine(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Rows set aside by the ledger ingest, with the reason."""
    return spark.read.parquet(f"{ledger_dir}/quarantine")


def claim_ledger_ingest(spark: SparkSession, tables_dir: str,
                        ledger_dir: str | None = None) -> DataFrame:
    """Ingest the `claim_ledger` feed of `tables_dir` into a staging ledger and return the accepted rows.

    Without `ledger_dir`, the session setting `trueup.tables.dir` names the folder that holds the
    ledger, and loading again adds nothing twice. Without either, every call starts a new ledger.
    """
    feed = read_table(spark, tables_dir, "claim_ledger")
    return ingest_claim_feed(spark, feed, _folder(spark, ledger_dir, "claim_ledger", tables_dir))


def load_premium_snapshots(spark: SparkSession, loads: DataFrame, archive_dir: str) -> DataFrame:
    """Add premium snapshot loads to the archive at `archive_dir`, one partition per report date.

    A report date present in `loads` replaces that date's earlier partition;
    other dates are untouched. Rows are kept exactly as delivered, repeats
    included. Returns the whole archive.
    """
    columns = SCHEMAS["premium_archive"].fieldNames()
    replace_partitions(loads.select(*columns), archive_dir, ("report_date",))
    return spark.read.schema(SCHEMAS["premium_archive"]).parquet(archive_dir).select(*columns)


def premium_archive_load(spark: SparkSession, tables_dir: str,
                         archive_dir: str | None = None) -> DataFrame:
    """Load every report date of `premium_archive` into a staging archive and return the archive."""
    loads = read_table(spark, tables_dir, "premium_archive")
    return load_premium_snapshots(spark, loads, _folder(spark, archive_dir, "premium_archive", tables_dir))


def replace_fact_snapshot(spark: SparkSession, table: str, snapshot: DataFrame,
                          warehouse_dir: str) -> DataFrame:
    """Merge a delivered snapshot of fact table `table` into the warehouse at `warehouse_dir`.

    The table is partitioned by accounting period and source system. Every
    (period, system) pair present in `snapshot` is replaced as a whole, so rows
    the redelivery no longer has disappear and a repeated delivery changes
    nothing; other pairs stay as they were. Returns the merged table.
    """
    columns = SCHEMAS[table].fieldNames()
    path = f"{warehouse_dir.rstrip('/')}/{table}"
    replace_partitions(snapshot.select(*columns), path, SNAPSHOT_KEYS)
    return spark.read.schema(SCHEMAS[table]).parquet(path).select(*columns)


def snapshot_summary(spark: SparkSession, warehouse_dir: str, tables=FACT_TABLES) -> DataFrame:
    """Rows per fact table, accounting period and source system in the warehouse at `warehouse_dir`."""
    parts = [spark.read.schema(SCHEMAS[t]).parquet(f"{warehouse_dir.rstrip('/')}/{t}")
             .groupBy(*SNAPSHOT_KEYS).agg(F.count(F.lit(1)).alias("fact_rows"))
             .select(F.lit(t).alias("table_name"), *SNAPSHOT_KEYS, "fact_rows")
             for t in tables]
    return reduce(DataFrame.unionByName, parts)


def snapshot_period_replace(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                            tables=FACT_TABLES) -> DataFrame:
    """Merge the fact tables of `tables_dir`, as redelivered snapshots, into a warehouse folder.

    Each table's rows replace the warehouse rows of the same periods and
    source systems. Returns rows per table, period and source system after
    the merge.
    """
    warehouse_dir = _folder(spark, warehouse_dir, "warehouse", tables_dir)
    for t in tables:
        replace_fact_snapshot(spark, t, read_table(spark, tables_dir, t), warehouse_dir)
    return snapshot_summary(spark, warehouse_dir, tables)


# Reference SQL (DuckDB) for the queries above.
CLAIM_LEDGER_INGEST_SQL = """
SELECT * FROM claim_ledger WHERE transaction_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1
"""

PREMIUM_ARCHIVE_LOAD_SQL = "SELECT * FROM premium_archive"

SNAPSHOT_PERIOD_REPLACE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, accounting_period_key, source_system_key, count(*) AS fact_rows "
    f"FROM {t} GROUP BY ALL" for t in FACT_TABLES)
