"""Where jobs publish their reports, and how a period's output is replaced.

Reports live under one root folder. It is taken, in order, from an explicit
argument, the session setting `trueup.report.dir`, or a `trueup` folder in the
cluster's shared `spark.checkpoint.dir`. A period's report is written into its
own `accounting_period_key=<P>` folder with overwrite, so a re-run replaces
exactly that period (including when it now has no exceptions) and leaves other
periods untouched; the folders read back as one partitioned table.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from trueup.operators.lineage import checkpoint_dir

REPORT_DIR_CONF = "trueup.report.dir"
STATE_DIR_CONF = "trueup.state.dir"
TABLES_DIR_CONF = "trueup.tables.dir"


def shared_dir(spark: SparkSession, conf_key: str, leaf: str) -> str:
    """A folder every executor can reach, for reports, tables and stream state.

    Uses the session setting `conf_key`, else `trueup/<leaf>` in the folder for intermediates.
    """
    configured = spark.conf.get(conf_key, None)
    return configured.rstrip("/") if configured else f"{checkpoint_dir(spark).rstrip('/')}/trueup/{leaf}"


def report_root(spark: SparkSession, report_dir: str | None = None) -> str:
    """Root folder of published audit reports."""
    return report_dir.rstrip("/") if report_dir else shared_dir(spark, REPORT_DIR_CONF, "reports")


def state_root(spark: SparkSession, state_dir: str | None = None) -> str:
    """Root folder of streaming checkpoints and the tables streams publish."""
    return state_dir.rstrip("/") if state_dir else shared_dir(spark, STATE_DIR_CONF, "streams")


def tables_root(spark: SparkSession, tables_dir: str | None = None) -> str:
    """Root folder of the staging and warehouse tables the load jobs maintain."""
    return tables_dir.rstrip("/") if tables_dir else shared_dir(spark, TABLES_DIR_CONF, "tables")


def job_folder(spark: SparkSession, conf_key: str, leaf: str, job: str, tables_dir: str) -> str:
    """Folder of a job that keeps what it has written.

    With the session setting `conf_key`, it is named for the job and the tables it reads, so that
    running the job again goes on from there. Without it, every run starts in a folder of its own.
    """
    root = shared_dir(spark, conf_key, leaf)
    if spark.conf.get(conf_key, None) is None:
        return new_run_folder(root, job)
    return f"{root}/{job}-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


def new_run_folder(root: str, prefix: str) -> str:
    """A folder name under `root` that no earlier run used."""
    return f"{root}/{prefix}-{uuid.uuid4().hex[:12]}"


def period_folder(root: str, audit: str, part: str, period_key: int) -> str:
    return f"{root}/{audit}/{part}/accounting_period_key={period_key}"


def write_period_part(df: DataFrame, root: str, audit: str, part: str, period_key: int) -> str:
    """Replace one period's folder of one report part with `df`.

    The period column is implied by the folder name, so a column of that name
    is dropped before writing.
    """
    path = period_folder(root, audit, part, period_key)
    if "accounting_period_key" in df.columns:
        df = df.drop("accounting_period_key")
    df.write.mode("overwrite").parquet(path)
    return path


def read_period_part(spark: SparkSession, root: str, audit: str, part: str,
                     period_key: int) -> DataFrame:
    """Read back one period's published report part (without the period column)."""
    return spark.read.parquet(period_folder(root, audit, part, period_key))


def report_exists(root: str, audit: str, part: str, period_key: int) -> bool:
    """True when a local report folder holds a committed write (used by tests and tools)."""
    return os.path.exists(os.path.join(period_folder(root, audit, part, period_key), "_SUCCESS"))
