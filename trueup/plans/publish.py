"""Publishing an audit's period report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trueup.operators.lineage import materialize
from trueup.sources.sinks import report_root, write_period_part


def publish_period_report(spark: SparkSession, audit: str, period_key: int,
                          parts: dict[str, DataFrame], result: str,
                          report_dir: str | None = None) -> DataFrame:
    """Write each report part into the audit's folder for the period and return the `result` part.

    Each part replaces that period's earlier output. The returned frame is
    stored apart from the report, so it stays as it is when a later run
    replaces the report.
    """
    root = report_root(spark, report_dir)
    kept = materialize(parts[result])
    for name, df in parts.items():
        write_period_part(kept if name == result else df, root, audit, name, period_key)
    return kept
