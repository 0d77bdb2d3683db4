"""Period close: run the five audits at their periods and summarise them.

Each audit publishes its control totals and exceptions into its own period
folder (replacing an earlier run of that period). The summary is computed
from what was published, so it describes exactly the reports on disk: per
audit, the number of exception rows and whether every source and target
control total agrees (within the tolerance for the tolerance audits, exactly
for the others, reading a missing total as 0). The summary is written as a
table too; a re-run or a restart replaces every part it writes.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.operators.lineage import materialize
from trueup.plans import ceded, claims, fees, premium, xol
from trueup.sources.sinks import read_period_part, report_root

SUMMARY_FOLDER = "period_close_summary"

# (audit, period, tolerance or None for exact, {totals part: [(measure, side column)]})
AUDITS = (
    ("premium", premium.PERIOD, premium.TOLERANCE, {
        "control_totals": [(m, f"{side}_{m}") for m in ("written_premium", "earned_premium")
                           for side in ("source", "target")]}),
    ("claims", claims.PERIOD, claims.TOLERANCE, {
        "control_totals": [(m, f"{side}_{m}") for m in claims.MEASURES
                           for side in ("source", "target")]}),
    ("ceded", ceded.PERIOD, None, {
        "source_totals": [(m, f"source_{m}") for m in ("written_premium", "earned_premium")],
        "target_totals": [(m, f"target_{m}") for m in ("written_premium", "earned_premium")]}),
    ("fees", fees.PERIOD, None, {
        "source_totals": [(m, f"source_{m}") for m in fees.MEASURES],
        "target_totals": [(m, f"target_{m}") for m in fees.MEASURES]}),
    ("xol", xol.PERIOD, None, {
        "source_totals": [(m, f"source_{m}") for m in ("written_premium", "earned_premium")],
        "target_totals": [(m, f"target_{m}") for m in ("written_premium", "earned_premium")]}),
)

RUNNERS = {
    "premium": premium.premium_audit,
    "claims": claims.claims_audit,
    "ceded": ceded.ceded_audit,
    "fees": fees.fees_audit,
    "xol": xol.xol_audit,
}


def _totals_long(spark, root, audit, period, parts):
    """Published totals of one audit as rows (audit, measure, side, amount)."""
    frames = []
    for part, columns in parts.items():
        df = read_period_part(spark, root, audit, part, period)
        for measure, column in columns:
            side = column.split("_", 1)[0]
            frames.append(df.select(F.lit(audit).alias("audit"), F.lit(measure).alias("measure"),
                                    F.lit(side).alias("side"),
                                    F.col(column).cast("decimal(38,4)").alias("amount")))
    return reduce(DataFrame.unionByName, frames)


def closing_periods(periods: dict[str, int] | None = None) -> dict[str, int]:
    """The period that each audit closes: as given by audit name, else its usual one."""
    usual = {audit: period for audit, period, _, _ in AUDITS}
    if unknown := set(periods or {}) - set(usual):
        raise ValueError(f"no such audit: {', '.join(sorted(unknown))}")
    return usual | (periods or {})


def summary_folder(periods: dict[str, int] | None = None) -> str:
    """Folder of a close's summary within the reports, named for the periods it closes."""
    return f"{SUMMARY_FOLDER}/close=" + "-".join(str(p) for p in closing_periods(periods).values())


def summarize_published(spark: SparkSession, report_dir: str | None = None,
                        periods: dict[str, int] | None = None) -> DataFrame:
    """Summary of the published period reports of the five audits, one row per audit."""
    root, closing = report_root(spark, report_dir), closing_periods(periods)
    totals = reduce(DataFrame.unionByName, [
        _totals_long(spark, root, audit, closing[audit], parts) for audit, _, _, parts in AUDITS])
    per_measure = totals.groupBy("audit", "measure").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "source", F.col("amount"))), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.when(F.col("side") == "target", F.col("amount"))), F.lit(0)).alias("t"))
    tolerance = F.lit(None).cast("decimal(38,4)")
    for audit, _, tol, _ in AUDITS:
        if tol is not None:
            tolerance = F.when(F.col("audit") == audit, F.lit(Decimal(str(tol)))).otherwise(tolerance)
    gap = F.abs(F.col("s") - F.col("t"))
    agree = F.when(tolerance.isNull(), gap == 0).otherwise(gap < tolerance)
    agreement = per_measure.groupBy("audit").agg(F.bool_and(agree).alias("totals_agree"))

    counts = reduce(DataFrame.unionByName, [
        read_period_part(spark, root, audit, "exceptions", period).select(
            F.lit(audit).alias("audit"), F.lit(period).cast("int").alias("accounting_period_key"))
        for audit, period in closing.items()
    ]).groupBy("audit").agg(F.count(F.lit(1)).alias("exceptions"))
    periods = reduce(DataFrame.unionByName, [
        spark.range(1).select(F.lit(audit).alias("audit"),
                              F.lit(period).cast("int").alias("accounting_period_key"))
        for audit, period in closing.items()])
    return (periods.join(counts, "audit", "left").join(agreement, "audit", "left")
            .select("audit", "accounting_period_key",
                    F.coalesce(F.col("exceptions"), F.lit(0)).cast("bigint").alias("exceptions"),
                    "totals_agree"))


def period_close_audit_summary(spark: SparkSession, tables_dir: str, report_dir: str | None = None,
                               periods: dict[str, int] | None = None) -> DataFrame:
    """Run all five audits, publish their reports and a summary; return the summary.

    periods: the period to close by audit name, for those that don't close their usual one. Each
    close has its own summary, which a re-run replaces.
    """
    for audit, period in closing_periods(periods).items():
        RUNNERS[audit](spark, tables_dir, period, report_dir=report_dir)
    summary = materialize(summarize_published(spark, report_dir, periods))
    summary.write.mode("overwrite").parquet(f"{report_root(spark, report_dir)}/{summary_folder(periods)}")
    return summary


# Reference SQL (DuckDB) for the summary.
def _agree_sql(pairs, tolerance):
    test = "= 0" if tolerance is None else f"< {tolerance}"
    return " AND ".join(f"abs(coalesce(({s}), 0) - coalesce(({t}), 0)) {test}" for s, t in pairs)


def _sum_of(sql, column):
    return f"(SELECT sum({column}) FROM ({sql}))"


_PREMIUM_AGREE = _agree_sql(
    [(_sum_of(premium.PREMIUM_CONTROL_TOTALS_SQL, f"source_{m}"),
      _sum_of(premium.PREMIUM_CONTROL_TOTALS_SQL, f"target_{m}"))
     for m in ("written_premium", "earned_premium")], premium.TOLERANCE)
_CLAIMS_AGREE = _agree_sql(
    [(_sum_of(claims.CLAIMS_CONTROL_TOTALS_SQL, f"source_{m}"),
      _sum_of(claims.CLAIMS_CONTROL_TOTALS_SQL, f"target_{m}")) for m in claims.MEASURES],
    claims.TOLERANCE)
_CEDED_AGREE = _agree_sql(
    [(_sum_of(ceded.CEDED_SOURCE_TOTALS_SQL, f"source_{m}"),
      _sum_of(ceded.CEDED_TARGET_TOTALS_SQL, f"target_{m}"))
     for m in ("written_premium", "earned_premium")], None)
_FEES_AGREE = _agree_sql(
    [(_sum_of(fees.FEES_SOURCE_TOTALS_SQL, f"source_{m}"),
      _sum_of(fees.FEES_TARGET_TOTALS_SQL, f"target_{m}")) for m in fees.MEASURES], None)
_XOL_AGREE = _agree_sql(
    [(_sum_of(xol.XOL_SOURCE_TOTALS_SQL, f"source_{m}"),
      _sum_of(xol.XOL_TARGET_TOTALS_SQL, f"target_{m}"))
     for m in ("written_premium", "earned_premium")], None)

PERIOD_CLOSE_AUDIT_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{audit}' AS audit, CAST({period} AS INTEGER) AS accounting_period_key, "
    f"(SELECT count(*) FROM ({sql})) AS exceptions, ({agree}) AS totals_agree"
    for audit, period, sql, agree in (
        ("premium", premium.PERIOD, premium.PREMIUM_AUDIT_SQL, _PREMIUM_AGREE),
        ("claims", claims.PERIOD, claims.CLAIMS_AUDIT_SQL, _CLAIMS_AGREE),
        ("ceded", ceded.PERIOD, ceded.CEDED_AUDIT_SQL, _CEDED_AGREE),
        ("fees", fees.PERIOD, fees.FEES_AUDIT_SQL, _FEES_AGREE),
        ("xol", xol.PERIOD, xol.XOL_AUDIT_SQL, _XOL_AGREE),
    ))
