"""Direct premium audit.

The warehouse holds written and earned premium per policy in monthly period
snapshots (`premium_facts`, direct premium system). Staging holds a premium
archive (`premium_archive`) of written and unearned premium in force per
policy at each report date. Earned premium for the period is rolled forward
from the archive: the closing written premium less the increase in unearned
premium between the two latest report dates before the period date.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.functions import money_sum, period_date
from trueup.functions.periods import period_to_date
from trueup.operators import reconcile, sized_broadcast
from trueup.operators.lineage import materialize
from trueup.plans.publish import publish_period_report
from trueup.sources import read_table

PERIOD = 20220930
DIRECT_PREMIUM_SYSTEM = 107
TOLERANCE = Decimal("0.5")

# Attributes the staging side does not carry, stated as the constants the audit compares with.
SOURCE_CONSTANTS = (
    ("reporting_company", "PH"),
    ("product_code", "FL"),
    ("aslob_code", "23"),
    ("experience_product", "61"),
    ("business_type", "Direct"),
)
DESCRIPTIVE = tuple(name for name, _ in SOURCE_CONSTANTS)


def _archive(spark, tables_dir):
    return read_table(spark, tables_dir, "premium_archive")


def policy_year_key(archive: DataFrame):
    """Staging policy key: policy number followed by the four-digit effective year (null if either is null)."""
    year = F.lpad(F.year(archive["policy_effective_date"]).cast("string"), 4, "0")
    return F.concat(archive["policy_number"], year)


def _earned(w, u_closing, u_opening):
    """W - U(closing) + U(opening) over the non-null parts; null when all three are null."""
    all_null = w.isNull() & u_closing.isNull() & u_opening.isNull()
    value = (F.coalesce(w, F.lit(0)) - F.coalesce(u_closing, F.lit(0))
             + F.coalesce(u_opening, F.lit(0)))
    return F.when(~all_null, value)


def _snapshot_dates_frame(spark, tables_dir, period):
    archive = _archive(spark, tables_dir).select("report_date")
    d1 = archive.where(F.col("report_date") < period_date(period)).select(
        F.max("report_date")).scalar()
    return (archive.where(F.col("report_date") < d1)
            .agg(F.max("report_date").alias("second_prior_report_date"))
            .select(F.lit(period).cast("int").alias("accounting_period_key"),
                    d1.alias("prior_report_date"), "second_prior_report_date"))


def premium_snapshot_dates(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """The two latest distinct report dates strictly before the period date, as one row."""
    return _snapshot_dates_frame(spark, tables_dir, period)


def snapshot_dates(spark: SparkSession, tables_dir: str, period: int = PERIOD):
    """(d1, d2) as Python dates, so the roll-forward can prune the archive scan to them."""
    row = _snapshot_dates_frame(spark, tables_dir, period).first()
    return row["prior_report_date"], row["second_prior_report_date"]


def premium_earned_rollforward(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Source written and earned premium per policy-year and state for the period.

    Only the archive rows of the two snapshot dates are read (their dates are
    looked up first and pushed into the scan as literals).
    """
    d1, d2 = snapshot_dates(spark, tables_dir, period)
    archive = _archive(spark, tables_dir)
    wanted = [d for d in (d1, d2) if d is not None]
    rows = archive.where(F.col("report_date").isin(wanted)) if wanted else archive.where(F.lit(False))
    at_d1 = F.col("report_date") == F.lit(d1)
    at_d2 = F.col("report_date") == F.lit(d2) if d2 is not None else F.lit(False)
    sums = rows.groupBy(policy_year_key(archive).alias("policy_number"),
                        F.col("property_state").alias("premium_state_code")).agg(
        F.sum(F.when(at_d1, F.col("total_written_premium"))).alias("w"),
        F.sum(F.when(at_d1, F.col("unearned_written_premium"))).alias("u1"),
        F.sum(F.when(at_d2, F.col("unearned_written_premium"))).alias("u2"))
    return _source_columns(sums, F.lit(period).cast("int"))


def _source_columns(sums: DataFrame, period) -> DataFrame:
    """Source rows from per-key sums w = W(d1), u1 = U(d1), u2 = U(d2)."""
    return sums.select(
        period.alias("accounting_period_key"),
        "policy_number", "premium_state_code",
        *[F.lit(v).alias(k) for k, v in SOURCE_CONSTANTS],
        F.coalesce(F.col("w"), F.lit(0)).cast("decimal(38,4)").alias("source_written_premium"),
        _earned(F.col("w"), F.col("u1"), F.col("u2")).cast("decimal(38,4)")
        .alias("source_earned_premium"))


def _target_facts(spark, tables_dir, period=None):
    facts = read_table(spark, tables_dir, "premium_facts").where(
        F.col("source_system_key") == DIRECT_PREMIUM_SYSTEM)
    if period is not None:
        facts = facts.where(F.col("accounting_period_key") == period)
    return facts


def premium_target_rollup(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Warehouse written and earned premium per policy, state, company, product, line and business type.

    Facts are first summed per dimension key combination, which shrinks what
    reaches the policy dimension join; unmatched or null keys keep the fact
    with null attributes (left joins). The small fixed ASLOB and coverage
    tables are broadcast after a size check; the policy dimension, which grows
    with the data, is joined as the planner sees fit.
    """
    facts = _target_facts(spark, tables_dir, period)
    partial = facts.groupBy("accounting_period_key", "policy_number", "premium_state_code",
                            "reporting_company", "aslob_key", "coverage_key", "policy_key").agg(
        F.sum("written_premium_amount").alias("w"), F.sum("earned_premium_amount").alias("e"))
    aslob = sized_broadcast(read_table(spark, tables_dir, "aslob_dim").select("aslob_key", "aslob_code"))
    coverage = sized_broadcast(read_table(spark, tables_dir, "coverage_dim")
                               .select("coverage_key", "product_code", "experience_product"))
    policy = read_table(spark, tables_dir, "policy_dim").select("policy_key", "business_type")
    joined = (partial.join(aslob, "aslob_key", "left").join(coverage, "coverage_key", "left")
              .join(policy, "policy_key", "left"))
    return joined.groupBy("accounting_period_key", "policy_number", "premium_state_code",
                          "reporting_company", "product_code", "aslob_code",
                          "experience_product", "business_type").agg(
        money_sum("w").alias("target_written_premium"),
        money_sum("e").alias("target_earned_premium"))


def _control_totals(source: DataFrame, target: DataFrame, period: int) -> DataFrame:
    """One row of source and target totals, from one aggregate over both sides (no join)."""
    both = (source.select(F.lit("s").alias("side"), F.col("source_written_premium").alias("w"),
                          F.col("source_earned_premium").alias("e"))
            .unionByName(target.select(F.lit("t").alias("side"),
                                       F.col("target_written_premium").alias("w"),
                                       F.col("target_earned_premium").alias("e"))))
    is_s, is_t = F.col("side") == "s", F.col("side") == "t"
    return both.agg(
        money_sum(F.when(is_s, F.col("w"))).alias("source_written_premium"),
        money_sum(F.when(is_t, F.col("w"))).alias("target_written_premium"),
        money_sum(F.when(is_s, F.col("e"))).alias("source_earned_premium"),
        money_sum(F.when(is_t, F.col("e"))).alias("target_earned_premium"),
    ).select(F.lit(period).cast("int").alias("accounting_period_key"), "*")


def premium_control_totals(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Source and target written and earned premium for the period, one row."""
    return _control_totals(premium_earned_rollforward(spark, tables_dir, period),
                           premium_target_rollup(spark, tables_dir, period), period)


def premium_exceptions(target: DataFrame, source: DataFrame, tolerance=TOLERANCE) -> DataFrame:
    """Keys whose written or earned premium differs by the tolerance or more, by policy number.

    Pairs on period, policy and state only; the other attributes are carried
    and take the target's value, so a policy with several products meets the
    whole source amount once per target row.
    """
    return _exception_rows(target, source, tolerance).orderBy(F.col("policy_number").asc_nulls_first())


def _exception_rows(target: DataFrame, source: DataFrame, tolerance) -> DataFrame:
    keys = [(k, k, k) for k in ("accounting_period_key", "policy_number", "premium_state_code")]
    diff = reconcile(source, target, keys=keys,
                     measures=[("source_written_premium", "target_written_premium"),
                               ("source_earned_premium", "target_earned_premium")],
                     tolerance=tolerance, prefer="target",
                     carry=[(k, k, k) for k in DESCRIPTIVE])
    return diff.select("accounting_period_key", "policy_number", "premium_state_code", *DESCRIPTIVE,
                       "source_written_premium", "target_written_premium",
                       "source_earned_premium", "target_earned_premium")


def premium_audit(spark: SparkSession, tables_dir: str, period: int = PERIOD,
                  report_dir: str | None = None, tolerance=TOLERANCE) -> DataFrame:
    """Run the premium audit for a period: publish control totals and exceptions, return the exceptions."""
    target = materialize(premium_target_rollup(spark, tables_dir, period))
    source = materialize(premium_earned_rollforward(spark, tables_dir, period))
    parts = {
        "control_totals": _control_totals(source, target, period),
        "exceptions": premium_exceptions(target, source, tolerance),
    }
    return publish_period_report(spark, "premium", period, parts, "exceptions", report_dir)


def _previous_dates(dates: DataFrame, date_col: str, prev_col: str) -> DataFrame:
    """For each distinct date, the latest distinct date strictly before it (null for the first).

    Load dates are bounded by the calendar (at most one per day), so the
    distinct dates are ordered in one small window task; no pairs of dates are
    formed.
    """
    distinct = dates.select(date_col).distinct()
    return distinct.select(date_col, F.lag(date_col).over(Window.orderBy(date_col)).alias(prev_col))


def _latest_date_before(periods: DataFrame, dates: DataFrame) -> DataFrame:
    """Per period, the latest report date strictly before its period date (an as-of lookup).

    Periods and distinct report dates (both calendar-bounded) are merged into
    one ordered sequence; a period takes the last report date seen before it.
    At equal dates the period sorts first, so a report on the period date
    itself does not count.
    """
    merged = (periods.select(F.col("period_date").alias("_d"), F.lit(0).alias("_kind"),
                             "accounting_period_key")
              .unionByName(dates.select(F.col("report_date").alias("_d"), F.lit(1).alias("_kind"),
                                        F.lit(None).cast("int").alias("accounting_period_key"))))
    before = Window.orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.when(F.col("_kind") == 1, F.col("_d")), ignorenulls=True).over(before)
    return (merged.select("accounting_period_key", "_kind", latest.alias("d1"))
            .where(F.col("_kind") == 0).drop("_kind"))


def premium_control_totals_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium audit control totals for every warehouse period of the direct premium system.

    Each period gets its own snapshot dates. Per-key roll-forward totals add up
    to per-date archive totals (written at d1 less unearned at d1 plus
    unearned at d2, over the non-null parts), and dimension lookups on unique
    keys neither add nor drop facts, so one pass over each input suffices.
    """
    facts = _target_facts(spark, tables_dir)
    target = facts.groupBy("accounting_period_key").agg(
        money_sum("written_premium_amount").alias("target_written_premium"),
        money_sum("earned_premium_amount").alias("target_earned_premium"))
    periods = target.select(
        "accounting_period_key",
        F.to_date(F.col("accounting_period_key").cast("string"), "yyyyMMdd").alias("period_date"))

    per_date = _archive(spark, tables_dir).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_written_premium").alias("w"),
        F.sum("unearned_written_premium").alias("u"))
    dates = sized_broadcast(per_date)
    d1 = _latest_date_before(periods, per_date.select("report_date"))
    prev = _previous_dates(per_date.select("report_date"), "report_date", "d2")
    at1 = dates.select(F.col("report_date").alias("d1"), F.col("n").alias("n1"),
                       F.col("w").alias("w1"), F.col("u").alias("u1"))
    at2 = dates.select(F.col("report_date").alias("d2"), F.col("n").alias("n2"),
                       F.col("u").alias("u2"))
    snap = (d1.join(sized_broadcast(prev).withColumnRenamed("report_date", "d1"), "d1", "left")
            .join(at1, "d1", "left").join(at2, "d2", "left"))
    has_keys = (F.coalesce(F.col("n1"), F.lit(0)) + F.coalesce(F.col("n2"), F.lit(0))) > 0
    source = snap.select(
        "accounting_period_key",
        F.when(has_keys, F.coalesce(F.col("w1"), F.lit(0))).cast("decimal(38,4)")
        .alias("source_written_premium"),
        _earned(F.col("w1"), F.col("u1"), F.col("u2")).cast("decimal(38,4)")
        .alias("source_earned_premium"))
    return source.join(target, "accounting_period_key").select(
        "accounting_period_key", "source_written_premium", "target_written_premium",
        "source_earned_premium", "target_earned_premium")


def premium_exception_counts_by_period(spark: SparkSession, tables_dir: str,
                                       tolerance=TOLERANCE) -> DataFrame:
    """The premium audit for every warehouse period at once: key and exception counts per period.

    One row per accounting period of the direct premium system: the number of
    staging keys (policy-year and state) rolled forward for it, the number of
    warehouse rollup rows, and the number of exception rows the period's audit
    reports, so breaks can be followed from close to close.

    Each period's two snapshot dates come from the calendar of report dates
    (bounded by the calendar, so the date-to-period table is broadcast after a
    size check). An archive row at date D is tagged with every period that
    uses D as its closing (d1) or opening (d2) snapshot and summed per period
    and key, all in one shuffle of partially combined rows; the warehouse
    side rolls up all periods in one pass; and the pairing is one full join on
    (period, policy, state).
    """
    facts = _target_facts(spark, tables_dir)
    periods = facts.select("accounting_period_key").distinct().select(
        "accounting_period_key",
        F.to_date(F.col("accounting_period_key").cast("string"), "yyyyMMdd").alias("period_date"))
    archive = _archive(spark, tables_dir)
    report_dates = archive.select("report_date").distinct()
    d1 = _latest_date_before(periods, report_dates).where(F.col("d1").isNotNull())
    prev = _previous_dates(report_dates, "report_date", "d2").withColumnRenamed("report_date", "d1")
    snap = d1.join(prev, "d1", "left")
    roles = sized_broadcast(
        snap.select("accounting_period_key", F.col("d1").alias("report_date"), F.lit(1).alias("_role"))
        .unionByName(snap.where(F.col("d2").isNotNull())
                     .select("accounting_period_key", F.col("d2").alias("report_date"),
                             F.lit(2).alias("_role"))))
    tagged = archive.join(roles, "report_date")
    closing, opening = F.col("_role") == 1, F.col("_role") == 2
    sums = tagged.groupBy("accounting_period_key", policy_year_key(archive).alias("policy_number"),
                          F.col("property_state").alias("premium_state_code")).agg(
        F.sum(F.when(closing, F.col("total_written_premium"))).alias("w"),
        F.sum(F.when(closing, F.col("unearned_written_premium"))).alias("u1"),
        F.sum(F.when(opening, F.col("unearned_written_premium"))).alias("u2"))
    source = _source_columns(sums, F.col("accounting_period_key"))
    target = premium_target_rollup(spark, tables_dir, None)

    counts = [
        source.groupBy("accounting_period_key").agg(F.count(F.lit(1)).alias("source_keys")),
        target.groupBy("accounting_period_key").agg(F.count(F.lit(1)).alias("target_groups")),
        _exception_rows(target, source, tolerance).groupBy("accounting_period_key")
        .agg(F.count(F.lit(1)).alias("exceptions")),
    ]
    out = periods.select("accounting_period_key")
    for c in counts:
        out = out.join(c, "accounting_period_key", "left")
    return out.select(
        "accounting_period_key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("source_keys", "target_groups", "exceptions")])


def upr_rollforward_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earned premium per policy-year and state for every pair of consecutive report dates.

    Each per-date aggregate row is used twice: as the closing snapshot of its
    own date's pair and as the opening snapshot of the next date's pair. The
    two roles are stacked and summed in one shuffle on (date, key).
    """
    archive = _archive(spark, tables_dir)
    per_key = archive.groupBy("report_date",
                              policy_year_key(archive).alias("policy_number"),
                              F.col("property_state").alias("premium_state_code")).agg(
        F.sum("total_written_premium").alias("w"), F.sum("unearned_written_premium").alias("u"))
    prev = sized_broadcast(_previous_dates(
        archive.select("report_date").distinct(), "report_date", "prior_report_date")
        .where(F.col("prior_report_date").isNotNull()))
    closing = per_key.join(prev, "report_date").select(
        "report_date", "prior_report_date", "policy_number", "premium_state_code",
        "w", F.col("u").alias("u_closing"), F.lit(None).cast("decimal(29,4)").alias("u_opening"))
    opening = per_key.withColumnRenamed("report_date", "prior_report_date").join(
        prev, "prior_report_date").select(
        "report_date", "prior_report_date", "policy_number", "premium_state_code",
        F.lit(None).cast("decimal(29,4)").alias("w"), F.lit(None).cast("decimal(29,4)").alias("u_closing"),
        F.col("u").alias("u_opening"))
    sums = closing.unionByName(opening).groupBy(
        "report_date", "prior_report_date", "policy_number", "premium_state_code").agg(
        F.sum("w").alias("w"), F.sum("u_closing").alias("u1"), F.sum("u_opening").alias("u2"))
    return sums.select(
        "report_date", "prior_report_date", "policy_number", "premium_state_code",
        F.coalesce(F.col("w"), F.lit(0)).cast("decimal(38,4)").alias("written_premium"),
        _earned(F.col("w"), F.col("u1"), F.col("u2")).cast("decimal(38,4)").alias("earned_premium"))


def premium_state_leaderboard(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """States by warehouse written premium for the period and direct system, largest first."""
    facts = _target_facts(spark, tables_dir, period)
    return (facts.groupBy("premium_state_code")
            .agg(money_sum("written_premium_amount").alias("written_premium"))
            .orderBy(F.col("written_premium").desc_nulls_last(),
                     F.col("premium_state_code").asc_nulls_first()))


# Reference SQL (DuckDB) for the queries above.
PREMIUM_SNAPSHOT_DATES_SQL = """
WITH d1 AS (SELECT max(report_date) AS d FROM premium_archive WHERE report_date < DATE '2022-09-30')
SELECT 20220930 AS accounting_period_key, (SELECT d FROM d1) AS prior_report_date,
       (SELECT max(report_date) FROM premium_archive WHERE report_date < (SELECT d FROM d1))
         AS second_prior_report_date
"""

_ROLLFORWARD_CORE_SQL = """
  SELECT policy_number || lpad(CAST(year(policy_effective_date) AS VARCHAR), 4, '0') AS policy_number,
         property_state AS premium_state_code,
         sum(CASE WHEN report_date = (SELECT prior_report_date FROM dates) THEN total_written_premium END) AS w,
         sum(CASE WHEN report_date = (SELECT prior_report_date FROM dates) THEN unearned_written_premium END) AS u1,
         sum(CASE WHEN report_date = (SELECT second_prior_report_date FROM dates) THEN unearned_written_premium END) AS u2
  FROM premium_archive
  WHERE report_date = (SELECT prior_report_date FROM dates)
     OR report_date = (SELECT second_prior_report_date FROM dates)
  GROUP BY 1, 2
"""

PREMIUM_EARNED_ROLLFORWARD_SQL = f"""
WITH dates AS ({PREMIUM_SNAPSHOT_DATES_SQL}), k AS ({_ROLLFORWARD_CORE_SQL})
SELECT 20220930 AS accounting_period_key, policy_number, premium_state_code,
       'PH' AS reporting_company, 'FL' AS product_code, '23' AS aslob_code,
       '61' AS experience_product, 'Direct' AS business_type,
       CAST(coalesce(w, 0) AS DECIMAL(38,4)) AS source_written_premium,
       CAST(CASE WHEN w IS NULL AND u1 IS NULL AND u2 IS NULL THEN NULL
            ELSE coalesce(w, 0) - coalesce(u1, 0) + coalesce(u2, 0) END AS DECIMAL(38,4))
         AS source_earned_premium
FROM k
"""

PREMIUM_TARGET_ROLLUP_SQL = """
SELECT f.accounting_period_key, f.policy_number, f.premium_state_code, f.reporting_company,
       c.product_code, a.aslob_code, c.experience_product, p.business_type,
       CAST(sum(f.written_premium_amount) AS DECIMAL(38,4)) AS target_written_premium,
       CAST(sum(f.earned_premium_amount) AS DECIMAL(38,4)) AS target_earned_premium
FROM premium_facts f
LEFT JOIN aslob_dim a ON f.aslob_key = a.aslob_key
LEFT JOIN coverage_dim c ON f.coverage_key = c.coverage_key
LEFT JOIN policy_dim p ON f.policy_key = p.policy_key
WHERE f.accounting_period_key = 20220930 AND f.source_system_key = 107
GROUP BY ALL
"""

PREMIUM_CONTROL_TOTALS_SQL = f"""
SELECT 20220930 AS accounting_period_key,
       (SELECT CAST(sum(source_written_premium) AS DECIMAL(38,4)) FROM ({PREMIUM_EARNED_ROLLFORWARD_SQL})) AS source_written_premium,
       (SELECT CAST(sum(target_written_premium) AS DECIMAL(38,4)) FROM ({PREMIUM_TARGET_ROLLUP_SQL})) AS target_written_premium,
       (SELECT CAST(sum(source_earned_premium) AS DECIMAL(38,4)) FROM ({PREMIUM_EARNED_ROLLFORWARD_SQL})) AS source_earned_premium,
       (SELECT CAST(sum(target_earned_premium) AS DECIMAL(38,4)) FROM ({PREMIUM_TARGET_ROLLUP_SQL})) AS target_earned_premium
"""

PREMIUM_AUDIT_SQL = f"""
SELECT coalesce(t.accounting_period_key, s.accounting_period_key) AS accounting_period_key,
       coalesce(t.policy_number, s.policy_number) AS policy_number,
       coalesce(t.premium_state_code, s.premium_state_code) AS premium_state_code,
       coalesce(t.reporting_company, s.reporting_company) AS reporting_company,
       coalesce(t.product_code, s.product_code) AS product_code,
       coalesce(t.aslob_code, s.aslob_code) AS aslob_code,
       coalesce(t.experience_product, s.experience_product) AS experience_product,
       coalesce(t.business_type, s.business_type) AS business_type,
       s.source_written_premium, t.target_written_premium,
       s.source_earned_premium, t.target_earned_premium
FROM ({PREMIUM_TARGET_ROLLUP_SQL}) t
FULL OUTER JOIN ({PREMIUM_EARNED_ROLLFORWARD_SQL}) s
  ON t.accounting_period_key = s.accounting_period_key AND t.policy_number = s.policy_number
 AND t.premium_state_code = s.premium_state_code
WHERE abs(coalesce(t.target_written_premium, 0) - coalesce(s.source_written_premium, 0)) >= 0.5
   OR abs(coalesce(t.target_earned_premium, 0) - coalesce(s.source_earned_premium, 0)) >= 0.5
ORDER BY policy_number NULLS FIRST
"""

PREMIUM_STATE_LEADERBOARD_SQL = """
SELECT premium_state_code, CAST(sum(written_premium_amount) AS DECIMAL(38,4)) AS written_premium
FROM premium_facts WHERE accounting_period_key = 20220930 AND source_system_key = 107
GROUP BY premium_state_code
ORDER BY written_premium DESC NULLS LAST, premium_state_code NULLS FIRST
"""

UPR_ROLLFORWARD_ALL_DATES_SQL = """
WITH d AS (SELECT DISTINCT report_date FROM premium_archive),
pairs AS (SELECT a.report_date, (SELECT max(b.report_date) FROM d b WHERE b.report_date < a.report_date) AS prior_report_date FROM d a),
k AS (
  SELECT p.report_date, p.prior_report_date,
         x.policy_number || lpad(CAST(year(x.policy_effective_date) AS VARCHAR), 4, '0') AS policy_number,
         x.property_state AS premium_state_code,
         sum(CASE WHEN x.report_date = p.report_date THEN x.total_written_premium END) AS w,
         sum(CASE WHEN x.report_date = p.report_date THEN x.unearned_written_premium END) AS u1,
         sum(CASE WHEN x.report_date = p.prior_report_date THEN x.unearned_written_premium END) AS u2
  FROM pairs p JOIN premium_archive x
    ON x.report_date = p.report_date OR x.report_date = p.prior_report_date
  WHERE p.prior_report_date IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT report_date, prior_report_date, policy_number, premium_state_code,
       CAST(coalesce(w, 0) AS DECIMAL(38,4)) AS written_premium,
       CAST(CASE WHEN w IS NULL AND u1 IS NULL AND u2 IS NULL THEN NULL
            ELSE coalesce(w, 0) - coalesce(u1, 0) + coalesce(u2, 0) END AS DECIMAL(38,4)) AS earned_premium
FROM k
"""
