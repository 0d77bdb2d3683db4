"""Ceded medical premium audit.

Staging `ceded_detail` holds ceded written and earned premium per policy and
financial month, with refunds to be netted off. The warehouse holds the same
premium in `premium_facts` under the ceded medical source system. The audit
nets refunds on the staging side, totals both sides for the period, and
reports every policy whose written or earned amount differs at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions import zero, concat_null_as_empty, financial_month, money_sum
from trueup.functions.periods import month_label_period_key
from trueup.operators import reconcile, semi_join_on, sized_broadcast
from trueup.operators.lineage import materialize
from trueup.plans.publish import publish_period_report
from trueup.sources import read_table

PERIOD = 20221031
CEDED_MEDICAL_SYSTEM = 4203


def staging_policy_key(detail: DataFrame):
    """Staging policy key: policy number, '_', policy id; a null part reads as empty text."""
    return concat_null_as_empty(detail["policy_number"], F.lit("_"), detail["policy_id"])


def _source_rows(spark, tables_dir, period):
    detail = read_table(spark, tables_dir, "ceded_detail")
    refund = F.coalesce(F.col("ceded_exp_ref_premium"), zero())
    return (detail.where(F.col("financial_date") == financial_month(period))
            .select(staging_policy_key(detail).alias("policy_number"),
                    (F.col("ceded_written_premium") - refund).alias("net_written"),
                    (F.col("ceded_earned_premium") - refund).alias("net_earned")))


def warehouse_sums(spark, tables_dir, fact_table, period, system, keys, measures):
    """Sums of `measures` by `keys` over facts of one period (None: all) and system that have an ASLOB and a policy.

    Both dimension keys are unique, so keeping rows whose key exists equals the inner join on them;
    the small fixed ASLOB table is broadcast after a size check, the policy dimension is not.
    Facts are summed per policy key before they meet the policy dimension, so that the many rows of
    a large policy arrive there as one.
    """
    facts = read_table(spark, tables_dir, fact_table).where(F.col("source_system_key") == system)
    if period is not None:
        facts = facts.where(F.col("accounting_period_key") == period)
    aslob = sized_broadcast(read_table(spark, tables_dir, "aslob_dim").select("aslob_key"))
    policy = read_table(spark, tables_dir, "policy_dim").select("policy_key")
    sums = lambda rows, by: rows.groupBy(*by).agg(*[money_sum(m).alias(m) for m in measures])
    per_policy = sums(semi_join_on(facts, aslob, "aslob_key"), [*keys, "policy_key"])
    return sums(semi_join_on(per_policy, policy, "policy_key"), keys)


def ceded_source_totals(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Staging ceded written and earned premium net of refunds for the period's month, one row."""
    rows = _source_rows(spark, tables_dir, period)
    return rows.agg(money_sum("net_written").alias("source_written_premium"),
                    money_sum("net_earned").alias("source_earned_premium"))


def ceded_source_by_policy(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Staging net ceded written and earned premium per built policy key."""
    rows = _source_rows(spark, tables_dir, period)
    return rows.groupBy("policy_number").agg(
        money_sum("net_written").alias("source_written_premium"),
        money_sum("net_earned").alias("source_earned_premium"))


def _target_sums(spark, tables_dir, period, keys):
    sums = warehouse_sums(spark, tables_dir, "premium_facts", period, CEDED_MEDICAL_SYSTEM, keys,
                          ["written_premium_amount", "earned_premium_amount"])
    return sums.select(*keys, F.col("written_premium_amount").alias("target_written_premium"),
                       F.col("earned_premium_amount").alias("target_earned_premium"))


def ceded_target_totals(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Warehouse ceded written and earned premium of the ceded medical system, one row."""
    return _target_sums(spark, tables_dir, period, [])


def ceded_target_by_policy(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Warehouse ceded written and earned premium per fact policy number."""
    return _target_sums(spark, tables_dir, period, ["policy_number"])


def ceded_exceptions(source: DataFrame, target: DataFrame, period: int) -> DataFrame:
    """Policies whose net written or earned premium differs between the sides."""
    diff = reconcile(
        source, target,
        keys=[("policy_number", "policy_number", "policy_number")],
        measures=[("source_written_premium", "target_written_premium"),
                  ("source_earned_premium", "target_earned_premium")])
    return diff.select(
        F.lit(period).cast("int").alias("accounting_period_key"), "policy_number",
        "source_written_premium", "source_earned_premium",
        "target_written_premium", "target_earned_premium")


def ceded_audit(spark: SparkSession, tables_dir: str, period: int = PERIOD,
                report_dir: str | None = None) -> DataFrame:
    """Run the ceded audit for a period: publish totals and exceptions, return the exceptions.

    The source and target totals are taken from the per-policy aggregates,
    which are computed once and shared by all three report parts.
    """
    source = materialize(ceded_source_by_policy(spark, tables_dir, period))
    target = materialize(ceded_target_by_policy(spark, tables_dir, period))
    parts = {
        "source_totals": source.agg(
            money_sum("source_written_premium").alias("source_written_premium"),
            money_sum("source_earned_premium").alias("source_earned_premium")),
        "target_totals": target.agg(
            money_sum("target_written_premium").alias("target_written_premium"),
            money_sum("target_earned_premium").alias("target_earned_premium")),
        "exceptions": ceded_exceptions(source, target, period),
    }
    return publish_period_report(spark, "ceded", period, parts, "exceptions",
                                 report_dir)


def ceded_control_totals_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging and warehouse ceded premium control totals for every period at once.

    One row per accounting period found on either side: staging written and
    earned premium net of refunds for the period's financial month beside the
    warehouse totals of the ceded medical system. Each side is summed per
    month before the join, so the join carries one row per period; a side
    without the period shows nulls, and staging months that do not read as
    `yyyy/MM` belong to no period.
    """
    detail = read_table(spark, tables_dir, "ceded_detail")
    refund = F.coalesce(F.col("ceded_exp_ref_premium"), zero())
    per_month = detail.groupBy("financial_date").agg(
        money_sum(F.col("ceded_written_premium") - refund).alias("source_written_premium"),
        money_sum(F.col("ceded_earned_premium") - refund).alias("source_earned_premium"))
    source = (per_month.select(month_label_period_key(F.col("financial_date")).alias("accounting_period_key"),
                               "source_written_premium", "source_earned_premium")
              .where(F.col("accounting_period_key").isNotNull()))
    target = _target_sums(spark, tables_dir, None, ["accounting_period_key"])
    return source.join(target, "accounting_period_key", "full").select(
        "accounting_period_key", "source_written_premium", "source_earned_premium",
        "target_written_premium", "target_earned_premium")


# Reference SQL (DuckDB) for the queries above, over tables registered as views.
CEDED_SOURCE_ROWS_SQL = """
    SELECT concat(coalesce(policy_number, ''), '_', coalesce(CAST(policy_id AS VARCHAR), '')) AS policy_number,
           ceded_written_premium - coalesce(ceded_exp_ref_premium, 0) AS net_written,
           ceded_earned_premium - coalesce(ceded_exp_ref_premium, 0) AS net_earned
    FROM ceded_detail WHERE financial_date = '2022/10'
"""

CEDED_TARGET_ROWS_SQL = """
    SELECT f.* FROM premium_facts f
    JOIN aslob_dim a ON f.aslob_key = a.aslob_key
    JOIN policy_dim p ON f.policy_key = p.policy_key
    WHERE f.accounting_period_key = 20221031 AND f.source_system_key = 4203
"""

CEDED_SOURCE_TOTALS_SQL = f"""
SELECT CAST(sum(net_written) AS DECIMAL(38,4)) AS source_written_premium,
       CAST(sum(net_earned) AS DECIMAL(38,4)) AS source_earned_premium
FROM ({CEDED_SOURCE_ROWS_SQL}) s
"""

CEDED_SOURCE_BY_POLICY_SQL = f"""
SELECT policy_number,
       CAST(sum(net_written) AS DECIMAL(38,4)) AS source_written_premium,
       CAST(sum(net_earned) AS DECIMAL(38,4)) AS source_earned_premium
FROM ({CEDED_SOURCE_ROWS_SQL}) s GROUP BY policy_number
"""

CEDED_TARGET_TOTALS_SQL = f"""
SELECT CAST(sum(written_premium_amount) AS DECIMAL(38,4)) AS target_written_premium,
       CAST(sum(earned_premium_amount) AS DECIMAL(38,4)) AS target_earned_premium
FROM ({CEDED_TARGET_ROWS_SQL}) t
"""

CEDED_TARGET_BY_POLICY_SQL = f"""
SELECT policy_number,
       CAST(sum(written_premium_amount) AS DECIMAL(38,4)) AS target_written_premium,
       CAST(sum(earned_premium_amount) AS DECIMAL(38,4)) AS target_earned_premium
FROM ({CEDED_TARGET_ROWS_SQL}) t GROUP BY policy_number
"""

CEDED_AUDIT_SQL = f"""
SELECT 20221031 AS accounting_period_key,
       coalesce(a.policy_number, b.policy_number) AS policy_number,
       a.source_written_premium, a.source_earned_premium,
       b.target_written_premium, b.target_earned_premium
FROM ({CEDED_SOURCE_BY_POLICY_SQL}) a
FULL OUTER JOIN ({CEDED_TARGET_BY_POLICY_SQL}) b ON a.policy_number = b.policy_number
WHERE coalesce(a.source_written_premium, 0) <> coalesce(b.target_written_premium, 0)
   OR coalesce(a.source_earned_premium, 0) <> coalesce(b.target_earned_premium, 0)
"""

CEDED_CONTROL_TOTALS_BY_PERIOD_SQL = """
WITH s AS (
    SELECT CAST(strftime(last_day(make_date(CAST(substr(financial_date, 1, 4) AS INTEGER),
                                            CAST(substr(financial_date, 6, 2) AS INTEGER), 1)),
                         '%Y%m%d') AS INTEGER) AS accounting_period_key,
           CAST(sum(ceded_written_premium - coalesce(ceded_exp_ref_premium, 0)) AS DECIMAL(38,4))
               AS source_written_premium,
           CAST(sum(ceded_earned_premium - coalesce(ceded_exp_ref_premium, 0)) AS DECIMAL(38,4))
               AS source_earned_premium
    FROM ceded_detail
    WHERE regexp_full_match(financial_date, '[0-9]{4}/(0[1-9]|1[0-2])')
    GROUP BY financial_date
), t AS (
    SELECT f.accounting_period_key,
           CAST(sum(f.written_premium_amount) AS DECIMAL(38,4)) AS target_written_premium,
           CAST(sum(f.earned_premium_amount) AS DECIMAL(38,4)) AS target_earned_premium
    FROM premium_facts f
    JOIN aslob_dim a ON f.aslob_key = a.aslob_key
    JOIN policy_dim p ON f.policy_key = p.policy_key
    WHERE f.source_system_key = 4203
    GROUP BY f.accounting_period_key
)
SELECT coalesce(s.accounting_period_key, t.accounting_period_key) AS accounting_period_key,
       s.source_written_premium, s.source_earned_premium,
       t.target_written_premium, t.target_earned_premium
FROM s FULL OUTER JOIN t ON s.accounting_period_key = t.accounting_period_key
"""
