"""Ceded fees audit.

Compares producer commission, front and management fees, and taxes per policy
between staging `ceded_detail` and the warehouse `fee_facts` of the ceded
medical system, reporting any policy whose amounts differ at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions import financial_month, money_sum
from trueup.functions.periods import month_label_period_key
from trueup.operators import reconcile
from trueup.plans.ceded import CEDED_MEDICAL_SYSTEM, staging_policy_key, warehouse_sums
from trueup.operators.lineage import materialize
from trueup.plans.publish import publish_period_report
from trueup.sources import read_table

PERIOD = 20221031
MEASURES = ("commission", "fees", "taxes")


def _source_rows(spark, tables_dir, period):
    detail = read_table(spark, tables_dir, "ceded_detail")
    return (detail.where(F.col("financial_date") == financial_month(period))
            .select(staging_policy_key(detail).alias("policy_number"),
                    F.col("ceded_producer_commission").alias("commission"),
                    # a row with either fee part null adds nothing to the fee sum
                    (F.col("ceded_front_fee") + F.col("ceded_mgmt_fee")).alias("fees"),
                    F.col("ceded_tax").alias("taxes")))


def _sums(prefix):
    return [money_sum(m).alias(f"{prefix}_{m}") for m in MEASURES]


def fees_source_totals(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Staging commission, fees and taxes for the period's financial month, one row."""
    return _source_rows(spark, tables_dir, period).agg(*_sums("source"))


def fees_source_by_policy(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Staging commission, fees and taxes per built policy key."""
    return _source_rows(spark, tables_dir, period).groupBy("policy_number").agg(*_sums("source"))


def _target_sums(spark, tables_dir, period, keys):
    amounts = ["commission_paid_amount", "fees_amount", "taxes_amount"]
    sums = warehouse_sums(spark, tables_dir, "fee_facts", period, CEDED_MEDICAL_SYSTEM, keys, amounts)
    return sums.select(*keys, *[F.col(a).alias(f"target_{m}") for a, m in zip(amounts, MEASURES)])


def fees_target_totals(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Warehouse commission, fees and taxes of the ceded medical system, one row."""
    return _target_sums(spark, tables_dir, period, [])


def fees_target_by_policy(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Warehouse commission, fees and taxes per fact policy number."""
    return _target_sums(spark, tables_dir, period, ["policy_number"])


def fees_exceptions(source: DataFrame, target: DataFrame, period: int) -> DataFrame:
    diff = reconcile(source, target,
                     keys=[("policy_number", "policy_number", "policy_number")],
                     measures=[(f"source_{m}", f"target_{m}") for m in MEASURES])
    return diff.select(F.lit(period).cast("int").alias("accounting_period_key"), "policy_number",
                       *[f"source_{m}" for m in MEASURES], *[f"target_{m}" for m in MEASURES])


def fees_audit(spark: SparkSession, tables_dir: str, period: int = PERIOD,
               report_dir: str | None = None) -> DataFrame:
    """Run the fees audit for a period: publish totals and exceptions, return the exceptions."""
    source = materialize(fees_source_by_policy(spark, tables_dir, period))
    target = materialize(fees_target_by_policy(spark, tables_dir, period))
    parts = {
        "source_totals": source.agg(*[money_sum(f"source_{m}").alias(f"source_{m}") for m in MEASURES]),
        "target_totals": target.agg(*[money_sum(f"target_{m}").alias(f"target_{m}") for m in MEASURES]),
        "exceptions": fees_exceptions(source, target, period),
    }
    return publish_period_report(spark, "fees", period, parts, "exceptions", report_dir)


def fees_control_totals_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging and warehouse fee control totals for every period at once.

    One row per accounting period found on either side: the staging
    commission, fees and taxes of the period's financial month beside the
    warehouse totals of the ceded medical system, so a quarter's closes are
    checked in one job. Each side is summed per month before the join (partial
    aggregation ahead of the shuffle), so the join carries one row per period.
    A side without the period shows nulls. Staging months that do not read as
    `yyyy/MM` belong to no period.
    """
    detail = read_table(spark, tables_dir, "ceded_detail")
    source = detail.select(
        F.col("financial_date"), F.col("ceded_producer_commission").alias("commission"),
        (F.col("ceded_front_fee") + F.col("ceded_mgmt_fee")).alias("fees"),
        F.col("ceded_tax").alias("taxes"))
    per_month = source.groupBy("financial_date").agg(*_sums("source"))
    by_source_period = (per_month
                        .select(month_label_period_key(F.col("financial_date")).alias("accounting_period_key"),
                                *[f"source_{m}" for m in MEASURES])
                        .where(F.col("accounting_period_key").isNotNull()))
    by_target_period = _target_sums(spark, tables_dir, None, ["accounting_period_key"])
    return by_source_period.join(by_target_period, "accounting_period_key", "full").select(
        "accounting_period_key", *[f"source_{m}" for m in MEASURES],
        *[f"target_{m}" for m in MEASURES])


# Reference SQL (DuckDB) for the queries above.
FEES_SOURCE_ROWS_SQL = """
    SELECT concat(coalesce(policy_number, ''), '_', coalesce(CAST(policy_id AS VARCHAR), '')) AS policy_number,
           ceded_producer_commission AS commission,
           ceded_front_fee + ceded_mgmt_fee AS fees,
           ceded_tax AS taxes
    FROM ceded_detail WHERE financial_date = '2022/10'
"""

FEES_TARGET_ROWS_SQL = """
    SELECT f.policy_number, f.commission_paid_amount AS commission, f.fees_amount AS fees,
           f.taxes_amount AS taxes
    FROM fee_facts f
    JOIN aslob_dim a ON f.aslob_key = a.aslob_key
    JOIN policy_dim p ON f.policy_key = p.policy_key
    WHERE f.accounting_period_key = 20221031 AND f.source_system_key = 4203
"""


def _sum_sql(prefix):
    return ", ".join(f"CAST(sum({m}) AS DECIMAL(38,4)) AS {prefix}_{m}" for m in MEASURES)


FEES_SOURCE_TOTALS_SQL = f"SELECT {_sum_sql('source')} FROM ({FEES_SOURCE_ROWS_SQL}) s"
FEES_SOURCE_BY_POLICY_SQL = (f"SELECT policy_number, {_sum_sql('source')} "
                             f"FROM ({FEES_SOURCE_ROWS_SQL}) s GROUP BY policy_number")
FEES_TARGET_TOTALS_SQL = f"SELECT {_sum_sql('target')} FROM ({FEES_TARGET_ROWS_SQL}) t"
FEES_TARGET_BY_POLICY_SQL = (f"SELECT policy_number, {_sum_sql('target')} "
                             f"FROM ({FEES_TARGET_ROWS_SQL}) t GROUP BY policy_number")

FEES_AUDIT_SQL = f"""
SELECT 20221031 AS accounting_period_key,
       coalesce(a.policy_number, b.policy_number) AS policy_number,
       a.source_commission, a.source_fees, a.source_taxes,
       b.target_commission, b.target_fees, b.target_taxes
FROM ({FEES_SOURCE_BY_POLICY_SQL}) a
FULL OUTER JOIN ({FEES_TARGET_BY_POLICY_SQL}) b ON a.policy_number = b.policy_number
WHERE coalesce(a.source_commission, 0) <> coalesce(b.target_commission, 0)
   OR coalesce(a.source_fees, 0) <> coalesce(b.target_fees, 0)
   OR coalesce(a.source_taxes, 0) <> coalesce(b.target_taxes, 0)
"""

FEES_CONTROL_TOTALS_BY_PERIOD_SQL = f"""
WITH s AS (
    SELECT CAST(strftime(last_day(make_date(CAST(substr(financial_date, 1, 4) AS INTEGER),
                                            CAST(substr(financial_date, 6, 2) AS INTEGER), 1)),
                         '%Y%m%d') AS INTEGER) AS accounting_period_key, {_sum_sql('source')}
    FROM (SELECT financial_date, ceded_producer_commission AS commission,
                 ceded_front_fee + ceded_mgmt_fee AS fees, ceded_tax AS taxes
          FROM ceded_detail
          WHERE regexp_full_match(financial_date, '[0-9]{{4}}/(0[1-9]|1[0-2])'))
    GROUP BY financial_date
), t AS (
    SELECT f.accounting_period_key, {_sum_sql('target')}
    FROM (SELECT f.accounting_period_key, f.commission_paid_amount AS commission,
                 f.fees_amount AS fees, f.taxes_amount AS taxes
          FROM fee_facts f
          JOIN aslob_dim a ON f.aslob_key = a.aslob_key
          JOIN policy_dim p ON f.policy_key = p.policy_key
          WHERE f.source_system_key = 4203) f
    GROUP BY f.accounting_period_key
)
SELECT coalesce(s.accounting_period_key, t.accounting_period_key) AS accounting_period_key,
       s.source_commission, s.source_fees, s.source_taxes,
       t.target_commission, t.target_fees, t.target_taxes
FROM s FULL OUTER JOIN t ON s.accounting_period_key = t.accounting_period_key
"""
