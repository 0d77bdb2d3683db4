"""Excess-of-loss (XOL) ceded premium audit and the mapping checks around it.

Staging `xol_premium` is dated per transaction and described by statement
line (ASLOB) and a free-text line description, which `xol_lob_map` maps to a
line type. The warehouse holds XOL premium in `premium_facts` under its own
source system. The audit compares premium per company, statement line and
line type for the period date, reporting any difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions import day_key_text, money_sum
from trueup.functions.periods import period_to_date
from trueup.operators import reconcile, semi_join_on, sized_broadcast
from trueup.operators.lineage import materialize
from trueup.plans.publish import publish_period_report
from trueup.sources import read_table

PERIOD = 20221031
XOL_SYSTEM = 1203
ROLLUP_START = dt.datetime(2022, 1, 31)
UNKNOWN = "Unknown"
MAP_KEYS = ("aslob_code", "common_lob_description")


def _mapping(spark, tables_dir):
    """The coverage mapping: a small fixed table, broadcast after a size check."""
    return sized_broadcast(read_table(spark, tables_dir, "xol_lob_map"))


def _mapped_source_rows(spark, tables_dir, period):
    """Staging rows dated exactly at midnight of the period date, each joined to its mappings.

    A row with k mapping rows counts k times (duplicate mappings inflate the
    premium); a row with none keeps one row with line type Unknown.
    """
    at = dt.datetime.combine(period_to_date(period), dt.time())
    prem = read_table(spark, tables_dir, "xol_premium").where(F.col("transaction_date") == F.lit(at))
    m = _mapping(spark, tables_dir).select(
        F.col("aslob_code").alias("_m_aslob"), F.col("common_lob_description").alias("_m_desc"),
        "lob_type_code")
    joined = prem.join(m, (prem["aslob_code"] == m["_m_aslob"])
                       & (prem["common_lob_description"] == m["_m_desc"]), "left")
    return joined.select(
        day_key_text("transaction_date").alias("transaction_date"),
        F.col("company_code").alias("reporting_company"), "aslob_code",
        F.coalesce(F.col("lob_type_code"), F.lit(UNKNOWN)).alias("lob_type_code"),
        "total_premium_amount")


def _source_sums():
    return [money_sum("total_premium_amount").alias("source_written_premium"),
            money_sum("total_premium_amount").alias("source_earned_premium")]


def xol_source_totals(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Staging XOL premium on the period date, as written and earned; one row or none."""
    return _mapped_source_rows(spark, tables_dir, period).groupBy("transaction_date").agg(*_source_sums())


def xol_source_by_line(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Staging XOL premium on the period date per company, statement line and line type."""
    return (_mapped_source_rows(spark, tables_dir, period)
            .groupBy("transaction_date", "reporting_company", "aslob_code", "lob_type_code")
            .agg(*_source_sums()))


def _target_rows(spark, tables_dir, period):
    """Warehouse XOL premium per period, company, line and policy, for policies that have a dimension row."""
    facts = read_table(spark, tables_dir, "premium_facts").where(F.col("source_system_key") == XOL_SYSTEM)
    if period is not None:
        facts = facts.where(F.col("accounting_period_key") == period)
    coverage = sized_broadcast(read_table(spark, tables_dir, "coverage_dim")
                               .select("coverage_key", "lob_type_code"))
    aslob = sized_broadcast(read_table(spark, tables_dir, "aslob_dim").select("aslob_key", "aslob_code"))
    policy = read_table(spark, tables_dir, "policy_dim").select("policy_key")
    # summed per policy key first, so that the many rows of a large policy meet the policy dimension as one
    sums = (facts.join(coverage, "coverage_key").join(aslob, "aslob_key")
            .groupBy("accounting_period_key", "reporting_company", "aslob_code", "lob_type_code", "policy_key")
            .agg(*[money_sum(m).alias(m) for m in ("written_premium_amount", "earned_premium_amount")]))
    return semi_join_on(sums, policy, "policy_key")


def _target_sums():
    return [money_sum("written_premium_amount").alias("target_written_premium"),
            money_sum("earned_premium_amount").alias("target_earned_premium")]


def xol_target_totals(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Warehouse XOL written and earned premium for the period; one row or none."""
    return _target_rows(spark, tables_dir, period).groupBy("accounting_period_key").agg(*_target_sums())


def xol_target_by_line(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Warehouse XOL premium per company, statement line code and line type."""
    return (_target_rows(spark, tables_dir, period)
            .groupBy("accounting_period_key", "reporting_company", "aslob_code", "lob_type_code")
            .agg(*_target_sums()))


def xol_exceptions(source: DataFrame, target: DataFrame, period: int) -> DataFrame:
    keys = [(k, k, k) for k in ("reporting_company", "aslob_code", "lob_type_code")]
    diff = reconcile(source, target, keys=keys,
                     measures=[("source_written_premium", "target_written_premium"),
                               ("source_earned_premium", "target_earned_premium")])
    return diff.select(
        F.lit(period).cast("int").alias("accounting_period_key"), F.lit("XOL").alias("audit"),
        "reporting_company", "aslob_code", "lob_type_code",
        "source_written_premium", "source_earned_premium",
        "target_written_premium", "target_earned_premium")


def xol_audit(spark: SparkSession, tables_dir: str, period: int = PERIOD,
              report_dir: str | None = None) -> DataFrame:
    """Run the XOL audit for a period: publish totals and exceptions, return the exceptions."""
    source = materialize(xol_source_by_line(spark, tables_dir, period))
    target = materialize(xol_target_by_line(spark, tables_dir, period))
    parts = {
        "source_totals": source.groupBy("transaction_date").agg(
            money_sum("source_written_premium").alias("source_written_premium"),
            money_sum("source_earned_premium").alias("source_earned_premium")),
        "target_totals": target.groupBy("accounting_period_key").agg(
            money_sum("target_written_premium").alias("target_written_premium"),
            money_sum("target_earned_premium").alias("target_earned_premium")),
        "exceptions": xol_exceptions(source, target, period),
    }
    return publish_period_report(spark, "xol", period, parts, "exceptions", report_dir)


def xol_transaction_rollup(spark: SparkSession, tables_dir: str,
                           since: dt.datetime = ROLLUP_START) -> DataFrame:
    """XOL premium since a start time, affiliate plus non-affiliate, per day, company, line and description.

    A row with either part null adds nothing. A null description is its own
    group and is shown as Unknown only after grouping, so two output rows can
    share the shown key.
    """
    prem = read_table(spark, tables_dir, "xol_premium").where(F.col("transaction_date") >= F.lit(since))
    grouped = prem.groupBy(
        day_key_text("transaction_date").alias("transaction_date"),
        F.col("company_code").alias("reporting_company"), "aslob_code", "common_lob_description",
    ).agg(money_sum(F.col("affiliate_premium_amount") + F.col("non_affiliate_premium_amount"))
          .alias("premium"))
    return grouped.select(
        "transaction_date", "reporting_company", "aslob_code",
        F.coalesce(F.col("common_lob_description"), F.lit(UNKNOWN)).alias("lob_type_code"),
        F.col("premium").alias("written_premium"), F.col("premium").alias("earned_premium"))


def xol_mapping_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping entries listed more than once, with their row and distinct line type counts."""
    m = read_table(spark, tables_dir, "xol_lob_map")
    return (m.groupBy(*MAP_KEYS)
            .agg(F.count(F.lit(1)).alias("mapping_rows"),
                 F.count_distinct("lob_type_code").alias("lob_types"))
            .where(F.col("mapping_rows") > 1))


def unmapped_xol_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """XOL premium of any date whose (statement line, description) has no mapping row."""
    prem = read_table(spark, tables_dir, "xol_premium")
    m = _mapping(spark, tables_dir).select(
        F.col("aslob_code").alias("_m_aslob"), F.col("common_lob_description").alias("_m_desc"))
    unmapped = prem.join(m, (prem["aslob_code"] == m["_m_aslob"])
                         & (prem["common_lob_description"] == m["_m_desc"]), "left_anti")
    return unmapped.groupBy(*MAP_KEYS).agg(
        F.count(F.lit(1)).alias("premium_rows"),
        money_sum("total_premium_amount").alias("total_premium"))


def xol_control_totals_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging and warehouse XOL premium control totals for every period at once.

    A staging row belongs to the period whose month-end date it carries at
    midnight (the rule of the single-period audit); rows at another time of
    day or on another day belong to none. As in the single-period totals,
    each row counts once per mapping row of its statement line and
    description. One row per period found on either side; each side is summed
    per period before the join, and the small fixed mapping is broadcast
    after a size check.
    """
    prem = read_table(spark, tables_dir, "xol_premium")
    day = F.to_date("transaction_date")
    at_month_end = ((F.col("transaction_date") == F.to_timestamp_ntz(day))
                    & (day == F.last_day(day)))
    dated = prem.where(at_month_end).select(
        F.date_format(day, "yyyyMMdd").cast("int").alias("accounting_period_key"),
        "aslob_code", "common_lob_description", "total_premium_amount")
    m = _mapping(spark, tables_dir).select(
        F.col("aslob_code").alias("_m_aslob"), F.col("common_lob_description").alias("_m_desc"))
    mapped = dated.join(m, (dated["aslob_code"] == m["_m_aslob"])
                        & (dated["common_lob_description"] == m["_m_desc"]), "left")
    source = mapped.groupBy("accounting_period_key").agg(*_source_sums())
    target = _target_rows(spark, tables_dir, None).groupBy("accounting_period_key").agg(*_target_sums())
    return source.join(target, "accounting_period_key", "full").select(
        "accounting_period_key", "source_written_premium", "source_earned_premium",
        "target_written_premium", "target_earned_premium")


# Reference SQL (DuckDB) for the queries above.
XOL_MAPPED_ROWS_SQL = """
    SELECT strftime(x.transaction_date, '%Y%m%d') AS transaction_date,
           x.company_code AS reporting_company, x.aslob_code,
           coalesce(m.lob_type_code, 'Unknown') AS lob_type_code, x.total_premium_amount
    FROM xol_premium x
    LEFT JOIN xol_lob_map m
      ON x.aslob_code = m.aslob_code AND x.common_lob_description = m.common_lob_description
    WHERE x.transaction_date = TIMESTAMP '2022-10-31 00:00:00'
"""

XOL_SOURCE_TOTALS_SQL = f"""
SELECT transaction_date,
       CAST(sum(total_premium_amount) AS DECIMAL(38,4)) AS source_written_premium,
       CAST(sum(total_premium_amount) AS DECIMAL(38,4)) AS source_earned_premium
FROM ({XOL_MAPPED_ROWS_SQL}) s GROUP BY transaction_date
"""

XOL_SOURCE_BY_LINE_SQL = f"""
SELECT transaction_date, reporting_company, aslob_code, lob_type_code,
       CAST(sum(total_premium_amount) AS DECIMAL(38,4)) AS source_written_premium,
       CAST(sum(total_premium_amount) AS DECIMAL(38,4)) AS source_earned_premium
FROM ({XOL_MAPPED_ROWS_SQL}) s GROUP BY ALL
"""

XOL_TARGET_ROWS_SQL = """
    SELECT f.accounting_period_key, f.reporting_company, a.aslob_code, c.lob_type_code,
           f.written_premium_amount, f.earned_premium_amount
    FROM premium_facts f
    JOIN coverage_dim c ON f.coverage_key = c.coverage_key
    JOIN aslob_dim a ON f.aslob_key = a.aslob_key
    JOIN policy_dim p ON f.policy_key = p.policy_key
    WHERE f.accounting_period_key = 20221031 AND f.source_system_key = 1203
"""

XOL_TARGET_TOTALS_SQL = f"""
SELECT accounting_period_key,
       CAST(sum(written_premium_amount) AS DECIMAL(38,4)) AS target_written_premium,
       CAST(sum(earned_premium_amount) AS DECIMAL(38,4)) AS target_earned_premium
FROM ({XOL_TARGET_ROWS_SQL}) t GROUP BY accounting_period_key
"""

XOL_TARGET_BY_LINE_SQL = f"""
SELECT accounting_period_key, reporting_company, aslob_code, lob_type_code,
       CAST(sum(written_premium_amount) AS DECIMAL(38,4)) AS target_written_premium,
       CAST(sum(earned_premium_amount) AS DECIMAL(38,4)) AS target_earned_premium
FROM ({XOL_TARGET_ROWS_SQL}) t GROUP BY ALL
"""

XOL_AUDIT_SQL = f"""
SELECT 20221031 AS accounting_period_key, 'XOL' AS audit,
       coalesce(a.reporting_company, b.reporting_company) AS reporting_company,
       coalesce(a.aslob_code, b.aslob_code) AS aslob_code,
       coalesce(a.lob_type_code, b.lob_type_code) AS lob_type_code,
       a.source_written_premium, a.source_earned_premium,
       b.target_written_premium, b.target_earned_premium
FROM ({XOL_SOURCE_BY_LINE_SQL}) a
FULL OUTER JOIN ({XOL_TARGET_BY_LINE_SQL}) b
  ON a.reporting_company = b.reporting_company AND a.aslob_code = b.aslob_code
 AND a.lob_type_code = b.lob_type_code
WHERE coalesce(a.source_written_premium, 0) <> coalesce(b.target_written_premium, 0)
   OR coalesce(a.source_earned_premium, 0) <> coalesce(b.target_earned_premium, 0)
"""

XOL_TRANSACTION_ROLLUP_SQL = """
SELECT transaction_date, reporting_company, aslob_code,
       coalesce(common_lob_description, 'Unknown') AS lob_type_code,
       premium AS written_premium, premium AS earned_premium
FROM (
  SELECT strftime(transaction_date, '%Y%m%d') AS transaction_date,
         company_code AS reporting_company, aslob_code, common_lob_description,
         CAST(sum(affiliate_premium_amount + non_affiliate_premium_amount) AS DECIMAL(38,4)) AS premium
  FROM xol_premium WHERE transaction_date >= TIMESTAMP '2022-01-31 00:00:00'
  GROUP BY 1, 2, 3, 4) g
"""

XOL_MAPPING_CONFLICTS_SQL = """
SELECT aslob_code, common_lob_description, count(*) AS mapping_rows,
       count(DISTINCT lob_type_code) AS lob_types
FROM xol_lob_map GROUP BY aslob_code, common_lob_description HAVING count(*) > 1
"""

UNMAPPED_XOL_PREMIUM_SQL = """
SELECT aslob_code, common_lob_description, count(*) AS premium_rows,
       CAST(sum(total_premium_amount) AS DECIMAL(38,4)) AS total_premium
FROM xol_premium x
WHERE NOT EXISTS (SELECT 1 FROM xol_lob_map m WHERE m.aslob_code = x.aslob_code
                  AND m.common_lob_description = x.common_lob_description)
GROUP BY aslob_code, common_lob_description
"""

XOL_CONTROL_TOTALS_BY_PERIOD_SQL = """
WITH s AS (
    SELECT CAST(strftime(x.transaction_date, '%Y%m%d') AS INTEGER) AS accounting_period_key,
           CAST(sum(x.total_premium_amount) AS DECIMAL(38,4)) AS source_written_premium,
           CAST(sum(x.total_premium_amount) AS DECIMAL(38,4)) AS source_earned_premium
    FROM xol_premium x
    LEFT JOIN xol_lob_map m
      ON x.aslob_code = m.aslob_code AND x.common_lob_description = m.common_lob_description
    WHERE x.transaction_date = CAST(CAST(x.transaction_date AS DATE) AS TIMESTAMP)
      AND CAST(x.transaction_date AS DATE) = last_day(CAST(x.transaction_date AS DATE))
    GROUP BY 1
), t AS (
    SELECT f.accounting_period_key,
           CAST(sum(f.written_premium_amount) AS DECIMAL(38,4)) AS target_written_premium,
           CAST(sum(f.earned_premium_amount) AS DECIMAL(38,4)) AS target_earned_premium
    FROM premium_facts f
    JOIN policy_dim p ON f.policy_key = p.policy_key
    JOIN coverage_dim c ON f.coverage_key = c.coverage_key
    JOIN aslob_dim a ON f.aslob_key = a.aslob_key
    WHERE f.source_system_key = 1203
    GROUP BY f.accounting_period_key
)
SELECT coalesce(s.accounting_period_key, t.accounting_period_key) AS accounting_period_key,
       s.source_written_premium, s.source_earned_premium,
       t.target_written_premium, t.target_earned_premium
FROM s FULL OUTER JOIN t ON s.accounting_period_key = t.accounting_period_key
"""
