"""What lies behind the exceptions of the ceded premium audit, and how long they have been open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.functions import financial_month, money_sum, zero
from trueup.operators import reconcile, sized_broadcast
from trueup.operators.lineage import materialize
from trueup.plans import ceded
from trueup.sources import read_table


def _periods(spark, tables_dir, system):
    """Every period that the warehouse holds for `system`: its key, month label and number."""
    keys = (read_table(spark, tables_dir, "premium_facts").where(F.col("source_system_key") == system)
            .select("accounting_period_key").distinct())
    key = F.col("accounting_period_key")
    label = F.format_string("%04d/%02d", (key / 10000).cast("int"), (key / 100 % 100).cast("int"))
    return materialize(keys.select(key, label.alias("financial_date"), F.row_number().over(Window.orderBy(key)).alias("number")))


def ceded_breaks(spark: SparkSession, tables_dir: str, periods: DataFrame) -> DataFrame:
    """The exceptions of the ceded audit at every period at once, with both gaps (source minus target)."""
    detail = read_table(spark, tables_dir, "ceded_detail")
    refund = F.coalesce(F.col("ceded_exp_ref_premium"), zero())
    source = (detail.join(F.broadcast(periods), "financial_date")
              .groupBy("accounting_period_key", ceded.staging_policy_key(detail).alias("policy_number"))
              .agg(money_sum(F.col("ceded_written_premium") - refund).alias("source_written"),
                   money_sum(F.col("ceded_earned_premium") - refund).alias("source_earned")))
    target = ceded.warehouse_sums(spark, tables_dir, "premium_facts", None, ceded.CEDED_MEDICAL_SYSTEM,
                                  ["accounting_period_key", "policy_number"], ["written_premium_amount", "earned_premium_amount"])
    pairs = reconcile(source, target, keys=[(k, k, k) for k in ("accounting_period_key", "policy_number")],
                      measures=[("source_written", "written_premium_amount"), ("source_earned", "earned_premium_amount")])
    gap = lambda s, t: (F.coalesce(F.col(s), F.lit(0)) - F.coalesce(F.col(t), F.lit(0))).cast("decimal(38,4)")
    return pairs.select("accounting_period_key", "policy_number", gap("source_written", "written_premium_amount").alias("written_gap"),
                        gap("source_earned", "earned_premium_amount").alias("earned_gap"))


def ceded_break_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each policy's ceded premium has disagreed: one row per run of successive periods in break.

    Runs follow the periods that the warehouse has, so a month without one doesn't end a run. A
    policy has one row for each period in break when runs are formed, however many facts it has.
    The longest runs come first.
    """
    periods = _periods(spark, tables_dir, ceded.CEDED_MEDICAL_SYSTEM)
    breaks = ceded_breaks(spark, tables_dir, periods).join(F.broadcast(periods.select("accounting_period_key", "number")), "accounting_period_key")
    latest = periods.agg(F.max("accounting_period_key")).first()[0]
    order = Window.partitionBy("policy_number").orderBy("number")
    runs = breaks.withColumn("_run", F.col("number") - F.row_number().over(order)).groupBy("policy_number", "_run").agg(
        F.min("accounting_period_key").alias("first_period"), F.max("accounting_period_key").alias("last_period"),
        F.count(F.lit(1)).alias("periods"), F.max_by("written_gap", "number").alias("written_gap"),
        F.max_by("earned_gap", "number").alias("earned_gap"))
    return (runs.withColumn("still_open", F.col("last_period").eqNullSafe(F.lit(latest).cast("int"))).drop("_run")
            .orderBy(F.desc("periods")))


def _spelling(key):
    """A key without white space, in lower case, so that keys that only differ in these agree."""
    return F.lower(F.regexp_replace(key, r"\p{IsWhite_Space}+", ""))


def ceded_exception_causes(spark: SparkSession, tables_dir: str, period: int = ceded.PERIOD) -> DataFrame:
    """Likely causes of each exception of the ceded audit.

    side: the only side that has the key, or both; similar_keys: other keys that differ in case or
    white space alone; dropped_fact_rows: facts of the key without an ASLOB or policy row;
    repeated_source_rows and repeated_fact_rows: counted rows that are copies of another.
    """
    source = materialize(ceded.ceded_source_by_policy(spark, tables_dir, period))
    target = materialize(ceded.ceded_target_by_policy(spark, tables_dir, period))
    found = reconcile(source, target, keys=[("policy_number", "policy_number", "policy_number")],
                      measures=[("source_written_premium", "target_written_premium"), ("source_earned_premium", "target_earned_premium")])
    sides = (source.select("policy_number", F.lit(1).alias("bit")).unionByName(target.select("policy_number", F.lit(2).alias("bit")))
             .groupBy("policy_number").agg(F.sum("bit").alias("bits")))
    similar = sides.groupBy(_spelling(F.col("policy_number")).alias("spelling")).agg((F.count(F.lit(1)) - 1).alias("similar_keys"))

    detail = read_table(spark, tables_dir, "ceded_detail").where(F.col("financial_date") == financial_month(period))
    source_repeats = (detail.groupBy(*detail.columns).agg((F.count(F.lit(1)) - 1).alias("n"))
                      .groupBy(ceded.staging_policy_key(detail).alias("policy_number")).agg(F.sum("n").alias("repeated_source_rows")))
    facts = read_table(spark, tables_dir, "premium_facts").where(
        (F.col("source_system_key") == ceded.CEDED_MEDICAL_SYSTEM) & (F.col("accounting_period_key") == period))
    contents = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("n"))
    lines = sized_broadcast(read_table(spark, tables_dir, "aslob_dim").select("aslob_key", F.lit(True).alias("has_line")))
    policies = read_table(spark, tables_dir, "policy_dim").select("policy_key", F.lit(True).alias("has_policy"))
    counted = F.col("has_line").isNotNull() & F.col("has_policy").isNotNull()
    fact_counts = (contents.join(lines, "aslob_key", "left").join(policies, "policy_key", "left").groupBy("policy_number")
                   .agg(F.sum(F.when(~counted, F.col("n")).otherwise(0)).alias("dropped_fact_rows"),
                        F.sum(F.when(counted, F.col("n") - 1).otherwise(0)).alias("repeated_fact_rows")))

    side = F.element_at(F.array(F.lit("source"), F.lit("target"), F.lit("both")), F.col("bits").cast("int"))
    joined = (found.select("policy_number").join(sides, "policy_number", "left")
              .withColumn("spelling", _spelling(F.col("policy_number"))).join(similar, "spelling", "left")
              .join(source_repeats, "policy_number", "left").join(fact_counts, "policy_number", "left"))
    counts = ["similar_keys", "dropped_fact_rows", "repeated_source_rows", "repeated_fact_rows"]
    return joined.select("policy_number", side.alias("side"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


# Reference SQL (DuckDB) for the queries above.
CEDED_BREAK_AGING_SQL = """
WITH periods AS (
    SELECT accounting_period_key AS p, row_number() OVER (ORDER BY accounting_period_key) AS n,
           substr(CAST(accounting_period_key AS VARCHAR), 1, 4) || '/' || substr(CAST(accounting_period_key AS VARCHAR), 5, 2) AS month
    FROM (SELECT DISTINCT accounting_period_key FROM premium_facts WHERE source_system_key = 4203)
), s AS (
    SELECT p, concat(coalesce(policy_number, ''), '_', coalesce(CAST(policy_id AS VARCHAR), '')) AS policy_number,
           sum(ceded_written_premium - coalesce(ceded_exp_ref_premium, 0)) AS w,
           sum(ceded_earned_premium - coalesce(ceded_exp_ref_premium, 0)) AS e
    FROM ceded_detail JOIN periods ON financial_date = month GROUP BY ALL
), t AS (
    SELECT accounting_period_key AS p, f.policy_number, sum(written_premium_amount) AS w, sum(earned_premium_amount) AS e
    FROM premium_facts f JOIN aslob_dim USING (aslob_key) JOIN policy_dim d USING (policy_key)
    WHERE source_system_key = 4203 GROUP BY ALL
), b AS (
    SELECT p, policy_number, coalesce(s.w, 0) - coalesce(t.w, 0) AS w, coalesce(s.e, 0) - coalesce(t.e, 0) AS e
    FROM s FULL JOIN t USING (p, policy_number)
), r AS (
    SELECT b.*, n - row_number() OVER (PARTITION BY policy_number ORDER BY n) AS run
    FROM b JOIN periods USING (p) WHERE w <> 0 OR e <> 0
)
SELECT policy_number, min(p) AS first_period, max(p) AS last_period, count(*) AS periods,
       CAST(arg_max(w, p) AS DECIMAL(38,4)) AS written_gap, CAST(arg_max(e, p) AS DECIMAL(38,4)) AS earned_gap,
       max(p) = (SELECT max(p) FROM periods) AS still_open
FROM r GROUP BY policy_number, run ORDER BY periods DESC
"""

CEDED_EXCEPTION_CAUSES_SQL = f"""
WITH s AS ({ceded.CEDED_SOURCE_BY_POLICY_SQL}), t AS ({ceded.CEDED_TARGET_BY_POLICY_SQL}),
k AS (SELECT policy_number, lower(regexp_replace(policy_number, '\\s+', '', 'g')) AS n
      FROM (SELECT policy_number FROM s UNION SELECT policy_number FROM t)),
d AS (SELECT concat(coalesce(policy_number, ''), '_', coalesce(CAST(policy_id AS VARCHAR), '')) AS policy_number, count(*) - count(DISTINCT c) AS r
      FROM (SELECT *, CAST(c AS VARCHAR) AS c FROM ceded_detail c) WHERE financial_date = '2022/10' GROUP BY 1),
f AS (SELECT policy_number, count(*) FILTER (NOT kept) AS dropped, count(*) FILTER (kept) - count(DISTINCT c) FILTER (kept) AS r
      FROM (SELECT f.policy_number, CAST(f AS VARCHAR) AS c,
                   coalesce(aslob_key IN (SELECT aslob_key FROM aslob_dim) AND policy_key IN (SELECT policy_key FROM policy_dim), false) AS kept
            FROM premium_facts f WHERE accounting_period_key = 20221031 AND source_system_key = 4203) GROUP BY 1)
SELECT a.policy_number,
       CASE WHEN t.policy_number IS NULL THEN 'source' WHEN s.policy_number IS NULL THEN 'target' ELSE 'both' END AS side,
       (SELECT count(*) - 1 FROM k WHERE n = lower(regexp_replace(a.policy_number, '\\s+', '', 'g'))) AS similar_keys,
       coalesce(f.dropped, 0) AS dropped_fact_rows, coalesce(d.r, 0) AS repeated_source_rows, coalesce(f.r, 0) AS repeated_fact_rows
FROM ({ceded.CEDED_AUDIT_SQL}) a LEFT JOIN s USING (policy_number) LEFT JOIN t USING (policy_number)
LEFT JOIN d USING (policy_number) LEFT JOIN f USING (policy_number)
"""
