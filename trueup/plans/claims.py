"""Claims audit.

Staging `claim_ledger` is a transaction feed (reserve and payment movements
by type). The audit pivots transactions processed after the period date into
six measures (paid and case reserve, each for loss, DCC and ANO) per company,
accident year, product and state. The warehouse `claim_facts` snapshot is
rolled up the same way, taking the accident year from the claim version in
force at period close. Keys whose measures differ by the tolerance or more are
reported, with one-row control totals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.functions import any_nonzero, money_sum, period_start_ts, truncate
from trueup.functions.periods import first_day_after_month, first_day_after_month_of, key_year
from trueup.functions.predicates import max_gap
from trueup.operators import point_in_time_join, reconcile, sized_broadcast
from trueup.operators.lineage import materialize
from trueup.operators.ranking import pair_with_next
from trueup.plans.publish import publish_period_report
from trueup.sources import read_table

PERIOD = 20230131
CLAIMS_SYSTEM = 82
TOLERANCE = Decimal("0.5")
SWEEP_TOLERANCES = ("0.01", "0.10", "0.50", "1.00", "10.00", "100.00", "1000.00")

# Ledger labels the buckets test for, spelled exactly as the feed delivers them.
RESERVE = "Reserve"
PAYMENT = "Payment"
ANO_TYPE = "Adjusting and Other"
DCC_TYPE = "Defense and Cost Containment"

MEASURES = ("paid_loss", "paid_dcc", "paid_ano", "case_loss", "case_dcc", "case_ano")
SOURCE_KEYS = ("reporting_company", "accident_year", "experience_product", "product_code",
               "premium_state_code")
FACT_AMOUNTS = {
    "paid_loss": "paid_loss_amount", "paid_dcc": "paid_dcc_amount", "paid_ano": "paid_ano_amount",
    "case_loss": "case_loss_amount", "case_dcc": "case_dcc_amount", "case_ano": "case_ano_amount",
}


def bucket_amounts() -> dict:
    """The six measure expressions of one ledger row.

    A row adds its amount (null read as 0) to the bucket whose category and
    type tests it meets, and 0 to the others. Tests are exact text
    comparisons, so a null or differently spelled category or type meets none.
    """
    category, kind = F.col("transaction_category"), F.col("transaction_type")
    amount = F.coalesce(F.col("transaction_amount"), F.lit(Decimal("0")))
    is_loss = ~kind.isin(ANO_TYPE, DCC_TYPE)
    is_dcc, is_ano = kind == DCC_TYPE, kind == ANO_TYPE

    def bucket(cat, test):
        return F.when((category == cat) & test, amount).otherwise(F.lit(Decimal("0")))

    return {
        "paid_loss": bucket(PAYMENT, is_loss), "paid_dcc": bucket(PAYMENT, is_dcc),
        "paid_ano": bucket(PAYMENT, is_ano), "case_loss": bucket(RESERVE, is_loss),
        "case_dcc": bucket(RESERVE, is_dcc), "case_ano": bucket(RESERVE, is_ano),
    }


def _ledger_after(spark, tables_dir, period):
    """Ledger rows processed after midnight of the period date (no upper bound)."""
    ledger = read_table(spark, tables_dir, "claim_ledger")
    return ledger.where(F.col("process_date") > period_start_ts(period))


def _source_key_cols():
    return [F.col("reporting_company"), F.year("loss_date").alias("accident_year"),
            F.col("experience_product"), F.col("product_code"), F.col("premium_state_code")]


def claims_source_buckets(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Ledger transactions after the period date pivoted into six measures per company, year, product and state.

    The group keys hold few distinct values, so the partial (map-side)
    aggregate collapses even a claim holding a large share of the ledger
    before anything is shuffled.
    """
    return ledger_buckets(read_table(spark, tables_dir, "claim_ledger"), period)


def ledger_buckets(ledger: DataFrame, period: int = PERIOD) -> DataFrame:
    """The source buckets of any claim ledger frame, batch or streaming, for a period."""
    rows = ledger.where(F.col("process_date") > period_start_ts(period))
    buckets = bucket_amounts()
    grouped = rows.groupBy(*_source_key_cols()).agg(
        *[money_sum(buckets[m]).alias(m) for m in MEASURES])
    return grouped.select(*SOURCE_KEYS, F.lit("Direct").alias("business_type"), *MEASURES)


def _target_groups(spark, tables_dir, period=None):
    """Warehouse measures per period and group, before zero groups are dropped and codes cut.

    With a period the version test uses a literal bound, which is applied to
    the versions before the join; without one, every period of the system is
    rolled up and each fact's bound comes from its own period. Facts are summed
    per claim and dimension keys first, so that a claim with a large share of
    them reaches the joins as a few rows.
    """
    def per_claim(rows):
        return rows.groupBy("accounting_period_key", "claim_number", "policy_key", "coverage_key",
                            "reporting_company", "premium_state_code").agg(
            *[money_sum(FACT_AMOUNTS[m]).alias(FACT_AMOUNTS[m]) for m in MEASURES])

    facts = read_table(spark, tables_dir, "claim_facts").where(
        F.col("source_system_key") == CLAIMS_SYSTEM)
    versions = read_table(spark, tables_dir, "claim_versions").where(
        F.col("loss_date_key").isNotNull()).select(
        "claim_number", key_year("loss_date_key").alias("accident_year"), "valid_from", "valid_to")
    if period is not None:
        facts = per_claim(facts.where(F.col("accounting_period_key") == period))
        bound = F.lit(first_day_after_month_of(period))
        versions = versions.where((F.col("valid_from") < bound) & (bound <= F.col("valid_to")))
        joined = facts.join(versions.select("claim_number", "accident_year"), "claim_number")
    else:
        facts = per_claim(facts).withColumn("_bound", first_day_after_month("accounting_period_key"))
        joined = point_in_time_join(facts, versions, "claim_number", "_bound")
    coverage = sized_broadcast(read_table(spark, tables_dir, "coverage_dim")
                               .select("coverage_key", "product_code", "experience_product"))
    policy = read_table(spark, tables_dir, "policy_dim").select("policy_key", "business_type")
    joined = joined.join(coverage, "coverage_key").join(policy, "policy_key")
    grouped = joined.groupBy("accounting_period_key", "accident_year", "reporting_company",
                             "premium_state_code", "product_code", "experience_product",
                             "business_type").agg(
        *[money_sum(FACT_AMOUNTS[m]).alias(m) for m in MEASURES])
    kept = grouped.where(any_nonzero([F.col(m) for m in MEASURES]))
    # Codes are cut only after grouping and the zero test, so cut keys can repeat.
    return kept.select(
        "accounting_period_key",
        truncate("reporting_company", 2).alias("reporting_company"), "accident_year",
        truncate("experience_product", 5).alias("experience_product"),
        truncate("product_code", 2).alias("product_code"),
        truncate("premium_state_code", 2).alias("state_code"),
        "business_type", *MEASURES)


def claims_target_rollup(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Warehouse measures of the period keyed by the accident year of the version in force at close."""
    return _target_groups(spark, tables_dir, period).drop("accounting_period_key")


def _prefixed(df, prefix):
    return df.select(*[F.col(c).alias(f"{prefix}_{c}") if c in MEASURES else F.col(c)
                       for c in df.columns])


def _claims_pairs(source, target, tolerance, extra_keys=(), only_differences=True):
    keys = [(k, k, k) for k in extra_keys] + [
        ("reporting_company", "reporting_company", "reporting_company"),
        ("accident_year", "accident_year", "accident_year"),
        ("experience_product", "experience_product", "experience_product"),
        ("product_code", "product_code", "product_code"),
        ("premium_state_code", "premium_state_code", "state_code"),
        ("business_type", "business_type", "business_type"),
    ]
    return reconcile(_prefixed(source, "source"), _prefixed(target, "target"), keys=keys,
                     measures=[(f"source_{m}", f"target_{m}") for m in MEASURES],
                     tolerance=tolerance, only_differences=only_differences)


def _exception_columns(period):
    return [F.lit(period).cast("int").alias("accounting_period"), *SOURCE_KEYS, "business_type",
            *[f"source_{m}" for m in MEASURES], *[f"target_{m}" for m in MEASURES]]


def claims_exceptions(spark: SparkSession, tables_dir: str, period: int = PERIOD,
                      tolerance=TOLERANCE) -> DataFrame:
    """Keys whose six measures differ by the tolerance or more (computed, not published)."""
    source = claims_source_buckets(spark, tables_dir, period)
    target = claims_target_rollup(spark, tables_dir, period)
    return _claims_pairs(source, target, tolerance).select(*_exception_columns(period))


def _control_totals(source, target, period):
    both = (source.select(F.lit("s").alias("side"), *MEASURES)
            .unionByName(target.select(F.lit("t").alias("side"), *MEASURES)))
    return both.agg(
        *[money_sum(F.when(F.col("side") == "s", F.col(m))).alias(f"source_{m}") for m in MEASURES],
        *[money_sum(F.when(F.col("side") == "t", F.col(m))).alias(f"target_{m}") for m in MEASURES],
    ).select(F.lit(period).cast("int").alias("accounting_period"), "*")


def claims_control_totals(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Six source and six target totals of the claims audit, one row."""
    return _control_totals(claims_source_buckets(spark, tables_dir, period),
                           claims_target_rollup(spark, tables_dir, period), period)


def claims_audit(spark: SparkSession, tables_dir: str, period: int = PERIOD,
                 report_dir: str | None = None, tolerance=TOLERANCE) -> DataFrame:
    """Run the claims audit for a period: publish control totals and exceptions, return the exceptions."""
    source = materialize(claims_source_buckets(spark, tables_dir, period))
    target = materialize(claims_target_rollup(spark, tables_dir, period))
    parts = {
        "control_totals": _control_totals(source, target, period),
        "exceptions": _claims_pairs(source, target, tolerance).select(*_exception_columns(period)),
    }
    return publish_period_report(spark, "claims", period, parts, "exceptions", report_dir)


def tolerance_sweep(spark: SparkSession, tables_dir: str, period: int = PERIOD,
                    tolerances=SWEEP_TOLERANCES) -> DataFrame:
    """Number of claims audit exceptions at each tolerance, from one reconciliation.

    Every paired or unpaired key is built once with its largest measure gap;
    one aggregate then counts the keys at or above each tolerance.
    """
    source = claims_source_buckets(spark, tables_dir, period)
    target = claims_target_rollup(spark, tables_dir, period)
    pairs = _claims_pairs(source, target, None, only_differences=False)
    gap = pairs.select(max_gap([(F.col(f"source_{m}"), F.col(f"target_{m}")) for m in MEASURES])
                       .alias("gap"))
    counts = gap.agg(*[F.count_if(F.col("gap") >= F.lit(Decimal(t))).alias(f"t{i}")
                       for i, t in enumerate(tolerances)])
    rows = F.array(*[F.struct(F.lit(Decimal(t)).cast("decimal(10,2)").alias("tolerance"),
                              F.col(f"t{i}").alias("exceptions"))
                     for i, t in enumerate(tolerances)])
    return counts.select(F.inline(rows))


def claim_version_at_period(spark: SparkSession, tables_dir: str, period: int = PERIOD) -> DataFrame:
    """Claim versions in force at period close: valid_from < B <= valid_to, B the first day after the month."""
    bound = F.lit(first_day_after_month_of(period))
    v = read_table(spark, tables_dir, "claim_versions")
    return v.where((F.col("valid_from") < bound) & (bound <= F.col("valid_to"))).select(
        "claim_number", "claim_version_key", "loss_date_key",
        key_year("loss_date_key").alias("accident_year"))


def claim_version_gaps_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive versions of a claim that leave a gap (positive days) or overlap (negative).

    Versions are paired with their successor by `pair_with_next`, so a claim
    with a very long version history is spread over several tasks.
    """
    v = read_table(spark, tables_dir, "claim_versions").select(
        "claim_number", "claim_version_key", "valid_from", "valid_to")
    nxt = pair_with_next(v, "claim_number", [F.col("valid_from"), F.col("claim_version_key")],
                         ["claim_version_key", "valid_from"])
    return nxt.where(F.col("next_claim_version_key").isNotNull()
                     & (F.col("next_valid_from") != F.col("valid_to"))).select(
        "claim_number", F.col("claim_version_key").alias("prior_version_key"),
        F.col("next_claim_version_key").alias("next_version_key"),
        F.datediff("next_valid_from", "valid_to").cast("int").alias("gap_days"))


def claim_reserve_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case reserve per claim and period, with its change from the claim's previous snapshot period.

    Facts are summed to one row per claim and period (partially, before the
    shuffle) ahead of the window, so a window partition holds at most one
    row per accounting period however many facts a claim has.
    """
    facts = read_table(spark, tables_dir, "claim_facts").where(
        F.col("source_system_key") == CLAIMS_SYSTEM)
    zero = F.lit(Decimal("0"))
    reserve = (F.coalesce(F.col("case_loss_amount"), zero) + F.coalesce(F.col("case_dcc_amount"), zero)
               + F.coalesce(F.col("case_ano_amount"), zero))
    per_period = facts.groupBy("claim_number", "accounting_period_key").agg(
        money_sum(reserve).alias("case_reserve"))
    w = Window.partitionBy("claim_number").orderBy("accounting_period_key")
    return per_period.select(
        "claim_number", "accounting_period_key", "case_reserve",
        F.lag("accounting_period_key").over(w).alias("prior_period_key"),
        (F.col("case_reserve") - F.lag("case_reserve").over(w)).cast("decimal(38,4)")
        .alias("movement"))


def _claim_periods(spark, tables_dir):
    return (read_table(spark, tables_dir, "claim_facts")
            .where(F.col("source_system_key") == CLAIMS_SYSTEM)
            .select("accounting_period_key").distinct())


def _ledger_by_last_period(spark, tables_dir):
    """(ledger rows with the latest period they count for, periods that each latest period stands for).

    A row counts for every period whose date starts before its process time, so for its latest
    period (`last_period`) and all earlier ones. That is looked up by process day in a calendar of
    the ledger's days, which the calendar bounds, as it does the periods.
    """
    ledger = read_table(spark, tables_dir, "claim_ledger").withColumn(
        "_day", F.to_date(F.col("process_date") - F.expr("interval 1 microsecond")))
    key = F.col("accounting_period_key")
    periods = materialize(_claim_periods(spark, tables_dir).where(key.isNotNull()))
    dated = periods.select(F.to_date(key.cast("string"), "yyyyMMdd").alias("_day"), key.alias("last_period"))
    days = ledger.select("_day").distinct().withColumn("last_period", F.lit(None).cast("int"))
    so_far = Window.orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = (days.unionByName(dated).select("_day", F.max("last_period").over(so_far).alias("last_period"))
                .where("_day is not null and last_period is not null").distinct())
    upto = Window.orderBy("accounting_period_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    served = periods.select(key.alias("last_period"), F.collect_list(key).over(upto).alias("_served")).select(
        "last_period", F.explode("_served").alias("accounting_period_key"))
    return ledger.join(F.broadcast(calendar), "_day"), served


def claims_control_totals_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claims audit's six source and six target totals for every warehouse period at once.

    Ledger rows are summed by the latest period they count for, and only
    those sums are spread over the earlier periods. The target side rolls up all periods in one
    point-in-time join. A period with no ledger row after its date shows null
    source totals.
    """
    ledger, served = _ledger_by_last_period(spark, tables_dir)
    buckets = bucket_amounts()
    sums = ledger.groupBy("last_period").agg(*[F.sum(buckets[m]).alias(m) for m in MEASURES])
    source = sums.join(served, "last_period").groupBy("accounting_period_key").agg(
        *[money_sum(m).alias(f"source_{m}") for m in MEASURES])
    target = _target_groups(spark, tables_dir, None).groupBy("accounting_period_key").agg(
        *[money_sum(m).alias(f"target_{m}") for m in MEASURES])
    out = (_claim_periods(spark, tables_dir).join(source, "accounting_period_key", "left")
           .join(target, "accounting_period_key", "left"))
    return out.select(F.col("accounting_period_key").alias("accounting_period"),
                      *[f"source_{m}" for m in MEASURES], *[f"target_{m}" for m in MEASURES])


def claims_exception_counts_by_period(spark: SparkSession, tables_dir: str,
                                      tolerance=TOLERANCE) -> DataFrame:
    """The claims audit for every warehouse period at once: group and exception counts per period.

    Ledger rows are summed by group and the latest period they count for, and
    only those sums are spread over the earlier periods.
    The target side rolls up all periods in one point-in-time join.
    """
    ledger, served = _ledger_by_last_period(spark, tables_dir)
    buckets = bucket_amounts()
    sums = (ledger.select(*_source_key_cols(), *[buckets[m].alias(m) for m in MEASURES], "last_period")
            .groupBy(*SOURCE_KEYS, "last_period").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    source = sums.join(served, "last_period").groupBy("accounting_period_key", *SOURCE_KEYS).agg(
        *[money_sum(m).alias(m) for m in MEASURES]).withColumn("business_type", F.lit("Direct"))
    target = _target_groups(spark, tables_dir, None)

    exceptions = _claims_pairs(source, target, tolerance, extra_keys=("accounting_period_key",))
    counts = [
        source.groupBy("accounting_period_key").agg(F.count(F.lit(1)).alias("source_groups")),
        target.groupBy("accounting_period_key").agg(F.count(F.lit(1)).alias("target_groups")),
        exceptions.groupBy("accounting_period_key").agg(F.count(F.lit(1)).alias("exceptions")),
    ]
    out = _claim_periods(spark, tables_dir)
    for c in counts:
        out = out.join(c, "accounting_period_key", "left")
    return out.select(
        F.col("accounting_period_key").alias("accounting_period"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("source_groups", "target_groups", "exceptions")])


def claims_exception_drilldown(spark: SparkSession, tables_dir: str, period: int = PERIOD,
                               tolerance=TOLERANCE) -> DataFrame:
    """The ledger transactions behind each exception that has a source side.

    Exception keys are few (at most one per group); they are computed once,
    stored in the checkpoint folder and broadcast after a size check; the ledger is filtered by an existence join on them, so a
    claim holding much of the ledger is never shuffled as one group.
    """
    exc = claims_exceptions(spark, tables_dir, period, tolerance)
    keys = sized_broadcast(materialize(
        exc.where(F.col("source_paid_loss").isNotNull())
        .select(*[F.col(k).alias(f"_e_{k}") for k in SOURCE_KEYS]).distinct()))
    rows = _ledger_after(spark, tables_dir, period).withColumn("accident_year", F.year("loss_date"))
    cond = None
    for k in SOURCE_KEYS:
        term = rows[k] == keys[f"_e_{k}"]
        cond = term if cond is None else cond & term
    hits = rows.join(keys, cond, "left_semi")
    return hits.select("transaction_id", "claim_number", *SOURCE_KEYS, "transaction_category",
                       "transaction_type", "transaction_amount", "process_date")


# Reference SQL (DuckDB) for the queries above.
def _bucket_sql(cat, test):
    return (f"CAST(sum(CASE WHEN transaction_category = '{cat}' AND {test} "
            f"THEN coalesce(transaction_amount, 0) ELSE 0 END) AS DECIMAL(38,4))")


_LOSS = "transaction_type NOT IN ('Adjusting and Other', 'Defense and Cost Containment')"
_DCC = "transaction_type = 'Defense and Cost Containment'"
_ANO = "transaction_type = 'Adjusting and Other'"

def source_buckets_sql(ledger: str = "claim_ledger") -> str:
    """Source buckets over `ledger`, a table name or a parenthesised query."""
    return f"""
SELECT reporting_company, CAST(year(loss_date) AS INTEGER) AS accident_year, experience_product,
       product_code, premium_state_code, 'Direct' AS business_type,
       {_bucket_sql('Payment', _LOSS)} AS paid_loss, {_bucket_sql('Payment', _DCC)} AS paid_dcc,
       {_bucket_sql('Payment', _ANO)} AS paid_ano, {_bucket_sql('Reserve', _LOSS)} AS case_loss,
       {_bucket_sql('Reserve', _DCC)} AS case_dcc, {_bucket_sql('Reserve', _ANO)} AS case_ano
FROM {ledger} l WHERE process_date > TIMESTAMP '2023-01-31 00:00:00'
GROUP BY 1, 2, 3, 4, 5
"""


CLAIMS_SOURCE_BUCKETS_SQL = source_buckets_sql()

CLAIMS_TARGET_ROLLUP_SQL = """
WITH g AS (
  SELECT f.reporting_company, CAST(v.loss_date_key // 10000 AS INTEGER) AS accident_year,
         c.experience_product, c.product_code, f.premium_state_code, p.business_type,
         sum(f.paid_loss_amount) AS paid_loss, sum(f.paid_dcc_amount) AS paid_dcc,
         sum(f.paid_ano_amount) AS paid_ano, sum(f.case_loss_amount) AS case_loss,
         sum(f.case_dcc_amount) AS case_dcc, sum(f.case_ano_amount) AS case_ano
  FROM claim_facts f
  JOIN claim_versions v ON f.claim_number = v.claim_number AND v.loss_date_key IS NOT NULL
   AND v.valid_from < DATE '2023-02-01' AND v.valid_to >= DATE '2023-02-01'
  JOIN coverage_dim c ON f.coverage_key = c.coverage_key
  JOIN policy_dim p ON f.policy_key = p.policy_key
  WHERE f.accounting_period_key = 20230131 AND f.source_system_key = 82
  GROUP BY ALL)
SELECT substr(reporting_company, 1, 2) AS reporting_company, accident_year,
       substr(experience_product, 1, 5) AS experience_product, substr(product_code, 1, 2) AS product_code,
       substr(premium_state_code, 1, 2) AS state_code, business_type,
       CAST(paid_loss AS DECIMAL(38,4)) AS paid_loss, CAST(paid_dcc AS DECIMAL(38,4)) AS paid_dcc,
       CAST(paid_ano AS DECIMAL(38,4)) AS paid_ano, CAST(case_loss AS DECIMAL(38,4)) AS case_loss,
       CAST(case_dcc AS DECIMAL(38,4)) AS case_dcc, CAST(case_ano AS DECIMAL(38,4)) AS case_ano
FROM g
WHERE coalesce(paid_loss <> 0, false) OR coalesce(paid_dcc <> 0, false) OR coalesce(paid_ano <> 0, false)
   OR coalesce(case_loss <> 0, false) OR coalesce(case_dcc <> 0, false) OR coalesce(case_ano <> 0, false)
"""

CLAIMS_CONTROL_TOTALS_SQL = f"""
SELECT 20230131 AS accounting_period,
  {", ".join(f"(SELECT CAST(sum({m}) AS DECIMAL(38,4)) FROM ({CLAIMS_SOURCE_BUCKETS_SQL})) AS source_{m}" for m in MEASURES)},
  {", ".join(f"(SELECT CAST(sum({m}) AS DECIMAL(38,4)) FROM ({CLAIMS_TARGET_ROLLUP_SQL})) AS target_{m}" for m in MEASURES)}
"""

_CLAIMS_JOIN_SQL = f"""
FROM ({CLAIMS_SOURCE_BUCKETS_SQL}) a FULL OUTER JOIN ({CLAIMS_TARGET_ROLLUP_SQL}) b
  ON a.reporting_company = b.reporting_company AND a.accident_year = b.accident_year
 AND a.experience_product = b.experience_product AND a.product_code = b.product_code
 AND a.premium_state_code = b.state_code AND a.business_type = b.business_type
"""

CLAIMS_AUDIT_SQL = f"""
SELECT 20230131 AS accounting_period,
       coalesce(a.reporting_company, b.reporting_company) AS reporting_company,
       coalesce(a.accident_year, b.accident_year) AS accident_year,
       coalesce(a.experience_product, b.experience_product) AS experience_product,
       coalesce(a.product_code, b.product_code) AS product_code,
       coalesce(a.premium_state_code, b.state_code) AS premium_state_code,
       coalesce(a.business_type, b.business_type) AS business_type,
       {", ".join(f"a.{m} AS source_{m}" for m in MEASURES)},
       {", ".join(f"b.{m} AS target_{m}" for m in MEASURES)}
{_CLAIMS_JOIN_SQL}
WHERE {" OR ".join(f"abs(coalesce(a.{m}, 0) - coalesce(b.{m}, 0)) >= 0.5" for m in MEASURES)}
"""

TOLERANCE_SWEEP_SQL = f"""
WITH g AS (SELECT greatest({", ".join(f"abs(coalesce(a.{m}, 0) - coalesce(b.{m}, 0))" for m in MEASURES)}) AS gap
           {_CLAIMS_JOIN_SQL}),
t AS (SELECT CAST(x AS DECIMAL(10,2)) AS tolerance FROM (VALUES {", ".join(f"({v})" for v in SWEEP_TOLERANCES)}) v(x))
SELECT t.tolerance, (SELECT count(*) FROM g WHERE g.gap >= t.tolerance) AS exceptions FROM t
"""

CLAIM_VERSION_AT_PERIOD_SQL = """
SELECT claim_number, claim_version_key, loss_date_key, CAST(loss_date_key // 10000 AS INTEGER) AS accident_year
FROM claim_versions WHERE valid_from < DATE '2023-02-01' AND valid_to >= DATE '2023-02-01'
"""

CLAIM_VERSION_GAPS_OVERLAPS_SQL = """
WITH o AS (
  SELECT claim_number, claim_version_key, valid_to,
         lead(claim_version_key) OVER w AS next_version_key, lead(valid_from) OVER w AS next_valid_from
  FROM claim_versions WINDOW w AS (PARTITION BY claim_number ORDER BY valid_from, claim_version_key))
SELECT claim_number, claim_version_key AS prior_version_key, next_version_key,
       CAST(next_valid_from - valid_to AS INTEGER) AS gap_days
FROM o WHERE next_version_key IS NOT NULL AND next_valid_from <> valid_to
"""

CLAIM_RESERVE_MOVEMENT_SQL = """
WITH p AS (
  SELECT claim_number, accounting_period_key,
         CAST(sum(coalesce(case_loss_amount, 0) + coalesce(case_dcc_amount, 0) + coalesce(case_ano_amount, 0))
              AS DECIMAL(38,4)) AS case_reserve
  FROM claim_facts WHERE source_system_key = 82 GROUP BY 1, 2)
SELECT claim_number, accounting_period_key, case_reserve,
       lag(accounting_period_key) OVER w AS prior_period_key,
       CAST(case_reserve - lag(case_reserve) OVER w AS DECIMAL(38,4)) AS movement
FROM p WINDOW w AS (PARTITION BY claim_number ORDER BY accounting_period_key)
"""

CLAIMS_EXCEPTION_DRILLDOWN_SQL = f"""
WITH e AS ({CLAIMS_AUDIT_SQL})
SELECT l.transaction_id, l.claim_number, l.reporting_company, CAST(year(l.loss_date) AS INTEGER) AS accident_year,
       l.experience_product, l.product_code, l.premium_state_code, l.transaction_category,
       l.transaction_type, l.transaction_amount, l.process_date
FROM claim_ledger l
WHERE l.process_date > TIMESTAMP '2023-01-31 00:00:00'
  AND EXISTS (SELECT 1 FROM e WHERE e.source_paid_loss IS NOT NULL
              AND e.reporting_company = l.reporting_company AND e.accident_year = year(l.loss_date)
              AND e.experience_product = l.experience_product AND e.product_code = l.product_code
              AND e.premium_state_code = l.premium_state_code)
"""
