"""How claims develop: what past losses will finally cost, and what products earn against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.functions import money_sum
from trueup.operators import sized_broadcast
from trueup.operators.lineage import materialize
from trueup.plans.claims import CLAIMS_SYSTEM, PAYMENT
from trueup.plans.premium import DIRECT_PREMIUM_SYSTEM
from trueup.sources import read_table
from trueup.sources.sinks import TABLES_DIR_CONF, job_folder

FIRST_YEAR = 2021
QUARTERS = 12
#: Accounting periods that a rolling loss ratio covers.
ROLLING = 12


def _quarter(day, first_year):
    """Number of a date's calendar quarter, 1 for the first of `first_year`."""
    return ((F.year(day) - first_year) * 4 + F.quarter(day)).cast("int")


def payment_triangle(ledger: DataFrame, first_year: int = FIRST_YEAR, quarters: int = QUARTERS) -> DataFrame:
    """product_code, quarter (of loss), age (in quarters) and paid: payments up to that age, for all ages reached.

    Transactions count once by transaction_id. Losses and payments outside the `quarters` from
    `first_year` on are left out; payments before their loss count from age 0 on.
    """
    loss, processed = _quarter("loss_date", first_year), _quarter("process_date", first_year)
    payments = (ledger.where((F.col("transaction_category") == PAYMENT) & F.col("transaction_amount").isNotNull()
                             & loss.between(1, quarters) & processed.between(1, quarters))
                .select("transaction_id", "product_code", loss.alias("quarter"), F.greatest(processed - loss, F.lit(0)).alias("age"),
                        "transaction_amount").dropDuplicates(["transaction_id"]))
    by_age = payments.groupBy("product_code", "quarter").pivot("age", list(range(quarters))).agg(money_sum("transaction_amount"))
    cells = F.array(*[F.struct(F.lit(k).alias("age"), F.coalesce(F.col(str(k)), F.lit(0)).alias("now")) for k in range(quarters)])
    upto = Window.partitionBy("product_code", "quarter").orderBy("age")
    return (by_age.select("product_code", "quarter", F.explode(cells).alias("c")).where(F.col("c.age") <= quarters - F.col("quarter"))
            .select("product_code", "quarter", "c.*").select("product_code", "quarter", "age", F.sum("now").over(upto).cast("decimal(38,4)").alias("paid")))


def reserve_development(triangle: DataFrame, first_year: int = FIRST_YEAR, quarters: int = QUARTERS) -> DataFrame:
    """Per product and loss quarter: paid so far, carried to final cost by the growth of earlier quarters.

    Growth from one age to the next is the quotient of the payments of all loss quarters that
    reached the later age; 1 where there are none. A triangle has at most `quarters` rows squared
    for each product.
    """
    following = F.lead("paid").over(Window.partitionBy("product_code", "quarter").orderBy("age"))
    grown = (triangle.withColumn("next", following).where("next IS NOT NULL").groupBy("product_code", "age")
             .agg(F.sum("paid").alias("paid"), F.sum("next").alias("next"))
             .withColumn("growth", F.when(F.col("paid") == 0, 1.0).otherwise(F.col("next").cast("double") / F.col("paid").cast("double"))))
    growth = grown.groupBy(F.col("product_code").alias("_product")).agg(F.sort_array(F.collect_list(F.struct("age", "growth"))).alias("growth"))
    now = triangle.where(F.col("age") == quarters - F.col("quarter"))
    to_final = F.aggregate(F.filter("growth", lambda g: g["age"] >= F.col("age")), F.lit(1.0), lambda total, g: total * g["growth"])
    label = F.format_string("%d-Q%d", first_year + F.floor((F.col("quarter") - 1) / 4), F.pmod(F.col("quarter") - 1, F.lit(4)) + 1)
    return (now.join(growth, F.col("product_code").eqNullSafe(F.col("_product")), "left")
            .withColumn("growth_to_final", F.coalesce(to_final, F.lit(1.0)))
            .withColumn("final_cost", F.col("paid").cast("double") * F.col("growth_to_final"))
            .select("product_code", label.alias("loss_quarter"), "paid", "growth_to_final", "final_cost",
                    (F.col("final_cost") - F.col("paid").cast("double")).alias("unpaid")))


def claims_reserve_development(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the payment triangle of `claim_ledger` as a table, and estimate from it what losses will cost."""
    table_dir = table_dir or job_folder(spark, TABLES_DIR_CONF, "tables", "payment_triangle", tables_dir)
    payment_triangle(read_table(spark, tables_dir, "claim_ledger")).write.mode("overwrite").parquet(table_dir)
    return reserve_development(spark.read.parquet(table_dir))


def loss_ratios(spark: SparkSession, tables_dir: str, rolling: int = ROLLING) -> DataFrame:
    """Incurred losses against earned premium per product and accounting period, and over `rolling` periods.

    Facts without a known coverage have a null product. Every product has a row for every period
    that any fact has. Incurred: paid, and the change of the case reserve since the period before.
    """
    coverage = sized_broadcast(read_table(spark, tables_dir, "coverage_dim").select("coverage_key", "product_code"))
    sum_of = lambda names: sum((F.coalesce(F.col(n), F.lit(0)) for n in names[1:]), F.coalesce(F.col(names[0]), F.lit(0)))

    def amounts(table, system, **measures):
        none = F.lit(0).cast("decimal(19,4)")
        rows = read_table(spark, tables_dir, table).where(F.col("source_system_key") == system)
        by_coverage = rows.groupBy("coverage_key", "accounting_period_key").agg(
            *[money_sum(sum_of(measures[m]) if m in measures else none).alias(m) for m in ("earned_premium", "paid", "case_reserve")])
        return by_coverage.join(coverage, "coverage_key", "left").drop("coverage_key")

    sums = materialize(
        amounts("premium_facts", DIRECT_PREMIUM_SYSTEM, earned_premium=["earned_premium_amount"]).unionByName(
            amounts("claim_facts", CLAIMS_SYSTEM, paid=["paid_loss_amount", "paid_dcc_amount", "paid_ano_amount"],
                    case_reserve=["case_loss_amount", "case_dcc_amount", "case_ano_amount"]))
        .groupBy("product_code", "accounting_period_key").agg(*[money_sum(m).alias(m) for m in ("earned_premium", "paid", "case_reserve")]))
    periods = sums.agg(F.sort_array(F.collect_set("accounting_period_key")).alias("periods")).first()["periods"]
    grid = sums.select("product_code").distinct().withColumn("accounting_period_key", F.explode(F.lit(periods or []).cast("array<int>")))
    zeros = [F.lit(0).cast("decimal(38,4)").alias(m) for m in ("earned_premium", "paid", "case_reserve")]
    full = sums.unionByName(grid.select("*", *zeros)).groupBy("product_code", "accounting_period_key").agg(
        *[money_sum(m).alias(m) for m in ("earned_premium", "paid", "case_reserve")])
    by_period = Window.partitionBy("product_code").orderBy("accounting_period_key")
    recent = by_period.rowsBetween(1 - rolling, 0)
    before = F.lag("case_reserve").over(by_period)
    ratio = lambda above, below: F.when(below != 0, above.cast("double") / below.cast("double"))
    return (full.withColumn("incurred", (F.col("paid") + F.when(before.isNull(), 0).otherwise(F.col("case_reserve") - before)).cast("decimal(38,4)"))
            .withColumn("loss_ratio", ratio(F.col("incurred"), F.col("earned_premium")))
            .withColumn("rolling_loss_ratio", ratio(F.sum("incurred").over(recent), F.sum("earned_premium").over(recent))))


# Reference SQL (DuckDB) for the queries above.
CLAIMS_RESERVE_DEVELOPMENT_SQL = """
WITH t AS (
    SELECT product_code, (year(loss_date) - 2021) * 4 + quarter(loss_date) AS q,
           greatest(0, (year(process_date) - year(loss_date)) * 4 + quarter(process_date) - quarter(loss_date)) AS k, transaction_amount AS a
    FROM (SELECT DISTINCT ON (transaction_id) * FROM claim_ledger)
    WHERE transaction_category = 'Payment' AND transaction_amount IS NOT NULL
      AND year(loss_date) BETWEEN 2021 AND 2023 AND year(process_date) BETWEEN 2021 AND 2023
), c AS (
    SELECT g.product_code, g.q, r.k, (SELECT coalesce(sum(a), 0) FROM t WHERE t.product_code IS NOT DISTINCT FROM g.product_code AND t.q = g.q AND t.k <= r.k) AS c
    FROM (SELECT DISTINCT product_code, q FROM t) g JOIN range(12) r(k) ON r.k <= 12 - g.q
), f AS (
    SELECT a.product_code, a.k, CASE WHEN sum(a.c) = 0 THEN 1 ELSE CAST(sum(b.c) AS DOUBLE) / CAST(sum(a.c) AS DOUBLE) END AS f
    FROM c a JOIN c b ON a.product_code IS NOT DISTINCT FROM b.product_code AND a.q = b.q AND b.k = a.k + 1 GROUP BY ALL
), g AS (
    SELECT c.*, coalesce((SELECT product(f) FROM f WHERE f.product_code IS NOT DISTINCT FROM c.product_code AND f.k >= c.k), 1) AS growth
    FROM c WHERE k = 12 - q
)
SELECT product_code, (2021 + (q - 1) // 4) || '-Q' || ((q - 1) % 4 + 1) AS loss_quarter, CAST(c AS DECIMAL(38,4)) AS paid,
       growth AS growth_to_final, CAST(c AS DOUBLE) * growth AS final_cost, CAST(c AS DOUBLE) * growth - CAST(c AS DOUBLE) AS unpaid
FROM g
"""

LOSS_RATIOS_SQL = """
WITH r AS (
    SELECT c.product_code, accounting_period_key AS p, coalesce(earned_premium_amount, 0) AS e, 0 AS paid, 0 AS reserve
    FROM premium_facts f LEFT JOIN coverage_dim c USING (coverage_key) WHERE source_system_key = 107
    UNION ALL
    SELECT c.product_code, accounting_period_key, 0, coalesce(paid_loss_amount, 0) + coalesce(paid_dcc_amount, 0) + coalesce(paid_ano_amount, 0),
           coalesce(case_loss_amount, 0) + coalesce(case_dcc_amount, 0) + coalesce(case_ano_amount, 0)
    FROM claim_facts f LEFT JOIN coverage_dim c USING (coverage_key) WHERE source_system_key = 82
), g AS (
    SELECT a.product_code, b.p, coalesce(sum(e), 0) AS e, coalesce(sum(paid), 0) AS paid, coalesce(sum(reserve), 0) AS reserve
    FROM (SELECT DISTINCT product_code FROM r) a CROSS JOIN (SELECT DISTINCT p FROM r) b
    LEFT JOIN r ON r.product_code IS NOT DISTINCT FROM a.product_code AND r.p = b.p GROUP BY ALL
), i AS (
    SELECT *, paid + coalesce(reserve - lag(reserve) OVER (PARTITION BY product_code ORDER BY p), 0) AS incurred FROM g
)
SELECT product_code, p AS accounting_period_key, CAST(e AS DECIMAL(38,4)) AS earned_premium, CAST(paid AS DECIMAL(38,4)) AS paid,
       CAST(reserve AS DECIMAL(38,4)) AS case_reserve, CAST(incurred AS DECIMAL(38,4)) AS incurred,
       CAST(incurred AS DOUBLE) / nullif(CAST(e AS DOUBLE), 0) AS loss_ratio,
       CAST(sum(incurred) OVER w AS DOUBLE) / nullif(CAST(sum(e) OVER w AS DOUBLE), 0) AS rolling_loss_ratio
FROM i WINDOW w AS (PARTITION BY product_code ORDER BY p ROWS 11 PRECEDING)
"""
