"""Checks of the staging claim ledger: repeated deliveries, late arrivals, largest payments, amount quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.functions import money_sum, month_text
from trueup.sources import read_table

PAYMENT = "Payment"
QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy, far inside 1% of n.
QUANTILE_ACCURACY = 10_000


def _ledger(spark, tables_dir):
    return read_table(spark, tables_dir, "claim_ledger")


def ledger_duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, with their claim and number of copies."""
    return (_ledger(spark, tables_dir).groupBy("transaction_id")
            .agg(F.min("claim_number").alias("claim_number"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_arriving_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per process month: transactions, and those (and their amount) loaded in a later month."""
    ledger = _ledger(spark, tables_dir)
    late = F.trunc("loaded_at", "month") > F.trunc("process_date", "month")
    return ledger.groupBy(month_text("process_date").alias("process_month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(late).alias("late_transactions"),
        F.coalesce(money_sum(F.when(late, F.col("transaction_amount"))),
                   F.lit(0).cast("decimal(38,4)")).alias("late_amount"))


def top_paid_claims(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k claims with the largest paid amounts, ties by claim number.

    Sums are partial-aggregated before the shuffle (a claim holding much of
    the ledger costs no more than any other), and the top k come from a
    distributed top-k sort.
    """
    ledger = _ledger(spark, tables_dir).where(
        (F.col("transaction_category") == PAYMENT) & F.col("transaction_amount").isNotNull())
    paid = ledger.groupBy("claim_number").agg(money_sum("transaction_amount").alias("paid"))
    top = paid.orderBy(F.col("paid").desc(), F.col("claim_number").asc()).limit(k)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("paid").desc(), F.col("claim_number").asc())
    return top.select(F.row_number().over(w).alias("rank"), "claim_number", "paid")


def claim_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of transaction amounts per category.

    Quantile sketches are merged map-side, so a category with most of the
    rows is never collected into one task; each returned value is one of the
    category's amounts.
    """
    ledger = _ledger(spark, tables_dir)
    q = F.percentile_approx("transaction_amount", list(QUANTILES), QUANTILE_ACCURACY)
    agg = ledger.groupBy("transaction_category").agg(
        F.count("transaction_amount").alias("amounts"), q.alias("q"))
    return agg.select("transaction_category", "amounts",
                      *[F.col("q")[i].cast("decimal(19,4)").alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])


def claim_payment_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from loss to first payment, summarised per product code and accident year.

    A claim's lag (per claim number and product code) runs from the earliest
    loss date on its Payment rows to the earliest process date of those rows;
    only rows carrying both dates count. Claims are grouped by product code
    and the year of that loss date, giving the number of claims, the mean,
    median and 90th-percentile lag (exact, linearly interpolated), the
    longest lag, and how many claims record a payment before their loss date.

    Both steps are aggregations, partially combined before their shuffles: a
    catastrophe claim holding much of the ledger reduces to one row per map
    task before it is shuffled, and the exact percentiles keep a count per
    distinct lag (a bounded number of days), not the lags themselves.
    """
    payments = _ledger(spark, tables_dir).where(
        (F.col("transaction_category") == PAYMENT)
        & F.col("loss_date").isNotNull() & F.col("process_date").isNotNull())
    claims = payments.groupBy("claim_number", "product_code").agg(
        F.min("loss_date").alias("loss_date"),
        F.min(F.to_date("process_date")).alias("first_payment_date"))
    lags = claims.select("product_code", F.year("loss_date").alias("accident_year"),
                         F.datediff("first_payment_date", "loss_date").alias("lag_days"))
    return lags.groupBy("product_code", "accident_year").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.percentile("lag_days", 0.5).alias("median_lag_days"),
        F.percentile("lag_days", 0.9).alias("p90_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") < 0).alias("paid_before_loss"))


# Reference SQL (DuckDB) for the queries above.
LEDGER_DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, min(claim_number) AS claim_number, count(*) AS copies
FROM claim_ledger GROUP BY transaction_id HAVING count(*) > 1
"""

LATE_ARRIVING_TRANSACTIONS_SQL = """
SELECT strftime(process_date, '%Y-%m') AS process_month, count(*) AS transactions,
       count(*) FILTER (WHERE date_trunc('month', loaded_at) > date_trunc('month', process_date)) AS late_transactions,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE date_trunc('month', loaded_at) > date_trunc('month', process_date)), 0)
            AS DECIMAL(38,4)) AS late_amount
FROM claim_ledger GROUP BY 1
"""

TOP_PAID_CLAIMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY paid DESC, claim_number) AS INTEGER) AS rank, claim_number, paid
FROM (SELECT claim_number, CAST(sum(transaction_amount) AS DECIMAL(38,4)) AS paid FROM claim_ledger
      WHERE transaction_category = 'Payment' AND transaction_amount IS NOT NULL GROUP BY claim_number)
ORDER BY paid DESC, claim_number LIMIT 10
"""

CLAIM_PAYMENT_LAG_DISTRIBUTION_SQL = """
WITH claims AS (
    SELECT claim_number, product_code, min(loss_date) AS loss_date,
           min(CAST(process_date AS DATE)) AS first_payment_date
    FROM claim_ledger
    WHERE transaction_category = 'Payment' AND loss_date IS NOT NULL AND process_date IS NOT NULL
    GROUP BY claim_number, product_code
), lags AS (
    SELECT product_code, year(loss_date) AS accident_year,
           CAST(datediff('day', loss_date, first_payment_date) AS INTEGER) AS lag_days
    FROM claims
)
SELECT product_code, accident_year, count(*) AS claims, avg(lag_days) AS mean_lag_days,
       quantile_cont(lag_days, 0.5) AS median_lag_days, quantile_cont(lag_days, 0.9) AS p90_lag_days,
       max(lag_days) AS max_lag_days, count(*) FILTER (WHERE lag_days < 0) AS paid_before_loss
FROM lags GROUP BY product_code, accident_year
"""
