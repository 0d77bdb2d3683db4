"""Streams over the claim transaction ledger.

* `claim_ledger_stream_buckets`: the claims audit's source buckets kept
  current as transactions arrive, each transaction id counted once.
* `monthly_paid_stream`: paid amounts per process month and company, split
  into rows loaded within 30 days after month end and later ones.

Both drop repeated transaction ids with streaming deduplication (the state
keeps every id seen, so a copy arriving in a later batch is still dropped)
and then aggregate into state. No watermark is used: rows may arrive in any
order and every row must count, so no group is ever closed early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions import money_sum, month_text, period_start_ts
from trueup.plans.claims import PERIOD, ledger_buckets, source_buckets_sql
from trueup.streaming.runner import run_until_caught_up, stream_table

PAYMENT = "Payment"
ON_TIME_DAYS = 30


def unique_transactions(ledger: DataFrame) -> DataFrame:
    """Ledger rows with each transaction id once (copies of an id are identical)."""
    return ledger.dropDuplicates(["transaction_id"])


def bucket_stream(ledger: DataFrame, period: int = PERIOD) -> DataFrame:
    """Running claims source buckets of a streaming (or batch) ledger."""
    in_period = ledger.where(F.col("process_date") > period_start_ts(period))
    return ledger_buckets(unique_transactions(in_period), period)


def claim_ledger_stream_buckets(spark: SparkSession, tables_dir: str, period: int = PERIOD,
                                state_dir: str | None = None) -> DataFrame:
    """Stream `claim_ledger` into running source buckets; return the buckets once caught up."""
    ledger = stream_table(spark, tables_dir, "claim_ledger")
    return run_until_caught_up(spark, bucket_stream(ledger, period), "claim_ledger_buckets",
                               tables_dir, state_dir)


def paid_by_month(ledger: DataFrame) -> DataFrame:
    """Paid amounts per process month and company, on time (loaded within 30 days of month end) or late."""
    payments = unique_transactions(ledger.where(F.col("transaction_category") == PAYMENT))
    month_end = F.add_months(F.trunc("process_date", "month"), 1)
    deadline = F.date_add(month_end, ON_TIME_DAYS).cast("timestamp_ntz")
    on_time = F.col("loaded_at") < deadline
    amount = F.col("transaction_amount")
    zero = F.lit(0).cast("decimal(38,4)")
    return (payments.groupBy(month_text("process_date").alias("process_month"), "reporting_company")
            .agg(F.coalesce(money_sum(F.when(on_time, amount)), zero).alias("on_time_paid"),
                 F.coalesce(money_sum(F.when(~on_time, amount)), zero).alias("late_paid")))


def monthly_paid_stream(spark: SparkSession, tables_dir: str,
                        state_dir: str | None = None) -> DataFrame:
    """Stream `claim_ledger` into on-time and late paid totals per month; return them once caught up."""
    ledger = stream_table(spark, tables_dir, "claim_ledger")
    return run_until_caught_up(spark, paid_by_month(ledger), "monthly_paid", tables_dir, state_dir)


# Reference SQL (DuckDB) for the streams' final results.
CLAIM_LEDGER_STREAM_BUCKETS_SQL = source_buckets_sql(
    "(SELECT * FROM claim_ledger QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)")

MONTHLY_PAID_STREAM_SQL = f"""
SELECT strftime(process_date, '%Y-%m') AS process_month, reporting_company,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE loaded_at < CAST(date_trunc('month', process_date)
            + INTERVAL 1 MONTH + INTERVAL {ON_TIME_DAYS} DAY AS TIMESTAMP)), 0) AS DECIMAL(38,4)) AS on_time_paid,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE NOT (loaded_at < CAST(date_trunc('month', process_date)
            + INTERVAL 1 MONTH + INTERVAL {ON_TIME_DAYS} DAY AS TIMESTAMP))), 0) AS DECIMAL(38,4)) AS late_paid
FROM (SELECT * FROM claim_ledger WHERE transaction_category = 'Payment'
      QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1) p
GROUP BY ALL
"""
