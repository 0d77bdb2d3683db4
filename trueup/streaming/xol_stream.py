"""Running excess-of-loss premium per transaction day and company, as staging rows stream in.

Every arriving row counts once, repeats included (the feed has no row id to
tell a repeat from a second transaction of the same amount). Counts and sums
are mergeable, so the state is one row per day and company and the result
does not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions import day_key_text, money_sum
from trueup.streaming.runner import run_until_caught_up, stream_table


def premium_by_day(feed: DataFrame) -> DataFrame:
    """Rows and premium per transaction day (`yyyyMMdd`) and company of a streaming or batch feed."""
    return feed.groupBy(day_key_text("transaction_date").alias("transaction_date"),
                        "company_code").agg(
        F.count(F.lit(1)).alias("premium_rows"),
        money_sum("total_premium_amount").alias("total_premium"))


def xol_premium_stream_totals(spark: SparkSession, tables_dir: str,
                              state_dir: str | None = None) -> DataFrame:
    """Stream `xol_premium` into running totals per day and company; return them once caught up."""
    feed = stream_table(spark, tables_dir, "xol_premium")
    return run_until_caught_up(spark, premium_by_day(feed), "xol_premium_totals", tables_dir, state_dir)


# Reference SQL (DuckDB) for the stream's final result.
XOL_PREMIUM_STREAM_TOTALS_SQL = """
SELECT strftime(transaction_date, '%Y%m%d') AS transaction_date, company_code,
       count(*) AS premium_rows, CAST(sum(total_premium_amount) AS DECIMAL(38,4)) AS total_premium
FROM xol_premium GROUP BY ALL
"""
