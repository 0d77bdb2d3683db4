"""Late and corrected deliveries of the ceded premium feed.

Every line of the feed can be delivered again: corrected, moved to another month, or voided. The
table of lines keeps, per line, the latest version before each month close. That is enough to tell
how premium stood when a month closed and how it stands now, in whatever order deliveries come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trueup.functions import money_sum, zero
from trueup.functions.periods import month_label_period_key
from trueup.sources import read_table
from trueup.sources.keyed import KeyedTable
from trueup.sources.sinks import TABLES_DIR_CONF, job_folder

VOID = "void"
#: Days after the end of a month at which it closes.
CLOSE_DAYS = 30

_NET = T.DecimalType(20, 4)
_VERSION = T.StructType([
    T.StructField("delivered_at", T.TimestampNTZType()), T.StructField("delivery_row_id", T.LongType()),
    T.StructField("void", T.BooleanType()), T.StructField("net_written", _NET), T.StructField("net_earned", _NET)])
LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("financial_date", T.StringType()),
    T.StructField("before_close_of", T.StringType()), T.StructField("version", _VERSION)])
_KEYS = ("line_id", "financial_date", "before_close_of")


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS).agg(F.max("version").alias("version"))


def line_versions(deliveries: DataFrame) -> DataFrame:
    """Per line, month and month close: the latest version delivered before that close, not before an earlier one.

    Text that is no `yyyy/MM` month becomes null. A line has at most a row for each pair of months,
    however often it is delivered.
    """
    refund = F.coalesce(F.col("ceded_exp_ref_premium"), zero())
    # a month closes after t exactly if it isn't before the month of t less CLOSE_DAYS
    close = F.date_format(F.col("delivered_at") - F.expr(f"INTERVAL {CLOSE_DAYS} DAYS"), "yyyy/MM")
    version = F.struct(
        "delivered_at", "delivery_row_id", F.coalesce(F.col("action") == VOID, F.lit(False)).alias("void"),
        (F.col("ceded_written_premium") - refund).cast(_NET).alias("net_written"),
        (F.col("ceded_earned_premium") - refund).cast(_NET).alias("net_earned"))
    month = F.when(month_label_period_key(F.col("financial_date")).isNotNull(), F.col("financial_date"))
    return _latest(deliveries.select("line_id", month.alias("financial_date"), close.alias("before_close_of"), version.alias("version")))


def ceded_lines(spark: SparkSession, table_dir: str) -> KeyedTable:
    """The table of lines at `table_dir`."""
    return KeyedTable(spark, table_dir, LINE_SCHEMA, ["line_id"])


def apply_deliveries(spark: SparkSession, deliveries: DataFrame, table_dir: str) -> None:
    """Bring delivered versions into the table of lines; versions that it has already change nothing."""
    ceded_lines(spark, table_dir).update(line_versions(deliveries), _latest)


def standing_lines(lines: DataFrame) -> DataFrame:
    """The latest version of every line that isn't void: line_id, financial_date and `version`'s columns."""
    latest = lines.groupBy("line_id").agg(F.max(F.struct("version", "financial_date")).alias("last"))
    return latest.select("line_id", "last.financial_date", "last.version.*").where("NOT void").drop("void")


def restatements(lines: DataFrame) -> DataFrame:
    """Per financial month: lines and net premium when the month closed, and now.

    A line's rows, at most one for each pair of months, are put in order within one task.
    """
    order = Window.partitionBy("line_id").orderBy("version")
    at_close = F.col("before_close_of") <= F.col("financial_date")
    following = F.lead("before_close_of").over(order)
    rows = lines.withColumn("_next", following).select(
        "financial_date", "version.net_written", "version.net_earned",
        (F.col("_next").isNull() & ~F.col("version.void")).alias("current"),
        (at_close & (F.col("_next").isNull() | (F.col("_next") > F.col("financial_date"))) & ~F.col("version.void")).alias("closed"))

    def figures(when):
        total = [F.coalesce(money_sum(F.when(F.col(when), F.col(f"net_{m}"))), zero()).cast("decimal(38,4)").alias(f"{when}_{m}")
                 for m in ("written", "earned")]
        return [F.count_if(when).alias(f"{when}_lines"), *total]

    return (rows.where("financial_date IS NOT NULL").groupBy("financial_date")
            .agg(*figures("closed"), *figures("current")))


def ceded_feed_restatements(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply `ceded_deliveries` to the table of lines; return how far each month moved after its close."""
    table_dir = table_dir or job_folder(spark, TABLES_DIR_CONF, "tables", "ceded_lines", tables_dir)
    apply_deliveries(spark, read_table(spark, tables_dir, "ceded_deliveries"), table_dir)
    return restatements(ceded_lines(spark, table_dir).read())


# Reference SQL (DuckDB) for the query above.
CEDED_FEED_RESTATEMENTS_SQL = """
WITH v AS (
    SELECT DISTINCT ON (delivery_row_id) *,
           ceded_written_premium - coalesce(ceded_exp_ref_premium, 0) AS w,
           ceded_earned_premium - coalesce(ceded_exp_ref_premium, 0) AS e,
           regexp_full_match(financial_date, '[0-9]{4}/(0[1-9]|1[0-2])') AS is_month
    FROM ceded_deliveries
), months AS (
    SELECT DISTINCT financial_date, make_date(CAST(left(financial_date, 4) AS INT), CAST(right(financial_date, 2) AS INT), 1)
           + INTERVAL 1 MONTH + INTERVAL 30 DAY AS close FROM v WHERE is_month
), closed AS (
    SELECT m.financial_date AS month, v.* FROM months m JOIN v ON v.delivered_at < m.close
    QUALIFY row_number() OVER (PARTITION BY m.financial_date, line_id ORDER BY delivered_at DESC, delivery_row_id DESC) = 1
), now AS (
    SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY delivered_at DESC, delivery_row_id DESC) = 1
)
SELECT m.financial_date,
       (SELECT count(*) FROM closed c WHERE c.month = m.financial_date AND c.financial_date = m.financial_date AND action IS DISTINCT FROM 'void') AS closed_lines,
       CAST(coalesce((SELECT sum(w) FROM closed c WHERE c.month = m.financial_date AND c.financial_date = m.financial_date AND action IS DISTINCT FROM 'void'), 0) AS DECIMAL(38,4)) AS closed_written,
       CAST(coalesce((SELECT sum(e) FROM closed c WHERE c.month = m.financial_date AND c.financial_date = m.financial_date AND action IS DISTINCT FROM 'void'), 0) AS DECIMAL(38,4)) AS closed_earned,
       (SELECT count(*) FROM now n WHERE n.financial_date = m.financial_date AND action IS DISTINCT FROM 'void') AS current_lines,
       CAST(coalesce((SELECT sum(w) FROM now n WHERE n.financial_date = m.financial_date AND action IS DISTINCT FROM 'void'), 0) AS DECIMAL(38,4)) AS current_written,
       CAST(coalesce((SELECT sum(e) FROM now n WHERE n.financial_date = m.financial_date AND action IS DISTINCT FROM 'void'), 0) AS DECIMAL(38,4)) AS current_earned
FROM months m
"""
