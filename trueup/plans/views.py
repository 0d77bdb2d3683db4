"""Recency of item views per user.

Views are `events` of type view; the viewed item is the integer `k` in the
event's JSON properties. Each user's views are numbered from the newest, and
joined with the viewing user's and the viewed item's attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.operators.ranking import row_number_within
from trueup.sources import read_table

VIEW = "view"


def view_events(events: DataFrame) -> DataFrame:
    """View rows of an events frame: event_id, user_id, item_id (null unless an integer) and event_time."""
    return events.where(F.col("event_type") == VIEW).select(
        "event_id", "user_id",
        F.get_json_object(F.col("props"), "$.k").try_cast("bigint").alias("item_id"),
        F.col("ts").alias("event_time"))


def recent_views_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every view numbered from its user's newest, joined with user and item attributes.

    Numbering happens over all views before the joins, so kept rows can show
    gaps. A user with a large share of the views is numbered across several
    tasks (see `row_number_within`).
    """
    views = view_events(read_table(spark, tables_dir, "events"))
    numbered = row_number_within(views, "user_id",
                                 [F.col("event_time").desc(), F.col("event_id").desc()],
                                 "view_number")
    customer = read_table(spark, tables_dir, "customer")
    part = read_table(spark, tables_dir, "part")
    joined = (numbered.join(customer, numbered["user_id"] == customer["c_custkey"])
              .join(part, numbered["item_id"] == part["p_partkey"]))
    return joined.select("event_id", "user_id", "item_id", "event_time", "view_number",
                         *customer.columns, *part.columns)


def latest_view_per_user(views: DataFrame) -> DataFrame:
    """Per non-null user: number of views and the newest view (by time, then event id).

    A mergeable aggregate (count and max of a struct), so it runs map-side
    first and also serves as streaming state.
    """
    latest = F.max(F.struct("event_time", "event_id", "item_id"))
    return (views.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("views"), latest.alias("latest"))
            .select("user_id", "views", "latest.event_id", "latest.event_time", "latest.item_id"))


def last_view_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most recent view and number of views."""
    return latest_view_per_user(view_events(read_table(spark, tables_dir, "events")))


# Reference SQL (DuckDB) for the queries above.
VIEWS_SQL = """
  SELECT event_id, user_id, TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS item_id, ts AS event_time
  FROM events WHERE event_type = 'view'
"""

RECENT_VIEWS_ENRICHED_SQL = f"""
SELECT v.event_id, v.user_id, v.item_id, v.event_time, CAST(v.view_number AS INTEGER) AS view_number, c.*, p.*
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) AS view_number
      FROM ({VIEWS_SQL}) x) v
JOIN customer c ON c.c_custkey = v.user_id
JOIN part p ON p.p_partkey = v.item_id
"""

LAST_VIEW_PER_USER_SQL = f"""
SELECT user_id, views, event_id, event_time, item_id FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS views,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST, event_id DESC) AS rn
  FROM ({VIEWS_SQL}) v WHERE user_id IS NOT NULL) x
WHERE rn = 1
"""
