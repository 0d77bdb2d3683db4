"""Item views and purchases, kept current per user while events stream in.

* `recent_views_stream_latest`: each user's latest view and number of views. The state per user is
  a count and the greatest (event time, event id, item) triple, both mergeable.
* `view_reminders_stream`: each user's latest viewed item that the user has not bought since.

Neither depends on arrival order or batch boundaries. A batch rewrites only the parts of the
published tables that hold users it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trueup.plans.views import VIEW, latest_view_per_user, view_events
from trueup.sources import read_table
from trueup.sources.keyed import KeyedTable
from trueup.streaming.runner import run_folders, run_keyed, stream_table, update_until_caught_up

PURCHASE = "purchase"

_VIEWED = T.StructType([T.StructField("event_time", T.TimestampNTZType()), T.StructField("event_id", T.LongType())])
_INTEREST = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
                          T.StructField("viewed", _VIEWED), T.StructField("bought", T.TimestampNTZType())])
_REMINDER = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("c_name", T.StringType()),
                          T.StructField("item_id", T.LongType()), T.StructField("p_name", T.StringType()),
                          T.StructField("event_id", T.LongType()), T.StructField("event_time", T.TimestampNTZType())])


def latest_view_stream(events: DataFrame) -> DataFrame:
    """Running latest view and view count per user of a streaming events frame."""
    return latest_view_per_user(view_events(events))


def recent_views_stream_latest(spark: SparkSession, tables_dir: str,
                               state_dir: str | None = None) -> DataFrame:
    """Stream `events` into each user's latest view; return the published table once caught up."""
    events = stream_table(spark, tables_dir, "events")
    return run_keyed(spark, latest_view_stream(events), ["user_id"], "latest_views", tables_dir, state_dir)


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "item_id").agg(F.max("viewed").alias("viewed"), F.max("bought").alias("bought"))


def interests(events: DataFrame) -> DataFrame:
    """Per user and item: the latest view and the time of the latest purchase. Rows lacking any of these keys don't count."""
    viewed = F.when(F.col("event_type") == VIEW, F.struct(F.col("ts").alias("event_time"), "event_id"))
    rows = events.where(F.col("event_type").isin(VIEW, PURCHASE) & F.col("ts").isNotNull()).select(
        "user_id", F.get_json_object("props", "$.k").try_cast("bigint").alias("item_id"), viewed.alias("viewed"),
        F.when(F.col("event_type") == PURCHASE, F.col("ts")).alias("bought"))
    return _merged(rows.where("user_id IS NOT NULL AND item_id IS NOT NULL"))


def reminders(interest: DataFrame, customer: DataFrame, part: DataFrame) -> DataFrame:
    """Each user's latest view of an item not bought at that time or later, with both names.

    Of views at one time, that with the greatest event_id counts, then that of the least item_id. A
    user has no row if there is no such view, or if the user or the item is unknown.
    """
    still_open = interest.where("viewed IS NOT NULL AND (bought IS NULL OR bought < viewed.event_time)")
    latest = still_open.groupBy("user_id").agg(F.max(F.struct("viewed", (-F.col("item_id")).alias("item"))).alias("last"))
    found = latest.select("user_id", (-F.col("last.item")).alias("item_id"), "last.viewed.*")
    return (found.join(customer.select(F.col("c_custkey").alias("user_id"), "c_name"), "user_id")
            .join(part.select(F.col("p_partkey").alias("item_id"), "p_name"), "item_id").select(*_REMINDER.fieldNames()))


def remind(spark: SparkSession, events: DataFrame, base_dir: str, checkpoint_dir: str, customer: DataFrame, part: DataFrame) -> DataFrame:
    """Bring a stream of events into the tables of interests and reminders at `base_dir`; return the reminders."""
    known = KeyedTable(spark, f"{base_dir}/interests", _INTEREST, ["user_id"])
    published = KeyedTable(spark, f"{base_dir}/reminders", _REMINDER, ["user_id"])

    def publish(batch: DataFrame) -> None:
        changed = known.update(interests(batch), _merged)
        if changed:  # users who have nothing left to be reminded of disappear with their part's old rows
            published.replace(reminders(known.read(changed), customer, part), changed)

    update_until_caught_up(events, checkpoint_dir, publish)
    return published.read()


def view_reminders_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream `events` into whom to remind of which viewed item; return the reminders once caught up."""
    base_dir, checkpoint_dir = run_folders(spark, "view_reminders", tables_dir, state_dir)
    return remind(spark, stream_table(spark, tables_dir, "events"), base_dir, checkpoint_dir,
                  read_table(spark, tables_dir, "customer"), read_table(spark, tables_dir, "part"))


# Reference SQL (DuckDB) for the reminders.
VIEW_REMINDERS_SQL = """
WITH e AS (
    SELECT event_id, user_id, event_type, ts, TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS item_id FROM events
), o AS (
    SELECT * FROM e v WHERE event_type = 'view' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM e p WHERE p.event_type = 'purchase' AND p.user_id = v.user_id AND p.item_id = v.item_id AND p.ts >= v.ts)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC, item_id) = 1
)
SELECT user_id, c_name, item_id, p_name, event_id, ts AS event_time
FROM o JOIN customer ON c_custkey = user_id JOIN part ON p_partkey = item_id
"""
