import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from trueup.plans import claims, views
from trueup.streaming import ledger_stream, views_stream, xol_stream
from trueup.streaming.runner import run_folders, start_complete, stream_files
from tests.oracle import assert_matches_sql, rows_of_spark

FILES = 6


def _land(table_path, folder, first, last, seed=7, extra_copies=0):
    """Write rows of a table, shuffled, as files first..last-1 of FILES into a landing folder."""
    t = pq.read_table(table_path)
    order = list(range(t.num_rows))
    random.Random(seed).shuffle(order)
    shuffled = t.take(pa.array(order, type=pa.int64()))
    if extra_copies:
        shuffled = pa.concat_tables([shuffled, shuffled.slice(0, extra_copies)])
    n = shuffled.num_rows
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        lo, hi = n * i // FILES, n * (i + 1) // FILES
        pq.write_table(shuffled.slice(lo, hi - lo), os.path.join(folder, f"part-{i:03d}.parquet"))


def _run(spark, stream, folder, state_dir):
    table_dir, checkpoint = run_folders(spark, "test", folder, state_dir)
    start_complete(stream, table_dir, checkpoint).awaitTermination()
    return spark.read.parquet(table_dir).select(*stream.columns)


CASES = [
    ("claim_ledger", lambda s: ledger_stream.bucket_stream(s), ledger_stream.CLAIM_LEDGER_STREAM_BUCKETS_SQL),
    ("claim_ledger", ledger_stream.paid_by_month, ledger_stream.MONTHLY_PAID_STREAM_SQL),
    ("xol_premium", xol_stream.premium_by_day, xol_stream.XOL_PREMIUM_STREAM_TOTALS_SQL),
    ("events", views_stream.latest_view_stream, views.LAST_VIEW_PER_USER_SQL),
]


@pytest.mark.parametrize("table,build,sql", CASES, ids=["buckets", "monthly_paid", "xol", "views"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_restart_equals_batch(spark, request, tables, out_dir, table, build, sql):
    tables_dir = request.getfixturevalue(tables)
    landing, state = os.path.join(out_dir, "landing"), os.path.join(out_dir, "state")
    source = os.path.join(tables_dir, f"{table}.parquet")
    # Half the files arrive, the stream catches up and stops; the rest arrive and it restarts.
    _land(source, landing, 0, FILES // 2)
    _run(spark, build(stream_files(spark, landing, table, max_files_per_trigger=1)), landing, state)
    _land(source, landing, FILES // 2, FILES)
    got = _run(spark, build(stream_files(spark, landing, table, max_files_per_trigger=2)), landing, state)
    assert_matches_sql(got, tables_dir, sql)
    # A restart with nothing new changes nothing.
    again = _run(spark, build(stream_files(spark, landing, table)), landing, state)
    assert sorted(rows_of_spark(again), key=repr) == sorted(rows_of_spark(got), key=repr)


def test_repeated_transactions_across_batches_count_once(spark, odd, out_dir):
    landing, state = os.path.join(out_dir, "landing"), os.path.join(out_dir, "state")
    # Re-delivered copies of the first rows arrive in the last file.
    _land(os.path.join(odd, "claim_ledger.parquet"), landing, 0, FILES, extra_copies=25)
    got = _run(spark, ledger_stream.bucket_stream(
        stream_files(spark, landing, "claim_ledger", max_files_per_trigger=1)), landing, state)
    assert_matches_sql(got, odd, claims.CLAIMS_SOURCE_BUCKETS_SQL.replace(
        "FROM claim_ledger l", "FROM (SELECT DISTINCT * FROM claim_ledger) l"))


@pytest.mark.parametrize("query,sql", [
    (ledger_stream.claim_ledger_stream_buckets, ledger_stream.CLAIM_LEDGER_STREAM_BUCKETS_SQL),
    (ledger_stream.monthly_paid_stream, ledger_stream.MONTHLY_PAID_STREAM_SQL),
    (xol_stream.xol_premium_stream_totals, xol_stream.XOL_PREMIUM_STREAM_TOTALS_SQL),
    (views_stream.recent_views_stream_latest, views.LAST_VIEW_PER_USER_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_table_streams_match_sql(spark, sf001, out_dir, query, sql):
    assert_matches_sql(query(spark, sf001, state_dir=os.path.join(out_dir, "s")), sf001, sql)
