"""Tables updated by key, and the jobs that keep one. All rows are made up for these tests."""

import datetime as dt
import itertools
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trueup.plans import ceded_feed, ingest
from trueup.sources import SCHEMAS
from trueup.sources.keyed import KeyedTable
from trueup.streaming import ledger_stream, views_stream
from tests.oracle import assert_matches_sql, rows_of_spark

NAMES = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def _rows(spark, *rows):
    return spark.createDataFrame(rows, NAMES)


def test_an_update_rewrites_only_the_parts_it_touches(spark, out_dir):
    table = KeyedTable(spark, out_dir, NAMES, ["id"], parts=8)
    assert table.read().count() == 0 and table.update(_rows(spark, (1, "a")).limit(0)) == []
    table.update(_rows(spark, *[(i, "old") for i in range(50)], (None, "old")))
    before = {r[0] for r in table.read().select(F.input_file_name()).distinct().collect()}
    touched = table.update(_rows(spark, (7, "new"), (None, "new")))
    after = {r[0] for r in table.read().select(F.input_file_name()).distinct().collect()}
    assert len(touched) <= 2 and len(after - before) <= 2 and len(before & after) >= 6
    assert {tuple(r) for r in table.read().collect()} == {(i, "new" if i == 7 else "old") for i in range(50)} | {(None, "new")}


def test_parts_can_become_empty_and_fill_again(spark, out_dir):
    table = KeyedTable(spark, out_dir, NAMES, ["id"], parts=2)
    table.update(_rows(spark, (1, "a"), (2, "b"), (3, "c"), (4, "d")))
    table.replace(_rows(spark, (1, "a")).limit(0), [0, 1])
    assert table.read().count() == 0
    table.update(_rows(spark, (5, "e")))
    assert [tuple(r) for r in table.read().collect()] == [(5, "e")]


def test_an_update_that_died_before_its_end_is_not_seen(spark, out_dir):
    table = KeyedTable(spark, out_dir, NAMES, ["id"], parts=2)
    table.update(_rows(spark, (1, "a")))
    _rows(spark, (1, "lost")).withColumn("part", F.lit(0)).write.partitionBy("part").parquet(f"{out_dir}/rows/unfinished")
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]


def _delivery(row, line, day, action, month, written):
    amount = None if written is None else Decimal(written)
    return row, line, dt.datetime.fromisoformat(day), action, month, f"P{line}", amount, amount, Decimal(1) if row == 3 else None


DELIVERIES = [
    _delivery(1, 1, "2022-11-05", "new", "2022/10", 100),
    _delivery(2, 1, "2022-12-01", "correct", "2022/10", 70),   # at the close of October, so after it
    _delivery(3, 2, "2022-11-30T23:59:59", None, "2022/10", 11),  # net of a refund of 1
    _delivery(4, 2, "2023-02-01", "void", "2022/10", 11),
    _delivery(5, 3, "2022-11-10", "new", "2022/10", 5),
    _delivery(6, 3, "2022-11-20", "correct", "2022/11", 6),    # moves to November before October closes
    _delivery(7, 4, "2023-01-01", "new", "2022/13", 9),        # no month
    _delivery(8, 5, "2022-11-20", "Void", "2022/11", None),    # spelled differently, so no void
    _delivery(1, 1, "2022-11-05", "new", "2022/10", 100),      # arrives twice
]
MONTHS = {("2022/10", 2, 110, 110, 1, 70, 70), ("2022/11", 2, 6, 6, 2, 6, 6)}


def test_restatements_by_hand_in_any_order_of_deliveries(spark, out_dir):
    for n, batches in enumerate([[DELIVERIES], [DELIVERIES[5:], DELIVERIES[:3], DELIVERIES[2:6]]]):
        folder = f"{out_dir}/{n}"
        for batch in [*batches, batches[0]]:  # the first one is applied again at the end
            ceded_feed.apply_deliveries(spark, spark.createDataFrame(batch, SCHEMAS["ceded_deliveries"]), folder)
        lines = ceded_feed.ceded_lines(spark, folder).read()
        assert {tuple(r) for r in ceded_feed.restatements(lines).collect()} == MONTHS
        assert {r.line_id for r in ceded_feed.standing_lines(lines).collect()} == {1, 3, 4, 5}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_restatements_match_sql(spark, request, tables, out_dir):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(ceded_feed.ceded_feed_restatements(spark, tables_dir, out_dir), tables_dir, ceded_feed.CEDED_FEED_RESTATEMENTS_SQL)


def test_reminders_by_hand_over_batches(spark, out_dir):
    day = lambda d: dt.datetime(2024, 1, d)
    events = [
        (1, day(1), 1, "view", None, '{"k": 10}'), (2, day(2), 1, "view", None, '{"k": 11}'), (3, day(2), 1, "purchase", None, '{"k": 11}'),
        (4, day(1), 2, "view", None, '{"k": 10}'), (5, day(3), 2, "purchase", None, '{"k": 10}'),
        (6, day(5), 3, "view", None, '{"k": 99}'), (7, day(1), 3, "view", None, '{"k": 10}'),  # the latest item is unknown
        (8, day(4), 4, "purchase", None, '{"k": 10}'), (9, day(5), 4, "view", None, '{"k": 10}'), (10, day(6), 4, "view", None, "{}"),
    ]
    customer = spark.createDataFrame([(c, f"c{c}") for c in range(1, 5)], "c_custkey long, c_name string")
    part = spark.createDataFrame([(10, "ten"), (11, "eleven")], "p_partkey long, p_name string")
    expected = {(1, "c1", 10, "ten", 1, day(1)), (4, "c4", 10, "ten", 9, day(5))}
    for n, order in enumerate([events, events[::-1]]):
        landing, base = f"{out_dir}/in{n}", f"{out_dir}/out{n}"
        for batch in itertools.batched(order, 3):  # every batch is a run of its own, so each one is a restart
            spark.createDataFrame(batch, SCHEMAS["events"]).coalesce(1).write.mode("append").parquet(landing)
            stream = spark.readStream.schema(SCHEMAS["events"]).parquet(landing)
            got = views_stream.remind(spark, stream, base, f"{base}/checkpoint", customer, part)
        assert {tuple(r) for r in got.collect()} == expected


@pytest.mark.parametrize("setting,job", [
    ("trueup.tables.dir", ingest.claim_ledger_ingest), ("trueup.tables.dir", ingest.premium_archive_load),
    ("trueup.tables.dir", ceded_feed.ceded_feed_restatements), ("trueup.state.dir", views_stream.recent_views_stream_latest),
    ("trueup.state.dir", views_stream.view_reminders_stream), ("trueup.state.dir", ledger_stream.monthly_paid_stream)],
    ids=lambda v: getattr(v, "__name__", v))
def test_settings_alone_let_a_job_go_on_from_what_it_has(spark, sf0001, out_dir, setting, job):
    spark.conf.set(setting, out_dir)
    try:
        first = sorted(rows_of_spark(job(spark, sf0001)), key=repr)
        assert len(os.listdir(out_dir)) == 1
        assert sorted(rows_of_spark(job(spark, sf0001)), key=repr) == first and len(os.listdir(out_dir)) == 1
    finally:
        spark.conf.unset(setting)
