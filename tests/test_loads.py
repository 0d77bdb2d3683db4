import datetime as dt
import os
from decimal import Decimal

import pytest

from trueup.plans import ingest
from trueup.sources.loads import append_new_keys, replace_partitions
from trueup.sources.schemas import SCHEMAS
from tests.oracle import assert_matches_sql, rows_of_spark


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_ledger_ingest_matches_sql_and_reload_adds_nothing(spark, request, tables, out_dir):
    tables_dir = request.getfixturevalue(tables)
    ledger_dir = os.path.join(out_dir, "ledger")
    first = assert_matches_sql(ingest.claim_ledger_ingest(spark, tables_dir, ledger_dir),
                               tables_dir, ingest.CLAIM_LEDGER_INGEST_SQL)
    again = ingest.claim_ledger_ingest(spark, tables_dir, ledger_dir)
    assert sorted(rows_of_spark(again), key=repr) == sorted(first, key=repr)
    quarantined = ingest.read_quarantine(spark, ledger_dir)
    assert {r["reason"] for r in quarantined.collect()} <= {ingest.NULL_AMOUNT}
    assert quarantined.where("transaction_amount IS NOT NULL").count() == 0
    assert quarantined.groupBy("transaction_id").count().where("count > 1").count() == 0


def test_ledger_ingest_resumes_after_partial_load(spark, odd, out_dir):
    ledger_dir = os.path.join(out_dir, "ledger")
    feed = spark.read.schema(SCHEMAS["claim_ledger"]).parquet(f"{odd}/claim_ledger.parquet")
    # A load that stopped after writing only some transactions, then the whole feed again.
    ingest.ingest_claim_feed(spark, feed.where("transaction_id % 3 = 0"), ledger_dir)
    got = ingest.ingest_claim_feed(spark, feed, ledger_dir)
    assert_matches_sql(got, odd, ingest.CLAIM_LEDGER_INGEST_SQL)
    assert os.path.isdir(os.path.join(ledger_dir, "accepted"))
    months = [d for d in os.listdir(os.path.join(ledger_dir, "accepted")) if d.startswith("process_month=")]
    assert months


def test_ledger_ingest_keeps_text_as_delivered(spark, out_dir):
    # Made-up feed rows: padded and differently cased text, a copy, and a row without amount.
    t = dt.datetime(2023, 2, 3, 10)
    row = (1, " C1 ", "aa", dt.date(2021, 1, 1), t, "61", "FL", "TX", "payment ", "Loss",
           Decimal("10.0000"), t, "note")
    copy = row
    no_amount = (2,) + row[1:10] + (None,) + row[11:]
    feed = spark.createDataFrame([row, copy, no_amount], SCHEMAS["claim_ledger"])
    got = ingest.ingest_claim_feed(spark, feed, os.path.join(out_dir, "l")).collect()
    assert [tuple(r) for r in got] == [row]


def test_archive_reload_replaces_only_its_date(spark, sf001, out_dir):
    archive_dir = os.path.join(out_dir, "archive")
    full = assert_matches_sql(ingest.premium_archive_load(spark, sf001, archive_dir), sf001,
                              ingest.PREMIUM_ARCHIVE_LOAD_SQL)
    loads = spark.read.schema(SCHEMAS["premium_archive"]).parquet(f"{sf001}/premium_archive.parquet")
    dates = sorted({r[0] for r in loads.select("report_date").distinct().collect()})
    day = dates[len(dates) // 2]
    # Reloading one date (twice) leaves the same archive.
    for _ in range(2):
        again = ingest.load_premium_snapshots(spark, loads.where(loads.report_date == day), archive_dir)
    assert sorted(rows_of_spark(again), key=repr) == sorted(full, key=repr)
    # A corrected reload of that date with one row fewer replaces that date only.
    corrected = loads.where(loads.report_date == day).limit(
        loads.where(loads.report_date == day).count() - 1)
    after = ingest.load_premium_snapshots(spark, corrected, archive_dir)
    assert after.where(after.report_date != day).count() == loads.where(loads.report_date != day).count()
    assert after.where(after.report_date == day).count() == corrected.count()


def test_snapshot_replace_swaps_whole_period_and_system(spark, sf001, out_dir):
    wh = os.path.join(out_dir, "warehouse")
    facts = spark.read.schema(SCHEMAS["fee_facts"]).parquet(f"{sf001}/fee_facts.parquet")
    ingest.replace_fact_snapshot(spark, "fee_facts", facts, wh)
    key = facts.groupBy("accounting_period_key", "source_system_key").count().orderBy("count").first()
    period, system = key["accounting_period_key"], key["source_system_key"]
    same = f"accounting_period_key = {period} AND source_system_key = {system}"
    redelivery = facts.where(same).limit(1)
    merged = ingest.replace_fact_snapshot(spark, "fee_facts", redelivery, wh)
    assert merged.where(f"NOT ({same})").count() == facts.where(f"NOT ({same})").count()
    assert merged.where(same).count() == 1
    # Delivering the same snapshot again changes nothing.
    rows = merged.count()
    assert ingest.replace_fact_snapshot(spark, "fee_facts", redelivery, wh).count() == rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_snapshot_period_replace_matches_sql(spark, request, tables, out_dir):
    tables_dir = request.getfixturevalue(tables)
    wh = os.path.join(out_dir, "warehouse")
    assert_matches_sql(ingest.snapshot_period_replace(spark, tables_dir, wh), tables_dir,
                       ingest.SNAPSHOT_PERIOD_REPLACE_SQL)
    # A second full delivery replaces every partition with the same rows.
    assert_matches_sql(ingest.snapshot_period_replace(spark, tables_dir, wh), tables_dir,
                       ingest.SNAPSHOT_PERIOD_REPLACE_SQL)


def test_partitioned_loads_write_few_files(spark, out_dir):
    rows = spark.range(4000, numPartitions=40).selectExpr("id", "id % 5 AS part")
    for path, load in [("appended", lambda p: append_new_keys(spark, rows, p, "id", ("part",))),
                       ("replaced", lambda p: replace_partitions(rows, p, ("part",)))]:
        path = os.path.join(out_dir, path)
        for _ in range(2):
            load(path)
            assert spark.read.parquet(path).count() == 4000
        for part in range(5):
            files = [f for f in os.listdir(f"{path}/part={part}") if f.endswith(".parquet")]
            assert len(files) <= 2
