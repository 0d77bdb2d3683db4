from decimal import Decimal

import pytest

from trueup.plans import ceded
from tests.oracle import assert_matches_sql

CASES = [
    (ceded.ceded_source_totals, ceded.CEDED_SOURCE_TOTALS_SQL),
    (ceded.ceded_source_by_policy, ceded.CEDED_SOURCE_BY_POLICY_SQL),
    (ceded.ceded_target_totals, ceded.CEDED_TARGET_TOTALS_SQL),
    (ceded.ceded_target_by_policy, ceded.CEDED_TARGET_BY_POLICY_SQL),
    (ceded.ceded_control_totals_by_period, ceded.CEDED_CONTROL_TOTALS_BY_PERIOD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_parts_match_sql(spark, request, query, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_audit_matches_sql_and_publishes(spark, request, tables, out_dir):
    tables_dir = request.getfixturevalue(tables)
    got = assert_matches_sql(ceded.ceded_audit(spark, tables_dir, report_dir=out_dir),
                             tables_dir, ceded.CEDED_AUDIT_SQL)
    assert got, "the audit data has known differences"
    totals = spark.read.parquet(f"{out_dir}/ceded/source_totals").collect()
    assert len(totals) == 1 and totals[0]["accounting_period_key"] == ceded.PERIOD


def test_rerun_replaces_period(spark, sf001, out_dir):
    first = ceded.ceded_audit(spark, sf001, report_dir=out_dir).count()
    second = ceded.ceded_audit(spark, sf001, report_dir=out_dir).count()
    assert first == second
    assert spark.read.parquet(f"{out_dir}/ceded/exceptions").count() == first


def test_null_refund_and_key_rules(spark):
    schema = ceded.read_table.__globals__["SCHEMAS"]["ceded_detail"]
    D = Decimal
    rows = [
        ("2022/10", "A", None, D("10"), D("10"), None, None, None, None, None),
        ("2022/10", "A", None, D("10"), D("10"), D("4"), None, None, None, None),
        ("2022/10", "A", None, None, D("1"), D("4"), None, None, None, None),
        ("2022/10", "B ", 7, D("5"), None, None, None, None, None, None),
        ("2022/09", "A", None, D("99"), D("99"), None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    key = ceded.staging_policy_key(df)
    out = dict(df.where("financial_date = '2022/10'").select(key.alias("k")).groupBy("k")
               .count().collect())
    assert out == {"A_": 3, "B _7": 1}


def test_period_totals_agree_with_single_period_totals(spark, sf001):
    by_period = {r["accounting_period_key"]: r
                 for r in ceded.ceded_control_totals_by_period(spark, sf001).collect()}
    for period in (20210131, ceded.PERIOD, 20231231):
        src = ceded.ceded_source_totals(spark, sf001, period).first()
        tgt = ceded.ceded_target_totals(spark, sf001, period).first()
        row = by_period[period]
        for side, r in (("source", src), ("target", tgt)):
            for m in ("written", "earned"):
                assert row[f"{side}_{m}_premium"] == r[f"{side}_{m}_premium"]


def test_month_labels_to_period_keys(spark):
    from pyspark.sql import functions as F
    from trueup.functions.periods import month_label_period_key
    labels = ["2022/10", "2024/02", "2023/02", "2022/13", "2022-10", "2022/1", " 2022/10", None]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r[0] for r in df.select(month_label_period_key(F.col("label"))).collect()]
    assert got == [20221031, 20240229, 20230228, None, None, None, None, None]


def test_result_stays_when_a_later_run_replaces_the_report(spark, sf001, odd, out_dir):
    first = ceded.ceded_audit(spark, sf001, report_dir=out_dir)
    rows = sorted(map(str, first.collect()))
    ceded.ceded_audit(spark, odd, report_dir=out_dir)
    assert sorted(map(str, first.collect())) == rows
