import datetime as dt
from decimal import Decimal

import pytest

from trueup.plans import premium
from tests.oracle import assert_matches_sql

CASES = [
    (premium.premium_snapshot_dates, premium.PREMIUM_SNAPSHOT_DATES_SQL),
    (premium.premium_earned_rollforward, premium.PREMIUM_EARNED_ROLLFORWARD_SQL),
    (premium.premium_target_rollup, premium.PREMIUM_TARGET_ROLLUP_SQL),
    (premium.premium_control_totals, premium.PREMIUM_CONTROL_TOTALS_SQL),
    (premium.premium_state_leaderboard, premium.PREMIUM_STATE_LEADERBOARD_SQL),
    (premium.upr_rollforward_all_dates, premium.UPR_ROLLFORWARD_ALL_DATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, query, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_audit_matches_sql_in_order(spark, request, tables, out_dir):
    tables_dir = request.getfixturevalue(tables)
    got = assert_matches_sql(premium.premium_audit(spark, tables_dir, report_dir=out_dir),
                             tables_dir, premium.PREMIUM_AUDIT_SQL)
    numbers = [r[1] for r in got]
    assert numbers == sorted(numbers, key=lambda v: (v is not None, v))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_totals_by_period_equal_single_period_totals(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    by_period = {r[0]: tuple(r) for r in
                 premium.premium_control_totals_by_period(spark, tables_dir).collect()}
    assert by_period
    for period in sorted(by_period)[:: max(1, len(by_period) // 6)]:
        single = premium.premium_control_totals(spark, tables_dir, period).collect()
        assert tuple(single[0]) == by_period[period]


def test_tolerance_is_inclusive(spark):
    schema = "accounting_period_key int, policy_number string, premium_state_code string, " \
             "reporting_company string, product_code string, aslob_code string, " \
             "experience_product string, business_type string, "
    s = spark.createDataFrame(
        [(1, p, "TX", "PH", "FL", "23", "61", "Direct", Decimal("100"), Decimal("100"))
         for p in ("a", "b", "c")],
        schema + "source_written_premium decimal(38,4), source_earned_premium decimal(38,4)")
    t = spark.createDataFrame(
        [(1, p, "TX", "X", "Y", "Z", "W", "V", Decimal(w), Decimal("100"))
         for p, w in (("a", "100.4999"), ("b", "100.50"), ("c", "99.50"))],
        schema + "target_written_premium decimal(38,4), target_earned_premium decimal(38,4)")
    out = premium.premium_exceptions(t, s).collect()
    assert [r["policy_number"] for r in out] == ["b", "c"]
    assert out[0]["reporting_company"] == "X"


def test_rollforward_rule(spark, out_dir):
    # Reports on Jan 31, Feb 28 and Mar 31; period Mar 31 uses Feb (closing) and Jan (opening).
    D = Decimal
    rows = [(dt.date(2022, 1, 31), "P1", dt.date(2021, 6, 1), "TX", D("0"), D("50")),
            (dt.date(2022, 2, 28), "P1", dt.date(2021, 6, 1), "TX", D("120"), D("110")),
            (dt.date(2022, 3, 31), "P1", dt.date(2021, 6, 1), "TX", D("999"), D("999"))]
    df = spark.createDataFrame(rows, premium.read_table.__globals__["SCHEMAS"]["premium_archive"])
    df.write.parquet(f"{out_dir}/premium_archive.parquet")
    got = premium.premium_earned_rollforward(spark, out_dir, 20220331).collect()
    assert [(r["policy_number"], r["source_written_premium"], r["source_earned_premium"])
            for r in got] == [("P12021", D("120"), D("60"))]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_exception_counts_by_period_match_single_period_audits(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    got = {r["accounting_period_key"]: (r["source_keys"], r["target_groups"], r["exceptions"])
           for r in premium.premium_exception_counts_by_period(spark, tables_dir).collect()}
    keys = sorted(got)
    # the first period has no earlier report date, the second no opening snapshot
    for period in {keys[0], keys[1], keys[len(keys) // 2], premium.PERIOD, keys[-1]}:
        source = premium.premium_earned_rollforward(spark, tables_dir, period)
        target = premium.premium_target_rollup(spark, tables_dir, period)
        expected = (source.count(), target.count(),
                    premium.premium_exceptions(target, source).count())
        assert got[period] == expected, period
