import datetime as dt
from decimal import Decimal

import pytest

from trueup.plans import claims
from trueup.sources.schemas import SCHEMAS
from tests.oracle import assert_matches_sql

CASES = [
    (claims.claims_source_buckets, claims.CLAIMS_SOURCE_BUCKETS_SQL),
    (claims.claims_target_rollup, claims.CLAIMS_TARGET_ROLLUP_SQL),
    (claims.claims_control_totals, claims.CLAIMS_CONTROL_TOTALS_SQL),
    (claims.claims_exceptions, claims.CLAIMS_AUDIT_SQL),
    (claims.tolerance_sweep, claims.TOLERANCE_SWEEP_SQL),
    (claims.claim_version_at_period, claims.CLAIM_VERSION_AT_PERIOD_SQL),
    (claims.claim_version_gaps_overlaps, claims.CLAIM_VERSION_GAPS_OVERLAPS_SQL),
    (claims.claim_reserve_movement, claims.CLAIM_RESERVE_MOVEMENT_SQL),
    (claims.claims_exception_drilldown, claims.CLAIMS_EXCEPTION_DRILLDOWN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, query, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_audit_publishes_and_matches(spark, request, tables, out_dir):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(claims.claims_audit(spark, tables_dir, report_dir=out_dir), tables_dir,
                       claims.CLAIMS_AUDIT_SQL)
    assert spark.read.parquet(f"{out_dir}/claims/control_totals").count() == 1


def test_sweep_never_increases(spark, sf001):
    counts = [r["exceptions"] for r in claims.tolerance_sweep(spark, sf001).orderBy("tolerance").collect()]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_counts_by_period_equal_single_period_runs(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    by_period = {r["accounting_period"]: r for r in
                 claims.claims_exception_counts_by_period(spark, tables_dir).collect()}
    assert by_period
    for period in sorted(by_period)[:: max(1, len(by_period) // 5)]:
        row = by_period[period]
        assert row["source_groups"] == claims.claims_source_buckets(spark, tables_dir, period).count()
        assert row["target_groups"] == claims.claims_target_rollup(spark, tables_dir, period).count()
        assert row["exceptions"] == claims.claims_exceptions(spark, tables_dir, period).count()


def test_bucket_rules(spark, out_dir):
    # Made-up ledger rows: one per bucket rule, plus a misspelled category and null type.
    D = Decimal
    t = dt.datetime(2023, 2, 1, 12)
    base = ("C1", "AA", dt.date(2020, 5, 1), t, "61", "FL", "TX")
    rows = [
        (1, *base, "Reserve", "Unknown", D("5"), t, None),
        (2, *base, "Reserve", None, D("7"), t, None),
        (3, *base, "Recovery", "Unknown", D("9"), t, None),
        (4, *base, "RESERVE", "Indemnity", D("11"), t, None),
        (5, *base, "Payment", "Defense and Cost Containment", D("2"), t, None),
        (6, *base, "Payment", "Adjusting and Other", None, t, None),
        (7, "C1", "AA", dt.date(2020, 5, 1), dt.datetime(2023, 1, 31), "61", "FL", "TX",
         "Reserve", "Unknown", D("100"), t, None),
        (8, "C1", "AA", dt.date(2020, 5, 1), dt.datetime(2023, 1, 31, 0, 0, 1), "61", "FL", "TX",
         "Reserve", "Unknown", D("1000"), t, None),
    ]
    spark.createDataFrame(rows, SCHEMAS["claim_ledger"]).write.parquet(f"{out_dir}/claim_ledger.parquet")
    got = claims.claims_source_buckets(spark, out_dir).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["case_loss"], r["paid_dcc"], r["paid_ano"], r["case_dcc"]) == (D("1005"), D("2"), D("0"), D("0"))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_control_totals_by_period_match_single_period_totals(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    got = {r["accounting_period"]: r
           for r in claims.claims_control_totals_by_period(spark, tables_dir).collect()}
    keys = sorted(got)
    for period in {keys[0], keys[len(keys) // 2], claims.PERIOD, keys[-1]}:
        want = claims.claims_control_totals(spark, tables_dir, period).first()
        assert got[period].asDict() == want.asDict(), period
