import pytest

from trueup.plans import fees, xol
from tests.oracle import assert_matches_sql

CASES = [
    (fees.fees_source_totals, fees.FEES_SOURCE_TOTALS_SQL),
    (fees.fees_source_by_policy, fees.FEES_SOURCE_BY_POLICY_SQL),
    (fees.fees_target_totals, fees.FEES_TARGET_TOTALS_SQL),
    (fees.fees_target_by_policy, fees.FEES_TARGET_BY_POLICY_SQL),
    (fees.fees_control_totals_by_period, fees.FEES_CONTROL_TOTALS_BY_PERIOD_SQL),
    (xol.xol_source_totals, xol.XOL_SOURCE_TOTALS_SQL),
    (xol.xol_source_by_line, xol.XOL_SOURCE_BY_LINE_SQL),
    (xol.xol_target_totals, xol.XOL_TARGET_TOTALS_SQL),
    (xol.xol_target_by_line, xol.XOL_TARGET_BY_LINE_SQL),
    (xol.xol_control_totals_by_period, xol.XOL_CONTROL_TOTALS_BY_PERIOD_SQL),
    (xol.xol_transaction_rollup, xol.XOL_TRANSACTION_ROLLUP_SQL),
    (xol.xol_mapping_conflicts, xol.XOL_MAPPING_CONFLICTS_SQL),
    (xol.unmapped_xol_premium, xol.UNMAPPED_XOL_PREMIUM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, query, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("audit,sql", [(fees.fees_audit, fees.FEES_AUDIT_SQL),
                                       (xol.xol_audit, xol.XOL_AUDIT_SQL)],
                         ids=["fees", "xol"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_audits_match_sql(spark, request, audit, sql, tables, out_dir):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(audit(spark, tables_dir, report_dir=out_dir), tables_dir, sql)


def test_period_totals_agree_with_single_period_totals(spark, sf001):
    by_period = {r["accounting_period_key"]: r
                 for r in fees.fees_control_totals_by_period(spark, sf001).collect()}
    for period in (20210131, 20221031, 20231231):
        src = fees.fees_source_totals(spark, sf001, period).first()
        tgt = fees.fees_target_totals(spark, sf001, period).first()
        row = by_period[period]
        for m in fees.MEASURES:
            assert row[f"source_{m}"] == src[f"source_{m}"]
            assert row[f"target_{m}"] == tgt[f"target_{m}"]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_xol_period_totals_agree_with_single_period_totals(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    by_period = {r["accounting_period_key"]: r
                 for r in xol.xol_control_totals_by_period(spark, tables_dir).collect()}
    for period in (20210131, xol.PERIOD, 20231231):
        src = xol.xol_source_totals(spark, tables_dir, period).collect()
        tgt = xol.xol_target_totals(spark, tables_dir, period).collect()
        row = by_period.get(period)
        for side, rows in (("source", src), ("target", tgt)):
            for m in ("written", "earned"):
                want = rows[0][f"{side}_{m}_premium"] if rows else None
                assert (row[f"{side}_{m}_premium"] if row else None) == want, (period, side, m)
