import os

import pytest

from trueup.plans import period_close
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_summary_matches_sql_and_rerun_replaces(spark, request, tables, out_dir):
    tables_dir = request.getfixturevalue(tables)
    for _ in range(2):
        assert_matches_sql(period_close.period_close_audit_summary(spark, tables_dir, out_dir),
                           tables_dir, period_close.PERIOD_CLOSE_AUDIT_SUMMARY_SQL)
    for audit, period, _, _ in period_close.AUDITS:
        folder = os.path.join(out_dir, audit, "exceptions")
        assert os.listdir(folder) == [f"accounting_period_key={period}"]
    assert os.path.exists(os.path.join(out_dir, period_close.summary_folder(), "_SUCCESS"))


def test_each_close_keeps_its_own_summary(spark, sf0001, out_dir):
    first = period_close.period_close_audit_summary(spark, sf0001, out_dir)
    before = first.collect()
    other = {"ceded": 20220930, "fees": 20220930}
    second = {r.audit: r for r in period_close.period_close_audit_summary(spark, sf0001, out_dir, other).collect()}
    assert second["ceded"].accounting_period_key == 20220930
    assert second["claims"].accounting_period_key == period_close.claims.PERIOD
    assert len([f for f in os.listdir(os.path.join(out_dir, period_close.SUMMARY_FOLDER))]) == 2
    assert first.collect() == before
