"""Break ages and causes, loss development, version repair and mapping changes. All rows are made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest

from trueup.plans import ceded_breaks, claim_development, claim_repair, claims, comparison, xol_mapping
from trueup.sources import SCHEMAS
from trueup.streaming import views_stream
from tests.oracle import assert_matches_sql

CASES = [
    (ceded_breaks.ceded_break_aging, ceded_breaks.CEDED_BREAK_AGING_SQL),
    (ceded_breaks.ceded_exception_causes, ceded_breaks.CEDED_EXCEPTION_CAUSES_SQL),
    (claim_development.claims_reserve_development, claim_development.CLAIMS_RESERVE_DEVELOPMENT_SQL),
    (claim_development.loss_ratios, claim_development.LOSS_RATIOS_SQL),
    (claim_repair.claim_versions_repair, claim_repair.CLAIM_VERSIONS_REPAIR_SQL),
    (xol_mapping.xol_line_type_drift, xol_mapping.XOL_LINE_TYPE_DRIFT_SQL),
    (comparison.reconcile_tables, comparison.RECONCILE_TABLES_SQL),
    (comparison.explore_table, comparison.EXPLORE_TABLE_SQL),
    (views_stream.view_reminders_stream, views_stream.VIEW_REMINDERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, query, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, tables_dir), tables_dir, sql)


def _write(spark, folder, **tables):
    for name, rows in tables.items():
        width = len(SCHEMAS[name])
        full = [tuple(r) + (None,) * (width - len(r)) for r in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def _premium(period, policy, written, aslob=1, key=1):
    return period, 4203, key, policy, None, None, aslob, None, Decimal(written), Decimal(written)


def _detail(month, policy, written):
    return month, policy, None, Decimal(written), Decimal(written)


def test_break_ages_and_causes_by_hand(spark, out_dir):
    _write(spark, out_dir, aslob_dim=[(1,)], policy_dim=[(1,)],
           # there is no period in October 2022, which ends no run
           premium_facts=[_premium(20220831, "A_", 1), _premium(20220930, "A_", 2), _premium(20221130, "A_", 9), _premium(20221231, "B_", 4),
                          _premium(20221231, "B_", 4), _premium(20221231, "B_", 7, aslob=5), _premium(20221231, "C _", 3)],
           ceded_detail=[_detail("2022/08", "A", 5), _detail("2022/09", "A", 5), _detail("2022/10", "A", 77), _detail("2022/11", "A", 9),
                         _detail("2022/12", "A", 1), _detail("2022/12", "A", 1), _detail("2022/12", "c", 3)])
    ages = [tuple(r) for r in ceded_breaks.ceded_break_aging(spark, out_dir).collect()]
    assert ages[0] == ("A_", 20220831, 20220930, 2, 3, 3, False)
    assert set(ages[1:]) == {("A_", 20221231, 20221231, 1, 2, 2, True), ("B_", 20221231, 20221231, 1, -8, -8, True),
                             ("C _", 20221231, 20221231, 1, -3, -3, True), ("c_", 20221231, 20221231, 1, 3, 3, True)}
    causes = {tuple(r) for r in ceded_breaks.ceded_exception_causes(spark, out_dir, 20221231).collect()}
    assert causes == {("A_", "source", 0, 0, 1, 0), ("B_", "target", 0, 1, 0, 1), ("C _", "target", 1, 0, 0, 0), ("c_", "source", 1, 0, 0, 0)}


def test_loss_development_by_hand(spark):
    def paid(i, product, loss, processed, amount, category="Payment"):
        return (i, "X", None, dt.date.fromisoformat(loss), dt.datetime.fromisoformat(processed), None, product, None, category, None, Decimal(amount))

    rows = [paid(1, "P", "2021-01-15", "2021-02-01", 100), paid(1, "P", "2021-01-15", "2021-02-01", 100), paid(2, "P", "2021-01-15", "2021-05-01", 50),
            paid(3, "P", "2021-04-15", "2021-03-01", 40), paid(4, "P", "2021-04-15", "2021-07-01", 30), paid(5, "P", "2021-10-15", "2021-10-20", 10),
            paid(6, None, "2021-10-15", "2021-10-20", 8), paid(7, "P", "2021-10-15", "2021-10-20", 99, "payment"), paid(8, "P", "2021-10-15", "2022-01-01", 99)]
    rows = [r + (None,) * (len(SCHEMAS["claim_ledger"]) - len(r)) for r in rows]
    triangle = claim_development.payment_triangle(spark.createDataFrame(rows, SCHEMAS["claim_ledger"]), quarters=4)
    got = {(r[0], r[1]): tuple(r)[2:] for r in claim_development.reserve_development(triangle, quarters=4).collect()}
    growth = (150 + 70) / (100 + 40)  # from the quarter of loss to the next one; nothing is paid later
    assert got[("P", "2021-Q1")] == (150, 1, 150, 0) and got[("P", "2021-Q2")] == (70, 1, 70, 0)
    assert got[("P", "2021-Q4")] == pytest.approx((10, growth, 10 * growth, 10 * growth - 10)) and got[(None, "2021-Q4")] == (8, 1, 8, 0)
    assert len(got) == 4


def test_repaired_versions_have_no_gaps_or_overlaps(spark, odd, out_dir):
    repaired = claim_repair.claim_versions_repair(spark, odd, f"{out_dir}/claim_versions.parquet")
    assert claims.claim_version_gaps_overlaps(spark, out_dir).count() == 0
    again = claim_repair.repair_versions(repaired.drop("delivered_valid_to"))
    assert again.where("valid_to != delivered_valid_to").count() == 0 and again.count() == repaired.count()


def test_versions_of_one_day_leave_the_last(spark):
    day = lambda d: dt.date(2022, 1, d)
    rows = [(1, "A", 20220101, day(1), day(9)), (2, "A", None, day(5), day(6)), (3, "A", 20220102, day(5), day(7)), (4, "B", None, day(2), day(3))]
    got = {tuple(r) for r in claim_repair.repair_versions(spark.createDataFrame(rows, SCHEMAS["claim_versions"])).collect()}
    assert got == {(1, "A", 20220101, day(1), day(5), day(9)), (3, "A", 20220102, day(5), day(7), day(7)), (4, "B", None, day(2), day(3), day(3))}


def test_mapping_changes_by_hand(spark):
    day = lambda m: dt.date(2022, m, 28)
    rows = [(day(1), "1", "a", "X"), (day(1), "1", "a", "X"), (day(1), "2", "b", "X"), (day(2), "1", "a", "Y"), (day(2), "1", "a", "X"),
            (day(2), "2", "b", "X"), (day(2), "3", "c", None), (day(4), "1", "a", "X"), (day(4), "1", "a", "Y")]
    got = {(r[0], r[1], r[2], tuple(r[4]), tuple(r[5])) for r in
           xol_mapping.line_type_changes(spark.createDataFrame(rows, SCHEMAS["xol_map_deliveries"])).collect()}
    assert got == {(day(2), day(1), "1", ("X",), ("X", "Y")), (day(4), day(2), "2", ("X",), ("Unknown",))}


def test_keys_pair_under_the_chosen_text_rule(spark):
    source = spark.createDataFrame([("abc ", 1), ("ABC", 2), (None, 5), ("x", 1), ("É", 1)], "k string, source_m int")
    target = spark.createDataFrame([("Abc", 3), (None, 5), (" x", 1), ("é  ", 2)], "k string, target_m int")
    found = {tuple(r) for r in comparison.compare(source, target, ["k"], ["m"]).collect()}
    assert found == {(None, 5, None), (None, None, 5), ("x", 1, None), (" x", None, 1), ("É", 1, 2)}
    pairs = comparison.pair_sides(source, target, ["k"], ["m"])
    assert ("ABC", 3, 3) in {tuple(r) for r in pairs.collect()}
    exact = comparison.compare(source, target, ["k"], ["m"], text_rule=comparison.exact_text)
    assert exact.count() == 9
