import pytest

from trueup.plans import ledger, profiling, reviews, views
from tests.oracle import assert_matches_sql, rows_of_sql

CASES = [
    (profiling.profile_row_counts, profiling.PROFILE_ROW_COUNTS_SQL),
    (profiling.profile_key_cardinality, profiling.PROFILE_KEY_CARDINALITY_SQL),
    (profiling.profile_top_values, profiling.PROFILE_TOP_VALUES_SQL),
    (profiling.orphan_fact_keys, profiling.ORPHAN_FACT_KEYS_SQL),
    (ledger.ledger_duplicate_transactions, ledger.LEDGER_DUPLICATE_TRANSACTIONS_SQL),
    (ledger.late_arriving_transactions, ledger.LATE_ARRIVING_TRANSACTIONS_SQL),
    (ledger.top_paid_claims, ledger.TOP_PAID_CLAIMS_SQL),
    (ledger.claim_payment_lag_distribution, ledger.CLAIM_PAYMENT_LAG_DISTRIBUTION_SQL),
    (reviews.group_leaderboard, reviews.GROUP_LEADERBOARD_SQL),
    (reviews.weighted_distribution, reviews.WEIGHTED_DISTRIBUTION_SQL),
    (reviews.top_by_activity, reviews.TOP_BY_ACTIVITY_SQL),
    (reviews.top_by_audience, reviews.TOP_BY_AUDIENCE_SQL),
    (reviews.activity_vs_audience, reviews.ACTIVITY_VS_AUDIENCE_SQL),
    (reviews.keyword_doc_counts, reviews.KEYWORD_DOC_COUNTS_SQL),
    (reviews.representative_by_rating, reviews.REPRESENTATIVE_BY_RATING_SQL),
    (reviews.representative_by_status, reviews.REPRESENTATIVE_BY_STATUS_SQL),
    (reviews.rating_like_pairs, reviews.RATING_LIKE_PAIRS_SQL),
    (reviews.measure_correlation, reviews.MEASURE_CORRELATION_SQL),
    (reviews.cohort_compare, reviews.COHORT_COMPARE_SQL),
    (views.recent_views_enriched, views.RECENT_VIEWS_ENRICHED_SQL),
    (views.last_view_per_user, views.LAST_VIEW_PER_USER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, query, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, tables_dir), tables_dir, sql)


def test_payment_lag_on_built_rows(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal
    d, ts = dt.date, dt.datetime
    schema = ("transaction_id long, claim_number string, product_code string, loss_date date, "
              "process_date timestamp_ntz, transaction_category string, transaction_amount decimal(19,4)")
    one = Decimal("1.0000")
    rows = [
        # claim A: first payment 10 days after loss; a reserve row and a later payment do not move it
        (1, "A", "WC", d(2022, 1, 1), ts(2022, 1, 20, 9), "Reserve", one),
        (2, "A", "WC", d(2022, 1, 1), ts(2022, 1, 11, 23), "Payment", one),
        (3, "A", "WC", d(2022, 1, 1), ts(2022, 3, 1), "Payment", one),
        # claim B: two loss dates on its payments; the earliest counts
        (4, "B", "WC", d(2022, 6, 1), ts(2022, 6, 21), "Payment", one),
        (5, "B", "WC", d(2022, 5, 22), ts(2022, 7, 1), "Payment", one),
        # claim C: paid before its loss date; a repeated row changes nothing
        (6, "C", "WC", d(2022, 8, 10), ts(2022, 8, 5), "Payment", one),
        (6, "C", "WC", d(2022, 8, 10), ts(2022, 8, 5), "Payment", one),
        # rows that never count: no loss date, other spelling of the category, null category
        (7, "D", "WC", None, ts(2022, 2, 1), "Payment", one),
        (8, "E", "WC", d(2022, 2, 1), ts(2022, 2, 2), "payment ", one),
        (9, "F", "WC", d(2022, 2, 1), ts(2022, 2, 2), None, one),
        # claim G in another accident year and product
        (10, "G", "CP", d(2021, 12, 31), ts(2022, 1, 30), "Payment", None),
    ]
    tables = tmp_path / "tables"
    spark.createDataFrame(rows, schema).write.parquet(str(tables / "claim_ledger.parquet"))
    got = {(r["product_code"], r["accident_year"]): r
           for r in ledger.claim_payment_lag_distribution(spark, str(tables)).collect()}
    assert set(got) == {("WC", 2022), ("CP", 2021)}
    wc = got[("WC", 2022)]
    # lags: A 10, B 30, C -5
    assert wc["claims"] == 3 and wc["max_lag_days"] == 30 and wc["paid_before_loss"] == 1
    assert wc["median_lag_days"] == 10.0 and abs(wc["mean_lag_days"] - 35 / 3) < 1e-9
    assert abs(wc["p90_lag_days"] - 26.0) < 1e-9
    assert got[("CP", 2021)]["claims"] == 1 and got[("CP", 2021)]["median_lag_days"] == 30.0
