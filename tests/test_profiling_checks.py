import os

import pyarrow.parquet as pq
import pytest

from trueup.operators.profile import column_null_counts
from trueup.plans import ledger, profiling
from tests.oracle import assert_matches_sql

# Stands for the null category in pandas grouping; no real category has this text.
NULL_GROUP = "<null category>"

CASES = [
    (profiling.profile_null_rows, profiling.PROFILE_NULL_ROWS_SQL),
    (profiling.profile_column_nulls, profiling.PROFILE_COLUMN_NULLS_SQL),
    (profiling.profile_numeric_summary, profiling.PROFILE_NUMERIC_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, query, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_cardinality_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = {(r[0], r[1]): r[3] for r in profiling.profile_key_cardinality(spark, tables_dir).collect()}
    approx = {(r[0], r[1]): r[2] for r in profiling.profile_key_cardinality_approx(spark, tables_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, v, approx[k])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quantiles_are_members_within_rank_error(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    pdf = pq.read_table(os.path.join(tables_dir, "claim_ledger.parquet")).to_pandas()
    got = {r["transaction_category"]: r for r in ledger.claim_amount_quantiles(spark, tables_dir).collect()}
    groups = pdf.groupby(pdf["transaction_category"].fillna(NULL_GROUP), dropna=False)
    assert len(got) == groups.ngroups
    for cat, g in groups:
        key = None if cat == NULL_GROUP else cat
        amounts = sorted(v for v in g["transaction_amount"] if v is not None)
        row = got[key]
        n = len(amounts)
        assert row["amounts"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if n == 0:
                assert row[name] is None
                continue
            ranks = [i + 1 for i, v in enumerate(amounts) if v == row[name]]
            assert ranks, (key, name)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (key, name)


def test_unicode_white_space_counts_as_blank(spark):
    df = spark.createDataFrame([("",), (" \t\n",), ("\u00a0\u2003",), ("\u3000x",), ("a",), (None,)], "name string")
    row = column_null_counts(df, "t").first()
    assert (row.null_count, row.blank_count) == (1, 3)
