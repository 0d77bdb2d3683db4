"""Turning points of ratings, stars by text, and links between tables. All rows are made up for these tests."""

import datetime as dt
from statistics import fmean, pvariance

import pytest

from trueup.plans import ratings, table_links
from trueup.sources import SCHEMAS, read_table
from tests.oracle import assert_matches_sql

CASES = [
    (ratings.rating_turning_points, ratings.RATING_TURNING_POINTS_SQL),
    (table_links.discover_table_links, table_links.DISCOVER_TABLE_LINKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, query, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, tables_dir), tables_dir, sql)


def _reviews(spark, rows):
    """rows: review_id, business_id, day of January, stars, text."""
    return spark.createDataFrame([(i, b, 1, dt.date(2024, 1, d), s, t) for i, b, d, s, t in rows], SCHEMAS["reviews"])


def test_turning_point_by_hand(spark):
    rows = [(1, 7, 1, 5, None), (2, 7, 2, 5, None), (3, 7, 3, 1, None), (3, 7, 3, 1, None), (4, 7, 4, 2, None), (5, 7, 2, None, None),
            (6, 8, 1, 4, None), (7, 8, 2, 4, None), (8, 8, 3, 4, None), (9, 9, 1, 3, None), (10, 9, 1, 5, None)]
    got = {r.business_id: tuple(r)[1:] for r in ratings.turning_points(_reviews(spark, rows)).collect()}
    assert got == {7: (dt.date(2024, 1, 3), 2, 2, 5.0, 1.5),  # the repeated and the unrated review don't count
                   8: (dt.date(2024, 1, 2), 1, 2, 4.0, 4.0)}  # never changes: the earliest day


def test_turning_point_of_very_many_reviews_is_exact(spark):
    """Ten digits of the fraction agree, the next ones decide."""
    n, b = 3_000_001, (1_000_000, 1_000_001)
    row = spark.range(1).select(*(
        ratings.F.struct(*ratings._exact_ratio(ratings.F.lit(n * n * 5 + 1).cast("decimal(38,0)"),
                                               ratings.F.lit(x * (n - x)).cast("decimal(38,0)"), ratings.F.lit(n))).alias(f"x{i}")
        for i, x in enumerate(b)))
    first, second = row.first()
    for x, got in zip(b, (first, second)):
        top, bottom, digits = n * n * 5 + 1, x * (n - x), []
        for _ in range(5):
            digits.append(top // bottom)
            top = top % bottom * n
        assert [int(d) for d in got] == digits


def test_stars_by_text(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    got = ratings.text_stars(reviews).collect()
    assert len(got) == reviews.select("review_id").distinct().count()
    rated = [r for r in got if r.stars is not None and r.text_stars is not None]
    assert all(1 <= r.text_stars <= 5 for r in rated)
    assert fmean((r.stars - r.text_stars) ** 2 for r in rated) <= 0.6 * pvariance([r.stars for r in rated])


def test_own_stars_and_case_change_no_estimate(spark):
    words = ["good", "bad", "Fine", "awful"]
    rows = [(i, 1, 1, 1 + 4 * (i % 2 == 0), f"{words[i % 4]} place {words[i % 2]}") for i in range(40)]
    rows += [(40, 1, 1, 5, None), (41, 1, 1, 2, " 12 !"), (42, 1, 1, None, "GOOD place")]
    before = {r.review_id: r.text_stars for r in ratings.text_stars(_reviews(spark, rows)).collect()}
    assert before[40] is None and before[41] is None and before[42] > 3
    changed = [(i, b, d, 1 if i == 2 else s, t and t.lower()) for i, b, d, s, t in rows]
    after = {r.review_id: r.text_stars for r in ratings.text_stars(_reviews(spark, changed)).collect()}
    assert after[2] == pytest.approx(before[2])
    assert {r.text_stars for r in ratings.text_stars(_reviews(spark, rows[42:])).collect()} == {3.0}


def test_links_by_hand(spark):
    keys = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, code string")
    facts = spark.createDataFrame([(1, "A", 1.0), (1, "a", 1.0), (2, None, 1.0), (9, "a", 2.0)], "ref long, code string, amount double")
    assert [tuple(r) for r in table_links.links({"keys": keys, "facts": facts}, 60).collect()] == [("keys", "id", "facts", "ref", 3, 2, 1)]
    assert table_links.links({"keys": keys, "facts": facts}).count() == 0
    assert table_links.links({"keys": keys.limit(0)}).count() == 0
