"""Exploring a business-review data set, over stand-in tables.

The review data is represented by general tables: customers stand in for
both businesses (city from the customer's nation) and users, orders stand in
for reviews (the order priority's leading digit as the star rating), purchase
events for tips (likes from the event id), and documents for review texts.
The jobs answer the usual exploration questions: leaderboards, rating
distributions, most active and most followed users, keyword counts,
representative rows, cohort means and correlations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.operators.joins import sized_broadcast, skew_split_join
from trueup.operators.profile import stack_rows
from trueup.sources import read_table

CITIES = ("NATION_1", "NATION_2")
REPRESENTATIVE_CITY = "NATION_1"
KEYWORDS = ("love", "hate")
OPEN_BALANCE = 5000


def _review_counts(spark, tables_dir):
    """Number of orders (reviews) per customer, aggregated before any join."""
    return read_table(spark, tables_dir, "orders").groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("_reviews"))


def businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in businesses: one row per customer with city, stars, review count, open flag and postal code."""
    customer = read_table(spark, tables_dir, "customer")
    nation = sized_broadcast(read_table(spark, tables_dir, "nation").select("n_nationkey", "n_name"))
    counts = _review_counts(spark, tables_dir)
    joined = (customer.join(nation, customer["c_nationkey"] == nation["n_nationkey"], "left")
              .join(counts, customer["c_custkey"] == counts["o_custkey"], "left"))
    bal = F.col("c_acctbal")
    return joined.select(
        F.col("c_custkey").alias("business_id"), F.col("c_name").alias("name"),
        F.col("n_name").alias("city"),
        (F.lit(1) + (F.col("c_custkey") % 9) / 2).cast("double").alias("stars"),
        F.coalesce(F.col("_reviews"), F.lit(0)).cast("bigint").alias("review_count"),
        F.when(bal >= OPEN_BALANCE, 1).when(bal < OPEN_BALANCE, 0).cast("int").alias("is_open"),
        (F.col("c_custkey") % 100).cast("string").alias("postal_code"))


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in users: id, name, review count and fans (floor of |balance| / 20)."""
    customer = read_table(spark, tables_dir, "customer")
    counts = _review_counts(spark, tables_dir)
    joined = customer.join(counts, customer["c_custkey"] == counts["o_custkey"], "left")
    return joined.select(
        F.col("c_custkey").alias("user_id"), F.col("c_name").alias("name"),
        F.coalesce(F.col("_reviews"), F.lit(0)).cast("bigint").alias("review_count"),
        F.floor(F.abs(F.col("c_acctbal")) / 20).cast("bigint").alias("fans"))


def _ranked_top(df, order, k, columns):
    """The first k rows by `order` (a distributed top-k sort), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    w = Window.partitionBy(F.lit(1)).orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *columns)


def group_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total reviews per city, largest first."""
    b = businesses(spark, tables_dir)
    return (b.groupBy("city").agg(F.sum("review_count").cast("bigint").alias("reviews"))
            .orderBy(F.col("reviews").desc(), F.col("city").asc_nulls_last()))


def weighted_distribution(spark: SparkSession, tables_dir: str, cities=CITIES) -> DataFrame:
    """For each chosen city, the review total at each star rating (sums reviews, not businesses)."""
    b = businesses(spark, tables_dir).where(F.col("city").isin(*cities))
    return b.groupBy("city", "stars").agg(F.sum("review_count").cast("bigint").alias("review_total"))


def top_by_activity(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k users with most reviews, ties by user id."""
    return _ranked_top(users(spark, tables_dir),
                       [F.col("review_count").desc(), F.col("user_id").asc()], k,
                       ["user_id", "name", "review_count"])


def top_by_audience(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users with most fans (unknown fans last), ties by user id."""
    return _ranked_top(users(spark, tables_dir),
                       [F.col("fans").desc_nulls_last(), F.col("user_id").asc()], k,
                       ["name", "user_id", "fans"])


def activity_vs_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's review count beside their fans, by review count descending."""
    return users(spark, tables_dir).select("user_id", "name", "review_count", "fans").orderBy(
        F.col("review_count").desc(), F.col("user_id").asc())


def keyword_doc_counts(spark: SparkSession, tables_dir: str, terms=KEYWORDS) -> DataFrame:
    """Number of texts containing each term as a substring, ignoring case (Unicode lower case).

    All terms are counted in one scan of the texts.
    """
    docs = read_table(spark, tables_dir, "documents")
    lowered = F.lower(F.col("text"))
    counts = docs.agg(*[F.count_if(F.coalesce(F.contains(lowered, F.lit(t.lower())), F.lit(False)))
                        .alias(f"c{i}") for i, t in enumerate(terms)])
    return stack_rows(counts, [[F.lit(t).alias("term"), F.col(f"c{i}").alias("doc_count")]
                               for i, t in enumerate(terms)])


def _least_with_nulls_first(col):
    """Smallest value of a group, where a null counts as smaller than any value."""
    return F.when(F.count_if(F.col(col).isNull()) > 0, F.lit(None)).otherwise(F.min(col))


def _representatives(spark, tables_dir, city, by, columns):
    """One representative business-category-hours combination per value of `by`.

    Every business is combined with all its category rows and all its hours
    rows; the representative is the least combination by (business id,
    category, hours). That is the least business having both kinds of rows,
    with its least category and least hours, so the per-business lists are
    reduced to their least values instead of being multiplied out.
    """
    orders = read_table(spark, tables_dir, "orders")
    category = (orders.select(F.col("o_custkey").alias("business_id"),
                              F.col("o_orderpriority").alias("category")).distinct()
                .groupBy("business_id").agg(_least_with_nulls_first("category").alias("category")))
    hours = (orders.select(F.col("o_custkey").alias("business_id"),
                           F.col("o_orderstatus").alias("hours")).distinct()
             .groupBy("business_id").agg(_least_with_nulls_first("hours").alias("hours")))
    b = businesses(spark, tables_dir).where(F.col("city") == city)
    combos = b.join(category, "business_id").join(hours, "business_id")
    best = combos.groupBy(by).agg(F.min(F.struct("business_id", *[c for c in columns if c != by]))
                                  .alias("best"))
    return best.select(*[F.col(by) if c == by else F.col(f"best.{c}").alias(c) for c in columns])


def representative_by_rating(spark: SparkSession, tables_dir: str,
                             city: str = REPRESENTATIVE_CITY) -> DataFrame:
    """For one city, one representative joined business, category and hours row per star rating."""
    return _representatives(spark, tables_dir, city, "stars",
                            ["city", "category", "stars", "hours", "review_count", "postal_code"])


def representative_by_status(spark: SparkSession, tables_dir: str,
                             city: str = REPRESENTATIVE_CITY) -> DataFrame:
    """For one city, one representative joined row for open and for closed businesses."""
    return _representatives(spark, tables_dir, city, "is_open",
                            ["name", "is_open", "category", "stars", "hours", "review_count",
                             "postal_code"])


def _reviews(spark, tables_dir, with_id=False):
    lead = F.substring(F.col("o_orderpriority"), 1, 1)
    ids = [F.col("o_orderkey").alias("review_id")] if with_id else []
    return read_table(spark, tables_dir, "orders").select(
        F.col("o_custkey").alias("user_id"), *ids,
        F.when(lead.rlike("^[0-9]$"), lead.cast("int")).alias("stars"))


def _tips(spark, tables_dir, with_id=False):
    ids = [F.col("event_id").alias("tip_id")] if with_id else []
    return read_table(spark, tables_dir, "events").where(F.col("event_type") == "purchase").select(
        "user_id", *ids, (F.col("event_id") % 3).cast("bigint").alias("likes"))


def rating_like_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review's stars paired with every tip's likes by the same user, most liked first.

    The output is by definition every pair per user, so a user with many
    reviews and tips is joined over many tasks (`skew_split_join`). Likes
    take only a few values, so the sort also orders by user and the review
    and tip ids: the range partitioning of the sort then splits evenly
    instead of putting each likes value in one task.
    """
    r, t = _reviews(spark, tables_dir, with_id=True), _tips(spark, tables_dir, with_id=True)
    pairs = skew_split_join(r, t, "user_id")
    return (pairs.orderBy(F.col("likes").desc(), "user_id", "review_id", "tip_id")
            .select("stars", "likes"))


def _pearson(weighted: DataFrame, x: str, y: str, w: str) -> DataFrame:
    """n and sample Pearson r of (x, y) rows carrying weights; r null when n < 2 or a measure is constant.

    Two passes (weighted means, then centred sums) over a pre-aggregated input.
    """
    means = weighted.agg(F.sum(w).alias("_n"),
                         (F.sum(F.col(x) * F.col(w)) / F.sum(w)).alias("_mx"),
                         (F.sum(F.col(y) * F.col(w)) / F.sum(w)).alias("_my"))
    centred = weighted.join(means, how="left").select(
        "_n", ((F.col(x) - F.col("_mx")) * F.col(w)).alias("_dx"),
        (F.col(x) - F.col("_mx")).alias("_ex"), (F.col(y) - F.col("_my")).alias("_ey"), w)
    sums = centred.groupBy("_n").agg(
        F.sum(F.col("_ex") * F.col("_ey") * F.col(w)).alias("sxy"),
        F.sum(F.col("_ex") * F.col("_ex") * F.col(w)).alias("sxx"),
        F.sum(F.col("_ey") * F.col("_ey") * F.col(w)).alias("syy"))
    return sums.select(
        F.col("_n").cast("bigint").alias("n"),
        F.when((F.col("_n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).cast("double").alias("r"))


def measure_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of review count with fans (over users), and of stars with likes (over review-tip pairs).

    The pairs are never materialised: each side is counted per (user, value),
    the counts are joined per user, and the products summed per (stars, likes)
    give a small weighted table from which r is exact.
    """
    u = users(spark, tables_dir).where(F.col("review_count").isNotNull() & F.col("fans").isNotNull())
    users_stats = u.select(F.col("review_count").cast("double").alias("x"),
                           F.col("fans").cast("double").alias("y"),
                           F.lit(1.0).alias("w")).groupBy("x", "y").agg(F.sum("w").alias("w"))
    r = _reviews(spark, tables_dir).where(F.col("stars").isNotNull()).groupBy("user_id", "stars") \
        .agg(F.count(F.lit(1)).alias("nr"))
    t = _tips(spark, tables_dir).where(F.col("likes").isNotNull()).groupBy("user_id", "likes") \
        .agg(F.count(F.lit(1)).alias("nt"))
    pairs_stats = (r.join(t, "user_id")
                   .groupBy(F.col("stars").cast("double").alias("x"),
                            F.col("likes").cast("double").alias("y"))
                   .agg(F.sum(F.col("nr") * F.col("nt")).cast("double").alias("w")))
    empty_guard = F.lit(0).cast("bigint")
    out = []
    for name, stats in (("review_count_vs_fans", users_stats), ("stars_vs_likes", pairs_stats)):
        p = _pearson(stats, "x", "y", "w")
        # an empty input gives no row from the grouped pass; report n = 0 and r null instead
        totals = stats.agg(F.count(F.lit(1)).alias("_rows"))
        out.append(totals.join(p, how="left").select(
            F.lit(name).alias("pair"), F.coalesce(F.col("n"), empty_guard).alias("n"), "r"))
    return out[0].unionByName(out[1])


def cohort_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business count and mean review count for low and high ratings, and open and closed businesses."""
    b = businesses(spark, tables_dir)
    cohorts = (
        ("stars_2_3", (F.col("stars") >= 2.0) & (F.col("stars") <= 3.0)),
        ("stars_4_5", (F.col("stars") >= 4.0) & (F.col("stars") <= 5.0)),
        ("open", F.col("is_open") == 1),
        ("closed", F.col("is_open") == 0),
    )
    aggs = []
    for i, (_, test) in enumerate(cohorts):
        aggs += [F.count_if(F.coalesce(test, F.lit(False))).alias(f"n{i}"),
                 F.avg(F.when(test, F.col("review_count"))).cast("double").alias(f"m{i}")]
    return stack_rows(b.agg(*aggs), [[F.lit(name).alias("cohort"), F.col(f"n{i}").alias("businesses"),
                                      F.col(f"m{i}").alias("mean_review_count")]
                                     for i, (name, _) in enumerate(cohorts)])


# Reference SQL (DuckDB) for the queries above.
BUSINESSES_SQL = """
  SELECT c.c_custkey AS business_id, c.c_name AS name, n.n_name AS city,
         CAST(1 + (c.c_custkey % 9) / 2 AS DOUBLE) AS stars,
         CAST(coalesce(o.cnt, 0) AS BIGINT) AS review_count,
         CAST(CASE WHEN c.c_acctbal >= 5000 THEN 1 WHEN c.c_acctbal < 5000 THEN 0 END AS INTEGER) AS is_open,
         CAST(c.c_custkey % 100 AS VARCHAR) AS postal_code,
         CAST(floor(abs(c.c_acctbal) / 20) AS BIGINT) AS fans
  FROM customer c LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
  LEFT JOIN (SELECT o_custkey, count(*) AS cnt FROM orders GROUP BY o_custkey) o ON o.o_custkey = c.c_custkey
"""

GROUP_LEADERBOARD_SQL = f"""
SELECT city, CAST(sum(review_count) AS BIGINT) AS reviews FROM ({BUSINESSES_SQL}) b
GROUP BY city ORDER BY reviews DESC, city NULLS LAST
"""

WEIGHTED_DISTRIBUTION_SQL = f"""
SELECT city, stars, CAST(sum(review_count) AS BIGINT) AS review_total FROM ({BUSINESSES_SQL}) b
WHERE city IN ('NATION_1', 'NATION_2') GROUP BY city, stars
"""

TOP_BY_ACTIVITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, business_id) AS INTEGER) AS rank,
       business_id AS user_id, name, review_count
FROM ({BUSINESSES_SQL}) b ORDER BY rank LIMIT 3
"""

TOP_BY_AUDIENCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fans DESC NULLS LAST, business_id) AS INTEGER) AS rank,
       name, business_id AS user_id, fans
FROM ({BUSINESSES_SQL}) b ORDER BY rank LIMIT 10
"""

ACTIVITY_VS_AUDIENCE_SQL = f"""
SELECT business_id AS user_id, name, review_count, fans FROM ({BUSINESSES_SQL}) b
ORDER BY review_count DESC, user_id
"""

KEYWORD_DOC_COUNTS_SQL = """
SELECT 'love' AS term, count(*) FILTER (WHERE contains(lower(text), 'love')) AS doc_count FROM documents
UNION ALL
SELECT 'hate' AS term, count(*) FILTER (WHERE contains(lower(text), 'hate')) AS doc_count FROM documents
"""

_COMBOS_SQL = f"""
  SELECT b.*, c.category, h.hours
  FROM ({BUSINESSES_SQL}) b
  JOIN (SELECT DISTINCT o_custkey, o_orderpriority AS category FROM orders) c ON c.o_custkey = b.business_id
  JOIN (SELECT DISTINCT o_custkey, o_orderstatus AS hours FROM orders) h ON h.o_custkey = b.business_id
  WHERE b.city = 'NATION_1'
"""

REPRESENTATIVE_BY_RATING_SQL = f"""
SELECT city, category, stars, hours, review_count, postal_code FROM (
  SELECT *, row_number() OVER (PARTITION BY stars ORDER BY business_id, category NULLS FIRST, hours NULLS FIRST) AS rn
  FROM ({_COMBOS_SQL}) x) y WHERE rn = 1
"""

REPRESENTATIVE_BY_STATUS_SQL = f"""
SELECT name, is_open, category, stars, hours, review_count, postal_code FROM (
  SELECT *, row_number() OVER (PARTITION BY is_open ORDER BY business_id, category NULLS FIRST, hours NULLS FIRST) AS rn
  FROM ({_COMBOS_SQL}) x) y WHERE rn = 1
"""

_REVIEWS_SQL = """
  SELECT o_custkey AS user_id,
         CASE WHEN regexp_matches(substr(o_orderpriority, 1, 1), '^[0-9]$')
              THEN CAST(substr(o_orderpriority, 1, 1) AS INTEGER) END AS stars
  FROM orders
"""
_TIPS_SQL = "SELECT user_id, CAST(event_id % 3 AS BIGINT) AS likes FROM events WHERE event_type = 'purchase'"

RATING_LIKE_PAIRS_SQL = f"""
SELECT r.stars, t.likes FROM ({_REVIEWS_SQL}) r JOIN ({_TIPS_SQL}) t ON r.user_id = t.user_id
ORDER BY t.likes DESC
"""

MEASURE_CORRELATION_SQL = f"""
SELECT 'review_count_vs_fans' AS pair, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(review_count) > 0 AND var_samp(fans) > 0
            THEN corr(review_count, fans) END AS r
FROM ({BUSINESSES_SQL}) b WHERE review_count IS NOT NULL AND fans IS NOT NULL
UNION ALL
SELECT 'stars_vs_likes' AS pair, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(stars) > 0 AND var_samp(likes) > 0
            THEN corr(stars, likes) END AS r
FROM ({RATING_LIKE_PAIRS_SQL}) p WHERE stars IS NOT NULL AND likes IS NOT NULL
"""

COHORT_COMPARE_SQL = f"""
WITH b AS ({BUSINESSES_SQL})
SELECT 'stars_2_3' AS cohort, count(*) FILTER (WHERE stars BETWEEN 2.0 AND 3.0) AS businesses,
       avg(review_count) FILTER (WHERE stars BETWEEN 2.0 AND 3.0) AS mean_review_count FROM b
UNION ALL
SELECT 'stars_4_5', count(*) FILTER (WHERE stars BETWEEN 4.0 AND 5.0),
       avg(review_count) FILTER (WHERE stars BETWEEN 4.0 AND 5.0) FROM b
UNION ALL
SELECT 'open', count(*) FILTER (WHERE is_open = 1), avg(review_count) FILTER (WHERE is_open = 1) FROM b
UNION ALL
SELECT 'closed', count(*) FILTER (WHERE is_open = 0), avg(review_count) FILTER (WHERE is_open = 0) FROM b
"""
