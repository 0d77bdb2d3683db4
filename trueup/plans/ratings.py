"""What reviews say over time and in words: when a business's ratings turned, and how many stars a text sounds like."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.operators.lineage import materialize
from trueup.sources import read_table

#: Words are told apart by their hashes' remainder; the least-squares problem has this many unknowns.
WORD_SLOTS = 2048
#: Keeps words of few reviews from being taken at their word.
RIDGE = 0.01


def _exact_ratio(numerator: Column, denominator: Column, base: Column) -> list[Column]:
    """Integers that order fractions exactly: the whole part, then four digits in the given base.

    Two different fractions whose denominators are at most base * base / 4 differ within these digits.
    """
    digits, rest = [], numerator
    for _ in range(5):
        whole = F.floor((rest - rest % denominator) / denominator).cast("decimal(20,0)")
        digits.append(whole)
        rest = ((rest % denominator).cast("decimal(19,0)") * base.cast("decimal(19,0)")).cast("decimal(38,0)")
    return digits


def turning_points(reviews: DataFrame) -> DataFrame:
    """business_id and the day that splits its ratings best, with number and mean of the stars before it and from it on.

    The best day has the greatest before * after * (difference of the means) ** 2, compared exactly,
    and is the earliest of several. Reviews without stars or business don't count, repeated ones
    (review_id) count once, and businesses with reviews on a single day have no row. Reviews are
    summed per day first, so a business with very many of them is a row for each day. Exact for up
    to a billion reviews of one business.
    """
    days = (reviews.where("stars is not null and business_id is not null and review_date is not null").dropDuplicates(["review_id"])
            .groupBy("business_id", "review_date").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")))
    whole = Window.partitionBy("business_id")
    earlier = whole.orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    split = (days.select("business_id", "review_date", F.sum("n").over(whole).alias("n"), F.sum("s").over(whole).alias("s"),
                         F.sum("n").over(earlier).alias("b"), F.sum("s").over(earlier).alias("sb"))
             .where("b is not null"))
    apart = (F.col("n").cast("decimal(19,0)") * F.col("sb").cast("decimal(19,0)")
             - F.col("s").cast("decimal(19,0)") * F.col("b").cast("decimal(19,0)")).cast("decimal(19,0)")
    sides = (F.col("b").cast("decimal(19,0)") * (F.col("n") - F.col("b")).cast("decimal(19,0)")).cast("decimal(38,0)")
    order = F.struct(*_exact_ratio((apart * apart).cast("decimal(38,0)"), sides, F.col("n")), -F.unix_date("review_date"))
    best = split.groupBy("business_id").agg(F.max_by(F.struct("review_date", "n", "s", "b", "sb"), order).alias("t"))
    return best.select("business_id", F.col("t.review_date").alias("turning_date"),
                       F.col("t.b").alias("reviews_before"), (F.col("t.n") - F.col("t.b")).alias("reviews_after"),
                       (F.col("t.sb") / F.col("t.b")).alias("stars_before"),
                       ((F.col("t.s") - F.col("t.sb")) / (F.col("t.n") - F.col("t.b"))).alias("stars_after"))


def rating_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each business's ratings changed most, beside whether it is still open."""
    businesses = read_table(spark, tables_dir, "businesses").select("business_id", "name", "is_open")
    return businesses.join(turning_points(read_table(spark, tables_dir, "reviews")), "business_id")


def text_stars(reviews: DataFrame) -> DataFrame:
    """review_id, stars and text_stars: how many stars (1 to 5) the words of each different review sound like.

    Each half of the reviews is judged by word weights learned from the other half (least squares
    over hashed words), so no estimate depends on the review's own stars. text_stars is null for
    texts without a letter. Where the other half has no rated text, it is the middle, 3.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    once = reviews.dropDuplicates(["review_id"]).select(
        "review_id", "stars", F.coalesce(words, F.array().cast("array<string>")).alias("words"),
        F.pmod(F.xxhash64("review_id"), F.lit(2)).alias("half"))
    seen = materialize(HashingTF(numFeatures=WORD_SLOTS, inputCol="words", outputCol="features").transform(once)
                       .select("review_id", "stars", "half", "features", (F.size("words") > 0).alias("has_words")))
    rated = seen.where("has_words and stars between 1 and 5").withColumn("label", F.col("stars").cast("double"))
    judged = []
    for half in (0, 1):
        known, asked = rated.where(F.col("half") != half), seen.where(F.col("half") == half)
        if known.isEmpty():
            judged.append(asked.withColumn("prediction", F.lit(3.0)))
        else:
            judged.append(LinearRegression(solver="normal", regParam=RIDGE).fit(known).transform(asked))
    return reduce(DataFrame.unionByName, judged).select(
        "review_id", "stars", F.when(F.col("has_words"), F.greatest(F.lit(1.0), F.least(F.lit(5.0), "prediction"))).alias("text_stars"))


def review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review's stars beside those that its text sounds like, to count unrated reviews and find contradictions."""
    return text_stars(read_table(spark, tables_dir, "reviews"))


# Reference SQL (DuckDB): no other day of the business is better, or as good and earlier.
RATING_TURNING_POINTS_SQL = """
WITH days AS (
  SELECT business_id, review_date, count(*) AS n, sum(stars) AS s
  FROM (SELECT DISTINCT review_id, business_id, review_date, stars FROM reviews WHERE stars IS NOT NULL)
  GROUP BY ALL),
splits AS (
  SELECT business_id, review_date, sum(n) OVER w AS n, sum(s) OVER w AS s, sum(n) OVER e AS b, sum(s) OVER e AS sb
  FROM days WINDOW w AS (PARTITION BY business_id),
    e AS (PARTITION BY business_id ORDER BY review_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
scored AS (
  SELECT *, CAST((n * sb - s * b) * (n * sb - s * b) AS HUGEINT) AS top, CAST(b * (n - b) AS HUGEINT) AS bottom
  FROM splits WHERE b IS NOT NULL)
SELECT business_id, name, is_open, review_date AS turning_date, CAST(b AS BIGINT) AS reviews_before,
       CAST(n - b AS BIGINT) AS reviews_after, sb / b AS stars_before, (s - sb) / (n - b) AS stars_after
FROM businesses JOIN scored x USING (business_id)
WHERE NOT EXISTS (
  SELECT 1 FROM scored y WHERE y.business_id = x.business_id
  AND (y.top * x.bottom > x.top * y.bottom OR (y.top * x.bottom = x.top * y.bottom AND y.review_date < x.review_date)))
"""
