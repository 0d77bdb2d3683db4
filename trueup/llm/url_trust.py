"""Allowing or blocking pages by url rules and, where none fits, by trust in the link graph.

Rules name a host and the beginning of a path. Pages that no rule fits are judged by their host:
trust spreads from hosts with allowed pages along links, distrust from hosts with blocked pages
against them, both as personalised PageRank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.llm.tables import load
from trueup.operators.lineage import materialize

#: (verdict, host, beginning of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DAMPING = 0.85
#: Rounds between writing the ranks down, which also checks whether they still change.
ROUNDS_PER_CHECK = 6
TOLERANCE = 1e-6
#: A host is blocked if distrust is more than this part of trust and distrust together.
BLOCK_SHARE = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"(?i)(?:href|src)\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]+)"


def url_parts(url: str = "url"):
    """Host (A-Z lower-cased) and path of a url column; both empty without '://'."""
    host = F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)
    return host, F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """src, dst, links: how many links of the pages of one host (column host) lead to another."""
    found = pages.select(F.col("host").alias("src"), F.explode(
        F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("dst"))
    return (found.withColumn("dst", F.translate("dst", _UPPER, _LOWER)).where("src <> dst and src <> ''")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """host, trust and distrust after spreading both over host links.

    links: src, dst, links; seeds: host, trust, distrust (not negative). Trust flows from src to
    dst in proportion to links, distrust from dst to src, until ranks settle and no more hosts are
    reached. Each seed adds its own share, so seeds that don't reach a host never change its ranks.
    Hosts that nothing reaches are left out.
    """
    flows = {"trust": ("src", "dst"), "distrust": ("dst", "src")}
    steps = None
    for kind, (start, end) in flows.items():
        out = links.groupBy(start).agg(F.sum("links").alias("all"))
        part = links.join(out, start).select(
            F.col(start).alias("start"), F.col(end).alias("host"), F.lit(kind).alias("kind"), (F.col("links") / F.col("all")).alias("part"))
        steps = part if steps is None else steps.unionByName(part)
    steps = materialize(steps)
    seeds = seeds.select("host", F.explode(F.create_map(*[x for k in flows for x in (F.lit(k), F.col(k))])).alias("kind", "seed"))
    base = materialize(seeds.where("seed > 0").select("host", "kind", ((1 - DAMPING) * F.col("seed")).alias("rank")))
    total = base.agg(F.sum("rank")).first()[0] or 0
    ranks = base
    while True:
        earlier = ranks
        for _ in range(ROUNDS_PER_CHECK):
            moved = (steps.join(ranks.withColumnRenamed("host", "start"), ["start", "kind"])
                     .select("host", "kind", (DAMPING * F.col("part") * F.col("rank")).alias("rank")))
            ranks = base.unionByName(moved).groupBy("host", "kind").agg(F.sum("rank").alias("rank"))
        ranks = materialize(ranks)
        change, reached = (ranks.unionByName(earlier.withColumn("rank", -F.col("rank"))).groupBy("host", "kind")
                           .agg(F.abs(F.sum("rank")).alias("change"), F.count(F.lit(1)).alias("times"))
                           .agg(F.sum("change"), F.count(F.when(F.col("times") == 1, 1))).first())
        if (change or 0) <= TOLERANCE * total and not reached:
            break
    return ranks.groupBy("host").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in flows])


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every page of `pages` (page_id, url, html).

    A rule fits its host and all subdomains if the path starts with the rule's; the longest one
    wins. Null urls and urls without '://' have an empty host, which no rule fits, and are
    allowed; so are hosts that neither trust nor distrust reaches. Null html has no links.
    """
    spark = pages.sparkSession
    host, path = url_parts()
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    table = spark.createDataFrame([(v, h, p, h + p) for v, h, p in rules], "verdict string, domain string, start string, rule string")
    hosts = rows.select("host").distinct()
    fitting = (hosts.withColumn("labels", F.split("host", r"\."))
               .withColumn("domain", F.explode(F.expr(
                   "transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))")))
               .join(table, "domain").groupBy("host").agg(F.collect_list(F.struct(
                   F.length("rule").alias("size"), "rule", "start", F.col("verdict").alias("says"))).alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])))
    ruled = rows.join(fitting, "host", "left").withColumn("best", best)
    ruled = materialize(ruled.select("page_id", "host", "path", "best.rule", "best.says"))

    seeds = ruled.groupBy("host").agg(F.count(F.when(F.col("says") == "allow", 1)).cast("double").alias("trust"),
                                      F.count(F.when(F.col("says") == "block", 1)).cast("double").alias("distrust"))
    blocked = (spread(materialize(host_links(rows)), seeds)
               .where(F.col("distrust") > BLOCK_SHARE * (F.col("trust") + F.col("distrust")))
               .select("host", F.lit("block").alias("host_verdict")))
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("says", "host_verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page by the standard rules and the links among all pages."""
    return judge_pages(load(spark, tables_dir, "pages"))
