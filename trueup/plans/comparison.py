"""Questions about any table the caller names: which keys of two results disagree, what a table holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.functions import money_sum
from trueup.functions.predicates import any_differs, any_gap_at_least
from trueup.operators.lineage import materialize
from trueup.plans import premium
from trueup.sources import read_table
from trueup.sources.sinks import new_run_folder, report_root


def server_text(key):
    """A key text as a case-insensitive database compares it: without trailing blanks, in lower case."""
    return F.lower(F.rtrim(key.cast("string")))


def exact_text(key):
    """A key compared as it is."""
    return key


def pair_sides(source: DataFrame, target: DataFrame, keys: Sequence[str], measures: Sequence[str], text_rule=server_text) -> DataFrame:
    """One row per key of either side: `keys`, then source_<m> and target_<m> for each measure.

    source has the columns source_<m>, target target_<m>. Keys pair when `text_rule` makes them
    equal. Each key shows the least of its spellings. A key with a null is one of its own side and
    never pairs. Sums ignore nulls and are null where a side has no value. Both sides are summed in
    one shuffle, so no join is needed.
    """
    def side(rows, name):
        spelled = [F.col(k).alias(k) for k in keys]
        amounts = [(F.col(f"{name}_{m}") if name == s else F.lit(None)).cast("decimal(38,4)").alias(f"{s}_{m}")
                   for s in ("source", "target") for m in measures]
        alone = F.when(F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False)), F.lit(name))
        return rows.select(*spelled, *amounts, alone.alias("_alone"))

    both = side(source, "source").unionByName(side(target, "target"))
    sums = [money_sum(f"{s}_{m}").alias(f"{s}_{m}") for s in ("source", "target") for m in measures]
    return (both.groupBy("_alone", *[text_rule(F.col(k)).alias(f"_{k}") for k in keys])
            .agg(*[F.min(k).alias(k) for k in keys], *sums).select(*keys, *[f"{s}_{m}" for s in ("source", "target") for m in measures]))


def compare(source: DataFrame, target: DataFrame, keys: Sequence[str], measures: Sequence[str], tolerance=None,
            text_rule=server_text, report_dir: str | None = None) -> DataFrame:
    """Rows of `pair_sides` whose measures differ by `tolerance` or more (None: at all), null read as 0.

    With report_dir, both sides' control totals are written to its folder control_totals and the
    rows to its folder exceptions.
    """
    pairs = materialize(pair_sides(source, target, keys, measures, text_rule))
    columns = [(F.col(f"source_{m}"), F.col(f"target_{m}")) for m in measures]
    found = pairs.where(any_differs(columns) if tolerance is None else any_gap_at_least(columns, tolerance))
    if report_dir:
        totals = pairs.agg(*[money_sum(f"{s}_{m}").alias(f"{s}_{m}") for s in ("source", "target") for m in measures])
        totals.write.mode("overwrite").parquet(f"{report_dir}/control_totals")
        found.write.mode("overwrite").parquet(f"{report_dir}/exceptions")
    return found


def reconcile_tables(spark: SparkSession, tables_dir: str, source: DataFrame | None = None, target: DataFrame | None = None,
                     keys: Sequence[str] = ("policy_number", "premium_state_code"),
                     measures: Sequence[str] = ("written_premium", "earned_premium"), tolerance=premium.TOLERANCE,
                     text_rule=server_text, report_dir: str | None = None) -> DataFrame:
    """Keys on which two tables disagree, with texts compared as the database server does.

    By default the source and target premium of the premium audit. `text_rule=exact_text` compares
    keys as they are.
    """
    source = premium.premium_earned_rollforward(spark, tables_dir) if source is None else source
    target = premium.premium_target_rollup(spark, tables_dir) if target is None else target
    folder = report_dir or new_run_folder(report_root(spark), "comparison")
    return compare(source, target, keys, measures, tolerance, text_rule, folder)


def explore(table: DataFrame, key: str, measure: str, text: str, terms: tuple[str, str]) -> DataFrame:
    """Per value of `key`: rows, the sum of `measure`, and rows whose `text` mentions each term; largest sum first.

    Terms are found as substrings in any case. Null is a value of `key`; null texts mention nothing.
    """
    mentions = [F.count_if(F.contains(F.lower(text), F.lower(F.lit(term)))) for term in terms]
    return (table.groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"), money_sum(measure).alias("total"),
                 mentions[0].alias("first_term_rows"), mentions[1].alias("second_term_rows"))
            .orderBy(F.desc_nulls_last("total"), F.asc_nulls_last("key_value")))


def explore_table(spark: SparkSession, tables_dir: str, table: str = "claim_ledger", key: str = "premium_state_code",
                  measure: str = "transaction_amount", text: str = "adjuster_note",
                  terms: tuple[str, str] = ("litigation", "subrogation")) -> DataFrame:
    """`explore` for the table of that name."""
    return explore(read_table(spark, tables_dir, table), key, measure, text, terms)


# Reference SQL (DuckDB) for the queries above.
RECONCILE_TABLES_SQL = f"""
WITH r AS (
    SELECT policy_number AS p, premium_state_code AS s, source_written_premium AS sw, source_earned_premium AS se,
           NULL AS tw, NULL AS te, 's' AS side FROM ({premium.PREMIUM_EARNED_ROLLFORWARD_SQL})
    UNION ALL
    SELECT policy_number, premium_state_code, NULL, NULL, target_written_premium, target_earned_premium, 't'
    FROM ({premium.PREMIUM_TARGET_ROLLUP_SQL})
)
SELECT min(p) AS policy_number, min(s) AS premium_state_code,
       CAST(sum(sw) AS DECIMAL(38,4)) AS source_written_premium, CAST(sum(se) AS DECIMAL(38,4)) AS source_earned_premium,
       CAST(sum(tw) AS DECIMAL(38,4)) AS target_written_premium, CAST(sum(te) AS DECIMAL(38,4)) AS target_earned_premium
FROM r GROUP BY lower(rtrim(p, ' ')), lower(rtrim(s, ' ')), CASE WHEN p IS NULL OR s IS NULL THEN side END
HAVING abs(coalesce(sum(sw), 0) - coalesce(sum(tw), 0)) >= 0.5 OR abs(coalesce(sum(se), 0) - coalesce(sum(te), 0)) >= 0.5
"""

EXPLORE_TABLE_SQL = """
SELECT premium_state_code AS key_value, count(*) AS row_count, CAST(sum(transaction_amount) AS DECIMAL(38,4)) AS total,
       count(*) FILTER (contains(lower(adjuster_note), 'litigation')) AS first_term_rows,
       count(*) FILTER (contains(lower(adjuster_note), 'subrogation')) AS second_term_rows
FROM claim_ledger GROUP BY premium_state_code ORDER BY total DESC NULLS LAST, key_value NULLS LAST
"""
