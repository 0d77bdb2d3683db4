"""Profiling the insurance accounting tables before an audit.

Row counts, completeness (null and blank values), key cardinality (exact and
sketched), money column ranges, the most frequent key values (skew), and fact
rows whose dimension keys are missing or dangling (which the inner-joined
audits silently drop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueup.operators.joins import sized_broadcast
from trueup.operators.profile import (column_null_counts, key_cardinality, numeric_summary,
                                      rows_with_null, top_values, union_all)
from trueup.sources import read_table
from trueup.sources.schemas import AUDIT_TABLES

# Key columns profiled for cardinality, as (table, column).
KEY_COLUMNS = (
    ("policy_dim", "policy_key"), ("policy_dim", "policy_number"),
    ("claim_versions", "claim_version_key"), ("claim_versions", "claim_number"),
    ("claim_ledger", "transaction_id"), ("claim_ledger", "claim_number"),
    ("claim_facts", "claim_number"), ("claim_facts", "policy_key"),
    ("premium_facts", "policy_number"), ("premium_facts", "policy_key"),
    ("premium_archive", "policy_number"), ("ceded_detail", "policy_number"),
    ("fee_facts", "policy_number"), ("aslob_dim", "aslob_key"), ("coverage_dim", "coverage_key"),
)

MONEY_TABLES = ("claim_ledger", "premium_archive", "ceded_detail", "xol_premium",
                "premium_facts", "claim_facts", "fee_facts")

TOP_VALUE_COLUMNS = (
    ("claim_ledger", "claim_number"), ("claim_ledger", "reporting_company"),
    ("claim_ledger", "premium_state_code"), ("premium_facts", "policy_number"),
    ("claim_facts", "claim_number"),
)

# Fact keys checked against their dimensions: (fact table, key column, dimension, dimension column).
DIMENSION_CHECKS = (
    ("premium_facts", "policy_key", "policy_dim", "policy_key"),
    ("claim_facts", "policy_key", "policy_dim", "policy_key"),
    ("fee_facts", "policy_key", "policy_dim", "policy_key"),
    ("premium_facts", "aslob_key", "aslob_dim", "aslob_key"),
    ("fee_facts", "aslob_key", "aslob_dim", "aslob_key"),
    ("premium_facts", "coverage_key", "coverage_dim", "coverage_key"),
    ("claim_facts", "coverage_key", "coverage_dim", "coverage_key"),
    ("claim_facts", "claim_number", "claim_versions", "claim_number"),
)
SMALL_DIMENSIONS = ("aslob_dim", "coverage_dim")


def _grouped_by_table(pairs):
    tables = {}
    for table, column in pairs:
        tables.setdefault(table, []).append(column)
    return tables


def profile_row_counts(spark: SparkSession, tables_dir: str, tables=AUDIT_TABLES) -> DataFrame:
    """Row count of every staging, warehouse and dimension table."""
    return union_all([read_table(spark, tables_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(t).alias("table_name"), "row_count") for t in tables])


def profile_null_rows(spark: SparkSession, tables_dir: str, tables=AUDIT_TABLES) -> DataFrame:
    """Per table, the rows with a null in at least one column."""
    return union_all([rows_with_null(read_table(spark, tables_dir, t), t) for t in tables])


def profile_column_nulls(spark: SparkSession, tables_dir: str, tables=AUDIT_TABLES) -> DataFrame:
    """Null and blank counts of every column of every table (one scan per table)."""
    return union_all([column_null_counts(read_table(spark, tables_dir, t), t) for t in tables])


def profile_key_cardinality(spark: SparkSession, tables_dir: str, keys=KEY_COLUMNS) -> DataFrame:
    """Exact distinct non-null values of each key column, beside the table's row count."""
    return union_all([key_cardinality(read_table(spark, tables_dir, t), t, cols)
                      for t, cols in _grouped_by_table(keys).items()])


def profile_key_cardinality_approx(spark: SparkSession, tables_dir: str, keys=KEY_COLUMNS) -> DataFrame:
    """Sketched distinct counts of the same key columns, cheap enough for every load."""
    return union_all([key_cardinality(read_table(spark, tables_dir, t), t, cols, approx=True)
                      for t, cols in _grouped_by_table(keys).items()])


def profile_numeric_summary(spark: SparkSession, tables_dir: str, tables=MONEY_TABLES) -> DataFrame:
    """Minimum, maximum and mean of every money column."""
    return union_all([numeric_summary(read_table(spark, tables_dir, t), t) for t in tables])


def profile_top_values(spark: SparkSession, tables_dir: str, columns=TOP_VALUE_COLUMNS,
                       k: int = 5) -> DataFrame:
    """The five most frequent values of key columns with their share of rows."""
    return union_all([top_values(read_table(spark, tables_dir, t), t, c, k) for t, c in columns])


def _orphan_check(spark, tables_dir, fact_table, key, dim_table, dim_key):
    """Null and dangling keys of one fact column.

    Facts are first counted per key value, so only distinct keys meet the
    dimension; small fixed dimensions are broadcast after a size check.
    """
    per_key = read_table(spark, tables_dir, fact_table).groupBy(F.col(key).alias("k")).agg(
        F.count(F.lit(1)).alias("n"))
    dim = read_table(spark, tables_dir, dim_table).select(F.col(dim_key).alias("k")).distinct() \
        .withColumn("found", F.lit(True))
    if dim_table in SMALL_DIMENSIONS:
        dim = sized_broadcast(dim)
    joined = per_key.join(dim, "k", "left")
    orphan = F.col("k").isNotNull() & F.col("found").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    ).select(F.lit(fact_table).alias("fact_table"), F.lit(key).alias("key_column"),
             F.col("null_rows").cast("bigint"), F.col("orphan_rows").cast("bigint"),
             F.col("orphan_keys").cast("bigint"))


def orphan_fact_keys(spark: SparkSession, tables_dir: str, checks=DIMENSION_CHECKS) -> DataFrame:
    """Fact rows whose dimension keys are null or match no dimension row, per check."""
    return union_all([_orphan_check(spark, tables_dir, *c) for c in checks])


# Reference SQL (DuckDB) for the queries above.
def _sql_union(parts):
    return "\nUNION ALL\n".join(parts)


PROFILE_ROW_COUNTS_SQL = _sql_union(
    [f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in AUDIT_TABLES])

PROFILE_KEY_CARDINALITY_SQL = _sql_union(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
     f"count(DISTINCT {c}) AS distinct_values FROM {t}" for t, c in KEY_COLUMNS])

PROFILE_TOP_VALUES_SQL = _sql_union([f"""
SELECT * FROM (
  SELECT '{t}' AS table_name, '{c}' AS column_name,
         CAST(row_number() OVER (ORDER BY count(*) DESC, CAST({c} AS VARCHAR) NULLS FIRST) AS INTEGER) AS rank,
         CAST({c} AS VARCHAR) AS value, count(*) AS row_count,
         count(*) / (SELECT count(*) FROM {t}) AS share
  FROM {t} GROUP BY {c}) q WHERE rank <= 5""" for t, c in TOP_VALUE_COLUMNS])

ORPHAN_FACT_KEYS_SQL = _sql_union([f"""
SELECT '{f}' AS fact_table, '{k}' AS key_column,
       count(*) FILTER (WHERE f.{k} IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.{k} IS NOT NULL AND NOT EXISTS
                        (SELECT 1 FROM {d} WHERE {d}.{dk} = f.{k})) AS orphan_rows,
       count(DISTINCT f.{k}) FILTER (WHERE f.{k} IS NOT NULL AND NOT EXISTS
                        (SELECT 1 FROM {d} WHERE {d}.{dk} = f.{k})) AS orphan_keys
FROM {f} f""" for f, k, d, dk in DIMENSION_CHECKS])


def _columns(table):
    from trueup.sources.schemas import SCHEMAS
    return SCHEMAS[table].fields


PROFILE_NULL_ROWS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {' OR '.join(f'{f.name} IS NULL' for f in _columns(t))}) AS rows_with_null "
    f"FROM {t}" for t in AUDIT_TABLES])

PROFILE_COLUMN_NULLS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE regexp_matches({f.name}, '^[\\s\\v\\x85\\p{{Z}}]*$')) AS blank_count "
       if f.dataType.typeName() == "string" else "CAST(NULL AS BIGINT) AS blank_count ")
    + f"FROM {t}" for t in AUDIT_TABLES for f in _columns(t)])

PROFILE_NUMERIC_SUMMARY_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, min({f.name}) AS min_value, "
    f"max({f.name}) AS max_value, CAST(avg({f.name}) AS DOUBLE) AS mean_value FROM {t}"
    for t in MONEY_TABLES for f in _columns(t) if f.dataType.typeName().startswith("decimal")])
