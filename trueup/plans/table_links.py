"""Finding out from the values alone how the tables of an undocumented data set join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trueup.operators.lineage import materialize
from trueup.sources import SCHEMAS, read_table

TABLES = ("claim_ledger", "premium_archive", "ceded_detail", "xol_premium", "xol_lob_map", "premium_facts", "claim_facts",
          "fee_facts", "claim_versions", "policy_dim", "aslob_dim", "coverage_dim", "xol_map_deliveries", "ceded_deliveries",
          "businesses", "reviews")
#: Share of a column's different values, in per cent, that a key column must hold.
LEAST_PERCENT = 90


def _kind(of: T.DataType) -> str | None:
    """Columns of one kind can refer to each other; others take no part."""
    return "integer" if isinstance(of, T.IntegralType) else "string" if isinstance(of, T.StringType) else None


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, kind, value and its number of rows, for every integer and string column."""
    def values(name: str, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(f.name).alias("column_name"), F.lit(_kind(f.dataType)).alias("kind"),
                          F.col(f"`{f.name}`").cast("string").alias("value")) for f in df.schema if _kind(f.dataType)]
        cells = F.explode(F.array(*cells)) if cells else F.lit(None).cast("struct<column_name:string,kind:string,value:string>")
        return df.select(F.lit(name).alias("table_name"), cells.alias("cell")).select("table_name", "cell.*")

    cells = reduce(DataFrame.unionByName, [values(name, df) for name, df in tables.items()])
    return (cells.where("value is not null").groupBy("table_name", "column_name", "kind", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def links(tables: dict[str, DataFrame], least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Columns whose different values occur, for `least_percent` per cent or more, in a key column of any table.

    A key column has values and none of them twice. Integers of any width are compared by value,
    strings exactly. orphan_rows are the rows whose value the key column lacks. Values are counted
    per column first, so a frequent one meets the key columns once for each column that has it.
    """
    values = materialize(column_values(tables))
    # one row for each column
    sizes = materialize(values.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.sum("n").alias("filled"), F.max("n").alias("most")))
    unique = F.broadcast(sizes.where("most = 1").select("table_name", "column_name"))
    keys = values.join(unique, ["table_name", "column_name"]).select(
        F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), "kind", "value")
    other = (F.col("key_table") != F.col("table_name")) | (F.col("key_column") != F.col("column_name"))
    found = (keys.join(values, ["kind", "value"]).where(other)
             .groupBy("key_table", "key_column", "table_name", "column_name")
             .agg(F.count(F.lit(1)).alias("found_values"), F.sum("n").alias("found_rows")))
    return (found.join(F.broadcast(sizes), ["table_name", "column_name"])
            .where(F.col("found_values") * 100 >= F.col("distinct_values") * least_percent)
            .select("key_table", "key_column", "table_name", "column_name", "distinct_values", "found_values",
                    (F.col("filled") - F.col("found_rows")).alias("orphan_rows")))


def discover_table_links(spark: SparkSession, tables_dir: str, tables: Sequence[str] = TABLES,
                         least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Which columns of the named tables refer to which key columns, as far as their values tell."""
    return links({name: read_table(spark, tables_dir, name) for name in tables}, least_percent)


# Reference SQL (DuckDB): the values of each column are counted by a query of their own.
_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS t, '{f.name}' AS c, '{_kind(f.dataType)}' AS kind, CAST({f.name} AS VARCHAR) AS value, count(*) AS n "
    f"FROM {name} WHERE {f.name} IS NOT NULL GROUP BY {f.name}"
    for name in TABLES for f in SCHEMAS[name] if _kind(f.dataType))
DISCOVER_TABLE_LINKS_SQL = f"""
WITH v AS MATERIALIZED ({_VALUES_SQL}),
sizes AS (SELECT t, c, count(*) AS d, sum(n) AS filled, max(n) AS most FROM v GROUP BY t, c)
SELECT k.t AS key_table, k.c AS key_column, v.t AS table_name, v.c AS column_name, CAST(s.d AS BIGINT) AS distinct_values,
       count(*) AS found_values, CAST(s.filled - sum(v.n) AS BIGINT) AS orphan_rows
FROM v AS k JOIN sizes AS u ON u.t = k.t AND u.c = k.c AND u.most = 1
JOIN v ON v.kind = k.kind AND v.value = k.value AND (v.t, v.c) <> (k.t, k.c)
JOIN sizes AS s ON s.t = v.t AND s.c = v.c
GROUP BY k.t, k.c, v.t, v.c, s.d, s.filled
HAVING count(*) >= {LEAST_PERCENT / 100} * s.d
"""
