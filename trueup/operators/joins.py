"""Join helpers: size-checked broadcast, existence joins, point-in-time joins and hot-key joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.operators.lineage import materialize

# Largest number of rows a side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast only after checking it has at most `max_rows` rows.

    Beyond the bound the frame is returned unchanged, so the planner falls back
    to a shuffled join (and adaptive execution may still broadcast it when the
    measured size allows). The count scans only what `df` reads; for a plain
    Parquet table that is the file footers.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def semi_join_on(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Keep rows of `df` whose `key` has a row in `dim` (null keys drop).

    Equal to an inner join when the dimension key is unique and the join adds
    no columns, but ships only the key and never multiplies rows.
    """
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias("_dim_key"))
    return df.join(keys, df[key] == keys["_dim_key"], "left_semi")


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, at,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       how: str = "inner") -> DataFrame:
    """Join each fact to the versions of its key in force at time `at`.

    A version applies when valid_from < at <= valid_to, so one that ends on
    `at` applies and one that starts on it does not. The join keeps the
    equality on `key`, so Spark can hash or sort on it and apply the range as a
    residual condition; gaps between versions drop facts and overlaps repeat
    them. `at` is a column of `facts` or a literal.
    """
    at_col = facts[at] if isinstance(at, str) else at
    v = versions.withColumnRenamed(key, "_version_key")
    cond = reduce(lambda a, b: a & b, [
        facts[key] == v["_version_key"],
        v[valid_from] < at_col,
        at_col <= v[valid_to],
    ])
    return facts.join(v, cond, how).drop("_version_key")


def _heavy_keys(df: DataFrame, key: str, parts: int, splits: str) -> DataFrame:
    """Keys of `df` holding more than 1/parts of its rows, with how many pieces to cut each into.

    Fewer than `parts` keys can pass, whatever the data, which bounds the result.
    """
    share = max(1, -(-df.count() // parts))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > share).select(
        key, F.ceil(F.col("_rows") / F.lit(share)).cast("int").alias(splits))


def skew_split_join(left: DataFrame, right: DataFrame, key: str,
                    parts: int | None = None) -> DataFrame:
    """Inner equi-join on `key` (keys unique on neither side) that spreads hot keys over many tasks.

    A key holding a large share of either side would put all of its pairs in
    one task. Keys holding more than 1/parts of a side's rows (parts defaults
    to the shuffle partitions) are found first; there are fewer than 2*parts
    of them, so their table is broadcast with a known bound. A hot key with
    a left pieces on the left and b on the right is joined as an a-by-b grid:
    each left row goes to piece hash(row) mod a and is copied to all b right
    pieces, and likewise for right rows, so every pair meets exactly once in
    one of a*b tasks. The piece is a hash of the whole row, so a recomputed
    task places rows the same way; rows should carry a unique column (an id)
    for the pieces to come out even. Other keys take a plain shuffled join.

    Returns `key`, then the other columns of `left`, then those of `right`;
    the two sides must not share other column names.
    """
    shared = (set(left.columns) & set(right.columns)) - {key}
    if shared:
        raise ValueError(f"columns on both sides besides the key: {sorted(shared)}")
    n = parts or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = materialize(
        _heavy_keys(left, key, n, "_a").join(_heavy_keys(right, key, n, "_b"), key, "full")
        .select(key, F.coalesce(F.col("_a"), F.lit(1)).alias("_a"),
                F.coalesce(F.col("_b"), F.lit(1)).alias("_b")))
    hot = F.broadcast(hot)

    def pieces(df: DataFrame, own: str, other: str) -> DataFrame:
        piece = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col(own)).cast("int")
        return (df.join(hot, key, "inner")
                .withColumn(f"{own}_p", piece)
                .withColumn(f"{other}_p", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .drop("_a", "_b"))

    columns = [key] + [c for c in left.columns if c != key] + [c for c in right.columns if c != key]
    grid = pieces(left, "_a", "_b").join(pieces(right, "_b", "_a"), [key, "_a_p", "_b_p"])
    rest = left.join(hot, key, "left_anti").join(right.join(hot, key, "left_anti"), key)
    return rest.select(*columns).unionByName(grid.select(*columns))
