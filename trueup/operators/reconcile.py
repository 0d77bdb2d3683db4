"""Source-to-target reconciliation: pair two aggregated sides and keep the keys that disagree."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueup.functions.predicates import any_differs, any_gap_at_least


def reconcile(source: DataFrame, target: DataFrame, keys, measures,
              tolerance=None, prefer: str = "source", carry=(),
              only_differences: bool = True) -> DataFrame:
    """Full outer join of two prepared sides, keeping rows whose measures disagree.

    keys:      (output name, source column, target column) triples; rows pair
               when every key is equal. Equality is SQL `=`, so a null key never
               pairs and its rows stay one-sided.
    measures:  (source column, target column) pairs. Their values are carried
               through unchanged, so a missing side stays null.
    tolerance: None for an exact test (any difference, null read as 0), or a
               positive amount for an inclusive `|source - target| >= tolerance`.
    prefer:    which side's key value an output key takes when both exist.
    carry:     (output name, source column, target column) descriptive columns
               that are merged like keys but not joined on.
    only_differences: False returns every paired and unpaired row, untested.

    A side is not regrouped here: if a key repeats on one side, each of its rows
    pairs with the other side's row, as a SQL full join does. A one-sided row
    whose measures are all 0 or null never passes the test.
    """
    if tolerance is not None:
        tolerance = Decimal(str(tolerance))
    if tolerance is not None and tolerance <= 0:
        raise ValueError("tolerance must be positive; use None for an exact test")
    if prefer not in ("source", "target"):
        raise ValueError("prefer must be 'source' or 'target'")

    s_cols = [F.col(sc).alias(f"_s_{out}") for out, sc, _ in list(keys) + list(carry)]
    t_cols = [F.col(tc).alias(f"_t_{out}") for out, _, tc in list(keys) + list(carry)]
    s = source.select(*s_cols, *[F.col(sc) for sc, _ in measures])
    t = target.select(*t_cols, *[F.col(tc) for _, tc in measures])

    cond = reduce(lambda a, b: a & b,
                  [s[f"_s_{out}"] == t[f"_t_{out}"] for out, _, _ in keys])
    joined = s.join(t, cond, "full")

    pairs = [(F.col(sc), F.col(tc)) for sc, tc in measures]
    test = any_differs(pairs) if tolerance is None else any_gap_at_least(pairs, tolerance)

    def merged(out):
        first, second = ("_s_", "_t_") if prefer == "source" else ("_t_", "_s_")
        return F.coalesce(F.col(first + out), F.col(second + out)).alias(out)

    out_cols = [merged(out) for out, _, _ in list(keys) + list(carry)]
    measure_cols = [c for pair in measures for c in pair]
    if only_differences:
        joined = joined.where(test)
    return joined.select(*out_cols, *measure_cols)
