"""Row predicates used to decide which reconciled keys to report."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(Decimal("0")))


def any_differs(pairs) -> Column:
    """True when any (source, target) pair differs, reading null as 0."""
    tests = [_zero_if_null(s) != _zero_if_null(t) for s, t in pairs]
    return reduce(lambda a, b: a | b, tests)


def any_gap_at_least(pairs, tolerance) -> Column:
    """True when any pair differs by `tolerance` or more, reading null as 0.

    The test is inclusive: with tolerance 0.5 a gap of 0.50 is reported and
    0.49 is not. `tolerance` may be a Decimal or a Column.
    """
    tol = tolerance if isinstance(tolerance, Column) else F.lit(Decimal(str(tolerance)))
    tests = [F.abs(_zero_if_null(s) - _zero_if_null(t)) >= tol for s, t in pairs]
    return reduce(lambda a, b: a | b, tests)


def max_gap(pairs) -> Column:
    """Largest absolute difference over the pairs, reading null as 0."""
    gaps = [F.abs(_zero_if_null(s) - _zero_if_null(t)) for s, t in pairs]
    return F.greatest(*gaps) if len(gaps) > 1 else gaps[0]


def any_nonzero(cols) -> Column:
    """True when any value is non-null and non-zero (a null is not non-zero)."""
    tests = [F.coalesce(c != 0, F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, tests)


def any_null(cols) -> Column:
    """True when any of the columns is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() if isinstance(c, str)
                                       else c.isNull() for c in cols])
