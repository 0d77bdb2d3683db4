"""Money arithmetic kept in decimals end to end.

Amounts are decimal(19,4). Sums are widened to decimal(38,4) so that totals
over very large tables do not overflow, and no value ever passes through a
binary float.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from trueup.sources.schemas import MONEY, MONEY_TOTAL

def zero() -> Column:
    """Money zero, decimal(19,4)."""
    return F.lit(Decimal("0")).cast(MONEY)


def money_total(col: Column) -> Column:
    """Cast a money expression to the decimal(38,4) used for totals."""
    return col.cast(MONEY_TOTAL)


def money_sum(col) -> Column:
    """SUM of a money expression, ignoring nulls, as decimal(38,4).

    Null when no row contributes a non-null value, like SQL SUM.
    """
    return money_total(F.sum(col))
