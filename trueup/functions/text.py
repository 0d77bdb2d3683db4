"""Text helpers with explicit null rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_null_as_empty(*cols) -> Column:
    """Concatenate values as text, reading a null part as empty text.

    Spark's `concat` returns null when any part is null; key building in the
    staging feeds instead treats a missing part as empty.
    """
    return F.concat(*[F.coalesce(F.col(c).cast("string") if isinstance(c, str)
                                 else c.cast("string"), F.lit("")) for c in cols])


def truncate(col, n: int) -> Column:
    """First `n` characters of a string column (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, n)
