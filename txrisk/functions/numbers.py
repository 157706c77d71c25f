"""Column expressions for validating and rounding amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null.

    Spark orders NaN above infinity, so one comparison rules out both.
    """
    magnitude = F.abs(column)
    return magnitude.isNotNull() & (magnitude < float("inf"))


def round_money(column: Column | str) -> Column:
    """Round half-up to two decimals; NaN and infinity pass through."""
    return F.round(column, 2)
