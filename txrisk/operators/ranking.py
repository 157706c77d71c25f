"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    The filter must apply directly to a single ``row_number``. Only then does Spark limit each map
    task's output to ``n`` rows per key before the shuffle, which prevents skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
