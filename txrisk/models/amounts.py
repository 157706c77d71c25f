"""Standardize payment amounts so they are comparable across currencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.contract import has_valid_amount

_MAX_Z_SCORE = 6.0


def _log_amount() -> Column:
    return F.when(has_valid_amount(), F.log("amount"))


def compute_amount_stats(payments: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of log amounts per currency.

    The log scale is used because amounts are roughly log-normal.
    """
    return payments.groupBy("currency").agg(
        F.avg(_log_amount()).alias("log_mean"),
        F.stddev_pop(_log_amount()).alias("log_spread"),
    )


def amount_z_score() -> Column:
    """Return the clipped z-score of the log amount within its currency, or 0 if undefined.

    Requires the columns produced by ``compute_amount_stats``.
    """
    raw_z_score = F.try_divide(_log_amount() - F.col("log_mean"), F.col("log_spread"))
    z_score = F.coalesce(raw_z_score, F.lit(0.0))
    return F.greatest(F.least(z_score, F.lit(_MAX_Z_SCORE)), F.lit(-_MAX_Z_SCORE))
