"""Count, mean and variance as a single running aggregate.

Partial aggregates are merged using their means and squared deviations (Chan, Golub and LeVeque,
1979). Sums of squares would suffer catastrophic cancellation for large, nearly equal amounts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.operators.running import MergeableAggregate, WindowApplier


def _moments_struct(count: Column, mean: Column, squared_deviations: Column) -> Column:
    fields = count.alias("n"), mean.alias("mean"), squared_deviations.alias("m2")
    return F.when(count > 0, F.struct(*fields))


def _aggregate_values(value: Column, over: WindowApplier) -> Column:
    count = over(F.count(value))
    return _moments_struct(count, over(F.avg(value)), over(F.var_pop(value)) * count)


def _merge_partials(part: Column, over: WindowApplier) -> Column:
    # Compute deltas from the first partial aggregate's mean, which is close to all the other means.
    reference_mean = F.coalesce(
        over(F.first(part["mean"], ignorenulls=True)), part["mean"]
    )
    delta = part["mean"] - reference_mean
    count = over(F.sum(part["n"]))
    mean_shift = over(F.sum(part["n"] * delta)) / count
    reference_m2 = over(F.sum(part["m2"] + part["n"] * delta * delta))
    return _moments_struct(
        count,
        reference_mean + mean_shift,
        reference_m2 - count * mean_shift * mean_shift,
    )


def _merge_pair(a: Column, b: Column) -> Column:
    count = a["n"] + b["n"]
    delta = b["mean"] - a["mean"]
    mean_shift = delta * (b["n"] / count)
    merged = _moments_struct(
        count, a["mean"] + mean_shift, a["m2"] + b["m2"] + delta * mean_shift * a["n"]
    )
    return F.coalesce(merged, a, b)


# Produces a struct of ``n``, ``mean`` and ``m2`` (the sum of squared deviations from the mean).
MOMENTS = MergeableAggregate(_aggregate_values, _merge_partials, _merge_pair)


def sample_stddev(moments: Column) -> Column:
    """Return the sample standard deviation (n - 1), or null for fewer than two values."""
    return F.sqrt(F.try_divide(moments["m2"], moments["n"] - 1))
