"""Aggregates over the trailing window ``(t - length, t]`` of every row.

A sliding SQL frame is re-added for every row, which is quadratic for a busy key. Both operators
here turn it into running sums, which take linear time and can be sliced.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.times import floor_to
from txrisk.operators.running import SUM, after, with_running_aggregates, through


def with_trailing_counts(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    counts: Mapping[str, int],
    distinct: Mapping[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Add counts of rows (name: length) and of distinct non-null values (name: (column, length)).

    Whatever is counted adds 1 when it enters the window and takes 1 away when it leaves.
    """
    distinct = distinct or {}
    delay = F.col("_delay")
    changes = _with_delayed_copies(
        rows, keys, time, sorted(set(counts.values()))
    ).withColumns(
        {
            f"_change_{name}": F.when(delay == 0, 1).when(delay == length, -1)
            for name, length in counts.items()
        }
    )
    sample_from = changes
    for name, (column, length) in distinct.items():
        presence = _compute_distinct_deltas(rows, keys, time, column, length)
        presence = presence.withColumnRenamed("_change", f"_change_{name}")
        changes = changes.unionByName(presence, allowMissingColumns=True)

    totals = {name: through(SUM, f"_change_{name}") for name in [*counts, *distinct]}
    counted = with_running_aggregates(
        changes, keys, ["_at"], sample_from, **totals
    ).filter(delay == 0)
    return counted.select(
        *rows.columns, *(F.coalesce(n, F.lit(0)).alias(n) for n in totals)
    )


def with_trailing_sum(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, length: int, name: str
) -> DataFrame:
    """Add the sum of ``value`` over the trailing window.

    Nothing is ever subtracted, so a huge amount leaves no rounding error behind once it has left
    the window. With the clock cut into periods of the window's length, a window is the end of
    the previous period plus the start of the current one.
    """
    is_own = F.col("_delay") == 0
    both = _with_delayed_copies(rows, [*keys, value], time, [length])
    both = both.withColumn("_period", floor_to(F.col("_at"), length))
    summed = with_running_aggregates(
        both,
        [*keys, "_period"],
        ["_at"],
        _current=through(SUM, F.when(is_own, F.col(value))),
        _previous=after(SUM, F.when(~is_own, F.col(value))),
    )
    total = SUM.of_two(F.col("_previous"), F.col("_current"))
    return summed.filter(is_own).select(*rows.columns, total.alias(name))


def _with_delayed_copies(
    rows: DataFrame, echoed: Sequence[str], time: str, delays: Sequence[int]
) -> DataFrame:
    """Each row at its own time ``_at``, and its ``echoed`` columns again after each ``_delay``."""
    all_delays = F.array(*(F.lit(delay).cast("bigint") for delay in [0, *delays]))
    delay = F.col("_delay")

    def kept(name: str) -> Column:
        return (
            F.col(name)
            if name in echoed
            else F.when(delay == 0, F.col(name)).alias(name)
        )

    return rows.withColumn("_delay", F.explode(all_delays)).select(
        *map(kept, rows.columns), delay, (F.unix_micros(time) + delay).alias("_at")
    )


def _compute_distinct_deltas(
    rows: DataFrame, keys: Sequence[str], time: str, column: str, length: int
) -> DataFrame:
    """+1 when a value enters a key's window and -1 when its last occurrence has left.

    Within one period of the window's length, only a value's first arrival and last expiry can
    change its presence, and neither does if the arrival comes first.
    """
    present = rows.filter(F.col(column).isNotNull()).select(*keys, column, time)
    at = F.col("_at")
    is_arrival = F.col("_delay") == 0
    periods = (
        _with_delayed_copies(present, [*keys, column], time, [length])
        .groupBy(*keys, column, floor_to(at, length))
        .agg(
            F.min(F.when(is_arrival, at)).alias("_arrival"),
            F.max(F.when(~is_arrival, at)).alias("_expiry"),
        )
    )
    interrupted = F.coalesce(F.col("_expiry") <= F.col("_arrival"), F.lit(True))
    changes = F.array(
        F.struct(F.col("_expiry").alias("_at"), F.lit(-1).alias("_change")),
        F.struct(F.col("_arrival").alias("_at"), F.lit(1).alias("_change")),
    )
    return (
        periods.filter(interrupted)
        .select(*keys, F.inline(changes))
        .filter(at.isNotNull())
    )
