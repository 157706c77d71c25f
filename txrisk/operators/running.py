"""Skew-resistant running aggregates per key.

``Window.partitionBy(user)`` sorts all rows of a user in one task. Here a hot key's rows are
range-partitioned into slices of similar size. The window runs within each slice, and the other
slices' contributions come from a carryover table with one row per slice. All other keys have a
single slice, so the data is still shuffled only once, and the result matches a plain window.

    with_running_aggregates(payments, ["user_id"], ["micros"], spent_so_far=through(SUM, "amount"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txrisk.operators.skew import (
    SAMPLES_PER_SLICE,
    join_on,
    get_max_slices,
    sample_for_slicing,
)
from txrisk.sources.scratch import materialize

# Applies a window to an aggregate expression, or returns it unchanged for use in a groupBy.
WindowApplier = Callable[[Column], Column]


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged. Null represents an empty input."""

    of_values: Callable[[Column, WindowApplier], Column]
    of_parts: Callable[[Column, WindowApplier], Column]
    of_two: Callable[[Column, Column], Column]


def _make_self_merging_aggregate(
    agg_func: Callable[[Column], Column], merge_func
) -> MergeableAggregate:
    def aggregate(value: Column, apply_window: WindowApplier) -> Column:
        return apply_window(agg_func(value))

    return MergeableAggregate(aggregate, aggregate, merge_func)


SUM = _make_self_merging_aggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b))
MIN = _make_self_merging_aggregate(F.min, F.least)
MAX = _make_self_merging_aggregate(F.max, F.greatest)


class WindowFrame(Enum):
    """The rows of a key that an aggregate covers, relative to the current row in sort order."""

    BEFORE = "strictly earlier"
    THROUGH = "earlier or tied"
    FROM = "later or tied"
    AFTER = "strictly later"
    ALL = "all"

    @property
    def holds_ties(self) -> bool:
        return self not in (WindowFrame.BEFORE, WindowFrame.AFTER)

    def window(
        self, partition_cols: Sequence[str], order_cols: Sequence[str], may_tie: bool
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols)
        if self is WindowFrame.ALL:
            return window
        # Spark recomputes a shrinking frame for every row, so sort descending to look ahead.
        descending = self in (WindowFrame.FROM, WindowFrame.AFTER)
        window = window.orderBy(
            *(F.desc(name) if descending else F.asc(name) for name in order_cols)
        )
        between = window.rangeBetween if may_tie else window.rowsBetween
        return between(
            Window.unboundedPreceding, Window.currentRow if self.holds_ties else -1
        )


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate's window frame, aggregate function and input column."""

    frame: WindowFrame
    fold: MergeableAggregate
    value: Column | str

    @property
    def column(self) -> Column:
        return F.col(self.value) if isinstance(self.value, str) else self.value


def before(fold: MergeableAggregate, value: Column | str) -> RunningAggregate:
    return RunningAggregate(WindowFrame.BEFORE, fold, value)


def through(fold: MergeableAggregate, value: Column | str) -> RunningAggregate:
    return RunningAggregate(WindowFrame.THROUGH, fold, value)


def from_here(fold: MergeableAggregate, value: Column | str) -> RunningAggregate:
    return RunningAggregate(WindowFrame.FROM, fold, value)


def after(fold: MergeableAggregate, value: Column | str) -> RunningAggregate:
    return RunningAggregate(WindowFrame.AFTER, fold, value)


def overall(fold: MergeableAggregate, value: Column | str) -> RunningAggregate:
    return RunningAggregate(WindowFrame.ALL, fold, value)


def running_row_count() -> RunningAggregate:
    """Return a 1-based running row count per key. Tied rows all get their highest row number."""
    return through(SUM, F.lit(1))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    /,
    sample_from: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed per key in ascending ``order_cols`` order.

    Order columns must not be null. Ties are allowed when ordering by a single bigint column; any
    other ordering must be unique within a key. ``rows`` is read more than once. If it is expensive
    to compute, pass a cheaper DataFrame with similarly distributed key and order columns as
    ``sample_from``.
    """
    may_tie = len(order_cols) == 1 and dict(rows.dtypes)[order_cols[0]] == "bigint"
    boundaries = _find_slice_boundaries(
        rows if sample_from is None else sample_from, keys, order_cols
    )

    def aggregate_over(
        partition_cols: Sequence[str], aggregate: RunningAggregate, value: Column
    ) -> Column:
        window = aggregate.frame.window(partition_cols, order_cols, may_tie)
        return aggregate.fold.of_values(value, lambda expr: expr.over(window))

    if boundaries is None:
        return rows.withColumns(
            {
                name: aggregate_over(keys, agg, agg.column)
                for name, agg in aggregates.items()
            }
        )

    sliced_df = _assign_slices(rows, keys, order_cols, boundaries)
    # Rows equal to a boundary all get the same result, entirely from the carryover table. They need
    # not share a window partition, so even a very large tie stays distributed by input partition.
    is_on_boundary = F.col("_slice") % 2 == 1
    salt = F.when(
        is_on_boundary, F.spark_partition_id() % get_max_slices(rows.sparkSession)
    ).otherwise(0)
    partition_cols = [*keys, "_slice", "_lane"]
    partial_df = sliced_df.withColumn("_lane", salt).withColumns(
        {
            name: aggregate_over(
                partition_cols, agg, F.when(~is_on_boundary, agg.column)
            )
            for name, agg in aggregates.items()
        }
    )
    # Spark pushes the semi join down towards the scan, so this pass processes only hot-key rows.
    hot_rows_df = _assign_slices(
        join_on(rows, boundaries.table, keys, "semi"), keys, order_cols, boundaries
    )
    carryover_df = F.broadcast(_compute_slice_carryover(hot_rows_df, keys, aggregates))
    merged_cols = {
        name: agg.fold.of_two(F.col(f"_carried_{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    joined_df = join_on(partial_df, carryover_df, [*keys, "_slice"], "left")
    return joined_df.withColumns(merged_cols).select(*rows.columns, *aggregates)


def _sort_key(order_cols: Sequence[str]) -> Column:
    return F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Each hot key's sorted boundaries in ``_cuts``, and the length of the longest such array.

    There are about ``get_max_slices()`` boundaries in total, so both this table and the carryover
    table can be broadcast at any scale.
    """

    table: DataFrame
    longest: int


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> _SliceBoundaries | None:
    """Estimate slice boundaries for hot keys from a sample. Return None if no key is hot."""
    sample_df = sample_for_slicing(
        rows.select(*keys, _sort_key(order_cols).alias("_cut"))
    )
    sample_df = materialize(sample_df, "sample")
    sample_size, max_key_count = (
        sample_df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    if (max_key_count or 0) < 2 * SAMPLES_PER_SLICE:
        return None
    # Downsample to a size independent of the input, so a key's sample can be sorted in one task.
    target_size = SAMPLES_PER_SLICE * get_max_slices(rows.sparkSession)
    downsampled_df = sample_df.sample(min(1.0, target_size / sample_size), seed=2)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
    split_points_df = downsampled_df.withColumn("_number", row_number).filter(
        F.col("_number") % SAMPLES_PER_SLICE == 0
    )
    grouped_df = split_points_df.groupBy(*keys).agg(
        F.sort_array(F.collect_set("_cut")).alias("_cuts")
    )
    boundaries_df = materialize(grouped_df, "cuts")
    max_boundaries = boundaries_df.agg(F.max(F.size("_cuts"))).first()[0]
    return (
        _SliceBoundaries(F.broadcast(boundaries_df), max_boundaries)
        if max_boundaries
        else None
    )


def _assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    boundaries: _SliceBoundaries,
) -> DataFrame:
    """Assign each row a slice id: 2n between boundaries n-1 and n, and 2n+1 on boundary n."""
    sort_key = _sort_key(order_cols)
    boundary_index = F.col("_passed")
    indexed_df = join_on(rows, boundaries.table, keys, "left").withColumn(
        "_passed", F.lit(0)
    )
    # Unroll the binary search so that it stays inside whole-stage code generation.
    for bit in reversed(range(boundaries.longest.bit_length())):
        is_past_boundary = F.get("_cuts", boundary_index + (2**bit - 1)) < sort_key
        indexed_df = indexed_df.withColumn(
            "_passed",
            F.when(is_past_boundary, boundary_index + 2**bit).otherwise(boundary_index),
        )
    is_on_boundary = F.get("_cuts", boundary_index).eqNullSafe(sort_key)
    return indexed_df.select(
        *rows.columns, (2 * boundary_index + is_on_boundary.cast("int")).alias("_slice")
    )


def _compute_slice_carryover(
    hot_rows_df: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a hot key, compute the partial aggregates not covered by its own window."""
    slice_totals_df = hot_rows_df.groupBy(*keys, "_slice").agg(
        *(
            agg.fold.of_values(agg.column, lambda expr: expr).alias(name)
            for name, agg in aggregates.items()
        )
    )

    def merge_slice_totals(name: str, frame: WindowFrame) -> Column:
        window = frame.window(keys, ["_slice"], may_tie=False)
        return aggregates[name].fold.of_parts(
            F.col(name), lambda expr: expr.over(window)
        )

    def build_carryover(name: str, aggregate: RunningAggregate) -> Column:
        frame = aggregate.frame
        merge_func = aggregate.fold.of_two
        if frame is WindowFrame.ALL:
            carryover = merge_func(
                merge_slice_totals(name, WindowFrame.BEFORE),
                merge_slice_totals(name, WindowFrame.AFTER),
            )
        elif frame in (WindowFrame.BEFORE, WindowFrame.THROUGH):
            carryover = merge_slice_totals(name, WindowFrame.BEFORE)
        else:
            carryover = merge_slice_totals(name, WindowFrame.AFTER)
        if not frame.holds_ties:
            return carryover
        return merge_func(carryover, F.when(F.col("_slice") % 2 == 1, F.col(name)))

    carryover_cols = (
        build_carryover(name, agg).alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    )
    return slice_totals_df.select(*keys, "_slice", *carryover_cols)
