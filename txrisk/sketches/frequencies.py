"""Approximate quantiles and heavy hitters in a single pass with bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.times import utc_date
from txrisk.operators.parsing import filter_with_event_time

_PERCENTILES = {"p50_amount": 0.5, "p95_amount": 0.95, "p99_amount": 0.99}

# A frequent-items sketch tracking n items has a count error of at most about factor * rows / n.
_SKETCH_ERROR_FACTOR = 3
# Partial sketches are first merged into this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def daily_amount_quantiles(
    payments: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate daily amount percentiles per currency.

    Each estimate is an observed amount within ``rank_error`` of the true rank.
    """
    valid_payments = filter_with_event_time(payments.filter(is_finite("amount")))
    estimates = F.percentile_approx(
        "amount", list(_PERCENTILES.values()), round(1 / rank_error)
    )
    daily_stats = valid_payments.groupBy(
        "currency", utc_date("event_time").alias("event_date")
    ).agg(F.count("*").alias("transaction_count"), estimates.alias("estimates"))
    percentile_columns = {
        name: F.col("estimates")[index] for index, name in enumerate(_PERCENTILES)
    }
    return daily_stats.withColumns(percentile_columns).drop("estimates")


def hot_keys(
    payments: DataFrame,
    fields: Sequence[str] = ("user_id", "merchant_id", "ip_address"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find all non-null values of the string ``fields`` present in at least ``min_share`` of rows.

    The count error is at most a tenth of that share, so values within that margin may be included.
    """
    max_error = min_share / 10
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error)) + 1

    bucketed = payments.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
    sketches = bucketed.groupBy("_group").agg(
        F.count("*").alias("_rows"),
        *(
            F.expr(f"approx_top_k_accumulate(`{name}`, {max_items_tracked})").alias(
                name
            )
            for name in fields
        ),
    )
    merged = (
        sketches.unpivot("_rows", list(fields), "field_name", "sketch")
        .groupBy("field_name")
        .agg(
            F.sum("_rows").alias("_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    value_counts = merged.select(
        "_rows", "field_name", top_items.alias("field_value", "approx_count")
    )
    is_hot = F.col("approx_count") >= (min_share - max_error) * F.col("_rows")
    return value_counts.filter(F.col("field_value").isNotNull() & is_hot).drop("_rows")
