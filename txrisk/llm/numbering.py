"""Skew-tolerant, gapless row numbering per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_salted_rank(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    priority: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``rank`` within each key, without sorting a whole key in one task.

    Rows are salted into buckets by a hash of ``id_cols``. A row's rank is its position in its
    bucket plus the sizes of the preceding buckets, so the order is arbitrary but deterministic
    for a given number of shuffle partitions. Rows with lower ``priority`` values come first. Keys
    must not be null, and ``df`` is read twice.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_cols = {"_lane": F.pmod(F.xxhash64(*id_cols), F.lit(num_salts))}
    bucket_cols = (
        bucket_cols if priority is None else {"_priority": priority, **bucket_cols}
    )
    salted = df.withColumns(bucket_cols)
    salted_keys = [*keys, *bucket_cols]

    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*bucket_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = salted.groupBy(*salted_keys).count()
    offsets = sizes.select(
        *salted_keys, F.zeroifnull(F.sum("count").over(preceding)).alias("_start")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(*salted_keys).orderBy(*id_cols)) - 1
    )
    ranked = salted.withColumn("_place", local_rank).join(offsets, salted_keys)
    return ranked.select(*df.columns, (F.col("_start") + F.col("_place")).alias("rank"))
