"""Repartition inputs that have too few splits to use all cores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.sources.files import count_input_files, get_input_bytes

# The minimum on-disk bytes that justify a separate task, and the bytes per core at which an input
# has enough row groups to be read in parallel without repartitioning.
_MIN_BYTES_PER_TASK = 256 * 1024
_AMPLE_BYTES_PER_CORE = 12 * 1024 * 1024

# Spark rarely splits files below this input size, so there is no need to measure the splits.
_MIN_SPLIT_INPUT_BYTES = 16 * 1024 * 1024


def repartition_small_input(
    df: DataFrame, stored_as: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row processing.

    Spark reads a Parquet row group in one task, and a row group may hold a million rows. Large
    inputs are returned unchanged. For a stream, ``stored_as`` is a batch DataFrame of its files.
    """
    source_df = df if stored_as is None else stored_as
    input_bytes = get_input_bytes(source_df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if input_bytes is None or input_bytes >= num_cores * _AMPLE_BYTES_PER_CORE:
        return df
    num_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * _count_scan_tasks(source_df, input_bytes)
        else df
    )


def _count_scan_tasks(source_df: DataFrame, input_bytes: int) -> int:
    """Count the non-empty scan tasks, using the file count as an estimate for small inputs."""
    if input_bytes < _MIN_SPLIT_INPUT_BYTES:
        return count_input_files(source_df)
    return source_df.select(F.spark_partition_id()).distinct().count()
