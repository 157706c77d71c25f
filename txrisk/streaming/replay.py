"""Replay stored datasets as streams, to backfill a live table from history."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.lookups import lookup_join
from txrisk.operators.spreading import repartition_small_input
from txrisk.sources.datasets import dataset_path, load
from txrisk.sources.files import Location, count_input_files
from txrisk.sources.scratch import new_folder, write_and_read
from txrisk.sources.topics import stream_parquet
from txrisk.streaming.runner import StreamRun

_MAX_FILES_PER_CORE = 4

# Each state partition commits its own files in every batch, so nearly empty ones only add overhead.
_MIN_ROWS_PER_STATE_PARTITION = 15_000
_MAX_ROWS_PER_STATE_PARTITION = 20_000_000

# A failure reprocesses a whole offset range, so cap the records per core in each range.
_MAX_BATCH_RECORDS_PER_CORE = 2_000_000


def replay_dataset(
    spark: SparkSession, data_dir: str, name: str, min_batches: int = 1
) -> DataFrame:
    """Stream an entire dataset, in no particular order, in micro-batches sized for the cluster.

    Files are read in place, unless there are fewer than ``min_batches`` and the data has to be
    repartitioned first.
    """
    path = dataset_path(data_dir, name)
    df = load(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if count_input_files(df) < min_batches:
        path = new_folder(spark, "replay")
        df = write_and_read(df.repartition(min_batches * cores), path)
    files_per_batch = min(
        count_input_files(df) // min_batches, _MAX_FILES_PER_CORE * cores
    )
    return repartition_small_input(
        stream_parquet(spark, path, df.schema, max(1, files_per_batch)), stored_as=df
    )


def replay_by_offset(records: DataFrame, min_batches: int) -> Iterator[DataFrame]:
    """Replay a topic in offset order, yielding a stream over the same source after each new range.

    Exported files may not be in offset order, so each partition's offsets are split into ranges
    that are added to the source in ascending order. Let the stream catch up before advancing the
    iterator.
    """
    spark = records.sparkSession
    offset = F.col("record_offset")
    max_batch_size = _MAX_BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
    num_batches = max(min_batches, records.count() // max_batch_size + 1)
    bound_aggs = F.min(offset).alias("low"), F.max(offset).alias("high")
    offset_bounds = records.groupBy("partition_id").agg(*bound_aggs)
    range_id = F.expr(
        f"(record_offset - low) DIV ((high - low) DIV {num_batches} + 1)"
    ).alias("range")
    staging_dir, source_dir = (
        Location(spark, new_folder(spark, name)) for name in ("ranges", "feed")
    )
    with_range = lookup_join(records, offset_bounds, ["partition_id"]).select(
        *records.columns, range_id
    )
    with_range.write.partitionBy("range").parquet(str(staging_dir))

    source_dir.make_folder()
    for batch_number in range(num_batches):
        if (staging_dir / f"range={batch_number}").exists():
            (staging_dir / f"range={batch_number}").move_to(
                source_dir / str(batch_number)
            )
            yield stream_parquet(spark, f"{source_dir}/*", records.schema)


def create_replay_run(spark: SparkSession, data_dir: str, name: str) -> StreamRun:
    """Create a run with a new checkpoint and state partitions sized for the dataset.

    Unlike a live stream, a replay has a known bound on its state size. It uses one state partition
    per core unless that would make the partitions too small or too large.
    """
    row_count = load(spark, data_dir, name).count()
    cores = spark.sparkContext.defaultParallelism
    min_partitions = row_count // _MAX_ROWS_PER_STATE_PARTITION + 1
    max_partitions = row_count // _MIN_ROWS_PER_STATE_PARTITION
    num_partitions = max(min_partitions, min(cores, max_partitions))
    return StreamRun(new_folder(spark, "checkpoint"), state_partitions=num_partitions)
