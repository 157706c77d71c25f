"""Helpers for running vectorised Python text functions in Spark tasks, in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.corpus import sanitized_text
from txrisk.session import session_settings
from txrisk.sources.files import Location
from txrisk.sources.scratch import new_folder

# Intermediate arrays are many times larger than the input text, so batches are processed in chunks.
CHUNK_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the Python workers so they can import it without installing it."""
    _add_library_archive(spark.sparkContext.applicationId)


@cache
def _add_library_archive(application_id: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    archive_location = Location(spark, f"{new_folder(spark, 'library')}.zip")
    archive_location.create_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(str(archive_location))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps Arrow batches at a few chunks to limit memory use.
    Spark holds each batch off-heap, and the Python worker holds two more copies."""
    return session_settings(spark, {_BATCH_BYTES_SETTING: str(4 * CHUNK_BYTES)})


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, exceeding ``chunk_bytes`` only by their last text."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = lengths_to_bounds(lengths)[:-1] // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def text_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF that returns one value per row."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
        )

    distribute_library(spark)
    return F.arrow_udf(process_batch, result_type)(sanitized_text())


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map ``func`` over chunks of ``df``. The ``text`` passed to ``func`` is never null."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], chunk_bytes):
                yield from pa.table(func(batch[chunk])).to_batches()
                # Workers are reused across tasks, and the pools would otherwise retain peak memory.
                pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    distribute_library(df.sparkSession)
    return df.withColumn("text", sanitized_text()).mapInArrow(process_partition, schema)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 value offsets."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive ``bounds``."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert n run lengths to n + 1 cumulative offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the n + 1 offsets that delimit the n runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    bounds = run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], bounds[1:] - bounds[:-1]


def count_repeated_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``value_counts`` for duplicated values, without allocating counts for singletons."""
    sorted_values = np.sort(values)
    duplicates, repeats = value_counts(
        sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    )
    return duplicates, repeats + 1
