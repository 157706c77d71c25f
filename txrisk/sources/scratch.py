"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Every executor can read that folder, so work that is stored there survives the loss of any of them.
Streams and ``iterate`` remove their intermediate results as they go, and commands when they end.
Any others may back a DataFrame that the caller still holds; they stay below
``txrisk/<application id>``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from txrisk.sources.files import Location

# Intermediate results tracked by the innermost cleanup scope.
_scoped_intermediates: ContextVar[list[Location] | None] = ContextVar(
    "made_in_block", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a directory, table or view name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the application's scratch directory."""
    return f"{_get_app_scratch_root(spark)}/{unique_name(label)}"


def remove_owned_folders(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Delete the ``folders`` owned by this application and return those that still exist."""
    scratch_prefix = f"{Location(spark, _get_app_scratch_root(spark))}/"
    locations = [Location(spark, folder) for folder in folders]
    _remove(
        [location for location in locations if str(location).startswith(scratch_prefix)]
    )
    return [str(location) for location in locations if location.exists()]


def _get_app_scratch_root(spark: SparkSession) -> str:
    """Return the running application's scratch root. This library owns everything under it."""
    return f"{shared_root(spark)}/txrisk/{spark.sparkContext.applicationId}"


def intermediate_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that any enclosing command, batch or iteration cleans up."""
    path = new_folder(spark, label)
    intermediates = _scoped_intermediates.get()
    if intermediates is not None:
        intermediates.append(Location(spark, path))
    return path


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Uses Parquet rather than ``checkpoint()`` so that downstream steps can prune columns
    and the optimizer plans their joins with the actual size instead of an estimate.
    """
    return write_and_read(rows, intermediate_folder(rows.sparkSession, label))


@contextmanager
def clearing_intermediates() -> Iterator[None]:
    """Delete the block's materialized results on exit. They must not be read afterwards."""
    with _track_intermediates() as intermediates:
        try:
            yield
        finally:
            _remove(intermediates)


def iterate(
    start: DataFrame, step: Callable[[DataFrame], DataFrame], label: str
) -> Iterator[DataFrame]:
    """Yield ``start``, ``step(start)`` and so on indefinitely, materializing each result.

    Only the latest result is readable: each one is deleted once the next is materialized.
    """
    with _track_intermediates() as intermediates:
        state = materialize(start, label)
    while True:
        yield state
        previous_intermediates = intermediates
        with _track_intermediates() as intermediates:
            state = materialize(step(state), label)
        _remove(previous_intermediates)


@contextmanager
def _track_intermediates() -> Iterator[list[Location]]:
    """Track the results a block materializes. Any enclosing scope cleans up those that remain."""
    intermediates: list[Location] = []
    token = _scoped_intermediates.set(intermediates)
    try:
        yield intermediates
    finally:
        _scoped_intermediates.reset(token)
        if (parent_intermediates := _scoped_intermediates.get()) is not None:
            parent_intermediates.extend(intermediates)


def _remove(locations: list[Location]) -> None:
    """Recursively delete scratch paths owned by this run. No other library code deletes files."""
    for location in locations:
        location.file_system.delete(location.path, True)
