"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Inputs with more files than this are treated as large without checking their size.
_MAX_FILES_TO_LIST = 32


class Location:
    """A path on HDFS, an object store or a mounted disk, resolved with the session's config."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.file_system.makeQualified(self.path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self.file_system.getContentSummary(self.path).getLength()

    def visible_names(self) -> Iterator[str]:
        """List the directory, if it exists, excluding the hidden entries that Spark ignores."""
        entries = self.file_system.listStatus(self.path) if self.exists() else ()
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Count the directory entries that match a glob pattern."""
        return len(self.file_system.globStatus((self / pattern).path) or ())

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self.file_system.rename(self.path, target.path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        with self.creating() as staging:
            stream = self.file_system.create(staging.path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

    def create_parquet(self, writer: DataFrameWriter) -> None:
        """Create a Parquet directory that becomes visible only after the write completes."""
        with self.creating() as staging:
            writer.parquet(str(staging))

    @contextmanager
    def creating(self) -> Iterator["Location"]:
        """Yield a unique staging path and rename it to this path if the block succeeds."""
        staging = self._beside(f"draft_{uuid.uuid4().hex}")
        yield staging
        staging.move_to(self)

    def replace_parquet(self, writer: DataFrameWriter) -> None:
        """Write a new Parquet directory and swap it in. A failed write leaves this one intact.

        The old directory is archived under ``superseded`` rather than deleted.
        """
        self.finish_replacing()
        self._beside("next").create_parquet(writer)
        if self.exists():
            self._retire(self)
        self.finish_replacing()

    def finish_replacing(self) -> None:
        """Complete a swap interrupted between its renames, or abort one interrupted earlier."""
        replacement = self._beside("next")
        if replacement.exists() and self.exists():
            self._retire(replacement)
        elif replacement.exists():
            replacement.move_to(self)

    def superseded(self) -> "Location":
        return self._beside("superseded")

    def _retire(self, directory: "Location") -> None:
        self.superseded().make_folder()
        directory.move_to(self.superseded() / uuid.uuid4().hex)

    def _beside(self, suffix: str) -> "Location":
        """Return a hidden sibling path, which Spark's readers ignore."""
        parent, _, name = str(self).rpartition("/")
        return Location(self._spark, f"{parent}/.{name}.{suffix}")


def count_input_files(df: DataFrame) -> int:
    """Count input files in the JVM. ``inputFiles()`` would fetch their names one by one."""
    return 0 if df.isStreaming else len(df._jdf.inputFiles())


def get_input_bytes(df: DataFrame) -> int | None:
    """Return the total size of the input files, or None if there are none or too many."""
    if not 0 < count_input_files(df) <= _MAX_FILES_TO_LIST:
        return None
    return sum(
        Location(df.sparkSession, unquote(file)).size() for file in df.inputFiles()
    )
