"""Tables with atomic replace and merge.

``CatalogTable`` delegates to a table format such as Iceberg or Delta, and is preferred for large,
frequently updated tables. ``ParquetTable`` is a pointer to plain Parquet directories, for
clusters without such a format, where Spark's own overwrite would delete the old files first.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.operators.lookups import Lookup, estimate_broadcast_bytes
from txrisk.operators.skew import join_on
from txrisk.sources.files import Location
from txrisk.sources.scratch import materialize, unique_name

# Size limit for the keys upserted since the snapshot, because every reader broadcasts them.
MAX_NEWER_KEY_BYTES = 64 * 1024 * 1024


class SchemaMismatch(ValueError):
    """Raised when incoming column names or types do not match the target table's."""


def require_same_schema(rows: DataFrame, table_dtypes: Sequence[Sequence[str]]) -> None:
    """Raise ``SchemaMismatch`` if column names or types differ from a table's ``dtypes``."""
    if dict(rows.dtypes) != dict(table_dtypes):
        raise SchemaMismatch(
            f"the table has {dict(table_dtypes)}, the rows {dict(rows.dtypes)}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


def _build_merge_condition(keys: Sequence[str], target: str = "stored") -> str:
    return " AND ".join(
        f"{target}.{key} <=> changes.{key}" for key in map(_quote_identifier, keys)
    )


def _flag_deletions(rows: DataFrame, deleted: Column | None) -> DataFrame:
    return rows.withColumn("_deleted", F.lit(False) if deleted is None else deleted)


class CatalogTable:
    """A catalog table that supports atomic replace and ``MERGE INTO``, such as Iceberg or Delta."""

    def __init__(
        self, spark: SparkSession, name: str, keys: Sequence[str], provider: str
    ):
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self.provider = provider

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current version, or time travel to an earlier one (a snapshot id in Iceberg)."""
        if version is None:
            return self.spark.table(self.name)
        return self.spark.read.option("versionAsOf", version).table(self.name)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.spark.catalog.createTable(
                self.name, source=self.provider, schema=schema
            )

    def replace(self, rows: DataFrame) -> None:
        """Create the table, or replace all of its rows."""
        rows.writeTo(self.name).using(self.provider).createOrReplace()

    def merge(
        self,
        rows: DataFrame,
        deleted: Column | None = None,
        *,
        matched: DataFrame | None = None,
    ) -> None:
        """Upsert rows, which must be unique by key, and delete the keys where ``deleted`` is true.

        ``matched`` is ignored because the table format finds the existing keys itself.
        """
        require_same_schema(rows, self.read().dtypes)
        assignments = {
            name: F.col(f"changes.{_quote_identifier(name)}") for name in rows.columns
        }
        target = _quote_qualified_name(self.name)
        changes = _flag_deletions(rows, deleted).alias("changes")
        merge = changes.mergeInto(
            target, F.expr(_build_merge_condition(self.keys, target))
        )
        merge = (
            merge.whenMatched(F.col("_deleted"))
            .delete()
            .whenMatched()
            .update(assignments)
        )
        merge.whenNotMatched(~F.col("_deleted")).insert(assignments).merge()


@dataclass(frozen=True)
class _Version:
    """Table version metadata. ``parts`` holds a snapshot and, after merges, a delta of upserts."""

    types: list[tuple[str, str]]
    parts: Sequence[str] = ()
    batch_id: str | None = None
    newer_key_bytes: int = 0

    def rows_sql(self, relations: Sequence[str], keys: Sequence[str]) -> str:
        """Build SQL, usable as a view, for the latest row per key, given one relation per part."""
        if not relations:
            nulls = (
                f"CAST(NULL AS {dtype}) AS {_quote_identifier(name)}"
                for name, dtype in self.types
            )
            return f"SELECT {', '.join(nulls)} WHERE false"
        columns = _format_column_list([name for name, _ in self.types])
        if len(relations) == 1:
            return f"SELECT {columns} FROM {relations[0]}"
        snapshot, delta = relations
        return f"""
            SELECT /*+ BROADCAST(changes) */ {columns}
            FROM {snapshot} AS stored ANTI JOIN {delta} AS changes ON {_build_merge_condition(keys)}
            UNION ALL
            SELECT {columns} FROM {delta}"""


class ParquetTable:
    """A versioned Parquet table. Each commit adds data files and then one small version file.

    Partial writes are never visible, and earlier versions stay readable. Upserts are stored as a
    merge-on-read delta while their keys can be broadcast, so reads never shuffle; larger deltas
    and deletes rewrite the table. If ``name`` is given, a view tracks the current version; it is
    stored in the catalog unless ``temporary`` is set. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        name: str | None = None,
        temporary: bool = False,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.name = name
        self._temporary = temporary
        self._folder = Location(spark, folder)
        self._latest_seen = 0

    def latest_version(self) -> int:
        """Return the latest version number, starting at 1, or 0 if the table was never written.

        Streams commit one version per batch, so this uses exponential search instead of listing.
        """
        step = 1
        while step:
            if self._version_file(self._latest_seen + step).exists():
                self._latest_seen += step
                step *= 2
            else:
                step //= 2
        return self._latest_seen

    def exists(self) -> bool:
        return self.latest_version() > 0

    def has_batch(self, batch_id: str) -> bool:
        """Return True if ``batch_id`` is the last committed micro-batch, as it is on a replay."""
        return self.exists() and self._version().batch_id == batch_id

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current or an earlier version. Later writes don't change the result."""
        metadata = self._version(version)
        parts = {
            f"part_{n}": self._read(metadata, part)
            for n, part in enumerate(metadata.parts)
        }
        return self.spark.sql(
            metadata.rows_sql([f"{{{n}}}" for n in parts], self.keys), **parts
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(
                _Version([(f.name, f.dataType.simpleString()) for f in schema])
            )

    def replace(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Create the table, or replace all of its rows."""
        self._commit(_Version(rows.dtypes, [self._write(rows)], batch_id))

    def merge(
        self,
        rows: DataFrame,
        deleted: Column | None = None,
        batch_id: str | None = None,
        *,
        matched: DataFrame | None = None,
    ) -> None:
        """Upsert rows, which must be unique by key, and delete the keys where ``deleted`` is true.

        A stream's ``batch_id`` is committed atomically with the rows; see ``has_batch``. A caller
        that has already materialized the rows and compared them with the current version can pass
        all rows whose key exists in the table as ``matched``. The rows are then not materialized
        again, and only the matched keys are looked up.
        """
        current = self._version() if self.exists() else _Version(rows.dtypes)
        require_same_schema(rows, current.types)
        last_batch_id = current.batch_id if batch_id is None else batch_id
        if not current.parts:
            snapshot = self._write(rows if deleted is None else rows.filter(~deleted))
            self._commit(_Version(current.types, [snapshot], last_batch_id))
            return

        changes = _flag_deletions(rows, deleted)
        if matched is None:
            changes = matched = materialize(changes, "changes")
        upserts = changes.filter("NOT _deleted").drop("_deleted")
        matched_keys = matched.select(*self.keys)
        key_bytes = estimate_broadcast_bytes(changes.select(*self.keys))

        def write_merged(target: DataFrame) -> str:
            if key_bytes <= MAX_NEWER_KEY_BYTES:
                unchanged = join_on(
                    target, F.broadcast(matched_keys), self.keys, "anti"
                )
            else:
                unchanged = Lookup(matched_keys, self.keys).sparse_join(
                    target, "anti", nulls_match=True
                )
            return self._write(unchanged.unionByName(upserts))

        delta_key_bytes = current.newer_key_bytes + key_bytes
        has_deletes = deleted is not None and not changes.filter("_deleted").isEmpty()
        if has_deletes or delta_key_bytes > MAX_NEWER_KEY_BYTES:
            self._commit(
                _Version(current.types, [write_merged(self.read())], last_batch_id)
            )
        else:
            snapshot, *deltas = current.parts
            new_delta = (
                write_merged(self._read(current, *deltas))
                if deltas
                else self._write(upserts)
            )
            self._commit(
                _Version(
                    current.types, [snapshot, new_delta], last_batch_id, delta_key_bytes
                )
            )

    def register(self) -> None:
        """Create or update the table's view to point at the current version."""
        view = _quote_qualified_name(self.name)
        if self._temporary:
            self.read().createOrReplaceTempView(view)
            return
        if self.spark.catalog.tableExists(view):
            # Replacing a persistent view drops it first, so a reader could find it missing.
            statement = "ALTER VIEW"
        else:
            statement = "CREATE VIEW"
            if namespace := self.name.rpartition(".")[0]:
                self.spark.sql(
                    f"CREATE NAMESPACE IF NOT EXISTS {_quote_qualified_name(namespace)}"
                )
        version = self._version()
        relations = [
            f"parquet.{_quote_identifier(self._path(part))}" for part in version.parts
        ]
        self.spark.sql(
            f"{statement} {view} AS {version.rows_sql(relations, self.keys)}"
        )

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List data directories referenced only by versions before the last ``keep_versions``."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        parts = [
            self._version(number).parts
            for number in range(1, self.latest_version() + 1)
        ]
        expired = (
            set().union(*parts[:-keep_versions]).difference(*parts[-keep_versions:])
        )
        return sorted(
            self._path(part) for part in expired if (self._folder / part).exists()
        )

    def _version_file(self, number: int) -> Location:
        return self._folder / f"versions/{number:012d}.json"

    def _version(self, number: int | None = None) -> _Version:
        file = self._version_file(self.latest_version() if number is None else number)
        if not file.exists():
            raise FileNotFoundError(f"no such table version: {file}")
        return _Version(**json.loads(file.read_text()))

    def _write(self, rows: DataFrame) -> str:
        part = f"data/{unique_name('part')}"
        rows.write.parquet(self._path(part))
        return part

    def _commit(self, version: _Version) -> None:
        self._version_file(self.latest_version() + 1).create_text(
            json.dumps(asdict(version))
        )
        if self.name:
            self.register()

    def _path(self, part: str) -> str:
        return f"{self._folder}/{part}"

    def _read(self, version: _Version, *parts: str) -> DataFrame:
        """Read parts with an explicit schema to avoid a schema inference job."""
        schema = ", ".join(
            f"{_quote_identifier(name)} {dtype}" for name, dtype in version.types
        )
        return self.spark.read.schema(schema).parquet(*map(self._path, parts))


Table = ParquetTable | CatalogTable


def open_table(
    spark: SparkSession,
    name: str,
    keys: Sequence[str],
    warehouse: str | None = None,
    provider: str = "parquet",
) -> Table:
    """Return a handle to the named table, which need not exist yet.

    Parquet tables are stored under ``warehouse``. An existing table's view is re-registered here,
    so its name also resolves in sessions that have no metastore.
    """
    if provider != "parquet":
        return CatalogTable(spark, name, keys, provider)
    root = warehouse or spark.conf.get("spark.sql.warehouse.dir")
    table = ParquetTable(spark, f"{root}/{name.replace('.', '/')}", keys, name)
    if table.exists():
        table.register()
    return table
