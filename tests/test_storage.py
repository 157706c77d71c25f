"""Tests for tables, topics and the shared scratch directory."""

from itertools import islice
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import functions as F

from tests.support import (
    seconds_after_noon,
    frame,
    payment,
    collect_sorted_rows,
    values,
)
from txrisk.plans.publishing import publish_events
from txrisk.schema import BROKER_RECORD_SCHEMA, TRANSACTION_KEYS, TRANSACTION_SCHEMA
from txrisk.session import session_settings, run_concurrently
from txrisk.sources import scratch, tables
from txrisk.sources.files import Location
from txrisk.sources.tables import CatalogTable, ParquetTable, SchemaMismatch, open_table
from txrisk.sources.topics import FolderTopic, KafkaTopic, from_kafka_columns


@pytest.fixture
def scratch_folders(spark, tmp_path, monkeypatch):
    """Set up a per-test scratch root and return a function that lists its intermediate results."""
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    return lambda: list(tmp_path.glob("txrisk/*/*"))


def test_replace_preserves_old_versions_and_open_readers(spark, table):
    table.replace(frame(spark, [payment("a")]))
    original_df = spark.table(table.name)
    table.replace(original_df.withColumn("transaction_id", F.lit("b")))
    assert values(original_df, "transaction_id") == ["a"]
    assert values(table.read(version=1), "transaction_id") == ["a"]
    assert values(spark.table(table.name), "transaction_id") == ["b"]


def test_table_can_be_reopened_without_metastore(spark, table, tmp_path):
    table.replace(frame(spark, [payment("a")]))
    spark.sql(f"DROP VIEW {table.name}")
    open_table(spark, table.name, TRANSACTION_KEYS, str(tmp_path / "warehouse"))
    assert spark.table(table.name).count() == 1


def test_merge_applies_upserts_and_deletes(spark, tmp_path, either_size):
    table = ParquetTable(spark, str(tmp_path), ["key"])
    table.replace(spark.range(0, 20_000, 1, 1).selectExpr("id AS key", "id AS value"))
    expected = {key: key for key in range(20_000)}

    upserts = [{None: 1, 0: 5}, {None: 2, -3: 4}]
    for changes in [
        *upserts,
        {0: -1, -7: 2},
        {None: 3, 1: -1},
        {0: 9},
        {None: -1, -9: -1},
    ]:
        changes_df = spark.createDataFrame(
            list(changes.items()), "key bigint, value bigint"
        )
        table.merge(changes_df.coalesce(1), deleted=F.col("value") < 0)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert dict(
            collect_sorted_rows(table.read())
        ) == expected and table.read().count() == len(expected)


def test_merge_rewrites_snapshot_only_when_newer_keys_exceed_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_NEWER_KEY_BYTES", 4000)
    table = ParquetTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(0, 50_000, 1, 1))
    snapshot_files = set(table.read().inputFiles())
    snapshot_in_use = []
    for start in (-50, 0, 50):
        table.merge(spark.range(start, start + 100, 1, 1))
        snapshot_in_use.append(snapshot_files <= set(table.read().inputFiles()))
    assert snapshot_in_use == [True, True, False] and table.read().count() == 50_050


def test_replace_recovers_from_failure_between_renames(spark, tmp_path, monkeypatch):
    location = Location(spark, str(tmp_path / "rows"))
    original_move_to = Location.move_to
    location.replace_parquet(spark.range(1).write)

    def fail_on_final_rename(source: Location, target: Location) -> None:
        if str(target) == str(location):
            raise OSError("stopped")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", fail_on_final_rename)
        location.replace_parquet(spark.range(2).write)
    location.finish_replacing()
    assert values(spark.read.parquet(str(location)), "id") == [0, 1]


def test_folders_expire_only_when_unreferenced_by_retained_versions(spark, table):
    table.create_if_missing(TRANSACTION_SCHEMA)
    table.replace(frame(spark, [payment("a")]))
    first_folder = Path(table.read().inputFiles()[0]).parent.name
    table.merge(frame(spark, [payment("b")]))
    assert table.expired_folders(keep_versions=1) == []
    table.replace(frame(spark, [payment("c")]))
    expired = [Path(folder).name for folder in table.expired_folders(keep_versions=1)]
    assert len(expired) == 2 and first_folder in expired


def test_catalog_merge_validates_schema_and_passes_analysis(spark):
    """Parquet does not support MERGE, but Spark resolves every clause before raising that error."""
    table = CatalogTable(
        spark, scratch.unique_name("plain"), TRANSACTION_KEYS, "parquet"
    )
    table.create_if_missing(TRANSACTION_SCHEMA)
    df = frame(spark, [payment("a")])
    with pytest.raises(SchemaMismatch):
        table.merge(df.drop("amount"))
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        table.merge(df, deleted=F.col("amount") < 0)


def test_messages_are_partitioned_consistently_by_user_across_runs(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    events = frame(spark, [payment(f"t{n}", user_id=f"u{n % 20}") for n in range(60)])
    for _ in range(2):
        publish_events(events, topic)
    messages = topic.read(spark)
    assert messages.count() == 120
    assert messages.select("key", "partition_id").distinct().count() == 20
    assert messages.select("partition_id").distinct().count() > 1


def test_kafka_options_and_column_mapping(spark):
    # Dummy broker address; no connection is made.
    topic = KafkaTopic("broker.test:9092", options={"maxOffsetsPerTrigger": "9"})
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "live_transactions",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
    assert topic.writer_options()["topic"] == "live_transactions"
    kafka_df = spark.createDataFrame(
        [(b"k", b"v", "t", 1, 2, seconds_after_noon(0))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert from_kafka_columns(kafka_df).schema == BROKER_RECORD_SCHEMA


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings: dict):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=sc)

    assert (
        scratch.shared_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///x/"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(make_cluster_session({}))


def test_iterate_retains_only_latest_result(spark, scratch_folders):
    def increment_ids(df):
        return scratch.materialize(df).selectExpr("id + 1 AS id")

    fourth_result = next(
        islice(scratch.iterate(spark.range(1), increment_ids, "state"), 3, None)
    )
    assert values(fourth_result, "id") == [3]
    assert len(scratch_folders()) == 2


def test_cleanup_removes_only_intermediates_created_in_scope(spark, scratch_folders):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.clearing_intermediates():
        run_concurrently(spark, scratch.materialize, [outer_df, outer_df])
        assert len(scratch_folders()) == 3
    assert len(scratch_folders()) == 1 and outer_df.count() == 1


def test_session_settings_are_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.txrisk.other": "x"}
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]
