"""Check the physical plans of the main jobs for scalability regressions."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import seconds_after_noon, frame, payment
from txrisk.catalog import QUERIES
from txrisk.graphs.communities import find_communities
from txrisk.operators.changes import filter_by_batch_ids
from txrisk.operators.cleansing import cleanse_payloads
from txrisk.operators.lookups import BROADCAST_BYTES_SETTING
from txrisk.operators.quality import compute_gate_counts
from txrisk.operators.risk import user_risk
from txrisk.operators.spreading import repartition_small_input
from txrisk.plans import backfill, silver
from txrisk.session import session_settings
from txrisk.sources.datasets import load
from txrisk.sources.scratch import materialize, write_and_read
from txrisk.sources.tables import ParquetTable
from txrisk.streaming import sessions


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_written(spark, plan_of, monkeypatch) -> list[str]:
    """Capture the plan of each Parquet write in the test, with auto broadcast joins disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings):
        yield plans


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, ordered from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):\w", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_cleansing_parses_once_and_deduplicates_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(cleanse_payloads(load(spark, data_dir, "bronze_payloads")))
    assert plan.count("from_json(StructField(transaction_id") == 1
    assert get_plan_operators(plan).count("Exchange") == 1
    assert get_plan_operators(plan).index("WindowGroupLimit") < get_plan_operators(
        plan
    ).index("Exchange")


def test_quality_gate_scans_three_columns_once(spark, data_dir, plan_of):
    plan = plan_of(compute_gate_counts(load(spark, data_dir, "payments")))
    assert get_plan_operators(plan).count("Scan") == 1
    assert get_scanned_columns(plan) == {"transaction_id", "amount", "currency"}


def test_user_risk_aggregates_before_each_shuffle(spark, data_dir, plan_of):
    plan = plan_of(user_risk(load(spark, data_dir, "payments")))
    assert get_plan_operators(plan).count("Exchange") == 2
    assert " ".join(get_plan_operators(plan)).count("HashAggregate Exchange") == 2
    assert not get_scanned_columns(plan) & {"timestamp", "ip_address"}


def test_throughput_pushes_down_metric_filter(spark, data_dir, plan_of):
    assert "EqualTo(metric_name," in plan_of(
        QUERIES["throughput_rate"](spark, data_dir)
    )


@pytest.mark.parametrize(
    "name", ["user_velocity", "consumer_lag", "velocity_rule_backtest"]
)
def test_temporal_lookups_avoid_range_joins_and_python_udfs(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_velocity_parses_payments_once(spark, data_dir, as_if_large, plans_written):
    materialize(QUERIES["user_velocity"](spark, data_dir))
    assert sum(plan.count("/payments.parquet") for plan in plans_written) == 1
    assert (
        max(get_plan_operators(plan).count("Exchange") for plan in plans_written) <= 5
    )


def test_merchant_metrics_avoid_joining_aggregates(
    spark, data_dir, as_if_large, plans_written
):
    materialize(QUERIES["merchant_risk_metrics"](spark, data_dir))
    plan = plans_written[-1]
    assert (
        plan.count("/payments.parquet") <= 3
        and get_plan_operators(plan).count("Exchange") <= 8
    )
    assert "SortMergeJoin" not in plan


def test_merge_does_not_shuffle_target_table(
    spark, data_dir, table, plan_of, plans_written
):
    table.replace(load(spark, data_dir, "payments"))
    batch_df = frame(spark, [payment("new")])
    silver.merge_batch(batch_df, table)
    assert "Exchange" not in get_plan_operators(
        plan_of(filter_by_batch_ids(table.read(), batch_df))
    )
    assert "Exchange" not in get_plan_operators(
        plan_of(QUERIES["silver_incremental_merge"](spark, data_dir))
    )
    assert "Exchange" not in get_plan_operators(
        plan_of(QUERIES["gold_incremental_refresh"](spark, data_dir))
    )


def test_merge_does_not_reshuffle_cleansed_batch(spark, data_dir, table, plans_written):
    persisted_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    table.replace(load(spark, data_dir, "payments"))
    silver.merge_batch(
        silver.cleanse_batch_for_merge(load(spark, data_dir, "bronze_payloads")), table
    )
    (comparison_plan,) = (plan for plan in plans_written if "new_id" in plan)
    assert "hashpartitioning(new_id" not in comparison_plan
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_rdds_before


def test_first_merge_writes_changes_without_copy_or_join(spark, table, plans_written):
    table.replace(frame(spark, [payment("a")]))
    plans_written.clear()
    silver.merge_batch(frame(spark, [payment("a", amount=1.0), payment("new")]), table)
    assert "/changed_" in plans_written[-1] and "Join" not in plans_written[-1]


def test_rewrite_with_many_new_ids_avoids_extra_scan(
    spark, table, plans_written, monkeypatch
):
    monkeypatch.setattr("txrisk.sources.tables.MAX_NEWER_KEY_BYTES", 100)
    table.replace(frame(spark, [payment("a"), payment("b")]))
    snapshot_dir = table.read().inputFiles()[0].split("/")[-2]
    batch = [payment("a", amount=1.0), *(payment(f"new {n}") for n in range(50))]
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        silver.merge_batch(frame(spark, batch), table)
    assert sum(plan.count(snapshot_dir) for plan in plans_written) == 2
    assert table.read().count() == 52


def test_backfill_reads_only_affected_date_partitions(spark, tmp_path, plans_written):
    report_path = str(tmp_path / "volume")
    backfill.write_volume_report(
        frame(spark, [payment("a"), payment("b", 86_400)]), report_path
    )
    plans_written.clear()
    backfill.backfill_volume_report(frame(spark, [payment("c")]), report_path)
    (plan,) = (plan for plan in plans_written if "_counted" in plan)
    assert re.search(r"PartitionFilters: .*event_date#\d+ = 2026-03-02", plan)


def test_session_lookup_pushes_down_batch_time_bounds(spark, tmp_path, plan_of):
    sessions_table = ParquetTable(spark, str(tmp_path), sessions.SESSION_KEYS)
    session_df = spark.createDataFrame(
        [("u", "USD", seconds_after_noon(0), seconds_after_noon(1), 1, 1.0)],
        sessions.SESSION_SCHEMA,
    )
    sessions_table.replace(session_df)
    new_spans_df = session_df.withColumnsRenamed(
        {"session_start": "span_start", "session_end": "span_end"}
    )
    assert "GreaterThanOrEqual(session_end," in plan_of(
        sessions._find_mergeable_sessions(sessions_table, new_spans_df, 1)
    )


def test_repartitions_only_inputs_with_too_few_files(
    spark, data_root, plan_of, tmp_path
):
    single_file_df = load(spark, str(data_root / "sf0.1"), "bronze_payloads")
    num_cores = spark.sparkContext.defaultParallelism
    assert (
        "Exchange"
        in get_plan_operators(plan_of(repartition_small_input(single_file_df)))
    ) == (num_cores > 2)
    file_per_core_df = write_and_read(
        single_file_df.repartition(num_cores), str(tmp_path / "raw")
    )
    assert "Exchange" not in get_plan_operators(
        plan_of(repartition_small_input(file_per_core_df))
    )


def test_single_file_with_many_row_groups_is_not_repartitioned(
    spark, plan_of, tmp_path
):
    digests_df = spark.range(0, 1_000_000, 1, 1).selectExpr(
        "sha2(string(id), 256) AS digest"
    )
    digests_df.write.option("parquet.block.size", 2**20).parquet(
        str(tmp_path / "digests")
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1m"}):
        single_file_df = spark.read.parquet(str(tmp_path / "digests"))
        assert "Exchange" not in get_plan_operators(
            plan_of(repartition_small_input(single_file_df))
        )


def test_user_community_assignment_does_not_shuffle_edges(spark, plans_written):
    payments = [
        payment(f"t{n}", user_id=f"u{n % 6}", merchant_id=f"m{n % 4}")
        for n in range(12)
    ]
    find_communities(frame(spark, payments))
    assignment_plans = [
        plan
        for plan in plans_written
        if "user_degree" in plan and "Window" in get_plan_operators(plan)
    ]
    assert len(assignment_plans) > 1
    assert not any("ENSURE_REQUIREMENTS" in plan for plan in assignment_plans)
