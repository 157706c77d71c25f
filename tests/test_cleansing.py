"""Tests for the cleansing rules and the jobs that write the cleansed table."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    frame,
    payment,
    create_raw_df,
    collect_sorted_rows,
    values,
)
from txrisk.operators import cleansing
from txrisk.plans import silver
from txrisk.sources.datasets import load
from txrisk.sources.tables import SchemaMismatch

NAN = float("nan")


def test_drops_duplicates_and_non_positive_amounts(spark):
    rows = [
        ("a", 12.5, "USD"),
        ("a", 12.5, "USD"),
        ("b", -3.0, "EUR"),
        ("c", 0.0, "GBP"),
    ]
    rows += [("d", 900.0, "NPR"), ("e", None, "USD"), ("f", 1.0, None), ("g", NAN, "")]
    payments_df = spark.createDataFrame(
        rows, "transaction_id string, amount double, currency string"
    )
    assert values(cleansing.cleanse(payments_df), "transaction_id") == ["a", "d", "g"]


def test_deduplicates_before_validating(spark):
    duplicates_df = frame(
        spark, [payment("t", 0, amount=-1.0), payment("t", 1, amount=5.0)]
    )
    assert cleansing.cleanse(duplicates_df).isEmpty()
    assert collect_sorted_rows(cleansing.find_duplicate_ids(duplicates_df)) == [
        ("t", 2, 2, 1, True)
    ]


def test_null_ids_are_deduplicated_and_nulls_sort_last(spark):
    rows = [payment(None, timestamp=None, user_id="a"), payment(None, 9, user_id="b")]
    assert values(cleansing.cleanse(frame(spark, rows)), "user_id") == ["b"]


def test_cleansing_is_idempotent_and_unaffected_by_order_or_duplicates(
    spark, rough_dir
):
    raw_df = load(spark, rough_dir, "bronze_payloads")
    cleansed_df = cleansing.cleanse_payloads(raw_df)
    assert_same_rows(
        cleansing.cleanse_payloads(raw_df.union(raw_df).repartition(7)), cleansed_df
    )
    assert_same_rows(cleansing.cleanse(cleansed_df), cleansed_df)


def test_full_refresh_overwrites_table_and_returns_row_counts(spark, table):
    silver.full_refresh(create_raw_df(spark, [payment("old")]), table)
    counts = silver.full_refresh(
        create_raw_df(spark, [payment("a"), payment("a"), None]), table
    )
    assert counts == silver.RefreshCounts(loaded=3, retained=1)
    assert values(spark.table(table.name), "transaction_id") == ["a"]


def test_failed_refresh_raises_and_preserves_existing_table(spark, table):
    silver.full_refresh(create_raw_df(spark, [payment("old")]), table)
    failing_df = spark.range(1).select(
        F.raise_error("lost disk").cast("string").alias("json_payload")
    )
    with pytest.raises(Exception, match="lost disk"):
        silver.full_refresh(failing_df, table)
    assert values(spark.table(table.name), "transaction_id") == ["old"]


def test_dropped_and_retained_counts_sum_to_input_count(
    spark, rough_dir, table, tmp_path
):
    raw_df = load(spark, rough_dir, "bronze_payloads")
    dropped_df = silver.refresh_with_quarantine(
        raw_df, table, str(tmp_path / "dropped")
    )
    assert_same_rows(table.read(), cleansing.cleanse_payloads(raw_df))
    assert dropped_df.count() + table.read().count() == raw_df.count()


def test_reloaded_invalid_rows_are_quarantined_only_once(spark, table, tmp_path):
    quarantine_dir = str(tmp_path / "quarantine")
    rows = [payment("sound"), payment(None, amount=NAN), payment("odd", currency="usd")]
    for extra_rows in ([], [payment("later", currency="CHF")]):
        table.replace(frame(spark, rows + extra_rows))
        silver.quarantine_violations(table, quarantine_dir)
    assert values(spark.read.parquet(quarantine_dir), "transaction_id") == [
        None,
        "later",
        "odd",
    ]
    assert values(table.read(), "transaction_id") == ["sound"]


def test_repaired_rows_are_reinserted_unless_corrected_upstream(spark, table, tmp_path):
    quarantine_dir = str(tmp_path / "quarantine")
    currencies = {"padded": " eur ", "corrected": "usd", "foreign": "CHF"}
    table.replace(
        frame(
            spark,
            [payment(txn_id, currency=code) for txn_id, code in currencies.items()],
        )
    )
    silver.quarantine_violations(table, quarantine_dir)
    table.merge(frame(spark, [payment("corrected", currency="GBP")]))
    for padded_outcome in ("readmitted", "already_present"):
        outcomes_df = silver.readmit_repairable(table, quarantine_dir).select(
            "transaction_id", "outcome"
        )
        expected = {
            "padded": padded_outcome,
            "corrected": "already_present",
            "foreign": "unknown_currency",
        }
        assert dict(collect_sorted_rows(outcomes_df)) == expected
    stored_rows = collect_sorted_rows(table.read().select("transaction_id", "currency"))
    assert stored_rows == [("corrected", "GBP"), ("padded", "EUR")]


def test_merging_same_batch_again_writes_no_files(spark, table, tmp_path):
    unchanged_row = payment("same", amount=NAN, user_id=None)
    table.replace(frame(spark, [unchanged_row, payment("changed"), payment("absent")]))
    batch_df = frame(
        spark,
        [
            unchanged_row,
            payment("changed", user_id=None),
            payment("new"),
            payment(None),
        ],
    )
    actions_df = silver.merge_batch(batch_df, table)
    assert collect_sorted_rows(actions_df) == [
        ("changed", "updated"),
        ("new", "inserted"),
    ]

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert silver.merge_batch(batch_df, table).isEmpty()
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert values(spark.table(table.name), "transaction_id") == [
        "absent",
        "changed",
        "new",
        "same",
    ]


@pytest.mark.parametrize("rewrites", [False, True])
def test_merge_handles_null_and_duplicate_ids(
    spark, table, either_size, monkeypatch, rewrites
):
    if rewrites:
        monkeypatch.setattr("txrisk.sources.tables.MAX_NEWER_KEY_BYTES", 0)
    # Synthetic edge cases: null, empty and duplicate IDs, and a row with only its ID set.
    id_only_row = {"transaction_id": "bare"}
    table.replace(
        frame(spark, [payment(None), payment("twice"), payment("twice"), id_only_row])
    )

    def merge_payments(amount: float, *txn_ids: str | None) -> list[tuple]:
        batch_df = frame(spark, [payment(txn_id, amount=amount) for txn_id in txn_ids])
        return collect_sorted_rows(silver.merge_batch(batch_df, table))

    assert merge_payments(1.0) == []
    assert (
        merge_payments(1.0, None, "", "twice")
        == [("", "inserted")] + [("twice", "updated")] * 2
    )
    assert merge_payments(2.0, "", "bare") == [("", "updated"), ("bare", "updated")]
    stored_rows = collect_sorted_rows(table.read().select("transaction_id", "amount"))
    assert stored_rows == [
        ("", 2.0),
        ("bare", 2.0),
        ("twice", 1.0),
        ("twice", 1.0),
        (None, 10.0),
    ]


def test_merge_rejects_batch_with_mismatched_schema(spark, table):
    payments_df = frame(spark, [payment("a")])
    table.replace(payments_df)
    for batch_df in (
        payments_df.drop("currency"),
        payments_df.withColumn("amount", F.lit("10")),
    ):
        with pytest.raises(SchemaMismatch):
            silver.merge_batch(batch_df, table)
