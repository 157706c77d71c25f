"""Erasure removes all of a user's data, preserves other data, and can be rerun after a failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    seconds_after_noon,
    write_payloads,
    frame,
    payment,
    create_raw_df,
    collect_sorted_rows,
    create_df_from_tuples,
    values,
)
from txrisk.plans import erasure
from txrisk.plans.bronze import read_raw
from txrisk.schema import ERASURE_REQUEST_SCHEMA, TRANSACTION_KEYS
from txrisk.sources.scratch import new_folder
from txrisk.sources.tables import ParquetTable


@pytest.fixture
def requests(spark):
    user_ids = ["leaver", "leaver", "unknown", "", None]
    return create_df_from_tuples(
        spark,
        ERASURE_REQUEST_SCHEMA,
        [(i, user_id, seconds_after_noon(0)) for i, user_id in enumerate(user_ids)],
    )


def read_parquet_as_text(path: str) -> str:
    files = Path(path.removeprefix("file:")).rglob("*.parquet")
    return "".join(str(pq.ParquetFile(file).read().to_pylist()) for file in files)


def test_purge_removes_malformed_payloads_and_keeps_similar_ids(
    spark, requests, either_size
):
    # The malformed payloads are synthetic.
    purged_payloads = [
        '{"user_id": "le\\u0061ver"}',
        '["leaver"]',
        "{'a': {'b': 'leaver",
        "leaver",
    ]
    retained_payloads = [
        None,
        "",
        "",
        '{"user_id": ""}',
        '{"user_id": "Leaver"}',
        '{"user_id": "leaver "}',
    ]
    raw_path = f"{new_folder(spark, 'lake')}/raw"
    create_raw_df(spark, purged_payloads + retained_payloads).write.parquet(raw_path)
    assert erasure.purge_raw(raw_path, requests) == erasure.ErasureResult(4, 6, [])
    assert erasure.purge_raw(raw_path, requests) == erasure.ErasureResult(0, 6, [])
    assert values(read_raw(spark, raw_path), "json_payload") == retained_payloads
    assert '["leaver"]' not in read_parquet_as_text(raw_path.removesuffix("/raw"))


def test_purge_reports_unmanaged_files_without_deleting_them(spark, requests, tmp_path):
    raw_path = write_payloads(
        tmp_path / "raw", [payment("a"), payment("b", user_id="leaver")]
    )
    (leftover_path,) = erasure.purge_raw(raw_path, requests).leftovers
    assert "leaver" in read_parquet_as_text(
        leftover_path
    ) and "leaver" not in read_parquet_as_text(raw_path)


def test_interrupted_erasure_completes_on_retry_and_preserves_receipts(
    spark, requests, monkeypatch
):
    lake_path = new_folder(spark, "lake")
    table = ParquetTable(spark, f"{lake_path}/table", TRANSACTION_KEYS)
    table.replace(
        frame(spark, [payment("a", user_id=""), payment("b", user_id="leaver")])
    )
    table.merge(
        frame(
            spark, [payment("c", 3600, user_id="leaver", merchant_id="leaver's shop")]
        )
    )
    reports = {
        name: ParquetTable(spark, f"{lake_path}/{name}", spec.keys)
        for name, spec in erasure.REPORTS.items()
    }
    receipts = ParquetTable(spark, f"{lake_path}/receipts", erasure.RECEIPT_KEYS)
    erasure.store_reports(table, reports)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(erasure, "store_reports", None)
        erasure.erase_users(table, reports, receipts, requests)
    for _ in range(2):
        assert erasure.erase_users(
            table, reports, receipts, requests
        ) == erasure.ErasureResult(0, 1, [])
        assert [report.latest_version() for report in reports.values()] == [2, 2, 2]

    assert "leaver" not in read_parquet_as_text(lake_path)
    erased_counts = dict(
        collect_sorted_rows(receipts.read().select("request_id", "erased_payments"))
    )
    assert erased_counts == {0: 2, 1: 2, 2: 0, 3: 0, 4: 0}
    assert collect_sorted_rows(erasure.read_reports(reports)) == [
        ("hourly_volume", None, None, seconds_after_noon(0), "USD", 1, None, 10.0),
        ("merchant_risk", None, "m", None, "USD", 1, 1, 10.0),
        ("user_risk", "", None, None, "USD", 1, 1, 10.0),
    ]
