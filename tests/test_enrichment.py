"""Micro-batches are joined with stored lookup tables without rebroadcasting them per batch."""

import re

import pytest

from tests.support import collect_sorted_rows
from txrisk.operators.lookups import BROADCAST_BYTES_SETTING, Lookup
from txrisk.operators.skew import MIN_SLICE_ROWS_SETTING
from txrisk.session import session_settings
from txrisk.streaming.enrichment import enrich_batch


@pytest.mark.parametrize(
    "limit, copies, key_type",
    [(100_000, 1, "bigint"), (50_000, 200, "bigint"), (100_000, 1, "int")],
    ids=[
        "table below the limit",
        "larger table and a busy key",
        "keys of another type",
    ],
)
def test_enrich_batch_does_not_broadcast_lookup_rows(
    spark, capsys, limit, copies, key_type
):
    lookup_df = spark.range(2000).selectExpr("id AS user", "id * 2 AS ceiling")
    user_ids = [7] * copies + [8, 8, 1999, 5000, None]
    batch_df = spark.createDataFrame(
        list(enumerate(user_ids)), f"position int, user {key_type}"
    )
    settings = {BROADCAST_BYTES_SETTING: str(limit), MIN_SLICE_ROWS_SETTING: "8"}
    with session_settings(spark, settings):
        enriched_df = enrich_batch(batch_df, [Lookup.store(lookup_df, ["user"])])

    enriched_df.explain("formatted")
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput (.*)", capsys.readouterr().out
    )
    assert not any(
        "ceiling" in columns or "position" in columns for columns in broadcast_inputs
    )
    assert collect_sorted_rows(enriched_df) == collect_sorted_rows(
        batch_df.join(lookup_df, "user", "left").select(enriched_df.columns)
    )


def test_empty_batch_returns_no_rows(spark, as_if_large):
    lookup = Lookup.store(spark.range(5).selectExpr("id", "id AS ceiling"), ["id"])
    assert enrich_batch(spark.range(0), [lookup]).collect() == []
