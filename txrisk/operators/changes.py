"""Change detection between two transaction datasets, each with one row per id.

Rows are compared as structs, so null equals null and NaN equals NaN.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.lookups import Lookup


def _pack_fields(df: DataFrame, fields: list[str], alias: str) -> DataFrame:
    return df.select(
        F.col("transaction_id").alias(f"{alias}_id"), F.struct(*fields).alias(alias)
    )


def diff_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return inserted, updated and deleted rows with their latest values and previous amount."""
    fields = new_df.columns
    ids_match = F.col("old_id").eqNullSafe(F.col("new_id"))
    joined = _pack_fields(old_df, fields, "old").join(
        _pack_fields(new_df, fields, "new"), ids_match, "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    latest = F.coalesce("new", "old")
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        change_type.alias("change_type"),
        *(latest[name].alias(name) for name in fields),
        F.col("old.amount").alias("old_amount"),
    )


def filter_by_batch_ids(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the target rows whose id is in ``batch``. The batch is read multiple times.

    The ids are broadcast, either directly or as a Bloom filter if there are many. This filters the
    target table during the scan, so only the few matching rows reach downstream joins.
    """
    return Lookup(batch.select("transaction_id"), ["transaction_id"]).sparse_join(
        target, "semi"
    )


def compute_upserts(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch's new and changed rows, with the previous row, if any, in ``replaces``.

    ``existing`` holds the target rows returned by ``filter_by_batch_ids``. Only the batch's columns
    are compared, and every batch row must have an id.
    """
    fields = batch.columns
    ids_match = F.col("new_id") == F.col("old_id")
    joined = _pack_fields(batch, fields, "new").join(
        _pack_fields(existing, fields, "old"), ids_match, "left"
    )
    changed = joined.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select("new.*", F.col("old").alias("replaces"))
