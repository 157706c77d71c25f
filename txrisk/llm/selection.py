"""Filter and deduplicate documents without shuffling the texts of unaffected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.corpus import with_row_struct
from txrisk.operators.lookups import Lookup
from txrisk.operators.ranking import first_per_key


def filter_and_deduplicate(
    docs: DataFrame,
    decisions_df: DataFrame,
    keys: Sequence[str],
    keep_condition: Column,
) -> DataFrame:
    """Return one row of ``docs`` per key meeting ``keep_condition``, plus all null-key rows.

    ``decisions_df`` has one narrow row for each row of ``docs``. Only rejected or duplicate keys
    are joined with the texts.
    """
    key_counts_df = (
        decisions_df.dropna(subset=keys)
        .groupBy(*keys, keep_condition.alias("kept"))
        .count()
    )
    flagged_keys = Lookup.store(
        key_counts_df.filter("NOT kept OR count > 1").drop("count"), keys
    )
    keyed_df = with_row_struct(docs, *keys)
    duplicate_keys_df = flagged_keys.rows.filter("kept")
    result_df = flagged_keys.sparse_join(keyed_df, "anti")
    if not duplicate_keys_df.isEmpty():
        order_by = [F.xxhash64("row.text"), F.xxhash64(F.to_json("row"))]
        duplicates_df = Lookup(duplicate_keys_df, keys).sparse_join(keyed_df, "semi")
        result_df = result_df.union(first_per_key(duplicates_df, keys, order_by))
    return result_df.select("row.*")
