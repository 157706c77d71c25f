"""Enrich micro-batches with lookup tables that may be much larger than the batch."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from txrisk.operators.lookups import Lookup, enrich
from txrisk.sources.scratch import materialize


def enrich_batch(batch: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left-join the lookup tables to a micro-batch. A plain stream-static join would shuffle or
    broadcast each table in full for every batch."""
    if all(lookup.is_tiny for lookup in lookups):
        return enrich(batch, lookups)
    materialized = materialize(batch, "batch")
    return reduce(
        lambda df, lookup: lookup.batch_join(df, materialized), lookups, materialized
    )
