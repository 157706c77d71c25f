"""Cleansing: parse payloads, deduplicate by id, then drop invalid rows.

The order matters. Validation runs after deduplication, so an id is lost if its selected row is
invalid, even when a valid duplicate exists; ``find_duplicate_ids`` reports these cases.
Rows with a null id are treated as duplicates of one another.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.parsing import has_no_fields, parse_payloads
from txrisk.operators.ranking import first_per_key
from txrisk.schema import PAYLOAD_COLUMN, TRANSACTION_FIELDS
from txrisk.sources.scratch import materialize

# Deduplication keeps the first row per id in this order (ascending, nulls last). The order covers
# every field, so the result is deterministic regardless of partitioning.
DEDUP_ORDER = (
    "timestamp",
    "user_id",
    "merchant_id",
    "amount",
    "currency",
    "ip_address",
)


def has_positive_amount() -> Column:
    """Return true if the amount is above 0, including NaN and positive infinity. Never null."""
    return F.col("amount").isNotNull() & (F.col("amount") > 0)


def has_currency() -> Column:
    """Return true for any non-null currency; the quality gate checks whether the code is known."""
    return F.col("currency").isNotNull()


def is_valid() -> Column:
    return has_positive_amount() & has_currency()


def deduplicate_by_id(
    transactions: DataFrame, group_cols: Sequence[str] = (), then_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per id within each group defined by ``group_cols``."""
    sort_cols = [
        name for name in (*DEDUP_ORDER, *then_by) if name in transactions.columns
    ]
    order_by = [F.asc_nulls_last(name) for name in sort_cols]
    return first_per_key(transactions, [*group_cols, "transaction_id"], order_by)


def deduplicate_with_aggregates(
    transactions: DataFrame, *aggregates: Column
) -> DataFrame:
    """Deduplicate by id and add ``aggregates`` over all rows of each id. Supports streaming."""
    sort_key = []
    for name in DEDUP_ORDER:
        sort_key += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    first_row = F.min(F.struct(*sort_key)).alias("_lowest")
    grouped = transactions.groupBy("transaction_id").agg(first_row, *aggregates)
    fields = (F.col("_lowest")[name].alias(name) for name in TRANSACTION_FIELDS[1:])
    return grouped.select("transaction_id", *fields, *grouped.columns[2:])


def cleanse(transactions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate parsed transactions, then drop invalid rows."""
    return deduplicate_by_id(transactions, group_cols).filter(is_valid())


def cleanse_payloads(raw: DataFrame) -> DataFrame:
    """Parse and cleanse raw payloads."""
    return cleanse(parse_payloads(raw))


def reconcile_row_counts(deduplicated: DataFrame) -> DataFrame:
    """Summarize raw row counts by outcome in one row, from deduplicated rows with ``copies``."""

    def sum_or_zero(row_count: Column) -> Column:
        return F.coalesce(F.sum(row_count), F.lit(0))

    copies = F.col("copies")
    return deduplicated.agg(
        sum_or_zero(copies).alias("loaded_rows"),
        sum_or_zero(F.when(F.col("transaction_id").isNull(), copies)).alias(
            "null_id_rows"
        ),
        sum_or_zero(copies - 1).alias("duplicate_rows"),
        F.count_if(~has_positive_amount()).alias("bad_amount_rows"),
        F.count_if(has_positive_amount() & ~has_currency()).alias(
            "missing_currency_rows"
        ),
        F.count_if(is_valid()).alias("retained_rows"),
    )


def split_dropped(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cleansed rows and the dropped payloads, with a ``reason`` for each drop.

    Ranking all rows per id would sort every null-id payload in a single task. Instead, rows are
    given a row id and materialized, and duplicates are those whose row id was not selected.
    """
    parsed = parse_payloads(raw, keep=[PAYLOAD_COLUMN]).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    with_row_id = materialize(parsed, "payloads")
    deduplicated = materialize(
        deduplicate_by_id(with_row_id, then_by=[PAYLOAD_COLUMN, "_row"]).drop(
            PAYLOAD_COLUMN
        ),
        "lowest",
    )

    is_selected = F.col("_chosen").isNotNull()
    reason = (
        F.when(has_no_fields(), "no_fields")
        .when(~is_selected & F.col("transaction_id").isNull(), "no_id")
        .when(~is_selected, "duplicate")
        .when(~has_positive_amount(), "bad_amount")
        .when(~has_currency(), "no_currency")
    )
    flagged = with_row_id.join(
        deduplicated.select("_row", F.lit(True).alias("_chosen")), "_row", "left"
    )
    with_reason = flagged.select(
        PAYLOAD_COLUMN, "transaction_id", reason.alias("reason")
    )
    cleansed = deduplicated.filter(is_valid()).select(*TRANSACTION_FIELDS)
    return cleansed, with_reason.filter(F.col("reason").isNotNull())


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Report each duplicated id with its row count, distinct version count, and whether cleansing
    drops the id even though one of its rows is valid."""
    versions = (
        transactions.filter(F.col("transaction_id").isNotNull())
        .groupBy(*TRANSACTION_FIELDS)
        .agg(F.count("*").alias("_copies"))
    )
    id_stats = deduplicate_with_aggregates(
        versions,
        F.sum("_copies").alias("copies"),
        F.count("*").alias("versions"),
        F.sum(F.when(is_valid(), F.col("_copies")).otherwise(0)).alias("valid_copies"),
    )
    is_lost = (F.col("valid_copies") > 0) & ~is_valid()
    return id_stats.filter(F.col("copies") > 1).select(
        "transaction_id", "copies", "versions", "valid_copies", is_lost.alias("lost")
    )
