"""Settlement ledger of the balances the gateway owes its merchants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.times import utc_date
from txrisk.operators.contract import has_valid_amount
from txrisk.operators.parsing import filter_with_event_time
from txrisk.operators.reviews import get_verdict_changes

_ACCOUNT_KEYS = ("merchant_id", "currency")

# Amounts below this are summed as decimals, with headroom for a million maximum-size values.
MAX_SETTLEMENT_AMOUNT = 1e30
_MONEY_TYPE = "decimal(38,2)"


def settlement_ledger(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute ledger totals and the closing balance per merchant, currency and UTC day.

    A payment is credited on its event date. It is charged back on the day its verdict changes to
    fraud and credited again on the day that verdict is reversed, so reviews never restate a closed
    day. Sums use decimals, which keeps the balance exact to the cent regardless of history length.
    Payments too large for decimal sums are excluded and counted in ``unbookable_count``.
    """
    valid_payments = filter_with_event_time(
        payments.filter(F.col("merchant_id").isNotNull() & has_valid_amount())
    )
    is_bookable = F.col("amount") < MAX_SETTLEMENT_AMOUNT
    verdict_changes = get_verdict_changes(reviews).filter("is_fraud OR was_fraud")
    disputed_payments = valid_payments.filter(is_bookable).join(
        verdict_changes, "transaction_id"
    )

    def build_entries(
        df: DataFrame, booked_at: Column, entry_type: Column
    ) -> DataFrame:
        ledger_date = utc_date(booked_at)
        amount = F.when(is_bookable, F.col("amount").cast(_MONEY_TYPE))
        entry_columns = {
            "ledger_date": ledger_date,
            "kind": entry_type,
            "money": amount,
        }
        return df.withColumns(entry_columns).select(*_ACCOUNT_KEYS, *entry_columns)

    payment_entry_type = F.when(is_bookable, "payment").otherwise("unbookable")
    dispute_entry_type = F.when(F.col("is_fraud"), "chargeback").otherwise("reversal")
    ledger_entries = build_entries(
        valid_payments, F.col("event_time"), payment_entry_type
    ).union(
        build_entries(
            disputed_payments,
            F.greatest("event_time", "reviewed_at"),
            dispute_entry_type,
        )
    )

    def count_entries(entry_type: str) -> Column:
        return F.count_if(F.col("kind") == entry_type)

    def sum_amounts(entry_type: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("kind") == entry_type, F.col("money"))))

    daily_totals = ledger_entries.groupBy(*_ACCOUNT_KEYS, "ledger_date").agg(
        count_entries("payment").alias("transaction_count"),
        sum_amounts("payment").alias("takings"),
        count_entries("chargeback").alias("chargeback_count"),
        sum_amounts("chargeback").alias("charged_back"),
        count_entries("reversal").alias("reversal_count"),
        sum_amounts("reversal").alias("credited_back"),
        count_entries("unbookable").alias("unbookable_count"),
    )
    # After aggregation each account has one row per day, so skew is not a concern for this window.
    running_window = Window.partitionBy(*_ACCOUNT_KEYS).orderBy("ledger_date")
    balance = F.sum(F.expr("takings - charged_back + credited_back")).over(
        running_window
    )
    money_columns = ("takings", "charged_back", "credited_back", "balance")
    return daily_totals.withColumn("balance", balance).withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )
