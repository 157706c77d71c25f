"""Query entry points that compute reports and fraud signals from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.analytics import (
    addresses,
    adjustments,
    blocklists,
    cohorts,
    merchants,
    rule_mining,
    settlement,
    users,
    verdicts,
)
from txrisk.sources.datasets import load
from txrisk.sources.scratch import new_folder


def merchant_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's volume, distinct users and IP addresses, and top-user share."""
    return merchants.risk_metrics(load(spark, data_dir, "payments"))


def merchant_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose amounts are outliers for their merchant."""
    return merchants.amount_outliers(load(spark, data_dir, "payments"))


def merchant_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a merchant's payment count far exceeded its prior 7-day mean."""
    return merchants.volume_spikes(load(spark, data_dir, "payments"))


def merchant_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's confirmed fraud rate."""
    reviews = load(spark, data_dir, "fraud_reviews")
    return merchants.fraud_rates(load(spark, data_dir, "payments"), reviews)


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where fraud victims paid in the two weeks before their first fraud."""
    reviews = load(spark, data_dir, "fraud_reviews")
    return merchants.common_purchase_points(load(spark, data_dir, "payments"), reviews)


def merchant_settlement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's daily sales, fraud chargebacks, reversals and running balance."""
    reviews = load(spark, data_dir, "fraud_reviews")
    return settlement.settlement_ledger(load(spark, data_dir, "payments"), reviews)


def adjustment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refunds, chargebacks and reversals against payments and write out exceptions."""
    adjustments_df = load(spark, data_dir, "payment_adjustments")
    exceptions_dir = new_folder(spark, "exceptions")
    return adjustments.reconcile_and_write_exceptions(
        adjustments_df, load(spark, data_dir, "payments"), exceptions_dir
    )


def fraud_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal feature combinations for which at least half of reviewed payments are fraud."""
    reviews = load(spark, data_dir, "fraud_reviews")
    return rule_mining.mine_rules(load(spark, data_dir, "payments"), reviews)


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return cohorts.user_retention(load(spark, data_dir, "payments"))


def fraud_label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly fraud was confirmed for each week's payments."""
    reviews = load(spark, data_dir, "fraud_reviews")
    return cohorts.label_maturity(load(spark, data_dir, "payments"), reviews)


def verdict_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose fraud verdict was overturned by a later review."""
    return verdicts.reversals(load(spark, data_dir, "fraud_reviews"))


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its user's activity in the trailing hour and day."""
    return users.velocity(load(spark, data_dir, "payments"))


def user_history_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with account takeover signals."""
    return users.takeover_signals(load(spark, data_dir, "payments"))


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above the user's historical spend."""
    return users.spend_spikes(load(spark, data_dir, "payments"))


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose payments are each under USD 1,000 but reach that total within 24 hours."""
    fx_rates = load(spark, data_dir, "fx_rates")
    return users.structuring_alerts(load(spark, data_dir, "payments"), fx_rates)


def velocity_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts, precision and recall of the 10-minute velocity rule at thresholds 1 to 20."""
    reviews = load(spark, data_dir, "fraud_reviews")
    return users.backtest_velocity_rule(load(spark, data_dir, "payments"), reviews)


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest blocking users, merchants or IP addresses after one to three fraud reports."""
    reviews = load(spark, data_dir, "fraud_reviews")
    return blocklists.backtest(load(spark, data_dir, "payments"), reviews)


def user_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's IP address history with validity intervals."""
    return addresses.address_history(load(spark, data_dir, "payments"))


def subnet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments, distinct IP addresses and distinct users per /24 subnet."""
    return addresses.subnet_activity(load(spark, data_dir, "payments"))


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of payments from one IP address with five or more distinct users."""
    return addresses.card_testing_bursts(load(spark, data_dir, "payments"))
