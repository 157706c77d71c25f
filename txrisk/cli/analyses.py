"""Commands that run an analysis on individually specified inputs or on a single data folder."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txrisk import schema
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
    volumes,
)
from txrisk.catalog import QUERIES
from txrisk.cli.options import (
    OUTPUT_OPTION,
    CommandRegistry,
    UsageError,
    write_or_show,
    folder,
    option,
    optional_folder,
    key_value_option,
    table_options,
    read_transactions_from_args,
)
from txrisk.graphs import accounts, communities, network, proximity
from txrisk.models import anomalies, segments
from txrisk.monitoring import consumers, counters, delivery, topics
from txrisk.operators import profiling
from txrisk.sketches import distinct, frequencies
from txrisk.sketches.lookalikes import SimilaritySearchConfig

commands = CommandRegistry()

# Inputs are resolved by parameter name: either ``payments`` or a key of ``_INPUT_FOLDERS``.
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "volume_rollup": volumes.rollup,
    "daily_top_spenders": volumes.daily_top_spenders,
    "user_exposure_usd": volumes.user_exposure,
    "amount_drift": volumes.weekly_amount_drift,
    "merchant_risk_metrics": merchants.risk_metrics,
    "merchant_amount_outliers": merchants.amount_outliers,
    "merchant_volume_spikes": merchants.volume_spikes,
    "merchant_fraud_rates": merchants.fraud_rates,
    "common_purchase_points": merchants.common_purchase_points,
    "merchant_settlement_ledger": settlement.settlement_ledger,
    "adjustment_reconciliation": adjustments.reconcile,
    "fraud_rule_mining": rule_mining.mine_rules,
    "user_cohort_retention": cohorts.user_retention,
    "fraud_label_maturity": cohorts.label_maturity,
    "verdict_reversals": verdicts.reversals,
    "user_velocity": users.velocity,
    "user_history_signals": users.takeover_signals,
    "spend_spikes": users.spend_spikes,
    "structuring_alerts": users.structuring_alerts,
    "velocity_rule_backtest": users.backtest_velocity_rule,
    "blocklist_backtest": blocklists.backtest,
    "user_address_history": addresses.address_history,
    "subnet_activity": addresses.subnet_activity,
    "card_testing_bursts": addresses.card_testing_bursts,
    "account_rings": accounts.account_rings,
    "ring_case_files": accounts.ring_case_files,
    "fraud_proximity": proximity.fraud_proximity,
    "risk_propagation": network.propagate_risk,
    "repeat_payment_core": network.repeat_payment_core,
    "payment_communities": communities.find_communities,
    "approx_user_risk": distinct.approximate_user_risk,
    "approx_amount_quantiles": frequencies.daily_amount_quantiles,
    "approx_hot_keys": frequencies.hot_keys,
    "approx_lookalike_users": SimilaritySearchConfig().pairs,
    "payment_anomaly_scores": anomalies.flagged_scores,
    "user_segments": segments.segment_users,
    "payload_schema_drift": profiling.schema_drift,
    "throughput_rate": counters.throughput,
    "topic_bytes_per_minute": counters.bytes_per_minute,
    "counter_resets_and_gaps": counters.resets_and_gaps,
    "consumer_lag": consumers.lag_at_commits,
    "consumer_stalls": consumers.stalls,
    "consumer_rewinds": consumers.rewinds,
    "partition_health": topics.partition_health,
    "ingest_delay_percentiles": topics.delay_percentiles,
    "topic_bronze_reconciliation": topics.reconcile,
    "key_placement_audit": delivery.key_placement_audit,
    "redelivery_delays": delivery.redelivery_delays,
    "horizon_backtest": delivery.horizon_backtest,
}

_INPUT_FOLDERS = {
    "reviews": (schema.FRAUD_REVIEW_SCHEMA, "the analysts' fraud reviews"),
    "adjustments": (schema.ADJUSTMENT_SCHEMA, "the bank's refunds and chargebacks"),
    "quotes": (schema.FX_RATE_SCHEMA, "exchange rates"),
    "raw": (schema.RAW_SCHEMA, "the raw (Bronze) payloads"),
    "records": (
        schema.BROKER_RECORD_SCHEMA,
        "broker records, as stream-archive stores them",
    ),
    "commits": (
        schema.CONSUMER_COMMIT_SCHEMA,
        "the positions that the broker's readers committed",
    ),
    "samples": (schema.METRIC_SAMPLE_SCHEMA, "the broker's scraped counters"),
}


@commands.add(
    "analyze",
    option("name", "one of: %(choices)s", choices=sorted(ANALYSES), metavar="NAME"),
    partial(table_options, required=False),
    *(
        optional_folder(f"--{name}", help_text)
        for name, (_, help_text) in _INPUT_FOLDERS.items()
    ),
    key_value_option(
        "--set", "a parameter of the analysis, with durations in microseconds"
    ),
    OUTPUT_OPTION,
)
def analyze(spark: SparkSession, args: Namespace) -> None:
    """Compute a report or fraud signal from the cleansed table and any other required inputs."""
    write_or_show(ANALYSES[args.name](**resolve_analysis_arguments(spark, args)), args)


@commands.add(
    "query",
    option("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="NAME"),
    folder("--data", "the datasets, each as <name>.parquet"),
    OUTPUT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run any of the library's queries on a data folder."""
    write_or_show(QUERIES[args.name](spark, args.data), args)


def resolve_analysis_arguments(
    spark: SparkSession, args: Namespace
) -> dict[str, object]:
    """Build the analysis's keyword arguments from its input DataFrames and ``--set`` overrides."""
    parameters = inspect.signature(ANALYSES[args.name]).parameters.values()
    inputs = {
        p.name: _read_input(spark, args, p.name)
        for p in parameters
        if p.annotation is DataFrame
    }
    param_types = {
        p.name: p.annotation for p in parameters if p.annotation in (int, float, str)
    }
    try:
        return inputs | {name: param_types[name](value) for name, value in args.set}
    except (KeyError, ValueError) as error:
        supported_params = ", ".join(
            f"{name} ({param_type.__name__})"
            for name, param_type in param_types.items()
        )
        raise UsageError(
            f"{args.name} has these parameters: {supported_params or 'none'}"
        ) from error


def _read_input(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    flag = "table" if name == "payments" else name
    if not getattr(args, flag):
        raise UsageError(f"{args.name} needs --{flag}")
    if flag == "table":
        return read_transactions_from_args(spark, args)
    input_schema, _ = _INPUT_FOLDERS[name]
    return spark.read.schema(input_schema).parquet(getattr(args, name))
