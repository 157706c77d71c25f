"""Commands that build models and sketches from the cleansed table and apply them."""

from argparse import Namespace

from pyspark.sql import SparkSession

from txrisk.cli.options import (
    OUTPUT_OPTION,
    RAW_OPTION,
    CommandRegistry,
    write_or_show,
    folder,
    instant,
    bool_option,
    table_options,
    read_transactions_from_args,
)
from txrisk.models.drift import compute_feature_drift
from txrisk.models.forecast import forecast_week, detect_traffic_incidents
from txrisk.models.fraud import FraudModel
from txrisk.operators.parsing import filter_with_event_time
from txrisk.plans.bronze import read_raw
from txrisk.schema import FRAUD_REVIEW_SCHEMA
from txrisk.sketches import distinct, membership

commands = CommandRegistry()

_MODEL_OPTION = folder("--model", "a model saved by train")
_NEW_SUMMARY_OPTION = folder("--summary", "a new folder for the summary")


@commands.add(
    "train",
    table_options,
    folder("--reviews", "the analysts' fraud reviews"),
    folder("--model", "a new folder for the model"),
    instant("--cutoff", "learn only from what was known before this time"),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the fraud model and save it with the history that its features need."""
    reviews = spark.read.schema(FRAUD_REVIEW_SCHEMA).parquet(args.reviews)
    FraudModel.train(
        read_transactions_from_args(spark, args), reviews, args.model, args.cutoff
    )


@commands.add("score", table_options, _MODEL_OPTION, OUTPUT_OPTION)
def score(spark: SparkSession, args: Namespace) -> None:
    """Compute a fraud score for each payment that has an event time."""
    scored_df = FraudModel.load(spark, args.model).score(
        filter_with_event_time(read_transactions_from_args(spark, args))
    )
    write_or_show(scored_df.select("transaction_id", "fraud_score"), args)


@commands.add("explain", table_options, _MODEL_OPTION, OUTPUT_OPTION)
def explain(spark: SparkSession, args: Namespace) -> None:
    """List the reasons for every fraud score of 0.5 or higher."""
    model = FraudModel.load(spark, args.model)
    write_or_show(
        model.explain(filter_with_event_time(read_transactions_from_args(spark, args))),
        args,
    )


@commands.add(
    "drift",
    table_options,
    _MODEL_OPTION,
    instant("--cutoff", "where the model's training data ends", required=True),
    OUTPUT_OPTION,
)
def drift(spark: SparkSession, args: Namespace) -> None:
    """Report weekly feature drift since the fraud model's training cutoff."""
    history = FraudModel.load(spark, args.model).history
    write_or_show(
        compute_feature_drift(
            filter_with_event_time(read_transactions_from_args(spark, args)),
            history,
            args.cutoff,
        ),
        args,
    )


@commands.add(
    "forecast",
    table_options,
    instant("--start", "the first hour to forecast", required=True),
    bool_option(
        "--incidents", "list only the surges and outages of a week that is over"
    ),
    OUTPUT_OPTION,
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast a week of hourly payment counts for each currency."""
    forecast_df = forecast_week(read_transactions_from_args(spark, args), args.start)
    write_or_show(
        detect_traffic_incidents(forecast_df) if args.incidents else forecast_df, args
    )


@commands.add("summarize-ids", table_options, _NEW_SUMMARY_OPTION)
def summarize_ids(spark: SparkSession, args: Namespace) -> None:
    """Store a Bloom filter of a table's transaction IDs."""
    membership.build_id_bloom_filter(
        read_transactions_from_args(spark, args)
    ).write.parquet(args.summary)


@commands.add(
    "screen-ids",
    RAW_OPTION,
    folder("--summary", "stored by summarize-ids"),
    OUTPUT_OPTION,
)
def screen_ids(spark: SparkSession, args: Namespace) -> None:
    """Check newly landed IDs against the stored Bloom filter for possible duplicates."""
    bloom_filter = spark.read.parquet(args.summary)
    write_or_show(
        membership.screen_payloads(read_raw(spark, args.raw), bloom_filter), args
    )


@commands.add("summarize-payers", table_options, _NEW_SUMMARY_OPTION)
def summarize_payers(spark: SparkSession, args: Namespace) -> None:
    """Store a sketch of distinct payers per merchant and day."""
    distinct.build_daily_payer_sketches(
        read_transactions_from_args(spark, args)
    ).write.parquet(args.summary)


@commands.add(
    "weekly-payers", folder("--summary", "stored by summarize-payers"), OUTPUT_OPTION
)
def weekly_payers(spark: SparkSession, args: Namespace) -> None:
    """Estimate each merchant's distinct payers over a rolling week using only stored sketches."""
    write_or_show(
        distinct.estimate_rolling_weekly_payers(spark.read.parquet(args.summary)), args
    )
