"""Commands that maintain tables and alerts from a topic or a stream of cleansed payments."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from txrisk.cli.options import (
    CommandRegistry,
    folder,
    int_option,
    option,
    optional_folder,
    read_stream_from_args,
    stream_run_from_args,
    stream_options,
    table_from_args,
    table_options,
    topic_from_args,
    topic_options,
    read_transactions_from_args,
)
from txrisk.functions.times import MINUTE, SECOND
from txrisk.operators.risk import REPORT_KEYS
from txrisk.operators.volume import HOURLY_VOLUME_KEYS
from txrisk.schema import FRAUD_REVIEW_SCHEMA, TRANSACTION_SCHEMA
from txrisk.sources.tables import ParquetTable
from txrisk.sources.topics import stream_parquet
from txrisk.streaming import (
    alerts,
    live_tables,
    ordering,
    publishing,
    scoring,
    screening,
    sessions,
)
from txrisk.streaming.labels import maintain_labelled_payments
from txrisk.streaming.retention import RetentionHorizon
from txrisk.streaming.runner import await_all

commands = CommandRegistry()

_TOPIC_SOURCE_OPTIONS = (topic_options, stream_options)
_PAYMENT_SOURCE_OPTIONS = (
    folder("--payments", "where files of cleansed payments arrive"),
    stream_options,
)
_OUTPUT_OPTION = folder("--output", "where the stream appends its rows")
_HORIZON_OPTIONS = (
    option("--horizon", "forget state that is older than this, such as '30 days'"),
    optional_folder(
        "--late", "where rows beyond the horizon go (default: CHECKPOINT/late)"
    ),
)


def _horizon_from_args(args: Namespace) -> RetentionHorizon | None:
    return (
        RetentionHorizon(args.horizon, args.late or f"{args.checkpoint}/late")
        if args.horizon
        else None
    )


def _read_payments_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_parquet(
        spark, args.payments, TRANSACTION_SCHEMA, args.files_per_batch
    )


@commands.add(
    "stream-publish",
    folder("--events", "where files of the gateway's events arrive"),
    *_TOPIC_SOURCE_OPTIONS,
    folder("--rejects", "where the rejected events go"),
)
def stream_publish(spark: SparkSession, args: Namespace) -> None:
    """Validate and publish events as they arrive."""
    events = stream_parquet(
        spark, args.events, TRANSACTION_SCHEMA, args.files_per_batch
    )
    await_all(
        publishing.publish_stream(
            events, topic_from_args(args), args.rejects, stream_run_from_args(args)
        )
    )


@commands.add("stream-archive", *_TOPIC_SOURCE_OPTIONS, _OUTPUT_OPTION)
def stream_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive raw broker records with their keys and offsets, for staging and monitoring."""
    await_all(
        stream_run_from_args(args).append(
            read_stream_from_args(spark, args), args.output
        )
    )


@commands.add("stream-ids", *_TOPIC_SOURCE_OPTIONS, _OUTPUT_OPTION, *_HORIZON_OPTIONS)
def stream_ids(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the stream by transaction id to drop broker redeliveries."""
    records = read_stream_from_args(spark, args)
    await_all(
        *live_tables.append_new_transactions(
            records, args.output, stream_run_from_args(args), _horizon_from_args(args)
        )
    )


@commands.add("stream-cleanse", *_TOPIC_SOURCE_OPTIONS, table_options)
def stream_cleanse(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the cleansed table to match a full refresh of the topic."""
    table = table_from_args(spark, args)
    await_all(
        live_tables.maintain_cleansed_table(
            read_stream_from_args(spark, args), table, stream_run_from_args(args)
        )
    )


@commands.add("stream-report", *_PAYMENT_SOURCE_OPTIONS, table_options)
def stream_report(spark: SparkSession, args: Namespace) -> None:
    """Maintain the risk report table."""
    table = table_from_args(spark, args, REPORT_KEYS)
    await_all(
        live_tables.maintain_risk_report(
            _read_payments_stream(spark, args), table, stream_run_from_args(args)
        )
    )


@commands.add(
    "stream-volume",
    *_TOPIC_SOURCE_OPTIONS,
    table_options,
    folder("--untimely", "where records go that are too late or from wrong clocks"),
    *_HORIZON_OPTIONS,
)
def stream_volume(spark: SparkSession, args: Namespace) -> None:
    """Maintain the hourly volume table."""
    records = read_stream_from_args(spark, args)
    table = table_from_args(spark, args, HOURLY_VOLUME_KEYS)
    run = stream_run_from_args(args)
    await_all(
        *live_tables.maintain_hourly_volume(
            records, table, args.untimely, run, _horizon_from_args(args)
        )
    )


@commands.add(
    "stream-quality", *_TOPIC_SOURCE_OPTIONS, table_options, *_HORIZON_OPTIONS
)
def stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of data quality counts per topic and five-minute window."""
    table = table_from_args(spark, args, live_tables.QUALITY_WINDOW_KEYS)
    records = read_stream_from_args(spark, args)
    run = stream_run_from_args(args)
    await_all(
        *live_tables.maintain_quality_windows(
            records, table, run, horizon=_horizon_from_args(args)
        )
    )


@commands.add(
    "stream-throughput", *_TOPIC_SOURCE_OPTIONS, table_options, *_HORIZON_OPTIONS
)
def stream_throughput(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of records and bytes per second by topic, for a live dashboard."""
    records = read_stream_from_args(spark, args)
    table = table_from_args(spark, args, live_tables.THROUGHPUT_KEYS)
    await_all(
        *live_tables.maintain_throughput(
            records, table, stream_run_from_args(args), _horizon_from_args(args)
        )
    )


@commands.add(
    "stream-velocity",
    *_PAYMENT_SOURCE_OPTIONS,
    table_options,
    int_option("--min-payments", "payments that raise an alert", 5),
    int_option("--minutes", "length of a window", 10),
    *_HORIZON_OPTIONS,
)
def stream_velocity(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of velocity alerts: users with many payments in a short window."""
    queries = alerts.alert_on_velocity(
        _read_payments_stream(spark, args),
        table_from_args(spark, args, alerts.VELOCITY_ALERT_KEYS),
        stream_run_from_args(args),
        args.min_payments,
        args.minutes * MINUTE,
        _horizon_from_args(args),
    )
    await_all(*queries)


@commands.add(
    "stream-card-testing",
    *_PAYMENT_SOURCE_OPTIONS,
    table_options,
    int_option("--min-users", "accounts that raise an alert", 5),
    int_option("--minutes", "length of a window", 10),
)
def stream_card_testing(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of card-testing alerts: IP addresses used by many accounts in a short window."""
    query = alerts.alert_on_card_testing(
        _read_payments_stream(spark, args),
        table_from_args(spark, args, alerts.CARD_TESTING_ALERT_KEYS),
        stream_run_from_args(args),
        args.min_users,
        args.minutes * MINUTE,
    )
    await_all(query)


@commands.add(
    "stream-labels",
    *_PAYMENT_SOURCE_OPTIONS,
    folder("--reviews", "where files of the analysts' fraud reviews arrive"),
    table_options,
)
def stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of reviewed payments with their latest verdicts."""
    reviews = stream_parquet(
        spark, args.reviews, FRAUD_REVIEW_SCHEMA, args.files_per_batch
    )
    payments = _read_payments_stream(spark, args)
    table = table_from_args(spark, args)
    await_all(
        maintain_labelled_payments(payments, reviews, table, stream_run_from_args(args))
    )


@commands.add(
    "stream-double-charges",
    *_PAYMENT_SOURCE_OPTIONS,
    _OUTPUT_OPTION,
    int_option("--seconds", "greatest distance between the two charges", 60),
    int_option(
        "--lanes", "pair a storm of equal charges in up to this many tasks, squared", 1
    ),
    *_HORIZON_OPTIONS,
)
def stream_double_charges(spark: SparkSession, args: Namespace) -> None:
    """Append pairs of payments that charge the same purchase under different ids."""
    payments = _read_payments_stream(spark, args)
    run = stream_run_from_args(args)
    max_gap = args.seconds * SECOND
    horizon = _horizon_from_args(args)
    await_all(
        *alerts.alert_on_double_charges(
            payments, args.output, run, max_gap, horizon, args.lanes
        )
    )


@commands.add(
    "stream-sessions",
    *_PAYMENT_SOURCE_OPTIONS,
    folder("--table-folder", "the Parquet table of sessions"),
    int_option("--minutes", "silence that ends a session", 30),
)
def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize payments by user and upsert the sessions into a table."""
    table = ParquetTable(spark, args.table_folder, sessions.SESSION_KEYS)
    session_gap = args.minutes * MINUTE
    await_all(
        sessions.upsert_sessions(
            _read_payments_stream(spark, args),
            table,
            stream_run_from_args(args),
            session_gap,
        )
    )


@commands.add("stream-screen", *_TOPIC_SOURCE_OPTIONS, table_options, _OUTPUT_OPTION)
def stream_screen(spark: SparkSession, args: Namespace) -> None:
    """Append records that are anomalous relative to the user's history in the cleansed table."""
    records = read_stream_from_args(spark, args)
    history = read_transactions_from_args(spark, args)
    await_all(
        screening.screen_against_history(
            records, history, args.output, stream_run_from_args(args)
        )
    )


@commands.add(
    "stream-order",
    *_TOPIC_SOURCE_OPTIONS,
    folder("--progress", "each key's latest event time"),
    _OUTPUT_OPTION,
)
def stream_order(spark: SparkSession, args: Namespace) -> None:
    """Append records from a single topic that arrive out of event-time order for their key."""
    records = read_stream_from_args(spark, args)
    run = stream_run_from_args(args)
    progress_table = ParquetTable(spark, args.progress, ordering.PROGRESS_KEYS)
    await_all(ordering.report_out_of_order(records, progress_table, args.output, run))


@commands.add(
    "stream-score",
    *_TOPIC_SOURCE_OPTIONS,
    folder("--model", "a model saved by train"),
    _OUTPUT_OPTION,
)
def stream_score(spark: SparkSession, args: Namespace) -> None:
    """Append a fraud score for every valid payment record."""
    records = read_stream_from_args(spark, args)
    await_all(
        scoring.score_records(
            records, args.model, args.output, stream_run_from_args(args)
        )
    )
