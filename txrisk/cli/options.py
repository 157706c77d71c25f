"""Command registration, shared CLI options, and helpers that resolve parsed arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txrisk.schema import LIVE_TOPIC, TRANSACTION_KEYS
from txrisk.sources.tables import Table, open_table
from txrisk.sources.topics import FolderTopic, KafkaTopic, Topic
from txrisk.streaming.runner import StreamRun

Option = Callable[[ArgumentParser], object]
# A job returns its exit status, or None on success.
Job = Callable[[SparkSession, Namespace], int | None]

_PREVIEW_ROWS = 20


class UsageError(ValueError):
    """Raised when a command's options parse correctly but form an invalid combination."""


@dataclass(frozen=True)
class Command:
    name: str
    options: Sequence[Option]
    job: Job


class CommandRegistry(list[Command]):
    """Registry of one module's commands. Each job's docstring is used as its help text."""

    def add(self, name: str, *options: Option) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self.append(Command(name, options, job))
            return job

        return register


def option(flag: str, help_text: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def folder(flag: str, help_text: str) -> Option:
    return option(flag, help_text, metavar="FOLDER", required=True)


def optional_folder(flag: str, help_text: str) -> Option:
    return option(flag, help_text, metavar="FOLDER")


def bool_option(flag: str, help_text: str) -> Option:
    return option(flag, help_text, action="store_true")


def int_option(flag: str, help_text: str, default: int) -> Option:
    return option(
        flag,
        f"{help_text} (default: {default})",
        type=int,
        default=default,
        metavar="N",
    )


def instant(flag: str, help_text: str, required: bool = False) -> Option:
    def parse_aware_datetime(text: str) -> datetime:
        timestamp = datetime.fromisoformat(text)
        if timestamp.tzinfo is None:
            raise ArgumentTypeError("give a zone, as in 2026-03-08T00:00:00Z")
        return timestamp

    return option(
        flag, help_text, type=parse_aware_datetime, metavar="TIME", required=required
    )


def key_value_option(flag: str, help_text: str) -> Option:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    kwargs = {
        "type": parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    return option(flag, f"{help_text}; may be repeated", **kwargs)


RAW_OPTION = folder("--raw", "the raw (Bronze) payloads")
REPORT_OPTION = folder("--report", "the report")
OUTPUT_OPTION = optional_folder(
    "--output", "store the result in this new folder instead of showing it"
)


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` as Parquet if ``--output`` is set; otherwise show its first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_PREVIEW_ROWS, truncate=False)


def table_options(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_argument_group("table")
    group.add_argument(
        "--table", required=required, metavar="NAME", help="such as db.transactions"
    )
    group.add_argument(
        "--provider",
        default="parquet",
        help="parquet (default), or a format such as iceberg",
    )
    group.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="home of Parquet tables (default: Spark's warehouse)",
    )


def table_from_args(
    spark: SparkSession,
    args: Namespace,
    keys: Sequence[str] = TRANSACTION_KEYS,
    name: str = "",
) -> Table:
    """Open table ``name`` (default: ``--table``) with the configured provider and warehouse."""
    return open_table(spark, name or args.table, keys, args.warehouse, args.provider)


def read_transactions_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read ``--table``, which may also be any table or view registered in the catalog."""
    return spark.table(table_from_args(spark, args).name)


def topic_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topic")
    backend_group = group.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--servers", metavar="HOST:PORT", help="Kafka bootstrap servers"
    )
    backend_group.add_argument(
        "--topic-folder", metavar="FOLDER", help="broker records as Parquet files"
    )
    group.add_argument(
        "--topic",
        default=LIVE_TOPIC,
        help="a name, or several to read: a,b (default: %(default)s)",
    )
    key_value_option("--kafka-option", "an option of Spark's Kafka connector")(group)


def topic_from_args(args: Namespace, files_per_batch: int | None = None) -> Topic:
    if args.servers:
        return KafkaTopic(args.servers, args.topic, dict(args.kafka_option))
    return FolderTopic(args.topic_folder, args.topic, files_per_batch=files_per_batch)


def stream_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("stream")
    folder(
        "--checkpoint", "progress and state; a restart on it goes on where it stopped"
    )(group)
    group.add_argument(
        "--interval",
        help="run for ever, a batch every '30 seconds' (default: catch up and end)",
    )
    group.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="fixed by a checkpoint's first run",
    )
    group.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="most files of a folder in one batch",
    )


def stream_run_from_args(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval, args.state_partitions)


def read_stream_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the configured topic as a streaming DataFrame."""
    return topic_from_args(args, args.files_per_batch).stream(spark)
