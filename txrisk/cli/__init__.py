"""The ``txrisk`` CLI: one subcommand per job, with input and output locations as options.

Exits with 0 on success and 1 on a failed quality gate or any error, for use by schedulers.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txrisk.cli import analyses, erasure, learning, maintenance, medallion, streams
from txrisk.cli.options import UsageError, key_value_option
from txrisk.plans.gate import UnreadableTable
from txrisk.plans.runs import GateHalted
from txrisk.session import build_session
from txrisk.sources.scratch import clearing_intermediates
from txrisk.sources.tables import SchemaMismatch

log = logging.getLogger(__name__)

COMMANDS = [
    command
    for module in (medallion, maintenance, erasure, streams, analyses, learning)
    for command in module.commands
]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Payment-risk jobs on Spark."
    )
    key_value_option("--conf", "a Spark setting")(parser)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command in COMMANDS:
        description = inspect.getdoc(command.job) or ""
        subparser = subparsers.add_parser(
            command.name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=command.job)
        for add_option in command.options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status, creating a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    spark = spark or build_session(f"txrisk {args.command}", dict(args.conf))
    try:
        with clearing_intermediates():
            return args.job(spark, args) or 0
    except (GateHalted, SchemaMismatch, UnreadableTable, UsageError) as error:
        log.error("%s", error)
        return 1
