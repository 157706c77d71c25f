"""``python -m txrisk.llm``: run a corpus query on a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txrisk.llm import queries
from txrisk.session import build_session
from txrisk.sources.scratch import clearing_intermediates

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m txrisk.llm", description=queries.__doc__
    )
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument(
        "--data", required=True, help="holds the tables, each as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"txrisk {args.query}")
    with clearing_intermediates():
        QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
