"""Run one corpus query over a source and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadstead.llm.queries import QUERIES
from loadstead.queries import bind_parameters
from loadstead.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m loadstead.llm", description=__doc__
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of %(choices)s"
    )
    parser.add_argument(
        "--source",
        required=True,
        help="a folder of <table>.parquet, or catalog:<database>",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    args = parser.parse_args(argv)
    query = bind_parameters(
        QUERIES[args.query], dict(param.split("=", 1) for param in args.set)
    )
    query(spark or build_session("loadstead"), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
