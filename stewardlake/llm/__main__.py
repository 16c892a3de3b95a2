"""`python -m stewardlake.llm QUERY --tables FOLDER`: run one corpus query, and show or save its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stewardlake.cli import get_module_queries
from stewardlake.llm import queries
from stewardlake.session import build_session, temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and clean up its intermediate data."""
    queries_by_name = get_module_queries(queries)
    epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="python -m stewardlake.llm", epilog=epilog, formatter_class=formatter
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="QUERY",
        help="one of those listed below",
    )
    parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds the tables as NAME.parquet",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_scratch(spark):
        result = queries_by_name[args.query](spark, args.tables)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=60)


if __name__ == "__main__":
    main()
