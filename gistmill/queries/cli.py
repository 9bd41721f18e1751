"""Command-line interface for the built-in queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from gistmill.cli import USER_ERRORS, report_error
from gistmill.queries import dumps, edits, links, models, pages, streams, texts, words
from gistmill.session import build_session
from gistmill.sources import outputs

MODULES = (dumps, pages, texts, words, edits, links, streams, models)


def available_queries(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in ``modules`` that accept ``data_dir`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = MODULES,
    program: str = "gistmill-query",
) -> int:
    """Run the selected query, show or write its result, and return the exit status."""
    queries = available_queries(modules)
    parser = argparse.ArgumentParser(
        prog=program,
        description="Run a ready-made query over a folder of Parquet tables.",
        epilog="\n".join(
            f"{name}: {query.__doc__.splitlines()[0]}"
            for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries,
        metavar="query",
        help="one of the queries listed below",
    )
    parser.add_argument("data_dir", help="folder that holds the tables")
    parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    parser.add_argument(
        "--master", help="where to run, unless Spark's own configuration says so"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    query = queries[args.query]
    try:
        if args.output is None:
            query(spark, args.data_dir).show()
        else:
            outputs.require_absent(spark, args.output)
            outputs.write_parquet(query(spark, args.data_dir), args.output)
    except USER_ERRORS as error:
        return report_error(parser, error)
    return 0
