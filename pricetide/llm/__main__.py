"""Run a corpus query on a dataset folder and store its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pricetide.llm import queries
from pricetide.session import build_session
from pricetide.storage.workspace import clean_up


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested query. A caller that passes `spark` is responsible for cleanup."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        name: query
        for name, query in functions
        if query.__module__ == queries.__name__ and query.__doc__
    }
    parser = argparse.ArgumentParser(
        prog="python -m pricetide.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:28}{query.__doc__}" for name, query in registry.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=registry, metavar="query")
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--out", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="Spark master, such as local[4]; leave out under spark-submit"
    )
    args = parser.parse_args(argv)
    session = spark or build_session(args.master)
    try:
        registry[args.query](session, args.data).write.parquet(args.out)
    finally:
        if spark is None:
            clean_up(session)


if __name__ == "__main__":
    main()
