"""Run a corpus query on a data directory: `python -m tallymill.llm <query> --input <folder> --output <folder>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tallymill.llm.queries import QUERIES
from tallymill.session import build_session, tune_shuffle_partitions
from tallymill.sinks.text import build_run_path
from tallymill.storage.files import FileSystem


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write its result as Parquet to a new directory, and print the output path."""
    parser = argparse.ArgumentParser(
        prog="tallymill.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input", required=True, help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder in which the result gets a new folder",
        )
    arguments = parser.parse_args(argv)

    spark = build_session(f"tallymill {arguments.name}")
    output_dir = build_run_path(arguments.output, arguments.name)
    tune_shuffle_partitions(spark, FileSystem(spark).size(arguments.input))
    QUERIES[arguments.name](spark, arguments.input).write.parquet(output_dir)
    print(output_dir)


if __name__ == "__main__":
    main()
