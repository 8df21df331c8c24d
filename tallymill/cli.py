"""Command-line interface: `run` executes a job, `query` outputs a typed result, and `store` inspects a store.

Keyword-only parameters of a job or query are exposed as options, so `min_count` becomes `--min-count`.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymill import catalog
from tallymill.models import METRICS
from tallymill.session import build_session, tune_shuffle_partitions
from tallymill.sinks.text import build_run_path, write_tsv
from tallymill.sources.lines import FILE_KINDS_SETTING
from tallymill.storage.files import FileSystem
from tallymill.storage.store import Store
from tallymill.streaming.runner import Pace

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on job failure. Usage errors exit with 2."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    name = arguments.name or arguments.verb
    try:
        arguments.action(build_session(f"tallymill {name}"), arguments)
    except Exception:
        log.exception("%s failed", name)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job and query in the catalog and one for stores."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Spark jobs for text, retail and viewing data."
    )
    subparsers = parser.add_subparsers(dest="verb", required=True)
    jobs = subparsers.add_parser(
        "run", help="run a job that writes text files or updates a store"
    )
    queries = subparsers.add_parser("query", help="show or save a typed result")
    jobs, queries = (
        group.add_subparsers(dest="name", required=True, metavar="NAME")
        for group in (jobs, queries)
    )

    for name, func in catalog.FILE_JOBS.items():
        subparser = _add_command(jobs, name, func, _run_file_job)
        subparser.add_argument(
            "--output", required=True, help="folder in which the run gets a new folder"
        )
        subparser.add_argument(
            "--run-id", help="suffix of the run's folder (default: the current time)"
        )
    for name, func in catalog.STORE_JOBS.items():
        subparser = _add_command(jobs, name, func, _run_store_job)
        subparser.add_argument(
            "--output", required=True, help="folder of the store to create or update"
        )
    for name, func in (catalog.QUERIES | catalog.VIEWS).items():
        subparser = _add_command(queries, name, func, _run_query)
        _add_result_options(subparser)

    store_parser = subparsers.add_parser(
        "store", help="describe a store, or show or save one of its tables"
    )
    store_parser.set_defaults(action=_inspect_store)
    store_parser.add_argument("path")
    store_parser.add_argument("name", nargs="?", metavar="table")
    store_parser.add_argument(
        "--obsolete",
        action="store_true",
        help="list the data folders that are no longer in use",
    )
    _add_result_options(store_parser)
    return parser


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="folder in which the result gets a new folder (default: show rows)",
    )
    parser.add_argument(
        "--run-id", help="suffix of the result's folder (default: the current time)"
    )
    parser.add_argument("--format", choices=["parquet", "tsv"], default="parquet")


def _add_command(
    subparsers: Any, name: str, func: Callable, handler: Callable
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(func)
    subparser = subparsers.add_parser(
        name, help=doc.splitlines()[0], description=doc, allow_abbrev=False
    )
    subparser.set_defaults(function=func, action=handler)
    subparser.add_argument(
        "--input", required=True, help="folder of text files or of Parquet tables"
    )
    subparser.add_argument(
        "--file-kinds",
        nargs="+",
        metavar="KIND=PREFIX",
        help="for text files whose name does not give their kind",
    )
    type_hints = typing.get_type_hints(func)
    for param in _get_keyword_params(func):
        if type_hints[param.name] is Pace:
            subparser.add_argument(
                "--every",
                help="keep running, with a batch at this interval, such as '1 minute'",
            )
            subparser.add_argument(
                "--files-per-batch", type=int, help="most files in one batch"
            )
        elif argparse_kwargs := _get_argparse_kwargs(type_hints[param.name]):
            is_required = param.default is inspect.Parameter.empty
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                required=is_required,
                default=argparse.SUPPRESS,
                help=None if is_required else f"(default: {param.default})",
                **argparse_kwargs,
            )
    return subparser


def _get_keyword_params(func: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(func).parameters.values()
    return [param for param in params if param.kind is inspect.Parameter.KEYWORD_ONLY]


def _get_argparse_kwargs(type_hint: Any) -> dict[str, Any] | None:
    """Return the `add_argument` kwargs for a type hint, or None if the type can only be passed from Python."""
    member_types = (
        typing.get_args(type_hint) if isinstance(type_hint, UnionType) else (type_hint,)
    )
    if member_types == (int, NoneType):
        return {"type": _parse_count_or_all, "metavar": "N|all"}
    return {
        int: {"type": int},
        float: {"type": float},
        str: {"type": str},
        bool: {"action": argparse.BooleanOptionalAction},
        Sequence: {"nargs": "+"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
    }.get(typing.get_origin(member_types[0]) or member_types[0])


def _parse_count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def _call_function(
    spark: SparkSession, arguments: argparse.Namespace, *paths: str
) -> Any:
    if arguments.file_kinds:
        spark.conf.set(FILE_KINDS_SETTING, ",".join(arguments.file_kinds))
    options = vars(arguments)
    if "every" in options:
        options = options | {"pace": Pace(arguments.every, arguments.files_per_batch)}
    else:
        tune_shuffle_partitions(spark, FileSystem(spark).size(arguments.input))
    kwargs = {
        param.name: options[param.name]
        for param in _get_keyword_params(arguments.function)
        if param.name in options
    }
    return arguments.function(spark, arguments.input, *paths, **kwargs)


def _resolve_and_print_output_dir(arguments: argparse.Namespace) -> str:
    """Return the run's output directory, printing it up front so that an interrupted run can be located."""
    output_dir = build_run_path(arguments.output, arguments.name, arguments.run_id)
    print(output_dir, flush=True)
    return output_dir


def _run_file_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _call_function(spark, arguments, _resolve_and_print_output_dir(arguments))


def _run_store_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _call_function(spark, arguments, arguments.output)
    store = Store(spark, arguments.output)
    print(f"{store.root} is at version {store.version}")
    if METRICS in store.marks:
        print(json.dumps(store.marks[METRICS]))


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_result(_call_function(spark, arguments), arguments)


def _inspect_store(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store = Store(spark, arguments.path)
    if arguments.name:
        _output_result(store.read(arguments.name), arguments)
    elif arguments.obsolete:
        print("\n".join(store.obsolete_folders()))
    else:
        table_sizes = {
            table: sum(segment.size for segment in store.segments(table))
            for table in store.tables
        }
        print(
            json.dumps(
                {
                    "version": store.version,
                    "table_bytes": table_sizes,
                    "marks": store.marks,
                },
                indent=2,
            )
        )


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output is None:
        df.show(truncate=80)
    elif arguments.format == "tsv":
        write_tsv(df, _resolve_and_print_output_dir(arguments))
    else:
        df.write.mode("errorifexists").parquet(_resolve_and_print_output_dir(arguments))
