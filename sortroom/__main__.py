"""Run a job from the command line: ``python -m sortroom <job> <data> [options]``."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from typing import Any, Literal

from sortroom.jobs import discover_jobs
from sortroom.plans.registry_upkeep import publish_registry
from sortroom.session import build_session
from sortroom.sources.csv_files import CsvSource
from sortroom.sources.database import Database
from sortroom.sources.released import Released
from sortroom.sources.workspace import Workspace

_CONVERTERS = {int: int, float: float, str: str, datetime: datetime.fromisoformat}


def _argparse_options(hint: Any) -> dict[str, Any]:
    """Map a type hint to ``add_argument`` options. Unions use their first member."""
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if origin is Literal:
        return {"choices": type_args}
    if origin is Collection:
        return {"nargs": "+", **_argparse_options(type_args[0])}
    return _argparse_options(type_args[0]) if type_args else {"type": _CONVERTERS[hint]}


def _keyword_defaults(job: Callable) -> dict[str, Any]:
    return inspect.getfullargspec(job).kwonlydefaults or {}


def _parse_source(text: str) -> str | Database:
    return Database.from_settings(text) if text.endswith(".ini") else text


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "data",
        type=_parse_source,
        help="a folder of Parquet tables, or the .ini file of a database",
    )
    add(
        "--training-csv", help="take the training examples from this CSV file or folder"
    )
    add("--catalog-csv", help="take the label catalogue from this CSV file or folder")
    add(
        "--released-in",
        help="take the registry and predictions from this output folder",
    )
    add(
        "--publish-registry",
        action="store_true",
        help="write the changes to the database",
    )
    add("--result", help="a new folder for the result, which is else shown")
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job, exposing its keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="sortroom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    common_parser = _build_common_parser()
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        hints = typing.get_type_hints(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            parents=[common_parser],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for keyword, default in _keyword_defaults(job).items():
            flag = "--" + keyword.replace("_", "-")
            subparser.add_argument(
                flag, default=default, **_argparse_options(hints[keyword])
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job, data = discover_jobs()[args.job], args.data
    options = {keyword: getattr(args, keyword) for keyword in _keyword_defaults(job)}
    if args.publish_registry and not (
        isinstance(data, Database) and options.get("output_dir")
    ):
        parser.error("--publish-registry needs a database and --output-dir")
    if args.training_csv or args.catalog_csv:
        data = CsvSource(args.training_csv, args.catalog_csv, others=data)
    if args.released_in:
        data = Released(args.released_in, data)

    spark = build_session(f"sortroom {args.job}")
    result_df = job(spark, data, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)
    if args.publish_registry:
        publish_registry(Workspace(spark, options["output_dir"]), args.data)


if __name__ == "__main__":
    main()
