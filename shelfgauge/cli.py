"""CLI with one subcommand per query or job, exposing keyword-only parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType

from pyspark.sql import DataFrame, SparkSession

from shelfgauge import catalog
from shelfgauge.session import create_session
from shelfgauge.sources.csv_files import write_csv
from shelfgauge.sources.snapshots import Snapshot


def published(
    spark: SparkSession, location: str, *, table: str | None = None
) -> DataFrame:
    """List the tables and paths in the latest published snapshot, or show a single table."""
    snapshot = Snapshot.latest(spark, location)
    if table:
        return snapshot.read(table)
    tables = [(name, snapshot.paths(name)) for name in sorted(snapshot.tables)]
    return spark.createDataFrame(tables, "table_name STRING, paths ARRAY<STRING>")


def unused_folders(spark: SparkSession, location: str) -> DataFrame:
    """List folders from earlier runs that the latest snapshot no longer references."""
    folders = Snapshot.latest(spark, location).unused_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder STRING")


COMMANDS = catalog.QUERIES | {"published": published, "unused_folders": unused_folders}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query or job, and print or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfgauge").setLevel(logging.INFO)
    handler = COMMANDS[args.command]
    result_df = handler(
        create_session(args.master),
        args.location,
        **_resolve_options(handler, vars(args)),
    )
    if args.save_csv:
        write_csv(result_df, args.save_csv)
    elif args.save_parquet:
        result_df.write.parquet(args.save_parquet)
    else:
        result_df.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "shelfgauge", description="Retail shelf-price analytics."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, handler in COMMANDS.items():
        docstring = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument("location", help="the folder that holds the tables")
        for option, annotation, default in _get_keyword_params(handler):
            if dataclasses.is_dataclass(annotation):
                for field in dataclasses.fields(annotation):
                    _add_option(
                        subparser, f"{option}_{field.name}", field.type, field.default
                    )
            else:
                _add_option(subparser, option, annotation, default)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        output_group.add_argument(
            "--save-csv", metavar="FOLDER", help="a new folder for all rows"
        )
        output_group.add_argument(
            "--save-parquet", metavar="FOLDER", help="a new folder for all rows"
        )
    return parser


def _get_keyword_params(handler: Callable) -> list[tuple[str, type, object]]:
    return [
        (parameter.name, parameter.annotation, parameter.default)
        for parameter in inspect.signature(handler).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default
) -> None:
    if NoneType in typing.get_args(annotation):
        (annotation,) = set(typing.get_args(annotation)) - {NoneType}
    type_kwargs = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        Sequence: {"nargs": "*"},
        Mapping: {"nargs": "+", "metavar": "NAME=VALUE", "action": _KeyValueAction},
    }.get(typing.get_origin(annotation) or annotation, {"type": annotation})
    # Scratch space is deleted when the application exits, so CLI jobs need an explicit output path.
    required = name == "output"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=argparse.SUPPRESS,
        required=required,
        help=(
            "where the job publishes its tables" if required else f"default: {default}"
        ),
        **type_kwargs,
    )


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _resolve_options(
    handler: Callable, args: Mapping[str, object]
) -> dict[str, object]:
    options = {}
    for name, annotation, _ in _get_keyword_params(handler):
        if name in args:
            options[name] = args[name]
        elif dataclasses.is_dataclass(annotation):
            option_names = {
                field.name: f"{name}_{field.name}"
                for field in dataclasses.fields(annotation)
            }
            fields = {
                field: args[option]
                for field, option in option_names.items()
                if option in args
            }
            if fields:
                options[name] = annotation(**fields)
    return options
