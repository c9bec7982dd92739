"""Run any report or job from the command line. Options are derived from the entry point's parameters."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tillbook.catalog import QUERY_PACKAGES, discover_entry_points
from tillbook.session import build_session
from tillbook.sources.formats import FORMATS, read_files, write_files

_CONVERTERS = {int: int, float: float, date: date.fromisoformat}


def build_parser(packages: Sequence[str] = QUERY_PACKAGES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail sales and customer analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_entry_points(packages).items():
        summary = inspect.getdoc(job).splitlines()[0]
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        command.add_argument("source", help="folder that holds the tables")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            converter = _CONVERTERS.get(param.annotation, str)
            if param.default is param.empty:
                command.add_argument(flag, type=converter, required=True)
            else:
                command.add_argument(
                    flag,
                    type=converter,
                    default=param.default,
                    help="default: %(default)s",
                )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the whole result to this new folder",
        )
        command.add_argument(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="file format for --save",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        command.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = QUERY_PACKAGES
) -> None:
    options = vars(build_parser(packages).parse_args(argv))
    job, save, file_format, show, master = (
        options.pop(name) for name in ("job", "save", "format", "show", "master")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = build_session(master)
    result = job(spark, **options)
    if save:
        write_files(result, save, file_format)
        result = read_files(spark, save, file_format, result.schema)
    result.show(show, truncate=False)
