"""Command-line interface. Each job is a subcommand whose options are the job's keyword-only parameters.

Designed for schedulers: jobs report as of the machine's local time unless ``--now`` or ``--today`` is given,
and each input table is validated against its declared schema before the job uses it.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.dates import to_moment
from ordermill.jobs import JOBS, get_as_of_arguments, parameters, reads_source
from ordermill.plans.reconciliation.near_misses import with_corrected_codes
from ordermill.session import build_session
from ordermill.sources.formats import WRITE_OPTIONS, ControlTotalError, write_files
from ordermill.sources.schemas import SCHEMAS
from ordermill.sources.stored import StoredTable
from ordermill.sources.tables import InputError, Locations, check_tables
from ordermill.views import TABLE_VIEWS, create_views


def _first_union_type(annotation):
    """Return a union's first member, which is the type used on the command line. Other types pass through."""
    is_union = typing.get_origin(annotation) in (types.UnionType, typing.Union)
    return typing.get_args(annotation)[0] if is_union else annotation


def _get_arg_converter(annotation) -> Callable[[str], object]:
    arg_type = _first_union_type(annotation)
    if typing.get_origin(arg_type) is not tuple:
        return to_moment if arg_type is datetime else arg_type

    def comma_separated(text: str) -> tuple:
        return tuple(
            convert(part)
            for convert, part in zip(
                typing.get_args(arg_type), text.split(","), strict=True
            )
        )

    return comma_separated


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = _first_union_type(parameter.annotation)
    if arg_type is bool:
        kwargs = {"action": "store_true"}
    elif typing.get_origin(arg_type) in (Collection, Sequence):
        kwargs = {
            "nargs": "+",
            "type": _get_arg_converter(typing.get_args(arg_type)[0]),
        }
    else:
        kwargs = {"type": _get_arg_converter(arg_type)}
    if parameter.default is parameter.empty:
        kwargs.update(required=True)
    else:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    now = datetime.now().replace(microsecond=0)
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--source", required=True, help="folder of the input, or catalog:<database>"
    )
    input_parser.add_argument(
        "--erp-source", help="location of the ERP's tables, if they lie elsewhere"
    )
    input_parser.add_argument(
        "--crm-source", help="location of the CRM's table, if it lies elsewhere"
    )
    input_parser.add_argument(
        "--correct-codes",
        action="store_true",
        help="overlook case and spaces in known codes",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print; default: 20",
    )
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder instead"
    )
    output_parser.add_argument(
        "--save-format", choices=list(WRITE_OPTIONS), default="parquet"
    )

    parser = argparse.ArgumentParser(
        prog="ordermill", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "check",
        parents=[input_parser],
        help="Check the columns and types of all input tables.",
    )
    sql_parser = subparsers.add_parser(
        "sql",
        parents=[input_parser, output_parser],
        help="Run Spark SQL over tables and reports.",
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--views",
        nargs="+",
        default=TABLE_VIEWS,
        help="tables and reports; default: all tables",
    )
    sql_parser.add_argument(
        "--now",
        type=to_moment,
        default=now,
        help="the reports' moment; default: %(default)s",
    )
    sql_parser.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="for :NAME",
    )
    table_parser = subparsers.add_parser(
        "table", parents=[output_parser], help="Show, export or tidy up a stored table."
    )
    table_parser.add_argument("folder")
    table_parser.add_argument(
        "--compact",
        action="store_true",
        help="gather appended files, while no job writes to it",
    )
    table_parser.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that it no longer uses",
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[input_parser, output_parser],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in parameters(job).values():
            _add_option(job_parser, parameter)
        job_parser.set_defaults(**get_as_of_arguments(job, now))
    return parser


def _read_stored_table(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    table = StoredTable(spark, args.folder)
    if not table.exists:
        raise InputError(f"no table is stored in {args.folder}")
    if args.compact:
        table.compact()
    if not args.superseded:
        return table.read()
    for folder in table.superseded():
        print(folder)
    return None


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.command == "table":
        return _read_stored_table(spark, args)
    source = Locations(args.source, args.erp_source, args.crm_source, checked=True)
    if args.command == "check":
        check_tables(spark, source, SCHEMAS)
        print(f"All {len(SCHEMAS)} input tables have their declared columns.")
        return None
    if args.correct_codes:
        source = with_corrected_codes(spark, source)
    if args.command == "sql":
        create_views(spark, source, args.views, args.now)
        return spark.sql(args.statement, args=dict(args.bind))
    job = JOBS[args.command]
    job_kwargs = {name: getattr(args, name) for name in parameters(job)}
    return job(spark, source if reads_source(job) else args.source, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 on invalid input or a control total mismatch, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        result_df = _run(build_session(), args)
    except (InputError, ControlTotalError) as error:
        print(f"ordermill: {error}", file=sys.stderr)
        return 1
    if result_df is not None and args.save:
        print(
            f"Wrote {write_files(result_df, args.save, args.save_format)} rows to {args.save}."
        )
    elif result_df is not None and args.show:
        result_df.show(args.show, truncate=40)
    return 0
