"""Command-line interface with one subcommand per job. A job's keyword-only parameters become its options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, Literal, Union, get_args, get_origin

from pyspark.sql import DataFrame

from tillmark.plans.alerts import documents, ingest
from tillmark.plans.anomalies import attribution
from tillmark.plans.assortment import pricing, snapshots
from tillmark.plans.contacts import baseline, features, models, submission
from tillmark.plans.hierarchies import reports as hierarchy_reports
from tillmark.plans.promotions import analysis, daily_merge, effect, follow_up, matching
from tillmark.plans.sales import reports as sales_reports
from tillmark.plans.tables import inspection, scripts, transfers
from tillmark.plans.territories import mapping
from tillmark.session import build_session
from tillmark.sources.csv_files import write_csv
from tillmark.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    effect,
    matching,
    daily_merge,
    follow_up,
    analysis,
    ingest,
    documents,
    attribution,
    sales_reports,
    snapshots,
    pricing,
    hierarchy_reports,
    mapping,
    inspection,
    transfers,
    scripts,
    features,
    baseline,
    models,
    submission,
    streaming_jobs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if getattr(function, "is_job", False)
}

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Mapping: json.loads,
}


def _get_argparse_options(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` options for a type annotation, or None if it can only be passed from Python."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin in (Union, UnionType):
        return _get_argparse_options(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Sequence:
        return _get_argparse_options(type_args[0]) | {"nargs": "*"}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if Callable in (origin, *map(get_origin, type_args)):
        return None
    return {"type": _PARSERS[origin or annotation]}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tillmark", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="the folder that holds the job's input")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY and (
                options := _get_argparse_options(parameter.annotation)
            ):
                is_output_dir = parameter.name == "out_dir" and getattr(
                    job, "stores_results", False
                )
                required = is_output_dir or parameter.default is parameter.empty
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=required,
                    default=argparse.SUPPRESS,
                    help=(
                        None
                        if required
                        else f"default: {parameter.default}".replace("%", "%%")
                    ),
                    **options,
                )
        output_group = subparser.add_argument_group(
            "result"
        ).add_mutually_exclusive_group()
        output_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print the first rows (default)",
        )
        output_group.add_argument(
            "--to-csv", metavar="FOLDER", help="write all rows as CSV into a new folder"
        )
        output_group.add_argument(
            "--to-parquet",
            metavar="FOLDER",
            help="write all rows as Parquet into a new folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and show or write its result."""
    options = vars(build_parser().parse_args(argv))
    job_name, show_rows, csv_path, parquet_path = map(
        options.pop, ("job", "show", "to_csv", "to_parquet")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)

    result_df = JOBS[job_name](build_session(), **options)
    if csv_path:
        write_csv(result_df, csv_path)
    elif parquet_path:
        result_df.write.parquet(parquet_path)
    else:
        result_df.show(show_rows, truncate=40)
