"""Run any job from the command line. A job's options are the keyword arguments of its function."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from erario.models import anomalies, peer_groups, revenue_forecast, source_prediction
from erario.plans import (
    ad_hoc,
    audits,
    budgets,
    catalog,
    currency,
    current_ledger,
    delivery_checks,
    estimates,
    etl,
    exploration,
    history,
    incremental,
    line_checks,
    master_data,
    publishing,
    release,
    reports,
    steps,
    zone_builds,
)
from erario.session import build_session
from erario.streaming import ingestion, loads, totals

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    etl,
    zone_builds,
    release,
    reports,
    publishing,
    ad_hoc,
    exploration,
    steps,
    delivery_checks,
    line_checks,
    master_data,
    incremental,
    current_ledger,
    history,
    currency,
    budgets,
    audits,
    estimates,
    catalog,
    ingestion,
    totals,
    loads,
    source_prediction,
    revenue_forecast,
    peer_groups,
    anomalies,
)


def jobs() -> dict[str, Job]:
    """Return all jobs by name: public job-module functions whose first parameter is ``spark``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    type_hint = parameter.annotation
    option_type = next(
        t for t in get_args(type_hint) or [type_hint] if t is not NoneType
    )
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    required = parameter.default is inspect.Parameter.empty
    default = (
        datetime.now(timezone.utc)
        if parameter.name == "run_time"
        else parameter.default
    )
    parser.add_argument(
        flag,
        type=getattr(option_type, "fromisoformat", option_type),
        nargs="+" if get_origin(type_hint) is Sequence else None,
        required=required,
        default=None if required else default,
        help=None if required else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="erario", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with this many threads"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    parser.add_argument(
        "--save", help="also write the result as Parquet to this new folder"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, dir_param, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(dir_param.name)
        for option in options:
            _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    name, cores, show, save = (
        options.pop(key) for key in ("job", "cores", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("erario").setLevel(logging.INFO)
    spark = build_session(f"erario {name}", cores=cores)
    result_df = jobs()[name](spark, **options)
    if save:
        result_df.write.parquet(save)
        result_df = spark.read.parquet(save)
    result_df.show(show, truncate=60)
