"""Command-line interface: `python -m songpost NAME INPUT_DIR [options]` runs a query or job by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from songpost.jobs import (
    catch_up,
    incremental_report,
    landing,
    models,
    report,
    responses,
    retention,
    sync,
)
from songpost.jobs import site as site_jobs
from songpost.jobs import upkeep as upkeep_jobs
from songpost.plans import activity, environment, site, species, upkeep
from songpost.streaming import progress, rollups
from songpost.streaming import species as species_streams
from songpost.streaming import sync as sync_streams

_MODULES = (
    *(
        report,
        incremental_report,
        catch_up,
        sync,
        landing,
        responses,
        upkeep_jobs,
        retention,
        site_jobs,
        models,
    ),
    *(species, activity, environment, upkeep, site),
    *(sync_streams, rollups, progress, species_streams),
)

_OPTION_HELP = {
    "output_dir": "the folder of the tables that the job keeps (default: a new one under spark.checkpoint.dir)",
    "as_of": "the present, in ISO 8601 (default: now)",
    "as_of_times": "the present of each daily run, in ISO 8601",
    "cutoffs": "the times of ingestion at which the versions end, in ISO 8601",
    "every": 'keep running, and look for new files at this interval, such as "1 minute"',
}

Commands = dict[str, Callable[..., DataFrame]]


def discover_commands(modules: Sequence[ModuleType] = _MODULES) -> Commands:
    """Return the public functions whose first two parameters are `spark` and `input_dir`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def _build_parser(program: str, commands: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description=import_module(program).__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="NAME")
    for name, function in commands.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("input_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder instead of showing it",
        )
        for param in list(inspect.signature(function).parameters.values())[2:]:
            help_text = _OPTION_HELP.get(param.name, "default: %(default)s")
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                **_get_argument_options(param),
                help=help_text,
            )
    return parser


def _get_argument_options(param: inspect.Parameter) -> dict:
    """Return argparse options for a parameter. A datetime defaults to now; a sequence of datetimes is required."""
    param_type, *_ = get_args(param.annotation) or [param.annotation]
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": param.default}
    if param_type is not datetime:
        return {"type": param_type, "default": param.default}
    if get_origin(param.annotation) is Sequence:
        return {"type": datetime.fromisoformat, "nargs": "+", "required": True}
    return {"type": datetime.fromisoformat, "default": datetime.now(UTC)}


def main(
    argv: Sequence[str] | None = None,
    program: str = "songpost",
    modules: Sequence[ModuleType] = _MODULES,
) -> None:
    commands = discover_commands(modules)
    arguments = vars(_build_parser(program, commands).parse_args(argv))
    name = arguments.pop("command")
    save_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("songpost").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"songpost {name}").getOrCreate()
    result_df = commands[name](spark, **arguments)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
