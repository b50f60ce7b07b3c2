"""Run the plans from a shell or through `spark-submit`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pageloom import plans
from pageloom.session import cluster_session
from pageloom.sources.client import Connection
from pageloom.sources.live import LiveService


def get_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `pageloom.plans`, keyed by name."""
    plans_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            continue
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        plans_by_name |= {
            name: plan
            for name, plan in functions
            if plan.__module__ == module.name and name[0] != "_"
        }
    return plans_by_name


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, plan in sorted(get_plans().items()):
            print(f"{name:28}{inspect.getdoc(plan).splitlines()[0]}")
        return
    plan = get_plans()[args.plan]
    parameters = _get_plan_parameters(args)
    if (
        unknown_parameters := parameters.keys()
        - inspect.signature(plan).parameters.keys()
    ):
        parser.error(f"{args.plan} takes no {', '.join(sorted(unknown_parameters))}")
    result_df = plan(
        SparkSession.getActiveSession() or cluster_session(),
        args.data_dir,
        **parameters,
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


def _get_plan_parameters(args: argparse.Namespace) -> dict:
    parameters = {
        name: value for setting in args.set for name, value in setting.items()
    }
    if args.output:
        parameters["output"] = args.output
    if args.connection:
        parameters["service"] = LiveService(
            Connection(**tomllib.loads(args.connection.read_text("utf-8")))
        )
    return parameters


def _setting(text: str) -> dict:
    try:
        return tomllib.loads(text)
    except tomllib.TOMLDecodeError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not NAME=VALUE in TOML; text needs quotes"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pageloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the plans")
    run_parser = subparsers.add_parser("run", help="run a plan")
    run_parser.add_argument("plan", choices=get_plans(), metavar="plan")
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "--output",
        help="the folder for the plan's tables and files; by default a new scratch folder",
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet table instead of showing its top",
    )
    run_parser.add_argument(
        "--connection",
        type=Path,
        help="call the live service, with the settings in this TOML file",
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another parameter of the plan, written as in TOML, such as start=2024-01-01",
    )
    return parser
