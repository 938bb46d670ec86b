"""Command-line interface: ``python -m thinfile <job> ...``. Arguments are derived from each job's signature."""

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
import sys
import types
import typing
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from thinfile import plans, streaming
from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.plans.runs import TrainingRun
from thinfile.session import build_session
from thinfile.sources.formats import write_files

PREVIEW_ROWS = 20

# These may default to a temporary directory in the Python API. The CLI requires them so results persist after exit.
OUTPUT_PARAMS = ("output", "pii_output")


def discover_jobs() -> dict[str, Callable]:
    """Return jobs by name: public functions in the batch and streaming modules whose first parameter is ``spark``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith("_sql"):
                continue
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                is_public_in_module = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_public_in_module
                    and next(iter(inspect.signature(function).parameters), None)
                    == "spark"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    flag = f"--{parameter.name.replace('_', '-')}"
    is_optional = typing.get_origin(annotation) in (types.UnionType, typing.Union)
    param_type = typing.get_args(annotation)[0] if is_optional else annotation
    if param_type is bool:
        options = {"action": argparse.BooleanOptionalAction}
    elif param_type in (str, int, float):
        options = {"type": param_type}
    elif dataclasses.is_dataclass(param_type):
        type_option = {
            "type": lambda text: dataclasses.replace(
                parameter.default, **json.loads(text)
            )
        }
        options = {
            **type_option,
            "metavar": "JSON",
            "help": "an object with changes to %(default)s",
        }
    else:
        options = {
            "type": pkgutil.resolve_name,
            "help": "a function, given as package.module:name",
        }
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    elif parameter.name in OUTPUT_PARAMS:
        parser.add_argument(flag, required=True, **options)
    else:
        options.setdefault("help", "default: %(default)s")
        parser.add_argument(flag, default=parameter.default, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="thinfile", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to",
                help="a new folder for the result as Parquet; else its head is shown",
            )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    save_to = arguments.pop("save_to", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("thinfile").setLevel(logging.INFO)
    try:
        result = job(build_session(), **arguments)
    except (InvalidInputError, MissingInputError) as error:
        print(f"thinfile: {error}", file=sys.stderr)
        return 2
    if save_to:
        write_files(result, save_to)
    elif isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS)
    else:
        print(result.folder if isinstance(result, TrainingRun) else result)
    return 0
