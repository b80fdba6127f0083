"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from swayline import plans
from swayline.session import build_session

Job = Callable[..., DataFrame]

_PREVIEW_ROWS = 20


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_jobs() -> dict[str, Job]:
    """Collect the jobs from all modules in :mod:`swayline.plans`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the parser, using each job's docstring as its help text to keep the two in sync."""
    parser = argparse.ArgumentParser(
        prog="swayline", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job).replace(":func:", "").replace("`", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, then preview the result or write it in full to ``--output``."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swayline").setLevel(logging.INFO)

    try:
        result = job(build_session(), **arguments)
        if output is None:
            result.show(_PREVIEW_ROWS, truncate=False)
        else:
            result.write.parquet(output)
    except (AnalysisException, FileExistsError, ValueError) as exc:
        raise SystemExit(f"swayline: {exc}") from exc


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option of the annotated type for each job parameter after the Spark session."""
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        type_hint = parameter.annotation
        if type_hint is bool:
            subparser.add_argument(option, action="store_true")
            continue
        required = parameter.default is parameter.empty
        subparser.add_argument(
            option,
            type=(typing.get_args(type_hint) or [type_hint])[0],
            nargs="+" if typing.get_origin(type_hint) is Sequence else None,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )
