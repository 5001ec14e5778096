"""Command-line interface: ``python -m shelfcast JOB INPUT OUTPUT [NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from shelfcast import plans, streaming
from shelfcast.session import create_session
from shelfcast.sources.outputs import OutputFolder

Job = Callable[..., DataFrame]


def available_jobs() -> dict[str, Job]:
    """Return jobs by name, discovered from ``__all__`` in ``plans`` and ``streaming`` modules."""
    modules = (
        pkgutil.resolve_name(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def _option_defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def parse_options(job: Job, overrides: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` overrides into keyword arguments for ``job``.

    Values are parsed as JSON, falling back to plain strings. Callable options take ``module:name``.
    A dotted name, such as ``split.train_end``, overrides one field of a config dataclass.
    """
    options = _option_defaults(job)
    for override in overrides:
        path, separator, text = override.partition("=")
        name, *fields = path.split(".")
        if not separator or name not in options:
            raise ValueError(
                f"cannot use {override!r}; the job's options are {list(options)}"
            )
        options[name] = _apply_override(options[name], fields, text)
    missing = [
        name for name, value in options.items() if value is inspect.Parameter.empty
    ]
    if missing:
        raise ValueError(f"the job needs the options {missing}")
    return options


def _apply_override(current: Any, fields: Sequence[str], text: str) -> Any:
    if fields:
        field_value = _apply_override(
            getattr(current, fields[0], None), fields[1:], text
        )
        return dataclasses.replace(current, **{fields[0]: field_value})
    if callable(current) and current is not inspect.Parameter.empty:
        return pkgutil.resolve_name(text)
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Run a job and store its result."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        options = _option_defaults(job)
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument(
            "input", help="the folder of source tables, or the file to read"
        )
        command.add_argument("output", help="the folder to write to")
        command.add_argument(
            "options", nargs="*", metavar="NAME=VALUE", help=", ".join(options)
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result to ``OUTPUT/result`` and print the first rows."""
    jobs = available_jobs()
    parser = _parser(jobs)
    arguments = parser.parse_args(argv)
    job = jobs[arguments.job]
    try:
        options = parse_options(job, arguments.options)
    except (AttributeError, ImportError, TypeError, ValueError) as exc:
        parser.error(str(exc))
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = arguments.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = create_session()
    result = job(spark, arguments.input, **options)
    output_df = OutputFolder(spark, arguments.output).write_parquet("result", result)
    output_df.show(arguments.show)
