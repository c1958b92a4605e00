"""Command-line interface: one subcommand per job, with one option per job parameter."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import sys
import types
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from supplyloom import plans
from supplyloom.plans import Job
from supplyloom.runtime import session_builder
from supplyloom.sources.output import Output, read_stored
from supplyloom.sources.schemas import SchemaError

# Exit codes; an unhandled exception exits with 1.
EXIT_BAD_INPUT = 2
EXIT_CHECK_FAILED = 3


def get_public_functions(modules: Iterable[types.ModuleType]) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_jobs() -> dict[str, Job]:
    """Find all batch and streaming jobs, i.e. the public functions of each ``jobs`` module."""
    subpackages = [
        f"plans.{package.name}" for package in pkgutil.iter_modules(plans.__path__)
    ]
    module_names = [
        f"supplyloom.{subpackage}.jobs" for subpackage in [*subpackages, "streaming"]
    ]
    return get_public_functions(map(importlib.import_module, module_names))


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with subcommands and help text from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="supplyloom",
        description="Run one supply-chain job.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parameters = dict(inspect.signature(job).parameters)
        parameters.pop("spark", None)
        for key, parameter in parameters.items():
            required = parameter.default is parameter.empty or key == "output_dir"
            help_text = (
                None
                if required
                else f"default: {format_option_value(parameter.default)}"
            )
            subparser.add_argument(
                f"--{key.replace('_', '-')}", required=required, help=help_text
            )
        if "output_dir" not in parameters:
            subparser.add_argument(
                "--output-dir", help="store the result here, under the job's name"
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print; default: 20"
        )
        subparser.set_defaults(strict=False)
        if hasattr(job, "fails_where"):
            strict_help = f"exit with {EXIT_CHECK_FAILED} if the check fails"
            subparser.add_argument("--strict", action="store_true", help=strict_help)
    return parser


def format_option_value(value: object) -> str:
    """Format a parameter value as it would be written on the command line."""
    if dataclasses.is_dataclass(value):
        value = dataclasses.asdict(value)
    if isinstance(value, Mapping | tuple | list):
        return json.dumps(value, default=str, ensure_ascii=False)
    return "none" if value is None else str(value)


def parse_option_value(text: str, type_hint: object, spark: SparkSession) -> object:
    """Parse an option. DataFrames are given as paths; lists, mappings and dataclasses as JSON."""
    if isinstance(type_hint, types.UnionType):
        return (
            None
            if text == "none"
            else parse_option_value(text, get_args(type_hint)[0], spark)
        )
    if type_hint is DataFrame:
        stored_df = read_stored(spark, text.rstrip("/"))
        return spark.read.parquet(text) if stored_df is None else stored_df
    if get_origin(type_hint) or dataclasses.is_dataclass(type_hint):
        return _coerce_value(json.loads(text, parse_float=Decimal), type_hint)
    return _coerce_value(text, type_hint)


def _coerce_value(value: object, type_hint: object) -> object:
    origin = get_origin(type_hint)
    type_args = get_args(type_hint)
    if isinstance(type_hint, types.UnionType):
        return None if value is None else _coerce_value(value, type_args[0])
    if (dataclasses.is_dataclass(type_hint) or origin is Mapping) and not isinstance(
        value, dict
    ):
        raise ValueError(f"{value!r} is not a JSON object")
    if dataclasses.is_dataclass(type_hint):
        fields = get_type_hints(type_hint)
        if unknown := set(value) - set(fields):
            raise ValueError(
                f"unknown settings {sorted(unknown)}; choose from {list(fields)}"
            )
        return type_hint(
            **{name: _coerce_value(item, fields[name]) for name, item in value.items()}
        )
    if origin is Mapping:
        return {key: _coerce_value(item, type_args[1]) for key, item in value.items()}
    if origin and not isinstance(value, list):
        raise ValueError(f"{value!r} is not a list")
    if origin is tuple and Ellipsis not in type_args:
        return tuple(
            _coerce_value(item, item_type)
            for item, item_type in zip(value, type_args, strict=True)
        )
    if origin:
        return tuple(_coerce_value(item, type_args[0]) for item in value)
    return date.fromisoformat(value) if type_hint is date else type_hint(str(value))


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the job named on the command line and return the exit code."""
    jobs = jobs or discover_jobs()
    parser = build_parser(jobs)
    options = parser.parse_args(argv)
    job = jobs[options.job]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("supplyloom").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession() or session_builder(options.job).getOrCreate()
    )
    job_kwargs = {}
    for name, type_hint in get_type_hints(job).items():
        if type_hint is SparkSession:
            job_kwargs[name] = spark
        elif (text := getattr(options, name, None)) is not None:
            try:
                job_kwargs[name] = parse_option_value(text, type_hint, spark)
            except (ValueError, ArithmeticError) as exc:
                parser.error(f"cannot read {name} from {text!r}: {exc}")
    try:
        result = job(**job_kwargs)
    except SchemaError as exc:
        print(f"{options.job}: {exc}", file=sys.stderr)
        return EXIT_BAD_INPUT
    if options.output_dir and "output_dir" not in job_kwargs:
        result = Output(spark, options.output_dir).write(options.job, result)
    if options.show:
        result.show(options.show, truncate=False)
    failed = options.strict and not result.filter(job.fails_where).isEmpty()
    return EXIT_CHECK_FAILED if failed else 0
