"""Command-line interface: ``python -m samplekit JOB --data-dir DIR [options]``.

Each job's keyword-only parameters become its flags, and its docstring becomes its help text.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from samplekit import models, plans, streaming
from samplekit.errors import SampleKitError
from samplekit.functions.dates import Period
from samplekit.plans.agreements import Agreement
from samplekit.runs import JOBS, OUTPUT_DATABASE_SETTING, logger
from samplekit.session import build_session
from samplekit.sources.reuse import REUSE_DIR_SETTING
from samplekit.sources.warehouse import (
    HISTORY_PATH_SETTING,
    LABELS_PATH_SETTING,
    MONTHLY_PATH_SETTING,
)

EXIT_JOB_ERROR = 3

# Flags common to all jobs, mapped to their Spark config key and help text.
_SESSION_FLAGS = {
    "reuse_dir": (REUSE_DIR_SETTING, "share frame, labels and features between jobs"),
    "output_database": (
        OUTPUT_DATABASE_SETTING,
        "list replaced tables in this database",
    ),
    "history_path": (
        HISTORY_PATH_SETTING,
        "take the waves sent so far from this history",
    ),
    "labels_path": (LABELS_PATH_SETTING, "take the labels from this corrected table"),
    "monthly_path": (
        MONTHLY_PATH_SETTING,
        "take usage from these monthly totals, not from events",
    ),
}
_TEXT_PARSERS = {
    date: date.fromisoformat,
    Period: Period.parse,
    Agreement: Agreement.load,
}


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job modules and return all registered jobs, sorted by name."""
    for package in (plans, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="samplekit", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_func in get_all_jobs().items():
        description = inspect.getdoc(job_func).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, allow_abbrev=False
        )
        subparser.add_argument(
            "--data-dir", required=True, help="source folder, or catalog:DATABASE"
        )
        parameters = inspect.signature(job_func).parameters
        for flag, (config_key, help_text) in _SESSION_FLAGS.items():
            if flag not in parameters:
                subparser.add_argument(
                    _format_flag(flag),
                    dest=config_key,
                    metavar=flag.upper(),
                    help=help_text,
                )
        subparser.add_argument(
            "--result", help="write the job's rows to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N of the job's rows"
        )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Return exit code 3 on a ``SampleKitError``, such as a failed quality gate."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data_dir")
    result_path = options.pop("result")
    show_limit = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    config_keys = [config_key for config_key, _ in _SESSION_FLAGS.values()]
    spark = build_session(
        {key: value for key in config_keys if (value := options.pop(key, None))}
    )
    try:
        result_df = JOBS[job_name](spark, data_dir, **options)
    except SampleKitError as error:
        logger.error("%s stopped: %s", job_name, error)
        return EXIT_JOB_ERROR
    if result_path:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    if show_limit:
        result_df.show(show_limit, truncate=False)
    if not (result_path or show_limit or options.get("output_dir")):
        logger.warning("the result was not kept; pass --result, --show or --output-dir")
    return 0


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "unsalted":
        return
    if parameter.name == "salt":
        _add_salt_options(parser, may_go_without=parameter.default is None)
        return

    kwargs: dict[str, Any] = {"required": True}
    if parameter.default is not parameter.empty:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if value_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = _TEXT_PARSERS.get(value_type, value_type)
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    parser.add_argument(_format_flag(parameter.name), **kwargs)


def _add_salt_options(parser: argparse.ArgumentParser, may_go_without: bool) -> None:
    salt_group = parser.add_mutually_exclusive_group(required=True)
    # A salt passed as an argument would be exposed in process listings and the Spark config.
    salt_group.add_argument(
        "--salt-file",
        dest="salt",
        metavar="FILE",
        type=lambda path: Path(path).read_text(encoding="utf-8").rstrip("\r\n"),
        help="file that holds the secret salt",
    )
    if may_go_without:
        salt_group.add_argument(
            "--unsalted", action="store_true", help="make reversible hashes"
        )
