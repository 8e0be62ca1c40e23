"""Run one job from the command line: `python -m staylift JOB --data FOLDER --out FOLDER`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from staylift import filesystem
from staylift.errors import InputError
from staylift.plans import (
    audit,
    campaigns,
    classifiers,
    evaluation,
    features,
    ingest,
    live,
    outreach,
    preparation,
    quality,
    ranking,
    search,
    training,
)
from staylift.session import build_session
from staylift.settings import DEFAULTS, Settings, with_overrides

_JOB_MODULES = (
    *(outreach, audit, search, ranking, training, classifiers, campaigns, evaluation),
    *(preparation, features, quality, ingest, live),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `staylift.plans` jobs that take `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job selected on the command line and return the exit code."""
    args = vars(_build_parser().parse_args(argv))
    job, spark_conf, result_path = (
        args.pop(name) for name in ("job", "conf", "result")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staylift").setLevel(logging.INFO)
    spark = build_session(dict(spark_conf))
    try:
        result = job(spark, **args)
        if result_path:
            filesystem.write_atomically(spark, result_path, result.write.parquet)
            result = spark.read.parquet(result_path)
        result.show(truncate=40)
    except (InputError, FileExistsError) as exc:
        print(f"staylift: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylift", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter, help_text in (
            ("data_dir", "the folder of the input tables"),
            ("run_dir", "the output folder of an earlier run"),
            ("ranking_dir", "a stored feature ranking, to use instead of making one"),
            ("out_dir", "the folder for what the job stores"),
        ):
            if parameter in parameters:
                subparser.add_argument(
                    f"--{parameter.removesuffix('_dir')}",
                    dest=parameter,
                    metavar="FOLDER",
                    required=parameters[parameter].default is not None,
                    help=help_text,
                )
        if "settings" in parameters:
            subparser.add_argument(
                "--settings",
                type=_settings,
                default=DEFAULTS,
                metavar="FILE",
                help="a JSON file of the settings that differ from the defaults",
            )
        subparser.add_argument(
            "--result", metavar="PATH", help="also store the result as Parquet"
        )
        subparser.add_argument(
            "--conf",
            type=_option,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting; may be repeated",
        )
    return parser


def _settings(path: str) -> Settings:
    try:
        return with_overrides(DEFAULTS, json.loads(Path(path).read_text()))
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
