"""Command-line interface: ``python -m newsdwell <job> --data-dir ... --run-time ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path

from newsdwell.functions.time import Days
from newsdwell.jobs import SHARED_PARAMETERS, Job, all_jobs
from newsdwell.plans.interests.profiles import LabelThresholds
from newsdwell.run import Run
from newsdwell.session import build_session
from newsdwell.sinks.outputs import Outputs


def _day_range(text: str) -> Days:
    first, last = text.split("..")
    return Days(date.fromisoformat(first), date.fromisoformat(last))


def _json_file(path: str) -> object:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _thresholds(text: str) -> LabelThresholds:
    return LabelThresholds(*map(float, text.split(",")))


# Keyword arguments for add_argument, keyed by the parameter's type annotation.
_ARGUMENT_KWARGS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "date": {"type": date.fromisoformat},
    "Sequence[int]": {"type": int, "nargs": "*"},
    "Sequence[str]": {"type": str, "nargs": "*"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "*"},
    "Days": {"type": _day_range, "metavar": "FIRST..LAST"},
    "Settings": {"type": _json_file, "metavar": "JSON_FILE"},
    "LabelThresholds": {"type": _thresholds, "metavar": "HIGH,LOW,STEADY_BELOW"},
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: str, default: object
) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=argparse.SUPPRESS,
        help=f"default: {default}" if isinstance(default, int | float | str) else None,
        **_ARGUMENT_KWARGS_BY_TYPE[annotation.removesuffix(" | None")],
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of the input tables, or catalog:DATABASE",
    )
    parser.add_argument(
        "--run-time",
        required=True,
        dest="time",
        type=datetime.fromisoformat,
        help="in UTC",
    )
    parser.add_argument(
        "--save-result",
        action="store_true",
        help="also write the returned rows under results/",
    )
    parser.add_argument(
        "--send-to",
        type=_json_file,
        metavar="JSON_FILE",
        help="also write the returned rows through a Spark data source; the file gives format, mode and options",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print so many of the returned rows",
    )
    for field in fields(Run):
        if field.name != "time":
            _add_option(parser, field.name, field.type, field.default)
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in SHARED_PARAMETERS:
            _add_option(parser, name, parameter.annotation, parameter.default)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="newsdwell", description="Run one reading-behaviour job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(
                name, help=summary, description=description, allow_abbrev=False
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, save_result, sink_config, rows_to_show = map(
        options.pop, ("job", "save_result", "send_to", "show")
    )
    run = Run(
        **{
            field.name: options.pop(field.name)
            for field in fields(Run)
            if field.name in options
        }
    )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsdwell").setLevel(logging.INFO)
    spark = build_session(job.__name__)
    result_df = job(spark, run=run, **options)
    if save_result:
        result_df = Outputs(spark, run).parquet(f"results/{job.__name__}", result_df)
    if sink_config:
        result_df.write.save(**sink_config)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=60)
