"""Command-line interface: ``python -m gridloom <job> --input <folder> [options]``.

A job's options are generated from its keyword parameters, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from gridloom.catalog import AREAS, JOBS
from gridloom.functions.times import DateRange, utc_now
from gridloom.session import build_session
from gridloom.sources.warehouse import Warehouse
from gridloom.streaming.runner import Pace


def date_range(text: str) -> DateRange:
    first, last = text.split("..")
    return DateRange(date.fromisoformat(first), date.fromisoformat(last))


def date_list(text: str) -> list[date]:
    return [date.fromisoformat(part) for part in text.split(",")]


# Maps each parameter type to its argparse converter and metavar.
OPTION_TYPES: dict[Any, tuple[Callable[[str], Any], str]] = {
    int: (int, "N"),
    str: (str, "TEXT"),
    date: (date.fromisoformat, "DATE"),
    datetime: (datetime.fromisoformat, "TIME"),
    DateRange: (date_range, "FIRST..LAST"),
    Sequence[date]: (date_list, "DATE,DATE"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    epilog = "\n\n".join(
        f"{area}:\n"
        + "\n".join(
            f"  {job.__name__:<28}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        )
        for area, jobs in AREAS.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="gridloom", epilog=epilog, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        _add_options(
            subparsers.add_parser(
                name, description=inspect.getdoc(job), formatter_class=formatter
            ),
            job,
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    add = subparser.add_argument
    add("--input", required=True, help="the folder with the input tables")
    add(
        "--result",
        help="a new folder for the result; without it the first rows are shown",
    )
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "output":
            add("--output", required=True, help="the warehouse folder")
            add(
                "--period",
                choices=("month", "day"),
                default="month",
                help="the length of time partitions",
            )
        elif name == "pace":
            add(
                "--files-per-batch",
                type=int,
                metavar="N",
                help="default: all that are waiting",
            )
            add(
                "--every",
                metavar="INTERVAL",
                help="keep running, and look for files e.g. every '5 minutes'",
            )
        elif hints[name] is bool:
            add(f"--{name.replace('_', '-')}", action="store_true")
        else:
            converter, metavar = _option_type(hints[name])
            flag = f"--{name.replace('_', '-')}"
            default = _option_default(parameter)
            add(
                flag,
                type=converter,
                metavar=metavar,
                default=default,
                help="default: %(default)s",
            )


def _option_type(hint: Any) -> tuple[Callable[[str], Any], str]:
    return next(
        spec
        for param_type, spec in OPTION_TYPES.items()
        if hint in (param_type, param_type | None)
    )


def _option_default(parameter: inspect.Parameter) -> Any:
    """Return the CLI default. Run dates, fixed in Python for reproducibility, become the current time."""
    now = utc_now().replace(microsecond=0)
    overrides = {"run_time": now, "run_date": now.date(), "run_dates": [now.date()]}
    return parameter.default and overrides.get(parameter.name, parameter.default)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments, then write or show its result."""
    options = dict(vars(args))
    job = JOBS[options.pop("job")]
    input_dir = options.pop("input")
    result_dir = options.pop("result")
    if "output" in options:
        options["output"] = Warehouse(spark, options["output"], options.pop("period"))
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    result_df = job(spark, input_dir, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridloom").setLevel(logging.INFO)
    with build_session(f"gridloom {args.job}") as spark:
        run(spark, args)
