"""Run any job from the command line: `python -m halfmile JOB DATA_DIR [--out DIR] [--set NAME=VALUE]`."""

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from halfmile import plans, streaming
from halfmile.session import build_session


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in the job packages whose first two parameters are `spark, data_dir`."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    available_jobs = jobs()
    args = _build_parser(available_jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("halfmile").setLevel(logging.INFO)
    job = available_jobs[args.job]
    parameters = dict(args.set)
    if "out_dir" in inspect.signature(job).parameters:
        parameters["out_dir"] = args.out
    result = job(build_session(args.master), args.data_dir, **parameters)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=40)


def _build_parser(
    available_jobs: dict[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(available_jobs.items())
    )
    parser = argparse.ArgumentParser(
        prog="halfmile",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available_jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--out",
        metavar="DIR",
        help="the folder for the tables and files that the job stores",
    )
    parser.add_argument(
        "--result",
        metavar="DIR",
        help="write the result to this new Parquet folder, not the screen",
    )
    parser.add_argument(
        "--master", help="the Spark master, if not run through spark-submit"
    )
    parser.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def _parameter(text: str) -> tuple[str, Any]:
    """Parse `NAME=VALUE`, reading the value as a Python literal or ISO timestamp and falling back to a string."""
    name, value = text.split("=", 1)
    for parse in (ast.literal_eval, datetime.fromisoformat):
        with suppress(ValueError, SyntaxError):
            return name, parse(value)
    return name, value


if __name__ == "__main__":
    main()
