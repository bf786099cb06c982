"""Run any job from the command line: ``python -m meterwise JOB DATA_DIR``."""

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from meterwise import plans, streaming
from meterwise.plans import inputs
from meterwise.session import build_session
from meterwise.sources.outputs import publish


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in the job packages that take ``(spark, data_dir, ...)``."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ != inputs.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    args = _parser(jobs).parse_args(argv)
    job = jobs[args.job]
    options = dict(args.option)
    spark = build_session()
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data_dir, output_dir=args.output, **options)
    else:
        result = job(spark, args.data_dir, **options)
        if args.output:
            with publish(spark, args.output) as run:
                result = run.write(args.job, result)
    result.show(args.show, truncate=False)


def _parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterwise")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--output", metavar="DIR", help="where to store the results"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
        subparser.add_argument(
            "--option",
            metavar="NAME=VALUE",
            type=_option,
            action="append",
            default=[],
            help="a further argument of the job, such as threshold=0.3",
        )
    return parser


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


if __name__ == "__main__":
    main()
