"""Command-line interface. A failed job raises an exception and exits with a non-zero status."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmate import queries
from shelfmate.operators.scoring import LIST_LENGTH
from shelfmate.operators.validation import validate_rating_files, validate_shop_files
from shelfmate.plans.enrichment import enrich_order_files
from shelfmate.plans.recommendation import recommend_from_files
from shelfmate.plans.staged import StagedRecommendation
from shelfmate.session import build_session
from shelfmate.sources.stages import persist_stage
from shelfmate.sources.text import scan_text_lines

VALIDATORS = {"shop": validate_shop_files, "ratings": validate_rating_files}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the built-in query functions and return them keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name == "common":
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                registry[name] = function
    return registry


def _enrich_orders(spark: SparkSession, args: argparse.Namespace) -> int:
    """Enrich the orders in a folder of mixed text records with product name and price."""
    enrich_order_files(spark, args.input, args.output, strict=not args.lenient)
    return 0


def _recommend(spark: SparkSession, args: argparse.Namespace) -> int:
    """Turn a folder of user,item,rating lines into each user's best items."""
    strict = not args.lenient
    if not args.resumable:
        recommend_from_files(
            spark, args.input, args.output, args.scratch, strict, args.k
        )
        return 0
    job = StagedRecommendation(spark, args.input, args.scratch, strict, args.k)
    try:
        job.write(args.output)
    finally:
        for stage, status in job.report.items():
            print(f"{stage}: {status}")
    return 0


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write a per-file validation report. Exit with status 1 if a strict job would fail."""
    report = persist_stage(
        VALIDATORS[args.feed](scan_text_lines(spark, args.input)), args.output
    )
    n_failing = report.filter("NOT passes").count()
    print(f"{n_failing} of {report.count()} files would fail a strict run")
    return int(n_failing > 0)


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a built-in query on a folder of Parquet tables and write the result."""
    persist_stage(get_named_queries()[args.name](spark, args.input), args.output)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmate")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, /, **leading_args: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, choices in leading_args.items():
            subparser.add_argument(
                arg_name, choices=choices, metavar=arg_name, help=", ".join(choices)
            )
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument(
            "output", help="the folder to write, which must not exist"
        )
        return subparser

    enrich = add_command("enrich-orders", _enrich_orders)
    recommend = add_command("recommend", _recommend)
    for job_parser in (enrich, recommend):
        job_parser.add_argument(
            "--lenient", action="store_true", help="skip bad lines instead of failing"
        )
    recommend.add_argument("scratch", help="a folder for intermediate tables")
    recommend.add_argument(
        "-k", type=int, default=LIST_LENGTH, help="the length of each list"
    )
    recommend.add_argument(
        "--resumable",
        action="store_true",
        help="keep finished stages in scratch, and reuse them",
    )
    add_command("validate", _validate, feed=list(VALIDATORS))
    add_command("query", _query, name=sorted(get_named_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.run(build_session(), args)
