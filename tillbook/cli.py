"""Command-line interface: `python -m tillbook <query> <folder> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tillbook.catalog import discover_queries
from tillbook.plans.exports import FAILED
from tillbook.plans.refresh import UnfinishedRefresh
from tillbook.plans.repair import REPAIRS
from tillbook.quality.checks import SEVERITIES
from tillbook.session import build_session
from tillbook.sources.csv_files import export_csv
from tillbook.sources.scratch import releasing_tables


def _read_named_statement(path: str) -> tuple[str, str]:
    return Path(path).stem, Path(path).read_text(encoding="utf-8")


# Each query exposes the options that match its parameter names.
OPTIONS = {
    "out": {"help": "folder to publish to; without it, outputs go to a scratch folder"},
    "file_format": {
        "choices": ["parquet", "orc", "csv", "json"],
        "help": "format of the input",
    },
    "as_of": {
        "type": date.fromisoformat,
        "default": None,
        "help": "day to take for today",
    },
    "until": {"type": date.fromisoformat, "help": "last order day that counts"},
    "top": {"type": int, "help": "number of top customers or products to list"},
    "max_months": {
        "type": int,
        "help": "last month after signup to follow a cohort into",
    },
    "min_gaps": {
        "type": int,
        "help": "fewest gaps between order days that make a regular",
    },
    "regulars": {"type": int, "help": "number of regulars to list"},
    "start": {"type": date.fromisoformat, "help": "first day of the period"},
    "end": {"type": date.fromisoformat, "help": "last day of the period"},
    "seed": {"type": int, "help": "seed of the random draws"},
    "scale": {
        "type": float,
        "help": "3,000 orders per unit, instead of the folder's size",
    },
    "statements": {
        "type": _read_named_statement,
        "nargs": "+",
        "help": "files of one SQL query each",
    },
    "prefix": {"help": "what the names of the exports start with"},
    "rules_file": {"type": Path, "help": "JSON file with a list of rules"},
    "inbox": {
        "help": "folder in which new files arrive; without it, the tables are replayed"
    },
    "deliveries_folder": {
        "help": "folder of the waiting deliveries, if not the input folder"
    },
    "report_folder": {"help": "folder to publish the report to, if not --out"},
    "repairs": {
        "choices": list(REPAIRS),
        "nargs": "*",
        "help": "repairs to make, if not all",
    },
    "blocking": {
        "choices": SEVERITIES,
        "nargs": "*",
        "help": "severities that block a release",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query and clean up its intermediate tables.

    The exit status is 1 if an export failed or a release was blocked.
    """
    args = vars(_build_parser().parse_args(argv))
    query, folder, csv, show = (
        args.pop(name) for name in ("query", "folder", "csv", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session()
    with releasing_tables(spark):
        try:
            result = query(spark, folder, **args)
        except UnfinishedRefresh as exc:
            logging.getLogger(__package__).error("%s", exc)
            return 1
        if csv:
            export_csv(result, csv)
        else:
            result.show(show, truncate=60)
        return int(_has_failures(result))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillbook", description="Retail analytics and data quality."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in discover_queries().items():
        doc = inspect.getdoc(query)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(query=query)
        command.add_argument(
            "folder", help="folder of raw tables, or one that a job published to"
        )
        command.add_argument(
            "--show", type=int, default=15, help="number of rows to print"
        )
        command.add_argument(
            "--csv", help="new folder to write the whole result to instead"
        )
        for option in filter(OPTIONS.get, inspect.signature(query).parameters):
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, **{"default": argparse.SUPPRESS, **OPTIONS[option]}
            )
    return parser


def _has_failures(result: DataFrame) -> bool:
    if "blocks_release" in result.columns:
        return not result.where("blocks_release").isEmpty()
    return (
        "export_name" in result.columns
        and not result.where(result.status == FAILED).isEmpty()
    )
