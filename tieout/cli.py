"""Command-line entry point for ``python -m tieout``. Exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.books import JOIN_KEY
from tieout.plans.catalog import all_jobs
from tieout.plans.runs.configured import RunSettings, reconcile_by_settings
from tieout.plans.runs.jobs import FULL_COMPARISONS, cash_audit_run, reconcile_files
from tieout.plans.uploads import steps
from tieout.session import build_session
from tieout.sources.exports import EXPORT_FORMATS, export_results
from tieout.sources.schemas import FILE_SCHEMAS
from tieout.sources.uploads import read_upload_folder

logger = logging.getLogger("tieout")


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(arguments.log_level)
    if arguments.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        result_df = arguments.action(build_session(), arguments)
        result_df.show(
            arguments.show, truncate=60, vertical=arguments.command == "reconcile"
        )
    except Exception as error:
        logger.error(
            "%s failed: %s",
            arguments.command,
            error,
            exc_info=logger.isEnabledFor(logging.DEBUG),
        )
        return 1
    return 0


def _reconcile(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    paths = arguments.source1, arguments.source2, arguments.output
    option_names = ("keys", "comparisons", "validation_threshold", "match_threshold")
    overrides = {
        name: value
        for name in option_names
        if (value := getattr(arguments, name)) is not None
    }
    if arguments.settings is None and set(overrides) <= {"comparisons"}:
        comparisons = arguments.comparisons or FULL_COMPARISONS
        return reconcile_files(
            spark, *paths, comparisons, single_file=arguments.single_file
        )
    settings = (
        RunSettings([JOIN_KEY])
        if arguments.settings is None
        else RunSettings.read(arguments.settings)
    )
    return reconcile_by_settings(
        spark, *paths[:2], replace(settings, **overrides), arguments.output
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    records_df = steps.load_path(
        spark, arguments.path, arguments.dataset, arguments.output
    )
    return export_results(records_df, f"{arguments.output}/records")


def _cash_audit(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return cash_audit_run(
        spark, arguments.data, arguments.output, load_only=arguments.load_only
    )


def _intake(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    uploads = read_upload_folder(spark, arguments.folder, arguments.dataset)
    if arguments.load is None:
        return steps.ingest_uploads(uploads, arguments.output)
    loader = steps.load_csv_files if arguments.load == "csv" else steps.load_workbooks
    return loader(uploads, arguments.dataset, arguments.output)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    jobs = all_jobs()
    if arguments.job not in jobs:
        raise ValueError(
            f"There is no job {arguments.job!r}; the command 'list' shows them all"
        )
    job = jobs[arguments.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, arguments.data, arguments.output)
        if writes_files
        else job(spark, arguments.data)
    )
    if arguments.output is None:
        return result_df
    return export_results(result_df, f"{arguments.output}/result", arguments.format)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tieout", description="Validate and reconcile tables on Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    reconcile = subparsers.add_parser(
        "reconcile",
        help="validate and reconcile two inputs",
        description="Without settings, keys or thresholds, the inputs are a standard statement and ledger.",
    )
    reconcile.add_argument(
        "source1", help="a CSV, XLSX, Parquet or JSON file, or a folder of them"
    )
    reconcile.add_argument("source2", help="likewise")
    reconcile.add_argument(
        "output", help="the folder for records, audit events and the report"
    )
    reconcile.add_argument(
        "--settings",
        metavar="FILE",
        help="JSON with keys, rules, comparisons and thresholds",
    )
    reconcile.add_argument(
        "--key", dest="keys", action="append", metavar="COLUMN", help="may repeat"
    )
    reconcile.add_argument(
        "--compare",
        dest="comparisons",
        action="append",
        metavar="LEFT[:RIGHT[:MODE][:TOLERANCE]]",
    )
    reconcile.add_argument(
        "--validation-threshold",
        type=float,
        metavar="SHARE",
        help="of rules that must pass",
    )
    reconcile.add_argument(
        "--match-threshold", type=float, metavar="RATE", help="the expected match rate"
    )
    reconcile.add_argument(
        "--single-file",
        action="store_true",
        help="write a standard run's matches as one file",
    )
    reconcile.set_defaults(action=_reconcile)

    load = subparsers.add_parser(
        "load", help="load CSV files of any size and workbooks into one typed table"
    )
    load.add_argument("path", help="a file, or a folder of files in either format")
    load.add_argument("dataset", choices=list(FILE_SCHEMAS))
    load.add_argument("output")
    load.set_defaults(action=_load)

    cash_audit = subparsers.add_parser(
        "cash-audit", help="run and log the cash reconciliation"
    )
    cash_audit.add_argument("data", help="the folder of tables")
    cash_audit.add_argument("output", help="the folder that holds the audit table")
    cash_audit.add_argument(
        "--load-only", action="store_true", help="only load and log the two tables"
    )
    cash_audit.set_defaults(action=_cash_audit)

    intake = subparsers.add_parser(
        "intake", help="take in a folder of CSV files and workbooks"
    )
    intake.add_argument("folder")
    intake.add_argument("dataset", choices=list(FILE_SCHEMAS))
    intake.add_argument("output")
    intake.add_argument(
        "--load",
        choices=["csv", "excel"],
        help="write the records of these files as a typed table",
    )
    intake.set_defaults(action=_intake)

    run = subparsers.add_parser(
        "run", help="run one of the listed jobs on a folder of tables"
    )
    run.add_argument("job")
    run.add_argument("data", help="the folder of tables")
    run.add_argument("--output", help="the folder for the job's files and its result")
    run.add_argument(
        "--format",
        default="parquet",
        choices=EXPORT_FORMATS,
        help="the format of the result",
    )
    run.set_defaults(action=_run)

    subparsers.add_parser("list", help="list the jobs")
    return parser
