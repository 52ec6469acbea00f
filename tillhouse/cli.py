"""Command-line interface to run and recover jobs, publish their output, or run built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from tillhouse.analytics import audit
from tillhouse.contracts import ContractViolation
from tillhouse.operators.joins import union_labelled
from tillhouse.operators.profiling import unreadable_values
from tillhouse.plans.basic import BasicConfig, BasicJob
from tillhouse.plans.folders import StoragePaths
from tillhouse.plans.landing_zone import LandingZone
from tillhouse.plans.late_parents import QuarantineRelease, find_missing_parents
from tillhouse.plans.run import new_batch_id
from tillhouse.plans.silver import PARENT_DATASETS, QualityGateError, reason_counts
from tillhouse.plans.strict import StrictConfig, StrictJob
from tillhouse.plans.warehouse import load_warehouse
from tillhouse.queries.catalog import discover_queries
from tillhouse.retail import CONTRACTS
from tillhouse.session import build_session
from tillhouse.sources.exports import MalformedFileError
from tillhouse.sources.formats import CSV, overwrite_tables
from tillhouse.sources.jdbc import JdbcPublisher
from tillhouse.sources.publishers import CatalogPublisher, PartitionedTable
from tillhouse.sources.store_files import scan_files

LOGGER = logging.getLogger(__name__)

# Exit code for rejected data, so a scheduler can distinguish it from a crash and skip retries.
EXIT_REJECTED = 3

Settings = dict[str, Any]


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if args.command is None:
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    settings = tomllib.loads(args.config.read_text("utf-8")) if args.config else {}
    spark = build_session("tillhouse", settings.get("spark"))
    try:
        args.command(spark, settings, args)
    except (ContractViolation, MalformedFileError, QualityGateError) as error:
        LOGGER.error("%s", error)
        return EXIT_REJECTED
    return 0


def _run_strict(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Run the strict nightly job, and print its batch id."""
    job = _build_strict_job(spark, settings)
    print(job.run(job.new_run(args.at)).batch_id)


def _replay(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Rebuild silver and gold from an earlier run's bronze, and print the new batch id."""
    job = _build_strict_job(spark, settings)
    print(job.replay(args.batch_id, job.new_run(args.at)).batch_id)


def _roll_back(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Restore an earlier run's gold, replay its bronze, and print the new batch id."""
    job = _build_strict_job(spark, settings)
    print(job.roll_back(args.batch_id, job.new_run(args.at)).batch_id)


def _show_runs(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Show the strict job's latest runs with their outcomes, and its metrics by stage."""
    records = audit.deduplicate_records(
        _build_strict_job(spark, settings).audit_log.read()
    )
    audit.get_run_outcomes(records).orderBy(desc("started_at")).show(
        args.rows, truncate=False
    )
    audit.stage_metrics(records).orderBy("stage", "dataset").show()


def _diagnose(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Show rejection reasons for the latest bronze rows, most frequent first."""
    job = _build_strict_job(spark, settings)
    bronze = {dataset: job.bronze.latest(dataset) for dataset in CONTRACTS}
    parse_failures = {
        name: unreadable_values(df, CONTRACTS[name]) for name, df in bronze.items()
    }
    for report, count_col in (
        (reason_counts(bronze), "rejected_rows"),
        (union_labelled(parse_failures, "dataset"), "line_count"),
        (find_missing_parents(bronze), "sale_rows"),
    ):
        report.orderBy(desc(count_col)).show(args.rows, truncate=40)


def _release(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Release a run's quarantined sales to a folder if their parent records have since arrived."""
    job = _build_strict_job(spark, settings)
    quarantine = job.silver.quarantine(args.batch_id, "sales")
    if quarantine is None:
        raise LookupError(f"batch {args.batch_id} has no quarantined sales")
    release = QuarantineRelease(spark, f"{args.folder}/{args.batch_id}")
    release.hold(quarantine)
    release.reprocess(
        {dataset: job.bronze.latest(dataset) for dataset in PARENT_DATASETS}
    )
    print(f"{release.released().count()} released, {release.held().count()} held")


def _publish(spark: SparkSession, settings: Settings, _: argparse.Namespace) -> None:
    """Copy the strict job's current gold tables to the destinations in the [publish] section."""
    gold = _build_strict_job(spark, settings).gold.tables()
    targets = settings["publish"]
    if not gold:
        raise LookupError("the strict job has not published any gold yet")
    if "csv_folder" in targets:
        overwrite_tables(gold, targets["csv_folder"], CSV)
    if "partitioned_facts" in targets:
        facts = gold["fact_sales"]
        path = targets["partitioned_facts"]
        PartitionedTable(spark, path, "fact_sales", "order_date", facts.schema).replace(
            facts
        )
    if "catalog" in targets:
        load_warehouse(CatalogPublisher(spark, **targets["catalog"]), gold).show()
    if "jdbc" in targets:
        load_warehouse(JdbcPublisher(spark, **targets["jdbc"]), gold).show()


def _run_basic(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Run the basic batch job, and show its quality report."""
    job = BasicJob(
        spark,
        BasicConfig(StoragePaths.under(**settings["folders"]), **settings["basic"]),
    )
    job.run(args.at).quality_report.show(truncate=False)


def _ingest_files(spark: SparkSession, _: Settings, args: argparse.Namespace) -> None:
    """Ingest the store files under a folder into a landing zone, and show counts by status."""
    files = scan_files(spark, args.folder, args.at)
    audit_records = LandingZone(spark, args.zone).ingest(files, new_batch_id("ingest"))
    audit_records.groupBy("dataset", "status").count().orderBy(
        "dataset", "status"
    ).show()


def _query(spark: SparkSession, _: Settings, args: argparse.Namespace) -> None:
    """Run a query on a folder of extracts, and show its first rows or save all as Parquet."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _build_strict_job(spark: SparkSession, settings: Settings) -> StrictJob:
    paths = StoragePaths.under(**settings["folders"])
    return StrictJob(spark, StrictConfig(paths, **settings.get("strict", {})))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, config=None)
        for arg_name in positional_args:
            subparser.add_argument(arg_name, type=Path if arg_name == "config" else str)
        return subparser

    load_parsers = (
        add_command("strict", _run_strict, "config"),
        add_command("replay", _replay, "config", "batch_id"),
        add_command("roll-back", _roll_back, "config", "batch_id"),
        add_command("basic", _run_basic, "config"),
        add_command("ingest-files", _ingest_files, "folder", "zone"),
    )
    for load_parser in load_parsers:
        load_parser.add_argument(
            "--at",
            type=_parse_timestamp,
            default=datetime.now(UTC),
            help="the instant the load stands for",
        )
    for report_parser in (
        add_command("runs", _show_runs, "config"),
        add_command("diagnose", _diagnose, "config"),
    ):
        report_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    add_command("release", _release, "config", "batch_id", "folder")
    add_command("publish", _publish, "config")
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="a folder that doesn't exist yet"
    )
    subparsers.add_parser("queries", help="List the queries.").set_defaults(
        command=None
    )
    return parser
