"""Clean, load and analyse marketplace data."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketmill.catalog import JOBS, JOBS_BY_AREA
from marketmill.datasets import DATASETS, ORDER_UPDATES
from marketmill.intake.typed import ACCEPTED, ingest_typed_files
from marketmill.marketplace import Marketplace
from marketmill.plans.current_orders import CurrentOrders
from marketmill.plans.end_to_end import run_etl_and_load
from marketmill.plans.etl import EtlOptions, run_etl
from marketmill.plans.monthly_fact import MonthlyFact
from marketmill.quality import warehouse as checks
from marketmill.reports.stored import REPORTS, build_warehouse_report
from marketmill.session import build_session
from marketmill.sources.csv_format import Dialect
from marketmill.sources.tables import read_parquet_files
from marketmill.sources.warehouse import (
    DEFAULT_SCHEMA,
    CatalogWarehouse,
    DatabaseWarehouse,
    Warehouse,
)
from marketmill.star.schema import STAR_TABLES
from marketmill.streaming.handovers import LateHandoverStream
from marketmill.streaming.items import CategorySalesStream, FactStream, ItemStream
from marketmill.streaming.orders import HourlyUpdateStream, StatusCountStream
from marketmill.streaming.reviews import ReviewStream

CHECKS = {
    "primary_keys": checks.check_primary_keys,
    "foreign_keys": checks.check_foreign_keys,
    "columns": checks.check_columns,
}
STREAMS = {
    "fact_load": FactStream,
    "sales_by_category": CategorySalesStream,
    "review_dedup": ReviewStream,
    "order_status_counts": StatusCountStream,
    "order_updates_hourly": HourlyUpdateStream,
    "late_handovers": LateHandoverStream,
}
PREVIEW_ROWS = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(logging.FileHandler(args.log_file, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.command(args)


def _etl(args: Namespace) -> int:
    """Clean and publish the raw CSV files, then load a warehouse if one is specified."""
    spark = build_session()
    dialect = Dialect(bare_dates=args.bare_dates)
    options = EtlOptions(args.input, args.output, dict(args.file), args.resume, dialect)
    warehouse = _get_warehouse(spark, args)
    if warehouse:
        outcomes = run_etl_and_load(spark, options, warehouse)
    else:
        outcomes = run_etl(spark, options).outcomes
    for outcome in outcomes:
        print(
            f"{outcome.output_name:32}{outcome.status:11}{outcome.reason or outcome.row_count}"
        )
    return 0 if all(outcome.succeeded for outcome in outcomes) else 1


def _report(args: Namespace) -> int:
    """Run a predefined report or a constraint check against a loaded warehouse."""
    spark = build_session()
    warehouse = _get_warehouse(spark, args) or CatalogWarehouse(
        spark, None, args.schema
    )
    if args.name in REPORTS:
        return _output_result(build_warehouse_report(warehouse, args.name), args.save)
    star_tables = {table: warehouse.read(table) for table in STAR_TABLES}
    return _output_result(CHECKS[args.name](star_tables), args.save)


def _admit(args: Namespace) -> int:
    """Validate the schemas of incoming Parquet files and ingest the valid datasets."""
    status_df = ingest_typed_files(
        build_session(), args.inbox, args.output, args.bare_dates
    )
    status_df.show(truncate=False)
    return 0 if all(row.status == ACCEPTED for row in status_df.collect()) else 1


def _run(args: Namespace) -> int:
    """Run one job on a folder of raw Parquet tables."""
    job = JOBS[args.name]
    if args.output and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.name} publishes no files; use --save to keep its result"
        )
    options = {"output_dir": args.output} if args.output else {}
    return _output_result(job(build_session(), args.data, **options), args.save)


def _jobs(args: Namespace) -> int:
    """List the jobs available to `run`."""
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            summary = inspect.getdoc(job).split("\n\n")[0].replace("\n", " ")
            print(f"  {job.__name__:35}{summary}")
    return 0


def _store(args: Namespace) -> int:
    """Store the cleaned orders and the fact table partitioned by purchase month, for `merge`."""
    marketplace = Marketplace(build_session(), args.data)
    CurrentOrders(marketplace.spark, args.folder).create(marketplace.orders())
    MonthlyFact(marketplace.spark, args.folder).create(
        marketplace.items(), marketplace.orders(), marketplace.payments()
    )
    return 0


def _merge(args: Namespace) -> int:
    """Merge a batch of the order change feed into the stored orders and fact table."""
    spark = build_session()
    updates = read_parquet_files(spark, args.updates, ORDER_UPDATES)
    CurrentOrders(spark, args.folder).merge(updates, args.batch_id)
    MonthlyFact(spark, args.folder).merge(updates)
    return 0


def _stream(args: Namespace) -> int:
    """Run a streaming job that updates a stored result from incoming files."""
    job_class = STREAMS[args.name]
    needs_tables = issubclass(job_class, ItemStream)
    if needs_tables and not args.data:
        raise SystemExit(
            f"{args.name} needs --data, the raw tables that it looks items up in"
        )
    spark = build_session()
    source = Marketplace(spark, args.data) if needs_tables else spark
    job = job_class(source, args.inbox, args.folder, args.files_per_batch)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()
        if args.compact:
            job.compact()
    return _output_result(job.result(), args.save)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse | None:
    if args.jdbc_options:
        options = json.loads(args.jdbc_options.read_text(encoding="utf-8"))
        return DatabaseWarehouse(spark, options, args.schema)
    return (
        CatalogWarehouse(spark, args.warehouse, args.schema) if args.warehouse else None
    )


def _output_result(df: DataFrame, output_dir: str | None) -> int:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(PREVIEW_ROWS, truncate=False)
    return 0


def _file_name(text: str) -> tuple[str, str]:
    dataset_name, _, file_name = text.partition("=")
    valid_names = [dataset.name for dataset in DATASETS]
    if dataset_name not in valid_names or not file_name:
        raise ArgumentTypeError(
            f"expected DATASET=NAME, with one of {', '.join(valid_names)}"
        )
    return dataset_name, file_name


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="marketmill", description=__doc__)
    parser.add_argument("--log-file", help="also append the log to this file")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    save_options = ArgumentParser(add_help=False)
    save_options.add_argument(
        "--save", metavar="DIR", help="store the result in a new Parquet folder"
    )
    warehouse_options = ArgumentParser(add_help=False)
    target_group = warehouse_options.add_mutually_exclusive_group()
    target_group.add_argument(
        "--warehouse", metavar="DIR", help="catalog tables stored here"
    )
    target_group.add_argument(
        "--jdbc-options", type=Path, metavar="JSON", help="a SQL database"
    )
    warehouse_options.add_argument("--schema", default=DEFAULT_SCHEMA)
    date_options = ArgumentParser(add_help=False)
    date_options.add_argument(
        "--bare-dates", action="store_true", help="read a date alone as midnight"
    )

    def add_command(name: str, handler, *parents: ArgumentParser) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    etl = add_command("etl", _etl, warehouse_options, date_options)
    etl.add_argument(
        "--input", required=True, metavar="DIR", help="holds <dataset>.csv"
    )
    etl.add_argument(
        "--output", required=True, metavar="DIR", help="gets the CSV outputs"
    )
    etl.add_argument(
        "--file", type=_file_name, action="append", default=[], metavar="DATASET=NAME"
    )
    etl.add_argument(
        "--resume", action="store_true", help="keep outputs of unchanged input"
    )

    report = add_command("report", _report, warehouse_options, save_options)
    report.add_argument("name", choices=[*REPORTS, *CHECKS])

    admit = add_command("admit", _admit, date_options)
    admit.add_argument(
        "--inbox", required=True, metavar="DIR", help="holds a folder per dataset"
    )
    admit.add_argument(
        "--output", required=True, metavar="DIR", help="gets datasets and faults"
    )

    run = add_command("run", _run, save_options)
    run.add_argument("name", choices=JOBS, metavar="job")
    run.add_argument(
        "--data", required=True, metavar="DIR", help="holds shop_<dataset>.parquet"
    )
    run.add_argument(
        "--output", metavar="DIR", help="gets the files that the job publishes"
    )

    add_command("jobs", _jobs)

    store = add_command("store", _store)
    store.add_argument(
        "--data", required=True, metavar="DIR", help="holds shop_<dataset>.parquet"
    )
    store.add_argument(
        "--folder", required=True, metavar="DIR", help="gets the stored tables"
    )

    merge = add_command("merge", _merge)
    merge.add_argument(
        "--folder", required=True, metavar="DIR", help="holds the stored tables"
    )
    merge.add_argument(
        "--updates", required=True, metavar="PATH", help="the batch, as Parquet"
    )
    merge.add_argument(
        "--batch-id", required=True, type=int, help="files its invalid updates"
    )

    stream = add_command("stream", _stream, save_options)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, metavar="DIR", help="holds a folder per dataset"
    )
    stream.add_argument(
        "--folder", required=True, metavar="DIR", help="gets result and checkpoint"
    )
    stream.add_argument(
        "--data", metavar="DIR", help="raw tables, for streams of order items"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    stream.add_argument(
        "--compact", action="store_true", help="then merge the stored batches"
    )
    stream.add_argument("--files-per-batch", type=int, metavar="N")
    return parser
