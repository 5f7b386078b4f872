"""The lake's jobs on the command line."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from listing_lake.functions.clock import DAY_SECONDS
from listing_lake.lake import BRAND_TABLE, DATABASE, RAW_TABLE, Lake
from listing_lake.operators.audits import (
    audit_partitions,
    summarize_errors,
    key_load,
    resends,
)
from listing_lake.operators.calls import buffered_transform
from listing_lake.operators.discovery import miscased_fields, nested_paths, type_drift
from listing_lake.operators.latest import compare_feed
from listing_lake.operators.processors import DEFAULT_PROCESSORS, TRANSFORM
from listing_lake.operators.publishing import scan_uploads
from listing_lake.plans.analyses import ANALYSES, run_analysis
from listing_lake.plans.backfill import backfill
from listing_lake.plans.crawl import crawl_folders, crawl_raw_zone
from listing_lake.plans.incremental import CurrentListings, RunningBrandReport
from listing_lake.plans.landing import Landing
from listing_lake.plans.publish import publish_folder
from listing_lake.plans.repair import repair_zone
from listing_lake.plans.replay import replay
from listing_lake.plans.reports import BRAND_REPORT, OPSYS_REPORT, run_report
from listing_lake.plans.rewrite import (
    compact_zone,
    convert_to_parquet,
    register_converted,
)
from listing_lake.plans.sql import latest_run_sql, run_sql
from listing_lake.plans.whole_lake import crawl_lake, run_lake_pipeline
from listing_lake.sources import zones
from listing_lake.sources.catalog import qualify_lake_table, qualified_name
from listing_lake.sources.files import MEGABYTE, make_folder
from listing_lake.sources.input_files import read_input_files
from listing_lake.sources.line_files import FILE_BYTES
from listing_lake.sources.raw_table import scan_listings
from listing_lake.sources.stream import read_records_batch, watch_stream
from listing_lake.streaming.delivery import start_delivery
from listing_lake.streaming.monitoring import DeliveryHealth, PublishBursts
from listing_lake.streaming.prices import CurrentPrices, PriceAlerts, PriceChanges
from listing_lake.streaming.publisher import start_publisher
from listing_lake.streaming.reports import HourlyOpsysReport, LiveBrandReport
from listing_lake.streaming.schedule import RETRY_SECONDS, Schedule, run_with_retries

_REPORTS = {"brand": BRAND_REPORT, "opsys": OPSYS_REPORT}
_LIVE_TABLES = {
    kind.name: kind
    for kind in (
        LiveBrandReport,
        HourlyOpsysReport,
        DeliveryHealth,
        PublishBursts,
        CurrentPrices,
        PriceChanges,
    )
}
_UPDATED_TABLES = {
    "brand-report": RunningBrandReport,
    "current-listings": CurrentListings,
}
_RAW_AUDITS = {
    "partitions": audit_partitions,
    "types": type_drift,
    "paths": nested_paths,
    "case": miscased_fields,
}
_STREAM_AUDITS = {"keys": key_load, "resends": resends}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("listing_lake").setLevel(logging.INFO)
    args.run(
        SparkSession.builder.appName(f"listing-lake {args.command}").getOrCreate(), args
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run every stage, from the input folder to the registered reports."""
    tables = run_lake_pipeline(
        spark, args.input, _lake(args), bundled=args.bundled, run_date=args.run_date
    )
    print(f"Reports in {args.database}: {', '.join(tables) or 'none'}")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish all JSON array files of a folder to a stream."""
    totals = publish_folder(
        spark, args.input, args.stream, bundled=args.bundled, rejects=args.rejects
    )
    print(
        f"offered={totals.offered} sent={totals.sent} unreadable_files={totals.unreadable_files}"
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each new file of a folder to the lake's stream, once."""
    _run_stream(
        args, start_publisher, spark, args.input, _lake(args), bundled=args.bundled
    )


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver the stream to the raw zone and the error zone."""
    transform = (
        buffered_transform(int(args.call_mb * MEGABYTE), args.interval_seconds)
        if args.call_mb
        else TRANSFORM
    )
    landing = Landing(
        processors=[
            transform if step is TRANSFORM else step
            for step in args.processor or DEFAULT_PROCESSORS
        ],
        clock=col("arrived_at") if args.stamp_arrival else None,
        file_bytes=args.file_mb * MEGABYTE,
        buffer_seconds=args.file_seconds,
    )
    records = _read_stream_records(spark, args, args.archive)
    _run_stream(
        args,
        start_delivery,
        records,
        _lake(args),
        landing,
        drop_redeliveries=args.drop_redeliveries,
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table in the processed zone up to date from the stream."""
    table = _LIVE_TABLES[args.name](spark, _lake(args))
    _run_stream(args, table.start, _read_stream_records(spark, args))
    _write_or_show(table.read(), args)


def _alert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the stream against the latest run of the lake's brand report."""
    lake = _lake(args)
    if not crawl_folders(spark, lake.database, [lake.processed(BRAND_TABLE)]):
        raise SystemExit("The lake has no brand report yet.")
    report = run_sql(spark, lake.database, latest_run_sql(BRAND_TABLE))
    alerts = PriceAlerts(spark, lake)
    _run_stream(args, alerts.start, _read_stream_records(spark, args), report)
    _write_or_show(alerts.read(), args)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a backlog of records in batch, replacing the folders of their dates."""
    backlog = read_records_batch(spark, args.stream or _lake(args).stream)
    days = backfill(
        backlog,
        _lake(args),
        args.first_date,
        args.last_date,
        args.processor or DEFAULT_PROCESSORS,
    )
    print(f"Landed dates: {', '.join(map(str, days)) or 'none'}")


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the error zone through the processors again."""
    replay(
        zones.read_errors(spark, _lake(args)),
        _lake(args),
        args.processor or DEFAULT_PROCESSORS,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite finished dates of the raw zone as a few large files each."""
    compact_zone(
        spark, _lake(args), args.first_date, args.last_date, args.file_mb * MEGABYTE
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move raw lines to the folder of their stamp's date, and broken ones to the quarantine."""
    _write_or_show(repair_zone(spark, _lake(args), args.file_mb * MEGABYTE), args)


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write and register the raw zone as typed Parquet, setting broken lines aside."""
    convert_to_parquet(
        zones.read_numbered_lines(spark, _lake(args).raw_zone), args.output_path
    )
    register_converted(
        spark, qualify_lake_table(spark, _lake(args), args.table), args.output_path
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the raw zone's new files to the running brand report, or to the table of current listings."""
    table = _UPDATED_TABLES[args.name](spark, _lake(args))
    table.add_new_files()
    _write_or_show(table.read(), args)


def _diff(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tell which laptops the files of a folder would add to a catalog table, reprice or leave alone."""
    _crawl_if_requested(spark, args)
    feed = scan_uploads(read_input_files(spark, args.input, args.bundled))
    _write_or_show(
        compare_feed(
            feed, scan_listings(spark, qualified_name(args.database, args.table))
        ),
        args,
    )


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit the raw zone's partitions, field types, nested paths or names' case, the stream, or the error zone."""
    lake = _lake(args)
    if args.name in _RAW_AUDITS:
        findings = _RAW_AUDITS[args.name](zones.read_lines(spark, lake.raw_zone))
    elif args.name in _STREAM_AUDITS:
        findings = _STREAM_AUDITS[args.name](read_records_batch(spark, lake.stream))
    else:
        findings = summarize_errors(
            zones.read_errors(spark, lake).withColumnRenamed(
                "error_type", "error_folder"
            )
        )
    _write_or_show(findings.orderBy(findings.columns[:2]), args)


def _crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Discover the raw zone's schema and register it as a table."""
    found = crawl_raw_zone(spark, _lake(args))
    print(f"{found.table}: {len(found.dates)} dates, {len(found.fields)} fields")


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register Parquet folders as tables that are named after them."""
    print(
        f"Tables in {args.database}: {', '.join(crawl_folders(spark, args.database, args.folders)) or 'none'}"
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a run of a price report over a catalog table to a folder."""
    _crawl_if_requested(spark, args)
    run_report(
        spark,
        _REPORTS[args.name],
        args.database,
        args.table,
        args.output_path,
        run_date=args.run_date,
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an analysis of a catalog table to a new folder."""
    _crawl_if_requested(spark, args)
    run_analysis(spark, args.name, args.database, args.table, args.output_path)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement over the registered tables."""
    _crawl_if_requested(spark, args)
    _write_or_show(run_sql(spark, args.database, args.statement), args)


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Try a job or an analysis on a snapshot of a lake."""
    _write_or_show(
        pkgutil.resolve_name(f"listing_lake.queries.{args.query}")(spark, args.folder),
        args,
    )


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output_path:
        result.write.parquet(args.output_path)
    else:
        result.show(args.rows, truncate=False)


def _lake(args: argparse.Namespace) -> Lake:
    return Lake(args.lake, args.database)


def _run_stream(
    args: argparse.Namespace, start: Callable[..., StreamingQuery], *inputs, **options
) -> None:
    schedule = Schedule(args.interval_seconds, args.drain)
    run_with_retries(
        lambda: start(*inputs, schedule=schedule, **options), args.retry_seconds
    )


def _read_stream_records(
    spark: SparkSession, args: argparse.Namespace, archive: str | None = None
) -> DataFrame:
    if not args.stream:
        # A consumer may be started before anything has been published.
        make_folder(spark, _lake(args).stream)
    return watch_stream(
        spark,
        args.stream or _lake(args).stream,
        args.batch_mb and args.batch_mb * MEGABYTE,
        archive,
    )


def _crawl_if_requested(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.lake:
        crawl_lake(spark, _lake(args))


def _shared_option(*flags: str, **details) -> argparse.ArgumentParser:
    """One argument, in the form in which several commands can share it."""
    holder = argparse.ArgumentParser(add_help=False)
    holder.add_argument(*flags, **details)
    return holder


def _boolean_flag(flag: str, text: str) -> argparse.ArgumentParser:
    return _shared_option(flag, action="store_true", help=text)


def _date_range_options(required: bool) -> list[argparse.ArgumentParser]:
    flags = ("--first-date", "--last-date")
    return [
        _shared_option(
            flag,
            type=date.fromisoformat,
            required=required,
            help="YYYY-MM-DD, included",
        )
        for flag in flags
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="listing-lake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, argparse.Namespace], None],
        *options: argparse.ArgumentParser,
    ) -> None:
        name = run.__name__.lstrip("_")
        commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=options
        ).set_defaults(run=run)

    database = _shared_option(
        "--database", default=DATABASE, help="catalog database (default: %(default)s)"
    )
    lake = [
        _shared_option("--lake", required=True, help="the lake's root folder"),
        database,
    ]
    tables = [
        database,
        _shared_option(
            "--lake", help="crawl this lake first, as is needed without a metastore"
        ),
    ]
    table = _shared_option(
        "--table", default=RAW_TABLE, help="table of listings (default: %(default)s)"
    )
    uploads = [
        _shared_option("--input", required=True, help="folder of JSON array files"),
        _boolean_flag("--bundled", "the folder holds Parquet bundles of such files"),
    ]
    schedule = [
        _shared_option(
            "--interval-seconds",
            type=int,
            default=Schedule.interval_seconds,
            help="time between batches",
        ),
        _shared_option(
            "--retry-seconds",
            type=int,
            default=RETRY_SECONDS,
            help="how long to keep retrying a failure",
        ),
        _boolean_flag("--drain", "take what is there now, then stop"),
    ]
    stream = _shared_option("--stream", help="stream folder (default: the lake's)")
    records = [
        *lake,
        stream,
        *schedule,
        _shared_option("--batch-mb", type=int, help="most input per batch"),
    ]
    processor = _shared_option(
        "--processor",
        action="append",
        type=pkgutil.resolve_name,
        metavar="MODULE:NAME",
        help="a step that records must pass; repeat it for a chain (default: the transform alone)",
    )
    output = _shared_option(
        "--output-path", "--output_path", required=True, help="folder to write to"
    )
    file_mb = _shared_option(
        "--file-mb",
        type=int,
        default=FILE_BYTES // MEGABYTE,
        help="file size (default: %(default)s)",
    )
    run_date = _shared_option(
        "--run-date",
        type=date.fromisoformat,
        help="the brand report's date (default: today)",
    )
    result = [
        _shared_option(
            "--rows", type=int, default=50, help="rows to print (default: %(default)s)"
        ),
        _shared_option(
            "--output-path", help="write all rows to this new folder and print none"
        ),
    ]
    rejects = _shared_option(
        "--rejects",
        help="folder in which to keep what cannot be published, with the reasons",
    )
    query = _shared_option(
        "query", help="a function in listing_lake.queries, such as reports.brand_report"
    )
    delivery = [
        _boolean_flag(
            "--stamp-arrival",
            "stamp records with their arrival, not with the current time",
        ),
        _shared_option(
            "--call-mb",
            type=float,
            help="feed the transform in calls of at most this size and one interval",
        ),
        _shared_option(
            "--file-seconds",
            type=int,
            default=DAY_SECONDS,
            help="longest span of stamps in a raw file",
        ),
        _shared_option(
            "--archive",
            help="move consumed stream files to this folder; no other job may be following them",
        ),
        _boolean_flag("--drop-redeliveries", "deliver each record id only once"),
    ]

    command(_run, *uploads, *lake, run_date)
    command(
        _publish,
        *uploads,
        _shared_option("--stream", required=True, help="stream folder"),
        rejects,
    )
    command(_watch, *uploads, *lake, *schedule)
    command(_deliver, *records, processor, file_mb, *delivery)
    command(_crawl, *lake)
    command(
        _report,
        _shared_option("name", choices=_REPORTS),
        *tables,
        table,
        output,
        run_date,
    )
    command(_register, _shared_option("folders", nargs="+"), database)
    command(_sql, _shared_option("statement"), *tables, *result)
    command(_analyse, _shared_option("name", choices=ANALYSES), *tables, table, output)
    command(
        _inspect,
        _shared_option("name", choices=[*_RAW_AUDITS, *_STREAM_AUDITS, "errors"]),
        *lake,
        *result,
    )
    command(_follow, _shared_option("name", choices=_LIVE_TABLES), *records, *result)
    command(_alert, *records, *result)
    command(_update, _shared_option("name", choices=_UPDATED_TABLES), *lake, *result)
    command(_diff, *uploads, *tables, table, *result)
    command(_backfill, *lake, stream, *_date_range_options(required=False), processor)
    command(_replay, *lake, processor)
    command(_compact, *lake, *_date_range_options(required=True), file_mb)
    command(_repair, *lake, file_mb, *result)
    command(
        _convert,
        *lake,
        output,
        _shared_option(
            "--table", default="laptops_parquet", help="default: %(default)s"
        ),
    )
    command(
        _snapshot,
        query,
        _shared_option("--folder", required=True, help="the snapshot's folder"),
        *result,
    )
    return parser
