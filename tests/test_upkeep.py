"""Integration tests that run multiple jobs against the same lake. The corrupt lines are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from listing_lake.functions.clock import utc_midnight
from listing_lake.operators.parsing import listings_from_lines
from listing_lake.operators.reports import by_brand
from listing_lake.plans.backfill import backfill
from listing_lake.plans.crawl import crawl_raw_zone
from listing_lake.plans.incremental import RunningBrandReport
from listing_lake.plans.landing import Landing
from listing_lake.plans.repair import repair_zone
from listing_lake.plans.replay import replay
from listing_lake.plans.reports import REPORTS, refresh_report
from listing_lake.plans.rewrite import compact_zone
from listing_lake.plans.sql import (
    compare_listings_to_reports,
    query_opsys_report,
    run_sql,
)
from listing_lake.queries.questions import EXAMPLE_STATEMENT
from listing_lake.sources import files, zones
from listing_lake.sources.snapshot import read_records_stream
from listing_lake.sources.stream import read_records_batch, watch_stream
from listing_lake.streaming.delivery import start_delivery
from listing_lake.streaming.schedule import UNTIL_CAUGHT_UP
from tests import plain
from tests.frames import assert_same_rows, read_data_files, make_dataframe, rows, utc
from tests.lakes import (
    inject_failure,
    read_error_entries,
    write_raw_file,
    read_raw_values,
    read_zone_lines,
    make_record,
    publish_records,
)

DAY = date(2024, 2, 1)


def deliver(records, lake):
    start_delivery(
        records, lake, Landing(clock=col("arrived_at")), UNTIL_CAUGHT_UP
    ).awaitTermination()


def test_sql_over_crawled_zone_matches_reports(spark, lake, snapshots):
    deliver(read_records_stream(spark, snapshots["generated"]), lake)
    listing = {"laptop_ID": 1, "Company": "Acme", "OpSys": "Linux", "Price_euros": 500}
    write_raw_file(
        lake,
        "2024-02-01",
        [
            f"{json.dumps(listing)} x",
            [listing, listing],
            listing | {"laptop_ID": "7"},
            listing | {"OpSys": 5},
        ],
    )
    crawl_raw_zone(spark, lake)
    for report in REPORTS:
        refresh_report(spark, lake, report)

    by_opsys = spark.table(f"{lake.database}.laptops_by_opsys")
    assert_same_rows(
        query_opsys_report(spark, lake.database, date(2000, 1, 1), date.max), by_opsys
    )
    parsed_lines = (
        plain.try_parse_json(line, dict) for _, line in read_zone_lines(lake.raw_zone)
    )
    listings = [
        plain.report_fields(parsed) for parsed in parsed_lines if parsed is not None
    ]
    assert compare_listings_to_reports(spark, lake.database).count() == len(listings)
    brand_means = dict(
        rows(
            run_sql(
                spark,
                lake.database,
                "SELECT Company, precio_promedio FROM laptops_by_brand",
            )
        )
    )
    expected = sum(
        price > 2 * brand_means[company]
        for _, company, _, price in listings
        if price is not None
    )
    assert (
        sum(
            row.dear_for_brand
            for row in run_sql(spark, lake.database, EXAMPLE_STATEMENT).collect()
        )
        == expected
    )


def test_maintenance_jobs_preserve_incremental_report_and_replayed_records(
    spark, lake, monkeypatch
):
    def make_listing(laptop_id):
        return {
            "laptop_ID": laptop_id,
            "Company": "ab"[laptop_id % 2],
            "Price_euros": 100 * laptop_id,
        }

    publish_records(
        lake,
        [
            make_record(1, make_listing(1)),
            make_record(2, make_listing(2)),
            make_record(3, make_listing(3), "2024-02-02"),
            make_record(4, "{"),
        ],
    )
    error_records = [
        ("9", utc("2024-01-01"), plain.b64(make_listing(9))),
        ("8", utc("2024-01-01"), "e"),
    ]
    error_records = make_dataframe(
        spark, error_records, "record_id string, failed_at timestamp, data_b64 string"
    )
    steps = [
        (lambda: deliver(watch_stream(spark, lake.stream), lake), 2),
        (lambda: replay(error_records, lake, clock=utc_midnight(DAY)), 1),
        (lambda: backfill(read_records_batch(spark, lake.stream), lake, DAY, DAY), 2),
        (lambda: compact_zone(spark, lake), 2),
        (lambda: backfill(read_records_batch(spark, lake.stream), lake, DAY, DAY), 2),
        (lambda: repair_zone(spark, lake), 0),
        (lambda: replay(error_records, lake), 0),
    ]
    scanned_files = []
    original_read_files = zones.read_files
    monkeypatch.setattr(
        zones,
        "read_files",
        lambda *args: scanned_files.extend(args[2]) or original_read_files(*args),
    )
    for step, expected_file_count in steps:
        step()
        scanned_files.clear()
        RunningBrandReport(spark, lake).add_new_files()
        recomputed_report = by_brand(
            listings_from_lines(zones.read_lines(spark, lake.raw_zone)), DAY
        )
        assert_same_rows(
            RunningBrandReport(spark, lake).read(DAY).drop("added_modelos"),
            recomputed_report,
        )
        assert len(scanned_files) == expected_file_count
    assert (read_raw_values(lake), read_error_entries(lake)) == (
        [1, 2, 3, 9],
        [("invalid_base64", "8"), ("invalid_json", "4")],
    )


def test_compaction_rejects_partition_with_partially_written_batch(
    spark, lake, monkeypatch
):
    publish_records(lake, [make_record(1, {"laptop_ID": 1})])
    inject_failure(monkeypatch, files, "append", call=2)
    with pytest.raises(StreamingQueryException):
        deliver(watch_stream(spark, lake.stream), lake)
    with pytest.raises(RuntimeError, match="still landing"):
        compact_zone(spark, lake)
    deliver(watch_stream(spark, lake.stream), lake)
    compact_zone(spark, lake)
    assert read_raw_values(lake) == [1]


@pytest.mark.parametrize(
    "crash", [None, ("touch", 1), ("move", 1), ("move", 3), ("move", 4)], ids=str
)
def test_repair_moves_and_quarantines_lines_exactly_once(
    spark, lake, monkeypatch, crash
):
    def make_line(processed_at):
        return json.dumps({"processed_at": processed_at})

    retained_lines = [
        "{}",
        *map(
            make_line,
            ["2024-02-01T00", "2024-02-30", "0000-01-01", "2024-2-2", 20240202],
        ),
    ]
    write_raw_file(
        lake,
        "2024-02-01",
        [*retained_lines, "", "[{}]", make_line("0001-01-01"), make_line("0001-01-01")],
    )
    write_raw_file(lake, "2024-02-02", [make_line("2024-02-01 and more")])
    valid_file = write_raw_file(lake, "2024-02-03", [make_line("2024-02-03")])
    if crash:
        inject_failure(monkeypatch, files, *crash)
        with pytest.raises(OSError):
            repair_zone(spark, lake)
    repair_counts = rows(repair_zone(spark, lake).drop("processing_date"))

    assert crash or repair_counts == [
        (0, 0, 2, 0),
        (10, 2, 1, 2),
        (1, 1, 0, 0),
        (1, 0, 0, 0),
    ]
    assert read_zone_lines(lake.raw_zone) == sorted(
        [("0001-01-01", make_line("0001-01-01"))] * 2
        + [
            ("2024-02-01", line)
            for line in [*retained_lines, make_line("2024-02-01 and more")]
        ]
        + [("2024-02-03", make_line("2024-02-03"))]
    )
    assert [line for _, line in read_zone_lines(lake.quarantine)] == [
        "",
        "[{}]",
    ] and valid_file.exists()
    repaired_files = read_data_files(lake.root)
    repair_zone(spark, lake)
    assert read_data_files(lake.root) == repaired_files
