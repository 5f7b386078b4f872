"""Streaming tables produce the same results regardless of record order and batch boundaries."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from listing_lake.queries import live
from listing_lake.queries.dates import UPDATE_DATE
from listing_lake.sources.merging_table import MergeOnReadTable
from listing_lake.sources.stream import watch_stream
from listing_lake.streaming.monitoring import DeliveryHealth, PublishBursts
from listing_lake.streaming.prices import CurrentPrices, PriceAlerts, PriceChanges
from listing_lake.streaming.reports import HourlyOpsysReport, LiveBrandReport
from listing_lake.streaming.schedule import UNTIL_CAUGHT_UP
from tests.frames import assert_same_rows, make_dataframe, rows
from tests.lakes import inject_failure, make_record, publish_records
from tests.snapshots import run_duckdb_query, table_rows

TABLES = {
    "brands": (
        lambda spark, lake: LiveBrandReport(spark, lake, UPDATE_DATE),
        live.STREAM_BRAND_REPORT_SQL,
    ),
    "hours": (HourlyOpsysReport, live.STREAM_OPSYS_HOURLY_SQL),
    "health": (DeliveryHealth, live.STREAM_DELIVERY_HEALTH_SQL),
    "bursts": (PublishBursts, live.STREAM_PUBLISH_BURSTS_SQL),
    "prices": (CurrentPrices, live.STREAM_CURRENT_PRICES_SQL),
    "changes": (PriceChanges, live.STREAM_PRICE_CHANGES_SQL),
}


def catch_up_and_read(spark, lake, make_table):
    """Process the stream with a new table instance to simulate a restart, then read the result with another."""
    make_table(spark, lake).start(
        watch_stream(spark, lake.stream), UNTIL_CAUGHT_UP
    ).awaitTermination()
    return make_table(spark, lake).read()


@pytest.mark.parametrize("name", TABLES)
def test_results_are_unchanged_by_out_of_order_records_restarts_and_batch_retry(
    spark, lake, snapshots, monkeypatch, name
):
    make_table, sql = TABLES[name]
    records = table_rows(snapshots["odd"], "stream_records")
    random.Random(name).shuffle(records)

    publish_records(lake, records[0::3])
    catch_up_and_read(spark, lake, make_table)
    publish_records(lake, records[1::3])
    inject_failure(monkeypatch, MergeOnReadTable, "commit", call=1, after=True)
    with pytest.raises(StreamingQueryException):
        catch_up_and_read(spark, lake, make_table)
    publish_records(lake, records[2::3])
    assert_same_rows(
        catch_up_and_read(spark, lake, make_table),
        run_duckdb_query(snapshots["odd"], sql),
    )


def test_long_run_compacts_batches_without_changing_results(spark, lake, snapshots):
    records = table_rows(snapshots["odd"], "stream_records")
    for start in range(11):
        publish_records(lake, records[start::11])
    health = DeliveryHealth(spark, lake)
    health.start(
        watch_stream(spark, lake.stream, batch_bytes=1), UNTIL_CAUGHT_UP
    ).awaitTermination()
    assert len({path.rpartition("/")[0] for path in health.read().inputFiles()}) == 2
    assert_same_rows(
        health.read(),
        run_duckdb_query(snapshots["odd"], live.STREAM_DELIVERY_HEALTH_SQL),
    )


def test_late_record_updates_earlier_price_changes(spark, lake):
    def publish_and_read_changes(*observations):
        listings = [
            (day, {"laptop_ID": 1, "Price_euros": price}) for day, price in observations
        ]
        publish_records(
            lake,
            [make_record(day, listing, f"2024-02-0{day}") for day, listing in listings],
        )
        return sorted(
            rows(
                catch_up_and_read(spark, lake, PriceChanges).select(
                    "record_id", "old_price", "new_price"
                )
            )
        )

    assert publish_and_read_changes((2, 10), (5, 20)) == [("5", 10, 20)]
    assert publish_and_read_changes((7, 30)) == [("5", 10, 20), ("7", 20, 30)]
    assert publish_and_read_changes((8, None)) == [("5", 10, 20), ("7", 20, 30)]
    assert publish_and_read_changes((3, 20)) == [("3", 10, 20), ("7", 20, 30)]
    assert publish_and_read_changes((1, 5), (7, 30)) == [
        ("2", 5, 10),
        ("3", 10, 20),
        ("7", 20, 30),
    ]


def test_late_record_does_not_reprocess_history_of_other_laptops(
    spark, lake, monkeypatch
):
    def make_price_record(laptop_id, day):
        return make_record(
            f"{laptop_id}-{day}",
            {"laptop_ID": laptop_id, "Price_euros": day},
            f"2024-02-0{day}",
        )

    def spy_context(table, batch_df, hot_keys, original_context=PriceChanges._context):
        recent_df, last_df = original_context(table, batch_df, hot_keys)
        reprocessed_ids.extend(rows(recent_df.select("record_id")))
        return recent_df, last_df

    publish_records(
        lake,
        [
            make_price_record(laptop_id, day)
            for laptop_id in range(20)
            for day in (1, 3, 5)
        ],
    )
    catch_up_and_read(spark, lake, PriceChanges)
    publish_records(
        lake,
        [make_price_record(laptop_id, 7) for laptop_id in range(20)]
        + [make_price_record(0, 2)],
    )
    reprocessed_ids = []
    monkeypatch.setattr(PriceChanges, "_context", spy_context)
    assert catch_up_and_read(spark, lake, PriceChanges).count() == 61
    assert sorted(reprocessed_ids) == [("0-3",), ("0-5",)]


def test_late_record_merges_two_bursts_across_gaps_of_exactly_one_minute(spark, lake):
    def publish_and_read_burst_sizes(*times):
        publish_records(
            lake,
            [
                make_record(time, "bad data counts too", f"2024-02-01 {time}")
                for time in times
            ],
        )
        return [
            row.record_count
            for row in catch_up_and_read(spark, lake, PublishBursts)
            .orderBy("first_arrival")
            .collect()
        ]

    assert publish_and_read_burst_sizes("00:00:30", "00:02:30", "00:03:30.000001") == [
        1,
        1,
        1,
    ]
    assert publish_and_read_burst_sizes("00:01:30") == [3, 1]


def test_alerts_are_raised_once_and_only_outside_thresholds(spark, lake):
    means = [("Acme", 100.0), (None, 100.0), ("Unpriced", None)]
    report_df = make_dataframe(spark, means, "company string, precio_promedio double")
    batches = [
        [("Acme", 400), ("Acme", 400.01), (None, 25), (None, 24.99)],
        [("acme", 100), ("Unpriced", 100), ("New", None)],
    ]
    for batch in batches:
        publish_records(
            lake,
            [
                make_record(1, {"Company": company, "Price_euros": price})
                for company, price in batch
            ],
        )
        PriceAlerts(spark, lake).start(
            watch_stream(spark, lake.stream), report_df, UNTIL_CAUGHT_UP
        ).awaitTermination()
    assert_same_rows(
        PriceAlerts(spark, lake).read().select("company", "alert"),
        [
            ("Acme", "too_high"),
            (None, "too_low"),
            ("acme", "unknown_brand"),
            ("Unpriced", "unknown_brand"),
        ],
    )
