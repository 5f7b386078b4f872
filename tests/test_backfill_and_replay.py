"""Test backfill and replay. All input is synthetic, including the corrupt records."""

from datetime import date

import pytest

from listing_lake.functions.clock import utc_midnight
from listing_lake.operators.processors import REQUIRE_PRICE, TRANSFORM
from listing_lake.plans.backfill import backfill
from listing_lake.plans.replay import replay, read_replay_receipts
from listing_lake.sources import files
from listing_lake.sources.stream import RECORD_SCHEMA
from listing_lake.sources.zones import read_errors
from tests.frames import assert_same_rows, read_data_files, make_dataframe
from tests.lakes import (
    inject_failure,
    read_error_entries,
    read_raw_values,
    read_zone_lines,
    make_record,
)

DAYS = [date(2024, 2, day) for day in (1, 2, 3)]


@pytest.fixture
def backlog(spark):
    records = [
        make_record(
            1, {"laptop_ID": 1, "Price_euros": 1}, "2024-02-01 23:59:59.999999"
        ),
        make_record(2, {"laptop_ID": 2, "Price_euros": 1}, "2024-02-02 00:00:00"),
        make_record(3, {"laptop_ID": 3}, "2024-02-02 23:59:59"),
        make_record(4, "{", "2024-02-02 12:00:00"),
        make_record(5, "{", "2024-02-03 00:00:00"),
    ]
    return make_dataframe(spark, records, RECORD_SCHEMA)


def read_zone_files(lake, without: str) -> dict:
    all_files = read_data_files(lake.raw_zone) | read_data_files(lake.error_zone)
    return {path: content for path, content in all_files.items() if without not in path}


def test_backfill_rerun_overwrites_only_target_partitions_in_both_zones(backlog, lake):
    assert backfill(backlog, lake, processors=[TRANSFORM, REQUIRE_PRICE]) == DAYS
    assert (read_raw_values(lake), read_error_entries(lake)) == (
        [1, 2],
        [("invalid_json", "4"), ("invalid_json", "5"), ("no_price", "3")],
    )
    other_partition_files = read_zone_files(lake, without="2024-02-02")

    assert backfill(backlog, lake, DAYS[1], DAYS[1]) == [DAYS[1]]
    assert (read_raw_values(lake), read_error_entries(lake)) == (
        [1, 2, 3],
        [("invalid_json", "4"), ("invalid_json", "5")],
    )
    assert read_zone_files(lake, without="2024-02-02") == other_partition_files
    assert len(read_data_files(f"{lake.state('rewrites')}/replaced")) == 3


def test_interrupted_backfill_recovers_on_rerun(backlog, lake, monkeypatch):
    backfill(backlog, lake)
    inject_failure(monkeypatch, files, "move", call=4)
    with pytest.raises(OSError):
        backfill(backlog, lake)
    backfill(backlog, lake)
    assert (read_raw_values(lake), len(read_error_entries(lake))) == ([1, 2, 3], 2)


def test_backfill_is_noop_for_date_range_without_records(backlog, lake):
    assert backfill(backlog, lake, first_date=date(2024, 3, 1)) == []
    assert read_data_files(lake.raw_zone) == read_data_files(lake.error_zone) == {}


def test_replay_writes_recovered_records_exactly_once(
    spark, backlog, lake, monkeypatch
):
    strict_processors = [TRANSFORM, REQUIRE_PRICE]
    clock = utc_midnight(date(2024, 3, 1))
    backfill(backlog, lake, processors=strict_processors)
    replay(read_errors(spark, lake), lake, strict_processors, clock)
    assert (read_raw_values(lake), len(read_error_entries(lake))) == ([1, 2], 6)
    assert_same_rows(read_replay_receipts(spark, lake).select("filings"), [(1,)] * 3)

    inject_failure(monkeypatch, files, "append", call=3)
    with pytest.raises(OSError):
        replay(read_errors(spark, lake), lake, clock=clock)
    for _ in range(2):
        replay(read_errors(spark, lake), lake, clock=clock)
        assert (read_raw_values(lake), len(read_error_entries(lake))) == ([1, 2, 3], 6)
    assert read_zone_lines(lake.raw_zone)[-1][0] == "2024-03-01"
    assert_same_rows(
        read_replay_receipts(spark, lake).select(
            "record_id", "error_type", "laptop_id"
        ),
        [
            ("3", "no_price", None),
            ("3", None, 3),
            ("4", "invalid_json", None),
            ("5", "invalid_json", None),
        ],
    )
