"""A large date partition is written by multiple tasks, even if a single task read it. All input is synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, spark_partition_id

from listing_lake.operators.calls import buffered_transform
from listing_lake.operators.processors import TRANSFORM
from listing_lake.operators.shares import repartition_by_group_size
from listing_lake.plans import landing
from listing_lake.plans.landing import Landing
from listing_lake.plans.replay import replay
from listing_lake.queries import delivery, upkeep
from listing_lake.session import temporary_settings
from listing_lake.sources import files
from listing_lake.sources.snapshot import read_table
from listing_lake.sources.stream import RECORD_SCHEMA, watch_stream
from listing_lake.streaming.delivery import start_delivery
from listing_lake.streaming.schedule import UNTIL_CAUGHT_UP
from tests.frames import read_data_files, make_dataframe, rows, utc
from tests.lakes import (
    inject_failure,
    read_error_entries,
    read_raw_values,
    make_record,
    publish_records,
)
from tests.plain import b64
from tests.snapshots import write_snapshot

SOUND, BROKEN, SHARE = 570, 30, 200


def listing(number: int) -> dict:
    return {"laptop_ID": number, "Company": "Acme", "Price_euros": 2}


@pytest.fixture(scope="module")
def busy_day(tmp_path_factory):
    """Write a single-date snapshot with enough records for three tasks, in one file per table."""
    payloads = list(enumerate([*map(listing, range(SOUND)), *["{"] * BROKEN]))
    tables = {
        "stream_records": [make_record(n, payload) for n, payload in payloads],
        "error_records": [
            (f"e{n}", "failed", utc("2024-01-31"), b64(payload))
            for n, payload in payloads
        ],
    }
    return write_snapshot(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture
def shares(monkeypatch):
    """Capture the number of records each task writes, with a target of `SHARE` records per task."""
    partition_sizes = []
    write_outcomes = Landing.write_outcomes

    def spy_write_outcomes(self, outcomes, *args):
        partition_sizes.extend(
            count
            for _, count in outcomes.groupBy(spark_partition_id()).count().collect()
        )
        write_outcomes(self, outcomes, *args)

    monkeypatch.setattr(landing, "TASK_RECORDS", SHARE, raising=False)
    monkeypatch.setattr(Landing, "write_outcomes", spy_write_outcomes)
    return partition_sizes


def test_large_records_are_partitioned_by_bytes_without_splitting_other_dates(
    spark, lake, shares, monkeypatch
):
    monkeypatch.setattr(landing, "TASK_BYTES", 700_000, raising=False)
    large = [make_record(n, listing(n) | {"Notes": "x" * 10_000}) for n in range(150)]
    small = [
        make_record(n, listing(n), f"2024-03-0{1 + n % 5}") for n in range(150, 200)
    ]
    records_df = make_dataframe(
        spark,
        [*large, *small, ("empty", "Acme", utc("2024-04-01"), None)],
        RECORD_SCHEMA,
    )
    Landing(clock=col("arrived_at")).write(records_df.coalesce(1), lake, "batch")
    assert read_raw_values(lake) == list(range(200)) and read_error_entries(lake) == [
        ("invalid_base64", "empty")
    ]
    assert max(shares) < 75 and len(read_data_files(lake.raw_zone)) == 3 + 5


def test_redelivery_deduplication_splits_large_date_across_tasks(
    spark, busy_day, shares
):
    assert delivery.stream_drop_redeliveries(spark, busy_day).count() == SOUND + BROKEN
    assert len(shares) == 3 and max(shares) < 1.25 * SHARE


def test_maintenance_splits_large_date_across_tasks(spark, busy_day, shares):
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        brands = rows(upkeep.lake_upkeep_cycle(spark, busy_day))
    assert brands == [("Acme", 2 * SOUND, 2 * SOUND, 2 * SOUND, 2.0, 2.0)]
    # Three tasks each for the delivery, the first replay, the backfill and its restore of the replayed lines.
    assert len(shares) == 12 and max(shares) < 1.25 * SHARE


def test_replay_splits_single_date_across_tasks(spark, busy_day, shares):
    counts_df = delivery.replay_dead_letters(spark, busy_day).groupBy("result").count()
    assert dict(rows(counts_df)) == {"Ok": SOUND, "ProcessingFailed": BROKEN}
    assert len(shares) == 3 and max(shares) < 1.25 * SHARE


def test_backfill_splits_large_date_across_tasks(spark, busy_day, shares):
    assert rows(delivery.backfill_raw_zone(spark, busy_day).select("line_count")) == [
        (SOUND,)
    ]
    assert len(shares) == 3 and max(shares) < 1.25 * SHARE


def test_every_task_of_large_date_writes_its_dead_letters(spark, busy_day, shares):
    failures = rows(
        delivery.dead_letter_records(spark, busy_day).select("record_id", "data_b64")
    )
    assert sorted(failures) == [
        (str(n), b64("{")) for n in range(SOUND, SOUND + BROKEN)
    ]
    assert len(shares) == 3 and max(shares) < 1.25 * SHARE


def test_delivery_splits_large_date_across_tasks(spark, busy_day, shares):
    assert sorted(
        rows(delivery.deliver_stream(spark, busy_day).select("laptop_id"))
    ) == [(n,) for n in range(SOUND)]
    assert len(shares) == 3 and max(shares) < 1.25 * SHARE


def test_restart_writes_each_partition_once(spark, busy_day, shares):
    folders = sorted(rows(delivery.deliver_stream_restart(spark, busy_day)))
    assert folders == [
        ("errors", "invalid_json", BROKEN, None),
        ("raw", "2024-02-01", SOUND, 2.0 * SOUND),
    ]
    assert len(shares) == 3 and max(shares) < 1.25 * SHARE


@pytest.mark.parametrize(
    "transform", [TRANSFORM, buffered_transform()], ids=["singly", "in-calls"]
)
def test_later_replay_preserves_partitioning_when_receipts_cannot_be_broadcast(
    spark, lake, busy_day, shares, transform
):
    errors_df = read_table(spark, busy_day, "error_records")
    replay(
        errors_df.filter((col("data_b64") == b64("{")) | (col("record_id") == "e0")),
        lake,
    )
    shares.clear()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        replay(errors_df, lake, [transform])
    assert (
        read_raw_values(lake) == list(range(SOUND))
        and len(read_error_entries(lake)) == BROKEN
    )
    assert len(shares) == 3 and max(shares) < 1.25 * SHARE


def write_multi_date_snapshot(folder, num_dates: int, records_per_day: int) -> str:
    days = [
        date(2024, 2, 1) + timedelta(n % num_dates)
        for n in range(num_dates * records_per_day)
    ]
    return write_snapshot(
        folder,
        {
            "stream_records": [
                make_record(n, listing(n), str(day)) for n, day in enumerate(days)
            ]
        },
    )


def test_backfill_of_many_small_dates_respects_task_row_limit(spark, tmp_path, shares):
    counts_df = delivery.backfill_raw_zone(
        spark, write_multi_date_snapshot(tmp_path, 60, 10)
    ).select("line_count")
    assert rows(counts_df) == [(10,)] * 60
    assert max(shares) <= SHARE


def test_repeated_invalid_record_is_dead_lettered_across_tasks(spark, tmp_path, shares):
    snapshot = write_snapshot(
        tmp_path, {"stream_records": [make_record("stuck", "{")] * 3 * SHARE}
    )
    failures_df = delivery.dead_letter_records(spark, snapshot).select(
        "record_id", "data_b64"
    )
    assert rows(failures_df) == [("stuck", b64("{"))] * 3 * SHARE
    assert shares == [SHARE] * 3


@pytest.mark.parametrize("flood_id", ["stuck", None])
def test_partitioning_of_large_rows_with_same_id_is_balanced_and_order_independent(
    spark, flood_id
):
    def get_partition_assignments(values):
        df = make_dataframe(
            spark, values, "id string, size int, notes map<string,int>"
        ).coalesce(1)
        partitioned_df = repartition_by_group_size(
            df, lit(1), "id", col("size"), task_rows=10_000, task_bytes=11_000
        )
        return sorted(
            rows(partitioned_df.select(spark_partition_id(), "size", "notes.number"))
        )

    values = [(str(n), 1, {"number": n}) for n in range(600)] + [
        (flood_id, 1000, {"number": n % 2}) for n in range(30)
    ]
    assignments = get_partition_assignments(values)
    assert len(assignments) == len(values) and assignments == get_partition_assignments(
        values[::-1]
    )
    assert all(
        sum(size for partition_id, size, _ in assignments if partition_id == i) < 13_000
        for i in range(3)
    )


def test_delivery_writes_nearly_full_dates_in_separate_tasks(spark, tmp_path, shares):
    lines_df = delivery.deliver_stream(
        spark, write_multi_date_snapshot(tmp_path, 7, SHARE - 1)
    )
    assert sorted(rows(lines_df.select("laptop_id"))) == [
        (n,) for n in range(7 * (SHARE - 1))
    ]
    assert shares == [SHARE - 1] * 7


def test_full_dates_are_written_in_separate_tasks_before_and_after_restart(
    spark, tmp_path, shares
):
    folders = sorted(
        rows(
            delivery.deliver_stream_restart(
                spark, write_multi_date_snapshot(tmp_path, 7, SHARE)
            )
        )
    )
    assert folders == [
        ("raw", f"2024-02-0{day}", SHARE, 2.0 * SHARE) for day in range(1, 8)
    ]
    assert shares == [SHARE] * 7


def test_retry_of_interrupted_hot_key_batch_is_balanced_and_idempotent(
    spark, lake, shares, monkeypatch
):
    def deliver():
        start_delivery(
            watch_stream(spark, lake.stream), lake, schedule=UNTIL_CAUGHT_UP
        ).awaitTermination()

    publish_records(
        lake, [make_record(1, listing(1))] * SOUND + [make_record(2, "{")] * BROKEN
    )
    inject_failure(monkeypatch, files, "append", call=2)
    with pytest.raises(StreamingQueryException):
        deliver()
    deliver()
    assert (
        read_raw_values(lake) == [1] * SOUND
        and read_error_entries(lake) == [("invalid_json", "2")] * BROKEN
    )
    assert shares == [SHARE] * 6
