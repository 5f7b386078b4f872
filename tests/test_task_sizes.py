"""Tests that per-task input size and memory usage stay bounded. All input is synthetic."""

import json
import tracemalloc
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from listing_lake.learning.opsys_model import predict_opsys
from listing_lake.plans.repair import repair_zone
from listing_lake.plans.rewrite import compact_zone
from listing_lake.queries import delivery, reports, upkeep
from listing_lake.session import temporary_settings
from listing_lake.sources import files
from listing_lake.sources.line_files import pack_file_contents
from listing_lake.sources.snapshot import SCHEMAS, restore_files
from tests.frames import read_data_files, make_dataframe, utc
from tests.lakes import write_raw_file, read_raw_values, read_zone_lines, make_record
from tests.plain import b64
from tests.snapshots import write_snapshot
from tests.tasks import collect_task_metrics

LISTINGS, NOTE_BYTES = 400, 20_000

LANDING_QUERIES = [
    upkeep.lake_upkeep_cycle,
    delivery.replay_dead_letters,
    delivery.processor_chain,
    delivery.backfill_raw_zone,
    delivery.dead_letter_records,
    delivery.deliver_stream,
    delivery.deliver_stream_restart,
    reports.lake_end_to_end,
]


@pytest.fixture(scope="module")
def bulky_day(spark, tmp_path_factory):
    """Write a single-date snapshot whose listings compress well enough to fit in one input split."""
    fields = {"Company": "Acme", "Price_euros": 1, "Notes": "x" * NOTE_BYTES}
    timestamp = utc("2024-02-01")
    listings = [{"laptop_ID": i} | fields for i in range(LISTINGS)]
    tables = {
        "stream_records": [
            make_record(i, listing) for i, listing in enumerate(listings)
        ],
        "error_records": [
            (str(i), "failed", timestamp, b64(listing))
            for i, listing in enumerate(listings)
        ],
        "listing_files": [
            (i, f"{i}.json", timestamp, json.dumps([listing]))
            for i, listing in enumerate(listings)
        ],
    }
    return write_snapshot(tmp_path_factory.mktemp("bulky"), tables)


@pytest.mark.parametrize("query", LANDING_QUERIES, ids=lambda query: query.__name__)
def test_no_task_reads_a_full_date_partition_uncompressed(spark, bulky_day, query):
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        tasks = collect_task_metrics(spark, lambda: query(spark, bulky_day))
    assert 0 < max(task.input_bytes for task in tasks) < LISTINGS * NOTE_BYTES / 2


def write_small_files(spark, lake) -> int:
    """Write enough single-listing files for Spark's default file packing to create four tasks per core."""
    file_count = 128 * spark.sparkContext.defaultParallelism
    for i in range(file_count):
        write_raw_file(
            lake, "2024-02-01", [{"laptop_ID": i, "processed_at": "2024-02-02"}]
        )
    return file_count


def max_tasks_per_stage(spark, action) -> int:
    return max(
        Counter(task.stage for task in collect_task_metrics(spark, action)).values()
    )


def test_repair_reads_many_small_files_in_few_tasks(spark, lake):
    file_count = write_small_files(spark, lake)
    assert (
        max_tasks_per_stage(spark, lambda: repair_zone(spark, lake)) <= file_count / 64
    )
    assert read_raw_values(lake) == list(range(file_count)) and {
        day for day, _ in read_zone_lines(lake.raw_zone)
    } == {"2024-02-02"}


@pytest.mark.parametrize("is_mounted", [True, False])
def test_restore_writes_one_file_per_object_and_skips_committer_when_mounted(
    spark, lake, monkeypatch, is_mounted
):
    day1, day2 = date(2024, 2, 1), date(2024, 2, 2)
    lines = [
        ("a", 2, day1, "é"),
        ("a", 1, day1, "1"),
        ("b", 1, day1, ""),
        ("c", 1, day2, "\ufeff{}"),
    ]
    if not is_mounted:
        monkeypatch.setattr(files, "absolute", lambda _, path: f"hdfs:{path}")
    restore_files(make_dataframe(spark, lines, SCHEMAS["raw_lines"]), lake)
    assert sorted(
        (Path(path).parent.name, content.decode())
        for path, content in read_data_files(lake.raw_zone).items()
    ) == [
        ("processing_date=2024-02-01", "\n"),
        ("processing_date=2024-02-01", "1\né\n"),
        ("processing_date=2024-02-02", "\ufeff\ufeff{}\n"),
    ]
    assert Path(lake.raw_zone, "_temporary").exists() != is_mounted


def test_scoring_task_count_scales_with_number_of_opsys_classes(spark):
    def make_offers(count):
        string_columns = dict.fromkeys(
            ["company", "typename", "cpu", "ram", "drive", "weight", "opsys"],
            expr("'n' || id"),
        )
        return spark.range(count).withColumns(
            string_columns | {"inches": col("id").cast("double")}
        )

    class_count, predictions = 150, []
    tasks = collect_task_metrics(
        spark,
        lambda: predictions.append(
            predict_opsys(make_offers(class_count), make_offers(40_000))
        ),
    )
    last_write_stage = max(task.stage for task in tasks if task.output_rows)
    rows_per_task = [
        task.output_rows for task in tasks if task.stage == last_write_stage
    ]
    assert sum(rows_per_task) == 40_000 and max(rows_per_task) * class_count < 600_000
    assert predictions[0].filter("predicted_opsys = opsys").count() == class_count


def test_compaction_reads_many_small_files_in_few_tasks(spark, lake):
    file_count = write_small_files(spark, lake)
    assert (
        max_tasks_per_stage(spark, lambda: compact_zone(spark, lake)) <= file_count / 64
    )
    assert (
        read_raw_values(lake) == list(range(file_count))
        and len(read_data_files(lake.raw_zone)) == 1
    )


def test_worker_keeps_only_one_copy_of_file_buffer(spark, monkeypatch):
    def with_memory_tracking(func):
        def measure_memory(batches):
            baseline = pa.total_allocated_bytes()
            tracemalloc.start()
            used_bytes = [
                tracemalloc.get_traced_memory()[1]
                + pa.total_allocated_bytes()
                - baseline
                for _ in func(batches)
            ]
            tracemalloc.stop()
            yield pa.record_batch({"held": used_bytes})

        return measure_memory

    lines = spark.range(600, numPartitions=1).selectExpr(
        "'a' AS folder", "repeat('x', 99999) AS line_text"
    )
    map_in_arrow = type(lines).mapInArrow
    monkeypatch.setattr(
        type(lines),
        "mapInArrow",
        lambda df, func, _: map_in_arrow(df, with_memory_tracking(func), "held long"),
    )
    ((used_bytes,),) = pack_file_contents(lines, ["folder"]).collect()
    assert 60_000_000 < used_bytes < 90_000_000
