"""Tests for the read cost of splitting a batch between processors. All input is synthetic."""

from listing_lake.operators.processors import TRANSFORM, BatchProcessor
from listing_lake.plans.backfill import backfill
from listing_lake.sources.stream import read_records_batch
from tests.lakes import read_raw_values, make_record, publish_records
from tests.tasks import collect_task_metrics


def test_no_batch_processor_task_reads_a_full_date_partition_uncompressed(spark, lake):
    count, note = 200, "x" * 10_000
    publish_records(
        lake, [make_record(i, {"laptop_ID": i, "Notes": note}) for i in range(count)]
    )
    processors = [TRANSFORM, BatchProcessor("keep", lambda batch: batch)]
    tasks = collect_task_metrics(
        spark,
        lambda: backfill(
            read_records_batch(spark, lake.stream), lake, processors=processors
        ),
    )
    assert 0 < max(task.input_bytes for task in tasks) < count * len(note) / 2
    assert read_raw_values(lake) == list(range(count))
