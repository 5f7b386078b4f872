"""Tests for the read cost of repairing the raw zone. All input is synthetic."""

from listing_lake.plans.repair import repair_zone
from tests.lakes import write_raw_file, read_raw_values, read_zone_lines
from tests.tasks import collect_task_metrics


def test_repair_reads_each_file_once(spark, lake):
    misplaced = {"processed_at": "2024-02-02", "Notes": "x" * 10_000}
    path = write_raw_file(
        lake, "2024-02-01", [{"laptop_ID": i} | misplaced for i in range(100)]
    )
    file_size = path.stat().st_size
    bytes_read = sum(
        task.input_bytes
        for task in collect_task_metrics(spark, lambda: repair_zone(spark, lake))
    )
    assert file_size <= bytes_read < 2 * file_size
    assert read_raw_values(lake) == list(range(100)) and {
        day for day, _ in read_zone_lines(lake.raw_zone)
    } == {"2024-02-02"}
