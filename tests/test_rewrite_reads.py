"""Tests for how rewrites read the raw zone. All files, including the corrupt ones, are synthetic."""

import gzip
from pathlib import Path

from listing_lake.plans import rewrite
from listing_lake.sources import zones
from tests.lakes import write_raw_file, read_raw_values

FILE_CONTENTS = {
    "plain": b"1\n2\n",
    "unended.txt": b"1\n\n2",
    "blank.json": b"\n\n",
    "empty": b"",
    "returns.jsonl": b"1\r\n2\r3\n",
    "marked": "\ufeff\ufeff1\n\ufeff2\n".encode(),
    "only a mark": "\ufeff".encode(),
    "marked blank": "\ufeff\n".encode(),
    "not utf-8": b"\xff\xc3\n\x00\xe2\x82\n",
    "packed.txt.gz": gzip.compress(b"3\n4\n"),
    "large": (b"x" * 600_000 + b"\n") * 2,
}


def test_read_for_rewrite_returns_same_bytes_as_read_lines(spark, lake):
    def collect_line_bytes(lines):
        return sorted(
            lines.selectExpr("processing_date", "binary(line_text)").collect()
        )

    partition_dir = write_raw_file(lake, "2024-02-01", ["first"]).parent
    write_raw_file(lake, "2024-02-02", ["second"])
    for name, content in FILE_CONTENTS.items():
        Path(partition_dir, name).write_bytes(content)
    fingerprints, lines = zones.read_for_rewrite(spark, lake.raw_zone)
    assert fingerprints == zones.compute_fingerprints(spark, lake.raw_zone)
    assert collect_line_bytes(lines) == collect_line_bytes(
        zones.read_lines(spark, lake.raw_zone)
    )


def test_small_file_compaction_lists_files_twice_and_avoids_text_scan(
    spark, lake, monkeypatch
):
    list_calls = []
    plans = []
    original_folders = zones._folders
    original_write = rewrite.write_packed_lines

    def capture_plan_and_write(lines, *args):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        original_write(lines, *args)

    for i in range(3):
        write_raw_file(lake, "2024-02-01", [{"laptop_ID": i}])
    monkeypatch.setattr(
        zones, "_folders", lambda *args: list_calls.append(1) or original_folders(*args)
    )
    monkeypatch.setattr(rewrite, "write_packed_lines", capture_plan_and_write)
    rewrite.compact_zone(spark, lake)
    assert (
        len(list_calls) == 2
        and "FileScan binaryFile" in plans[0]
        and "FileScan text" not in plans[0]
    )
    assert read_raw_values(lake) == [0, 1, 2]
