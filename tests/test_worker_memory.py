"""Tests for Python worker memory usage when packing multiple files in sequence. All input is synthetic."""

import tracemalloc

import pyarrow as pa

from listing_lake.sources.line_files import pack_file_contents

FILE_BYTES = 30_000_000


def test_worker_releases_file_buffer_before_packing_next_file(spark, monkeypatch):
    def map_with_memory_tracking(df, func, schema):
        def append_peak_memory(batches):
            tracemalloc.start()
            for batch in func(batches):
                yield batch.append_column(
                    "peak",
                    pa.repeat(tracemalloc.get_traced_memory()[1], batch.num_rows),
                )
            tracemalloc.stop()

        return map_in_arrow(df, append_peak_memory, f"{schema}, peak long")

    lines = spark.range(900, numPartitions=1).selectExpr(
        "'a' AS folder", "repeat('x', 99999) AS line_text"
    )
    map_in_arrow = type(lines).mapInArrow
    monkeypatch.setattr(type(lines), "mapInArrow", map_with_memory_tracking)
    file_sizes, peak_bytes = zip(
        *pack_file_contents(lines, ["folder"], FILE_BYTES)
        .selectExpr("length(content)", "peak")
        .collect()
    )
    assert file_sizes == (FILE_BYTES - 1,) * 3
    assert FILE_BYTES < max(peak_bytes) < 1.5 * FILE_BYTES
