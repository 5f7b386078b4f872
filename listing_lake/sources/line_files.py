"""Write the `line_text` column as partitioned text files of bounded size.

Spark limits files by row count rather than by size, so each file's lines are first concatenated into a single row.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    create_map,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from listing_lake.operators.buffers import pack_buffers
from listing_lake.session import limit_worker_memory, add_library_to_worker_path
from listing_lake.sources import files

FILE_BYTES = 64 * files.MEGABYTE

_BYTE_ORDER_MARK = "\ufeff"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BATCH_BYTES = 2 * files.MEGABYTE

# A task rolls over to a new file if it receives more than this multiple of the target file size.
_FILE_SIZE_TOLERANCE = 1.25


def pack_file_contents(
    lines: DataFrame,
    by: list[str],
    file_bytes: int = FILE_BYTES,
    apart: Sequence[Column | str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Pack each task's lines into one row per file, with the partition columns `by` and the file's `content`.

    Lines are grouped by `apart` and sorted by `order`. Only a single-line file can exceed `file_bytes`.
    The content is binary because caching a string column stores two extra copies as min/max statistics.
    """

    def build_file_row(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        buffer = bytearray()
        for batch in batches:
            batch_lines = pa.ListArray.from_arrays(
                [0, batch.num_rows], batch["line_text"].cast(pa.binary())
            )
            buffer += (pc.binary_join(batch_lines, b"\n")[0].as_py() or b"") + b"\n"
        _, offsets = pa.array([0, len(buffer) - 1], pa.int32()).buffers()
        content = pa.Array.from_buffers(
            pa.binary(), 1, [None, offsets, pa.py_buffer(buffer)]
        )
        return batch.select(by).slice(0, 1).append_column("content", content)

    line_bytes = octet_length("line_text") + 1
    schema = f"{lines.select(by).schema.toDDL()}, content binary"
    return pack_buffers(
        lines, [*by, *apart], order, line_bytes, file_bytes, build_file_row, schema
    )


def split_content_lines(contents_df: DataFrame, by: list[str]) -> DataFrame:
    """Split each file's `content` into `line_text` rows as Spark's text reader would, keeping the `by` columns.

    Uses Arrow because Spark's `split` would replace invalid UTF-8 bytes.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                text.removeprefix(_BYTE_ORDER_MARK.encode())
                for text in batch["content"].to_pylist()
            ]
            trimmed_texts = pa.array(
                [text.removesuffix(b"\n") if text else None for text in texts],
                pa.binary(),
            )
            lines = pc.split_pattern(trimmed_texts, b"\n")
            yield batch.select(by).take(lines.value_parent_indices()).append_column(
                "line_text", lines.flatten()
            )

    add_library_to_worker_path(contents_df.sparkSession)
    limit_worker_memory(contents_df.sparkSession, _BATCH_BYTES)
    schema = f"{contents_df.select(by).schema.toDDL()}, line_text binary"
    return (
        contents_df.select(*by, "content")
        .mapInArrow(split_batches, schema)
        .select(*by, col("line_text").cast("string"))
    )


def write_contents(
    contents_df: DataFrame, target: str, by: list[str], file_prefix: str = "part"
) -> None:
    """Append each row from `pack_file_contents` to `target` as a file whose name starts with `file_prefix`."""
    writer = contents_df.select(*by, _file_text().alias("content")).write.format("text")
    files.append(
        contents_df.sparkSession,
        writer.partitionBy(by).option("maxRecordsPerFile", 1),
        target,
        file_prefix,
    )


def write_small_contents(contents_df: DataFrame, target: str, by: str) -> None:
    """Write many small files like `write_contents`, partitioned by the date column `by`.

    The output must not be read until all files are written. On a mounted file system, Hadoop without its native
    library spawns two processes per file to set permissions, so tasks write the files directly there.
    A retried task must receive the same rows, and overwrites its own files.
    """
    scheme, _, root = files.absolute(contents_df.sparkSession, target).partition(":")
    if scheme != "file":
        write_contents(contents_df, target, [by])
        return
    run_id = uuid4().hex

    def write_partition(rows: Iterator[Row]) -> None:
        task = TaskContext.get()
        for index, (day, content) in enumerate(rows):
            path = Path(
                root,
                f"{by}={day or _NULL_PARTITION}",
                f"part-{task.partitionId():05}-{run_id}-{index}.txt",
            )
            path.parent.mkdir(parents=True, exist_ok=True)
            temp_path = path.with_name(f".{path.name}.{task.taskAttemptId()}")
            temp_path.write_bytes(content + b"\n")
            temp_path.replace(path)

    contents_df.select(
        col(by).cast("string"), _file_text().cast("binary")
    ).foreachPartition(write_partition)


def write_packed_lines(
    lines: DataFrame, target: str, by: str, file_bytes: int = FILE_BYTES
) -> None:
    """Compact each output partition into evenly sized files of up to about `file_bytes`. Requires a shuffle.

    Each file gets its own task, so large partitions are written in parallel. Lines are assigned to tasks by a
    hash of their columns and input partition ID, which spreads duplicates and is deterministic across task
    retries. `lines` is evaluated twice, and `by` must be a low-cardinality column, such as a date.
    """
    partition_col = col(by).cast("string")
    file_counts_df = lines.groupBy(partition_col).agg(
        ceil(F.sum(octet_length("line_text") + 1) / file_bytes)
    )
    task_range_entries, task_count = [], 0
    for partition_value, file_count in file_counts_df.collect():
        task_range_entries += [
            lit(partition_value),
            struct(lit(task_count).alias("first"), lit(file_count).alias("count")),
        ]
        task_count += file_count
    if task_count:
        task_range = create_map(*task_range_entries)[partition_col]
        task_id = task_range["first"] + pmod(
            F.hash(*lines.columns, spark_partition_id()), task_range["count"]
        )
        repartitioned_df = lines.select(
            by, "line_text", task_id.alias("task")
        ).repartitionById(task_count, "task")
        write_contents(
            pack_file_contents(
                repartitioned_df, [by], int(file_bytes * _FILE_SIZE_TOLERANCE)
            ),
            target,
            [by],
        )


def _file_text() -> Column:
    text = col("content").cast("string")
    # Readers strip a file's leading byte order mark (BOM), so prepend another to preserve one that is part of the data.
    return when(
        text.startswith(_BYTE_ORDER_MARK), concat(lit(_BYTE_ORDER_MARK), text)
    ).otherwise(text)
