"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

import re
from collections.abc import Iterator
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from listing_lake.sources.literals import create_local_df

MEGABYTE = 1024 * 1024

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@cache
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def absolute(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def _list_status(spark: SparkSession, folder: str):
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it does not exist."""
    return [status.getPath().getName() for status in _list_status(spark, folder)]


def escaped(path: str) -> str:
    """Escape glob metacharacters in `path` so it matches literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths under `folder` that match `pattern`."""
    root = absolute(spark, folder).rstrip("/")
    fs, hadoop_path = _resolve_path(spark, f"{escaped(root)}/{pattern}")
    return [
        status.getPath().toString()[len(root) + 1 :]
        for status in fs.globStatus(hadoop_path) or []
    ]


def iter_data_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield relative file paths under `folder`, skipping the hidden entries that Spark ignores."""
    for status in _list_status(spark, folder):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if status.isDirectory():
            yield from (
                f"{name}/{path}" for path in iter_data_files(spark, f"{folder}/{name}")
            )
        else:
            yield name


def has_data(spark: SparkSession, folder: str) -> bool:
    return any(iter_data_files(spark, folder))


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename `source` to `destination`, which must be on the same file system."""
    fs, destination_path = _resolve_path(spark, destination)
    path_class, _ = _get_hadoop_handles(spark.sparkContext)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(path_class(source), destination_path):
        raise OSError(f"Could not move {source} to {destination}")


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`, which must have been created by this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def delete_owned_path_at_exit(spark: SparkSession, path: str) -> None:
    """Delete `path` when the application exits. The path must have been created by this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def append(
    spark: SparkSession, writer: DataFrameWriter, folder: str, name: str
) -> None:
    """Append the output of `writer` to `folder`, using `name` as the file name prefix.

    Each write uses its own temporary folder, so it neither interferes with concurrent writers
    nor commits files left behind by a crashed job.
    """
    attempt_id = uuid4().int % 2**31
    options = {
        "mapreduce.output.basename": name,
        "mapreduce.job.application.attempt.id": attempt_id,
        "mapreduce.fileoutputcommitter.cleanup.skipped": True,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    writer.save(folder, mode="append", **options)
    delete_owned_path(spark, f"{folder}/_temporary/{attempt_id}")


def read_folder(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read `folder`, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, folder):
        return create_local_df(spark, [], schema)
    return spark.read.load(folder, file_format, schema, **options)


def create_stream_reader(
    spark: SparkSession, schema: str, file_format: str, archive: str | None = None
) -> DataStreamReader:
    """Create a streaming reader that discovers new files recursively.

    With `archive`, Spark moves processed files there and stops tracking them after a week, which bounds listing cost
    and memory use. Files must then have a modification time within a week of the newest file. Without `archive`,
    files stay in place for other readers and are all tracked, so files of any age are picked up.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if archive:
        return reader.options(
            cleanSource="archive", sourceArchiveDir=archive, maxFileAge="7d"
        )
    return reader.option("maxFileAge", "36500d")
