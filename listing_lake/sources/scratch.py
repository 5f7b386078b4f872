"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from listing_lake.session import is_local
from listing_lake.sources import files

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 8 * files.MEGABYTE

# Per-task limits for the build side of a shuffled hash join, whose hash table cannot spill to disk.
_MAX_HASH_JOIN_ROWS_PER_TASK = 2_000_000
_MAX_HASH_JOIN_BYTES_PER_TASK = 32 * files.MEGABYTE


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the folder that `spark.checkpoint.dir` names. It is removed when the application ends."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = tempfile.gettempdir()
    return f"{_get_app_scratch_dir(spark, base_dir)}/{purpose}-{uuid4().hex[:12]}"


@cache
def _get_app_scratch_dir(spark: SparkSession, shared: str) -> str:
    scratch_dir = f"{shared.rstrip('/')}/listing-lake-{uuid4().hex}"
    files.make_folder(spark, scratch_dir)
    files.delete_owned_path_at_exit(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to scratch storage and read it back.

    This truncates its lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics, so a join broadcasts the result only below `spark.sql.autoBroadcastJoinThreshold`, and
    otherwise shuffles it and splits skewed partitions.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, purpose))


def materialize_lookup_table(
    df: DataFrame, purpose: str, *, hashed: bool = False
) -> DataFrame:
    """Materialize a narrow lookup table that will be joined with much wider rows.

    The result gets a broadcast hint if its row count and size are both within the broadcast limits. Otherwise
    the join shuffles. In that case `hashed`, which suits a table with unique join keys, requests a shuffled hash
    join to avoid buffering and sorting the wide rows, provided each task's build side fits in memory.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    lookup_df = _write_and_read(df, path)
    size = files.total_bytes(df.sparkSession, path)
    if size <= BROADCAST_BYTES and lookup_df.count() <= BROADCAST_ROWS:
        return broadcast(lookup_df)
    return (
        lookup_df.hint("shuffle_hash")
        if hashed and _fits_hash_join(lookup_df, size)
        else lookup_df
    )


def _fits_hash_join(df: DataFrame, size: int) -> bool:
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        size <= num_tasks * _MAX_HASH_JOIN_BYTES_PER_TASK
        and df.count() <= num_tasks * _MAX_HASH_JOIN_ROWS_PER_TASK
    )


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
