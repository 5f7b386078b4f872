"""Skew-aware repartitioning that co-locates each group's rows without overloading any task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    create_map,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

_TASK_COLUMN = "share_task"

# Groups above this fraction of a task's capacity could overload it if they hashed to the same partition.
_SMALL_GROUP_LOAD = 0.125

# Each group is measured in hash slices of its row IDs. A slice that exceeds the mean by more than the
# threshold, as a fraction of a task's capacity, indicates skew from duplicate IDs.
_NUM_SLICES = 16
_SKEW_LOAD_THRESHOLD = 0.25


def repartition_by_group_size(
    df: DataFrame,
    group_key: Column,
    id_column: str,
    row_size: Column,
    task_rows: int,
    task_bytes: int,
) -> DataFrame:
    """Repartition `df` in one shuffle, placing each `group_key` in as few partitions as it needs.

    A group exceeding `task_rows` rows or `task_bytes` of total `row_size` is spread evenly over dedicated partitions.
    The rebalance hint cannot do that: it sees only compressed bytes and never splits one map task's output.
    It may also coalesce several full groups into one partition, so it is used only if all rows fit in one task.
    Rows are distributed by a hash of `id_column` and their input partition, which is deterministic across retries.
    Hashing keeps duplicate rows together, so round-robin is used instead when duplicates skew a group.
    `df` is evaluated one extra time to measure the groups, and only large groups' statistics are collected.
    """
    group_hash = xxhash64(group_key)
    loads_df = _loads(df, group_hash, id_column, row_size, task_rows, task_bytes)
    large_group_key = when(col("load") > _SMALL_GROUP_LOAD, col("key"))
    group_stats = (
        loads_df.groupBy(large_group_key)
        .agg(ceil(F.sum("load")), bool_or("is_flooded"))
        .collect()
    )
    partition_counts = {key: count for key, count, _ in group_stats}
    if sum(partition_counts.values()) <= 1:
        return (
            df.withColumn(_TASK_COLUMN, group_key)
            .hint("rebalance", _TASK_COLUMN)
            .drop(_TASK_COLUMN)
        )

    # Small groups share partitions by hash, so target half capacity to leave headroom for collisions.
    num_shared = max(
        2 * partition_counts.pop(None, 0),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    range_entries, num_dedicated = [], 0
    for key, count in sorted(partition_counts.items()):
        range_entries += [
            lit(key),
            struct(lit(num_dedicated).alias("first"), lit(count).alias("count")),
        ]
        num_dedicated += count

    salt = xxhash64(id_column, spark_partition_id())
    if any(is_skewed for *_, is_skewed in group_stats):
        # Sort by content hash so round-robin assignment is deterministic even if a retry reads rows in another order.
        df = df.withColumn(
            _TASK_COLUMN, xxhash64(struct("*").cast("string"))
        ).sortWithinPartitions(_TASK_COLUMN)
        salt = monotonically_increasing_id() + spark_partition_id()
    partition_range = create_map(*range_entries).cast(
        "map<bigint,struct<first:int,count:int>>"
    )[group_hash]
    dedicated_partition = partition_range["first"] + pmod(
        salt, partition_range["count"]
    )
    partition_id = coalesce(
        dedicated_partition, num_dedicated + pmod(group_hash, lit(num_shared))
    ).cast("int")
    return (
        df.withColumn(_TASK_COLUMN, partition_id)
        .repartitionById(num_dedicated + num_shared, _TASK_COLUMN)
        .drop(_TASK_COLUMN)
    )


def _loads(
    df: DataFrame,
    key: Column,
    id_column: str,
    row_size: Column,
    task_rows: int,
    task_bytes: int,
) -> DataFrame:
    """Compute the `load` of each `key` as a multiple of one task's capacity.

    `is_flooded` marks groups that must be split but would be skewed if split by row ID.
    """
    by_slice = df.groupBy(key.alias("key"), pmod(xxhash64(id_column), lit(_NUM_SLICES)))
    slices_df = by_slice.agg(F.count("*").alias("rows"), F.sum(row_size).alias("bytes"))
    load = greatest(F.sum("rows") / task_rows, F.sum("bytes") / task_bytes)
    excess_load = (
        greatest(F.max("rows") / task_rows, F.max("bytes") / task_bytes)
        - load / _NUM_SLICES
    )
    return slices_df.groupBy("key").agg(
        load.alias("load"),
        ((load > 1) & (excess_load > _SKEW_LOAD_THRESHOLD)).alias("is_flooded"),
    )
