"""Base classes for tables that a streaming query updates incrementally.

Late records are never dropped, so none of these tables has a watermark. Each batch commits only the rows
it changed, under its batch ID, so retrying a batch after a failure is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from listing_lake.lake import Lake
from listing_lake.operators.latest import get_max_per_key
from listing_lake.sources.merging_table import MergeOnReadTable
from listing_lake.streaming.schedule import EVERY_MINUTE, Schedule, start_foreach_batch


class LiveTable(ABC):
    """A table called `name` in the processed zone, with a single writer (`start`) and any number of readers."""

    name: str
    stored_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, lake: Lake):
        self._state = lake.state(self.name)
        self._stored = MergeOnReadTable(
            spark, lake.processed(self.name), self.stored_schema, self._merge
        )

    def start(
        self, records: DataFrame, schedule: Schedule = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start updating the table from a stream of records, resuming from the last checkpoint."""
        prepared_df = self._prepare(records)
        return start_foreach_batch(
            prepared_df, self._apply, self._state, schedule, self.output_mode
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    @abstractmethod
    def _prepare(self, records: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the changes from one batch of prepared rows."""

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge the stored rows of several batches into one row per key."""


class LiveAggregate(LiveTable):
    """A streaming aggregation by `keys`. Spark maintains the aggregation state and emits the updated rows."""

    keys: list[str]
    output_mode = "update"

    def read(self) -> DataFrame:
        return self._stored.read().drop("batch_id")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._stored.commit(with_batch_id(batch_df, batch_id), batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def get_latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the row with the highest batch_id for each key."""
    value_columns = [name for name in df.columns if name not in (*keys, "batch_id")]
    return get_max_per_key(df, keys, ["batch_id", *value_columns]).select(df.columns)
