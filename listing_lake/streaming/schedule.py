"""Trigger configuration and helpers for starting and retrying streaming queries."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from listing_lake.session import fallback_settings

log = logging.getLogger(__name__)

RETRY_SECONDS = 300


@dataclass(frozen=True)
class Schedule:
    """A trigger that fires every `interval_seconds` or, with `drain`, processes the available data and stops."""

    interval_seconds: int = 60
    drain: bool = False

    def writer(self, stream_df: DataFrame, state_dir: str) -> DataStreamWriter:
        """Return a writer for `stream_df` that uses this trigger and checkpoints under `state_dir`."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{state_dir}/progress"
        )
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.interval_seconds} seconds")


EVERY_MINUTE = Schedule()
UNTIL_CAUGHT_UP = Schedule(drain=True)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    state_dir: str,
    schedule: Schedule,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and its ID. A failed batch is rerun on restart.

    `settings` apply only to this query and do not override values already set on the session.
    """
    with fallback_settings(stream_df.sparkSession, settings or {}):
        return (
            schedule.writer(stream_df, state_dir)
            .outputMode(output_mode)
            .foreachBatch(batch_handler)
            .start()
        )


def run_with_retries(
    start_query: Callable[[], StreamingQuery],
    retry_seconds: float = RETRY_SECONDS,
    backoff_seconds: float = 10,
) -> None:
    """Run a query to completion, restarting it on failure until it has made no progress for `retry_seconds`."""
    deadline = None
    while True:
        query = start_query()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            if deadline is None or query.lastProgress is not None:
                deadline = time.monotonic() + retry_seconds
            if time.monotonic() + backoff_seconds > deadline:
                raise
            log.exception(
                "The job failed, and starts again in %g seconds", backoff_seconds
            )
            time.sleep(backoff_seconds)
