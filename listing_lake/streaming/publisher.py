"""Streaming job that publishes uploads as they arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from listing_lake.lake import Lake
from listing_lake.plans.publish import publish_uploads
from listing_lake.sources import files
from listing_lake.sources.commits import WriteOnceStore
from listing_lake.sources.input_files import stream_input_files
from listing_lake.streaming.schedule import EVERY_MINUTE, Schedule, start_foreach_batch


def start_publisher(
    spark: SparkSession,
    input_folder: str,
    lake: Lake,
    schedule: Schedule = EVERY_MINUTE,
    *,
    bundled: bool = False,
    clock: Column | None = None,
) -> StreamingQuery:
    """Watch `input_folder` and publish each new file to the lake's stream exactly once, even across restarts.

    Each batch is staged and then moved into the stream as a single directory, so consumers never see duplicates
    from a retry. Rejects are moved to the lake's `rejected_uploads` in the same way.
    """
    state_dir = lake.state("publisher")
    staging_store = WriteOnceStore(spark, f"{state_dir}/staged")

    def publish_batch(uploads: DataFrame, batch_id: int) -> None:
        def stage_batch(path: str) -> None:
            publish_uploads(uploads, f"{path}/sent", clock, rejects=f"{path}/rejected")

        staging_store.discard_own(keep={str(batch_id)})
        staging_dir = staging_store.write(str(batch_id), stage_batch)
        for subdir, target_dir in {
            "sent": lake.stream,
            "rejected": lake.rejected_uploads,
        }.items():
            if files.exists(spark, f"{staging_dir}/{subdir}"):
                files.move(
                    spark,
                    f"{staging_dir}/{subdir}",
                    f"{target_dir}/batch-{staging_dir.rpartition('/')[2]}",
                )

    return start_foreach_batch(
        stream_input_files(spark, input_folder, bundled),
        publish_batch,
        state_dir,
        schedule,
    )
