"""Idempotent commits that make failed jobs safe to retry. Assumes no concurrent runs of the same job on a lake."""

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import SparkSession

from listing_lake.lake import ERROR_ZONE, QUARANTINE, RAW_ZONE, RECEIPTS, Lake
from listing_lake.sources import files

Writer = Callable[[str], None]

_DONE_SUFFIX = ".done"
_OPEN_SUFFIX = ".open"

# Partition folders, relative to the lake root, that contain data files or are swapped as a unit.
_DATA_FOLDERS_GLOB = (
    f"{{{RAW_ZONE}/*=*,{ERROR_ZONE}/*=*/*=*,{RECEIPTS}/*/*=*,{QUARANTINE}/*=*}}"
)


class WriteOnceStore:
    """A folder of named results. Each attempt writes to its own subfolder and is committed by a marker file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._own: dict[str, str] = {}

    def finished(self) -> dict[str, str]:
        """Return the folder of each committed result, keyed by name."""
        names = files.names(self._spark, self._folder)
        attempts = [
            name.removesuffix(_DONE_SUFFIX)
            for name in names
            if name.endswith(_DONE_SUFFIX)
        ]
        return {
            attempt.rpartition(".")[0]: f"{self._folder}/{attempt}"
            for attempt in attempts
        }

    def write(self, name: str, writer: Writer) -> str:
        """Run `writer` on a new attempt folder and return the first folder committed for `name`.

        The writer runs even if `name` is already committed, because a stateful stream only saves its state
        when the batch is computed.
        """
        attempt_path = f"{self._folder}/{name}.{uuid4().hex}"
        writer(attempt_path)
        if committed_path := self.finished().get(name):
            files.delete_owned_path(self._spark, attempt_path)
            return committed_path
        files.touch(self._spark, attempt_path + _DONE_SUFFIX)
        self._own[name] = attempt_path
        return attempt_path

    def discard_own(self, keep: set[str]) -> None:
        """Delete the results written by this instance, except those named in `keep`."""
        for name in self._own.keys() - keep:
            attempt_path = self._own.pop(name)
            files.delete_owned_path(self._spark, attempt_path + _DONE_SUFFIX)
            files.delete_owned_path(self._spark, attempt_path)


class BatchCommitLog:
    """A commit log that makes a job's appends to the lake zones idempotent.

    Spark's writer commits files to their final location, and the log only stores one marker per batch. A batch's
    file names are prefixed with a tag. The files are only listed after a crash, when they are moved to the
    job's `withdrawn` folder before the batch is retried. Unlike the output of Spark's streaming file
    sink, the zones remain plain folders that batch jobs and other engines can use.
    """

    def __init__(self, spark: SparkSession, lake: Lake, job: str):
        self._spark = spark
        self._lake = lake
        self._job = job
        self._markers = f"{lake.state(job)}/batches"
        self._last_marker: str | None = None

    def append(self, batch_id: str, writer: Writer) -> bool:
        """Call `writer` with a file tag unless `batch_id` is committed. Only the latest batch may be retried."""
        prefix = f"{self._job}-{batch_id}-"
        if files.glob(self._spark, self._markers, f"{prefix}*{_DONE_SUFFIX}"):
            return False
        self.withdraw_unfinished()
        tag = prefix + uuid4().hex[:12]
        files.touch(self._spark, f"{self._markers}/{tag}{_OPEN_SUFFIX}")
        writer(tag)
        files.move(
            self._spark,
            f"{self._markers}/{tag}{_OPEN_SUFFIX}",
            f"{self._markers}/{tag}{_DONE_SUFFIX}",
        )
        if self._last_marker:
            files.delete_owned_path(self._spark, self._last_marker)
        self._last_marker = f"{self._markers}/{tag}{_DONE_SUFFIX}"
        return True

    def withdraw_unfinished(self) -> None:
        rollback_root = f"{self._lake.state(self._job)}/withdrawn"
        for marker in files.glob(self._spark, self._markers, f"*{_OPEN_SUFFIX}"):
            for path in _list_batch_files(self._spark, self._lake, marker):
                files.move(
                    self._spark, self._lake.path(path), f"{rollback_root}/{path}"
                )
            files.move(
                self._spark, f"{self._markers}/{marker}", f"{rollback_root}/{marker}"
            )


class PartitionSwap:
    """Replaces whole date partitions in the lake zones, backing up the old ones under `state/rewrites/replaced`.

    The zones are unchanged until all new partitions are staged. A swap interrupted after staging is completed
    by `finish_pending`, or before the next swap by any job.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self._spark = spark
        self._lake = lake
        self._folder = lake.state("rewrites")
        self._staged = WriteOnceStore(spark, self._folder)

    def replace(self, writer: Callable[[Lake], None]) -> None:
        """Run `writer` against an empty staging lake, then swap in the partitions it wrote."""

        def stage_partitions(staging_root: str) -> None:
            writer(Lake(staging_root))
            self._require_whole_batches(
                files.glob(self._spark, staging_root, _DATA_FOLDERS_GLOB)
            )

        self.finish_pending()
        self._swap_in(self._staged.write(uuid4().hex, stage_partitions))
        self._staged.discard_own(keep=set())

    def finish_pending(self) -> None:
        for staging_root in self._staged.finished().values():
            self._swap_in(staging_root)

    def _require_whole_batches(self, partitions: Iterable[str]) -> None:
        """Raise if `partitions` hold uncommitted files. Rewriting them would prevent rollback and duplicate lines."""
        for marker in files.glob(
            self._spark, self._lake.root, f"state/*/batches/*{_OPEN_SUFFIX}"
        ):
            batch_partitions = {
                path.rpartition("/")[0]
                for path in _list_batch_files(self._spark, self._lake, marker)
            }
            if conflicts := batch_partitions.intersection(partitions):
                raise RuntimeError(
                    f"Files are still landing in {min(conflicts)}. Let {marker} finish first."
                )

    def _swap_in(self, staging_root: str) -> None:
        backup_root = f"{self._folder}/replaced/{uuid4().hex}"
        for folder in files.glob(self._spark, staging_root, _DATA_FOLDERS_GLOB):
            if files.exists(self._spark, self._lake.path(folder)):
                files.move(
                    self._spark, self._lake.path(folder), f"{backup_root}/{folder}"
                )
            files.move(self._spark, f"{staging_root}/{folder}", self._lake.path(folder))


def _list_batch_files(spark: SparkSession, lake: Lake, marker: str) -> list[str]:
    tag = marker.rpartition("/")[2].removesuffix(_OPEN_SUFFIX)
    return files.glob(spark, lake.root, f"{_DATA_FOLDERS_GLOB}/{tag}-*")
