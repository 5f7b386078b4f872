"""A merge-on-read Parquet table that is updated by appending small, versioned parts."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from listing_lake.sources.commits import WriteOnceStore
from listing_lake.sources.literals import create_local_df


class _TablePart(NamedTuple):
    first: int
    last: int
    folder: str


class MergeOnReadTable:
    """A table stored as one part per version, which `merge` reduces to one row per key.

    Updates are incremental, atomic and idempotent, and parts are merged on read. Compaction keeps the
    number of parts low: with the default `fan_in`, every tenth version is compacted with the previous
    nine, every hundredth with the previous ninety-nine, and so on. `merge` must therefore give the same
    result regardless of how its input was split and partially merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 10,
    ):
        self._spark = spark
        self._stored = WriteOnceStore(spark, folder)
        self._schema = schema
        self._merge = merge
        self._fan_in = fan_in

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((part.last for part in self._parts()), default=-1)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the merged table. `key_filter` can filter the stored rows by key to avoid merging unneeded keys."""
        parts = self._parts()
        if not parts:
            return create_local_df(self._spark, [], self._schema)
        df = key_filter(self._scan(parts))
        return self._merge(df) if len(parts) > 1 else df

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit `df`, which must have at most one row per key, as `version`. Versions increase from 0."""
        span = 1
        while (version + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        first_version = version + 1 - span

        parts = self._parts()
        if parts_to_compact := [
            part
            for part in parts
            if first_version <= part.first and part.last < version
        ]:
            df = self._merge(self._scan(parts_to_compact).unionByName(df))
            # Deleting the parts superseded by the last compaction is deferred until now so in-flight queries can finish.
            self._stored.discard_own(
                keep={f"{part.first}-{part.last}" for part in parts}
            )
        self._stored.write(
            f"{first_version}-{version}",
            df.write.option("compression", "snappy").parquet,
        )

    def _parts(self) -> list[_TablePart]:
        """Return the parts that have not been superseded by compaction, newest first."""
        stored_parts = [
            _TablePart(*map(int, name.split("-")), path)
            for name, path in self._stored.finished().items()
        ]
        active_parts: list[_TablePart] = []
        for part in sorted(stored_parts, key=lambda part: part.last, reverse=True):
            if not active_parts or part.last < active_parts[-1].first:
                active_parts.append(part)
        return active_parts

    def _scan(self, parts: list[_TablePart]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(part.folder for part in parts)
        )
