"""Spark session configuration required by the library."""

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library's location on the driver to PYTHONPATH so local Python workers can import it.

    Remote workers need it installed or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def limit_worker_memory(spark: SparkSession, batch_bytes: int) -> None:
    """Limit the off-heap memory used by Python workers.

    By default, Spark sends workers 10,000 rows per batch, and Arrow's allocator retains freed memory.
    Both settings remain in effect because evaluation is lazy. Neither overrides an existing session value.
    """
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(batch_bytes))


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply only those `settings` that are not already set on the session."""
    return temporary_settings(
        spark,
        {key: settings[key] for key in settings if spark.conf.get(key, None) is None},
    )
