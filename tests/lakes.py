"""Helpers for populating and inspecting a test lake without Spark."""

import json
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq

from listing_lake import Lake
from listing_lake.sources.stream import RECORD_SCHEMA
from tests.frames import make_arrow_table, read_data_files, utc
from tests.plain import b64


def make_record(
    record_id, payload, arrived_at: str = "2024-02-01 12:00:00", key: str = "Acme"
) -> tuple:
    return str(record_id), key, utc(arrived_at), b64(payload)


def publish_records(lake: Lake, records) -> None:
    """Add one file of records to the lake's stream."""
    Path(lake.stream).mkdir(parents=True, exist_ok=True)
    staging_path = Path(lake.stream, ".arriving")
    pq.write_table(make_arrow_table(records, RECORD_SCHEMA), staging_path)
    staging_path.rename(staging_path.with_name(f"{uuid4().hex}.parquet"))


def write_raw_file(lake: Lake, day: str, lines) -> Path:
    """Write one file to a date partition of the raw zone. Non-string lines are serialized as JSON."""
    path = Path(lake.raw_zone, f"processing_date={day}", uuid4().hex)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ).encode()
    )
    return path


def read_zone_lines(zone: str) -> list[tuple[str, str]]:
    """Return sorted (top-level partition value, line) pairs for every line in a zone."""
    return sorted(
        (Path(path).parts[0].partition("=")[2], line)
        for path, content in read_data_files(zone).items()
        for line in content.decode().split("\n")[:-1]
    )


def read_raw_values(lake: Lake, field: str = "laptop_ID") -> list:
    return sorted(json.loads(line)[field] for _, line in read_zone_lines(lake.raw_zone))


def read_error_entries(lake: Lake) -> list[tuple[str, str]]:
    """Return sorted (error type, record ID) pairs for every entry in the error zone."""
    return sorted(
        (error_type, json.loads(line)["record_id"])
        for error_type, line in read_zone_lines(lake.error_zone)
    )


def inject_failure(
    monkeypatch, target, name: str, call: int, after: bool = False
) -> None:
    """Patch a function to raise on its `call`-th invocation. With `after`, the original function runs first."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(token := object())
        should_fail = calls.index(token) + 1 == call
        result = None if should_fail and not after else original(*args, **kwargs)
        if should_fail:
            raise OSError("simulated crash")
        return result

    monkeypatch.setattr(target, name, wrapper)
