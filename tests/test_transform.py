"""Tests for the record transform. All input, including the corrupt text, is synthetic."""

import base64
import json
from datetime import UTC, datetime

from pyspark.sql.functions import col

from listing_lake.operators.transform import (
    answer_calls,
    summarize_responses,
    transform_records,
)
from listing_lake.queries import transforming
from tests import payloads, plain
from tests.frames import assert_same_rows, make_dataframe, rows, utc
from tests.snapshots import table_rows

PROCESSING_TIME = utc("2024-01-01 23:59:59.5")
RECORD_SCHEMA = "record_id string, data_b64 string, arrived_at timestamp"
INVOCATION_SCHEMA = "invocation_id string, invoked_at timestamp, records array<struct<record_id:string,data_b64:string>>"


def make_records_df(spark, encoded_payloads):
    return make_dataframe(
        spark,
        [
            (str(i), payload, PROCESSING_TIME)
            for i, payload in enumerate(encoded_payloads)
        ],
        RECORD_SCHEMA,
    )


def assert_transform_response(response, payload, processing_time=PROCESSING_TIME):
    _, result, error_type, data_b64, processed_at, processing_date = response
    expected_error, listing = plain.decode_payload(payload)
    assert error_type == expected_error, payload
    if listing is None:
        assert (result, data_b64, processed_at, processing_date) == (
            "ProcessingFailed",
            payload,
            None,
            None,
        )
        return
    assert (result, processed_at, processing_date) == (
        "Ok",
        processing_time.isoformat(),
        str(processing_time.date()),
    )
    line = base64.b64decode(data_b64, validate=True).decode()
    assert line.endswith("\n") and line.count("\n") == 1 and "\r" not in line
    assert plain.normalize_for_comparison(
        json.loads(line)
    ) == plain.normalize_for_comparison(listing | {"processed_at": processed_at})
    assert [name for name, _ in json.loads(line, object_pairs_hook=list)].count(
        "processed_at"
    ) == 1


def test_transform_matches_python_reference_for_all_payloads(spark):
    encoded_payloads = payloads.PAYLOADS + [
        plain.b64(text) for text in payloads.random_json_texts(10_000, seed=3)
    ]
    responses = rows(
        transform_records(make_records_df(spark, encoded_payloads), col("arrived_at"))
    )
    assert len(responses) == len(encoded_payloads)
    for response in responses:
        assert_transform_response(response, encoded_payloads[int(response[0])])


def test_transform_returns_one_response_per_snapshot_record(spark, snapshot):
    records = sorted(
        table_rows(snapshot, "stream_records"), key=lambda row: row["record_id"]
    )
    responses = sorted(
        rows(transforming.transform_records(spark, snapshot)), key=lambda row: row[0]
    )
    for response, record in zip(responses, records, strict=True):
        assert response[0] == record["record_id"]
        assert_transform_response(response, record["data_b64"], record["arrived_at"])


def test_payload_without_processed_at_preserves_original_text(spark):
    text = '{"z": 599.0, "a": "\\ud83d", "e": 1E2}'
    (response,) = transform_records(
        make_records_df(spark, [plain.b64(text)]), col("arrived_at")
    ).collect()
    assert base64.b64decode(response.data_b64).decode().startswith(text[:-1])


def test_processing_time_defaults_to_current_timestamp(spark):
    start_time = datetime.now(UTC)
    (response,) = transform_records(make_records_df(spark, [plain.b64({})])).collect()
    assert (
        start_time <= datetime.fromisoformat(response.processed_at) <= datetime.now(UTC)
    )
    assert json.loads(base64.b64decode(response.data_b64)) == {
        "processed_at": response.processed_at
    }
    assert response.processing_date == response.processed_at[:10]


def test_streaming_transform_matches_batch(spark, tmp_path):
    records = make_records_df(spark, payloads.PAYLOADS)
    records.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(RECORD_SCHEMA).parquet(str(tmp_path / "in"))
    writer = transform_records(stream, col("arrived_at")).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    stream_output = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(stream_output, transform_records(records, col("arrived_at")))


def test_invocation_response_preserves_record_order(spark):
    records = [
        {"record_id": str(i), "data_b64": payload}
        for i, payload in enumerate(payloads.PAYLOADS)
    ]
    (response,) = answer_calls(
        make_dataframe(spark, [("call", PROCESSING_TIME, records)], INVOCATION_SCHEMA)
    ).collect()
    assert [result.record_id for result in response.answers] == [
        record["record_id"] for record in records
    ]
    for result, payload in zip(response.answers, payloads.PAYLOADS, strict=True):
        assert_transform_response(result, payload)


def test_responses_are_summarized(spark):
    valid = {"record_id": None, "data_b64": plain.b64({})}
    invalid = {"record_id": "2", "data_b64": "e30"}
    invocations = [
        ("mixed", PROCESSING_TIME, [invalid, valid, None, valid]),
        ("empty", PROCESSING_TIME, []),
        ("failed", PROCESSING_TIME, [invalid]),
    ]
    assert_same_rows(
        summarize_responses(
            answer_calls(make_dataframe(spark, invocations, INVOCATION_SCHEMA))
        ),
        [
            ("mixed", 4, 2, 2, "1,3", "2024-01-01"),
            ("empty", 0, 0, 0, "", None),
            ("failed", 1, 0, 1, "1", None),
        ],
    )
