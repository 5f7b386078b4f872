"""Queries for the record transform, and audits of the stream and the error zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listing_lake.operators import transform
from listing_lake.operators.audits import summarize_errors, key_load, resends
from listing_lake.queries import common_sql as sql
from listing_lake.sources.scratch import materialize
from listing_lake.sources.snapshot import read_table


def transform_records(spark: SparkSession, snapshot: str) -> DataFrame:
    """Transform every stream record, using its arrival time as the processing timestamp."""
    return transform.transform_records(
        read_table(spark, snapshot, "stream_records"), col("arrived_at")
    )


def transform_event_batches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Materialize the response to each transform invocation, then summarize the stored responses."""
    responses_df = transform.answer_calls(
        read_table(spark, snapshot, "transform_events")
    )
    return transform.summarize_responses(materialize(responses_df, "responses"))


_INVOCATION_RECORDS_SQL = """(
    SELECT invocation_id, unnest(records).data_b64 AS data_b64, generate_subscripts(records, 1) AS place
    FROM transform_events
)"""
TRANSFORM_EVENT_BATCHES_SQL = f"""
    SELECT invocation_id, count(place)::INT AS answer_count, (count(place) - count(error_type))::INT AS ok_count,
           count(error_type)::INT AS failed_count,
           coalesce(string_agg(place, ',' ORDER BY place) FILTER (error_type IS NOT NULL), '') AS failed_places,
           max({sql.to_utc("invoked_at")}::DATE::VARCHAR) FILTER (result = 'Ok') AS processing_date
    FROM transform_events LEFT JOIN {sql.decode_records(_INVOCATION_RECORDS_SQL)} USING (invocation_id)
    GROUP BY invocation_id
"""


def partition_key_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each partition key's traffic share and counts of redelivered, valid, failed and mis-keyed records."""
    return key_load(read_table(spark, snapshot, "stream_records"))


PARTITION_KEY_LOAD_SQL = f"""
    SELECT partition_key, count(*) AS record_count, count(*) / sum(count(*)) OVER () AS traffic_share,
           count(*) - count(DISTINCT record_id) AS redelivered,
           count(*) - count(error_type) AS ok_count, count(error_type) AS failed_count,
           count(*) FILTER (error_type IS NULL AND partition_key <> brand_key) AS wrong_key_count
    FROM {sql.RECORDS} GROUP BY partition_key
"""


def resent_payloads(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the payloads that appear under more than one record ID, per partition key."""
    return resends(read_table(spark, snapshot, "stream_records"))


RESENT_PAYLOADS_SQL = """
    SELECT partition_key, count(*) AS payloads, count(*) FILTER (sends > 1) AS resent_payloads,
           sum(sends - 1)::BIGINT AS extra_records
    FROM (
        SELECT partition_key, count(DISTINCT record_id) AS sends
        FROM stream_records WHERE data_b64 IS NOT NULL GROUP BY partition_key, data_b64
    )
    GROUP BY partition_key
"""


def error_zone_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count error zone records by date, folder and cause, including those a replay would recover."""
    return summarize_errors(read_table(spark, snapshot, "error_records"))


ERROR_ZONE_SUMMARY_SQL = f"""
    SELECT {sql.to_utc("failed_at")}::DATE AS failed_date, error_folder, coalesce(error_type, 'recoverable') AS cause,
           count(*) AS filings, count(DISTINCT record_id) AS record_count
    FROM {sql.decode_records("error_records")} GROUP BY ALL
"""
