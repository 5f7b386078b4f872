"""Data quality checks on the stream and the lake zones, run before their content is read as listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    when,
)

from listing_lake.functions.clock import utc_date
from listing_lake.functions.listing import price_of
from listing_lake.operators.parsing import decode_payloads, with_listing
from listing_lake.operators.publishing import partition_key


def key_load(records: DataFrame) -> DataFrame:
    """Report traffic share and counts of redelivered, valid, failed and mis-keyed records per partition key."""
    is_valid = col("listing").isNotNull()
    decoded = decode_payloads(records).withColumn(
        "is_wrong_key", col("partition_key") != partition_key()
    )
    total_count = records.select(F.count("*")).scalar()
    key_stats = decoded.groupBy("partition_key").agg(
        F.count("*").alias("record_count"),
        (F.count("*") - count_distinct("record_id")).alias("redelivered"),
        count_if(is_valid).alias("ok_count"),
        count_if(~is_valid).alias("failed_count"),
        count_if("is_wrong_key").alias("wrong_key_count"),
    )
    traffic_share = (col("record_count") / total_count).alias("traffic_share")
    return key_stats.select(
        "partition_key", "record_count", traffic_share, *key_stats.columns[2:]
    )


def resends(records: DataFrame) -> DataFrame:
    """Count payloads resent under a new record id (e.g. by publishing twice) per partition key.

    Deduplicating by record id does not remove these, so the `extra_records` inflate the reports.
    """
    digest = unhex(sha2("data_b64", 256))
    by_payload = records.dropna(subset=["data_b64"]).groupBy("partition_key", digest)
    send_counts = by_payload.agg(count_distinct("record_id").alias("sends"))
    return send_counts.groupBy("partition_key").agg(
        F.count("*").alias("payloads"),
        count_if(col("sends") > 1).alias("resent_payloads"),
        F.sum(col("sends") - 1).alias("extra_records"),
    )


def summarize_errors(errors: DataFrame) -> DataFrame:
    """Count error entries and distinct records by date, folder and cause. `recoverable` ones would pass on replay."""
    failed_date = utc_date(col("failed_at")).alias("failed_date")
    cause = coalesce("error_type", lit("recoverable")).alias("cause")
    return (
        decode_payloads(errors)
        .groupBy(failed_date, "error_folder", cause)
        .agg(
            F.count("*").alias("filings"),
            count_distinct("record_id").alias("record_count"),
        )
    )


def audit_partitions(lines: DataFrame) -> DataFrame:
    """Count lines by validation status, along with total and faulty files, per date partition.

    A line is malformed (`broken`), missing its timestamp (`unstamped`), in the wrong partition (`misplaced`)
    or valid (`sound`).
    """
    processed_at = col("listing.processed_at")
    line_class = (
        when(col("listing").isNull(), "broken")
        .when(processed_at.isNull(), "unstamped")
        .when(
            substring(processed_at, 1, 10) != col("processing_date").cast("string"),
            "misplaced",
        )
        .otherwise("sound")
    )
    counts = {"line_count": F.count("*")}
    for name in ("broken", "unstamped", "misplaced", "sound"):
        counts[f"{name}_lines"] = count_if(col("line_class") == name)
    by_file = (
        with_listing(lines)
        .withColumn("line_class", line_class)
        .groupBy("processing_date", "object_name")
    )
    file_stats = by_file.agg(*(count.alias(name) for name, count in counts.items()))
    return file_stats.groupBy("processing_date").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count("*").alias("file_count"),
        count_if(col("sound_lines") < col("line_count")).alias("faulty_files"),
    )


def control_totals_by_date(lines: DataFrame) -> DataFrame:
    """Compute control totals per date partition: line count, min and max `processed_at`, and sum of prices."""
    return (
        with_listing(lines)
        .groupBy("processing_date")
        .agg(
            F.count("*").alias("line_count"),
            F.min("listing.processed_at").alias("first_processed_at"),
            F.max("listing.processed_at").alias("last_processed_at"),
            F.sum(price_of(col("listing"))).alias("price_sum"),
        )
    )


def volume_by_date(lines: DataFrame) -> DataFrame:
    """Count lines, distinct lines and bytes per date partition. Only line digests are shuffled, not the text."""
    return lines.groupBy("processing_date").agg(
        F.count("*").alias("line_count"),
        count_distinct(unhex(sha2("line_text", 256))).alias("distinct_lines"),
        F.sum(octet_length("line_text") + 1).alias("byte_count"),
    )


def count_files_by_date(lines: DataFrame, output_col: str) -> DataFrame:
    """Return the number of files in each date partition as `output_col`."""
    return lines.groupBy("processing_date").agg(
        count_distinct("object_name").alias(output_col)
    )
