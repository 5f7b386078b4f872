"""Convert uploaded JSON array files into listings and keyed stream records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from listing_lake.functions.encoding import encode_base64
from listing_lake.functions.json_edits import get_field_json, split_array
from listing_lake.functions.json_values import parse_array, parse_value
from listing_lake.functions.listing import BRAND_FIELD, REPORT_FIELDS
from listing_lake.operators.joins import find_hot_keys, salted_join
from listing_lake.operators.parsing import listings_from_lines, with_listing

# Partition key for listings without a brand.
NO_BRAND_KEY = "None"

# Sentinel `element_no` for an upload that cannot be parsed as a JSON array.
WHOLE_FILE_ELEMENT_NO = 0


@cache
def partition_key() -> Column:
    """Derive the partition key from `line_text` and its `listing`. A non-string brand still produces a key."""
    brand_json = get_field_json(col("line_text"), BRAND_FIELD)
    return when(
        col("listing").isNotNull(),
        coalesce("listing.company", brand_json, lit(NO_BRAND_KEY)),
    )


@cache
def _split_upload() -> Column:
    json_text = col("json_text")
    null_string = lit(None).cast("string")

    def build_row(element_no: Column, line_text: Column, file_text: Column) -> Column:
        return struct(
            element_no.alias("element_no"),
            line_text.alias("line_text"),
            file_text.alias("file_text"),
        )

    elements = transform(
        split_array(json_text),
        lambda element, index: build_row(index + 1, element, null_string),
    )
    return inline(
        coalesce(
            elements,
            array(build_row(lit(WHOLE_FILE_ELEMENT_NO), null_string, json_text)),
        )
    )


def _explode_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per array element, and one per unparseable upload.

    Elements have a 1-based `element_no`. Only JSON objects have `line_text`.
    """
    return uploads.select("*", _split_upload())


def scan_uploads(uploads: DataFrame) -> DataFrame:
    """Return the report fields of every uploaded listing, skipping unparseable files and non-object elements."""
    listings = listings_from_lines(_explode_uploads(uploads), REPORT_FIELDS)
    return listings.select(
        "uploaded_at", "file_id", "element_no", "laptop_id", "company", "opsys", "price"
    )


def build_stream_records(uploads: DataFrame, run_id: str, clock: Column) -> DataFrame:
    """Build a stream record per uploaded listing, and a row with a `reason` for each rejected element or file.

    Rejected rows have a null payload and partition key. Those for unparseable uploads include `file_text`.
    Record IDs are prefixed with `run_id`, so they are stable across task retries but change on republishing.
    """
    file_text = col("file_text")
    rejection_reason = (
        when(col("line_text").isNotNull(), None)
        .when(col("element_no") != WHOLE_FILE_ELEMENT_NO, "not_an_object")
        .when(parse_value(file_text).isNotNull(), "not_an_array")
        .otherwise("invalid_json")
    )
    return with_listing(_explode_uploads(uploads), (BRAND_FIELD,)).select(
        concat_ws("/", lit(run_id), "file_id", "element_no").alias("record_id"),
        partition_key().alias("partition_key"),
        clock.alias("arrived_at"),
        encode_base64(col("line_text")).alias("data_b64"),
        "file_id",
        "element_no",
        "file_name",
        rejection_reason.alias("reason"),
        file_text,
    )


def describe_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's content digest and element count. The count is null for an unparseable upload."""
    digest = unhex(sha2("json_text", 256))
    element_count = array_size(parse_array(col("json_text"), "string"))
    return uploads.select(
        "file_id",
        "uploaded_at",
        digest.alias("digest"),
        element_count.alias("elements"),
    )


def reconcile_uploads(upload_stats_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Compare each upload's element count with its published count, and link duplicates to the first upload.

    Contents are compared by digest to avoid shuffling the file text.
    """
    first_upload_id = F.min(struct("uploaded_at", "file_id"))["file_id"].alias(
        "first_id"
    )
    digest_counts_df = upload_stats_df.groupBy("digest").agg(
        first_upload_id, count("*").alias("copies")
    )
    sent_counts_df = published_df.groupBy("file_id").agg(count("*").alias("sent"))
    duplicates_df = digest_counts_df.filter(col("copies") > 1)
    joined_df = salted_join(
        upload_stats_df,
        duplicates_df,
        ["digest"],
        "left",
        find_hot_keys(upload_stats_df, ["digest"]),
    )
    return joined_df.join(sent_counts_df, "file_id", "left").select(
        "file_id",
        col("elements").isNotNull().alias("is_readable"),
        coalesce("elements", lit(0)).cast("bigint").alias("offered"),
        coalesce("sent", lit(0)).alias("sent"),
        when(col("first_id") != col("file_id"), col("first_id")).alias("repeat_of"),
    )
