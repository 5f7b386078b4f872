"""Tests for JSON that exceeds Spark's parser limits. All input, including the corrupted text, is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from listing_lake.operators.discovery import nested_paths
from listing_lake.plans.crawl import crawl_raw_zone
from listing_lake.plans.landing import Landing
from listing_lake.sources.raw_table import scan_listings
from listing_lake.sources.stream import RECORD_SCHEMA
from tests.frames import assert_same_rows, make_dataframe, rows
from tests.lakes import read_error_entries, read_zone_lines, make_record

DEEPLY_NESTED_FIELD = '"deep":' + '[{"k":' * 600 + '"]"' + "}]" * 600
LONG_NAME_FIELD = '"' + "n" * 60_000 + '" : [1, 2.5, null]'
OVERSIZED_FIELDS = [
    DEEPLY_NESTED_FIELD,
    LONG_NAME_FIELD,
    '"digits":' + "7" * 1100,
    '"abyss":' + "[" * 100_000 + "]" * 100_000,
]


def test_oversized_objects_are_written_intact_and_appear_in_reports_and_sql(
    spark, lake
):
    valid = [
        f'{{"processed_at":"old",{member},"laptop_ID":{n},"Company":"12"}}'
        for n, member in enumerate(OVERSIZED_FIELDS)
    ]
    malformed = [
        f"{{{DEEPLY_NESTED_FIELD},}}",
        f"{{{LONG_NAME_FIELD}}} x",
        f"{{{DEEPLY_NESTED_FIELD.replace('}]', ']}', 1)}}}",
        f'{{{DEEPLY_NESTED_FIELD},"a":+INF}}',
    ]
    records_df = make_dataframe(
        spark,
        [make_record(i, text) for i, text in enumerate(valid + malformed)],
        RECORD_SCHEMA,
    )
    Landing(clock=col("arrived_at")).write(records_df, lake, "test")

    assert read_error_entries(lake) == [("invalid_json", str(i)) for i in range(4, 8)]
    assert all(
        any(member in line for _, line in read_zone_lines(lake.raw_zone))
        for member in OVERSIZED_FIELDS
    )
    table = crawl_raw_zone(spark, lake).table
    for listings_df in (scan_listings(spark, table), spark.table(table)):
        expected = [(i, "12", "2024-02-01T12:00:00+00:00") for i in range(4)]
        assert_same_rows(
            listings_df.select("laptop_id", "company", "processed_at"), expected
        )


@pytest.mark.parametrize(
    ("member", "paths", "longest"),
    [
        (DEEPLY_NESTED_FIELD, 1201, ("$.deep" + "[].k" * 600, "string", 2, 2)),
        (LONG_NAME_FIELD, 3, (f"$.{'n' * 60_000}[]", "number", 4, 2)),
    ],
    ids=["deep", "long-name"],
)
def test_discovers_all_paths_in_oversized_object(spark, member, paths, longest):
    texts = [f'{{"a":{{"gone":1}},{member},"a":true}}'] * 2 + [
        '{"a":false}',
        f"{{{member}",
    ]
    lines_df = make_dataframe(
        spark,
        [(date(2024, 2, 1), text) for text in texts],
        "processing_date date, line_text string",
    )
    actual = rows(nested_paths(lines_df))
    assert (
        len(actual) == paths + 1
        and longest in actual
        and ("$.a", "boolean", 3, 3) in actual
    )
