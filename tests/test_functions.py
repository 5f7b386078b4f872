"""Tests for column expressions. All input, including the corrupted text, is synthetic."""

import base64
import binascii
import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from listing_lake.functions import clock, hardware
from listing_lake.functions.encoding import decode_base64, encode_base64
from listing_lake.functions.listing import ALL_FIELDS, REPORT_FIELDS
from listing_lake.functions.prices import parse_price, register_parse_price
from listing_lake.functions.text import fold, folded_name
from listing_lake.operators.parsing import listings_from_lines
from tests import payloads, plain
from tests.frames import assert_same_rows, make_dataframe, rows, utc

PRICE_TEXTS = [
    *[
        "599",
        "599.0",
        " 599.99 ",
        "5.99e+02",
        "-1",
        "0",
        "+.5",
        "7.",
        "1E3",
        "1e-400",
        "0012",
    ],
    *["", " ", "-", ".", "e5", "1e", "n/a", "899,95", "€749", "1 2", "1_000", "٣"],
    *["NaN", "Infinity", "inf", "1e999", "12d", "12f", "0x1p3", "\t5", "5\n", None],
]


def apply(spark, function, values, data_type="string"):
    source_df = make_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in rows(source_df.select(function(col("value"))))]


def test_parse_price_returns_finite_decimal_number_or_null(spark):
    assert apply(spark, parse_price, PRICE_TEXTS) == [
        plain.price(text) for text in PRICE_TEXTS
    ]


def test_parse_price_preserves_finite_numeric_values(spark):
    doubles = [0.1 + 0.2, 1e22, float("nan"), float("inf")]
    assert apply(spark, parse_price, doubles, "double") == [0.1 + 0.2, 1e22, None, None]
    assert apply(spark, parse_price, [599, None], "bigint") == [599.0, None]


def test_sql_parse_price_matches_column_function(spark):
    register_parse_price(spark)
    sql_results = apply(spark, lambda _: expr("parse_price(value)"), PRICE_TEXTS)
    assert sql_results == [plain.price(text) for text in PRICE_TEXTS]
    assert apply(spark, lambda _: expr("parse_price(value)"), [599.5], "double") == [
        599.5
    ]


def test_decode_base64_matches_standard_library(spark):
    def decode_with_stdlib(text):
        try:
            return base64.b64decode(text)
        except (binascii.Error, ValueError):
            return None

    rng = random.Random(1)
    texts = [
        "".join(rng.choices("AQe30+/== \n!-é", k=rng.randrange(10)))
        for _ in range(20_000)
    ]
    # Python versions differ in how they handle base64 characters after complete padding.
    texts = [
        text for text in texts if not re.search(r"=.*[A-Za-z0-9+/]", text, re.DOTALL)
    ]
    assert apply(spark, decode_base64, texts) == [
        decode_with_stdlib(text) for text in texts
    ]


def test_decode_base64_stops_at_first_complete_padding(spark):
    texts = ["e30=e30=", "QQ==x", "e=3=0=", "QQ=Q"]
    assert apply(spark, decode_base64, texts) == [b"{}", b"A", b"{}", None]


def test_long_base64_is_encoded_and_decoded_without_truncation(spark):
    text = "ñ" * 500_000
    assert apply(spark, encode_base64, [text]) == [plain.b64(text)]
    assert apply(
        spark, decode_base64, [base64.encodebytes(text.encode()).decode()]
    ) == [text.encode()]


def test_report_fields_are_null_when_missing_or_invalid(spark):
    texts = (
        payloads.JSON_OBJECTS
        + payloads.NON_OBJECT_JSON
        + payloads.INVALID_JSON
        + payloads.random_json_texts(20_000, seed=2)
    )
    lines_df = make_dataframe(spark, enumerate(texts), "line_no int, line_text string")
    objects = {
        line_no: plain.try_parse_json(text, dict) for line_no, text in enumerate(texts)
    }
    expected = [
        (line_no, *plain.report_fields(parsed), plain.text(parsed.get("processed_at")))
        for line_no, parsed in objects.items()
        if parsed is not None
    ]
    for fields in (REPORT_FIELDS, ALL_FIELDS):
        listings_df = listings_from_lines(lines_df, fields)
        assert_same_rows(
            listings_df.select(
                "line_no", "laptop_id", "company", "opsys", "price", "processed_at"
            ),
            expected,
        )


@pytest.mark.parametrize(
    "text",
    [
        "2024-01-01 23:59:59.999999",
        "2024-01-02 00:00:00",
        "2024-01-02 00:00:00.5",
        "1969-12-31 23:59:30",
    ],
)
def test_formatted_timestamp_date_and_minute_are_in_utc(spark, text):
    instant = utc(text)
    minute = instant.replace(second=0, microsecond=0)
    assert apply(spark, clock.format_stamp, [instant], "timestamp") == [
        instant.isoformat()
    ]
    assert apply(spark, clock.utc_date, [instant], "timestamp") == [instant.date()]
    assert apply(
        spark, lambda ts: clock.floor_to_interval(ts, 60), [instant], "timestamp"
    ) == [minute]


def test_midnight_is_in_utc(spark):
    assert rows(spark.range(1).select(clock.utc_midnight(date(2024, 2, 3)))) == [
        (utc("2024-02-03"),)
    ]


def test_timestamp_parsing_requires_date_time_and_offset(spark):
    expected = {
        "2024-01-02T00:00:00.500000+00:00": utc("2024-01-02 00:00:00.5"),
        "2024-01-02T01:30:00+01:30": utc("2024-01-02"),
        "2024-01-02T00:00:00.123456789Z": utc("2024-01-02 00:00:00.123456"),
        "2024-01-01T19:00:00-0500": utc("2024-01-02"),
        "2024-01-02T00:00:00": None,
        "2024-01-02": None,
        "2024-02-30T00:00:00+00:00": None,
        "now": None,
    }
    assert apply(spark, clock.parse_stamp, expected) == list(expected.values())


def test_fold_normalizes_case_surrounding_spaces_and_unicode_form(spark):
    names = [
        " Ke\u0301llo ",
        "KÉLLO",
        "a  b",
        "",
        "\tTab",
        "ΟΔΟΣ",
        "İ",
        "星岚",
        "\u1100\u1161",
        "\u212b",
    ]
    assert apply(spark, fold, [*names, None]) == [*map(plain.fold, names), None]
    assert apply(spark, folded_name, ["  ", "", None, " A"]) == [None, None, None, "a"]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (hardware.ram_gb, {"8GB": 8, " 8 gb ": 8, "8192Mb": 8, "8": 8, "512MB": 0.5}),
        (
            hardware.ram_gb,
            dict.fromkeys(["8.5GB", "8TB", "GB", "", "8GB\n", "1234567890", "٨", None]),
        ),
        (
            hardware.weight_kg,
            {"1.37kg": 1.37, "1,37 kg": 1.37, "2": 2, "light": None, None: None},
        ),
        (hardware.cpu_ghz, {"Core K7 2.7GHz": 2.7, "K7": None, None: None}),
        (
            hardware.storage_gb,
            {"512GB SSD + 1TB HDD": 1512, "64 gb": 64, "SSD": None, None: None},
        ),
    ],
)
def test_parses_hardware_specs(spark, function, expected):
    assert apply(spark, function, expected) == list(expected.values())
