"""Query tests on small datasets with hand-computed results. All input, including the corrupt text, is synthetic."""

import json
from datetime import date

import pytest

from listing_lake.queries import (
    live,
    prices,
    publishing,
    quality,
    questions,
    reports,
    transforming,
)
from tests.frames import assert_same_rows, utc
from tests.lakes import make_record
from tests.plain import b64
from tests.snapshots import write_snapshot


def january_date(day: int) -> date:
    return date(2024, 1, day)


def listing(laptop_id, price, company="A", opsys="X", day=1, at="t") -> dict:
    fields = {
        "laptop_id": laptop_id,
        "company": company,
        "opsys": opsys,
        "processed_at": at,
    }
    return fields | {
        "price_euros": None if price is None else str(price),
        "processing_date": january_date(day),
    }


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(query(spark, write_snapshot(tmp_path, tables)), expected)

    return assert_query_result


def test_top_models_break_ties_by_id_and_report_time_of_max_price(check):
    listings = [
        listing(4, 9),
        listing(3, 9, at="c"),
        listing(3, 9, at="b"),
        listing(3, 1, at="a"),
        listing(5, 9),
    ]
    listings += [
        listing(6, 10),
        listing(None, 99),
        listing(3, None),
        listing(5, -1, company=None),
    ]
    expected = [
        ("A", 1, 6, 10.0, "t", 1),
        ("A", 2, 3, 9.0, "b", 3),
        ("A", 3, 4, 9.0, "t", 1),
    ]
    check(
        prices.top_models_per_brand,
        [*expected, (None, 1, 5, -1.0, "t", 1)],
        laptops_json=listings,
    )


def test_price_band_lower_bound_is_inclusive(check):
    listings = [listing(None, price) for price in (-1, 0, 249.99, 250, "n/a")] + [
        listing(1, 500, opsys=None)
    ]
    expected = [
        ("X", -250.0, 1, 0.25, 0.25),
        ("X", 0.0, 2, 0.5, 0.75),
        ("X", 250.0, 1, 0.25, 1.0),
    ]
    check(
        prices.price_bands_by_opsys,
        [*expected, (None, 500.0, 1, 1.0, 1.0)],
        laptops_json=listings,
    )


def test_price_trend_uses_calendar_day_window_weighted_by_row_count(check):
    listings = [
        listing(1, 10),
        listing(1, 10),
        listing(1, 40, day=7),
        listing(1, None, day=8),
        listing(1, 2, day=9),
    ]
    expected = [
        (1, 2, 10.0, 10.0, None),
        (7, 1, 40.0, 20.0, None),
        (8, 1, None, 40.0, 40.0),
        (9, 1, 2.0, 21.0, None),
    ]
    check(
        prices.brand_daily_price_trend,
        [("A", january_date(day), *rest) for day, *rest in expected],
        laptops_json=listings,
    )


def test_outlier_threshold_of_factor_eight_is_exclusive(check):
    listings = [listing(1, price) for price in (0, 0, 9.5, 10, 70, 90, 640, 641)] + [
        listing(2, -5, company="B")
    ]
    expected = [(0.0, "low"), (0.0, "low"), (9.5, "low"), (641.0, "high")]
    check(
        prices.price_outliers,
        [(1, "t", "A", price, 80.0, side) for price, side in expected],
        laptops_json=listings,
    )


def test_reverting_to_earlier_price_starts_new_period(check):
    observations = [("a", 5), ("b", "5.0"), ("c", 5), ("c", 7), ("d", None), ("e", 5)]
    expected = [
        (1, 1, 5.0, "a", "c", 2),
        (1, 2, 7.0, "c", "e", 1),
        (1, 3, 5.0, "e", None, 1),
    ]
    check(
        prices.price_history,
        expected,
        laptops_json=[listing(1, price, at=ts) for ts, price in observations],
    )


def test_price_index_only_matches_laptops_in_consecutive_weeks(check):
    listings = [
        listing(1, 100, day=7),
        listing(2, 100),
        listing(1, 800, day=8),
        listing(1, 900, day=9),
    ]
    listings += [listing(2, 50, day=14), listing(3, 9999, day=8), listing(1, 1, day=22)]
    expected = [
        (january_date(1), 0, None, 100.0),
        (january_date(8), 2, 2.0, 200.0),
        (january_date(22), 0, None, 200.0),
    ]
    check(prices.weekly_price_index, expected, laptops_json=listings)


def test_quality_issues_are_counted_independently(check):
    listings = [
        listing(1, 5),
        listing(None, None, " ", None),
        listing(2, "899,95"),
        listing(3, 0),
    ]
    listings += [listing(4, 5, opsys="")]
    check(
        quality.listing_quality_by_date,
        [(january_date(1), 5, 1, 1, 2, 1, 1, 1, 1)],
        laptops_json=listings,
    )


def test_canonical_spelling_is_most_frequent_including_rows_with_null_ids(check):
    listings = [
        listing(None, 10, "acme"),
        listing(None, 20, "acme"),
        listing(1, 60, " Acme"),
    ]
    listings += [listing(2, 1, "b"), listing(3, 3, "B"), listing(4, None, None)]
    variants = [("acme", "acme", "acme", 2, 3), (" Acme", "acme", "acme", 1, 3)]
    variants += [("b", "b", "B", 1, 2), ("B", "b", "B", 1, 2)]
    check(quality.brand_spelling_variants, variants, laptops_json=listings)
    merged = [
        ("acme", 2, 1, 30.0, 60.0),
        ("B", 2, 2, 2.0, 3.0),
        (None, 1, 1, None, None),
    ]
    check(reports.brand_report_merged_spellings, merged, laptops_json=listings)


def test_id_conflicts_ignore_spelling_variants_and_blank_values(check):
    listings = [
        listing(1, 5, "A"),
        listing(1, 5, " a"),
        listing(1, 5, ""),
        listing(None, 5, "A"),
        listing(None, 5, "B"),
    ]
    listings += [listing(2, 5, "C", None), listing(2, 5, "B", " ")]
    check(
        quality.conflicting_listing_ids,
        [(2, 2, 2, 0, "b", None)],
        laptops_json=listings,
    )


def test_subtotals_are_distinct_from_null_grouping_keys(check):
    expected = [
        ("both", "A", "X", 1, 10.0, 10.0, 10.0),
        ("both", None, "X", 0, 30.0, 30.0, 30.0),
    ]
    expected += [
        ("company", "A", None, 1, 10.0, 10.0, 10.0),
        ("company", None, None, 0, 30.0, 30.0, 30.0),
    ]
    expected += [
        ("opsys", None, "X", 1, 20.0, 10.0, 30.0),
        ("total", None, None, 1, 20.0, 10.0, 30.0),
    ]
    check(
        reports.brand_opsys_subtotals,
        expected,
        laptops_json=[listing(1, 10), listing(None, 30, None)],
    )


def test_deduplication_ignores_only_processing_time(check):
    listings = [
        listing(1, 10),
        listing(1, 10, day=2, at="u"),
        listing(1, "10.0"),
        listing(None, 40),
        listing(None, 40),
    ]
    check(
        reports.brand_report_without_repeats,
        [("A", 5, 3, 2, 20.0, 40.0)],
        laptops_json=listings,
    )


def test_run_changes_compare_to_previous_run_containing_brand(check):
    listings = [
        listing(1, 10) | {"processing_date": date(2023, 12, 31)},
        listing(2, 30),
        listing(3, 0, "B"),
    ]
    february = date(2024, 2, 1)
    expected = [
        ("A", january_date(1), None, 1, None),
        ("A", february, january_date(1), 1, 2.0),
        ("B", february, None, 1, None),
    ]
    check(reports.brand_report_run_changes, expected, laptops_json=listings)


def test_operating_systems_with_tied_counts_have_same_cumulative_share(check):
    listings = [
        listing(1, 10),
        listing(2, 25),
        listing(3, None, opsys="Y"),
        listing(4, 7, opsys=None),
    ]
    expected = [
        ("X", 2, 0.5, 0.5, 15.0),
        ("Y", 1, 0.25, 1.0, None),
        (None, 1, 0.25, 1.0, 0.0),
    ]
    check(questions.opsys_share, expected, laptops_json=listings)


def test_zero_mean_gives_null_ratio_and_join_is_null_safe(check):
    expected = [
        (1, "t", "A", "X", 6.0, None, 3.0),
        (2, "t", "A", "X", -6.0, None, -3.0),
    ]
    listings = [listing(1, 6), listing(2, -6), listing(3, 6, None)]
    check(
        questions.listings_against_reports,
        [*expected, (3, "t", None, "X", 6.0, 1.0, 3.0)],
        laptops_json=listings,
    )


def test_crawled_reports_count_null_groups_in_table_rows_but_not_filled_rows(check):
    def get_column_completeness(spark, snapshot):
        column_stats = reports.crawl_reports(spark, snapshot, "worked_example")
        return column_stats.select("column_name", "table_rows", "filled_rows")

    expected = [
        ("company", 2, 1),
        ("total_modelos", 2, 2),
        ("precio_promedio", 2, 1),
        ("precio_mas_alto", 2, 1),
    ]
    expected += [
        ("fecha_analisis", 2, 2),
        ("opsys", 1, 1),
        ("cantidad_dispositivos", 1, 1),
    ]
    expected += [
        ("coste_promedio", 1, 1),
        ("coste_minimo", 1, 1),
        ("coste_maximo", 1, 1),
    ]
    check(
        get_column_completeness,
        expected,
        laptops_json=[listing(1, 5), listing(None, None, None)],
    )


def test_distinguishes_redeliveries_resends_and_mismatched_partition_keys(check):
    records = [make_record(1, {"Company": "Acme"})] * 2 + [
        make_record(2, {"Company": "Acme"}),
        make_record(3, {"Company": "acme"}),
    ]
    records += [
        make_record(4, "{"),
        make_record(5, {}, key="None"),
        make_record(6, {}, key="None"),
        make_record(7, {}, key="None"),
    ]
    expected_load = [("Acme", 5, 0.625, 1, 4, 1, 1), ("None", 3, 0.375, 0, 3, 0, 0)]
    check(transforming.partition_key_load, expected_load, stream_records=records)
    check(
        transforming.resent_payloads,
        [("Acme", 3, 1, 1), ("None", 1, 1, 2)],
        stream_records=records,
    )


def test_error_records_are_aggregated_by_utc_date_and_root_cause(check):
    end_of_day = utc("2024-01-01 23:59:59.999999")
    next_day = utc("2024-01-02")
    records = [
        ("1", "timeout", ts, b64({})) for ts in (end_of_day, end_of_day, next_day)
    ] + [("2", "timeout", end_of_day, None)]
    expected = [
        (1, "recoverable", 2, 1),
        (2, "recoverable", 1, 1),
        (1, "invalid_base64", 1, 1),
    ]
    expected = [(january_date(day), "timeout", *rest) for day, *rest in expected]
    check(transforming.error_zone_summary, expected, error_records=records)


def test_duplicate_upload_references_earliest_upload_with_lowest_id_as_tiebreaker(
    check,
):
    uploads = [
        (1, 2, "[{}, 3]"),
        (3, 1, "[{}, 3]"),
        (2, 1, "[{}, 3]"),
        (4, 1, "[]"),
        (5, 1, "{}"),
    ]
    file_rows = [
        (file_id, "shop.json", utc(f"2024-01-0{day}"), text)
        for file_id, day, text in uploads
    ]
    expected = [
        (1, True, 2, 1, 2),
        (2, True, 2, 1, None),
        (3, True, 2, 1, 2),
        (4, True, 0, 0, None),
    ]
    check(
        publishing.publish_accounting,
        [*expected, (5, False, 0, 0, None)],
        listing_files=file_rows,
    )


def test_streaming_aggregates_align_windows_to_hours_and_minutes_and_count_duplicates(
    check,
):
    payload = json.dumps(
        {"laptop_ID": 1, "Company": "A", "OpSys": "X", "Price_euros": "10"}
    )
    before_boundary = "2024-02-01 00:59:59.999999"
    boundary = "2024-02-01 01:00:00"
    records = [make_record(1, payload, before_boundary)] * 2 + [
        make_record(2, "{}", boundary),
        make_record(3, "{", boundary),
    ]

    expected_brands = [
        ("A", 2, 10.0, 10.0, date(2024, 2, 8)),
        (None, 0, None, None, date(2024, 2, 8)),
    ]
    check(live.stream_brand_report, expected_brands, stream_records=records)
    expected_hourly = [
        (utc("2024-02-01"), "X", 2, 10.0, 10.0, 10.0),
        (utc(boundary), None, 0, None, None, None),
    ]
    check(live.stream_opsys_hourly, expected_hourly, stream_records=records)
    expected_health = [
        (utc("2024-02-01 00:59"), 2, 2 * len(b64(payload)), 0, 0.0),
        (utc(boundary), 2, 8, 1, 0.5),
    ]
    check(live.stream_delivery_health, expected_health, stream_records=records)
