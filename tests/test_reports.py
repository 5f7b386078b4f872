import json
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from listing_lake.operators.reports import run_changes
from listing_lake.plans.crawl import crawl_folders
from listing_lake.plans.reports import (
    BRAND_REPORT,
    OPSYS_REPORT,
    REPORTS,
    RUN_NAME_SQL,
    refresh_report,
    run_report,
)
from listing_lake.plans.sql import (
    union_latest_reports,
    compare_listings_to_reports,
    opsys_share,
    priciest_brands,
)
from listing_lake.plans.whole_lake import run_lake_pipeline
from listing_lake.queries.reports import brand_report, opsys_report
from listing_lake.sources import catalog
from tests.frames import assert_same_rows, read_data_files, make_dataframe, rows

RUN_DATE = date(2024, 2, 1)

LISTINGS = [
    {"laptop_ID": 1, "Company": "Pear", "OpSys": "pearOS", "Price_euros": 1500.5},
    {"laptop_ID": 2, "Company": "Pear", "OpSys": "pearOS", "Price_euros": 2000},
    {
        "laptop_ID": 3,
        "Company": "Vale",
        "OpSys": "Panes",
        "Price_euros": 600,
        "extra": {"tags": ["ñ"]},
    },
    {"laptop_ID": 3, "Company": "Vale", "OpSys": "Panes", "Price_euros": 600},
    {"laptop_ID": None, "Company": "Vale", "OpSys": "Linux", "Price_euros": "900.75"},
    {"laptop_ID": 6, "Company": "vale", "OpSys": "Linux", "Price_euros": "n/a"},
    {"laptop_ID": 7, "Price_euros": 250.25},
]
EXPECTED_BRAND_REPORT = [
    ("Pear", 2, 1750.25, 2000.0, RUN_DATE),
    ("Vale", 2, 700.25, 900.75, RUN_DATE),
    (None, 1, 250.25, 250.25, RUN_DATE),
    ("vale", 1, None, None, RUN_DATE),
]
EXPECTED_OPSYS_REPORT = [
    ("pearOS", 2, 1750.25, 1500.5, 2000.0),
    ("Linux", 1, 900.75, 900.75, 900.75),
    ("Panes", 2, 600.0, 600.0, 600.0),
    (None, 1, 250.25, 250.25, 250.25),
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "listings.json").write_text(json.dumps(LISTINGS, indent=2))
    return str(tmp_path / "inbox")


def register_raw_table(spark, lake, data, schema):
    make_dataframe(spark, data, schema).write.parquet(lake.raw_zone)
    catalog.register_parquet(
        spark,
        catalog.qualify_lake_table(spark, lake, "laptops_json"),
        lake.raw_zone,
        schema,
    )


def test_pipeline_writes_both_reports_as_sorted_snappy_parquet(spark, lake, inbox):
    assert run_lake_pipeline(spark, inbox, lake, run_date=RUN_DATE) == [
        "laptops_by_brand",
        "laptops_by_opsys",
    ]
    for table, expected in [
        ("laptops_by_brand", EXPECTED_BRAND_REPORT),
        ("laptops_by_opsys", EXPECTED_OPSYS_REPORT),
    ]:
        folder = Path(lake.root, "processed", table)
        parquet_files = [
            pq.ParquetFile(folder / name) for name in sorted(read_data_files(folder))
        ]
        assert [row for file in parquet_files for row in rows(file.read())] == expected
        assert {
            file.metadata.row_group(0).column(0).compression for file in parquet_files
        } == {"SNAPPY"}
        assert_same_rows(spark.table(f"{lake.database}.{table}"), expected)


def test_pipeline_tolerates_deeply_nested_and_oversized_listings(spark, lake, inbox):
    # Synthetic input to stress the parsers.
    nested = '{"d":[' * 495 + "]}" * 495
    edge_cases = [
        f'{{"Company":"Deep","processed_at":"old","x":{nested}}}',
        json.dumps({"Company": "Long", "x": "\\" * 10**7}),
    ]
    Path(inbox, "odd.json").write_text(f"[{','.join(edge_cases)},NaN]")
    Path(inbox, "too-deep.json").write_text("[" * 100_000 + "]" * 100_000)
    run_lake_pipeline(spark, inbox, lake, run_date=RUN_DATE)
    unpriced = [(name, 0, None, None, RUN_DATE) for name in ("Deep", "Long")]
    assert_same_rows(
        spark.table(f"{lake.database}.laptops_by_brand"),
        EXPECTED_BRAND_REPORT + unpriced,
    )


def test_rerun_appends_output_and_queries_use_latest_run(spark, lake, inbox):
    run_lake_pipeline(spark, inbox, lake, run_date=RUN_DATE)
    first_run_files = read_data_files(lake.path("processed"))
    run_lake_pipeline(spark, inbox, lake, run_date=RUN_DATE)

    assert first_run_files.items() < read_data_files(lake.path("processed")).items()
    assert spark.table(f"{lake.database}.laptops_by_opsys").count() == 8
    assert (
        sorted(
            row.id_count for row in union_latest_reports(spark, lake.database).collect()
        )
        == [2] * 4 + [4] * 4
    )
    assert rows(priciest_brands(spark, lake.database, count=1, min_listings=1)) == [
        (1, "Pear", 4, 1750.25, 2000.0)
    ]
    assert opsys_share(spark, lake.database).count() == 4
    assert compare_listings_to_reports(spark, lake.database).count() == 14


def test_runs_are_ordered_by_date_and_sequence_number_after_copy(spark, lake):
    days = [date(2024, 1, day) for day in (1, 2, 3, 4)]
    register_raw_table(
        spark,
        lake,
        [(1, 5, day) for day in days],
        "laptop_id bigint, price_euros int, processing_date date",
    )
    december = date(2023, 12, 1)
    for run_date, cutoff_date in [
        (RUN_DATE, days[3]),
        (RUN_DATE, days[2]),
        (december, days[1]),
    ]:
        refresh_report(spark, lake, BRAND_REPORT, run_date=run_date, before=cutoff_date)
    copy_path = lake.path("copy", BRAND_REPORT.table)
    shutil.copytree(
        lake.processed(BRAND_REPORT.table), copy_path, copy_function=shutil.copyfile
    )
    crawl_folders(spark, lake.database, [copy_path])

    assert rows(
        priciest_brands(spark, lake.database, min_listings=1).select("total_modelos")
    ) == [(2,)]
    runs = spark.table(f"{lake.database}.{BRAND_REPORT.table}").withColumn(
        "run", expr(RUN_NAME_SQL)
    )
    assert_same_rows(
        run_changes(runs).select("fecha_analisis", "previous_run", "added_modelos"),
        [(december, None, 1), (RUN_DATE, december, 2), (RUN_DATE, RUN_DATE, -1)],
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.table)
def test_empty_table_logs_warning_and_writes_no_output(spark, lake, report, caplog):
    register_raw_table(
        spark,
        lake,
        [],
        "laptop_id bigint, company string, opsys string, price_euros string",
    )
    assert not run_report(
        spark, report, lake.database, "laptops_json", lake.processed("out")
    )
    assert not Path(lake.processed("out")).exists()
    assert "no listings" in caplog.text


def test_report_accepts_mixed_case_and_missing_columns(spark, lake):
    register_raw_table(
        spark, lake, [(1, 500), (None, 700)], "laptop_ID int, Price_euros bigint"
    )
    refresh_report(spark, lake, OPSYS_REPORT)
    assert rows(spark.table(f"{lake.database}.laptops_by_opsys")) == [
        (None, 1, 600.0, 500.0, 700.0)
    ]


def test_run_date_defaults_to_today_in_utc(spark, lake):
    register_raw_table(spark, lake, [(1,)], "laptop_id bigint")
    start_date = datetime.now(UTC).date()
    refresh_report(spark, lake, BRAND_REPORT)
    (row,) = spark.table(f"{lake.database}.laptops_by_brand").collect()
    assert start_date <= row.fecha_analisis <= datetime.now(UTC).date()


@pytest.mark.parametrize("query", [brand_report, opsys_report])
def test_report_queries_sort_by_mean_price_descending_with_nulls_last(
    spark, snapshots, query
):
    means = [row[2] for row in rows(query(spark, snapshots["odd"]))]
    assert means == sorted(means, key=lambda mean: (mean is None, -(mean or 0)))
