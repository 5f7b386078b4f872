"""Tests for the physical plan properties that the library relies on to scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from listing_lake.operators import price_profiles, reports, sketches
from listing_lake.operators.calls import buffered_transform
from listing_lake.operators.history import price_periods
from listing_lake.operators.parsing import listings_from_lines, listings_from_records
from listing_lake.operators.processors import REQUIRE_PRICE, TRANSFORM, processed
from listing_lake.operators.publishing import scan_uploads
from listing_lake.operators.transform import answer_calls, transform_records
from listing_lake.plans.landing import Landing
from listing_lake.queries.prices import PRICE_OUTLIERS_SQL
from listing_lake.queries.questions import last_week_by_opsys, listings_against_reports
from listing_lake.session import temporary_settings
from listing_lake.sources.scratch import new_scratch_path
from listing_lake.sources.snapshot import read_listings, read_table
from listing_lake.sources.zones import route_outcomes
from tests.frames import assert_same_rows
from tests.snapshots import run_duckdb_query


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    ("table", "operator"),
    [
        ("stream_records", transform_records),
        ("stream_records", listings_from_records),
        ("transform_events", answer_calls),
        ("listing_files", scan_uploads),
        ("raw_lines", listings_from_lines),
    ],
)
def test_parsing_avoids_shuffles_and_python_udfs(
    spark, folder, plan_of, table, operator
):
    assert not re.search(
        "Exchange|Python|Arrow", plan_of(operator(read_table(spark, folder, table)))
    )


def test_processor_chain_routes_to_both_zones_in_one_scan(spark, folder, plan_of):
    with processed(
        read_table(spark, folder, "stream_records"), [TRANSFORM, REQUIRE_PRICE]
    ) as outcomes:
        plan = plan_of(route_outcomes(outcomes))
    assert plan.count("FileScan") == 1 and not re.search(
        "Exchange|Python|InMemoryRelation", plan
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_invocation_and_file_buffering_share_one_shuffle_at_any_scale(
    spark, data_dir, plan_of, scale
):
    landing = Landing([buffered_transform()], col("arrived_at"), buffer_seconds=60)
    with landing.process(
        read_table(spark, str(data_dir / scale), "stream_records")
    ) as outcomes:
        plan = plan_of(landing.files(outcomes))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_filter_is_pushed_down_without_duplicating_json_parsing(spark, folder, plan_of):
    listings = listings_from_lines(read_table(spark, folder, "raw_lines"))
    plan = plan_of(
        listings.filter((col("price") > 5) & (col("processing_date") == "2024-02-01"))
    )
    assert plan.count("from_json") == plan_of(listings).count("from_json")
    assert re.search(r"PushedFilters: \[.*EqualTo\(processing_date", plan)


@pytest.mark.parametrize(
    ("operator", "columns"),
    [
        (reports.by_brand, {"laptop_id", "company", "price_euros"}),
        (reports.by_opsys, {"laptop_id", "opsys", "price_euros"}),
        (sketches.distinct_models, {"laptop_id", "company"}),
        (sketches.price_percentiles, {"opsys", "price_euros"}),
    ],
)
def test_reports_prune_columns_and_partially_aggregate_before_one_shuffle(
    spark, folder, plan_of, operator, columns
):
    plan = plan_of(operator(read_listings(spark, folder)))
    assert get_scanned_columns(plan) == columns
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_"
    )


def test_rank_limit_is_applied_before_shuffle_by_brand(spark, folder, plan_of):
    plan = plan_of(price_profiles.dearest_models(read_listings(spark, folder)))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_typical_price_histories_use_one_shuffle(spark, folder, plan_of):
    assert (
        plan_of(price_periods(read_listings(spark, folder))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_joins_to_small_reports_do_not_shuffle_listings(spark, folder, plan_of):
    for joined in (
        listings_against_reports(spark, folder),
        price_profiles.outliers(read_listings(spark, folder)),
    ):
        assert "Exchange hashpartitioning" not in plan_of(joined)


def test_outlier_join_respects_broadcast_threshold(spark, folder, plan_of):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        outliers = price_profiles.outliers(read_listings(spark, folder))
        assert "Broadcast" not in plan_of(outliers)
        assert_same_rows(outliers, run_duckdb_query(folder, PRICE_OUTLIERS_SQL))


def test_date_range_prunes_partitions(spark, folder, plan_of):
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-01-25[^]]*2024-01-31",
        plan_of(last_week_by_opsys(spark, folder)),
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        assert new_scratch_path(spark, "test").startswith(checkpoint_dir)
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "test")
