"""Sketches stay within their error bounds, and models outperform a constant baseline on held-out laptops."""

import bisect
import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when

from listing_lake.learning.opsys_model import predict_opsys
from listing_lake.learning.price_model import predict_prices
from listing_lake.learning.segments import segment_market
from listing_lake.operators import sketches
from listing_lake.operators.parsing import listings_from_table
from listing_lake.queries import estimates
from listing_lake.sources.snapshot import SCHEMAS
from tests.frames import assert_same_rows, make_dataframe, rows
from tests.snapshots import read_listing_rows, table_rows, write_snapshot


def assert_close_count(estimate, listings):
    exact = len({row["laptop_id"] for row in listings} - {None})
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def make_listings_df(spark, values):
    return listings_from_table(make_dataframe(spark, values, SCHEMAS["laptops_json"]))


def test_approx_distinct_models(spark, snapshot):
    listings_by_brand = defaultdict(list)
    for row in read_listing_rows(snapshot):
        listings_by_brand[row["company"]].append(row)
    actual = rows(estimates.approx_distinct_models(spark, snapshot))
    assert len(actual) == len(listings_by_brand)
    for company, total, estimate in actual:
        assert total == sum(
            row["laptop_id"] is not None for row in listings_by_brand[company]
        )
        assert_close_count(estimate, listings_by_brand[company])


def test_approx_rolling_models(spark, snapshot):
    listings = read_listing_rows(snapshot)
    actual = rows(estimates.approx_rolling_models(spark, snapshot))
    assert_same_rows(
        [row[:2] for row in actual],
        Counter(row["processing_date"] for row in listings).items(),
    )
    for day, _, *counts in actual:
        for estimate, days in zip(counts, (1, 7, math.inf), strict=True):
            assert_close_count(
                estimate,
                [
                    row
                    for row in listings
                    if 0 <= (day - row["processing_date"]).days < days
                ],
            )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    day = date_add(lit(date(2024, 1, 1)), (col("id") % 3).cast("int") * 6)
    listings_df = spark.range(1_500_000).select(
        when(col("id") % 3 < 2, col("id")).alias("laptop_id"), day
    )
    daily_df = sketches.daily_sketches(listings_df.toDF("laptop_id", "processing_date"))
    assert max(len(row.models) for row in daily_df.collect()) < 20_000
    actual = [
        count
        for row in sorted(rows(sketches.estimate_rolling_distinct_models(daily_df)))
        for count in row[2:]
    ]
    assert actual == pytest.approx(
        [5e5, 5e5, 5e5, 5e5, 1e6, 1e6, 0, 5e5, 1e6], rel=0.05
    )


def test_approx_price_quantiles(spark, snapshot):
    opsys_prices = defaultdict(list)
    for row in read_listing_rows(snapshot):
        if row["price"] is not None:
            bisect.insort(opsys_prices[row["opsys"]], row["price"])
    actual = rows(estimates.approx_price_quantiles(spark, snapshot))
    expected = [
        (opsys, pct, len(prices))
        for opsys, prices in opsys_prices.items()
        for pct in (1, 25, 50, 75, 99)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for opsys, pct, count, price in actual:
        min_rank = bisect.bisect_left(opsys_prices[opsys], price) + 1
        max_rank = bisect.bisect_right(opsys_prices[opsys], price)
        tolerance = count / 1000 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
        )


def assert_hot_listings(actual, counts: Counter):
    total = counts.total()
    assert {key for key, count in counts.items() if count > total / 1000} <= {
        row[0] for row in actual
    }
    for laptop_id, estimate, total_rows in actual:
        assert total_rows == total and counts[laptop_id] >= total / 2000
        assert 0 <= estimate - counts[laptop_id] <= total / 5000


def test_approx_hot_listings(spark, snapshot):
    counts = Counter(
        row["laptop_id"]
        for row in read_listing_rows(snapshot)
        if row["laptop_id"] is not None
    )
    assert_hot_listings(rows(estimates.approx_hot_listings(spark, snapshot)), counts)


def test_hot_listings_when_cardinality_exceeds_sketch_capacity(spark):
    # Twenty laptops are just above the frequency threshold, and about a million others appear once each.
    laptop_id = (
        when(col("id") % 999 < 20, col("id") % 999)
        .otherwise(col("id"))
        .alias("laptop_id")
    )
    listings_df = spark.range(0, 1_000_000, numPartitions=4).select(laptop_id)
    actual = rows(sketches.hot_listings(listings_df))
    assert len(actual) == 20
    assert_hot_listings(actual, Counter(key for (key,) in rows(listings_df)))


def test_price_model_beats_median_baseline_on_holdout(spark, snapshots):
    actual = rows(estimates.learn_listing_price(spark, snapshots["generated"]))
    listings = [
        (row["laptop_id"], row["processed_at"], row["price"])
        for row in read_listing_rows(snapshots["generated"])
    ]
    assert_same_rows([row[:3] for row in actual], listings)
    assert all(
        held_out == (laptop_id is not None and laptop_id % 5 == 0)
        for laptop_id, _, _, held_out, _ in actual
    )

    priced = [row[2:] for row in actual if (row[2] or 0) > 0]
    median = statistics.median(price for price, held_out, _ in priced if not held_out)
    error = statistics.median(
        abs(predicted / price - 1) for price, held_out, predicted in priced if held_out
    )
    assert error < 0.35 * statistics.median(
        abs(median / price - 1) for price, held_out, _ in priced if held_out
    )


def test_opsys_model_beats_majority_class_baseline_on_holdout(spark, snapshots):
    actual = [
        row[2:]
        for row in rows(estimates.learn_missing_opsys(spark, snapshots["generated"]))
    ]
    assert len(actual) == len(table_rows(snapshots["generated"], "laptops_json"))
    label_counts = Counter(
        label for label, held_out, _ in actual if label and not held_out
    )
    assert {predicted for *_, predicted in actual} <= set(label_counts)

    holdout = [
        (label, predicted)
        for label, held_out, predicted in actual
        if label and held_out
    ]
    baseline_errors = sum(
        label != label_counts.most_common(1)[0][0] for label, _ in holdout
    )
    assert (
        sum(label != predicted for label, predicted in holdout) < 0.6 * baseline_errors
    )


@pytest.mark.parametrize(
    ("query", "change"),
    [
        (estimates.learn_listing_price, {"price_euros": "123456"}),
        (estimates.learn_missing_opsys, {"opsys": "New"}),
    ],
    ids=["price", "system"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, snapshots, tmp_path, query, change
):
    listings = table_rows(snapshots["odd"], "laptops_json")
    changed = [row | change if row["laptop_id"] in (5, 10) else row for row in listings]
    results = [
        rows(query(spark, path))
        for path in (
            snapshots["odd"],
            write_snapshot(tmp_path, {"laptops_json": changed}),
        )
    ]
    assert all(row[-1] for row in results[0]) and len(results[0]) == len(listings)
    assert_same_rows(*([(*row[:2], row[-1]) for row in result] for result in results))


def test_models_handle_one_or_zero_training_examples(spark):
    unseen_df = make_listings_df(
        spark,
        [{}, {"company": "New", "inches": 1e300, "ram": "999999999", "weight": "?"}],
    )
    single_example_df = make_listings_df(
        spark, [{"opsys": " Linux", "price_euros": "500"}]
    )
    unlabeled_df = make_listings_df(spark, [{"opsys": " ", "price_euros": "0"}])
    assert_same_rows(
        predict_prices(single_example_df, unseen_df).select("predicted_price"),
        [(500.0,)] * 2,
    )
    assert_same_rows(
        predict_opsys(single_example_df, unseen_df).select("predicted_opsys"),
        [("linux",)] * 2,
    )
    assert_same_rows(
        predict_prices(unlabeled_df, unseen_df).select("predicted_price"), [(None,)] * 2
    )
    assert_same_rows(
        predict_opsys(unlabeled_df, unseen_df).select("predicted_opsys"), [(None,)] * 2
    )


def test_binary_opsys_classification_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    listings_df = make_listings_df(
        spark,
        [{"company": "Pear", "opsys": "pearOS"}, {"company": "Vale", "opsys": "Linux"}]
        * 5,
    )
    predictions_df = predict_opsys(listings_df, listings_df).select(
        "company", "predicted_opsys"
    )
    assert set(rows(predictions_df)) == {("Pear", "pearos"), ("Vale", "linux")}


def test_opsys_model_predicts_every_class_at_high_cardinality(spark):
    offers = [
        {"company": f"brand {n}", "opsys": f"system {n}"}
        for n in range(150)
        for _ in range(1 + n % 7)
    ]
    listings_df = make_listings_df(spark, offers)
    assert predict_opsys(listings_df, listings_df).filter(
        "predicted_opsys = opsys"
    ).count() == len(offers)


def test_rarest_of_thousands_of_features_affects_predicted_price(spark):
    offers = [{"cpu": f"chip {n}", "price_euros": "100"} for n in range(2500)] * 2
    listings_df = make_listings_df(
        spark, [*offers, {"cpu": "rare", "price_euros": "100000"}]
    )
    predicted = dict(
        rows(predict_prices(listings_df, listings_df).select("cpu", "predicted_price"))
    )
    assert predicted["rare"] > 1.5 * statistics.median(predicted.values())


def test_each_priced_listing_belongs_to_exactly_one_segment(spark, snapshot):
    priced = [row for row in read_listing_rows(snapshot) if (row["price"] or 0) > 0]
    actual = estimates.learn_market_segments(spark, snapshot).collect()
    brand_counts, shares = Counter(), Counter()
    for row in actual:
        brand_counts[row.company] += row.row_count
        shares["brand", row.company] += row.brand_share
        shares["segment", row.segment] += row.segment_share
    assert brand_counts == Counter(row["company"] for row in priced)
    assert all(total == pytest.approx(1) for total in shares.values())
    assert sum(row.row_count * row.mean_price for row in actual) == pytest.approx(
        sum(row["price"] for row in priced)
    )


def test_identical_listings_form_one_segment(spark):
    segments_df = segment_market(make_listings_df(spark, [{"price_euros": "5"}] * 3))
    assert rows(segments_df.select("segment", "company", "row_count")) == [(1, None, 3)]


def test_segments_recover_synthetic_clusters_in_ascending_price_order(spark):
    clusters = {
        "Gamer": (2500, "32GB", "3kg"),
        "Mini": (250, "2GB", "1kg"),
        "Office": (800, "8GB", "1,8 kg"),
    }
    listings = [
        {
            "company": name,
            "price_euros": str(price + offset),
            "ram": ram,
            "weight": weight,
        }
        for name, (price, ram, weight) in clusters.items()
        for offset in range(50)
    ]
    segments_df = segment_market(make_listings_df(spark, listings), segments=3).select(
        "segment", "company", "row_count"
    )
    assert sorted(rows(segments_df)) == [
        (1, "Mini", 50),
        (2, "Office", 50),
        (3, "Gamer", 50),
    ]
