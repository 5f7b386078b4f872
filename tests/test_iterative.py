"""Compare operators that cannot be expressed as a single SQL query against brute-force implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from listing_lake.learning.price_effects import price_effects
from listing_lake.operators.clipping import clip_brand_prices
from listing_lake.operators.history import price_periods
from listing_lake.operators.model_groups import group_models
from listing_lake.operators.ranks import compute_medians, price_histogram
from listing_lake.operators.tiers import split_into_tiers
from listing_lake.queries.estimates import brand_opsys_price_effects
from listing_lake.queries.prices import (
    PRICE_HISTORY_SQL,
    clipped_brand_prices,
    price_tiers,
)
from listing_lake.queries.quality import same_model_groups
from listing_lake.sources.snapshot import read_listings
from tests import plain
from tests.frames import assert_same_rows, make_dataframe, rows
from tests.snapshots import run_duckdb_query, read_listing_rows


def group_prices_by(listings, *keys) -> dict:
    groups = defaultdict(list)
    for row in listings:
        if row["price"] is not None:
            groups[tuple(row[key] for key in keys)].append(row["price"])
    return groups


def expected_clipped_stats(listings):
    for (company,), prices in group_prices_by(listings, "company").items():
        inliers, passes = np.array(prices), 0
        while (
            len(inliers) > 1
            and (
                is_outlier := abs(inliers - inliers.mean())
                > 3 * inliers.std(ddof=1) + 0.001
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        yield company, passes, len(inliers), len(prices) - len(
            inliers
        ), inliers.mean(), inliers.min(), inliers.max()


def expected_price_tiers(prices, max_passes=20):
    prices = np.array(
        sorted(price for price in prices if price is not None and price > 0)
    )
    if not len(prices):
        return []
    log_prices, assignments = np.log(prices), None
    centers = np.array(
        [
            log_prices[math.ceil(len(log_prices) * (2 * tier - 1) / 10) - 1]
            for tier in range(1, 6)
        ]
    )
    for _ in range(max_passes):
        assignments = abs(log_prices[:, None] - centers).argmin(axis=1)
        for tier in set(assignments):
            centers[tier] = statistics.mean(log_prices[assignments == tier].tolist())
    clusters = {int(tier): prices[assignments == tier] for tier in set(assignments)}
    return [
        (tier + 1, len(values), math.exp(centers[tier]), values.min(), values.max())
        for tier, values in clusters.items()
    ]


def expected_connected_components(listings):
    labels = {
        row["laptop_id"]: row["laptop_id"]
        for row in listings
        if row["laptop_id"] is not None
    }
    ids_by_name = defaultdict(set)
    for row in listings:
        name = tuple(plain.fold(row[field] or "") for field in ("company", "product"))
        if all(name) and row["laptop_id"] is not None:
            ids_by_name[name].add(row["laptop_id"])
    while unconverged := [
        ids for ids in ids_by_name.values() if len({labels[node] for node in ids}) > 1
    ]:
        for ids in unconverged:
            labels |= dict.fromkeys(ids, min(labels[node] for node in ids))
    sizes = Counter(labels.values())
    return [(laptop_id, label, sizes[label]) for laptop_id, label in labels.items()]


def assert_least_squares_fit(effects, listings):
    """Assert that the multiplicative fit is optimal: log residuals sum to zero for every brand and operating system."""
    pairs = group_prices_by(
        [row for row in listings if (row["price"] or 0) > 0], "company", "opsys"
    )
    assert_same_rows(
        [row[:4] for row in effects],
        [
            (*pair, len(prices), statistics.geometric_mean(prices))
            for pair, prices in pairs.items()
        ],
    )
    residuals = Counter()
    sizes = Counter()
    factors = {}
    for (
        company,
        opsys,
        count,
        geometric_mean,
        brand_factor,
        opsys_factor,
        fitted,
    ) in effects:
        assert fitted == pytest.approx(brand_factor * opsys_factor, rel=1e-12)
        for level, factor in [
            (("brand", company), brand_factor),
            (("system", opsys), opsys_factor),
        ]:
            assert factors.setdefault(level, factor) == factor > 0
            residuals[level] += count * math.log(geometric_mean / fitted)
            sizes[level] += count
    assert all(abs(residuals[level]) < 1e-8 * size for level, size in sizes.items())


def test_clipped_prices(spark, snapshot):
    assert_same_rows(
        clipped_brand_prices(spark, snapshot),
        expected_clipped_stats(read_listing_rows(snapshot)),
    )


def test_clipping_is_unchanged_when_brand_exceeds_max_prices_per_row(spark):
    skewed_prices = [*range(100, 140), 1e3, 1e5, 1e15, -1]
    brands = {
        "large": skewed_prices,
        None: [*range(30), 500],
        "level": range(30),
        "small": [5] * 20 + [90],
        "one": [7],
    }
    listings = [
        {"company": name, "price": float(price)}
        for name, prices in brands.items()
        for price in prices
    ]
    for limit in (10, 1000):
        result_df = clip_brand_prices(
            make_dataframe(spark, listings, "company string, price double"),
            max_prices_per_row=limit,
        )
        assert_same_rows(result_df, expected_clipped_stats(listings))


def test_price_tiers(spark, snapshot):
    assert_same_rows(
        price_tiers(spark, snapshot),
        expected_price_tiers(row["price"] for row in read_listing_rows(snapshot)),
    )


@pytest.mark.parametrize(
    ("prices", "max_passes"),
    [
        ([599.99] * 7, 20),
        ([0.3] * 91 + [2.0, 900.0], 20),
        ([1.5**n + n for n in range(60)] + [9.0] * 50, 2),
    ],
    ids=["one-price", "equal-centers", "stopped-early"],
)
def test_price_tiers_edge_cases(spark, prices, max_passes):
    listings_df = make_dataframe(spark, zip(prices), "price double")
    assert_same_rows(
        split_into_tiers(listings_df, max_passes=max_passes),
        expected_price_tiers(prices, max_passes),
    )


def test_model_groups(spark, snapshot):
    assert_same_rows(
        same_model_groups(spark, snapshot),
        expected_connected_components(read_listing_rows(snapshot)),
    )


def test_model_groups_handle_long_chain_and_hot_key(spark):
    chain = [(n, "Acme ", f"P{n + offset}") for n in range(1, 301) for offset in (0, 1)]
    same_name = [(-n, "ACME", "Same") for n in range(1, 20_001)]
    unlinked = [
        (1000, "Other", "P1"),
        (1001, "Acme", " "),
        (1002, "Acme", " "),
        (None, "Acme", "P1"),
    ]
    groups_df = group_models(
        make_dataframe(
            spark,
            chain + same_name + unlinked,
            "laptop_id bigint, company string, product string",
        )
    )
    expected = {
        (1, 300): 300,
        (-20_000, 20_000): 20_000,
        (1000, 1): 1,
        (1001, 1): 1,
        (1002, 1): 1,
    }
    assert Counter(row[1:] for row in rows(groups_df)) == expected


def test_price_effects(spark, snapshot):
    assert_least_squares_fit(
        rows(brand_opsys_price_effects(spark, snapshot)), read_listing_rows(snapshot)
    )


@pytest.mark.parametrize(
    "shape", ["one-pair", "one-price", "islands", "chain", "many-brands"]
)
def test_price_effects_edge_cases(spark, shape):
    rng = random.Random(shape)
    pairs = {
        "one-pair": [(0, 0)],
        "one-price": [(0, 0), (0, 1), (1, 1)],
        "islands": [(0, 0), (1, 1), (2, 2), (2, 3), (3, 2), (3, 3)],
        "chain": [(n, n + offset) for n in range(60) for offset in (0, 1)],
        "many-brands": [(n, rng.randrange(5)) for n in range(5000) for _ in range(2)],
    }[shape]
    listings = [
        {
            "company": str(brand),
            "opsys": str(opsys),
            "price": 7.0 if shape == "one-price" else rng.uniform(1, 3000),
        }
        for brand, opsys in pairs
        for _ in range(rng.choice([1, 1, 30]))
    ]
    effects_df = price_effects(
        make_dataframe(spark, listings, "company string, opsys string, price double")
    )
    assert_least_squares_fit(rows(effects_df), listings)


def test_price_effects_when_opsys_count_exceeds_joint_solve_limit(spark):
    rng = random.Random(8)
    listings = [
        {"company": brand, "opsys": opsys, "price": rng.uniform(1, 3000)}
        for brand in ("a", "", None)
        for opsys in ("x", "y", "", None)
        for _ in range(rng.randrange(20, 25))
    ]
    listings_df = make_dataframe(
        spark, listings, "company string, opsys string, price double"
    )
    assert_least_squares_fit(
        rows(price_effects(listings_df, joint_systems=2)), listings
    )
    with pytest.raises(ArithmeticError, match="After 1 passes"):
        price_effects(listings_df, joint_systems=2, max_passes=1)


def test_medians_are_exact_for_arbitrary_doubles(spark):
    rng = random.Random(6)
    groups = {
        None: [1.0],
        "even": [1.0, 2.0, 1e300, -1e300],
        "around-zero": [-0.0, 0.0, 5e-324, -5e-324, -1e-9],
        "one-bucket": [100 + rng.random() * 1e-6 for _ in range(1000)],
        "ties": [float(rng.randrange(-3, 4)) for _ in range(1001)],
    }
    listings_df = make_dataframe(
        spark,
        [(key, price) for key, prices in groups.items() for price in prices],
        "key string, price double",
    )
    actual = dict(rows(compute_medians(price_histogram(listings_df, ["key"]), ["key"])))
    assert actual == {key: statistics.median(prices) for key, prices in groups.items()}


@pytest.mark.parametrize("name", ["generated", "odd"])
def test_slicing_hot_keys_preserves_price_periods(spark, snapshots, name):
    periods_df = price_periods(
        read_listings(spark, snapshots[name]), max_unsliced_rows=35
    )
    assert_same_rows(periods_df, run_duckdb_query(snapshots[name], PRICE_HISTORY_SQL))
