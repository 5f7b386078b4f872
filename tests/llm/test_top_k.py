"""Test top-k search against a brute-force sort of all scores."""

import math
import random
from operator import mul

import pytest
from pyspark.sql.functions import col

from listing_lake.llm.top_k import MAX_SCORE, quantize, top_k
from tests.frames import assert_same_rows, make_dataframe
from tests.llm.corpora import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def clamp_to_int64(value: int) -> int:
    return max(-MAX_SCORE, min(value, MAX_SCORE))


def brute_force_top_k(embeddings, k: int, every: int):
    vectors = [
        (vec_id, [clamp_to_int64(math.floor(256 * x)) for x in vector])
        for vec_id, vector in embeddings
    ]
    for query_id, query in vectors:
        candidates = [
            (vec_id, candidate) for vec_id, candidate in vectors if vec_id != query_id
        ]
        scored = [
            (-clamp_to_int64(sum(map(mul, query, candidate))), vec_id)
            for vec_id, candidate in candidates
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scored)[:k] if query_id % every == 0 else [], start=1
        ):
            yield query_id, rank, vec_id, -score


def run_top_k(spark, embeddings, k: int, every: int, **options):
    vectors_df = quantize(
        with_conflicting_columns(
            make_dataframe(spark, embeddings, EMBEDDING_SCHEMA)
        ).repartition(4)
    )
    return top_k(
        vectors_df.filter(col("vec_id") % every == 0), vectors_df, k, **options
    )


@pytest.mark.parametrize(
    "spread", [0.01, 1.0, 1e6], ids=["mostly-ties", "ordinary", "beyond-exact-doubles"]
)
def test_results_are_exact_across_blocks_and_ties(spark, spread):
    rng = random.Random(24)
    embeddings = [
        (vec_id, [rng.uniform(-spread, spread) for _ in range(6)])
        for vec_id in range(-100, 200)
    ]
    embeddings += [(vec_id, [spread] * 6) for vec_id in range(400, 250, -1)]
    embeddings += [
        embeddings[0],
        embeddings[1],
        (500, [0.0] * 6),
        (510, []),
        (520, [spread] * 2),
        (530, [-spread] * 9),
    ]
    invalid_rows = [
        (600, None),
        (610, [None, 1.0]),
        (620, [math.nan]),
        (630, [-math.inf]),
        (None, [1.0]),
    ]
    assert_same_rows(
        run_top_k(spark, embeddings + invalid_rows, 5, 10, queries_per_block=30),
        brute_force_top_k(embeddings, 5, 10),
    )


def test_includes_large_magnitude_vectors(spark):
    rng = random.Random(25)
    embeddings = [
        (vec_id, [rng.uniform(-1, 1), rng.uniform(-1, 1)]) for vec_id in range(3)
    ]
    # These dot products cancel to zero, barely fit in int64, or overflow in either direction.
    embeddings += [
        (10, [1e12, 1e12]),
        (11, [1e12, -1e12]),
        (12, [-1e12, -1e12]),
        (13, [1e7]),
        (14, [1.4e7]),
        (15, [1e300]),
    ]
    assert_same_rows(
        run_top_k(spark, embeddings, 7, 1), brute_force_top_k(embeddings, 7, 1)
    )


def test_duplicate_queries_are_balanced_across_blocks(spark, monkeypatch):
    block_sizes = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda block: block_sizes.append(len(block.ids)) or broadcast(block),
    )
    embeddings = [(0, [0.01])] * 200 + [(1, [0.02]), (2, [-0.02])]
    assert_same_rows(
        run_top_k(spark, embeddings, 5, 10, queries_per_block=100),
        brute_force_top_k(embeddings, 5, 10),
    )
    assert sum(block_sizes) == 200 and max(block_sizes) < 130


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    embeddings = [(0, [1.0]), (1, [-1.0]), (2, [0.5])][:count]
    assert_same_rows(
        run_top_k(spark, embeddings, 5, 1), brute_force_top_k(embeddings, 5, 1)
    )
