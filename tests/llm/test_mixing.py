"""Tests for data mixing against hand-computed token budgets and a reference that fully sorts each leaf."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from listing_lake.llm.mixing import (
    MixConfig,
    compute_leaf_budgets,
    mix_documents,
    build_mix_schedule,
)
from tests.frames import assert_same_rows, make_dataframe, rows
from tests.llm.corpora import make_documents_df, with_conflicting_columns

TOKEN_COUNT_SCHEMA = "lang string, source string, n_tokens long"
AVAILABLE_TOKENS = [
    ("en", "novels", 100),
    ("en", "poems", 1000),
    ("de", "novels", 50),
    ("en", "crawl", 5000),
    (None, None, 5000),
]
RECIPE = MixConfig(
    domains={"novels": "books", "poems": "books"},
    weights={"domain": {"books": 1, "web": 1}, "lang": {"en": 3, "de": 1}},
)


@pytest.mark.parametrize(
    ("changes", "budgets"),
    [
        ({"total_tokens": 320}, [60, 60, 40, 120, 40]),
        ({"total_tokens": 1600}, [100, 650, 50, 600, 200]),
        ({"total_tokens": 3950}, [100, 1000, 50, 2100, 700]),
        ({"total_tokens": 1600, "max_epochs": 2}, [200, 500, 100, 600, 200]),
        ({"corpus_share": 9.0, "max_epochs": 2}, [200, 2000, 100, 10_000, 10_000]),
        (
            {"total_tokens": 1150, "weights": {"source": {"poems": 0}}},
            [100, 0, 50, 500, 500],
        ),
        ({"weights": {"domain": {"books": 0, "web": 0}}}, [0, 0, 0, 0, 0]),
    ],
    ids=[
        "enough",
        "siblings-first",
        "then-ancestors",
        "epochs",
        "too-little",
        "left-out",
        "nothing-wanted",
    ],
)
def test_token_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, changes, budgets
):
    result_df = compute_leaf_budgets(
        make_dataframe(spark, AVAILABLE_TOKENS, TOKEN_COUNT_SCHEMA),
        replace(RECIPE, **changes),
    )
    expected = [(*leaf, budget) for leaf, budget in zip(AVAILABLE_TOKENS, budgets)]
    assert_same_rows(result_df.select("lang", "source", "tokens", "budget"), expected)


def test_selects_shortest_epoch_ordered_prefix_meeting_each_leaf_budget(spark):
    rng = random.Random(11)
    leaves = rng.choices(
        [leaf[:2] for leaf in AVAILABLE_TOKENS], [1, 3, 1, 20, 5], k=900
    )
    records = [
        (doc_id, " a" * rng.randrange(40), *leaf) for doc_id, leaf in enumerate(leaves)
    ]
    records += [
        records[0],
        (None, " a", "en", "crawl"),
        (-1, None, "de", "novels"),
        (-2, " a" * 3000, "en", "crawl"),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, records))
    config = replace(RECIPE, max_epochs=3, seed=4)

    token_counts_df = documents_df.select(
        "doc_id", "lang", "source", expr("nvl(n_chars, 0) div 2 + 1").alias("n_tokens")
    )
    epochs_df = token_counts_df.withColumn("epoch", explode(lit([0, 1, 2]))).withColumn(
        "draw", config.draw(col("epoch"))
    )
    remaining_budgets = {
        (row.lang, row.source): row.budget
        for row in compute_leaf_budgets(token_counts_df, config).collect()
    }
    samples_by_sort_key, expected = defaultdict(list), []
    for row in epochs_df.orderBy("epoch", "draw").collect():
        samples_by_sort_key[(row.lang, row.source), row.epoch, row.draw].append(
            (row.doc_id, row.epoch, row.n_tokens)
        )
    for (leaf, _, _), samples in samples_by_sort_key.items():
        expected += samples if remaining_budgets[leaf] > 0 else []
        remaining_budgets[leaf] -= sum(tokens for _, _, tokens in samples)

    assert {epoch for _, epoch, _ in expected} == {0, 1, 2} and len(
        {sample[0] for sample in expected}
    ) < 900
    assert_same_rows(
        build_mix_schedule(documents_df, config).select("doc_id", "epoch", "n_tokens"),
        expected,
    )
    mixed_df = mix_documents(documents_df.repartition(5), config)
    assert mixed_df.dtypes == documents_df.dtypes
    assert Counter(rows(mixed_df.select("doc_id", "epoch"))) == Counter(
        (sample[0], "epoch") for sample in expected
    )


def test_sampling_order_differs_by_seed_and_epoch(spark):
    documents_df = spark.range(50).toDF("doc_id")
    ordered_dfs = [
        documents_df.orderBy(MixConfig(seed=seed).draw(lit(epoch)))
        for seed, epoch in [(0, 0), (0, 1), (1, 0)]
    ]
    assert len({tuple(rows(df)) for df in ordered_dfs}) == 3


def test_empty_input_returns_no_rows(spark):
    assert build_mix_schedule(make_documents_df(spark, []), MixConfig()).isEmpty()


@pytest.mark.parametrize(
    "changes",
    [{"weights": {"host": {}}}, {"weights": {"lang": {"en": -1}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_config(changes):
    with pytest.raises(ValueError):
        MixConfig(**changes)
