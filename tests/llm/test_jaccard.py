"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest

from listing_lake.llm import set_tiles
from listing_lake.llm.jaccard import (
    JaccardJoin,
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.frames import assert_same_rows, make_dataframe
from tests.llm.corpora import (
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def brute_force_clusters(records, width=5, percent=80):
    def get_shingles(text):
        words = split_words(
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = [get_shingles(text) for _, text in records]
    components = [{index} for index in range(len(records))]
    link_counts = [0] * len(records)
    for a, b in combinations(
        [
            index
            for index, row in enumerate(records)
            if row[0] is not None and shingles[index]
        ],
        2,
    ):
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    return [
        (
            doc_id,
            len(shingles[index]),
            min(records[member][0] for member in components[index]),
            link_counts[index],
        )
        for index, (doc_id, _) in enumerate(records)
    ]


@pytest.fixture(scope="module")
def tangled():
    """Return edit trees, chains and dense clusters of near-duplicates around the threshold, many sharing a passage."""
    rng = random.Random(5)
    shared_passage = generate_prose(rng, 30)

    def mutate(text):
        words = text.split()
        index = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        return " ".join(
            words[:index]
            + generate_prose(rng, rng.randrange(3)).split()
            + words[index + rng.randrange(2) :]
        )

    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        "two  words",
        "two\twords",
        "a b c d e",
        "a b c d",
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "la " * 5,
        "la " * 50,
        "x\xa0y",
        "x y",
    ]
    for length in (6, 9, 14, 25, 45, 60, 90, 300):
        for _ in range(3):
            variants = [
                generate_prose(rng, length) + rng.choice(["", f" {shared_passage}"])
            ]
            for _ in range(8):
                variants.append(mutate(rng.choice(variants)))
            texts += variants
    chain_words = generate_prose(rng, 200).split()
    cluster_text = generate_prose(rng, 70)
    long_text = generate_prose(rng, 60_000)
    texts += [" ".join(chain_words[start : start + 40]) for start in range(0, 150, 3)]
    texts += (
        [mutate(cluster_text) for _ in range(90)]
        + [shared_passage] * 40
        + [long_text, mutate(long_text)]
    )
    records = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *records,
        records[30],
        (records[31][0], "the same id with another text"),
        (None, shared_passage),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(boundary=0, block_load=12_000),
        JaccardJoin(boundary=40, block_load=25_000),
        JaccardJoin(width=2, percent=55, boundary=100),
    ],
    ids=["by-cost", "only-lists", "both-kinds", "other-threshold"],
)
def test_components_and_link_counts_match_brute_force(spark, tangled, join):
    result_df = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, tangled)), join
    )
    assert_same_rows(result_df, brute_force_clusters(tangled, join.width, join.percent))


def test_components_match_brute_force_without_link_counting(spark, tangled):
    result_df = find_near_duplicates(
        make_documents_df(spark, tangled),
        JaccardJoin(block_load=4000, count_links=False),
    )
    assert_same_rows(
        result_df, [(*row[:3], None) for row in brute_force_clusters(tangled)]
    )


def test_near_identical_documents_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def spy_tile_links(tiles, percent, original=set_tiles._tile_links):
        tile_counts.append(tiles.count())
        return original(tiles, percent)

    text = generate_prose(random.Random(7), 100)
    tile_counts = []
    monkeypatch.setattr(set_tiles, "_tile_links", spy_tile_links)
    result_df = find_near_duplicates(
        make_documents_df(spark, [f"{text} {suffix}" for suffix in range(5000)])
    )
    assert_same_rows(
        result_df.groupBy("component_id", "n_links").count(), [(0, 4999, 5000)]
    )
    assert tile_counts == [0]


def test_size_boundary_is_where_posting_lists_become_cheaper_than_subsets(spark):
    def compute_boundary(*set_stats):
        records = [
            (size, list(range(size // 5 + 2)), entries) for size, entries in set_stats
        ]
        return choose_size_boundary(
            make_dataframe(
                spark, records, "n_shingles long, prefix array<long>, list_entries long"
            ),
            80,
        )

    assert compute_boundary() == compute_boundary((10, 4), (100, 22), (1000, 202)) == 0
    assert 10 <= compute_boundary((10, 5000), (100, 22), (1000, 202)) < 100
    assert 100 <= compute_boundary((10, 5000), (100, 5000), (1000, 5000)) < 1000


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_prose(random.Random(6), 80)
    records = [
        (3, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (2, text.upper()),
        (4, ""),
        (5, None),
        (None, text),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*records, (6, "other")])
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "rows"),
        [(doc_id, "rows") for doc_id in (1, 4, 5, 6, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_rejects_threshold_too_low_for_subset_join():
    with pytest.raises(ValueError, match="above 50"):
        JaccardJoin(percent=50)
