"""Tests for exact-result queries on a generated corpus, using the brute-force references from the operator tests."""

import pytest

from listing_lake.llm import queries
from tests.frames import assert_same_rows
from tests.llm import (
    test_jaccard,
    test_pii,
    test_quality_rules,
    test_secret_scan,
    test_top_k,
)
from tests.snapshots import table_rows


@pytest.fixture(scope="module")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(corpus):
    return [(row["doc_id"], row["text"]) for row in table_rows(corpus, "documents")]


def test_secret_spans(spark, corpus, texts):
    assert_same_rows(
        queries.secret_spans(spark, corpus),
        [test_secret_scan.expected_report(*row) for row in texts],
    )


def test_near_duplicate_groups(spark, corpus, texts):
    assert_same_rows(
        queries.near_duplicate_groups(spark, corpus),
        test_jaccard.brute_force_clusters(texts),
    )


def test_pii_spans(spark, corpus, texts):
    assert_same_rows(
        queries.pii_spans(spark, corpus),
        [test_pii.expected_report(*row) for row in texts],
    )


def test_quality_rules_reject_more_junk_than_base_rules_without_extra_false_positives(
    spark, corpus, texts
):
    actual = queries.quality_rule_results(spark, corpus).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [test_quality_rules.expected_counts(*row) for row in texts],
    )
    outlier_ids = {row.doc_id for row in actual if not row.kept and not row.base_failed}
    assert {
        row["quality"]
        for row in table_rows(corpus, "labels")
        if row["doc_id"] in outlier_ids
    } == {0}


def test_nearest_vectors(spark, corpus):
    embeddings = [
        (row["vec_id"], row["embedding"]) for row in table_rows(corpus, "embeddings")
    ]
    assert_same_rows(
        queries.nearest_vectors(spark, corpus),
        test_top_k.brute_force_top_k(embeddings, k=5, every=50),
    )
