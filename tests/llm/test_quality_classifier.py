"""Tests for the label model on votes with known accuracies, and the scorer on held-out texts. All junk is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from listing_lake.llm.corpus import read_documents
from listing_lake.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_scorer,
    score_documents,
)
from listing_lake.llm.text_traits import TextFeatures, WordFeature
from listing_lake.llm.weak_labels import ABSTAIN, fit_label_model
from tests.frames import assert_same_rows, rows
from tests.llm.corpora import (
    JUNK_TRANSFORMS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.snapshots import table_rows


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)
    texts = [generate_prose(rng, rng.randint(15, 300)) for _ in range(count)]
    return [
        (
            (text, True)
            if rng.random() < 0.8
            else (rng.choice(list(JUNK_TRANSFORMS.values()))(text), False)
        )
        for text in texts
    ]


@pytest.fixture(scope="module")
def scorer(spark):
    texts = [text for text, _ in generate_labelled_texts(16, 1500)]
    return fit_quality_scorer(make_documents_df(spark, texts), training_documents=600)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(17)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.8])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, 5)) < 0.3,
        ABSTAIN,
        true_labels == (rng.random((50_000, 5)) < accuracies),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_features_do_not_leak_between_adjacent_texts():
    features = TextFeatures(
        pa.array(["a b a b", "b b", "", "a b", "LOUD!! x# End. über"])
    )
    assert features.share(WordFeature.PAIR_SEEN).tolist() == [0.25, 0, 0, 0, 0]
    assert features.share(WordFeature.STUTTER).tolist() == [0, 0.5, 0, 0, 0]
    assert features.share(WordFeature.PLAIN, lacking=WordFeature.STUTTER).tolist() == [
        1,
        0.5,
        0,
        1,
        0.5,
    ]
    assert (
        features.hashed_features(64)[3]
        == TextFeatures(pa.array(["a b"])).hashed_features(64)[0]
    ).all()


def test_classifies_held_out_documents(spark, scorer):
    texts, labels = zip(*generate_labelled_texts(18, 400))
    assert_same_rows(
        score_documents(make_documents_df(spark, texts), scorer).drop("quality"),
        enumerate(labels),
    )


def test_weakly_supervised_predictions_match_ground_truth(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    predictions = dict(
        rows(score_documents(read_documents(spark, corpus_dir)).drop("quality"))
    )
    is_correct = [
        predictions[row["doc_id"]] == row["quality"]
        for row in table_rows(corpus_dir, "labels")
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_filter_handles_edge_case_rows_and_preserves_columns(spark, scorer):
    clean_text = generate_prose(random.Random(19), 60)
    text_with_junk_suffix = (
        clean_text
        + " "
        + JUNK_TRANSFORMS["symbols"](generate_prose(random.Random(20), 100_000))
    )
    records = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, clean_text),
        (4, clean_text),
        (None, clean_text, None, None),
        (5, text_with_junk_suffix),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, records))
    filtered_df = drop_low_quality(documents_df, scorer)
    assert filtered_df.dtypes == documents_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "quality"),
        [(4, "quality"), (4, "quality"), (None, "quality")],
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no-rows", "no-words"])
def test_scoring_handles_empty_training_data(spark, texts):
    assert_same_rows(
        score_documents(make_documents_df(spark, texts)),
        [(n, 0.0, False) for n in range(len(texts))],
    )


def test_clean_corpus_retains_all_documents(spark):
    texts = [text for text, is_clean in generate_labelled_texts(21, 200) if is_clean]
    assert drop_low_quality(make_documents_df(spark, texts)).count() == len(texts)
