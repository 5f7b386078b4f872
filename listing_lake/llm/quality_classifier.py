"""Linear quality classifier over hashed features, trained on weak labels derived from the corpus."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from listing_lake.llm.batches import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    rechunk_batches,
    configure_workers,
)
from listing_lake.llm.columns import select_texts, sanitize_text
from listing_lake.llm.logistic import fit_logistic, sigmoid
from listing_lake.llm.text_traits import TextFeatures
from listing_lake.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    apply_labeling_functions,
    count_vote_patterns,
    fit_label_model,
)

MIN_QUALITY = 0.5
DIMENSIONS = 512
MAX_TRAINING_DOCUMENTS = 10_000

_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class QualityScorer:
    """A fitted classifier's `weights` and `intercept`, and the label model (`labels`) used to train it."""

    weights: np.ndarray
    intercept: float
    labels: LabelModel

    def quality(self, text: Column) -> Column:
        """Return the probability that a non-null text is high quality. Text without words scores 0."""

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batch_scores = [
                self._score(TextFeatures(batch["text"]))
                for batch in rechunk_batches([pa.record_batch({"text": texts})])
            ]
            return pa.array(np.concatenate([[], *batch_scores]))

        return score(text)

    def _score(self, text_features: TextFeatures) -> np.ndarray:
        return sigmoid(
            text_features.hashed_features(len(self.weights)) @ self.weights
            + self.intercept
        ) * (text_features.lengths > 0)


def fit_quality_scorer(
    documents: DataFrame,
    labeling_functions: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
    dimensions: int = DIMENSIONS,
    training_documents: int = MAX_TRAINING_DOCUMENTS,
) -> QualityScorer:
    """Estimate labeling function accuracies on all documents, then fit the scorer to the posterior labels.

    Training uses at most `training_documents` rows, sampled by the hash of `doc_id`. Texts without words are
    excluded from both steps.
    """
    texts = select_texts(documents).filter(col("text").rlike(r"\S"))
    votes, counts = count_vote_patterns(texts, labeling_functions)
    label_model = fit_label_model(votes, counts)

    def featurize_and_label(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            text_features = TextFeatures(batch["text"])
            features = text_features.hashed_features(dimensions)
            feature_bytes = unflatten_bytes(
                features, np.arange(len(features) + 1) * features[0].nbytes
            ).cast(pa.binary())
            soft_labels = label_model.posterior(
                apply_labeling_functions(text_features, labeling_functions)
            )
            yield pa.record_batch(
                {"draw": batch["draw"], "good": soft_labels, "features": feature_bytes}
            )

    sample_key = pmod(xxhash64("doc_id"), lit(max(int(counts.sum()), 1)))
    sampled = texts.withColumn("draw", sample_key).filter(
        col("draw") < training_documents
    )
    labeled = map_batches(
        sampled, featurize_and_label, "draw long, good double, features binary"
    )
    training_set = (
        labeled.orderBy("draw", "features").limit(training_documents).toArrow()
    )
    features = (
        flatten_bytes(training_set["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, dimensions // 2 * 2)
    )
    weights, intercept = fit_logistic(
        features,
        training_set["good"].to_numpy(),
        np.ones(len(features)),
        _RIDGE_PENALTY,
    )
    return QualityScorer(weights, intercept, label_model)


def score_documents(
    documents: DataFrame,
    scorer: QualityScorer | None = None,
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Return `doc_id`, a `quality` score in [0, 1] and a `kept` flag (`quality >= min_quality`) for each row.

    If no `scorer` is given, one is fitted on `documents`. Text that is null or has no words scores 0, and long
    texts are scored in full. Rows with a duplicate or null `doc_id` are scored independently. Other columns are
    ignored, and empty input yields empty output.
    """
    scored = documents.select(
        "doc_id", _quality_score(documents, scorer).alias("quality")
    )
    return scored.withColumn("kept", col("quality") >= min_quality)


def drop_low_quality(
    documents: DataFrame,
    scorer: QualityScorer | None = None,
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Filter to the rows that `score_documents` flags as `kept`, preserving all columns. No text is shuffled."""
    return documents.filter(_quality_score(documents, scorer) >= min_quality)


def _quality_score(documents: DataFrame, scorer: QualityScorer | None) -> Column:
    configure_workers(documents.sparkSession)
    return (scorer or fit_quality_scorer(documents)).quality(sanitize_text())
