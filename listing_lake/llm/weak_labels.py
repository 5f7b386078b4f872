"""Weak supervision for text quality: labeling functions (LFs) vote, and their agreement estimates their accuracy.

The label model follows Dawid and Skene (Applied Statistics, 1979). The heuristics assume prose in scripts
with space-delimited words.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from listing_lake.llm.batches import Batches, map_batches, rechunk_batches
from listing_lake.llm.logistic import sigmoid
from listing_lake.llm.text_traits import TextFeatures, WordFeature

BAD, GOOD, ABSTAIN = 0, 1, 2

LabelingFunction = Callable[[TextFeatures], np.ndarray]

_TOLERANCE = 1e-6

# Prior pseudo-counts, indexed by true class and vote. They assume each LF is more often right than wrong.
_PRIOR_VOTES = np.array([[1.0, 0.1, 1.0], [0.1, 1.0, 1.0]])


def _vote(
    traits: TextFeatures,
    bad: np.ndarray | bool = False,
    good: np.ndarray | bool = False,
) -> np.ndarray:
    """Convert the `bad` and `good` masks to votes. Texts under four words are too short to label `BAD`."""
    return np.select(
        [bad & (traits.lengths >= 4), good & (traits.lengths > 0)], [BAD, GOOD], ABSTAIN
    )


def _make_threshold_lf(feature: WordFeature, threshold: float) -> LabelingFunction:
    return lambda traits: _vote(traits, bad=traits.share(feature) > threshold)


def _lf_plain_word_ratio(traits: TextFeatures) -> np.ndarray:
    ratio = traits.share(WordFeature.PLAIN, lacking=WordFeature.STUTTER)
    return _vote(traits, bad=ratio <= 0.5, good=ratio >= 0.7)


def _lf_lexical_diversity(traits: TextFeatures) -> np.ndarray:
    ratio = traits.share(
        WordFeature.PLAIN, lacking=WordFeature.STUTTER | WordFeature.PAIR_SEEN
    )
    return _vote(traits, bad=ratio < 0.35, good=ratio > 0.55)


def _lf_sentence_density(traits: TextFeatures) -> np.ndarray:
    ratio = traits.share(
        WordFeature.PLAIN | WordFeature.SENTENCE_END,
        lacking=WordFeature.STUTTER | WordFeature.PAIR_SEEN,
    )
    return _vote(
        traits,
        bad=(ratio < 0.015) & (traits.lengths >= 70),
        good=(ratio > 0.035) & (ratio < 0.4),
    )


LABELING_FUNCTIONS: Mapping[str, LabelingFunction] = {
    "symbols": _make_threshold_lf(WordFeature.SYMBOL, 0.25),
    "shouting": _make_threshold_lf(WordFeature.SHOUTED, 0.5),
    "punctuation_runs": _make_threshold_lf(WordFeature.PUNCTUATION_RUN, 0.25),
    "stutter": _make_threshold_lf(WordFeature.STUTTER, 0.3),
    "repeated_pairs": _make_threshold_lf(WordFeature.PAIR_SEEN, 0.55),
    "plain_words": _lf_plain_word_ratio,
    "fresh_wording": _lf_lexical_diversity,
    "sentences": _lf_sentence_density,
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior `good_share` and the confusion matrices `vote_chances`, indexed by LF, true class and vote."""

    good_share: float
    vote_chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of `GOOD` for each row of `votes`."""
        log_ratios = np.log(self.vote_chances[:, GOOD] / self.vote_chances[:, BAD])
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds + log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labeling function, excluding abstentions."""
        joint = self.vote_chances[:, :, :ABSTAIN] * np.array(
            [[1 - self.good_share], [self.good_share]]
        )
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))


def apply_labeling_functions(
    traits: TextFeatures, lfs: Mapping[str, LabelingFunction]
) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labeling function."""
    return np.column_stack([lf(traits) for lf in lfs.values()]).astype(np.int8)


def count_vote_patterns(
    texts: DataFrame, lfs: Mapping[str, LabelingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns in `texts` and their counts. There are at most 3^len(lfs) patterns."""

    def count_patterns(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            votes, counts = np.unique(
                apply_labeling_functions(TextFeatures(batch["text"]), lfs),
                axis=0,
                return_counts=True,
            )
            yield pa.record_batch({"votes": list(votes), "count": counts})

    totals = sorted(
        map_batches(texts, count_patterns, "votes array<byte>, count long")
        .groupBy("votes")
        .sum("count")
        .collect()
    )
    votes = np.array([votes for votes, _ in totals], np.int8).reshape(-1, len(lfs))
    return votes, np.array([count for _, count in totals], np.int64)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximization, starting from the majority vote and stopping when the posteriors converge."""
    one_hot_votes = np.eye(3)[votes]
    posterior = sigmoid(
        2.0 * ((votes == GOOD).sum(axis=1) - (votes == BAD).sum(axis=1))
    )
    while True:
        weights = np.array([counts * (1 - posterior), counts * posterior])
        confusion = np.einsum("cp,plv->lcv", weights, one_hot_votes) + _PRIOR_VOTES
        model = LabelModel(
            (weights[GOOD].sum() + 1) / (counts.sum() + 2),
            confusion / confusion.sum(axis=2, keepdims=True),
        )
        posterior, prev_posterior = model.posterior(votes), posterior
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            return model
