"""Word-level features for a batch of texts, used by the quality labelling functions and the quality classifier."""

from enum import IntFlag, auto
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listing_lake.llm.batches import run_starts
from listing_lake.llm.words import extend_hashes, split_words


class WordFeature(IntFlag):
    PLAIN = auto()
    SHOUTED = auto()
    SYMBOL = auto()
    PUNCTUATION_RUN = auto()
    SENTENCE_END = auto()
    STUTTER = auto()
    PAIR_SEEN = auto()


_WORD_SHAPE_PATTERNS = {
    WordFeature.PLAIN: r"^[\p{Ps}\p{Pi}\x22'¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*[\p{Pe}\p{Pf}\x22]?[.,;:!?]?[\p{Pf}\x22]?$",
    WordFeature.SHOUTED: r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    WordFeature.SYMBOL: r"[#*$%&|<>{}~^\\]",
    WordFeature.PUNCTUATION_RUN: r"[!?]{2}|[\pP\pS]{3}",
    WordFeature.SENTENCE_END: r"[\p{Ll}\p{Lo}][.!?]$",
}


class TextFeatures:
    """`WordFeature` flags for each word: its shape, and whether it repeats the previous word or an earlier bigram."""

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts)
        self.lengths = np.diff(self._words.bounds)
        self._owners = np.repeat(np.arange(len(texts)), self.lengths)

        shape_flags = np.zeros(len(self._words.vocabulary), np.uint8)
        for feature, pattern in _WORD_SHAPE_PATTERNS.items():
            shape_flags[
                np.asarray(pc.match_substring_regex(self._words.vocabulary, pattern))
            ] |= feature.value
        codes = self._words.codes.astype(np.uint64) + np.uint64(1)
        self._traits = shape_flags[self._words.codes]
        self._traits[codes == self._previous(codes)] |= WordFeature.STUTTER.value
        self._traits[
            self._seen_before(
                extend_hashes(codes << np.uint64(32), self._previous(codes))
            )
        ] |= WordFeature.PAIR_SEEN.value

    def share(
        self, required: WordFeature, lacking: WordFeature = WordFeature(0)
    ) -> np.ndarray:
        """Return the fraction of each text's words that have all `required` flags and none of the `lacking` flags."""
        matching_bins = (
            np.arange(self._histograms.shape[1]) & (required | lacking).value
            == required.value
        )
        return self._histograms[:, matching_bins].sum(axis=1) / np.maximum(
            self.lengths, 1
        )

    def hashed_features(self, dimensions: int) -> np.ndarray:
        """Return one vector per text with the square-root frequencies of its hashed words and flag bigrams.

        Each group uses half of the dimensions. The square root gives each half unit L2 norm regardless of text length.
        """
        n_bins = dimensions // 2
        flags = self._traits.astype(np.uint64)
        flag_bigrams = extend_hashes(extend_hashes(flags, flags), self._previous(flags))
        counts = [
            self._tally((hashes % n_bins).astype(np.int64), n_bins)
            for hashes in (self._words.hashes(), flag_bigrams)
        ]
        return np.sqrt(
            np.hstack(counts) / np.maximum(self.lengths, 1)[:, None], dtype=np.float32
        )

    @cached_property
    def _histograms(self) -> np.ndarray:
        return self._tally(self._traits, 2 ** len(WordFeature))

    def _tally(self, values: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            self._owners * n_bins + values, minlength=len(self.lengths) * n_bins
        ).reshape(-1, n_bins)

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous word's value, or 0 at the start of a text."""
        shifted = np.roll(values, 1)
        shifted[self._words.bounds[:-1][self.lengths > 0]] = 0
        return shifted

    def _seen_before(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions whose hash occurs earlier in the same text."""
        # Pack the position into the low bits so that a plain sort orders equal hashes by position.
        n_bits = np.uint64(len(hashes).bit_length())
        sorted_keys = np.sort(
            hashes >> n_bits << n_bits | np.arange(len(hashes), dtype=np.uint64)
        )
        positions = (sorted_keys ^ (sorted_keys >> n_bits << n_bits)).astype(np.int64)
        return positions[
            ~run_starts(sorted_keys >> n_bits) & ~run_starts(self._owners[positions])
        ]
