"""Split batches of texts into words as NumPy arrays, and compute 64-bit hashes of words and word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from listing_lake.llm.batches import as_list

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, as `codes` into `vocabulary`. Text i is `codes[bounds[i] : bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        vocab_bytes = as_list(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = words.offsets.to_numpy()
    empty_idx = np.flatnonzero(pc.binary_length(words.values).to_numpy() == 0)
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )


def extend_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the running hashes in `state`, each updated with the corresponding element of `values`."""
    state = (state + values + np.uint64(1)) * _HASH_MULTIPLIER
    return state ^ (state >> np.uint64(32))


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive values."""
    state = np.zeros(max(len(values) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        state = extend_hashes(state, values[offset : offset + len(state)])
    return state
