"""Tokenize full texts, producing exactly the token ids defined by a `tokenizers` file."""

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from listing_lake.llm.batches import (
    Batches,
    as_list,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    rechunk_batches,
)
from listing_lake.llm.columns import sanitize_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

# Per-worker memory budget for the cache of recently seen words.
_MEMORY_BYTES = 8 * 1024 * 1024
_OFFSET_BYTES = 8
_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 16

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PUNCTUATION = b".,;:!?"


class Encoder:
    """Encodes batches of texts with any tokenizer."""

    def __init__(self, definition: str):
        # Spark allocates one core per task, so disable the tokenizer's own parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the non-null `texts` and the offsets of each text."""
        ids, offsets = array("I"), [0]
        strings = as_list(texts.cast(pa.large_string()))
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            chunk = strings[start : start + _STRINGS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.frombuffer(ids, np.uint32), np.array(offsets)


class ByteLevelEncoder(Encoder):
    """Produces the same ids as `Encoder` several times faster by tokenizing only uncached words.

    A byte-level tokenizer never merges across the start of a whitespace run, across the last space before
    a word, or from a letter into punctuation. Splitting texts and concatenating words is safe at these boundaries.
    """

    def __init__(self, definition: str, max_cache_bytes: int = _MEMORY_BYTES):
        super().__init__(definition)
        self._memory_bytes = max_cache_bytes
        added = {
            idx: token.content.encode()
            for idx, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        # Regular vocabulary tokens use one character per byte, so their length equals their size in bytes.
        id_to_token = {
            idx: token for token, idx in self._tokenizer.get_vocab().items()
        } | added
        self._token_bytes = np.array(
            [len(id_to_token.get(idx, "")) for idx in range(max(id_to_token) + 1)]
        )
        byte_values = np.arange(256)
        ambiguous_lead_bytes = _UNICODE_SPACE_LEAD_BYTES + [
            token[0] for token in added.values()
        ]
        self._starts_word = (byte_values > ord(" ")) & ~np.isin(
            byte_values, ambiguous_lead_bytes
        )
        self._ends_word = (byte_values > ord(" ")) & (byte_values < 128)
        self._is_letter = np.isin(byte_values, list(ascii_letters.encode()))
        self._is_punctuation = np.isin(
            byte_values, list(set(_PUNCTUATION).difference(*added.values()))
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    @staticmethod
    def suits(definition: str) -> bool:
        config = json.loads(definition)
        splitter = config.get("pre_tokenizer") or {}
        is_plain = splitter.get("use_regex", True) and not (
            splitter.get("add_prefix_space") or config.get("normalizer")
        )
        consumes_whitespace = any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        )
        if splitter.get("type") != "ByteLevel" or not is_plain or consumes_whitespace:
            return False
        return all(
            character in config["model"]["vocab"] for character in ByteLevel.alphabet()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._seams(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_BYTES,
        )

    def _seams(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions in `data` that are guaranteed token boundaries."""
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        before_newline = np.flatnonzero(data[1:] == ord("\n"))
        is_boundary[before_newline + 1] = self._ends_word[data[before_newline]]
        before_punctuation = np.flatnonzero(self._is_punctuation[data[1:]])
        is_boundary[before_punctuation + 1] = self._is_letter[data[before_punctuation]]
        # Exclude the last byte of each string, since the byte after it belongs to the next string.
        is_boundary[offsets - 1] = False
        return is_boundary

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `words` as bytes, encoding only cache misses."""
        matches = pc.index_in(self._known_words, words)
        hits = matches.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        ids = pa.concat_arrays(
            [
                self._known_ids.filter(matches.is_valid()),
                self._encode_words(words.take(misses)),
            ]
        )
        ids = ids.take(np.argsort(np.append(hits, misses)))
        self._remember(words, ids, matches.is_null())
        return ids

    def _remember(self, words: pa.Array, ids: pa.Array, unused_mask: pa.Array) -> None:
        """Move `words` to the front of the LRU cache and evict the oldest entries that exceed the memory budget."""
        words = pa.concat_arrays([words, self._known_words.filter(unused_mask)])
        ids = pa.concat_arrays([ids, self._known_ids.filter(unused_mask)])
        cum_bytes = (
            flatten_bytes(words)[1]
            + flatten_bytes(ids)[1]
            + 2 * _OFFSET_BYTES * np.arange(len(words) + 1)
        )
        num_retained = cum_bytes.searchsorted(self._memory_bytes, side="right") - 1
        self._known_words, self._known_ids = words[:num_retained], ids[:num_retained]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        split_mask = ~self._seams(data, offsets)[offsets]
        split_mask[::_WORDS_PER_STRING] = True
        ids, _ = super().encode(unflatten_bytes(data, offsets[split_mask]))
        return unflatten_bytes(
            ids,
            ID_BYTES
            * np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right"),
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition. Each worker caches it across tasks."""
    return (
        ByteLevelEncoder(definition)
        if ByteLevelEncoder.suits(definition)
        else Encoder(definition)
    )


def map_tokens(
    texts: DataFrame,
    transform_batch: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize `texts` and call `transform_batch(batch, ids, offsets)` on each batch to produce rows of `schema`.

    `tokenizer_file` defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. It is broadcast, so executors need no copy.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = texts.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            yield transform_batch(
                batch, *encoder_for(definition.value).encode(batch["text"])
            )
        # Workers are reused across tasks, and the Arrow memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    return map_batches(texts, encode_partition, schema)


def count_tokens(
    documents: DataFrame, keep_cols: list[str], tokenizer_file: str | None = None
) -> DataFrame:
    """Return `keep_cols` and the token count `n_tokens` for each row. A null text has zero tokens."""

    def add_token_counts(
        batch: pa.RecordBatch, _: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        return batch.select(keep_cols).append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )

    texts = documents.select(*keep_cols, sanitize_text().alias("text"))
    return map_tokens(
        texts,
        add_token_counts,
        f"{texts.select(keep_cols).schema.toDDL()}, n_tokens long",
        tokenizer_file,
    )
