"""Tests for tokenization against the reference tokenizer, and packing via round trips and against best-fit decreasing."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from listing_lake.llm.genetic import Island
from listing_lake.llm.packing import (
    SearchConfig,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from listing_lake.llm.queries import packing_report
from listing_lake.llm.tokens import DEFAULT_TOKENIZER, ByteLevelEncoder, encoder_for
from tests.frames import assert_same_rows, make_dataframe, rows
from tests.llm.corpora import (
    make_documents_df,
    generate_fuzz_texts,
    generate_prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "a",
    "word",
    "é",
    "'s",
    "1",
    ".",
    "\u2003",
    "\xa0",
    "\x1c",
    "日",
    "<|endoftext|>",
]


def definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_contiguous_packing(placements, capacity: int) -> int:
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total <= capacity
    return len(sequences)


def generate_triplet_lengths(rng: random.Random, num_bins: int) -> list[int]:
    """Generate lengths that exactly fill `num_bins` bins of size 1000, three per bin, a hard case for best-fit packing."""
    first_lengths = [rng.randint(380, 490) for _ in range(num_bins)]
    second_lengths = [rng.randint(250, (1000 - first) // 2) for first in first_lengths]
    return [
        *first_lengths,
        *second_lengths,
        *(
            1000 - first - second
            for first, second in zip(first_lengths, second_lengths)
        ),
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = encoder_for(definition(name))
    tokenizer = Tokenizer.from_str(definition(name))
    rng = random.Random(7)
    for _ in range(150):
        texts = generate_fuzz_texts(rng, TEXT_FRAGMENTS, rng.randint(1, 40), most=9)
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    "added", [[], ["a.a", "?x"]], ids=["plain", "added-tokens-with-punctuation"]
)
def test_splitting_before_punctuation_preserves_token_ids(added):
    tokenizer = Tokenizer.from_str(definition())
    rng = random.Random(13)
    tokenizer.add_tokens(added)
    texts = generate_fuzz_texts(rng, [*TEXT_FRAGMENTS, *".,;:!?'xare"], 5000, most=12)
    ids, offsets = ByteLevelEncoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("memory_bytes", [0, 300, 5000])
def test_cache_eviction_preserves_token_ids(ids_of, memory_bytes):
    encoder = ByteLevelEncoder(definition(), memory_bytes)
    rng = random.Random(11)
    for text in [
        "",
        *generate_fuzz_texts(rng, TEXT_FRAGMENTS, 300, most=60),
        "x" * 10_000,
        "",
    ]:
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1]


def test_full_cache_evicts_entries_for_words_from_new_language(monkeypatch):
    encoder = ByteLevelEncoder(definition(), 5000)
    cache_misses = []
    encoder.encode(pa.array([generate_prose(random.Random(12), 5000)]))
    encode_words = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda words: cache_misses.append(len(words)) or encode_words(words),
    )
    for text in ("drei neue Wörter", "deux mots", "drei neue Wörter"):
        encoder.encode(pa.array([text]))
    assert cache_misses == [3, 2, 0]


def test_splits_only_long_documents_with_remainder_in_first_piece(spark, ids_of):
    rng = random.Random(8)
    texts = [
        None,
        "",
        *(" a" * count for count in (1022, 1023, 1024, 2047, 2048)),
        generate_prose(rng, 40_000),
    ]
    texts += [generate_prose(rng, rng.randrange(500)) for _ in range(200)]
    records = [*enumerate(texts), (3, "again"), (3, "again"), (None, "no id")]
    expected = []
    for doc_id, text in records:
        ids = np.array(ids_of(text), "<u4")
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))

    report = packing_report(
        with_conflicting_columns(make_documents_df(spark, records))
    ).toArrow()
    assert_same_rows(
        report.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    num_sequences = assert_contiguous_packing(
        rows(report.select(["sequence_id", "offset", "length"])), 1024
    )
    assert num_sequences <= 1.03 * sum(row[3] for row in expected) / 1024


def test_documents_round_trip_through_assembled_sequences(spark, ids_of):
    texts = [generate_prose(random.Random(length), length) for length in range(30)]
    sequences = rows(
        assemble_sequences(
            pack_documents(make_documents_df(spark, texts), capacity=128)
        )
    )
    unpacked = [
        (doc_id, piece.tolist())
        for _, ids, doc_ids, offsets in sequences
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        )
    ]
    assert sorted(unpacked) == list(enumerate(map(ids_of, texts)))


def test_island_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_triplet_lengths(random.Random(9), 80)
    pieces_df = with_conflicting_columns(
        make_dataframe(
            spark, [(length, -1) for length in lengths], "length int, offset int"
        )
    )
    results = [
        pack_pieces(
            pieces_df, 1000, SearchConfig(shard_pieces=130, children=250)
        ).toArrow()
        for _ in range(2)
    ]
    (greedy_packing,) = Island(
        np.array(lengths), 1000, np.random.default_rng(0)
    ).founders(1)

    assert (
        80
        <= assert_contiguous_packing(
            rows(results[0].select(["sequence_id", "offset", "length"])), 1000
        )
        < greedy_packing.max() + 1
    )
    assert_same_rows(
        results[0].select(["length", "piece_id"]),
        [(length, "piece_id") for length in lengths],
    )
    assert_same_rows(*results)


def test_default_search_beats_best_fit_on_full_adversarial_shard(spark):
    lengths = generate_triplet_lengths(
        random.Random(9), SearchConfig().shard_pieces // 3
    )
    packed_df = pack_pieces(
        make_dataframe(spark, [(length,) for length in lengths], "length int"), 1000
    )
    (greedy_packing,) = Island(
        np.array(lengths), 1000, np.random.default_rng(0)
    ).founders(1)
    assert (
        assert_contiguous_packing(
            rows(packed_df.select("sequence_id", "offset", "length")), 1000
        )
        <= greedy_packing.max() + 1 - 30
    )


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [
        ([1], 1),
        ([500] * 4, 2),
        ([400] * 9, 5),
        ([800] * 6 + [300] * 6, 8),
        (generate_triplet_lengths(random.Random(9), 80), 80),
    ],
)
def test_lower_bound_matches_known_optimal_packings(lengths, fewest):
    assert (
        Island(np.array(lengths), 1000, np.random.default_rng(0)).fewest_bins()
        == fewest
    )


def test_crossover_assigns_each_item_once_within_bin_capacity():
    rng = np.random.default_rng(10)
    for count in (1, 2, 7, 200):
        island = Island(rng.integers(1, 101, count), 100, rng)
        receiver, donor = island.founders(2)
        for _ in range(100):
            receiver, donor = island.crossover(receiver, donor), receiver
            bin_loads = np.bincount(receiver, island.lengths)
            assert 0 < bin_loads.min() and bin_loads.max() <= 100


def test_empty_input_returns_no_rows(spark):
    assert packing_report(make_documents_df(spark, [])).isEmpty()
