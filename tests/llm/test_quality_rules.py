"""Tests for quality rule metrics against a pure-Python reference, and for filtering of injected synthetic junk."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from listing_lake.llm.quality_rules import (
    apply_quality_rules,
    common_words,
    jensen_shannon_distance,
)
from tests.frames import assert_same_rows, make_dataframe, rows
from tests.llm.corpora import (
    JUNK_TRANSFORMS,
    make_documents_df,
    generate_fuzz_texts,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)


def expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference_including_edge_cases(spark):
    rng = random.Random(22)
    fragments = [
        "a ",
        "b ",
        "a b a ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x85",
        "#",
        "<|>",
        "😀",
        "É",
    ]
    threshold_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    # Use enough 5-grams to cause 32-bit hash collisions.
    long_text = " ".join(map(str, range(300_000))) + " 7 8 9 10 11 12"
    texts = [
        *generate_fuzz_texts(rng, fragments, 1500, most=40),
        None,
        "",
        threshold_text,
        threshold_text[:-3],
        long_text,
        "la " * 50_000,
    ]
    records = [
        *enumerate(texts),
        (1, "twice"),
        (1, "twice"),
        (None, "no id", None, None),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents_df(spark, records))
    )
    assert_same_rows(
        result_df.select(result_df.columns[:7]),
        [expected_counts(*row[:2]) for row in records],
    )
    assert result_df.filter(
        "kept IS NULL OR (kept AND base_failed)"
    ).isEmpty() and not uses_python_udf(result_df)


def test_rejects_language_outliers_unless_data_is_insufficient(spark):
    rng = random.Random(23)
    keywords = " ".join(
        word for word in generate_prose(rng, 900).split() if len(word) > 4
    )
    cases = [
        (generate_prose(rng, rng.randint(10, 900)), "en", True) for _ in range(200)
    ]
    cases += [
        (JUNK_TRANSFORMS[kind](generate_prose(rng, 400)), "en", False)
        for kind in ("symbols", "shouting", "menu")
    ]
    cases += [
        (keywords, "en", False),
        (keywords, "rare", True),
        (" ".join("0123456789#"), "en", True),
    ]
    cases += [
        (keywords, None, True),
        *((generate_prose(rng, 200), None, True) for _ in range(12)),
    ]
    records = [
        (doc_id, text, lang, "web") for doc_id, (text, lang, _) in enumerate(cases)
    ]
    result_df = apply_quality_rules(make_documents_df(spark, records)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, False, should_keep)
            for doc_id, (_, _, should_keep) in enumerate(cases)
        ],
    )


def test_rejects_short_junk_and_keeps_short_prose_with_some_numbers(spark):
    rng = random.Random(24)
    cases = [(generate_prose(rng, rng.randint(10, 300)), True) for _ in range(100)]
    # The junk text, phone number and card number are synthetic.
    cases += [
        (
            JUNK_TRANSFORMS["symbols"](generate_prose(rng, 10))
            + " "
            + generate_prose(rng, 5),
            False,
        )
    ]
    cases += [(generate_prose(rng, 10) + " +1 (555) 555-0100 4000000000000002", True)]
    cases += [(" ".join(str(rng.randrange(10**8)) for _ in range(15)), False)]
    result_df = apply_quality_rules(
        make_documents_df(spark, [text for text, _ in cases])
    )
    expected = [
        (doc_id, False, should_keep) for doc_id, (_, should_keep) in enumerate(cases)
    ]
    assert_same_rows(result_df.select("doc_id", "base_failed", "kept"), expected)


def test_common_words_uses_document_frequency_and_breaks_ties_by_code_point(spark):
    result_df = common_words(
        make_documents_df(spark, ["x x x x c b", "c b a", "c a"]), count=2
    )
    assert rows(result_df) == [("en", ["a", "c"])]


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
        ([1.0], None),
    ]
    distance = jensen_shannon_distance(col("p"), col("q"))
    actual = [
        value
        for (value,) in rows(
            make_dataframe(spark, pairs, "p array<double>, q array<double>").select(
                distance
            )
        )
    ]
    assert actual == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None])


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).isEmpty()
