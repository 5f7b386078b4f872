"""Test secret scanning against Python's regular expressions. All credentials are synthetic."""

import hashlib
import random
import re

import pytest

from listing_lake.llm import trigrams
from listing_lake.llm.columns import select_texts
from listing_lake.llm.queries import span_report
from listing_lake.llm.secret_scan import (
    FORMAT_RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from tests.frames import assert_same_rows, rows
from tests.llm.corpora import (
    make_documents_df,
    generate_fuzz_texts,
    uses_python_udf,
    with_conflicting_columns,
)

SECRET_TYPES = ["assign", "access", "hex"]
TEXT_FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "passwd",
        "API_KEY",
        "apikey",
        "secret",
        "toKen",
        " = ",
        ":",
        "'",
        '"',
        " ",
        "\n",
    ),
    *(
        "AKIA",
        "QQQQ7777",
        "ZZZZZZ",
        "0123abcd",
        "deadbeef",
        "xyz/+_.-",
        "é",
        "😀",
        "İ",
        "ghp_" + "x" * 36,
    ),
]
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 20,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Bearer " + "x" * 24,
    "url_login": "://someone:made-up@",
}


def expected_report(doc_id, text):
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_rule = [
        [
            match
            for match in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
            if len(match[2]) >= 12
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16],
        *(list(re.finditer(rule.pattern, text, re.ASCII)) for rule in FORMAT_RULES),
    ]
    kinds = SECRET_TYPES + [rule.kind for rule in FORMAT_RULES]
    spans = sorted(
        (match.start(), rule_idx, match.end())
        for rule_idx, matches in enumerate(matches_by_rule)
        for match in matches
    )
    formatted_spans = [
        (rule_idx, f"{kinds[rule_idx]}:{start}:{end}") for start, rule_idx, end in spans
    ]
    digest = hashlib.sha256(
        ",".join(span for rule_idx, span in formatted_spans if rule_idx < 3).encode()
    ).hexdigest()
    return (
        doc_id,
        *map(len, matches_by_rule[:3]),
        digest,
        ",".join(span for _, span in formatted_spans),
    )


def test_spans_match_full_regex_scan(spark):
    long_text = "é token=abcdefghijklm " * 20_000 + "f" * 500_000
    texts = [
        *generate_fuzz_texts(random.Random(1), TEXT_FRAGMENTS, 3000),
        *SAMPLE_SECRETS.values(),
        None,
        "",
        long_text,
    ]
    input_rows = [
        *enumerate(texts),
        (7, "AKIA" + "Q" * 14),
        (7, "AKIA" + "Q" * 14),
        (None, "secret: 'abcdefghijkl'"),
    ]
    report_df = span_report(
        find_secrets(with_conflicting_columns(make_documents_df(spark, input_rows))),
        SECRET_TYPES,
    )
    assert_same_rows(report_df, [expected_report(*row) for row in input_rows])
    assert not uses_python_udf(report_df)


def test_detects_all_known_formats_with_prebuilt_index(spark):
    documents_df = make_documents_df(
        spark, [f"see {secret}!" for secret in SAMPLE_SECRETS.values()]
    )
    secrets_df = find_secrets(
        documents_df, index=trigrams.build_postings(select_texts(documents_df))
    )
    assert_same_rows(
        secrets_df.select("doc_id", "spans.kind"),
        [(doc_id, [kind]) for doc_id, kind in enumerate(SAMPLE_SECRETS)],
    )


@pytest.mark.parametrize(
    ("pattern", "vocabulary"),
    [
        ("AKIA[A-Z]+", "aki kia"),
        ("ab[cd]e", "abc abd bce bde"),
        ("(abc|xyz+w)+", ""),
        ("(abc|wxy.z)+", "abc wxy"),
        ("(abc)*d", ""),
        ("ab-?c", "abc ab- b-c"),
        ("[^a]bc", ""),
        ("[0-9a-f]{16,}", ""),
    ],
)
def test_derived_query_contains_only_required_trigrams(pattern, vocabulary):
    assert trigrams.derive_query(pattern).vocabulary() == set(vocabulary.split())


def test_candidates_contain_all_trigrams_of_at_least_one_alternative(spark):
    index_df = trigrams.build_postings(
        select_texts(make_documents_df(spark, ["ABCE", "abc bde", "abd.bde", "ab", ""]))
    )
    candidates_df = trigrams.find_candidates(
        index_df, {"rule": trigrams.derive_query("ab[cd]e")}
    )
    assert_same_rows(candidates_df, [(0, ["rule"]), (2, ["rule"])])


def test_derived_queries_have_no_false_negatives():
    def matches_query(query, text):
        choice_matches = (
            any(matches_query(option, text) for option in choice)
            for choice in query.choices
        )
        return all(trigram in text for trigram in query.trigrams) and all(
            choice_matches
        )

    rng = random.Random(2)
    atoms = [
        "a",
        "b",
        "ab",
        "C",
        "[ab]",
        "[^a]",
        ".",
        "(ab|ba|)",
        "(abc)+",
        "(bca)*",
        "c?",
        "a{2}",
        r"\b",
        "(?=a)",
    ]
    texts = generate_fuzz_texts(rng, ["a", "b", "c", "C", "abc", " "], 200)
    for pattern in generate_fuzz_texts(rng, atoms, 1500, most=7):
        query = trigrams.derive_query(pattern)
        assert all(
            matches_query(query, text.lower())
            for text in texts
            if re.search(pattern, text)
        ), pattern


def test_rules_without_trigrams_fall_back_to_full_scan(spark):
    secrets_df = find_secrets(
        make_documents_df(spark, ["pin 1234", "none"]), [SecretRule("pin", "[0-9]{4}")]
    )
    assert_same_rows(secrets_df.select("doc_id", "spans.start"), [(0, [4]), (1, [])])


def test_masking_merges_overlaps_and_keeps_all_columns(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, ["é token = 0123456789abcdef0 end", "clean", None])
    )
    masked_df = mask_secrets(documents_df)
    assert masked_df.columns == documents_df.columns
    assert rows(masked_df.orderBy("doc_id").select("text", "n_chars", "candidate")) == [
        ("é [ASSIGN] end", 14, "candidate"),
        ("clean", 5, "candidate"),
        (None, None, "candidate"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
