"""Tests for PII detection and masking against a Python regex reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from listing_lake.llm.pii import BASE_RECOGNIZERS, find_pii, mask_personal_data
from listing_lake.llm.queries import span_report
from tests.frames import assert_same_rows, rows
from tests.llm.corpora import (
    make_documents_df,
    generate_fuzz_texts,
    uses_python_udf,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *(
        "a",
        "x_y",
        "@",
        "@b.c",
        ".",
        "-",
        " ",
        "+",
        "+1 ",
        "(555)",
        "é",
        "😀",
        "\ufeff",
        "\n",
        " order ",
        " version ",
    ),
    *(
        "0",
        "7",
        "255",
        "256",
        "1.2",
        "10.0.0.1",
        "4111111111111111",
        "4111 1111 1111 1111",
        "555-0100",
        "0" * 12,
    ),
]


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def expected_report(doc_id, text):
    spans = expected_spans(text)
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = (sum(span[0] == kind for span in spans) for kind in PII_RULES)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_spans_match_regex_reference_including_null_and_duplicate_rows(spark):
    records = [
        *enumerate(
            [*generate_fuzz_texts(random.Random(3), TEXT_FRAGMENTS, 6000), None]
        ),
        (5, "a@b.c"),
        (5, "a@b.c"),
        (None, "1.1.1.1"),
    ]
    result_df = span_report(
        find_pii(
            with_conflicting_columns(make_documents_df(spark, records)),
            BASE_RECOGNIZERS,
        ),
        list(PII_RULES),
    )
    assert_same_rows(result_df, [expected_report(*row) for row in records])
    assert not uses_python_udf(result_df)


def test_masking_replaces_only_detected_spans(spark):
    def mask(text):
        parts, masked_end = [], 0
        for kind, start, end in sorted(expected_spans(text), key=lambda span: span[1]):
            parts += (
                [text[masked_end:start], f"[{kind.upper()}]"]
                if start >= masked_end
                else []
            )
            masked_end = max(masked_end, end)
        return "".join(parts) + text[masked_end:]

    texts = generate_fuzz_texts(random.Random(4), TEXT_FRAGMENTS, 3000)
    documents_df = with_conflicting_columns(make_documents_df(spark, [*texts, None]))
    masked_df = mask_personal_data(documents_df, BASE_RECOGNIZERS)
    expected = [
        (doc_id, mask(text), len(mask(text)), "spans")
        for doc_id, text in enumerate(texts)
    ]
    assert masked_df.dtypes == documents_df.dtypes and not uses_python_udf(masked_df)
    assert_same_rows(
        masked_df.select("doc_id", "text", "n_chars", "spans"),
        [*expected, (3000, None, None, "spans")],
    )


def test_checksums_validate_matches_and_context_adjusts_score(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "IBAN: DE89370400440532013000.": [("iban", 1.0)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "4111 1111 1111 1112": [],
        "Card 4111 1111 1111 1111": [("card", 1.0)],
        "invoice 4111 1111 1111 1111": [("card", 0.6)],
        "123-45-6789": [("ssn", 0.55)],
        "part 123-45-6789": [],
        "ssn 000-45-6789": [],
        "(202) 555-0100": [],
        "Téléphone: (202) 555-0100": [("local_phone", 0.65)],
        "202-555-0100 is my mobile": [("local_phone", 0.65)],
        "phone" + " far" * 10 + " 202-555-0100": [],
        "call +1 (202) 555-0100": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    actual = rows(find_pii(make_documents_df(spark, cases)).orderBy("doc_id"))
    assert [
        [(span["kind"], span["score"]) for span in spans] for _, spans in actual
    ] == list(cases.values())


def test_masking_handles_long_runs_and_many_spans(spark):
    texts = [
        "1 " * 300_000 + "x a@b.c",
        "a" * 600_000 + " a@b" + ".c" * 100_000,
        "7" * 600_000,
        "é a@b.c " * 50_000,
    ]
    masked_rows = rows(
        mask_personal_data(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .select("text")
    )
    expected = [
        "1 " * 300_000 + "x [EMAIL]",
        "a" * 600_000 + " [EMAIL]",
        texts[2],
        "é [EMAIL] " * 50_000,
    ]
    assert [text for (text,) in masked_rows] == expected


def test_empty_input_returns_no_rows(spark):
    assert find_pii(make_documents_df(spark, [])).isEmpty()
    assert mask_personal_data(make_documents_df(spark, [])).isEmpty()
