"""Detect and mask PII using regex matching, checksum validation and context-based scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    forall,
    least,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    right,
    split,
    substr,
    transform,
    when,
)

from listing_lake.functions.binding import let
from listing_lake.llm.columns import sanitize_text
from listing_lake.llm.spans import to_span, mask_documents, find_matches

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum must be 0 mod 10."""
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    return (
        aggregate(
            weighted, lit(0), lambda total, n: total + when(n > 9, n - 9).otherwise(n)
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""
    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    numbers = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: when(length(digits).between(13, 19), passes_luhn(digits)),
    )


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    return let(
        replace(value, lit(" ")),
        lambda iban: length(iban).between(15, 34) & passes_mod_97(iban),
    )


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detects one type of PII.

    A `pattern` match that passes the `confirm` validator gets the base `score`. A nearby `support` word adds
    `CONTEXT_BOOST`, and a nearby `doubt` word subtracts `CONTEXT_PENALTY`. `needs` is a literal that every match
    contains, used as a prefilter to skip texts that cannot match.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    support: Sequence[str] = ()
    doubt: Sequence[str] = ()
    needs: str = ""

    def spans(self, text: Column) -> Column:
        matches = find_matches(text, self.pattern)
        if self.confirm:
            matches = F.filter(matches, lambda match: self.confirm(match["value"]))
        scored = transform(
            matches,
            lambda match: to_span(self.kind, match, self._score(match).alias("score")),
        )
        return when(text.contains(self.needs), scored).otherwise(array())

    def _score(self, match: Column) -> Column:
        window_size = lit(CONTEXT_CHARS)
        context = concat_ws(
            " ", right(match["before"], window_size), left(match["after"], window_size)
        )

        def context_contains(words: Sequence[str]) -> Column:
            return (
                context.rlike(rf"(?iuU)\b({'|'.join(words)})\b").cast("int")
                if words
                else lit(0)
            )

        return F.round(
            least(
                self.score
                + CONTEXT_BOOST * context_contains(self.support)
                - CONTEXT_PENALTY * context_contains(self.doubt),
                lit(1.0),
            ),
            2,
        )


_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_REFERENCE_NUMBER_WORDS = (
    "order",
    "invoice",
    "serial",
    "part",
    "sku",
    "isbn",
    "tracking",
)

# PII types identifiable by format alone, so context never lowers them below `MIN_SCORE`. Possessive quantifiers and
# lookbehinds do not affect the matches; they stop Java's regex engine from recursing into or rescanning long runs.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        support=("email", "mail", "contact", "courriel", "correo"),
        doubt=("ssh", "scp", "git"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        confirm=_is_ip,
        support=("ip", "address", "host", "client", "login"),
        doubt=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.8,
        confirm=_is_card,
        support=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "karte",
            "carte",
            "tarjeta",
        ),
        doubt=_REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        confirm=_is_phone,
        support=_PHONE_WORDS,
        doubt=_REFERENCE_NUMBER_WORDS,
        needs="+",
    ),
)

# PII types that resemble other identifiers. Context determines whether the lower-scoring ones reach the threshold.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        score=0.8,
        confirm=_is_iban,
        support=("iban", "account", "bank", "konto", "compte", "cuenta"),
        doubt=_REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.55,
        confirm=_is_ssn,
        support=("ssn", "social security", "taxpayer"),
        doubt=_REFERENCE_NUMBER_WORDS,
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}-[0-9]{4}(?![\w-])",
        score=0.3,
        support=_PHONE_WORDS,
        doubt=_REFERENCE_NUMBER_WORDS,
        needs="-",
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS


def detect_pii_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    candidates = concat(*(recognizer.spans(text) for recognizer in recognizers))
    return F.filter(candidates, lambda span: span["score"] >= min_score)


def find_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the scored PII `spans` for each row, ordered by recognizer and then by start offset.

    Matches of each type are leftmost and non-overlapping. A match that fails validation is dropped without trying
    a shorter one. Requires no shuffle. Null or empty text yields no spans, and long texts are scanned in full.
    Rows with a duplicate or null `doc_id` are processed independently. Other columns are ignored, and empty input
    yields empty output.
    """
    spans = let(
        sanitize_text(), lambda text: detect_pii_spans(text, recognizers, min_score)
    )
    return documents.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span detected by `find_pii` with a placeholder such as `[EMAIL]`, keeping all rows and columns.

    Null texts and texts without PII are unchanged. If `n_chars` is present, it is updated to the new length.
    """
    return mask_documents(
        documents, lambda text: detect_pii_spans(text, recognizers, min_score)
    )
