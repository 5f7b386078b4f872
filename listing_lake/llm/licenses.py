"""Sentence-based license detection (German, Manabe and Inoue, ASE 2010).

Each text is reduced to a sequence of legal sentence IDs, which is then matched against the rules.
An unknown legal sentence breaks the sequence, so a license with an added clause is not mistaken for the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    concat,
    concat_ws,
    exists,
    flatten,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from listing_lake.functions.binding import let
from listing_lake.llm.columns import sanitize_text
from listing_lake.llm.license_rules import (
    RESERVED,
    DEFAULT_RULE_SET,
    TERMS,
    LicenseRule,
    LicenseRuleSet,
)

UNKNOWN = "unknown"

# Notices are hard-wrapped, so split only on terminal punctuation (except in "v.") or on a line without words.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[^\n\p{L}\p{N}]*+\n"


def find_licenses(
    documents: DataFrame, rule_set: LicenseRuleSet = DEFAULT_RULE_SET
) -> DataFrame:
    """Return `doc_id`, the detected `licenses` in rule order, `terms` and `sentences` for each row.

    `terms` holds the most restrictive terms among the detected licenses. "All rights reserved" applies only if
    no license is granted. `sentences` holds the sentence IDs used for matching. Requires no shuffle.

    Null, empty or unlicensed text yields empty `licenses` and null `terms`. Long texts are scanned in full, and
    repeated licenses are deduplicated. Rows with a duplicate or null `doc_id` are processed independently.
    Other columns are ignored, and empty input yields empty output.
    """

    def build_result(sentence_ids: Column, matched: Column) -> Column:
        granted = F.filter(matched, lambda rule: rule["terms"] != RESERVED)
        applicable = when(size(granted) > 0, granted).otherwise(matched)
        terms = F.filter(
            lit(list(TERMS)), lambda terms: array_contains(applicable["terms"], terms)
        )
        return struct(
            array_distinct(applicable["license"]).alias("licenses"),
            try_element_at(terms, lit(-1)).alias("terms"),
            sentence_ids.alias("sentences"),
        )

    def detect(sentence_ids: Column) -> Column:
        return let(
            match_rules(sentence_ids, rule_set),
            lambda matched: build_result(sentence_ids, matched),
        )

    return documents.select(
        "doc_id",
        inline(array(let(classify_sentences(sanitize_text(), rule_set), detect))),
    )


def normalised(sentence: Column) -> Column:
    """Strip punctuation, comment markers and line breaks from a lowercase sentence and map "licence" to "license"."""
    words = regexp_extract_all(sentence, lit(r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"), 0)
    return replace(concat_ws(" ", words), lit("licenc"), lit("licens"))


def classify_sentences(text: Column, rule_set: LicenseRuleSet) -> Column:
    """Return the IDs of the legal sentences in `text`, in order. A sentence gets one ID per matching pattern."""

    def has_keyword(lower_text: Column) -> Column:
        return exists(
            lit(list(rule_set.keywords)), lambda keyword: lower_text.contains(keyword)
        )

    def classify_sentence(sentence: Column) -> Column:
        matches = [
            struct(
                regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("at"),
                lit(name).alias("name"),
            )
            for name, pattern in rule_set.sentences.items()
        ]
        known_ids = sort_array(
            F.filter(array(*matches), lambda match: match["at"] > 0)
        )["name"]
        fallback = when(sentence.rlike(rule_set.legal), lit([UNKNOWN])).otherwise(
            array()
        )
        return let(known_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback))

    def classify_text(lower_text: Column) -> Column:
        sentences = F.filter(split(lower_text, _SENTENCE_END), has_keyword)
        sentence_ids = flatten(
            transform(transform(sentences, normalised), classify_sentence)
        )
        return when(has_keyword(lower_text), sentence_ids).otherwise(array())

    return let(lower(text), classify_text)


def match_rules(sentence_ids: Column, rule_set: LicenseRuleSet) -> Column:
    """Return the `license` and `terms` of each matching rule. Matched IDs are consumed and hidden from later rules."""

    def to_struct(rule: LicenseRule) -> Column:
        patterns = (
            f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
            for name in rule.sequence.split()
        )
        fields = {
            "license": rule.license,
            "terms": rule.terms,
            "pattern": "".join(patterns),
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(acc["left"], rule["pattern"], lit("<>"))
        updated = struct(
            remaining.alias("left"), array_append(acc["matched"], rule).alias("matched")
        )
        return when(regexp_like(acc["left"], rule["pattern"]), updated).otherwise(acc)

    rules = array(*map(to_struct, rule_set.rules))
    no_matches = F.slice(rules, 1, 0)
    sequence = concat(lit("<"), concat_ws("><", sentence_ids), lit(">"))
    matched = aggregate(
        rules, struct(sequence.alias("left"), no_matches.alias("matched")), apply_rule
    )["matched"]
    return when(exists(sentence_ids, lambda name: name != UNKNOWN), matched).otherwise(
        no_matches
    )
