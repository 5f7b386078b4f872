"""Allow or block web pages by URL using rules, falling back to a trained model when no rule matches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    lit,
    regexp_extract,
    split,
    when,
)

from listing_lake.llm.columns import ascii_lower, sanitize_text
from listing_lake.llm.url_model import UrlModel, fit_url_model, score_urls

ALLOW, BLOCK = "allow", "block"

BLOCK_THRESHOLD = 0.5

# Keywords that indicate gambling, drug or adult spam when they appear as whole words in a hostname.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return `page_id`, `url`, the parsed `host` and `path`, and the longest matching `rule` with its `verdict`.

    Ties go to the earlier rule. If no rule matches, `rule` and `verdict` are null.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", "url", ascii_lower(host).alias("host"), path.alias("path")
    )
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))

    def get_first_match(attribute: str) -> Column:
        matches = (
            when(rule.fits(col("host"), col("path")), getattr(rule, attribute))
            for rule in longest_first
        )
        return coalesce(*matches, lit(None).cast("string"))

    return parsed.withColumns(
        {"rule": get_first_match("name"), "verdict": get_first_match("verdict")}
    )


def label_urls(
    rule_results: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Build training examples from `apply_url_rules` output, labelling a `url` `rejected` if its host has a spam word.

    Other URLs are labelled accepted, or dropped if a rule blocks them. A blanket rule against a section of the web
    carries no signal about the characters in a bad URL, and would train the model to reject similar-looking URLs.
    """
    is_spam = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(spam_words)).cast("array<string>")
    )
    return rule_results.filter(is_spam | ~col("verdict").eqNullSafe(BLOCK)).select(
        "url", is_spam.alias("rejected")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the model's `score` and `reject_chance` for each page.

    A page with no matching rule is blocked if its `reject_chance` is strictly greater than `block_threshold`.
    If `model` is not given, one is fitted on all pages using labels from `label_urls`.

    A URL that is null or lacks "://" has an empty host and path, and is classified by the model alone. Long URLs
    are not truncated, and rows are not deduplicated. Extra columns are ignored, and empty input produces empty output.
    """
    rule_results = apply_url_rules(pages, rules)
    model = model or fit_url_model(label_urls(rule_results))
    model_verdict = when(col("reject_chance") > block_threshold, BLOCK).otherwise(ALLOW)
    return (
        score_urls(rule_results, model)
        .withColumn("verdict", coalesce("verdict", model_verdict))
        .drop("url")
    )
