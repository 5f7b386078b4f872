"""Detect credentials in documents by prefiltering with a trigram index and verifying with each rule's regex."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    length,
    regexp_extract,
    struct,
    transform,
    when,
)

from listing_lake.functions.binding import let
from listing_lake.llm import trigrams
from listing_lake.llm.columns import select_texts, unique_column_name
from listing_lake.llm.spans import to_span, sort_by_start, mask_documents, find_matches
from listing_lake.sources.scratch import materialize_lookup_table


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a match of `pattern` is a secret if capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def spans(self, text: Column) -> Column:
        matches = find_matches(text, self.pattern)
        if self.min_length:
            matches = F.filter(
                matches,
                lambda match: length(self._secret(match["value"])) >= self.min_length,
            )
        return transform(matches, lambda match: to_span(self.kind, match))

    def _secret(self, value: Column) -> Column:
        return regexp_extract(value, self.pattern, self.group) if self.group else value


# Credential assignments, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"(?i)bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id` and the secret `spans` for each row, sorted by start offset and then by rule order.

    A rule runs only on documents that match its trigram query; a rule with no required trigrams runs on all.
    `index` may be stored `trigrams.build_postings` output for these documents. Otherwise the required posting
    lists are built here.

    Null or empty text has no spans; long text is not truncated. Rows with a duplicate or null `doc_id` each get
    their own result. Other columns are ignored; empty input gives empty output.
    """
    with_candidates = _with_candidate_rules(
        select_texts(documents), "candidate", rules, index
    )
    spans = let(
        col("text"), lambda text: _match_candidate_rules(text, col("candidate"), rules)
    )
    return with_candidates.select("doc_id", sort_by_start(spans).alias("spans"))


def mask_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace each span from `find_secrets` with a placeholder like `[JWT]`, preserving all rows and columns."""
    temp_col = unique_column_name(documents, "candidate")
    annotated = _with_candidate_rules(documents, temp_col, rules, None)
    return mask_documents(
        annotated, lambda text: _match_candidate_rules(text, col(temp_col), rules)
    ).drop(temp_col)


def _build_index_queries(rules: Sequence[SecretRule]) -> dict[str, trigrams.Query]:
    """Return trigram queries for the rules that can use the index, keyed by position in `rules`."""
    queries = {
        str(i): trigrams.derive_query(rule.pattern) for i, rule in enumerate(rules)
    }
    return {
        rule_id: query
        for rule_id, query in queries.items()
        if query != trigrams.MATCH_ALL
    }


def _with_candidate_rules(
    documents: DataFrame,
    output_col: str,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
) -> DataFrame:
    queries = _build_index_queries(rules)
    if index is None:
        index = trigrams.build_postings(
            select_texts(documents), trigrams.collect_vocabulary(queries.values())
        )
    candidates = trigrams.find_candidates(index, queries).select(
        struct("doc_id", "names").alias(output_col)
    )
    join_condition = col("doc_id").eqNullSafe(col(output_col)["doc_id"])
    return documents.join(
        materialize_lookup_table(candidates, "secret-candidates"),
        join_condition,
        "left",
    )


def _match_candidate_rules(
    text: Column, candidate: Column, rules: Sequence[SecretRule]
) -> Column:
    index_queries = _build_index_queries(rules)

    def match_rule(rule_id: str, rule: SecretRule) -> Column:
        if rule_id not in index_queries:
            return rule.spans(text)
        return when(
            array_contains(candidate["names"], rule_id), rule.spans(text)
        ).otherwise(array())

    return concat(*(match_rule(str(i), rule) for i, rule in enumerate(rules)))
