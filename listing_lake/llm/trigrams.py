"""A trigram index for finding the candidate documents that a regular expression might match.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Both texts and patterns are
lowercased, so one index supports case-sensitive and case-insensitive patterns.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

from listing_lake.functions.binding import let

# A subpattern with more literal expansions than this is split into parts, giving a less selective query.
_MAX_EXPANSIONS = 24
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class Query:
    """A boolean query that requires all `trigrams` and at least one subquery from each OR group in `choices`."""

    trigrams: frozenset[str] = frozenset()
    choices: tuple[tuple["Query", ...], ...] = ()

    def __and__(self, other: "Query") -> "Query":
        return Query(self.trigrams | other.trigrams, self.choices + other.choices)

    def vocabulary(self) -> frozenset[str]:
        return self.trigrams.union(
            *(subquery.vocabulary() for group in self.choices for subquery in group)
        )

    def met_by(self, doc_trigrams: Column) -> Column:
        """Return whether the array column `doc_trigrams` satisfies the query."""
        required = [
            array_contains(doc_trigrams, trigram) for trigram in sorted(self.trigrams)
        ]
        or_clauses = [
            reduce(or_, (subquery.met_by(doc_trigrams) for subquery in group))
            for group in self.choices
        ]
        return reduce(and_, required + or_clauses, lit(True))


MATCH_ALL = Query()


def derive_query(pattern: str) -> Query:
    """Derive a query satisfied by every text that matches `pattern`, or `MATCH_ALL` if no trigram is required.

    The pattern is parsed by Python but executed by Java, so it must have the same semantics in both.
    """
    return _sequence_query(syntax.parse(pattern))


def build_postings(
    texts: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index, with one (trigram, doc_id) row per distinct trigram in each text.

    If `vocabulary` is given, only the posting lists of those trigrams are built, which is all a single scan needs.
    """

    def extract_trigrams(text: Column) -> Column:
        if vocabulary is None:
            return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...)).")))
        return F.filter(
            lit(sorted(vocabulary)).cast("array<string>"),
            lambda trigram: text.contains(trigram),
        )

    return texts.select(
        explode(let(lower("text"), extract_trigrams)).alias("trigram"), "doc_id"
    )


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `doc_id` in `index` that satisfies at least one query, with the `names` of those queries.

    Postings are grouped by document, so a very common trigram does not become a hot key.
    """
    postings = index.filter(
        col("trigram").isin(sorted(collect_vocabulary(queries.values())))
    )
    doc_trigrams = postings.groupBy("doc_id").agg(collect_set("trigram").alias("found"))
    matches = [
        when(query.met_by(col("found")), name) for name, query in queries.items()
    ]
    candidates = doc_trigrams.select(
        "doc_id", array_compact(array(*matches).cast("array<string>")).alias("names")
    )
    return candidates.filter(size("names") > 0)


def collect_vocabulary(queries: Iterable[Query]) -> frozenset[str]:
    return frozenset().union(*(query.vocabulary() for query in queries))


def _any_of(alternatives: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(alternatives))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else Query(choices=(alternatives,))


def _literals_query(literals: set[str]) -> Query:
    minimal_literals = [
        text
        for text in sorted(literals)
        if not any(other in text for other in literals - {text})
    ]
    return _any_of(
        Query(frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in minimal_literals
    )


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Greedily expand runs of `nodes` into small literal sets, and require the trigrams of one literal per run."""
    query, run_literals = MATCH_ALL, {""}
    for node in nodes:
        expansions = _expand_node(node)
        if extended := _concat_expansions([run_literals, expansions]):
            run_literals = extended
        else:
            query &= _literals_query(run_literals) & (
                MATCH_ALL if expansions else _node_query(node)
            )
            run_literals = expansions or {""}
    return query & _literals_query(run_literals)


def _node_query(node: tuple) -> Query:
    opcode, args = node
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, args[-1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEATS and args[0] > 0):
        return _sequence_query(args[-1])
    return MATCH_ALL


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings `node` can match, lowercased, or None if they are not a small set of ASCII literals."""
    opcode, args = node
    if opcode is syntax.LITERAL and args < 128:
        return {chr(args).lower()}
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode is syntax.IN:
        return _union_expansions(map(_expand_node, args))
    if opcode is syntax.SUBPATTERN:
        return _concat_expansions(map(_expand_node, args[-1]))
    if opcode is syntax.BRANCH:
        return _union_expansions(
            _concat_expansions(map(_expand_node, branch)) for branch in args[-1]
        )
    if opcode in _REPEATS and args[:2] == (0, 1):
        return _union_expansions(
            [{""}, _concat_expansions(map(_expand_node, args[-1]))]
        )
    return None


def _concat_expansions(parts: Iterable[set[str] | None]) -> set[str] | None:
    expansions = {""}
    for part in parts:
        if part is None or len(expansions) * len(part) > _MAX_EXPANSIONS:
            return None
        expansions = {prefix + suffix for prefix, suffix in product(expansions, part)}
    return expansions


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    return (
        None
        if None in alternatives
        else _concat_expansions([set().union(*alternatives)])
    )
