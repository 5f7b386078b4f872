"""Finding and replacing stretches of text with built-in expressions.

A span is a struct with `kind`, `start` and `end`, counted in code points from 0 with the end excluded.
The work stays close to linear in the length of a text, however many spans it has.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from listing_lake.functions.binding import let
from listing_lake.llm.columns import sanitize_text

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of non-negative integers, by doubling the reach in each of log n steps."""

    def widen(totals: Column, reach: Column) -> Column:
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - reach), lit(0))),
        )

    def scan(bound: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(bound), lit(1))).cast("int"))
        return aggregate(
            transform(steps, lambda step: F.pow(2, step).cast("int")), bound, widen
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match the empty string.

    Each has `start`, `end`, its `value`, and the text `before` and `after` it up to the neighbouring matches.
    """

    def place(found: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(found, lambda value, i: F.length(gaps[i]) + F.length(value)), add
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - F.length(found[i])).alias("start"),
                end.alias("end"),
                found[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def place_any(found: Column) -> Column:
        placed = let(split(text, pattern), lambda gaps: place(found, gaps))
        return when(size(found) > 0, placed).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), place_any)


def to_span(kind: str, match: Column, *more: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        *more
    )


def sort_by_start(spans: Column) -> Column:
    """Spans by their start. Those that start together keep their order."""
    keyed = transform(
        spans,
        lambda span, i: struct(
            span["start"].alias("start"), i.alias("i"), span.alias("span")
        ),
    )
    return sort_array(keyed)["span"]


def mask_spans(text: Column, spans: Column) -> Column:
    """`text` with a marker like `[EMAIL]` for each span. Overlapping spans share the marker of the first."""

    def rebuild(wide: Column, ordered: Column, reached: Column) -> Column:
        # Four bytes per code point make a cut cost its own length, not its distance from the start.
        def between(start: Column, end: Column) -> Column:
            piece = substring(wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), piece), "UTF-32")

        def up_to_marker(span: Column, i: Column) -> Column:
            covered = coalesce(get(reached, i - 1), lit(0))
            marker = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= covered,
                concat(between(covered, span["start"]), marker),
            )

        rest = between(array_max(reached), F.length(text))
        return concat(array_join(transform(ordered, up_to_marker), ""), rest)

    def mask(ordered: Column) -> Column:
        reach = prefix_scan(ordered["end"], greatest)
        rebuilt = let(
            encode(text, "UTF-32"),
            lambda wide: let(reach, lambda ends: rebuild(wide, ordered, ends)),
        )
        return when(size(ordered) > 0, rebuilt).otherwise(text)

    return let(sort_by_start(spans), mask)


def mask_documents(documents: DataFrame, find: Callable[[Column], Column]) -> DataFrame:
    """Mask what `find` sees in each `text`. A null text stays null, and `n_chars`, if there is one, follows."""
    text = when(
        col("text").isNotNull(),
        let(sanitize_text(), lambda whole: mask_spans(whole, find(whole))),
    )
    changed = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return changed
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", coalesce(length, "n_chars"))
