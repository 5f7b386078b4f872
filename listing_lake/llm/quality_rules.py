"""Document quality rules based on repetition counts and distance from per-language reference distributions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from listing_lake.functions.binding import let
from listing_lake.llm.columns import sanitize_text
from listing_lake.operators.joins import null_safe_join
from listing_lake.sources.scratch import materialize_lookup_table, materialize

REPEAT_WINDOW = 5

# Character classes for the histogram, which also has bins for whitespace, a-z, and a final catch-all.
_SYMBOLS = "#*$%&|<>"
_CHAR_CLASSES = (_SYMBOLS, r"\p{Lu}", r"\p{Ll}\p{Lo}\p{M}", r"\p{Nd}", ".,;:", "!?")
_SYMBOL_BIN = 2
_DIGIT_BIN = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A document fails the base checks if it has fewer than `min_words`, or over `max_repeat_percent` of its words in
    repeated n-grams. Otherwise its Jensen-Shannon distances (0 to 1) must be within the two distance thresholds.
    Small samples are noisy, so the thresholds are relaxed for short texts, and a distance is skipped below its
    minimum text length or for a language with fewer than `min_reference_documents`. Digits occur in runs, such as
    phone numbers, so the character threshold also tolerates up to `stray_digits` of them.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.18
    max_word_distance: float = 0.18
    min_chars_for_classes: int = 80
    min_words_for_common_words: int = 50
    common_words: int = 16
    min_reference_documents: int = 10
    stray_digits: int = 36


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, text counts, `base_failed`, `kept`, `class_distance` and `word_distance` for each row.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars` (code points in those words),
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in
    any 5-gram that occurs more than once).

    A language's common words are those with the highest document frequency. Its reference distributions are mean
    histograms computed in two passes: over the documents that pass the base checks, then over those that also
    pass against that first reference. A skipped distance is null and counts as passing.

    Null or empty text has no words and fails; long text is not truncated. Documents with a null `lang` share a
    character reference and have no word reference. Word frequency ties are broken by code point. Rows with a
    duplicate or null `doc_id` are counted separately. Other columns are ignored; empty input gives empty output.
    """
    texts = documents.select("doc_id", "lang", sanitize_text().alias("text"))
    vocabularies = materialize_lookup_table(
        common_words(texts, rules.common_words), "common-words"
    )
    profiles = materialize(
        _build_profiles(texts.join(vocabularies, "lang", "left"), rules),
        "text-profiles",
    )
    first_pass = _compare_to_reference(
        profiles, profiles.filter(~col("base_failed")), rules
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    second_pass = _compare_to_reference(profiles, first_pass.filter("kept"), rules)
    return second_pass.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def common_words(texts: DataFrame, count: int) -> DataFrame:
    """Return the `vocabulary` of each `lang`: its top `count` words by document frequency."""
    doc_words = texts.select("lang", explode(array_distinct(_words())).alias("word"))
    doc_frequencies = doc_words.groupBy("lang", "word").count()
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = doc_frequencies.withColumn("rank", rank).filter(col("rank") <= count)
    return top_words.groupBy("lang").agg(
        sort_array(collect_list("word")).alias("vocabulary")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def count_repeated_words(words: Column) -> Column:
    """Count the `words` covered by an n-gram that occurs more than once.

    Candidates are found by sorting integers that pack each n-gram's hash and offset. Only those are compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def collect_equal_pairs(ordered: Column) -> Column:
            duplicate_indices = F.filter(
                sequence(lit(0), size(ordered)), lambda i: equals_previous(ordered, i)
            )
            return flatten(
                transform(
                    duplicate_indices, lambda i: array(ordered[i - 1], ordered[i])
                )
            )

        def equals_previous(ordered: Column, i: Column) -> Column:
            return key(get(ordered, i)) == key(get(ordered, i - 1))

        return let(sort_array(entries), collect_equal_pairs)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    packed_hashes = transform(
        starts, lambda start: shiftleft(xxhash64(*ngram_at(start)), 32) + start
    )
    collisions = array_distinct(
        find_duplicates(packed_hashes, lambda entry: shiftright(entry, 32))
    )
    candidates = transform(
        collisions, lambda entry: pmod(entry, lit(2**32)).cast("int")
    )
    ngrams = transform(
        candidates,
        lambda i: struct(concat_ws(" ", *ngram_at(i)).alias("text"), i.alias("start")),
    )
    repeated_starts = sort_array(
        find_duplicates(ngrams, lambda entry: entry["text"])["start"]
    )
    return when(
        size(words) > REPEAT_WINDOW, let(repeated_starts, count_covered_words)
    ).otherwise(0)


def _words() -> Column:
    return regexp_extract_all("text", lit(r"\S+"), 0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _char_class_counts(text: Column, non_space: Column) -> Column:
    """Count characters per class. `non_space` is `text` without whitespace; dropping a-z first shortens later scans."""

    def count_classes(remainder: Column) -> Column:
        class_counts = [
            length(regexp_replace(remainder, f"[^{char_class}]+", ""))
            for char_class in _CHAR_CLASSES
        ]
        return array(
            length(text) - length(non_space),
            length(non_space) - length(remainder),
            *class_counts,
        )

    return let(regexp_replace(non_space, "[a-z]+", ""), count_classes)


def _word_counts(words: Column, vocabulary: Column, n_bins: int) -> Column:
    def count_positions(positions: Column) -> Column:
        return array(
            *(
                size(positions) - size(array_remove(positions, i + 1))
                for i in range(n_bins)
            )
        )

    positions = transform(
        words, lambda word: coalesce(array_position(vocabulary, word), lit(0))
    )
    return let(array_remove(positions, 0), count_positions)


def _to_distribution(counts_col: str, total_col: str) -> Column:
    """Normalize `counts_col` by `total_col`, appending a bin for the remainder."""
    remainder = aggregate(counts_col, col(total_col), lambda acc, count: acc - count)
    return transform(
        concat(counts_col, array(remainder)), lambda count: try_divide(count, total_col)
    )


def _build_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    text = col("text")

    def build_stats(words: Column, non_space: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        totals = {
            "n_chars": length(text),
            "n_words": size(words),
            "word_chars": length(non_space),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": count_repeated_words(words),
        }
        return struct(
            *(total.cast("long").alias(name) for name, total in totals.items()),
            _char_class_counts(text, non_space).alias("class_counts"),
            _word_counts(words, col("vocabulary"), rules.common_words).alias(
                "word_counts"
            ),
        )

    stats = let(
        _words(),
        lambda words: let(
            concat_ws("", words), lambda non_space: build_stats(words, non_space)
        ),
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    derived_columns = {
        "n_symbols": col("class_counts")[_SYMBOL_BIN].cast("long"),
        "n_digits": col("class_counts")[_DIGIT_BIN],
        "base_failed": too_short | too_repetitive,
        "class_shares": _to_distribution("class_counts", "n_chars"),
        "word_shares": _to_distribution("word_counts", "n_words"),
    }
    doc_stats = texts.select("doc_id", "lang", inline(array(stats)))
    return doc_stats.withColumns(derived_columns).drop("class_counts", "word_counts")


def _build_reference_profiles(baseline: DataFrame, rules: QualityRules) -> DataFrame:
    def mean(shares_col: str, n_bins: int) -> Column:
        return array(*(avg(col(shares_col)[i]) for i in range(n_bins))).alias(
            f"usual_{shares_col}"
        )

    means = baseline.groupBy("lang").agg(
        F.count("*").alias("size"),
        mean("class_shares", len(_CHAR_CLASSES) + 3),
        mean("word_shares", rules.common_words + 1),
    )
    return materialize_lookup_table(
        means.filter(col("size") >= rules.min_reference_documents).drop("size"),
        "language-references",
    )


def _compare_to_reference(
    profiles: DataFrame, baseline: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add both distances from the mean `baseline` profile of the same language, and the `kept` flag."""
    distances = {
        "class_distance": when(
            col("n_chars") >= rules.min_chars_for_classes,
            jensen_shannon_distance(col("class_shares"), col("usual_class_shares")),
        ),
        "word_distance": when(
            (col("n_words") >= rules.min_words_for_common_words)
            & col("lang").isNotNull(),
            jensen_shannon_distance(col("word_shares"), col("usual_word_shares")),
        ),
    }
    tolerated_chars = size("class_shares") + least("n_digits", lit(rules.stray_digits))
    is_class_outlier = _exceeds_threshold(
        "class_distance", rules.max_class_distance, tolerated_chars, "n_chars"
    )
    is_word_outlier = _exceeds_threshold(
        "word_distance", rules.max_word_distance, size("word_shares"), "n_words"
    )
    compared = null_safe_join(
        profiles, _build_reference_profiles(baseline, rules), ["lang"], "left"
    ).withColumns(distances)
    return compared.withColumn(
        "kept", ~(col("base_failed") | is_class_outlier | is_word_outlier)
    )


def _exceeds_threshold(
    distance_col: str, threshold: float, n_tolerated: Column, sample_size_col: str
) -> Column:
    """Check whether the distance exceeds `threshold` after allowing for sampling noise.

    Noise misplaces about one item per bin. Each tolerated item adds 1 / (2 * sample size) to the squared distance.
    """
    tolerance = try_divide(n_tolerated, 2 * col(sample_size_col))
    return coalesce(F.pow(distance_col, 2) > threshold**2 + tolerance, lit(False))
