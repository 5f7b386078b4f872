"""Test URL rules on hand-written cases, and the model against reference counts and unseen hosts. URLs are synthetic."""

import math
import random
from collections import Counter
from string import ascii_lowercase, digits

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, xxhash64

from listing_lake.llm.queries import URL_RULES
from listing_lake.llm.url_model import MarkovConfig, fit_url_model, score_urls
from listing_lake.llm.urls import classify_urls
from tests.frames import assert_same_rows, make_dataframe, rows
from tests.llm.corpora import generate_prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
EXAMPLE_SCHEMA = "url string, rejected boolean"


def examples(
    rng: random.Random, count: int, separator: str = "-"
) -> list[tuple[str, bool]]:
    def random_host(is_spam: bool) -> str:
        spam_words = [
            rng.choice(["casino", "pills", "bets"]),
            rng.choice(["win", "free", "cheap", "best"]),
        ]
        return separator.join(
            rng.sample(spam_words, 2)
            if is_spam
            else generate_prose(rng, 2)[:-1].split()
        )

    labels = [rng.random() < 0.2 for _ in range(count)]
    return [
        (f"https://{random_host(is_spam)}.example.org/{rng.randrange(10**6)}", is_spam)
        for is_spam in labels
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.com/x?q=/en/#f": ("a.com", "/x", "com/", "allow"),
        "http://com/": ("com", "/", "com/", "allow"),
        "https://Blog.EXAMPLE.com/en/1": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/#top": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://É.net/fr/a://b\nc": ("É.net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://a.net/es/"
        + "x" * 700_000: ("a.net", "/es/" + "x" * 700_000, "net/es/", "block"),
        "http://a.com?x=/": ("a.com", "", None, "allow"),
        "http://a.com:80/": ("a.com:80", "/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    input_rows = [*enumerate(cases), (0, next(iter(cases))), (None, "")]
    classified_df = classify_urls(
        with_conflicting_columns(make_dataframe(spark, input_rows, PAGE_SCHEMA)),
        URL_RULES,
    )
    assert_same_rows(
        classified_df.drop("score", "reject_chance"),
        [(page_id, *cases[url]) for page_id, url in input_rows],
    )


def test_scores_match_smoothed_ngram_reference(spark):
    config = MarkovConfig(order=2)
    train_rows = [("abab", True), ("abc", False), ("Abé", False), ("bab", True)] * 2
    train_rows += [(f"a{i}", i > 5) for i in range(9)]
    train_df = make_dataframe(
        spark, [*train_rows, (None, True), ("ab", None)], EXAMPLE_SCHEMA
    )

    def extract_ngrams(url):
        padded = "\x02\x02" + url.replace("A", "a") + "\x03"
        return [
            [(padded[pos - length : pos], padded[pos]) for length in range(3)]
            for pos in range(2, len(padded))
        ]

    counts = Counter()
    for url, rejected in rows(train_df.dropna()):
        for context, symbol in sum(extract_ngrams(url), []):
            counts.update([(rejected, context), (rejected, context, symbol)])

    def log_prob(ngrams, rejected):
        prob = 1 / 256
        for context, symbol in ngrams:
            if counts[rejected, context] >= 2:
                prob = (counts[rejected, context, symbol] + 4 * prob) / (
                    counts[rejected, context] + 4
                )
        return math.log(prob)

    test_df = make_dataframe(
        spark, [(url,) for url in ("abab", "Abc", "", "zzé", "a7")], "url string"
    )
    for url, score, _ in rows(score_urls(test_df, fit_url_model(train_df, config))):
        log_ratios = [
            log_prob(ngrams, True) - log_prob(ngrams, False)
            for ngrams in extract_ngrams(url)
        ]
        assert score == pytest.approx(sum(log_ratios) / len(log_ratios))


def test_default_model_is_exact_above_one_million_distinct_ngrams(spark):
    rng = random.Random(16)
    train_rows = [
        (url + "".join(rng.choices(ascii_lowercase + digits, k=250)), is_spam)
        for url, is_spam in examples(rng, 2000)
    ]
    train_df = make_dataframe(spark, train_rows, EXAMPLE_SCHEMA).repartition(4)

    def extract_ngrams(url):
        padded = "\x02" * 5 + url.lower() + "\x03"
        return [
            [padded[pos - length : pos + 1] for length in range(6)]
            for pos in range(5, len(padded))
        ]

    ngram_counts = (Counter(), Counter())
    context_counts = (Counter(), Counter())
    for url, rejected in train_rows:
        url_ngrams = [ngram for ngrams in extract_ngrams(url) for ngram in ngrams]
        ngram_counts[rejected].update(url_ngrams)
        context_counts[rejected].update(ngram[:-1] for ngram in url_ngrams)
    assert len(ngram_counts[False].keys() | ngram_counts[True].keys()) > 2**20

    def log_prob(ngrams, rejected):
        prob = 1 / 256
        for ngram in ngrams:
            if (context_count := context_counts[rejected][ngram[:-1]]) >= 2:
                prob = (ngram_counts[rejected][ngram] + 4 * prob) / (context_count + 4)
        return math.log(prob)

    def expected_score(url):
        return sum(
            log_prob(ngrams, True) - log_prob(ngrams, False)
            for ngrams in extract_ngrams(url)
        ) / (len(url) + 1)

    test_rows = [
        *train_rows[:20],
        *examples(rng, 100, separator=""),
        ("https://😀.example.org/日本", False),
    ]
    scored_df = score_urls(
        make_dataframe(spark, test_rows, EXAMPLE_SCHEMA), fit_url_model(train_df)
    ).select("url", "score")
    assert dict(rows(scored_df)) == pytest.approx(
        {url: expected_score(url) for url, _ in test_rows}, abs=1e-9
    )


def test_model_generalizes_to_unseen_hosts(spark):
    model = fit_url_model(
        make_dataframe(
            spark, examples(random.Random(12), 3000), EXAMPLE_SCHEMA
        ).repartition(3)
    )
    scored_df = score_urls(
        make_dataframe(
            spark, examples(random.Random(13), 500, separator=""), EXAMPLE_SCHEMA
        ),
        model,
    )
    assert (
        scored_df.filter((col("reject_chance") > 0.5) == col("rejected")).count() >= 475
    )


def test_model_learns_host_seen_only_in_calibration_fold(spark):
    # This host resembles the accepted hosts, so only its own n-gram counts can identify it as spam.
    host = "hunzegorba-felvodanke.example.org"
    rare_host_df = make_dataframe(
        spark, [(f"https://{host}/{i}", True) for i in range(100)], EXAMPLE_SCHEMA
    )
    in_fold = xxhash64("url") % 5 == 0
    model = fit_url_model(
        make_dataframe(spark, examples(random.Random(17), 1000), EXAMPLE_SCHEMA).union(
            rare_host_df.filter(in_fold)
        )
    )
    assert (
        score_urls(rare_host_df.filter(~in_fold), model)
        .agg(F.min("reject_chance"))
        .first()[0]
        > 0.5
    )


def test_probabilities_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(14)
    noisy_rows = [
        (url, rng.random() < (0.7 if is_spam else 0.1))
        for url, is_spam in examples(rng, 16_000)
    ]
    scored_df = score_urls(
        make_dataframe(spark, noisy_rows[::2], EXAMPLE_SCHEMA),
        fit_url_model(make_dataframe(spark, noisy_rows[1::2], EXAMPLE_SCHEMA)),
    )
    bins_df = scored_df.groupBy(col("reject_chance") > 0.22).agg(
        avg("reject_chance"), expr("avg(int(rejected))")
    )
    (_, low_prob, low_rate), (_, high_prob, high_rate) = sorted(rows(bins_df))
    assert (low_prob, high_prob) == pytest.approx(
        (low_rate, high_rate), abs=0.04
    ) and high_rate > 1.5 * low_rate


def test_model_applies_only_when_no_rule_matches(spark):
    labelled_urls = [
        *examples(random.Random(15), 1000),
        ("https://casino-win.example.com/1", False),
    ]
    classified_df = classify_urls(
        make_dataframe(
            spark, list(enumerate(url for url, _ in labelled_urls)), PAGE_SCHEMA
        ),
        URL_RULES,
    ).orderBy("page_id")
    assert [row.verdict == "block" for row in classified_df.collect()] == [
        blocked for _, blocked in labelled_urls
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(make_dataframe(spark, [], PAGE_SCHEMA), []).isEmpty()
