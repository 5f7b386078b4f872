"""Classify URLs as accepted or rejected using the likelihood ratio of two character-level language models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    tanh,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from listing_lake.functions.binding import let
from listing_lake.llm.columns import ascii_lower, unique_column_name, sanitize_text
from listing_lake.llm.logistic import fit_logistic
from listing_lake.sources.scratch import materialize

_START, _END = "\x02", "\x03"
_CLASSES = ("accepted", "rejected")
_UNSEEN_PROBABILITY = 1 / 256
# Decimal sums are order-independent, so scores are deterministic regardless of shuffle order.
_RATIO_TYPE = "decimal(18, 14)"
_FOLDS = 5
_SCORE_STEP = 0.01
_CALIBRATION_PENALTY = 0.1


@dataclass(frozen=True)
class MarkovConfig:
    """Hyperparameters of a variable-order Markov model.

    A character is predicted from the longest context of up to `order` characters seen at least `min_support`
    times. Each estimate is interpolated with that of the next lower order, which has a weight of `smoothing`
    pseudo-counts.
    """

    order: int = 5
    min_support: int = 2
    smoothing: float = 4.0

    def windows(self, url: Column) -> Column:
        """Return the n-grams of `url`: each character and the end marker, with the preceding `order` characters."""

        def to_ngrams(symbols: Column) -> Column:
            starts = sequence(lit(0), size(symbols) - self.order - 1)
            return transform(
                starts,
                lambda i: concat(
                    *(symbols[i + offset] for offset in range(self.order + 1))
                ),
            )

        return let(
            split(concat(lit(_START * self.order), ascii_lower(url), lit(_END)), ""),
            to_ngrams,
        )

    def keys(self, window: Column) -> Column:
        """Return a window's (`context`, `symbol`) join keys: for each order, the context total and then the n-gram."""
        contexts = [
            substring(window, self.order + 1 - length, length)
            for length in range(self.order + 1)
        ]
        symbols = [
            lit("").alias("symbol"),
            substring(window, self.order + 1, 1).alias("symbol"),
        ]
        return array(
            *(
                struct(context.alias("context"), symbol)
                for context in contexts
                for symbol in symbols
            )
        )

    def chance(self, counts: Column) -> Column:
        """Return the conditional probability of a window's last character.

        `counts` holds one class's count for each of the window's `keys`, with zero for unseen keys.
        """

        def interpolate(backoff_prob: Column, length: Column) -> Column:
            context_count = counts[2 * length]
            ngram_count = counts[2 * length + 1]
            smoothed = (ngram_count + self.smoothing * backoff_prob) / (
                context_count + self.smoothing
            )
            return when(context_count >= self.min_support, smoothed).otherwise(
                backoff_prob
            )

        return aggregate(
            sequence(lit(0), lit(self.order)), lit(_UNSEEN_PROBABILITY), interpolate
        )


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier: per-class n-gram counts and calibration parameters.

    `counts` holds the frequency of each (`context`, `symbol`) pair in `accepted` and `rejected` URLs, where an empty
    symbol marks the context total. The table is unpruned and stays in scratch space until the application ends.
    `slope` and `intercept` calibrate the log-likelihood ratio.
    """

    shape: MarkovConfig
    counts: DataFrame
    slope: float = 0.0
    intercept: float = 0.0

    def ratios(self, windows: DataFrame) -> DataFrame:
        """Return each distinct `window` with its log-likelihood `ratio` of rejected to accepted."""
        keyed = (
            windows.select("window")
            .distinct()
            .select("window", posexplode(self.shape.keys(col("window"))))
        )
        joined = keyed.select("window", "pos", "col.*").join(
            self.counts, ["context", "symbol"], "left"
        )

        def collect_ordered_counts(name: str) -> Column:
            positions = range(2 * (self.shape.order + 1))
            return array(
                *(
                    zeroifnull(F.max(when(col("pos") == pos, col(name))))
                    for pos in positions
                )
            )

        window_counts = joined.groupBy("window").agg(
            *(collect_ordered_counts(name).alias(name) for name in _CLASSES)
        )
        p_accepted, p_rejected = (self.shape.chance(col(name)) for name in _CLASSES)
        return window_counts.select(
            "window", log(p_rejected / p_accepted).cast(_RATIO_TYPE).alias("ratio")
        )


def fit_url_model(
    examples: DataFrame, config: MarkovConfig = MarkovConfig()
) -> UrlModel:
    """Fit a model on `examples` with a `url` and a `rejected` label. Rows where either is null are ignored.

    N-grams are counted on 80% of the URLs. The 20% holdout is scored to calibrate the ratio, and its counts are
    then merged in. The split is by URL hash, so duplicates stay on the same side. Scores are bounded and rounded,
    so their histogram is small at any scale.
    """
    labelled = examples.select(make_valid_utf8("url").alias("url"), "rejected").dropna()
    is_holdout = pmod(xxhash64("url"), lit(_FOLDS)) == 0
    model = UrlModel(
        config, _merge_counts(_tally(labelled.filter(~is_holdout), config))
    )

    score_bin = (F.round(col("score") / _SCORE_STEP) * _SCORE_STEP).alias("score")
    histogram = (
        score_urls(labelled.filter(is_holdout), model)
        .groupBy(score_bin, "rejected")
        .count()
        .toArrow()
    )
    scores, labels, weights = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    (slope,), intercept = fit_logistic(
        scores[:, None], labels, weights, _CALIBRATION_PENALTY
    )
    counts = _merge_counts(
        model.counts.unionByName(_tally(labelled.filter(is_holdout), config))
    )
    return UrlModel(config, counts, float(slope), intercept)


def score_urls(df: DataFrame, model: UrlModel) -> DataFrame:
    """Add the `score` of each `url` and the calibrated `reject_chance`. A null URL is scored as an empty string.

    The score is the mean log-likelihood ratio of the URL's windows. Counts and ratios are materialized before
    joining, so Spark broadcasts them only if they are small, and otherwise splits skewed partitions.
    """
    key = unique_column_name(df, "row_id")
    cleaned = df.drop("score", "reject_chance").withColumn(
        "url", make_valid_utf8("url")
    )
    urls = materialize(cleaned.withColumn(key, monotonically_increasing_id()), "urls")

    windows = urls.select(
        key, explode(model.shape.windows(sanitize_text("url"))).alias("window")
    )
    window_ratios = windows.join(
        materialize(model.ratios(windows), "url-ratios"), "window", "left"
    )
    scores = window_ratios.groupBy(key).agg(
        (F.sum("ratio").cast("double") / count("*")).alias("score")
    )
    reject_prob = (1 + tanh((model.slope * col("score") + model.intercept) / 2)) / 2
    return urls.join(scores, key).drop(key).withColumn("reject_chance", reject_prob)


def _tally(examples: DataFrame, config: MarkovConfig) -> DataFrame:
    """Compute partial n-gram counts, pre-aggregating identical windows before exploding them by order."""
    rejected = col("rejected").cast("long")
    window = explode(config.windows(col("url"))).alias("window")
    occurrences = examples.select(
        window, (1 - rejected).alias("accepted"), rejected.alias("rejected")
    )
    return _sum_by(occurrences, "window").select(
        inline(config.keys(col("window"))), *_CLASSES
    )


def _merge_counts(partial_counts: DataFrame) -> DataFrame:
    return materialize(_sum_by(partial_counts, "context", "symbol"), "url-counts")


def _sum_by(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _CLASSES))
