"""Entry points that run each corpus operator with production settings: `query(spark, corpus) -> DataFrame`.

Results are flat reports. Spans and token ids are reported as strings and checksums, so they can be stored and
compared across runs without storing the secrets or tokens themselves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from listing_lake.llm import packing, pii, secret_scan
from listing_lake.llm.corpus import read_documents, read_embeddings, read_pages
from listing_lake.llm.jaccard import find_near_duplicates
from listing_lake.llm.licenses import find_licenses
from listing_lake.llm.mixing import MixConfig, build_mix_schedule
from listing_lake.llm.quality_classifier import score_documents
from listing_lake.llm.quality_rules import apply_quality_rules
from listing_lake.llm.top_k import quantize, top_k
from listing_lake.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls

# URL allow and block rules for the crawl.
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# The token budget equals the corpus size; curated sources and lower-resource languages are upsampled.
TRAINING_MIX = MixConfig(
    domains=dict(
        src1="books",
        src2="books",
        src3="reference",
        src4="reference",
        src5="news",
        src6="news",
    ),
    weights={
        "domain": {"web": 50, "books": 20, "reference": 20, "news": 10},
        "lang": {"en": 5, "de": 2, "fr": 2, "es": 2},
    },
    max_epochs=3,
)

NEIGHBOURS = 5
QUERY_INTERVAL = 50


def secret_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest for the generic kinds."""
    detections = secret_scan.find_secrets(read_documents(spark, corpus))
    return span_report(detections, [rule.kind for rule in secret_scan.GENERIC_RULES])


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(read_documents(spark, corpus))


def document_licenses(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the licenses each document declares, their terms, and the matching sentences."""
    detections = find_licenses(read_documents(spark, corpus))
    return detections.withColumns(
        {name: array_join(name, ",") for name in ("licenses", "sentences")}
    )


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    return packing_report(read_documents(spark, corpus))


def pii_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the base recognizers' kinds."""
    detections = pii.find_pii(read_documents(spark, corpus))
    return span_report(
        detections, [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    )


def training_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the documents selected for the training mix and the epochs they appear in."""
    return build_mix_schedule(read_documents(spark, corpus), TRAINING_MIX)


def url_filter_results(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its similarity to rule-labelled pages."""
    return classify_urls(read_pages(spark, corpus), URL_RULES)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document with a quality classifier trained on the corpus's weak labels, and flag those to keep."""
    return score_documents(read_documents(spark, corpus))


def quality_rule_results(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's repetition counts, distances from its language reference, and `kept` flag."""
    return apply_quality_rules(read_documents(spark, corpus))


def nearest_vectors(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding, excluding itself."""
    vectors = quantize(read_embeddings(spark, corpus))
    return top_k(
        vectors.filter(col("vec_id") % QUERY_INTERVAL == 0), vectors, NEIGHBOURS
    )


def span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return `doc_id`, counts for `base_kinds`, the SHA-256 of their serialized spans, and all spans serialized."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def packing_report(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return the packed pieces of `documents` with an `ids_crc32` checksum and, optionally, the token `ids`."""
    pieces = packing.tokenize_and_split(documents).withColumn("ids_crc32", crc32("ids"))
    return packing.pack_pieces(pieces if with_ids else pieces.drop("ids"))
