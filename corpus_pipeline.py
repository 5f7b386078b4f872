"""Turn raw documents into packed training sequences: filter, deduplicate, mask, mix and pack.

Each stage is a function of `(spark, docs, sf_dir)` and processes the full output of the previous stage.
All but the last return the `documents` columns and pass through any extra columns, regardless of name. Every
stage handles long texts without truncation and returns an empty DataFrame for empty input.
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from listing_lake.llm.corpus import read_documents
from listing_lake.llm.jaccard import drop_near_duplicates
from listing_lake.llm.mixing import mix_documents
from listing_lake.llm.packing import assemble_sequences
from listing_lake.llm.pii import mask_personal_data
from listing_lake.llm.quality_classifier import drop_low_quality
from listing_lake.llm.queries import TRAINING_MIX, packing_report
from listing_lake.sources.scratch import materialize

# Upsampling would reintroduce duplicates, so the target weights are met by dropping 20% of the tokens.
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, corpus_share=0.8, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the weakly supervised quality classifier.

    Rows with null or empty text are dropped; nulls in other columns are ignored. A score equal to the threshold
    passes. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null and empty texts are not treated as duplicates, and all rows with a null id are kept. Rows that share an id
    are reduced to one.
    """
    return drop_near_duplicates(docs)


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` to the new length.

    All rows are kept, even duplicates, and null or empty text is unchanged. Overlapping matches share one placeholder.
    """
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to best match the target weights for domains, languages and sources.

    A null language or source forms its own stratum, and null or empty text counts as one token. Within a stratum,
    rows with the same id or a null id tie and are kept or dropped together.
    """
    return mix_documents(docs, SINGLE_EPOCH_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign token ids and a position to each document chunk, as input for `packing.assemble_sequences`.

    Null or empty text yields only the end token. Rows with duplicate or null ids are each packed, and ties in chunk
    length are broken by input order. Only `doc_id` and `text` are read.
    """
    return packing_report(docs, with_ids=True)


STAGES = [
    ("filter_quality", filter_quality),
    ("deduplicate", deduplicate),
    ("mask_pii", mask_pii),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus of documents into packed training sequences."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.corpus)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
