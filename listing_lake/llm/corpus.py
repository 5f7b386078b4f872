"""Readers for a corpus: a directory with Parquet tables of documents, web pages and embeddings."""

from pyspark.sql import DataFrame, SparkSession

from listing_lake.sources.snapshot import table_path


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(corpus_dir, "documents"))


def read_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the pages table: `page_id`, `url` and `html`."""
    return spark.read.parquet(table_path(corpus_dir, "pages"))


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`, an array of floats."""
    return spark.read.parquet(table_path(corpus_dir, "embeddings"))
