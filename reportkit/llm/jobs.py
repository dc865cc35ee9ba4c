"""Named jobs of ``(spark, base_dir)`` that apply the operators of this package to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm import (bpe, exact_copies, fingerprints, languages, licenses, mixing, near_copies, pages, ranked_search,
                           repeated_lines, vector_codes, web_archive)
from reportkit.operators.periods import checked_small_side
from reportkit.sources.tables import read_table


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2, 1 takes from each document."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))[0]


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document that stays of each group of exact copies."""
    return exact_copies.copy_groups(read_table(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how far an edit moves them."""
    return fingerprints.edit_likeness(read_table(spark, base_dir, "documents"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices named in each document."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))[0]


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under the 50k byte-level vocabulary.

    ``tokenizer_dir`` defaults to the folder in the environment variable TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_and_decode(read_table(spark, base_dir, "documents"), file)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document, learned from the labelled documents that are not held out."""
    return languages.identify_languages(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of each web page."""
    return pages.extract_pages(read_table(spark, base_dir, "pages"))


def near_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose shingle sets are at least 85 percent alike."""
    return near_copies.near_groups(read_table(spark, base_dir, "documents"), percent=85)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier line of any document."""
    return repeated_lines.drop_repeated_lines(read_table(spark, base_dir, "documents"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.search_documents(read_table(spark, base_dir, "benchmark"), read_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All web pages archived as WARC records, as the archives read back."""
    pages_table = read_table(spark, base_dir, "pages")
    found = web_archive.archived_records(web_archive.write_archives(pages_table))
    key = pages_table.schema["page_id"].dataType
    return found.select(F.col("key").cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast(key).alias("refers_to"))


def coded_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings as four-byte codes, with the error of each and of all with its label."""
    coded, books = vector_codes.code_vectors(read_table(spark, base_dir, "embeddings"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(checked_small_side(by_label), F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", vector_codes.hex_code("codes").alias("code"), "error", "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))
