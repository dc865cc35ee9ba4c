"""Prepare a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
all their columns; the last returns their token ids.  ``run`` applies them to
the ``documents`` table and writes each stage's result to the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm import bpe, languages, mixing, near_copies, repeated_lines
from reportkit.llm.tables import stored


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with each whole row in one column, ``doc``, beside what the stages read, so other columns may have any name."""
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return docs.select(doc, "doc_id", "text", "source")


def _content(docs: DataFrame) -> Column:
    """128 bits of a packed row's content; maps, which have no hash, go by their JSON."""
    fields = docs.schema["doc"].dataType.fields
    values = [F.to_json(F.struct(F.col(f"doc.`{f.name}`"))) if "map<" in f.dataType.simpleString() else F.col(f"doc.`{f.name}`") for f in fields]
    return F.concat_ws(" ", F.xxhash64(*values), F.xxhash64(F.lit(1), *values))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; without labels, all that have a letter."""
    model, names = languages.whole_model(docs.where(~languages.held_out()))
    limit = languages.score_limit(docs.where(languages.held_out()), model, names)
    # Only texts without a letter score 0.
    found = languages.language_of(F.col("text"), model, names, languages.BATCH_BYTES)
    return docs.where(found["score"] >= max(limit, 1e-9))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line."""
    return repeated_lines.drop_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id; a row without an id comes last."""
    rows = stored(_packed(docs).withColumn("row", F.monotonically_increasing_id()))
    groups = near_copies.near_groups(rows.select("row", "text"), "row").select("row", "component_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "row")
    kept = groups.join(rows.select("row", rank.alias("rank")), "row").groupBy("component_id").agg(F.min("rank")["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources begins them: up to three times, or not at all."""
    # Ids may be missing or repeated, so rows go by their content; equal rows share what the mix takes of them.
    packed = _packed(docs)
    rows = packed.withColumn("row", _content(packed))
    pieces = mixing.mix_sources(rows.select("row", "text", "source"), "row")[1]
    begun = pieces.where("first_word = 0").groupBy("row").agg(F.count("*").cast("int").alias("times"))
    again = F.explode(F.sequence(F.lit(1), F.col("times")))
    return rows.dropDuplicates(["row"]).join(begun, "row").withColumn("times", again).select("doc.*")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids (little-endian unsigned 32-bit integers), with counts, and digests of both ways as a check."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
