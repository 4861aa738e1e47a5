"""From raw documents to encoded training text, in stages that are each written and read again.

Every stage judges rows, not doc_ids, so documents without a doc_id or with a
reused one are treated like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calora.llm import decontaminate, language_id, minhash_dedup, queries, segmentation, tables, toxicity


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no readable language."""
    declared = language_id.language_code(F.col("lang")).alias("declared")
    pages = docs.select(F.struct(*docs.columns).alias("id"), "text", F.col("source").alias("host"), declared)
    found = language_id.identify_languages(pages, language_id.train_languages(pages))
    return found.where(F.col("language") != language_id.UNKNOWN).select("id.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are scored toxic."""
    model = toxicity.train_toxicity(docs, queries.table(spark, sf_dir, "labels").where(~queries.held_out()))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < toxicity.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the smallest doc_id, or a row without one if there is no other."""
    rows = tables.numbered(docs)
    key = F.struct(F.isnull("given.doc_id").alias("unnamed"), F.col("given.doc_id").alias("doc_id"), "row")
    copies = minhash_dedup.near_duplicates(rows.select(key.alias("doc_id"), "given.text")).where("NOT kept").select("doc_id.row")
    return rows.join(copies, "row", "left_anti").select("given.*")


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_items(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining documents, with their next best segmentations."""
    return segmentation.segment(docs, queries.tokenizer_file(queries.PIECE_MODEL))


STAGES = [
    ("language_id", identify_language),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("segmentation", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.written(stage(spark, docs, sf_dir), name)
    return docs
