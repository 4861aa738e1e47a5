"""Runnable training-data jobs over a folder of tables.

Each function takes a session and the folder of tables and returns a
DataFrame over all rows of its table. Tokenizer files are read from
``tokenizer_dir``, by default the folder in the environment variable
``TOKENIZER_DIR``; only the driver reads them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calora import settings
from calora.llm import (
    chat_format,
    conversation_trie,
    decontaminate,
    embedding_dedup,
    language_id,
    merkle_manifest,
    minhash_dedup,
    multi_index,
    segmentation,
    token_files,
    token_lengths,
    toxicity,
    url_filter,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the strings back, and return digests of their turns and of the text under the loss mask."""
    read = chat_format.read_turns(chat_format.format_conversations(conversations))
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    loss = F.concat_ws("", "loss_texts")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def held_out() -> Column:
    """Whether a document is kept out of training: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def segmented_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The three best segmentations of every document, and whether its ids decode to its text."""
    return segmentation.segment(table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL, tokenizer_dir))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page by its text, markup, address suffix and host."""
    pages = table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"),
        language_id.page_text(F.col("html")).alias("text"),
        url_filter.host_of(F.col("url")).alias("host"),
        language_id.declared_language(F.col("html")).alias("declared"),
    )
    return language_id.identify_languages(pages, language_id.train_languages(pages)).withColumnRenamed("id", "page_id")


def document_lengths(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Exact histogram of document lengths in tokens, with what every context limit keeps."""
    lengths = token_lengths.encoded_lengths(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizer_dir))
    return token_lengths.length_histogram(lengths)


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings of the same label."""
    return embedding_dedup.link_embeddings(table(spark, data_dir, "embeddings"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it found."""
    return decontaminate.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and checksum."""
    path = settings.run_folder(spark, "token-files")
    definition = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(table(spark, data_dir, "documents"), definition, path, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, and whether the document is the one kept of it."""
    return minhash_dedup.near_duplicates(table(spark, data_dir, "documents"))


def document_proofs(docs: DataFrame, received_chars: Column) -> DataFrame:
    """Check documents against the manifest of ``docs``, one tree of leaves per language.

    ``received_chars`` is each row's ``n_chars`` as it arrived; the other
    columns arrive unchanged. A document is verified if the root follows from
    what arrived and its proof.
    """
    def leaf(n_chars: Column) -> Column:
        return merkle_manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = docs.select(
        F.col("lang").alias("part"), F.col("doc_id").alias("key"), leaf(F.col("n_chars")).alias("digest"), leaf(received_chars).alias("received")
    )
    proofs = merkle_manifest.build_manifest(leaves).proofs()
    root = merkle_manifest.folded(F.col("received"), F.col("proof"))
    return proofs.select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(merkle_manifest.siblings(F.col("proof")), 256).alias("proof_sha256"), root.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product, for every twentieth embedding."""
    return multi_index.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the conversations' trie, with a digest of the conversations that end there."""
    trie = conversation_trie.build_trie(turns, conversations)
    nodes = trie.nodes.join(conversation_trie.ends_digest(trie.ends), "node", "left")
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
