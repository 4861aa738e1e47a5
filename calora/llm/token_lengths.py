"""Exact distribution of encoded document lengths, and what every context limit keeps of them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calora.llm.tables import batch, written
from calora.llm.word_encoder import ROWS, WordEncoder

#: Lengths per group of the two-level suffix sums.
GROUP = 1024


def _counts(encoder: WordEncoder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first in range(0, len(rows), ROWS):
                yield batch(length=encoder.encode(rows.column(0).slice(first, ROWS))[1])

    return run


def encoded_lengths(docs: DataFrame, tokenizer_json: bytes) -> DataFrame:
    """``length`` in tokens of every row's ``text``; NULL and empty texts have length 0."""
    return docs.select("text").mapInArrow(_counts(WordEncoder(tokenizer_json)), "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``length``, with suffix sums over all documents.

    - ``documents``: documents of exactly this length;
    - ``documents_longer``, ``tokens_longer``: documents that are longer, and their tokens;
    - ``tokens_kept``: tokens left if every document is cut to this length;
    - ``share_up_to``: share of documents of this length or shorter, so the
      q-quantile is the first length whose share reaches q.

    An empty table gives no rows. Sums are taken within groups of lengths and
    over the groups' totals, so no task sees more than a group or the list of
    groups.
    """
    counts = written(lengths.groupBy("length").agg(F.count("*").alias("documents")), "lengths")
    counts = counts.withColumn("tokens", F.col("length") * F.col("documents"))
    counts = counts.withColumn("group", F.floor(F.col("length") / GROUP))
    totals = counts.groupBy("group").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    after = Window.orderBy("group").rowsBetween(1, Window.unboundedFollowing)
    everything = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select(
        "group",
        *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in ("d", "t")),
        *(F.sum(c).over(everything).alias(f"{c}_all") for c in ("d", "t")),
    )
    within = Window.partitionBy("group").orderBy("length").rowsBetween(1, Window.unboundedFollowing)
    longer = [F.coalesce(F.sum(c).over(within), F.lit(0)) for c in ("documents", "tokens")]
    return (
        counts.withColumns({"d": longer[0], "t": longer[1]})
        .join(totals, "group")
        .select("length", "documents", (F.col("d") + F.col("d_after")).alias("documents_longer"),
                (F.col("t") + F.col("t_after")).alias("tokens_longer"), "d_all", "t_all")
        .select(
            "length", "documents", "documents_longer", "tokens_longer",
            (F.col("t_all") - F.col("tokens_longer") + F.col("length") * F.col("documents_longer")).alias("tokens_kept"),
            (1 - F.col("documents_longer") / F.col("d_all")).alias("share_up_to"),
        )
    )


def tokens_at_limit(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: ``tokens_kept`` if every document is cut to ``limit`` tokens, also between two lengths."""
    shorter = F.when(F.col("length") <= limit, F.col("length"))
    at = F.max_by(F.struct("length", "documents_longer", "tokens_kept"), shorter)
    return histogram.agg(at.alias("at"), F.sum("documents").alias("documents")).select(
        F.when(F.col("at").isNull(), limit * F.coalesce("documents", F.lit(0)))
        .otherwise(F.col("at.tokens_kept") + (limit - F.col("at.length")) * F.col("at.documents_longer"))
        .alias("tokens_kept")
    )
