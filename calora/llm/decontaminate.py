"""Find benchmark items inside documents, however long the documents are.

An item is contained in a document if at least three quarters of its distinct
five-word shingles occur there. Items are partitioned by size: one of up to 16
shingles is searched by all of them, a longer one by its 16 smallest hashes.
The share of these minimum hashes that a document holds estimates the
containment whatever the document's own size is. Candidates are then checked
against all shingles of the item.

An item under five words is searched as one sequence. Leave out items that are
too short to prove a leak before calling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calora.llm.shingles import SHINGLE_WORDS, shingle_sets
from calora.llm.tables import batch, written
from calora.operators.broadcast import bounded_broadcast

CONTAINED_PCT = 75
MIN_HASHES = 16
#: The bit filter that documents' shingles pass first takes 2 MB, whatever the benchmark's size.
FILTER_WORD_BITS = 18


def _emit(bits: np.ndarray | None, shorter: tuple[int, ...]):
    """Rows of (id, hash) for each text's distinct shingles that pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            rows = rows.filter(pc.is_valid(rows.column(0)))
            for start in range(0, len(rows), 1000):
                part = rows.slice(start, 1000)
                ids, hashes = [], []
                for i, found in enumerate(shingle_sets(part.column(1), shorter)):
                    if bits is not None:
                        word = bits[(found >> np.uint64(64 - FILTER_WORD_BITS)).astype(np.int64)]
                        found = found[(word >> (found & np.uint64(63))) & np.uint64(1) == 1]
                    if len(found):
                        ids.append(np.full(len(found), i))
                        hashes.append(found)
                if ids:
                    yield batch(id=part.column(0).take(pa.array(np.concatenate(ids))), hash=np.concatenate(hashes).view(np.int64))

    return run


def _shingle_rows(texts: DataFrame, id_column: str, bits: np.ndarray | None = None, shorter: tuple[int, ...] = ()) -> DataFrame:
    kind = texts.schema[id_column].dataType.simpleString()
    return texts.select(id_column, "text").mapInArrow(_emit(bits, shorter), f"{id_column} {kind}, hash long")


def _bit_filter(hashes: DataFrame) -> np.ndarray:
    """A bit set of the hashes. At most ``2**FILTER_WORD_BITS`` rows reach the driver."""
    word = F.shiftrightunsigned("hash", 64 - FILTER_WORD_BITS)
    rows = hashes.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 AS int))")).alias("bits")).collect()
    bits = np.zeros(1 << FILTER_WORD_BITS, np.int64)
    for row in rows:
        bits[row["word"]] = row["bits"]
    return bits.view(np.uint64)


def _needed(size: Column) -> Column:
    """Minimum hashes that a document must hold: all but surely fewer than a contained item shows."""
    share = CONTAINED_PCT / 100
    sampled = int(share * MIN_HASHES - 5 * (MIN_HASHES * share * (1 - share)) ** 0.5)
    return F.when(size <= MIN_HASHES, F.ceil(size * CONTAINED_PCT / 100)).otherwise(sampled)


def _short_lengths(items: DataFrame) -> tuple[int, ...]:
    """Numbers of words under five that items have."""
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")).alias("words")
    return tuple(sorted(row[0] for row in items.select(words).where(F.col("words").between(1, SHINGLE_WORDS - 1)).distinct().collect()))


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """All pairs of a document and an item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id`` and ``containment`` (share of the
    item's shingles, 0.75 to 1). NULL ids, and texts without words, take no part; rows that share an id count as one text.
    """
    shingles = written(_shingle_rows(items, "item_id").distinct(), "items")
    shorter = _short_lengths(items)
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("size"))
    smallest = F.row_number().over(Window.partitionBy("item_id").orderBy("hash"))
    sketches = shingles.withColumn("place", smallest).where(F.col("place") <= MIN_HASHES).drop("place")
    sketches = written(sketches.join(sizes, "item_id"), "sketches")
    found = _shingle_rows(docs, "doc_id", _bit_filter(sketches), shorter).distinct().join(sketches, "hash")
    candidates = written(
        found.groupBy("doc_id", "item_id", "size").agg(F.count("*").alias("held")).where(F.col("held") >= _needed(F.col("size"))).drop("held"),
        "candidates",
    )
    texts = docs.join(bounded_broadcast(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    wanted = shingles.join(candidates.select("item_id").distinct(), "item_id", "left_semi")
    exact = _shingle_rows(texts, "doc_id", _bit_filter(wanted), shorter).distinct().join(wanted, "hash")
    return (
        exact.join(candidates, ["doc_id", "item_id"])
        .groupBy("doc_id", "item_id", "size")
        .agg(F.count("*").alias("held"))
        .where(100 * F.col("held") >= CONTAINED_PCT * F.col("size"))
        .select("doc_id", "item_id", (F.col("held") / F.col("size")).alias("containment"))
    )


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item, with all their columns.

    Rows are known by a digest of their text, whatever their doc_id, so only
    the digests of leaked texts are written and the documents stay where they
    are. ``docs`` is read three times.
    """
    digest = F.unhex(F.sha2(docs["text"], 256))
    found = contained_items(docs.select(digest.alias("doc_id"), "text"), items)
    leaked = written(found.select(F.col("doc_id").alias("digest")).distinct(), "leaked")
    return docs.join(bounded_broadcast(leaked), digest == leaked["digest"], "left_anti")
