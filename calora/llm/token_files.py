"""Token-id files compressed with a range asymmetric numeral system (rANS).

A token file is a Parquet table of segments in document order. A segment holds
whole documents, about two million ids, and one static frequency table that
all of its blocks share. A block is coded by 64 interleaved coders and carries
a checkpoint (its place in the payload and the coders' states) and a CRC-32,
so blocks are decoded independently of each other and damage is noticed.

Spark's writer commits whole tasks, so a lost executor never leaves a partial
file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calora.llm.tables import batch
from calora.llm.word_encoder import ROWS, WordEncoder

SEGMENT_TOKENS = 1 << 21
BLOCK_TOKENS = 1 << 16
CODERS = 64
SCALE_BITS = 20
_LOWEST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)

SEGMENTS = (
    "shard int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, symbols binary, "
    "frequencies binary, n_blocks int, block_words array<long>, states binary, payload binary, checksums array<long>"
)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale positive counts to frequencies of at least 1 that sum to ``2**SCALE_BITS``."""
    total = 1 << SCALE_BITS
    scaled = np.maximum(1, counts * total // counts.sum())
    left = total - int(scaled.sum())
    for k in np.argsort(-scaled, kind="stable"):
        change = max(left, 1 - int(scaled[k]))
        scaled[k] += change
        left -= change
        if not left:
            break
    return scaled.astype(np.uint64)


def encode_ids(ids: np.ndarray) -> dict:
    """Frequency table, checkpoints, checksums and payload of a non-empty array of ids."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places, counts = (np.cumsum(counts > 0) - 1)[ids], counts[symbols]
    frequency = frequency_table(counts)
    below = np.cumsum(frequency) - frequency
    blocks = -(-len(ids) // BLOCK_TOKENS)
    steps = -(-len(ids) // (blocks * CODERS))
    padded = np.full(blocks * steps * CODERS, counts.argmax())
    padded[: len(ids)] = places
    grid = padded.reshape(blocks, steps, CODERS).transpose(1, 0, 2).reshape(steps, -1)
    state = np.full(grid.shape[1], _LOWEST)
    words = np.empty(grid.shape, np.uint32)
    given = np.empty(grid.shape, bool)
    for step in range(steps - 1, -1, -1):
        f = frequency[grid[step]]
        given[step] = state >= f << np.uint64(63 - SCALE_BITS)
        words[step] = state & np.uint64(0xFFFFFFFF)
        state = np.where(given[step], state >> _WORD, state)
        whole = state // f
        state = (whole << _SCALE) + (state - whole * f) + below[grid[step]]
    parts = [
        words[:, b : b + CODERS][given[:, b : b + CODERS]].astype("<u4").tobytes() for b in range(0, grid.shape[1], CODERS)
    ]
    return {
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": frequency.astype("<u4").tobytes(),
        "n_blocks": blocks,
        "block_words": [len(p) // 4 for p in parts],
        "states": state.astype("<u8").tobytes(),
        "payload": b"".join(parts),
        "checksums": [zlib.crc32(p) for p in parts],
    }


def decode_ids(segment: dict, blocks: slice = slice(None)) -> np.ndarray:
    """The ids of a segment, or of a run of its blocks; a damaged block raises ValueError."""
    symbols = np.frombuffer(segment["symbols"], "<u4")
    frequency = np.frombuffer(segment["frequencies"], "<u4").astype(np.uint64)
    below = np.cumsum(frequency) - frequency
    table = np.repeat(np.arange(len(symbols)), frequency.astype(np.int64))
    count = segment["n_blocks"]
    steps = -(-segment["n_tokens"] // (count * CODERS))
    ends = np.cumsum(segment["block_words"])
    chosen = np.arange(count)[blocks]
    payload = segment["payload"]
    for k in chosen.tolist():
        part = payload[4 * int(ends[k] - segment["block_words"][k]) : 4 * int(ends[k])]
        if zlib.crc32(part) != segment["checksums"][k]:
            raise ValueError(f"block {k} of a token segment is damaged")
    stream = np.frombuffer(payload, "<u4").astype(np.uint64)
    state = np.frombuffer(segment["states"], "<u8").reshape(count, CODERS)[chosen].copy()
    place = (ends - np.asarray(segment["block_words"]))[chosen]
    out = np.empty((steps, len(chosen), CODERS), np.uint32)
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        symbol = table[slot.astype(np.int64)]
        out[step] = symbols[symbol]
        state = frequency[symbol] * (state >> _SCALE) + slot - below[symbol]
        short = state < _LOWEST
        order = np.cumsum(short, axis=1)
        state[short] = state[short] << _WORD | stream[(place[:, None] + order - 1)[short]]
        place = place + order[:, -1]
    ids = out.transpose(1, 0, 2).reshape(-1)
    first = int(chosen[0]) * steps * CODERS if len(chosen) else 0
    return ids[: max(0, segment["n_tokens"] - first)]


def _segments(encoder: WordEncoder, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, ids, doc_ids, lengths, waiting = TaskContext.get().partitionId(), 0, [], [], [], 0

        def segment() -> pa.RecordBatch:
            every = np.concatenate(ids)
            row = {"shard": shard, "start": start, "n_tokens": len(every), "doc_ids": doc_ids, "doc_tokens": lengths}
            return pa.RecordBatch.from_pylist([row | encode_ids(every)], schema=_ARROW_SEGMENTS)

        for rows in batches:
            for first in range(0, len(rows), ROWS):
                part = rows.slice(first, ROWS)
                values, counts = encoder.encode(part.column(1))
                ends = np.cumsum(counts)
                values = np.insert(values, ends, end_id)
                stops = ends + np.arange(1, len(ends) + 1)
                done = 0
                for i, (doc_id, stop) in enumerate(zip(part.column(0).to_pylist(), stops.tolist())):
                    doc_ids.append(doc_id)
                    lengths.append(int(counts[i]) + 1)
                    waiting += lengths[-1]
                    if waiting >= SEGMENT_TOKENS:
                        ids.append(values[done:stop])
                        yield segment()
                        start, ids, doc_ids, lengths, waiting, done = start + waiting, [], [], [], 0, stop
                ids.append(values[done:])
        if doc_ids:
            yield segment()

    return run


_LONGS = pa.list_(pa.int64())
_ARROW_SEGMENTS = pa.schema(
    [
        ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", _LONGS), ("doc_tokens", _LONGS),
        ("symbols", pa.binary()), ("frequencies", pa.binary()), ("n_blocks", pa.int32()), ("block_words", _LONGS),
        ("states", pa.binary()), ("payload", pa.binary()), ("checksums", _LONGS),
    ]
)


def write_token_files(docs: DataFrame, tokenizer_json: bytes, path: str, end_id: int) -> None:
    """Encode ``text`` of every row (NULL: no ids), append ``end_id``, and write a new folder in doc_id order.

    Rows that share a doc_id stay separate, in the order of their texts; rows
    without doc_id come first.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(_segments(WordEncoder(tokenizer_json), end_id), SEGMENTS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for k in range(len(rows)):
            segment = rows.slice(k, 1).to_pylist()[0]
            ids = decode_ids(segment).astype("<u4")
            counts = np.array(segment["doc_tokens"], np.int64)
            offsets = np.concatenate(([0], np.cumsum(counts)))
            texts = pa.Array.from_buffers(
                pa.binary(), len(counts), [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)]
            )
            yield batch(
                shard=np.full(len(counts), segment["shard"], np.int32),
                doc_id=pa.array(segment["doc_ids"], pa.int64()),
                start=segment["start"] + offsets[:-1],
                n_tokens=counts,
                ids=texts,
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of token files: one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    files = spark.read.schema(SEGMENTS).parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    documents = files.mapInArrow(_documents, "shard int, doc_id long, start long, n_tokens long, ids binary")
    return documents.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"
    )
