"""64-bit hashes of words and word shingles, computed over whole Arrow columns of text.

A-Z count as a-z. Words are runs of bytes other than space and the control
characters tab to carriage return. A text's shingle set holds its distinct
runs of five words; a text of one to four words has its whole sequence as its
only shingle, and a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from calora.llm.tables import text_bytes

SHINGLE_WORDS = 5
#: Bytes hashed at once; a longer text is cut at white space, so memory stays bounded.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_ODD = _random.integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the hash."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _chunk_words(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; no word runs over a text's start."""
    inside = ~_WHITE[data]
    joined = inside[1:] & inside[:-1]
    cuts = text_starts[(text_starts > 0) & (text_starts < len(data))]
    joined[cuts - 1] = False
    first = np.flatnonzero(inside & ~np.concatenate(([False], joined)))
    last = np.flatnonzero(inside & ~np.concatenate((joined, [False]))) + 1
    length = max(CHUNK_BYTES, 1 << int(len(data)).bit_length())
    powers, inverses = _powers(length)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[: len(data)], out=sums[1:])
    hashes = (sums[last] - sums[first]) * inverses[first]
    return first, mix(hashes + (last - first).astype(np.uint64) * _ODD[7])


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text that is longer than a chunk."""
    parts, start = [], 0
    while start < len(data):
        end = min(start + CHUNK_BYTES, len(data))
        while end < len(data) and not _WHITE[data[end]]:
            white = np.flatnonzero(_WHITE[data[end : end + CHUNK_BYTES]])
            end = end + int(white[0]) if len(white) else min(end + CHUNK_BYTES, len(data))
        parts.append(_chunk_words(data[start:end], np.zeros(1, np.int64))[1])
        start = end
    return np.concatenate(parts)


def word_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of rows, in order: all their word hashes, and each row's offsets into them."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        starts = offsets[row : end + 1] - offsets[row]
        part = data[offsets[row] : offsets[end]]
        if len(part) == 0:
            yield np.zeros(0, np.uint64), np.zeros(end - row + 1, np.int64)
        elif len(part) > CHUNK_BYTES:
            words = _long_text_words(part)
            yield words, np.array([0, len(words)])
        else:
            first, words = _chunk_words(part, starts[:-1])
            yield words, np.searchsorted(first, starts)
        row = end


def _combined(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words."""
    total = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        total += words[k : len(words) - length + 1 + k] * _ODD[k]
    return mix(total)


def shingles(column: pa.Array, shorter: tuple[int, ...] = ()) -> Iterator[np.ndarray]:
    """Each row's shingle hashes in text order, repeats included, and then those of its runs of ``shorter`` lengths."""
    for words, offsets in word_hashes(column):
        runs = {n: _combined(words, n) for n in (SHINGLE_WORDS, *shorter) if len(words) >= n}
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            found = [runs[n][start : end - n + 1] for n in (SHINGLE_WORDS, *shorter) if end - start >= n]
            if 0 < end - start < SHINGLE_WORDS and end - start not in shorter:
                found.append(_combined(words[start:end], end - start))
            yield found[0] if len(found) == 1 else np.concatenate([words[:0], *found])


def shingle_sets(column: pa.Array, shorter: tuple[int, ...] = ()) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, sorted."""
    for hashes in shingles(column, shorter):
        hashes = np.sort(hashes)
        yield hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes
