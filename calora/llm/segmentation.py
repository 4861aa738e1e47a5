"""The N best segmentations of whole texts into SentencePiece pieces, and back to text.

Pieces are scored by Zipf's law on their rank in the model's vocabulary. A
forward Viterbi pass over the lattice of pieces gives the best score of every
prefix. A backward A* search then takes these scores as its heuristic; because
they are exact, it expands only what belongs to the next best segmentation.

A piece may hold a run of spaces, but none runs from a word into the space
after it, so a text's lattice falls into one small lattice per word with the
spaces before it. The distinct ones of a batch are solved together. The second-best
score of every word shows which places a text's next best segmentations can
change, and only those are searched further. With a model whose pieces do run
over word ends, a whole text is one lattice.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from calora.llm.piece_trie import PieceTrie, utf8_lengths
from calora.llm.tables import batch
from calora.llm.word_encoder import Remembered, distinct_words, gathered

#: Texts segmented at once, and words solved at once.
ROWS = 200
WORDS = 8000
#: Longest word (in characters) that is solved together with others.
LONGEST = 48
SPACE = "▁"
#: Stands for the character U+2581 of a text itself; no valid text holds this one.
LITERAL = "\ud800"
_TAIL = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_NEVER = float("-inf")


class PieceModel:
    """Pieces of a SentencePiece model file with their scores, and searches over them."""

    def __init__(self, definition: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        scores = -np.log(np.arange(size) + 2.7) - np.log(np.log(size))
        self.pieces: dict[str, tuple[int, float] | None] = {}
        self.bytes = [0] * 256
        self.output = [b""] * size
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
                self.output[i] = bytes([int(name[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.pieces[name] = (i, float(scores[i]))
                self.output[i] = name.replace(SPACE, " ").encode()
        self.byte_score = float(scores[-1])
        self.crosses = any(SPACE in name.lstrip(SPACE) for name in self.pieces)
        self.joined = {name[k : k + 2] for name in self.pieces for k in range(len(name) - 1) if name[k + 1] in _TAIL}
        for name in list(self.pieces):
            for end in range(1, len(name)):
                self.pieces.setdefault(name[:end], None)
        self.trie = PieceTrie(self.pieces, self.byte_score)
        self.others = Remembered()

    def _edges(self, word: str) -> tuple[list[list[tuple]], list[float]]:
        """Lattice edges by end, and the best score of every prefix."""
        size, get = len(word), self.pieces.get
        best: list[float] = [0.0] + [_NEVER] * size
        edges: list[list[tuple]] = [[] for _ in range(size + 1)]
        for start in range(size):
            found = []
            for end in range(start + 1, size + 1):
                piece = get(word[start:end], 0)
                if piece:
                    found.append((end, piece[1], piece[:1]))
                elif piece == 0:
                    break
            if not found or found[0][0] > start + 1:
                found.append((start + 1, *self._as_bytes(word[start])))
            for end, score, ids in found:
                edges[end].append((start, score, ids))
                best[end] = max(best[end], best[start] + score)
        return edges, best

    def _as_bytes(self, character: str) -> tuple[float, tuple[int, ...]]:
        ids = tuple(self.bytes[b] for b in character.replace(LITERAL, SPACE).encode())
        return self.byte_score * len(ids), ids

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word with their scores, best first."""
        edges, best = self._edges(word)
        heap, found, order = [(-best[-1], 0, len(word), 0.0, ())], [], 0
        visits = [0] * (len(word) + 1)
        while heap and len(found) < n:
            _, _, place, behind, ids = heapq.heappop(heap)
            if not place:
                found.append((behind, ids))
                continue
            visits[place] += 1
            if visits[place] > n:  # n endings from here are at least as good
                continue
            for start, score, piece in edges[place]:
                order += 1
                total = behind + score
                heapq.heappush(heap, (-(best[start] + total), order, start, total, piece + ids))
        return found

    def best(self, word: str) -> tuple[float, float, tuple[int, ...]]:
        """Best score, what the second-best segmentation loses (infinity if there is none), and the best ids."""
        size, get = len(word), self.pieces.get
        best, second = [0.0] + [_NEVER] * size, [_NEVER] * (size + 1)
        back: list = [None] * (size + 1)
        for start in range(size):
            before, after, single = best[start], second[start], False
            for end in range(start + 1, size + 1):
                piece = get(word[start:end], 0)
                if not piece:
                    if piece is None:
                        continue
                    break
                if end == start + 1:
                    single = True
                score = before + piece[1]
                if score > best[end]:
                    second[end] = max(best[end], after + piece[1])
                    best[end], back[end] = score, (start, piece[0])
                elif score > second[end]:
                    second[end] = score
            if not single:
                score, ids = self._as_bytes(word[start])
                end = start + 1
                if before + score > best[end]:
                    second[end] = max(best[end], after + score)
                    best[end], back[end] = before + score, (start, *ids)
                elif before + score > second[end]:
                    second[end] = before + score
        place, ids = size, []
        while place:
            place, *piece = back[place]
            ids.extend(reversed(piece))
        return best[-1], best[-1] - second[-1], tuple(reversed(ids))

    def options(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """:meth:`n_best` of a word, remembered."""
        key = f"{n} {word}"
        found = self.others.get(key)
        if found is None:
            found = self.n_best(word, n)
            self.others.keep(key, found, 200 * n)
        return found

    def _core(self, word: str) -> str:
        """A word without common punctuation at its end, which is solved apart where no piece could join the two."""
        core = word.rstrip(_TAIL)
        if self.crosses or core == word or not core or core[-1] + word[len(core)] in self.joined:
            return word
        return core

    def solved(self, word: str) -> tuple[float, float, tuple[int, ...]]:
        """Best score, loss and ids of a word with the spaces before it."""
        core = self._core(word)
        first, last = self.best(core), self.best(word[len(core) :])
        return first[0] + last[0], min(first[1], last[1]), first[2] + last[2]

    def all_solved(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """:meth:`solved` of all words: scores, losses, the ids one after another, and how many each word has."""
        long = [k for k, word in enumerate(words) if len(word) > LONGEST]
        parts = []
        for word in words:
            if len(word) > LONGEST:
                word = ""
            core = self._core(word)
            parts += core, word[len(core) :]
        scores, losses, ids, counts = self.trie.best(parts)
        scores, losses, counts = scores.reshape(-1, 2).sum(1), losses.reshape(-1, 2).min(1), counts.reshape(-1, 2).sum(1)
        if len(spelled := np.flatnonzero(ids < 0)):
            characters = -1 - ids[spelled]
            sizes, repeats = utf8_lengths(characters), np.ones(len(ids), np.int64)
            counts += np.bincount(np.searchsorted(np.cumsum(counts), spelled, "right"), sizes - 1, len(counts)).astype(np.int64)
            repeats[spelled] = sizes
            ids = np.repeat(ids, repeats)
            spelling = "".join(map(chr, characters.tolist())).replace(LITERAL, SPACE).encode()
            ids[ids < 0] = np.array(self.bytes)[np.frombuffer(spelling, np.uint8)]
        if long:
            places = (np.cumsum(counts) - counts)[long]
            scores[long], losses[long], others = zip(*(self.solved(words[k]) for k in long))
            counts[long] = [len(x) for x in others]
            ids = np.insert(ids, np.repeat(places, counts[long]), np.concatenate(others))
        return scores, losses, ids, counts

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of a text's ids, without the space put before its first word."""
        return b"".join(map(self.output.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=2)
def piece_model(definition: bytes) -> PieceModel:
    return PieceModel(definition)


def spaced_words(texts: pa.Array, whole: bool = False) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words with the spaces before them, the one at each place, and each row's offsets.

    A text's first word gets a space more, and spaces at its end are a word of
    their own. ``whole`` takes every text as one word.
    """
    if whole:
        coded = texts.dictionary_encode()
        units = [SPACE + t.replace(SPACE, LITERAL).replace(" ", SPACE) for t in coded.dictionary.to_pylist()]
        return units, coded.indices.to_numpy(), np.arange(len(texts) + 1)
    words, places, offsets = distinct_words(texts)
    words = words.to_pylist()
    units = [SPACE + w.replace(SPACE, LITERAL) for w in words]
    if "" in words:
        last = places != words.index("")
        last[offsets[1:] - 1] = True
        ends = np.flatnonzero(last)
        more = np.diff(ends, prepend=-1) - 1
        places, run = places[ends], np.flatnonzero(more)
        kinds, kind = np.unique(more[run] * len(words) + places[run], return_inverse=True)
        places[run] = len(units) + kind
        units += [SPACE * (k // len(words)) + units[k % len(words)] for k in kinds.tolist()]
        offsets = np.concatenate(([0], np.cumsum(last)))[offsets]
    return units, places, offsets


def combined(lists: list[list[float]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` smallest sums of one loss from each ascending list, with the choices."""
    first = (0,) * len(lists)
    heap, seen, found = [(sum(x[0] for x in lists), first)], {first}, []
    while heap and len(found) < n:
        loss, choice = heapq.heappop(heap)
        found.append((loss, choice))
        for k, x in enumerate(lists):
            if choice[k] + 1 < len(x):
                after = (*choice[:k], choice[k] + 1, *choice[k + 1 :])
                if after not in seen:
                    seen.add(after)
                    heapq.heappush(heap, (loss - x[choice[k]] + x[choice[k] + 1], after))
    return found


def _alternatives(model: PieceModel, words: list[str], places: np.ndarray, losses: np.ndarray, starts: np.ndarray, n: int) -> list[dict]:
    """The ``n`` best segmentations after the best one, as changes to it."""
    open_places = np.flatnonzero(np.isfinite(losses))
    if len(open_places) > n:
        open_places = np.sort(open_places[np.argsort(losses[open_places], kind="stable")[:n]])
    options = [model.options(words[places[k]], n + 1) for k in open_places.tolist()]
    out = []
    for loss, choice in combined([[o[0][0] - s for s, _ in o] for o in options], n + 1)[1:]:
        changes = [
            {"start": int(starts[place]), "length": len(option[0][1]), "ids": list(option[c][1])}
            for place, option, c in zip(open_places.tolist(), options, choice)
            if c
        ]
        out.append({"loss": loss, "changes": changes})
    return out


_ALTERNATIVES = "array<struct<loss:double,changes:array<struct<start:int,length:int,ids:array<int>>>>>"
_CHANGE = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
_ARROW_ALTERNATIVES = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(_CHANGE))]))


def _segment(definition: bytes, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(definition)
        for rows in batches:
            for first in range(0, len(rows), ROWS):
                part = rows.slice(first, ROWS)
                texts = part.column(1).fill_null("")
                words, places, offsets = spaced_words(texts, model.crosses)
                solved = [model.all_solved(words[k : k + WORDS]) for k in range(0, len(words), WORDS)]
                scores, losses, values, lengths = map(np.concatenate, zip(*solved))
                ids, sizes = gathered(values, lengths, places), lengths[places]
                ends = np.concatenate(([0], np.cumsum(sizes)))
                bounds, totals, others, exact = [0], [], [], []
                texts = texts.to_pylist()
                for i, text in enumerate(texts):
                    at = slice(offsets[i], offsets[i + 1]) if text else slice(0, 0)
                    own = ids[ends[at.start] : ends[at.stop]]
                    bounds.append(bounds[-1] + len(own))
                    totals.append(float(scores[places[at]].sum()))
                    more = text and n > 1
                    others.append(_alternatives(model, words, places[at], losses[places[at]], ends[at] - ends[at.start], n - 1) if more else [])
                    exact.append(model.decode(own) == text.encode())
                empty = np.repeat([not t for t in texts], np.diff(ends[offsets]))
                yield batch(
                    doc_id=part.column(0),
                    ids=pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[~empty].astype(np.int32))),
                    score=totals,
                    alternatives=pa.array(others, _ARROW_ALTERNATIVES),
                    round_trip=exact,
                )

    return run


def segment(docs: DataFrame, model_file: bytes, n_best: int = 3) -> DataFrame:
    """Segment every row's whole ``text``; one row per row of ``docs``.

    Returns ``doc_id``, ``ids`` (the best segmentation), its ``score``,
    ``alternatives`` (the next best, best first, each with the score that it
    loses and its changes: ``length`` ids from place ``start`` of ``ids``
    become other ids) and ``round_trip`` (whether the ids decode to the text).
    Characters without a piece become bytes. A NULL or empty text has no ids.
    The character U+2581 stands for a space in the model and is written as
    bytes, so it comes back as itself.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _segment(model_file, n_best),
        f"doc_id {kind}, ids array<int>, score double, alternatives {_ALTERNATIVES}, round_trip boolean",
    )


def _texts(definition: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(definition)
        for rows in batches:
            texts = [None if v is None else model.decode(np.array(v, np.int64)).decode("utf-8", "replace") for v in rows.column(1).to_pylist()]
            yield batch(doc_id=rows.column(0), text=pa.array(texts, pa.string()))

    return run


def decoded(encoded: DataFrame, model_file: bytes) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``ids`` (NULL stays NULL)."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(_texts(model_file), f"doc_id {kind}, text string")
