"""The best segmentations of many words at once, over a trie of pieces held in arrays.

Every node has a number. Its children's numbers are its ``first`` number plus
their characters' codes, and each knows its ``parent``, so that one step down
the trie is a few array lookups for all words together.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

_NEVER = float("-inf")


def utf8_lengths(characters: np.ndarray) -> np.ndarray:
    """Bytes that each code point takes in UTF-8."""
    return 1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF)


class PieceTrie:
    """Pieces with ids and scores; a character without a piece becomes its bytes."""

    def __init__(self, pieces: dict[str, tuple[int, float] | None], byte_score: float):
        """``pieces`` also has every beginning of a piece, as None if it is no piece itself."""
        self.byte_score = byte_score
        codes = {c: k for k, (c, _) in enumerate(Counter("".join(pieces)).most_common(), 1)}
        self.codes = np.zeros(0x110000, np.uint16 if len(codes) < 1 << 16 else np.int32)
        self.codes[[ord(c) for c in codes]] = list(codes.values())
        children = defaultdict(list)
        for name in pieces:
            children[name[:-1]].append(codes[name[-1]])
        used, free, at, first = {0}, len(codes) + 1, 0, {}
        for name in sorted(children, key=lambda name: (name != "", -len(children[name]))):
            some = children[name]
            if len(some) > 1:
                while not used.isdisjoint([at + c for c in some]):
                    at += 1
                first[name] = at
            else:  # fills a gap
                while free in used:
                    free += 1
                first[name] = free - some[0]
            used.update([first[name] + c for c in some])
        size = max(used) + len(codes) + 1
        self.first, self.parent = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.ids, self.scores = np.full(size, -1, np.int32), np.zeros(size)
        numbers = {"": -1} | {name: first[name[:-1]] + codes[name[-1]] for name in pieces}
        for name, piece in pieces.items():
            number = numbers[name]
            self.first[number], self.parent[number] = first.get(name, 0), numbers[name[:-1]]
            if piece:
                self.ids[number], self.scores[number] = piece

    def best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best score of every word, what its second-best segmentation loses, the best ids of all words, and how many each has.

        A character without a piece has one id, -1 minus its code point.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.int32)
        ends = np.cumsum(lengths + 1) - 1
        starts, codes = ends - lengths, self.codes[text]
        codes[ends] = 0
        best, second = np.full(len(text), _NEVER), np.full(len(text), _NEVER)
        best[starts] = 0
        taken, pieces = np.zeros(len(text), np.int32), np.zeros(len(text), np.int32)

        def reach(end: np.ndarray, length: int, piece: np.ndarray, score: np.ndarray, next_best: np.ndarray) -> None:
            old = best[end]
            better = score > old
            second[end] = np.maximum(np.minimum(score, old), np.where(better, next_best, second[end]))
            best[end] = np.maximum(score, old)
            end = end[better]
            taken[end], pieces[end] = length, piece[better]

        at, last = starts[lengths > 0], ends[lengths > 0]
        while len(at):
            start, before, after, node = at, best[at], second[at], codes[at].astype(np.int32)
            piece, score = self.ids[node], self.scores[node]
            if len(alone := np.flatnonzero(piece < 0)):
                characters = text[at[alone]]
                piece[alone], score[alone] = -1 - characters, self.byte_score * utf8_lengths(characters)
            reach(at + 1, 1, piece, before + score, after + score)
            length = 1
            while len(start):
                following = self.first[node] + codes[start + length]
                some = np.flatnonzero(self.parent[following] == node)
                start, before, after, node = start[some], before[some], after[some], following[some]
                length += 1
                piece = self.ids[node]
                if len(some := np.flatnonzero(piece >= 0)):
                    score = self.scores[node[some]]
                    reach(start[some] + length, length, piece[some], before[some] + score, after[some] + score)
            more = at + 1 < last
            at, last = at[more] + 1, last[more]
        chosen, place = np.zeros(len(text), bool), ends[lengths > 0]
        while len(place):
            chosen[place] = True
            place = place - taken[place]
            place = place[taken[place] > 0]
        counts = np.concatenate(([0], np.cumsum(chosen)))
        return best[ends], best[ends] - second[ends], pieces[chosen], counts[ends + 1] - counts[starts]
