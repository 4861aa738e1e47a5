"""Token ids of whole Arrow columns, encoding each distinct word once per batch."""

from __future__ import annotations

import os
import threading
import time
from array import array
from functools import lru_cache
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows encoded at once.
ROWS = 2000
#: Bytes that a Python worker spends on remembered words, and the longest word (in characters) that it remembers.
REMEMBERED_BYTES = 64 << 20
#: Seconds without use after which remembered words are forgotten, so that a worker leaves the memory to its next stage.
IDLE_SECONDS = 2
LONGEST = 48
#: What a remembered word takes beside its text and its result: Python's objects and the dictionary's place.
_ENTRY = 170
#: Words encoded at once.
_WORDS = 10_000
#: Words of small letters without a combining mark.
_LETTERS = "^[a-zß-öø-ÿ]+$"
#: Punctuation that never joins a letter or digit before it; ``|`` and ``>`` could end a special token.
_MARKS = r"([\p{L}\p{N}])([!-&(-/:;<=?@\[-`{}~])"


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct pieces between single spaces, the piece at each place, and each row's offsets."""
    lists = pc.split_pattern(texts.fill_null(""), " ")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), offsets - offsets[0]


def gathered(values: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values of the lists at ``places``, one after another."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[places]
    shift = np.repeat(starts[places] - (np.cumsum(taken) - taken), taken)
    return values[shift + np.arange(len(shift))]


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(definition)


@lru_cache(maxsize=2)
def _letter_tokenizer(definition: bytes):
    """The tokenizer for words of small letters, which need no normalizing, and which of its ids end a word.

    None if the tokenizer doesn't mark the ends of words.
    """
    from tokenizers import Tokenizer

    whole = _tokenizer(definition)
    suffix = getattr(whole.model, "end_of_word_suffix", None)
    if not suffix:
        return None
    tokenizer = Tokenizer(whole.model)
    tokenizer.pre_tokenizer = whole.pre_tokenizer
    ends = np.zeros(whole.get_vocab_size(), bool)
    ends[[i for token, i in whole.get_vocab().items() if token.endswith(suffix)]] = True
    return tokenizer, ends


_memories: WeakSet[Remembered] = WeakSet()


@lru_cache(maxsize=1)
def _start_watch() -> None:
    """Start the thread that clears memories which were not used since it last looked."""

    def watch() -> None:
        while True:
            time.sleep(IDLE_SECONDS)
            for memory in list(_memories):
                if not memory.in_use:
                    memory.forget()
                memory.in_use = False

    threading.Thread(target=watch, daemon=True).start()


class Remembered:
    """Results for words met before, in about ``REMEMBERED_BYTES`` at most.

    When half of that is full, the words met since the last time become the
    old half, and what was in it before is forgotten. So common words stay.
    One that comes back from the old half counts with the average size there.
    """

    def __init__(self):
        self.forget()
        self.in_use = True
        _memories.add(self)
        _start_watch()

    def forget(self) -> None:
        self.new, self.old, self.used, self.old_size = {}, {}, 0, 0

    def get(self, word: str):
        self.in_use = True
        found = self.new.get(word)
        if found is None and self.old:
            found = self.old.get(word)
            if found is not None:
                self.keep(word, found, self.old_size)
        return found

    def keep(self, word: str, result, size: int) -> None:
        """Remember ``result``, which takes ``size`` bytes, unless the word is very long."""
        if len(word) > LONGEST:
            return
        if self.used > REMEMBERED_BYTES // 2:
            self.old_size = self.used // max(len(self.new), 1) - _ENTRY
            self.new, self.old, self.used = {}, self.new, 0
        self.new[word] = result
        self.used += len(word) + size + _ENTRY


@lru_cache(maxsize=2)
def _remembered(definition: bytes) -> Remembered:
    """Ids by word, as unsigned 32-bit integers."""
    return Remembered()


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins words.

    Such a tokenizer gives a text the ids of its words one after another, so
    only distinct words are encoded. To it, case doesn't matter, a word also ends
    where punctuation follows a letter or digit, and small letters are one word.
    """

    def __init__(self, definition: bytes):
        self.definition = definition

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text (NULL: none)."""
        spaced = pc.replace_substring(texts.fill_null(""), "\n", " ")
        spaced = pc.replace_substring_regex(spaced, _MARKS, r"\1 \2")
        if not pc.any(pc.match_substring(spaced, "<|")).as_py():  # else a special token might appear
            spaced = pc.ascii_lower(spaced)
        words, places, offsets = distinct_words(spaced)
        plain = np.zeros(len(words), bool)
        if letters := _letter_tokenizer(self.definition):
            plain = pc.match_substring_regex(words, _LETTERS).to_numpy(zero_copy_only=False)
        order = np.argsort(~plain, kind="stable")
        places = np.argsort(order)[places]
        found = [_encode_letters(*letters, words.filter(pa.array(plain)))] if plain.any() else []
        found.append(self._encode_others(words.filter(pa.array(~plain)).to_pylist()))
        values, lengths = map(np.concatenate, zip(*found))
        ends = np.concatenate(([0], np.cumsum(lengths[places])))
        return gathered(values, lengths, places), np.diff(ends[offsets])

    def _encode_others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each has; words are remembered."""
        known = _remembered(self.definition)
        parts = [known.get(w) for w in words]
        new = [k for k, ids in enumerate(parts) if ids is None]
        for start in range(0, len(new), _WORDS):
            some = new[start : start + _WORDS]
            encoded = _tokenizer(self.definition).encode_batch_fast([words[k] for k in some], add_special_tokens=False)
            for k, found in zip(some, encoded):
                parts[k] = array("I", found.ids).tobytes()
                known.keep(words[k], parts[k], len(parts[k]))
        return np.frombuffer(b"".join(parts), np.uint32), np.fromiter(map(len, parts), np.int64, len(parts)) // 4


def _encode_letters(tokenizer, ends: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after another, and how many each has, encoding the words as running text."""
    parts = []
    for start in range(0, len(words), _WORDS):
        text = " ".join(words.slice(start, _WORDS).to_pylist())
        parts.append(np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32))
    ids = np.concatenate(parts)
    return ids, np.diff(np.flatnonzero(ends[ids]), prepend=-1)
