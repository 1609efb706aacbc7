"""Token ids of whole texts, with each distinct word encoded only once per worker.

A tokenizer that never joins characters across a word boundary gives a text the
ids of its words in order. A Python worker keeps the ids of words it has seen,
which makes long runs of text mostly lookups.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The id appended to every document.
END_ID = 2
#: A worker forgets its words when it knows more than this many.
KNOWN_WORDS = 600_000
#: New words are given to the tokenizer in groups of this many, with this token between them.
GROUP_WORDS, SEPARATOR = 100, "|"
#: Other letters may become a letter and a mark when the tokenizer normalises them.
LETTERS = string.ascii_letters + "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
_LETTERS_AND_MARKS = re.compile(f"([{LETTERS}]+)([{re.escape(string.punctuation)}]*)")

Lists = tuple[np.ndarray, np.ndarray]  # values of all lists, and where each list starts (one more entry)


def lists(rows: Sequence[Sequence[int]]) -> Lists:
    """Lists of numbers as one flat array."""
    starts = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int64)
    return np.fromiter(chain.from_iterable(rows), np.int32, starts[-1]), starts


def take(source: Lists, rows: np.ndarray) -> Lists:
    """The lists of ``source`` at ``rows``, in that order."""
    values, starts = source
    sizes = starts[rows + 1] - starts[rows]
    to = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(to[-1]) + np.repeat(starts[rows] - to[:-1], sizes)], to


class Places(dict[str, int]):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


class TextEncoder:
    """Encodes texts word by word: ``split`` cuts a text into words, ``learn`` encodes words not seen before."""

    def __init__(
        self,
        split: Callable[[str], list[str]],
        learn: Callable[[list[str]], Lists],
        begin: Sequence[int],
        end: Sequence[int],
        known_words: int = KNOWN_WORDS,
    ) -> None:
        self._split, self._learn, self._begin, self._end, self._most = split, learn, list(begin), list(end), known_words
        self._forget()

    def _forget(self) -> None:
        self._index = Places()
        self._ids = np.zeros(1 << 16, dtype=np.int32)
        self._starts = np.zeros(1, dtype=np.int64)

    def _add(self, words: list[str]) -> None:
        ids, starts = self._learn(words)
        used = self._starts[-1]
        if used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[:used], np.zeros(2 * (used + len(ids)), np.int32)])
        self._ids[used : used + len(ids)] = ids
        self._starts = np.concatenate([self._starts, used + starts[1:]])

    def _places(self, texts: Sequence[str | None]) -> Lists:
        """The places in the index of each text's words."""
        at, counts = [], [0]
        for text in texts:
            words = self._split(text or "")
            at += map(self._index.__getitem__, words)
            counts.append(len(words))
        return np.array(at, dtype=np.int64), np.cumsum(counts)

    def encode(self, texts: Sequence[str | None]) -> Lists:
        """The ids of each text, between the encoder's begin and end ids; a null text is empty."""
        if len(self._index) > self._most:
            self._forget()
        known = len(self._index)
        places, ends = self._places(texts)
        if len(self._index) > known:
            self._add(list(islice(self._index, known, None)))
        inner, to = take((self._ids, self._starts), places)
        bounds = to[ends]
        before, after = len(self._begin), len(self._end)
        starts = bounds + np.arange(len(bounds)) * (before + after)
        ids = np.zeros(starts[-1], dtype=np.int32)
        inside = np.ones(starts[-1], dtype=bool)
        for places, marks in ((starts[:-1], self._begin), (starts[1:] - after, self._end)):
            for k, mark in enumerate(marks):
                ids[places + k], inside[places + k] = mark, False
        ids[inside] = inner
        return ids, starts


def default_tokenizer() -> str:
    """The tokenizer file used unless a job is given another path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(TextEncoder):
    """An encoder for Arrow texts whose words stand between ASCII blanks; only a batch's distinct words become strings."""

    def __init__(self, learn: Callable[[list[str]], Lists]) -> None:
        super().__init__(str.split, learn, [], [END_ID])

    def _places(self, texts: pa.Array) -> Lists:
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self._index.__getitem__, distinct), np.int64, len(distinct))
        return places[coded.indices.to_numpy()], words.offsets.to_numpy()


class _WordFile:
    """Encodes words with a tokenizer file that drops white space and case and keeps letters and marks apart."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        # Letters in lower case need the file's model and its spelling of each letter, but not its
        # normalising and splitting, which cost as much as the model.
        spell = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = str.maketrans({letter: spell(letter)[0][0] for letter in LETTERS.lower() + SEPARATOR})
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        ((self._between,),) = self._encode([SEPARATOR])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, texts: list[str]) -> list[list[int]]:
        spelled = [text.translate(self._spelling) for text in texts]
        return [e.ids for e in self._model.encode_batch_fast(spelled, add_special_tokens=False)]

    def _grouped(self, encode: Callable[[list[str]], list[list[int]]], parts: list[str]) -> Lists:
        """The ids of parts that hold no separator. One call for many parts costs far less than one for each."""
        groups = ["".join(f"{part} {SEPARATOR} " for part in parts[k : k + GROUP_WORDS]) for k in range(0, len(parts), GROUP_WORDS)]
        ids, _ = lists(encode(groups))
        ends = np.flatnonzero(ids == self._between)
        return np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])

    def learn(self, words: list[str]) -> Lists:
        """The ids of each word: those of its letters in lower case and of the marks behind them, if it is made so."""
        letters, others, alone = Places(), Places(), Places()  # parts that hold a separator go alone
        at, kinds = [], []
        for word in words:
            found = _LETTERS_AND_MARKS.fullmatch(word)
            rest = found[2] if found else word
            kind = alone if SEPARATOR in rest else others
            at += letters[found[1].lower() if found else ""], kind[rest]
            kinds.append(kind is alone)
        sources = [
            self._grouped(self._encode_letters, list(letters)),
            self._grouped(self._encode, list(others)),
            lists(self._encode(list(alone))),
        ]
        places = np.array(at, dtype=np.int64)
        places[1::2] += len(letters) + np.array(kinds, dtype=np.int64) * len(others)
        values = np.concatenate([ids for ids, _ in sources])
        sizes = np.concatenate([np.diff(starts) for _, starts in sources])
        ids, bounds = take((values, np.concatenate([[0], np.cumsum(sizes)])), places)
        return ids, bounds[::2]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    return WordEncoder(_WordFile(path).learn)
