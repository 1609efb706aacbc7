"""Encoding and decoding with a SentencePiece BPE model, by vectorised merge rounds.

The characters of many words stand in one flat array of symbols. In each round,
every word merges its leftmost pair of the lowest rank, all words at once. Then the
array is compacted, and words without a pair that the model knows leave it.

Long words would take many rounds, so they merge in several places at once. What a
merge sets off contains the merged piece and thus stays within the longest piece's
length. Hence a pair need not wait for pairs more than ``reach`` symbols away, and equal
pairs merge together up to the first whose piece starts a pair that would go before them.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from careflow.llm.tokens import Lists, TextEncoder, lists, take

#: How pieces write a blank.
BLANK = "▁"
#: The rank of a pair that makes no piece.
NONE = np.iinfo(np.int32).max
#: Texts are encoded or decoded this many at a time.
SLICE_ROWS = 100
#: A worker forgets its words when it knows more than this many.
KNOWN_WORDS = 400_000

_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def default_model() -> str:
    """The model file used unless a job is given another path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """A BPE model file with byte pieces, whose normalisation only escapes blanks and puts one in front."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.size, self.begin, self.end = model.get_piece_size(), model.bos_id(), model.eos_id()
        names = [model.id_to_piece(i) for i in range(self.size)]
        self._byte_ids = np.array([i for i in range(self.size) if model.is_byte(i)], np.int32)
        other = {*self._byte_ids.tolist()} | {i for i in range(self.size) if model.is_control(i) or model.is_unknown(i)}
        pieces = {name: i for i, name in enumerate(names) if i not in other}
        if (
            len(self._byte_ids) != 256
            or any(model.is_unused(i) for i in range(self.size))
            or model.normalize(" a  Ａ\t") != f"{BLANK}{BLANK}a{BLANK}{BLANK}Ａ\t"
            or any(re.search(f"[^{BLANK}]{BLANK}", name) for name in pieces)
        ):
            raise ValueError(f"{path} is not a model of the supported kind")
        scores = np.array([model.get_score(i) for i in range(self.size)])
        self._index_pairs(pieces, np.unique(-scores, return_inverse=True)[1].astype(np.int32))
        self._index_characters(pieces)
        self._blanks = self._cut_runs_of_blanks(model, pieces)
        surface = [b"" if i in other else name.replace(BLANK, " ").encode() for i, name in enumerate(names)]
        for byte, i in enumerate(self._byte_ids):
            surface[i] = bytes([byte])
        surface[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._surface = lists(surface)
        self._blank_first = np.array([i not in other and name.startswith(BLANK) for i, name in enumerate(names)])
        self._silent = np.array([model.is_control(i) for i in range(self.size)])

    def _index_pairs(self, pieces: dict[str, int], ranks: np.ndarray) -> None:
        """Which two symbols make which piece. A character that is no piece has a symbol above all pieces."""
        found = []
        for name, piece in pieces.items():
            for k in range(1, len(name)):
                sides = [pieces.get(s, self.size + ord(s) if len(s) == 1 else None) for s in (name[:k], name[k:])]
                if None not in sides:
                    found.append((sides[0] << 21 | sides[1], piece))
        self._pairs, made = np.array(sorted(found), np.int64).reshape(-1, 2).T
        self._made, self._ranks = made.astype(np.int32), ranks[made]
        self.reach = 2 * max(map(len, pieces)) + 2

    def _index_characters(self, pieces: dict[str, int]) -> None:
        """The symbol of every character, and which characters stand side by side in some piece."""
        self._symbols = np.arange(0x110000, dtype=np.int32) + self.size
        for name, piece in pieces.items():
            if len(name) == 1:
                self._symbols[ord(name)] = piece
        neighbours = sorted({(ord(a), ord(b)) for name in pieces for a, b in zip(name, name[1:])})
        joining = sorted({c for pair in neighbours for c in pair})
        self._joining = np.zeros(0x110000, np.int16)
        self._joining[joining] = np.arange(1, len(joining) + 1)
        self._side_by_side = np.zeros((len(joining) + 1, len(joining) + 1), bool)
        for a, b in neighbours:
            self._side_by_side[self._joining[a], self._joining[b]] = True

    def _cut_runs_of_blanks(self, model: SentencePieceProcessor, pieces: dict[str, int]) -> int:
        """The length of the pieces that long runs of blanks merge into, from the left, after everything else; 0 if they don't."""
        runs = {name: model.get_score(i) for name, i in pieces.items() if len(name) > 1 and not name.strip(BLANK)}
        if set(runs.values()) != {min(map(model.get_score, pieces.values()))}:
            return 0
        longest = max(runs, key=len)
        return len(longest) if model.encode(" " * (3 * len(longest) - 1)) == [pieces[longest]] * 3 else 0

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of pairs of symbols."""
        keys = left.astype(np.int64) << 21 | right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._ranks[at], NONE), self._made[at]

    def _cuts(self, codes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where no piece can span two neighbouring characters; also between words."""
        classes = self._joining[codes]
        cut = np.ones(len(codes), bool)
        cut[1:] = (words[1:] != words[:-1]) | ~self._side_by_side[classes[:-1], classes[1:]]
        if self._blanks:
            blank = codes == ord(BLANK)
            place = np.arange(len(codes))
            run = place - np.maximum.accumulate(np.where(blank & ~cut & np.roll(blank, 1), 0, place))
            cut |= blank & (run % self._blanks == 0)
        return cut

    def learn(self, words: list[str]) -> Lists:
        """The ids of each word (its blanks as ``BLANK``)."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        symbols = self._symbols[codes]
        merged = merge(self, symbols, np.cumsum(self._cuts(codes, owner)))
        left = np.flatnonzero(~merged)
        symbols, owner = symbols[left], owner[left]
        # Characters that are no piece become their bytes.
        unknown, place = np.unique(np.maximum(symbols, self.size - 1), return_inverse=True)
        spelled = lists([self._byte_ids[list(chr(code - self.size).encode())] if code >= self.size else [] for code in unknown])
        pieces = np.arange(self.size, dtype=np.int32), np.arange(self.size + 1)
        source = np.concatenate([pieces[0], spelled[0]]), np.concatenate([pieces[1], self.size + spelled[1][1:]])
        ids, starts = take(source, np.where(symbols < self.size, symbols, self.size + place))
        return ids, starts[np.searchsorted(owner, np.arange(len(words) + 1))]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The text of each list of ids. The blank in front of a text is left out; broken characters become U+FFFD."""
        raw, to = take(self._surface, ids)
        raw = raw.astype(np.uint8)
        # The first piece with a text, of each list that has one.
        heard = np.flatnonzero(~self._silent[ids])
        first = np.searchsorted(heard, starts[:-1])
        some = first < len(heard)
        first = np.where(some, heard[np.minimum(first, len(heard) - 1)] if len(heard) else 0, 0)
        some &= first < starts[1:]
        skip = np.zeros(len(starts) - 1, np.int64)
        skip[some] = self._blank_first[ids[first[some]]]
        data = memoryview(np.ascontiguousarray(raw))
        bounds = zip((to[starts[:-1]] + skip).tolist(), to[starts[1:]].tolist(), strict=True)
        return [str(data[a:b], "utf-8", "each-byte") for a, b in bounds]


def _nearby_lowest(ranks: np.ndarray, reach: int) -> np.ndarray:
    """The lowest rank within ``reach`` places on either side."""
    width, window = 2 * reach + 1, np.pad(ranks, reach, constant_values=NONE)
    span = 1
    while 2 * span <= width:
        window = np.minimum(window[:-span], window[span:])
        span *= 2
    return np.minimum(window[: len(ranks)], window[width - span :][: len(ranks)])


def _chosen(model: PieceModel, symbols, groups, starts, ranks, made) -> np.ndarray:
    """The pairs that merge in this round."""
    sizes = np.diff(np.append(starts, len(symbols)))
    lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
    if sizes.max() > model.reach:
        lowest = np.where(np.repeat(sizes > model.reach, sizes), _nearby_lowest(ranks, model.reach), lowest)
    low = np.flatnonzero((ranks == lowest) & (ranks < NONE))
    # Of overlapping equal pairs every other one merges, counted from the first, which must be among them.
    head = np.append(True, np.diff(low) > 1)
    first = low[np.flatnonzero(head)[np.cumsum(head) - 1]]
    waiting = (first > 0) & (ranks[first - 1] == ranks[first])
    low = low[~waiting & ((low - first) % 2 == 0)]
    apart = np.append(True, (groups[low[1:]] != groups[low[:-1]]) | (np.diff(low) > model.reach))
    if apart.all():
        return low
    before, after = np.maximum(low - 1, 0), np.minimum(low + 2, len(symbols) - 1)
    touching = np.append(False, np.diff(low) == 2)
    left = np.where(touching, np.roll(made[low], 1), symbols[before])
    new_left = np.where((groups[before] == groups[low]) & (low > 0), model.lookup(left, made[low])[0], NONE)
    new_right = np.where((groups[after] == groups[low]) & (low + 2 < len(symbols)), model.lookup(made[low], symbols[after])[0], NONE)
    leads = np.minimum(new_left, new_right) <= ranks[low]
    earlier = np.cumsum(leads) - leads
    return low[earlier == earlier[np.flatnonzero(apart)[np.cumsum(apart) - 1]]]


def merge(model: PieceModel, symbols: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Merge the symbols of each group in place; returns which symbols went into the one before them."""
    gone = np.zeros(len(symbols), bool)
    place, now = np.arange(len(symbols)), symbols.copy()
    ranks, made = _pairs_from(model, now, groups, place)
    while len(now):
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        busy = np.repeat(np.minimum.reduceat(ranks, starts) < NONE, np.diff(np.append(starts, len(now))))
        if not busy.all():
            place, now, groups, ranks, made = (x[busy] for x in (place, now, groups, ranks, made))
            continue
        low = _chosen(model, now, groups, starts, ranks, made)
        now[low] = symbols[place[low]] = made[low]
        gone[place[low + 1]] = True
        kept = np.ones(len(now), bool)
        kept[low + 1] = False
        place, now, groups, ranks, made = (x[kept] for x in (place, now, groups, ranks, made))
        low = low - np.arange(len(low))
        changed = np.concatenate([low, low[low > 0] - 1])
        ranks[changed], made[changed] = _pairs_from(model, now, groups, changed)
    return gone


def _pairs_from(model: PieceModel, symbols: np.ndarray, groups: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and piece of the pairs that start at ``at``."""
    after = np.minimum(at + 1, len(symbols) - 1)
    ranks, made = model.lookup(symbols[at], symbols[after])
    return np.where((groups[after] == groups[at]) & (after > at), ranks, NONE), made


def _words(text: str) -> list[str]:
    """Runs of blanks with the characters after them; the first blank is the one put in front."""
    return _WORD.findall(BLANK + text.replace(" ", BLANK)) if text else []


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> TextEncoder:
    """This worker's encoder for a model file; it puts the model's begin and end ids around each text."""
    model = _model(path)
    return TextEncoder(_words, model.learn, [model.begin], [model.end], KNOWN_WORDS)


def encode_pieces(docs: DataFrame, model: str | None = None, decoded: bool = False) -> DataFrame:
    """Return doc_id and ids (little-endian 32-bit integers) for every row of ``docs`` (doc_id, text).

    The ids are those of the sentencepiece library, with the begin and end ids. A
    null text is empty and has only these two. With ``decoded``, a column text holds what
    the ids decode to, which shows what encoding loses. Repeated rows come back as often as
    they are given; other columns are ignored.
    """
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(row, SLICE_ROWS)
                ids, starts = piece_encoder(path).encode(part.column("text").to_pylist())
                raw = memoryview(ids.astype("<u4")).cast("B")
                packed = [raw[4 * a : 4 * b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
                columns = {"doc_id": part.column("doc_id"), "ids": pa.array(packed, pa.binary())}
                if decoded:
                    columns["text"] = pa.array(_model(path).decode(ids, starts), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary" + ", text string" * decoded)


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Return doc_id, ids and their text for every row of ``encoded``, as ``encode_pieces`` returns it.

    Null ids give a null text. A byte that belongs to no character becomes U+FFFD.
    """
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(row, SLICE_ROWS)
                packed = part.column("ids").to_pylist()
                starts = np.concatenate([[0], np.cumsum([len(p or b"") // 4 for p in packed])]).astype(np.int64)
                texts = _model(path).decode(np.frombuffer(b"".join(p or b"" for p in packed), "<u4").astype(np.int64), starts)
                texts = pa.array([None if p is None else t for p, t in zip(packed, texts, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
