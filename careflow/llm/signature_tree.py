"""Set-similarity join inside one block, by dual traversal of signature trees.

A tree's leaves are token sets as bitmaps. Every inner node holds the OR of its
children's bitmaps and the range of their set sizes, so the bits two nodes share
bound the overlap of any two sets below them. Traversing two trees together drops
a pair of nodes, and all pairs of sets under it, as soon as that bound or the
size ranges rule out a link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

FANOUT = 8
#: Node pairs are compared in slices of at most this many 64-bit words.
SLICE_WORDS = 1 << 20
#: So many node pairs are followed further down at once; each has up to FANOUT**2 pairs below it.
SLICE_PAIRS = 1 << 12


@dataclass
class Level:
    """The nodes of one depth: OR-combined bitmaps and set-size ranges."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One bit for each token that at least two of the sets hold.

    Tokens of a single set cannot add to an overlap, so a leaf's shared bits
    count its overlap exactly.
    """
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    shared = tokens[counts > 1]
    width = max(1, -(-len(shared) // 64))
    bits = np.zeros((len(sets), width), dtype=np.uint64)
    for row, held in enumerate(sets):
        at = np.searchsorted(shared, held)
        inside = at < len(shared)
        at = at[inside][shared[at[inside]] == held[inside]]
        flags = np.zeros(width * 64, dtype=np.uint8)
        flags[at] = 1
        bits[row] = np.packbits(flags).view(np.uint64)
    return bits


def build_tree(bits: np.ndarray, sizes: np.ndarray) -> list[Level]:
    """Levels from the leaves up to one root."""
    levels = [Level(bits, sizes, sizes)]
    while len(levels[-1].least) > 1:
        below = levels[-1]
        starts = np.arange(0, len(below.least), FANOUT)
        levels.append(
            Level(
                np.bitwise_or.reduceat(below.bits, starts, axis=0),
                np.minimum.reduceat(below.least, starts),
                np.maximum.reduceat(below.most, starts),
            )
        )
    return levels


def _possible(a: Level, b: Level, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets below nodes i and j can still reach the similarity."""
    fits = (100 * a.most[i] >= percent * b.least[j]) & (100 * b.most[j] >= percent * a.least[i])
    kept = np.flatnonzero(fits)
    step = max(1, SLICE_WORDS // a.bits.shape[1])
    for k in range(0, len(kept), step):
        part = kept[k : k + step]
        overlap = np.bitwise_count(a.bits[i[part]] & b.bits[j[part]]).sum(axis=1, dtype=np.int64)
        fits[part] = (100 + percent) * overlap >= percent * (a.least[i[part]] + b.least[j[part]])
    return fits


def _children(nodes: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    first = nodes * FANOUT
    return first, np.minimum(first + FANOUT, below) - first


def _below(i: np.ndarray, j: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each node's children with the partner it had."""
    first, count = _children(i, size)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(first, count) + offset, np.repeat(j, count)


def traverse(a: list[Level], b: list[Level], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All linked pairs of leaves in parts of bounded size; of a tree with itself, each pair once."""
    same, start = a is b, np.zeros(1, dtype=np.int64)
    waiting = [(len(a) - 1, len(b) - 1, start, start)]
    while waiting:
        da, db, i, j = waiting.pop()
        if (da or db) and len(i) > SLICE_PAIRS:
            waiting += [(da, db, i[k : k + SLICE_PAIRS], j[k : k + SLICE_PAIRS]) for k in range(0, len(i), SLICE_PAIRS)]
            continue
        fits = _possible(a[da], b[db], i, j, percent)
        i, j = i[fits], j[fits]
        if not da and not db:
            yield (i[i < j], j[i < j]) if same else (i, j)
            continue
        if da >= db:
            da -= 1
            i, j = _below(i, j, len(a[da].least))
        if db > da or same:
            db -= 1
            j, i = _below(j, i, len(b[db].least))
        if same:
            i, j = i[i <= j], j[i <= j]
        waiting.append((da, db, i, j))


def _ordered(sets: list[np.ndarray], members: np.ndarray) -> np.ndarray:
    """Members with like sets side by side: by their smallest tokens, then size."""
    keys = np.array([[s[0], s[min(1, len(s) - 1)], len(s)] for s in (sets[m] for m in members)])
    return members[np.lexsort((keys[:, 2], keys[:, 1], keys[:, 0]))]


def linked_pairs(
    sets: list[np.ndarray], right: np.ndarray | None, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indexes of all pairs of sets whose Jaccard similarity is at least ``percent`` %, in parts.

    ``sets`` hold sorted distinct tokens and are not empty. With ``right``, a
    flag for each set, only pairs of an unflagged and a flagged set count.
    """
    sizes, bits = np.array([len(s) for s in sets]), bitmaps(sets)
    everyone = np.arange(len(sets))
    sides = [everyone] if right is None else [everyone[~right], everyone[right]]
    if not all(len(side) for side in sides):
        return
    sides = [_ordered(sets, side) for side in sides]
    trees = [build_tree(bits[side], sizes[side]) for side in sides]
    for i, j in traverse(trees[0], trees[-1], percent):
        yield sides[0][i], sides[-1][j]


def spanning_labels(size: int, links: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index that links lead to, for each of ``size`` nodes. Links are used up part by part."""
    label = np.arange(size)
    for i, j in links:
        # What earlier parts have joined stays joined.
        label = _labels(np.concatenate([i, np.arange(size)]), np.concatenate([j, label]), size)
    return label


def _labels(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    label = np.arange(size)
    while True:
        new = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
