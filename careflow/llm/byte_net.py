"""A byte convolutional network for text windows, trained and applied in numpy.

A window is a fixed number of UTF-8 bytes. Filters of several widths slide over it;
each keeps its largest response, and a softmax layer turns these into class
probabilities. A filter's response to bytes is a sum of table entries, one table
for each place in the filter, which is the convolution of one-hot bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Bytes that start in one window, a power of two. A window also sees the next few, so no run of bytes is lost at its end.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
_SEEN = WINDOW + max(WIDTHS) - 1
#: Windows convolved at once; their responses stay in the processor's cache.
SLICE = 16
#: Windows in a training step.
BATCH = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def fold_case(raw: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Western European languages."""
    low = _LOWER[raw]
    accented = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E)) + 1
    low[accented] += 32
    return low


def windows(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of many texts as rows of bytes, the first window of each text, and bytes in each window."""
    sizes = np.diff(offsets)
    bounds = np.concatenate([[0], np.cumsum(-(-sizes // WINDOW))])
    row = np.repeat(np.arange(len(sizes)), np.diff(bounds))
    starts = offsets[row] + (np.arange(bounds[-1]) - bounds[row]) * WINDOW
    left = offsets[row + 1] - starts
    padded = np.concatenate([fold_case(raw), np.zeros(_SEEN, np.uint8)])
    seen = np.lib.stride_tricks.sliding_window_view(padded, _SEEN)[starts]
    seen[np.arange(_SEEN) >= left[:, None]] = 0
    return seen, bounds, np.minimum(left, WINDOW)


@dataclass
class ByteNet:
    """The weights: one table (width, 256, FILTERS) for each filter width, and the softmax layer."""

    labels: list[str]
    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @cached_property
    def _pairs(self) -> list[list[tuple[int, np.ndarray]]]:
        """The tables summed for two places at once, which halves the lookups: (place, table by byte pair)."""
        paired = []
        for table in self.tables:
            twos = range(0, len(table) - 1, 2)
            parts = [(k, (table[k][:, None] + table[k + 1][None]).reshape(1 << 16, FILTERS)) for k in twos]
            if len(table) % 2:  # a lone last place ignores the byte after it
                parts.append((len(table) - 1, np.repeat(table[-1], 256, axis=0)))
            paired.append(parts)
        return paired

    def responses(self, seen: np.ndarray) -> np.ndarray:
        """Each filter's largest response in each window."""
        seen = np.pad(seen, ((0, 0), (0, 1))).astype(np.int64)
        pairs = seen[:, :-1] * 256 + seen[:, 1:]
        largest = []
        for parts in self._pairs:
            total, *others = (table.take(pairs[:, k : WINDOW + k], axis=0) for k, table in parts)
            for other in others:
                total += other
            while total.shape[1] > 1:  # halving is much faster than a maximum along the middle axis
                half = total.shape[1] // 2
                total = np.maximum(total[:, :half], total[:, half:], out=total[:, :half])
            largest.append(total[:, 0])
        return np.concatenate(largest, axis=1)

    def located(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same while training, with the position of each largest response."""
        totals = []
        for table in self.tables:
            totals.append(sum(table[k].take(seen[:, k : WINDOW + k], axis=0) for k in range(len(table))))
        at = [total.argmax(axis=1) for total in totals]
        most = [np.take_along_axis(t, a[:, None], axis=1)[:, 0] for t, a in zip(totals, at, strict=True)]
        return np.concatenate(most, axis=1), np.concatenate(at, axis=1)

    def probabilities(self, seen: np.ndarray) -> np.ndarray:
        """Class probabilities of every window."""
        parts = [self.responses(seen[k : k + SLICE]) for k in range(0, len(seen), SLICE)]
        pooled = np.concatenate(parts) if parts else np.zeros((0, len(self.dense)), np.float32)
        return softmax(np.maximum(pooled, 0) @ self.dense + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Rows of scores as probabilities."""
    e = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return e / e.sum(axis=1, keepdims=True)


def train(seen: np.ndarray, classes: np.ndarray, labels: list[str], epochs: int = 12, rate: float = 0.01) -> ByteNet:
    """Fit a network to labelled windows with Adam; the same input gives the same weights."""
    rng = np.random.default_rng(1)
    tables = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    for table in tables:
        table[:, 0] = 0  # padding adds nothing
    width = FILTERS * len(WIDTHS)
    dense = rng.normal(0, 0.1, (width, len(labels))).astype(np.float32)
    net = ByteNet(labels, tables, dense, np.zeros(len(labels), np.float32))
    weights = [*net.tables, net.dense, net.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(seen))
        for k in range(0, len(order), BATCH):
            batch = order[k : k + BATCH]
            x, step = seen[batch], step + 1
            pooled, at = net.located(x)
            active = np.maximum(pooled, 0)
            error = softmax(active @ net.dense + net.bias)
            error[np.arange(len(batch)), classes[batch]] -= 1
            error /= len(batch)
            back = (error @ net.dense.T) * (pooled > 0)
            slopes = [np.zeros_like(t) for t in net.tables]
            for f, slope in enumerate(slopes):
                own = slice(f * FILTERS, (f + 1) * FILTERS)
                for place in range(len(slope)):
                    # Only the byte run with the largest response moves a filter.
                    held = np.take_along_axis(x, at[:, own] + place, axis=1)
                    np.add.at(slope[place], (held, np.arange(FILTERS)), back[:, own])
                slope[:, 0] = 0
            slopes += [active.T @ error, error.sum(axis=0)]
            for w, slope, m, s in zip(weights, slopes, means, squares, strict=True):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net
