"""Find equal windows of long sequences without comparing every window.

A window is ``length`` consecutive items (words or bytes, each given as a 64-bit hash). Of the
short grams inside a window, the one with the smallest hash is its anchor. The choice depends
on the window's content alone, so equal windows have equal anchors at equal places.
Neighbouring windows mostly share their anchor and form a run. Looking for equal windows thus
comes down to looking for runs with equal anchors, of which there are far fewer.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Items handled at once; longer sequences are cut into overlapping blocks.
BLOCK = 1 << 16
_BITS = 20
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(32))


@functools.cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full((1 << _BITS) - 1, base, dtype=np.uint64)])


@dataclass(frozen=True)
class Runs:
    """Runs of windows in one block of sequences; positions count from the block's start."""

    first: np.ndarray  # first window
    count: np.ndarray  # number of windows
    anchor: np.ndarray  # hash of the anchor
    at: np.ndarray  # where the anchor starts
    sums: np.ndarray

    def content(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the items from ``start`` to before ``end``."""
        return _content(self.sums, start, end)

    def take(self, some: np.ndarray) -> Runs:
        return Runs(self.first[some], self.count[some], self.anchor[some], self.at[some], self.sums)


def _content(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64))[start])


def find_runs(items: np.ndarray, ends: np.ndarray, length: int, gram: int) -> Runs:
    """``ends`` are the ends of the sequences that ``items`` holds one after another."""
    n = len(items)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(items * _powers(_BASE)[:n], out=sums[1:])
    empty = np.empty(0, dtype=np.int64)
    if n < length:
        return Runs(empty, empty, empty.astype(np.uint64), empty, sums)
    at = np.arange(n - gram + 1)
    grams = _content(sums, at, at + gram)
    low = np.uint64((1 << _BITS) - 1)
    least, reach, wanted = (grams & ~low) | at.astype(np.uint64), 1, length - gram + 1
    while reach * 2 <= wanted:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < wanted:
        least = np.minimum(least[:len(least) - wanted + reach], least[wanted - reach:])
    anchors = (least & low).astype(np.int64)
    whole = np.ones(len(anchors), dtype=bool)  # windows that do not cross into the next sequence
    inner = ends[ends < n]
    crossing = np.zeros(n + 1, dtype=np.int64)
    np.add.at(crossing, np.maximum(inner - length + 1, 0), 1)
    np.add.at(crossing, inner, -1)
    whole &= np.cumsum(crossing)[:len(anchors)] == 0
    new = np.r_[True, (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])]
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(anchors)])
    first, count = first[whole[first]], count[whole[first]]
    return Runs(first, count, grams[anchors[first]], anchors[first], sums)


def blocks(lengths: list[int], length: int):
    """Deal sequences into blocks: lists of (sequence, start, end) that hold all windows once."""
    block, size = [], 0
    for sequence, total in enumerate(lengths):
        for start in range(0, max(0, total - length + 1), BLOCK):
            end = min(total, start + BLOCK + length - 1)
            if block and size + end - start > 2 * BLOCK:
                yield block
                block, size = [], 0
            block.append((sequence, start, end))
            size += end - start
    if block:
        yield block


def covered(runs: pa.ListScalar, length: int, total: int) -> np.ndarray:
    """Which of ``total`` items lie in a window that starts in one of the runs (``first``, ``count``)."""
    first, count = (runs.values.field(i).to_numpy() for i in range(2))
    change = np.bincount(first, minlength=total + 1) - np.bincount(first + count + length - 1, minlength=total + 1)
    return np.cumsum(change)[:-1] > 0
