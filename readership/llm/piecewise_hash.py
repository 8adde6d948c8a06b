"""Fingerprints of texts that stay alike under edits: context-triggered piecewise hashing.

A rolling hash over the last ``CONTEXT`` bytes decides where a piece of text ends, so an edit
moves only the ends around it. The fingerprint lists a short hash of every piece. A piece is about
2^level bytes long. The level is the least that gives at most ``MOST_PIECES`` pieces, so
fingerprints are short however long the text is. The next two levels are listed as well, and texts
of different length are compared at a level that both have.

The likeness of two fingerprints follows from their edit distance in pieces: 1 if they are equal,
0 if no piece is shared in order or no level is common.

Rules: a null text counts as the empty text, whose fingerprint has no pieces. Two empty texts are
alike (1), an empty and a filled one are not (0). Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

CONTEXT = 7
MOST_PIECES = 64
LEVELS = 3
#: Bytes hashed at once, which bounds the memory that a long text takes.
BLOCK = 1 << 20


def _mixed(context: np.ndarray) -> np.ndarray:
    context = (context ^ (context >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return context ^ (context >> np.uint64(32))


def _ends(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The level up to which each byte ends a piece, and the running sum of the hashes before it."""
    levels, sums, total = [], [], np.uint64(0)
    padded = bytes(CONTEXT) + text
    for start in range(0, len(text), BLOCK):
        # the eight bytes up to each byte as one number, of which the last seven count
        context = np.ndarray(min(BLOCK, len(text) - start), "<u8", padded, start, (1,))
        hashes = _mixed(context >> np.uint64(8 * (8 - CONTEXT)))
        sums.append(np.cumsum(hashes) + total)
        total = sums[-1][-1]
        lowest = hashes & (~hashes + np.uint64(1))
        levels.append(np.bitwise_count(lowest - np.uint64(1)))
    return np.concatenate(levels), np.concatenate(sums)


def fingerprint_of(text: str) -> str:
    """``level:pieces:pieces:pieces`` with three hex digits for each piece."""
    data = text.encode()
    if not data:
        return "0" + ":" * LEVELS
    levels, sums = _ends(data)
    enough = np.cumsum(np.bincount(levels, minlength=65)[::-1])[::-1] < MOST_PIECES  # the last piece has no end of its own
    first = int(enough.argmax())
    ends = np.flatnonzero(levels >= first)
    parts = [str(first)]
    for level in range(first, first + LEVELS):
        ends = ends[levels[ends] >= level]
        cuts = sums[np.append(ends, len(data) - 1) if not len(ends) or ends[-1] < len(data) - 1 else ends]
        pieces = _mixed(np.diff(cuts, prepend=np.uint64(0))) >> np.uint64(52)
        parts.append("".join([f"{piece:03x}" for piece in pieces.tolist()]))
    return ":".join(parts)


def _in_order(a: str, b: str) -> int:
    """How many pieces two lists share in the same order; one bit of ``open`` stands for one piece of ``a``."""
    places: dict[str, int] = {}
    for bit, at in enumerate(range(0, len(a), 3)):
        places[a[at:at + 3]] = places.get(a[at:at + 3], 0) | 1 << bit
    every = open = (1 << len(a) // 3) - 1
    for at in range(0, len(b), 3):
        taken = open & places.get(b[at:at + 3], 0)
        if taken:
            open = (open + taken | open - taken) & every
    return (every ^ open).bit_count()


def likeness_of(a: str, b: str) -> float:
    """1 less the edit distance (pieces left out or put in) as a share of all pieces."""
    if a == b:
        return 1.0
    (level_a, *pieces_a), (level_b, *pieces_b) = a.split(":"), b.split(":")
    level = max(int(level_a), int(level_b))
    if level >= min(int(level_a), int(level_b)) + LEVELS:
        return 0.0
    pieces_a, pieces_b = pieces_a[level - int(level_a)], pieces_b[level - int(level_b)]
    return 6 * _in_order(pieces_a, pieces_b) / max(1, len(pieces_a) + len(pieces_b))


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array((fingerprint_of(text.as_py() or "") for text in texts), pa.string())


@F.arrow_udf(DoubleType())
def _likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(map(likeness_of, a.to_pylist(), b.to_pylist()), pa.float64())


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text column."""
    return _fingerprints((F.col(text) if isinstance(text, str) else text).cast("string"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprint columns are, from 0 to 1. Neither may be null."""
    return _likenesses(a, b)
