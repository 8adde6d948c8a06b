"""Counts of word sequences held in a weighted acyclic automaton.

The automaton reads a phrase word by word and gives its count. It is built from the sorted phrases
of one shard of text, level by level from the last words back: as soon as all that can follow a
phrase is known, it is frozen as a state, and equal states are stored once. Automata are cut into
ranges of phrases, so that those of many shards can be joined and added up range by range.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LOW = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Level:
    """The sorted phrases of one length: their first words as a place in the level above, the last word and the count."""

    above: np.ndarray
    word: np.ndarray
    count: np.ndarray


def _pack(array: np.ndarray) -> bytes:
    return array.astype("<u4").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4").astype(np.int64)


def count_phrases(words: np.ndarray, longest: int) -> list[Level]:
    """Count all phrases of up to ``longest`` words. ``words`` are numbers in sorted order of the words; -1 ends a piece."""
    levels = []
    at = np.flatnonzero(words >= 0)
    place = np.zeros(len(at), dtype=np.int64)
    for size in range(longest):
        keys, place, count = np.unique(place.astype(np.uint64) << np.uint64(32) | words[at + size].astype(np.uint64), return_inverse=True, return_counts=True)
        levels.append(Level((keys >> np.uint64(32)).astype(np.int64), (keys & _LOW).astype(np.int64), count))
        goes_on = at + size + 1 < len(words)
        goes_on[goes_on] = words[at[goes_on] + size + 1] >= 0
        at, place = at[goes_on], place[goes_on]
    return levels


def cut(levels: list[Level], vocabulary: list[bytes], bounds: list[tuple[bytes, bytes]]) -> Iterator[tuple[int, list[slice]]]:
    """The phrases from each of the sorted bounds (two words) to the next, as a slice of every level; 0 is before the first."""
    first, second = levels[0].word, levels[1]
    starts = [[0] * len(levels)]
    for one, two in bounds:
        word = bisect_left(vocabulary, one)
        known = word < len(vocabulary) and vocabulary[word] == one
        top = int(np.searchsorted(first, word))
        below = int(np.searchsorted(second.above, top))
        if known and top < len(first) and first[top] == word:
            below += int(np.searchsorted(second.word[below:np.searchsorted(second.above, top, "right")], bisect_left(vocabulary, two)))
            top += bool(two)
        places = [top, below]
        for level in levels[2:]:
            places.append(int(np.searchsorted(level.above, places[-1])))
        starts.append(places)
    starts.append([len(level.word) for level in levels])
    for number, (start, end) in enumerate(zip(starts, starts[1:])):
        if start != end:
            yield number, [slice(*ends) for ends in zip(start, end)]


def freeze(levels: list[Level], part: list[slice], vocabulary: list[bytes]) -> dict[str, object]:
    """The automaton of a part: single words, the states behind two words or more, and the words used."""
    top, second = levels[0], levels[1]
    labels = [top.word[part[0]], top.word[second.above[part[1]]], *[level.word[p] for level, p in zip(levels[1:], part[1:])]]
    used, own = np.unique(np.concatenate(labels), return_inverse=True)
    own = np.split(own, np.cumsum([len(x) for x in labels])[:-1])
    states = np.zeros(len(labels[-1]), dtype=np.int64)  # nothing follows the longest phrases
    arcs = []
    for size in range(len(levels) - 1, 1, -1):
        level, p = levels[size], part[size]
        rows = np.stack([own[size + 1], level.count[p], states], axis=1).astype("<u4").tobytes()
        ends = np.searchsorted(level.above[p], np.arange(part[size - 1].start, part[size - 1].stop), "right").tolist()
        register: dict[bytes, int] = {}
        states = np.array([register.setdefault(rows[a * 12:b * 12], len(register)) for a, b in zip([0, *ends], ends)], dtype=np.int64)
        arcs.append([b"".join(register), _pack(np.array([len(state) // 12 for state in register], dtype=np.int64))])
    return {"words": b" ".join([vocabulary[i] for i in used.tolist()]),
            "single": _pack(np.stack([own[0], top.count[part[0]]])),
            "double": _pack(np.stack([own[1], own[2], second.count[part[1]], states])),
            "arcs": [x for pair in reversed(arcs) for x in pair]}


def unroll(automaton: dict[str, object], number: dict[bytes, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """All phrases of an automaton by length: a row of word numbers for each, and the counts.

    ``number`` gives every word its number and takes in new words.
    """
    own = np.array([number.setdefault(w, len(number)) for w in automaton["words"].split(b" ")], dtype=np.int64)
    word, count = _unpack(automaton["single"]).reshape(2, -1)
    found = [(own[word][:, None], count)]
    one, two, count, state = _unpack(automaton["double"]).reshape(4, -1)
    phrases = np.stack([own[one], own[two]], axis=1)
    found.append((phrases, count))
    for data, sizes in zip(automaton["arcs"][::2], automaton["arcs"][1::2]):
        arcs, sizes = _unpack(data).reshape(-1, 3), _unpack(sizes)
        taken = sizes[state]
        firsts = (np.cumsum(sizes) - sizes)[state] - (np.cumsum(taken) - taken)
        arcs = arcs[np.repeat(firsts, taken) + np.arange(taken.sum())]
        phrases = np.column_stack([np.repeat(phrases, taken, axis=0), own[arcs[:, 0]]])
        found.append((phrases, arcs[:, 1]))
        state = arcs[:, 2]
    return found


def add_up(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal phrases (rows) once, with the sum of their counts."""
    place = np.zeros(len(phrases), dtype=np.int64)
    for words in phrases.T:
        _, first, place = np.unique(place.astype(np.uint64) << np.uint64(32) | words.astype(np.uint64), return_index=True, return_inverse=True)
    return phrases[first], np.bincount(place, counts).astype(np.int64)
