"""Static binary-fuse filters: about nine bits a key, no false negatives.

A filter answers "may this key be in the set?" for a set that no longer changes. Each key
maps to one slot in each of three neighbouring segments, and the bytes in those slots
combine to the key's fingerprint. About one foreign key in 256 passes by chance.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER = struct.Struct("<QII")


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys ^ np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _place(keys: np.ndarray, seed: int, segments: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots (3 x keys) and fingerprints of the keys."""
    h = _mix(keys, seed)
    low = _mix(h, 0x9E3779B97F4A7C15)
    first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    mask = np.uint64(length - 1)
    slots = [(first + np.uint64(j)) * np.uint64(length) + ((low >> np.uint64(20 * j)) & mask) for j in range(3)]
    return np.stack(slots).astype(np.int64), (h & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of distinct 64-bit keys. The empty set gives a filter that nothing passes."""
    keys = np.unique(np.asarray(keys, dtype=np.uint64))
    n = len(keys)
    if not n:
        return _HEADER.pack(0, 0, 0)
    length = min(1 << 18, 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    spare = max(1.125, 0.875 + 0.25 * max(1.0, math.log(1e6) / math.log(max(n, 2))))
    segments = max(1, math.ceil(n * spare / length) - 2)
    seed = 0
    while True:
        seed += 1
        if seed % 20 == 0:  # an unlucky small set gets more room
            segments += 1
        slots, prints = _place(keys, seed, segments, length)
        order = _peel(slots, (segments + 2) * length)
        if order is not None:
            break
    table = np.zeros((segments + 2) * length, dtype=np.uint8)
    for key, slot in reversed(order):
        a, b, c = slots[:, key]
        table[slot] = 0
        table[slot] = prints[key] ^ table[a] ^ table[b] ^ table[c]
    return _HEADER.pack(seed, segments, length) + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, a slot that only that key still uses); None if some keys stay tangled."""
    n = slots.shape[1]
    count = np.bincount(slots.ravel(), minlength=size)
    total = np.bincount(slots.ravel(), weights=np.tile(np.arange(n, dtype=np.float64), 3), minlength=size).astype(np.int64)
    rounds, left = [], n
    alone = np.flatnonzero(count == 1)
    while len(alone):
        keys, at = np.unique(total[alone], return_index=True)
        rounds.append((keys, alone[at]))
        left -= len(keys)
        touched = slots[:, keys]
        np.subtract.at(count, touched, 1)
        np.subtract.at(total, touched, np.broadcast_to(keys, touched.shape))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return None if left else rounds


def contains(blob: bytes, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the set that the filter was built from."""
    seed, segments, length = _HEADER.unpack_from(blob)
    keys = np.asarray(keys, dtype=np.uint64)
    if not segments:
        return np.zeros(len(keys), dtype=bool)
    table = np.frombuffer(blob, dtype=np.uint8, offset=_HEADER.size)
    slots, prints = _place(keys, seed, segments, length)
    return table[slots[0]] ^ table[slots[1]] ^ table[slots[2]] == prints
