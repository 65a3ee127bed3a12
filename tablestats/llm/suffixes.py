"""Sorting suffixes of byte strings by comparing hashes instead of bytes.

Running sums of a polynomial hash give the hash of any part of a text in
constant time. A binary search over lengths then finds how far two suffixes
agree, so a comparison takes logarithmic time. ``merge_sort`` compares whole
runs at once. Everything is done on numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_KEPT = 1 << 19


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of an odd base and of its inverse, modulo 2^64."""
    if base not in _POWERS or len(_POWERS[base][0]) <= n:
        size = max(n, 1 << 16) + 1
        both = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        if size > _KEPT:  # a worker would hold on to them for good
            return both[0], both[1]
        _POWERS[base] = (both[0], both[1])
    return _POWERS[base]


class Hashes:
    """Hashes of all parts of one byte string."""

    def __init__(self, raw: np.ndarray, base: int = BASES[0]):
        self.raw = raw
        # Eight bytes from each place on, or before it, as numbers that sort like the bytes.
        padded = bytes(8) + raw.tobytes() + bytes(8)
        self.next8 = np.ndarray(len(raw) + 1, ">u8", padded, offset=8, strides=(1,))
        self.last8 = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))
        self.power, self.inverse = powers(base, len(raw))
        terms = (raw.astype(np.uint64) + np.uint64(1)) * self.power[: len(raw)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def agree(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many bytes, up to ``most``, are equal from ``x`` and ``y`` on (or before them)."""
        low, high = np.zeros(len(x), np.int64), most.astype(np.int64)
        while (high > low).any():
            middle = (low + high + 1) >> 1
            a, b = (x - middle, y - middle) if backwards else (x, y)
            equal = self.of(a, a + middle) == self.of(b, b + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def merge_sort(n: int, less: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Stable order of items 0 to ``n`` - 1, where ``less`` compares arrays of items pair by pair.

    Runs double in length; an item's place in the merged run is its own place
    plus the number of items of the other run before it, found by binary search.
    """
    order, at, width = np.arange(n), np.arange(n), 1
    while width < n:
        first = at // (2 * width) * (2 * width)
        left = at - first < width
        other = np.minimum(np.where(left, first + width, first), n)
        low, high = other.copy(), np.minimum(other + width, n)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) >> 1
            item, rival, is_left = order[open_], order[middle], left[open_]
            before = less(np.where(is_left, rival, item), np.where(is_left, item, rival)) == is_left
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = np.empty_like(order)
        merged[at - np.where(left, 0, width) + low - other] = order
        order, width = merged, 2 * width
    return order


def sort_grouped(
    hashes: Hashes, group: np.ndarray, start: np.ndarray, room: np.ndarray, backwards: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Order of suffixes within their groups, and how far each agrees with the next (-1 across groups).

    A suffix runs from ``start`` for ``room`` bytes, or backwards from there.
    """
    by_group = np.argsort(group, kind="stable")
    group, start, room = group[by_group], start[by_group], room[by_group]

    def less(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        result = group[x] < group[y]
        same = np.flatnonzero(group[x] == group[y])
        # Most suffixes differ at once; only the others need their common length.
        first = hashes.last8 if backwards else hashes.next8
        a, b = x[same], y[same]
        one, two = first[start[a]], first[start[b]]
        plain = (one != two) & (room[a] >= 8) & (room[b] >= 8)
        result[same[plain]] = one[plain] < two[plain]
        same = same[~plain]
        a, b = x[same], y[same]
        agreed = hashes.agree(start[a], start[b], np.minimum(room[a], room[b]), backwards)
        ended_a, ended_b = agreed == room[a], agreed == room[b]
        i, j = (start[a] - 1 - agreed, start[b] - 1 - agreed) if backwards else (start[a] + agreed, start[b] + agreed)
        last = len(hashes.raw) - 1
        smaller = hashes.raw[np.clip(i, 0, last)] < hashes.raw[np.clip(j, 0, last)]
        result[same] = np.where(ended_a | ended_b, ended_a & ~ended_b, smaller)
        return result

    order = merge_sort(len(group), less)
    x, y = order[:-1], order[1:]
    agreed = hashes.agree(start[x], start[y], np.where(group[x] == group[y], np.minimum(room[x], room[y]), 0), backwards)
    return by_group[order], np.where(group[x] == group[y], agreed, -1)
