"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes.

Induction runs bucket by bucket with array operations, so its cost is linear in the
text for an alphabet of bytes. The string of substring names is sorted the same way as
long as it has few names; one with many names is ordered by rank doubling instead,
where going through every bucket would cost more than it saves.
"""

from __future__ import annotations

import numpy as np

from ledgerlens.llm import texts as T

FEW_NAMES = 1024


def _falls(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is larger than the next one; the last symbol is the smallest."""
    step = np.flatnonzero(np.concatenate([s[1:] != s[:-1], [True]]))
    at = step[np.searchsorted(step, np.arange(len(s)))]
    return np.concatenate([s[:-1] > s[1:], [False]])[at]


def _spread(order: np.ndarray, keys: np.ndarray, out: np.ndarray, free: np.ndarray, way: int) -> None:
    """Append positions to their buckets in order, upwards (way 1) or downwards (way -1)."""
    sort = np.argsort(keys, kind="stable")
    keys = keys[sort]
    new = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1]) if len(keys) else np.zeros(0, np.int64)
    n = np.diff(np.append(new, len(keys)))
    out[np.repeat(free[keys[new]], n) + way * (np.arange(len(keys)) - np.repeat(new, n))] = order[sort]
    free[keys[new]] += way * n


def _induced(s: np.ndarray, falls: np.ndarray, lowest: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from that of the leftmost smaller ones."""
    end = np.cumsum(size)
    start = end - size
    out = np.full(len(s), -1, np.int64)
    symbols = np.flatnonzero(size)

    seeds = np.full(len(s), -1, np.int64)
    seed_free = end - 1
    _spread(lowest[::-1], s[lowest[::-1]], seeds, seed_free, -1)
    free = start.copy()
    for c in symbols:
        done = start[c]
        while done < free[c]:
            block, done = out[done : free[c]], free[c]
            before = block[block > 0] - 1
            before = before[falls[before]]
            _spread(before, s[before], out, free, 1)
        block = seeds[seed_free[c] + 1 : end[c]]
        before = block[block > 0] - 1
        _spread(before, s[before], out, free, 1)

    falling_end = free.copy()
    free = end - 1
    out[0] = len(s) - 1
    for c in symbols[::-1]:
        done = end[c] - 1
        while done > free[c]:
            block, done = out[free[c] + 1 : done + 1][::-1], free[c]
            before = block[block > 0] - 1
            before = before[~falls[before]]
            _spread(before, s[before], out, free, -1)
        block = out[start[c] : falling_end[c]][::-1]
        before = block[block > 0] - 1
        before = before[~falls[before]]
        _spread(before, s[before], out, free, -1)
    return out


def _doubled(s: np.ndarray) -> np.ndarray:
    """Suffix order by ranks of prefixes of doubling length."""
    order = np.argsort(s, kind="stable")
    ranks, span, n = np.empty(len(s), np.int64), 1, len(s)
    ranks[order] = T.first_of_run(s[order])
    tied = T.tied(order, ranks)
    while len(tied):
        ahead = np.where(tied + span < n, ranks[np.minimum(tied + span, n - 1)] + 1, 0)
        tied, ranks = T.split_ties(tied, ranks, ahead)
        span *= 2
    order[ranks] = np.arange(n)
    return order


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The suffixes of s in order. s holds small integers; its last, 0, occurs only there."""
    if len(s) < 3:
        return np.arange(len(s))[::-1]
    if s.max() < 1 << 16:
        s = s.astype(np.uint16)  # short keys are sorted by digits
    falls = _falls(s)
    smaller = np.zeros(len(s), bool)
    smaller[1:] = ~falls[1:] & falls[:-1]
    lowest = np.flatnonzero(smaller)
    size = np.bincount(s)
    order = _induced(s, falls, lowest, size)
    by_substring = order[smaller[order]]

    number = np.cumsum(smaller) - 1
    after = np.append(lowest[1:] + 1, len(s))[number[by_substring]]
    same = T.Prefixes(T.mixed(s.astype(np.uint64) + np.uint64(1))).between(by_substring, after)
    names = np.empty(len(lowest), np.int64)
    names[number[by_substring]] = np.cumsum(np.concatenate([[False], same[1:] != same[:-1]]))
    several = names.max(initial=0) + 1
    if several == len(lowest):
        sorted_lowest = by_substring
    else:
        sorted_lowest = lowest[suffix_array(names) if several <= FEW_NAMES else _doubled(names)]
    return _induced(s, falls, sorted_lowest, size)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order, the one sorted before it and their common length.

    Only where the bytes before two neighbours differ is their length counted out; each
    other suffix has one byte less than the suffix that starts a byte earlier.
    """
    n = len(data)
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    start = np.flatnonzero(
        (previous <= 0) | (np.arange(n) == 0) | (data[np.arange(n) - 1] != data[np.maximum(previous, 1) - 1])
    )
    start = start[previous[start] >= 0]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((n,), "<u8", padded.data, strides=(1,))
    length = np.zeros(len(start), np.int64)
    going = np.arange(len(start))
    while len(going):
        a, b = start[going] + length[going], previous[start[going]] + length[going]
        inside = np.maximum(a, b) < n
        going, a, b = going[inside], a[inside], b[inside]
        differ = eight[a] ^ eight[b]
        equal = sum(((differ & np.uint64((1 << 8 * k) - 1)) == 0).astype(np.int64) for k in range(1, 8)) + (differ == 0)
        length[going] += np.minimum(equal, n - np.maximum(a, b))
        going = going[differ == 0]
    reach = np.zeros(n, np.int64)
    reach[start] = start + length
    return previous, np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)
