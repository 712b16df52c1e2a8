"""Suffix sorting by linear grouping."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a sequence of non-negative integers.

    First, suffixes are grouped by their longest Lyndon prefix.  They start in
    one group per symbol; going down from the highest group, each of its
    members points to the nearest earlier suffix of a lower group, whose
    prefix it extends, and suffixes that are pointed to move into a group of
    their own right above the old one.  Then a pass over the finished part of
    the order emits, for each suffix, the unplaced ones that its predecessor
    leads to along the same pointers, each to the front of its group.
    """
    n = len(symbols) + 1                            # a lowest symbol ends the sequence
    text = np.append(np.asarray(symbols, np.int64) + 1, 0)
    order_ = np.argsort(text, kind="stable")
    place_ = np.empty(n, np.int64)
    place_[order_] = np.arange(n)
    first = np.searchsorted(text[order_], text)
    order, place, group = order_.tolist(), place_.tolist(), first.tolist()
    end = [0] * (n + 1)                             # of the group that starts there
    for start, count in zip(*np.unique(first, return_counts=True)):
        end[start] = int(start + count)
    before = [-1] * n                               # previous smaller suffix, by group

    top = n
    while top > 0:
        low = group[order[top - 1]]
        members = sorted(order[low:top])
        pointed: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        by_count: dict[int, list[int]] = {}
        for j, count in pointed.items():
            by_count.setdefault(count, []).append(j)
        for count in sorted(by_count, reverse=True):
            old_end: dict[int, int] = {}
            for j in by_count[count]:
                home = group[j]
                last = end[home] - 1
                if home not in old_end:
                    old_end[home] = last + 1
                other, at = order[last], place[j]
                order[at], place[other] = other, at
                order[last], place[j] = j, last
                end[home] = last
            for home, stop in old_end.items():
                start = end[home]
                end[start] = stop
                if start != home:
                    for j in order[start:stop]:
                        group[j] = start
        top = low

    free = list(range(n))                           # next place in the group that starts there
    placed = [False] * n
    out = [0] * n
    out[0], placed[n - 1] = n - 1, True
    for i in range(n):
        j = out[i] - 1
        while j >= 0 and not placed[j]:
            home = group[j]
            out[free[home]] = j
            free[home] += 1
            placed[j] = True
            j = before[j]
    return np.array(out[1:], np.int64)
