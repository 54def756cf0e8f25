"""Suffix arrays of integer sequences by linear grouping (Baier, 2016).

First, suffixes are grouped by their first symbol and the groups are taken in
descending order. When a group is taken, all its suffixes share their Lyndon
prefix, and each is an extension of the suffix at its previous smaller pointer:
those are moved to new groups right above their old ones, the more extensions
the higher. Second, one pass over the array emits every group's order from the
order of the suffixes that follow, again along the pointers. Nothing is
renamed or sorted recursively.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of `symbols` in ascending order; a suffix that is
    a prefix of another comes first."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = np.asarray(symbols)[order]
    starts = np.concatenate(([0], np.flatnonzero(sorted_symbols[1:] != sorted_symbols[:-1]) + 1)) if n else np.zeros(0, int)
    sizes = np.diff(np.append(starts, n))
    ranks = np.empty(n, np.int64)
    ranks[order] = np.repeat(starts, sizes)
    rank, order = ranks.tolist(), order.tolist()  # rank: where a suffix's group begins
    size, members = [0] * n, [None] * n
    for g, k in zip(starts.tolist(), sizes.tolist()):
        size[g], members[g] = k, order[g : g + k]
    smaller = [-1] * n  # the last earlier suffix of a lower group
    for g in range(n - 1, -1, -1):
        if not size[g]:
            continue
        extended: dict[int, int] = {}
        for i in members[g] if size[g] == 1 else sorted(members[g]):
            if rank[i] != g:
                continue  # moved to a higher group since it was listed here
            p = i - 1
            while p >= 0 and rank[p] >= g:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
        members[g] = None
        if len(extended) == 1:
            (p, _), = extended.items()
            _raise_group([p], rank[p], rank, size, members)
        elif extended:
            by_count: dict[tuple[int, int], list[int]] = {}
            for p, times in extended.items():
                by_count.setdefault((-times, rank[p]), []).append(p)
            for _, old in sorted(by_count):
                _raise_group(by_count[_, old], old, rank, size, members)
    after, placed, result = [0] * n, [False] * n, [0] * n
    i, s = -1, n - 1
    while True:
        while s >= 0 and not placed[s]:
            g = rank[s]
            result[g + after[g]] = s
            after[g] += 1
            placed[s] = True
            s = smaller[s]
        i += 1
        if i >= n:
            return np.array(result, np.int64)
        s = result[i] - 1


def _raise_group(moved: list[int], old: int, rank: list[int], size: list[int], members: list) -> None:
    """Move suffixes from the group at `old` to a new group at its upper end."""
    if size[old] == len(moved):
        return
    size[old] -= len(moved)
    new = old + size[old]
    size[new], members[new] = len(moved), moved
    for p in moved:
        rank[p] = new


def longest_shared(symbols: np.ndarray, order: np.ndarray, end: int, most: int) -> np.ndarray:
    """For every position, how many symbols from there on also stand somewhere
    else, counted up to the first `end` symbol and to `most`: the longer match of
    its two neighbours in suffix order."""
    n, shared = len(symbols), np.zeros(len(symbols), np.int64)
    padded = np.append(symbols, end)
    a, b, depth = order[:-1].copy(), order[1:].copy(), 0
    lcp, alive = np.zeros(max(n - 1, 0), np.int64), np.arange(max(n - 1, 0))
    while len(alive) and depth < most:
        x = padded[np.minimum(a[alive] + depth, n)]
        alive = alive[(x == padded[np.minimum(b[alive] + depth, n)]) & (x != end)]
        depth += 1
        lcp[alive] = depth
    np.maximum.at(shared, a, lcp)
    np.maximum.at(shared, b, lcp)
    return shared
