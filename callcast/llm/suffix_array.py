"""Suffix arrays and common prefixes of symbol sequences, by prefix doubling in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of all suffixes, and each position's rank by its first 1, 2, 4, ... symbols.

    Only suffixes that still share their rank are sorted again, so text without long
    repeats costs little more than one sort.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    at, values = np.arange(n), symbols[order]
    rank, levels, step = np.empty(n, np.int64), [], 1
    while True:
        new = np.ones(len(at), bool)
        new[1:] = values[1:] != values[:-1]
        group = np.flatnonzero(new)
        rank[order[at]] = np.repeat(at[group], np.diff(np.append(group, len(at))))
        levels.append(rank.copy())
        tied = ~(new & np.append(new[1:], True))
        at = at[tied]
        if not len(at):
            return order, levels
        place = order[at]
        follower = np.where(place + step < n, rank[np.minimum(place + step, n - 1)] + 1, 0)
        values = rank[place] * (n + 1) + follower
        by = np.argsort(values, kind="stable")
        order[at], values = place[by], values[by]
        step *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it in ``order``; 0 for the first."""
    n = len(order)
    out = np.zeros(n, np.int64)
    if n < 2:
        return out
    pairs = 1 + np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    a, b, length = order[pairs - 1], order[pairs], np.zeros(len(pairs), np.int64)
    for level in reversed(range(len(levels) - 1)):
        x, y = a + length, b + length
        inside = (x < n) & (y < n)
        same = inside & (levels[level][np.where(inside, x, 0)] == levels[level][np.where(inside, y, 0)])
        length += same << level
    out[pairs] = length
    return out
