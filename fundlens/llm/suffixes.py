"""Suffix arrays over many short sequences at once, by prefix doubling in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of all sequences and the common prefix of each with the one before.

    ``values`` holds the items of all sequences in a row and ``owner`` the
    sequence of each; suffixes end with their sequence and are only compared
    within it.  Returns places in suffix order and, for each, the number of
    items it shares with its predecessor (0 across sequences).
    """
    n = len(values)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(values, kind="stable")
    letter = np.empty(n, np.int64)
    letter[order] = np.cumsum(np.r_[0, values[order][1:] != values[order][:-1]])
    keys = (owner.astype(np.int64) << np.int64(32)) | letter
    places = np.argsort(keys, kind="stable")
    ranks = np.full(n + 1, -1, dtype=np.int64)
    ranks[places] = _heads(keys[places], np.arange(n))
    levels, step = [ranks.astype(np.int32)], 1
    slots = _shared(ranks, places, np.arange(n))
    while len(slots):
        own = places[slots]
        keys = (ranks[own] << np.int64(32)) | (ranks[np.minimum(own + step, n)] + 1)
        order = np.argsort(keys, kind="stable")
        places[slots] = own[order]
        ranks[own[order]] = _heads(keys[order], slots)
        levels.append(ranks.astype(np.int32))
        slots = _shared(ranks, places, slots)
        step *= 2
    shared = np.zeros(n, dtype=np.int64)
    pairs = np.flatnonzero(levels[0][places[1:]] == levels[0][places[:-1]]) + 1
    a, b, length = places[pairs - 1], places[pairs], np.zeros(len(pairs), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        length += (level[np.minimum(a + length, n)] == level[np.minimum(b + length, n)]).astype(np.int64) << depth
    shared[pairs] = length
    return places, shared


def _heads(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The slot of the first equal key, for sorted keys."""
    return np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]], slots, 0))


def _shared(ranks: np.ndarray, places: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The slots whose rank is not theirs alone."""
    own = ranks[places[slots]]
    same = own[1:] == own[:-1]
    return slots[np.r_[False, same] | np.r_[same, False]]


def longest_repeats(places: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest item string that also starts elsewhere in its sequence."""
    out = np.zeros(len(places), dtype=np.int64)
    out[places] = np.maximum(shared, np.r_[shared[1:], 0]) if len(places) else shared
    return out
