"""Suffix arrays by induced sorting, on whole arrays instead of single suffixes."""

from __future__ import annotations

import numpy as np


def _put(order: np.ndarray, ends: np.ndarray, chars: np.ndarray, suffixes: np.ndarray, step: int) -> None:
    """Append suffixes to the buckets of their first characters, in the order given; step -1 fills from the back."""
    if not len(suffixes):
        return
    by_char = np.argsort(chars, kind="stable")
    chars, suffixes = chars[by_char], suffixes[by_char]
    starts = np.flatnonzero(np.concatenate([[True], chars[1:] != chars[:-1]]))
    counts = np.diff(np.append(starts, len(chars)))
    order[ends[chars] + step * (np.arange(len(chars)) - np.repeat(starts, counts))] = suffixes
    ends[chars[starts]] += step * counts


def _induce(text: np.ndarray, smaller: np.ndarray, bounds: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Order all suffixes from the leftmost-smaller ones, given in the order known so far."""
    order = np.full(len(text), -1, np.int64)
    heads, tails = bounds[:-1].copy(), bounds[1:] - 1
    seeds = tails.copy()
    _put(order, seeds, text[lms[::-1]], lms[::-1], -1)

    def follow(found: np.ndarray, kind: bool, ends: np.ndarray, step: int) -> None:
        found = found[found > 0] - 1
        found = found[smaller[found] == kind]
        _put(order, ends, text[found], found, step)

    for char in np.flatnonzero(np.diff(bounds)):
        done = bounds[char]
        while done < heads[char]:  # larger suffixes can add to their own bucket
            done, wave = heads[char], order[done : heads[char]]
            follow(wave, False, heads, 1)
        follow(order[seeds[char] + 1 : bounds[char + 1]], False, heads, 1)
    for char in np.flatnonzero(np.diff(bounds))[::-1]:
        done = bounds[char + 1] - 1
        while done > tails[char]:
            done, wave = tails[char], order[tails[char] + 1 : done + 1][::-1]
            follow(wave, True, tails, -1)
        follow(order[bounds[char] : heads[char]][::-1], True, tails, -1)
    return order


def _names(text: np.ndarray, lms: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """A number for each leftmost-smaller substring, equal for equal ones, in their order; in text order."""
    place = np.zeros(len(text), np.int64)
    place[lms] = np.arange(len(lms))
    at = place[ranked]
    length = np.append(np.diff(lms), 0)[at]
    same = np.concatenate([[False], length[1:] == length[:-1]])
    left = np.flatnonzero(same)
    for offset in range(int(length.max(initial=0)) + 1):
        left = left[length[left] >= offset]
        if not len(left):
            break
        equal = text[ranked[left] + offset] == text[ranked[left - 1] + offset]
        same[left[~equal]] = False
        left = left[equal]
    names = np.empty(len(lms), np.int64)
    names[at] = np.cumsum(~same) - 1
    return names


def _sorted_by_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the shortened text: ranks of one length give those of twice the length, and so on."""
    size, width = len(names), 1
    while True:
        key = names * (size + 1)
        key[: size - width] += names[width:] + 1
        order = np.argsort(key, kind="stable")
        ranks = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        names = np.empty(size, np.int64)
        names[order] = ranks
        if ranks[-1] == size - 1 or width >= size:
            return order
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; `text` holds small whole numbers and ends with its only 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    change = np.append(np.flatnonzero(np.diff(text)) + 1, n - 1)
    ahead = text[change[np.searchsorted(change, np.arange(n), side="right").clip(max=len(change) - 1)]]
    smaller = ahead > text
    smaller[-1] = True
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text))])
    if len(lms) > 1:
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        order = _induce(text, smaller, bounds, lms)
        names = _names(text, lms, order[is_lms[order]])
        lms = lms[_sorted_by_names(names)]
    return _induce(text, smaller, bounds, lms)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, most: int, border: int = 0) -> np.ndarray:
    """For each suffix, in text order, what it shares with the one before it in `order`.

    Counts end at `most` less the distance to the last `border` character or comparison.

    Where a suffix and the one before both follow equal characters, it shares
    one character less than the suffix to its left; only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    own = np.arange(n)
    follows = (own > 0) & (before > 0)
    follows[follows] = text[own[follows] - 1] == text[before[follows] - 1]
    follows[1:] &= text[:-1] != border
    first = np.flatnonzero(~follows & (before >= 0))
    shared = np.zeros(n, np.int64)
    left = first
    for offset in range(most):
        left = left[(left + offset < n) & (before[left] + offset < n)]
        left = left[text[left + offset] == text[before[left] + offset]]
        if not len(left):
            break
        shared[left] += 1
    source = np.maximum.accumulate(np.where(follows, 0, own))
    return np.where(follows, np.maximum(0, shared[source] - (own - source)), shared)
