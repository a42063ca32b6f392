"""Suffix arrays by induced sorting, vectorised with numpy.

Suffixes are classified as smaller or larger than their right neighbour.
The leftmost smaller ones (LMS) split the text into substrings, which are
sorted, named and then sorted as suffixes of the shorter string of names.
Their order induces the order of all other suffixes in two linear scans.

A scan handles one character's bucket at a time: every suffix there places
the suffix one symbol to its left, and a bucket that feeds itself (runs of
one symbol) is scanned in waves.  The string of names has a large alphabet,
for which bucket-wise scans do not pay, so it is sorted by naming pairs of
neighbouring names again and again until all names differ.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the suffix one to its right (the empty suffix is smallest)."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = (text[1:] > text[:-1]).astype(np.int8) - (text[1:] < text[:-1])
    step[-1] = -1
    decided = np.flatnonzero(step)
    return np.repeat(step[decided] > 0, np.diff(np.concatenate(([-1], decided))))


class _Buckets:
    """Suffix slots grouped by first symbol, filled from the front or from the back."""

    def __init__(self, text: np.ndarray, size: int):
        self.text, self.size = text, size
        self.smaller = _smaller_than_next(text)
        counts = np.bincount(text, minlength=size)
        self.ends = np.cumsum(counts)
        self.heads = self.ends - counts
        self.slots = np.full(len(text), -1, np.int32)

    def _append(self, suffixes: np.ndarray, edge: np.ndarray, step: int) -> None:
        symbols = self.text[suffixes]
        order = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=self.size)
        nth = np.arange(len(suffixes)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = edge[symbols[order]]
        self.slots[at + nth if step > 0 else at - 1 - nth] = suffixes[order]
        edge += step * counts

    def _scan(self, own: np.ndarray, other: tuple[np.ndarray, np.ndarray], smaller: bool) -> None:
        """Place every suffix of one type left of those already placed, bucket by bucket."""
        step = -1 if smaller else 1
        begin = (self.ends if smaller else self.heads).copy()
        for symbol in np.flatnonzero(self.ends > self.heads)[::step]:
            done = begin[symbol]
            while done != own[symbol]:
                now = own[symbol]
                wave = self.slots[done:now] if step > 0 else self.slots[now:done][::-1]
                self._place_left_of(wave, own, smaller)
                done = now
            low, high = other[0][symbol], other[1][symbol]
            if high > low:
                self._place_left_of(self.slots[low:high][::step], own, smaller)

    def _place_left_of(self, placed: np.ndarray, own: np.ndarray, smaller: bool) -> None:
        left = placed[placed > 0] - 1
        left = left[self.smaller[left] == smaller]
        if len(left):
            self._append(left, own, -1 if smaller else 1)

    def induce(self, lms: np.ndarray) -> np.ndarray:
        """All suffixes in order, from the LMS suffixes in order."""
        tails = self.ends.copy()
        self._append(lms[::-1], tails, -1)
        heads = self.heads.copy()
        self._append(np.array([len(self.text) - 1]), heads, 1)
        self._scan(heads, (tails, self.ends), smaller=False)
        tails = self.ends.copy()
        self._scan(tails, (self.heads, heads), smaller=True)
        return self.slots


def _names(text: np.ndarray, lms: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Equal LMS substrings get equal names, smaller ones smaller names; in text order."""
    rank_of = np.zeros(len(text), np.int32)
    rank_of[lms] = np.arange(len(lms))
    ends = np.append(lms[1:], len(text) - 1)[rank_of[ordered]]
    lengths = ends - ordered
    differs = np.ones(len(ordered), bool)
    differs[1:] = lengths[1:] != lengths[:-1]
    if len(ordered) > 1:  # the last substring ends at the end of the text, like no other
        differs[np.flatnonzero(ordered == lms[-1])] = True
        after = np.flatnonzero(ordered == lms[-1]) + 1
        differs[after[after < len(ordered)]] = True
    open_, offset = np.flatnonzero(~differs), 0
    while len(open_):
        unequal = text[ordered[open_] + offset] != text[ordered[open_ - 1] + offset]
        differs[open_[unequal]] = True
        open_, offset = open_[~unequal], offset + 1
        open_ = open_[lengths[open_] >= offset]
    names = np.empty(len(lms), np.int64)
    names[rank_of[ordered]] = np.cumsum(differs) - 1
    return names


def _ordered(keys: np.ndarray) -> np.ndarray:
    """Stable sort order of non-negative keys; position bits in the key make it a plain sort where they fit."""
    bits = len(keys).bit_length()
    if int(keys.max()) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def _sorted_suffixes(names: np.ndarray) -> np.ndarray:
    """Suffix order of a string of names, by naming ever longer runs of names."""
    reach = 1
    while True:
        order = _ordered(names)
        if reach > len(names) or names[order[-1]] == len(names) - 1:
            return order
        following = np.zeros(len(names), np.int64)
        following[:-reach] = names[reach:] + 1
        pairs = names * (len(names) + 1) + following
        order = _ordered(pairs)
        ranked = pairs[order]
        names = np.empty(len(names), np.int64)
        names[order] = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
        reach *= 2


def suffix_array(text: np.ndarray, size: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (symbols below ``size``) in sorted order."""
    if len(text) == 0:
        return np.zeros(0, np.int32)
    buckets = _Buckets(text, size)
    lms = (np.flatnonzero(buckets.smaller[1:] & ~buckets.smaller[:-1]) + 1).astype(np.int32)
    if len(lms) > 1:
        first = buckets.induce(lms)
        is_lms = np.zeros(len(text), bool)
        is_lms[lms] = True
        names = _names(text, lms, first[is_lms[first]])
        lms = lms[_sorted_suffixes(names)]
        buckets.slots = np.full(len(text), -1, np.int32)
    return buckets.induce(lms)


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each text position, the symbols its suffix shares with the suffix sorted just before it.

    Where both suffixes have the same symbol on their left, the value is one
    less than that of the position before.  Only the others are compared.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    before = np.full(n, -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    at = np.arange(n)
    follows = (at > 0) & (before > 0)
    follows[follows] = text[at[follows] - 1] == text[before[follows] - 1]
    lengths = np.zeros(n, np.int64)
    open_ = np.flatnonzero(~follows & (before >= 0))
    while len(open_):
        a, b = open_ + lengths[open_], before[open_] + lengths[open_]
        inside = (a < n) & (b < n)
        open_, a, b = open_[inside], a[inside], b[inside]
        open_ = open_[text[a] == text[b]]
        lengths[open_] += 1
    source = np.maximum.accumulate(np.where(follows, 0, at))
    return lengths[source] - (at - source)
