"""Suffix trees of word strings, held as sorted suffixes and their common prefix lengths.

An internal node of a suffix tree is a set of suffixes that are neighbours in
sorted order and share a prefix; its depth is the length of that prefix.
The topmost nodes of at least a given depth are therefore the unbroken runs
of neighbours sharing that many symbols, and each is one repeated string with
all its occurrences as leaves.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order of their first ``depth`` symbols or more, and the ranks used.

    ``ranks[i]`` numbers the strings of ``2**i`` symbols at every position.
    """
    ranks = [np.unique(text, return_inverse=True)[1].astype(np.int64)]
    reach = 1
    while reach < depth:
        last = ranks[-1]
        following = np.zeros(len(text), np.int64)
        following[:-reach] = last[reach:] + 1
        ranks.append(np.unique(last * (len(text) + 1) + following, return_inverse=True)[1])
        reach *= 2
    return np.argsort(ranks[-1], kind="stable"), ranks


def shared_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Symbols that each sorted suffix shares with the one before it, up to the sorted depth."""
    if len(order) == 0:
        return np.zeros(0, np.int64)
    n = len(order)
    before, after = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = (before < n) & (after < n)
        equal = inside.copy()
        equal[inside] = ranks[level][before[inside]] == ranks[level][after[inside]]
        step = np.where(equal, 1 << level, 0)
        before, after, shared = before + step, after + step, shared + step
    return np.concatenate(([0], shared))


def deep_nodes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The topmost suffix-tree nodes of at least ``depth`` symbols.

    Returns all suffixes in sorted order and where each node's leaves begin
    in that order; a suffix whose first ``depth`` symbols occur nowhere else
    is a node of its own.
    """
    order, ranks = sorted_suffixes(text, depth)
    return order, np.flatnonzero(shared_prefixes(order, ranks) < depth)
