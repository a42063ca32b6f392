"""Content-defined anchors that bring equal windows of different documents together.

Finding repeated windows of ``W`` symbols (bytes or words) by shipping every
window would multiply the corpus by ``W``.  Instead each window is owned by
one *anchor*: the run of ``W // 2`` symbols inside it whose hash is smallest,
the leftmost on ties.  The choice depends on the window's content alone, so
equal windows have equal anchors at equal offsets.  Neighbouring windows
mostly share their anchor; the stretch of text that the windows of one anchor
cover is its *context*.  Nothing is sampled: every window is in exactly one
context.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 19  # windows handled at once, which bounds memory on very long documents
_POSITION_BITS = np.uint64(20)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 15)
        both = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = tuple(both)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def range_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`range_hashes` hashes any range in constant time."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_to(len(values) + 1)[0][: len(values)], out=out[1:])
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]``, equal for equal ranges wherever they lie."""
    return mixed((sums[ends] - sums[starts]) * _powers_to(len(sums))[1][starts])


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive keys, in a constant number of passes."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def contexts(values: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Contexts of one document given as 64-bit symbol values.

    Returns five arrays with an entry per context: its first window's start,
    the number of windows it holds, the symbols before its anchor, the
    anchor's hash and the hash of the context's whole text.  A document
    shorter than ``window`` has none.
    """
    if len(values) < window:
        empty = np.zeros(0, np.int64)
        return (empty,) * 5
    parts = []
    for first in range(0, len(values) - window + 1, _PIECE):
        parts.append(_piece(values[first : first + _PIECE + window - 1], window, first))
    return tuple(np.concatenate(x) for x in zip(*parts)) if len(parts) > 1 else parts[0]


def _piece(values: np.ndarray, window: int, first: int):
    k = window // 2
    sums = range_sums(values)
    grams = mixed((sums[k:] - sums[:-k]) * _powers_to(len(sums))[1][: len(sums) - k])
    at = np.arange(len(grams), dtype=np.uint64)
    minima = _window_minima((grams >> _POSITION_BITS << _POSITION_BITS) | at, window - k + 1)
    anchors = (minima & np.uint64((1 << 20) - 1)).astype(np.int64)
    cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    starts = np.concatenate(([0], cuts))
    counts = np.diff(np.concatenate((starts, [len(anchors)])))
    whole = range_hashes(sums, starts, starts + counts + window - 1) + counts.astype(np.uint64)
    lead = anchors[starts] - starts
    return starts + first, counts, lead, grams[anchors[starts]].view(np.int64), whole.view(np.int64)
