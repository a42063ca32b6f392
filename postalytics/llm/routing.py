"""Places for tokenised documents on a line, such that similar documents lie close together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS = np.uint64(21)  # of a token in the hash of three in a row
_ROUNDS = 6


@dataclass(frozen=True)
class Router:
    """Topics found in a sample of documents: term weights (terms x topics) and what the average document scores."""

    rarity: np.ndarray
    topics: np.ndarray
    average: np.ndarray

    def weights(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """A document's terms as a vector of length one."""
        weights = self.rarity[terms] * np.log1p(times).astype(np.float32)
        return weights / (np.linalg.norm(weights) or 1)

    def topic(self, terms: np.ndarray, times: np.ndarray) -> int:
        """The topic that a document's distinct terms fit best, beyond what every document has in common."""
        return int(np.argmax(self.weights(terms, times) @ self.topics[terms] - self.average))

    def place(self, ids: np.ndarray) -> tuple[int, int]:
        """The document's topic, and within it a number that near copies are likely to share.

        The number is the smallest hash of the document's token triples: two
        documents have the same one as often as they share triples.
        """
        topic = self.topic(*np.unique(ids, return_counts=True)) if self.topics.shape[1] > 1 and len(ids) else 0
        marks = np.append(ids, np.zeros(2, ids.dtype)).astype(np.uint64) + np.uint64(1)
        triples = marks[:-2] | marks[1:-1] << _BITS | marks[2:] << _BITS * np.uint64(2)
        whole = triples[: max(1, len(ids) - 2)] * np.uint64(0x9E3779B97F4A7C15)
        return topic, int(whole.min(initial=np.iinfo(np.uint64).max).view(np.int64))


def fit_router(documents: list[tuple[np.ndarray, np.ndarray]], terms: int, topics: int) -> Router:
    """Spherical k-means around the mean of sampled documents, each its distinct terms and their counts."""
    topics = max(1, min(topics, len(documents) // 4))
    held = np.bincount(np.concatenate([np.zeros(0, np.int64), *[d[0] for d in documents]]), minlength=terms)
    rarity = np.log(1 + (len(documents) - held + 0.5) / (held + 0.5)).astype(np.float32)
    router = Router(rarity, np.zeros((terms, topics), np.float32), np.zeros(topics, np.float32))
    if topics == 1:
        return router
    weights = [router.weights(*d) for d in documents]
    mean = np.zeros(terms, np.float32)
    for (own, _), weight in zip(documents, weights):
        mean[own] += weight / len(documents)
    nearest = np.full(len(documents), -1)
    nearest[np.random.default_rng(1).choice(len(documents), topics, replace=False)] = np.arange(topics)
    for _ in range(_ROUNDS):
        centres = np.zeros((terms, topics), np.float32)
        for (own, _), weight, topic in zip(documents, weights, nearest):
            if topic >= 0:
                centres[own, topic] += weight
        centres -= np.outer(mean, np.bincount(nearest[nearest >= 0], minlength=topics)).astype(np.float32)
        centres /= np.maximum(np.linalg.norm(centres, axis=0), 1e-9)
        router = Router(rarity, centres, mean @ centres)
        nearest = np.array([router.topic(*d) for d in documents])
    return router
