"""Byte-level BPE encoding with a pair occurrence index, and decoding."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics.llm.repeats import text_slices
from postalytics.llm.vocabulary import PRE_TOKENS, Vocabulary, shared_vocabulary

_PRE_TOKEN = regex.compile(PRE_TOKENS)


class PairIndex:
    """Encodes many words at once: every mergeable pair with all its positions.

    Pairs are merged in ascending rank.  Each merge rewrites all occurrences
    of one pair and files the pairs that arise beside them.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.left, self.right, self.merged = vocabulary.merges
        self.byte_ids = vocabulary.byte_ids
        self.base = len(vocabulary.tokens)
        keys = self.left * self.base + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _file(self, at: np.ndarray) -> None:
        """Add the pairs that start at these positions to the index."""
        pairs = self.symbols[at] * self.base + self.symbols[self.after[at]]
        found = np.searchsorted(self.keys, pairs)
        found[found == len(self.keys)] = 0
        known = self.keys[found] == pairs
        at, ranks = at[known], self.order[found[known]]
        if len(at) == 0:
            return
        by_rank = np.argsort(ranks, kind="stable")
        at, ranks = at[by_rank], ranks[by_rank]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
        for a, b in zip(cuts, cuts[1:]):
            rank = int(ranks[a])
            if rank not in self.places:
                heapq.heappush(self.active, rank)
                self.places[rank] = []
            self.places[rank].append(at[a:b])

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each word (none may be empty)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        self.symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        size = len(self.symbols)
        self.after = np.arange(1, size + 1)
        self.before = np.arange(-1, size - 1)
        self.after[ends - 1] = -1
        self.before[ends - lengths] = -1
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._file(np.flatnonzero(self.after >= 0))
        while self.active:
            self._merge(heapq.heappop(self.active))
        kept = self.symbols >= 0
        counts = np.add.reduceat(kept, ends - lengths) if len(words) else lengths
        return self.symbols[kept], counts

    def _merge(self, rank: int) -> None:
        a, b = self.left[rank], self.right[rank]
        places = self.places.pop(rank)
        at = places[0] if len(places) == 1 else np.concatenate(places)
        at = at[self.symbols[at] == a]
        following = self.after[at]
        valid = (following >= 0) & (self.symbols[following] == b)
        at, following = at[valid], following[valid]
        if a == b and len(at) > 1:  # in a run of one token, every other pair starting from the left
            at = np.unique(at)
            following = self.after[at]
            position = np.arange(len(at))
            starts = np.concatenate(([True], at[1:] != following[:-1]))
            even = (position - np.maximum.accumulate(np.where(starts, position, 0))) % 2 == 0
            at, following = at[even], following[even]
        if len(at) == 0:
            return
        self.symbols[at] = self.merged[rank]
        self.symbols[following] = -1
        beyond = self.after[following]
        self.after[at] = beyond
        inside = beyond >= 0
        self.before[beyond[inside]] = at[inside]
        previous = self.before[at]
        self._file(np.concatenate((previous[previous >= 0], at[inside])))


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after another, and each text's number of ids."""
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    words = []
    for text in texts:
        pieces = vocabulary.special_pattern.split(text) if vocabulary.special_pattern else [text]
        own: list[str] = []
        for i, piece in enumerate(pieces):
            # Special tokens are the odd pieces; a tuple tells them from equal ordinary words.
            own += [(piece,)] if i % 2 else _PRE_TOKEN.findall(piece)
        words.append(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)))
    plain = [w for w in numbers if isinstance(w, str)]
    ids, counts = PairIndex(vocabulary).encode([w.encode() for w in plain])
    special = {numbers[w]: vocabulary.special[w[0]] for w in numbers if not isinstance(w, str)}
    if special:
        is_plain = np.ones(len(numbers), bool)
        is_plain[list(special)] = False
        all_counts = np.ones(len(numbers), np.int64)
        all_counts[is_plain] = counts
        all_ids = np.empty(all_counts.sum(), np.int64)
        starts = np.cumsum(all_counts) - all_counts
        all_ids[np.repeat(is_plain, all_counts)] = ids
        all_ids[starts[list(special)]] = list(special.values())
        ids, counts = all_ids, all_counts
    starts = np.cumsum(counts) - counts
    sizes = np.array([int(counts[w].sum()) for w in words], np.int64)
    of = np.concatenate([*words, np.zeros(0, np.int64)])
    own = counts[of]
    take = np.arange(own.sum()) + np.repeat(starts[of] - np.cumsum(own) + own, own)
    return ids[take].astype(np.int32), sizes


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text as token ids: ``id_col`` and ``ids`` (array of int).

    Special tokens spelled out in a text become their ids; none are added.
    NULL texts count as empty and give no ids; every input row gives one row.
    Texts are dealt evenly over tasks first, as a file may hold millions of
    them in one row group, which only one task can read.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, vocabulary_path)
    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, "_text")):
            texts = [text or "" for text in part.column("_text").to_pylist()]
            ids, sizes = encode_texts(texts, vocabulary())
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {id_col: part.column(id_col), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))}
            )

    texts = docs.select(id_col, F.col(text_col).alias("_text")).hint("rebalance", id_col)
    return texts.mapInArrow(encode, schema)


def with_decoded(encoded: DataFrame, vocabulary_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; bytes that are not UTF-8 become U+FFFD, NULL ids stay NULL."""
    vocabulary = shared_vocabulary(encoded.sparkSession, vocabulary_path)
    columns = [c for c in encoded.columns if c != text_col]
    schema = T.StructType([encoded.schema[c] for c in columns] + [T.StructField(text_col, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token, texts = vocabulary().tokens.__getitem__, []
            for ids in batch.column(ids_col):
                values = ids.values
                texts.append(None if values is None else b"".join(map(token, values.to_numpy().tolist())).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | {text_col: pa.array(texts, pa.string())})

    return encoded.select(*columns).mapInArrow(decode, schema)
