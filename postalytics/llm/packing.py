"""Packing documents into training sequences beside lexically similar ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics.llm import repeats, routing
from postalytics.llm.vocabulary import Vocabulary, shared_vocabulary
from postalytics.runtime import materialize, temporary_tables

SHARD_TOKENS = 3_000_000
NEIGHBOURS = 8
# Topics are fitted on about this many documents; there are at most MAX_TOPICS, larger ones fill several shards.
SAMPLE_DOCUMENTS = 2_000
MAX_TOPICS = 128
# The commonest terms are scored by a matrix product, the others through their postings.
COMMON_TERMS = 512
_QUERIES = 256  # scored at a time
_K1, _B = 1.2, 0.75
_ROW_BITS = 33  # a partition's rows and sequences are numbered below its own number
_TEXT_BYTES_PER_TOKEN = 3


def _highest(scores: np.ndarray, rows: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` highest scores of every line, in order, and their rows."""
    lines, count = scores.shape
    width = count // (4 * wanted)
    if width > 1:
        # As many stretches as are wanted have a score of at least this, so no lower one is among the highest.
        peaks = scores[:, : 4 * wanted * width].reshape(lines, 4 * wanted, width).max(2)
        least = np.partition(peaks, 3 * wanted, axis=1)[:, 3 * wanted]
    else:
        least = np.full(lines, -np.inf)
    best = np.empty((lines, wanted), np.int64)
    for i in range(lines):
        able = np.flatnonzero(scores[i] >= least[i])
        best[i] = able[np.argsort(-scores[i, able], kind="stable")[:wanted]]
    return np.take_along_axis(scores, best, 1), rows[best]


class Ranking:
    """BM25 with document frequencies and mean length of the whole corpus."""

    def __init__(self, holders: np.ndarray, documents: int, mean_length: float):
        self.rarity = np.log(1 + (documents - holders + 0.5) / (holders + 0.5))
        self.mean_length = mean_length
        common = np.argsort(-holders, kind="stable")[:COMMON_TERMS]
        self.column = np.full(len(holders), -1)
        self.column[common] = np.arange(len(common))
        self.columns = len(common)

    def neighbours(self, documents: list[np.ndarray], wanted: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """For each document its best others by the score of all its terms: scores and places in the list."""
        count = len(documents)
        distinct = [np.unique(ids, return_counts=True) for ids in documents]
        sizes = [len(terms) for terms, _ in distinct]
        owners = np.repeat(np.arange(count), sizes)
        terms, times = (np.concatenate(x) for x in zip(*distinct))
        norm = _K1 * (1 - _B + _B * np.array([len(ids) + 1 for ids in documents]) / self.mean_length)
        weights = (self.rarity[terms] * times * (_K1 + 1) / (times + norm[owners])).astype(np.float32)
        column = self.column[terms]
        known = column >= 0
        common = np.zeros((self.columns, count), np.float32)
        common[column[known], owners[known]] = weights[known]
        # Postings of the other terms: who holds each, and with what weight.
        rest, owners, weights = terms[~known], owners[~known], weights[~known]
        order = np.argsort(rest, kind="stable")
        holders, values = owners[order], weights[order]
        starts = np.concatenate(([0], np.cumsum(np.bincount(rest, minlength=len(self.column)))))
        asked = np.split(rest, np.cumsum(np.bincount(owners, minlength=count))[:-1])
        wanted = min(wanted, count)
        scores, places = np.empty((count, wanted)), np.empty((count, wanted), np.int64)
        for first in range(0, count, _QUERIES):
            part = slice(first, first + _QUERIES)
            found = (common[:, part] > 0).astype(np.float32).T @ common
            for line, own in zip(found, asked[part]):
                spans = [slice(a, b) for a, b in zip(starts[own].tolist(), starts[own + 1].tolist())]
                if spans:
                    line += np.bincount(np.concatenate([holders[s] for s in spans]), np.concatenate([values[s] for s in spans]), count)
            np.fill_diagonal(found[:, first:], -1)  # the document itself
            scores[part], places[part] = _highest(found, np.arange(count), wanted)
        return scores, places


def _ranking(tokens: DataFrame, vocabulary_size: int) -> Ranking:
    """Document frequencies and lengths over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(vocabulary_size, np.int32)
        for batch in batches:
            for ids in batch.column("_ids"):
                own = np.zeros(vocabulary_size, bool)
                own[_numbers(ids)[:-1]] = True  # the end mark is in all of them
                held += own
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": terms, "holders": held[terms].astype(np.int64)})

    documents, total = tokens.agg(F.count("*"), F.sum("_length")).first()
    found = tokens.select("_ids").mapInArrow(count, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders")).toPandas()
    holders = np.zeros(vocabulary_size)
    holders[found["term"].to_numpy(np.int64)] = found["holders"]
    return Ranking(holders, documents, (total or 1) / max(documents, 1))


def pack_shard(lengths: list[int], near: list[list[int]], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    A document opens a sequence and its nearest unused neighbours follow until
    the sequence is full.  The last one is cut there, and its rest opens the
    next sequence.  Only the shard's last tokens do not fill a sequence; they
    go into sequences whose lengths are powers of two.
    """
    unused = np.ones(len(lengths), bool)
    remaining = sum(lengths)
    pieces, sequence, size, filled, following, queue, current, start = [], 0, window, 0, 0, [], None, 0
    while remaining:
        if filled == 0 and remaining < window:
            size = 1 << (remaining.bit_length() - 1)
        if current is None:
            while queue and not unused[queue[0]]:
                queue.pop(0)
            if queue:
                current = queue.pop(0)
            else:
                while not unused[following]:
                    following += 1
                current = following
            unused[current] = False
            start = 0
            if not queue:
                queue = [d for d in near[current] if unused[d]]
        length = min(lengths[current] - start, size - filled)
        pieces.append((current, start, length, sequence, filled))
        start, filled, remaining = start + length, filled + length, remaining - length
        if filled == size:
            sequence, filled, queue = sequence + 1, 0, []
            if start < lengths[current]:
                queue = [d for d in near[current] if unused[d]]
        if start == lengths[current]:
            current = None
    return pieces


def pack_documents(
    docs: DataFrame, vocabulary_path: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id",
    text_col: str = "text", shard_tokens: int = SHARD_TOKENS, sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    A document is its whole text's token ids and then ``end_id``; a NULL text
    is empty and leaves ``end_id`` alone.  Documents are arranged by topic and
    wording (:mod:`routing`), however their rows are partitioned, and cut into
    shards of about ``shard_tokens``.  Each shard has a BM25 index of its own
    with the whole corpus's document frequencies, in which every document looks
    up its neighbours by all its terms; those still unused follow it in its
    sequence.  Only the topics are fitted on a sample, of about
    ``sample_documents``.  Work and memory per shard are bounded, and the work
    grows in proportion to the input.

    Returns one row per piece: ``id_col``, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (place in the sequence) and ``ids`` (little-endian unsigned 32-bit
    numbers).  Sequences have no gaps.  Every input row is packed: repeated
    rows as often as they occur, and rows with a NULL id under that id.
    """
    spark = docs.sparkSession
    vocabulary = shared_vocabulary(spark, vocabulary_path)
    terms = len(vocabulary().tokens)
    numbers = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType(
        [docs.schema[id_col], *[T.StructField(n, T.LongType()) for n in numbers], T.StructField("ids", T.BinaryType())]
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    count, size = texts.agg(F.count("*"), F.sum(F.octet_length("_text"))).first()
    shards = max(1, -(-(size or 0) // (_TEXT_BYTES_PER_TOKEN * shard_tokens)))
    router = _router(texts, vocabulary, terms, min(MAX_TOPICS, shards), sample_documents / max(count, 1))
    with temporary_tables(spark) as tables:
        tokens = tables.keep(_encoded(texts, vocabulary, end_id, spark.sparkContext.broadcast(router)))
    ranking = spark.sparkContext.broadcast(_ranking(tokens, terms))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << _ROW_BITS
        for shard in _shards(batches, shard_tokens):
            documents = [_numbers(ids) for ids in shard["_ids"]]
            scores, places = ranking.value.neighbours([ids[:-1] for ids in documents])
            near = [own[found > 0].tolist() for own, found in zip(places, scores)]
            sizes = np.fromiter(map(len, documents), np.int64, len(documents))
            of, start, length, sequence, offset = np.array(pack_shard(sizes.tolist(), near, window), np.int64).T
            ids = [documents[d][a : a + n].astype("<u4").tobytes() for d, a, n in zip(of, start, length)]
            columns = dict(zip(numbers, (start, length, sizes[of], sequence + first, offset)))
            yield pa.RecordBatch.from_pydict(
                {id_col: shard["_id"].combine_chunks().take(pa.array(of))} | {n: pa.array(c) for n, c in columns.items()} | {"ids": pa.array(ids, pa.binary())}
            )
            first += int(sequence[-1]) + 1

    order = ["_topic", "_wording", "_row"]
    arranged = tokens.repartitionByRange(shards, *order).sortWithinPartitions(*order)
    return arranged.select("_id", "_ids").mapInArrow(pack, schema)


def _numbers(ids: pa.BinaryScalar) -> np.ndarray:
    """A stored document's token ids."""
    return np.frombuffer(ids.as_buffer(), "<u2" if ids.as_buffer()[0] == 2 else "<u4", offset=4)


def _stored(ids: np.ndarray) -> bytes:
    """Token ids in two bytes each where they fit; the first four bytes say how many."""
    width = 2 if ids.max() < 1 << 16 else 4
    return width.to_bytes(4, "little") + ids.astype(f"<u{width}").tobytes()


def _router(texts: DataFrame, vocabulary: Callable[[], Vocabulary], terms: int, topics: int, share: float) -> routing.Router:
    """Topics of a sample of documents, drawn by a hash of their text."""
    if topics < 2:
        return routing.fit_router([], terms, 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = (vocabulary().encoding.encode_to_numpy(t.as_py() or "", allowed_special="all") for t in batch.column("_text"))
            pairs = [np.unique(ids, return_counts=True) for ids in encoded]
            yield pa.RecordBatch.from_pydict({n: pa.array([x[i].tolist() for x in pairs], pa.list_(pa.int64())) for i, n in enumerate(("terms", "times"))})

    chosen = F.pmod(F.xxhash64("_text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    # Copies count once, so the sample stays small when a text makes up a third of the corpus.
    sample = texts.where(chosen).select("_text").distinct().mapInArrow(count, "terms array<long>, times array<long>").toArrow()
    rows = sorted(zip(sample["terms"].to_pylist(), sample["times"].to_pylist()))
    return routing.fit_router([(np.array(a, np.int64), np.array(b, np.int64)) for a, b in rows], terms, topics)


def _encoded(texts: DataFrame, vocabulary: Callable[[], Vocabulary], end_id: int, router) -> DataFrame:
    """Token ids of every text and its place, with a number for the row that is unique once the result is stored."""
    fields = [T.StructField(n, T.LongType()) for n in ("_row", "_length", "_topic", "_wording")] + [T.StructField("_ids", T.BinaryType())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, first = vocabulary().encoding, TaskContext.get().partitionId() << _ROW_BITS
        for batch in (part for whole in batches for part in repeats.text_slices(whole, "_text")):
            texts = (text.as_py() or "" for text in batch.column("_text"))
            ids = [np.append(encoding.encode_to_numpy(t, allowed_special="all"), np.uint32(end_id)) for t in texts]
            places = np.array([router.value.place(i[:-1]) for i in ids], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({
                "_id": batch.column("_id"), "_row": np.arange(first, first + len(ids)), "_length": np.array([*map(len, ids)], np.int64),
                "_topic": places[:, 0], "_wording": places[:, 1], "_ids": pa.array([_stored(i) for i in ids], pa.binary()),
            })
            first += len(ids)

    return texts.mapInArrow(encode, T.StructType([texts.schema["_id"], *fields]))


def _shards(batches: Iterator[pa.RecordBatch], shard_tokens: int) -> Iterator[pa.Table]:
    """The rows in shards of at least ``shard_tokens`` tokens but for the last."""
    parts, size = [], 0
    for batch in batches:
        begun = 0
        for row, ids in enumerate(batch.column("_ids")):
            size += len(_numbers(ids))
            if size >= shard_tokens:
                yield pa.Table.from_batches([*parts, batch.slice(begun, row + 1 - begun)])
                parts, size, begun = [], 0, row + 1
        if begun < batch.num_rows:
            parts.append(batch.slice(begun))
    if parts:
        yield pa.Table.from_batches(parts)
