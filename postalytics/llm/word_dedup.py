"""Removal of long word sequences that an earlier document already has."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics.llm import repeats
from postalytics.llm.suffix_tree import deep_nodes
from postalytics.runtime import materialize

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def word_values(text: bytes) -> np.ndarray:
    """A 64-bit hash for every word; words are separated by spaces, tabs and line ends."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _stored(symbols: bytes) -> np.ndarray:
    return np.frombuffer(symbols, np.uint64)


def _earlier(table: pa.Table, window: int) -> np.ndarray:
    """For every window of every context, whether a context of an earlier document has it too."""
    columns = (table.column(n).to_pylist() for n in ("left", "right"))
    anchors = table.column("anchor").to_numpy().view(np.uint64)
    parts, starts, at = [], [], 0
    for i, (left, right) in enumerate(zip(*columns)):
        parts += [_stored(left), anchors[i : i + 1], _stored(right), np.zeros(1, np.uint64)]
        starts.append(at)
        at += (len(left) + len(right)) // 8 + 2
    order, nodes = deep_nodes(np.concatenate(parts), window - window // 2 + 1)
    counts = table.column("windows").to_numpy()
    ids = pc.rank(table.column("doc").combine_chunks(), sort_keys="ascending", null_placement="at_end", tiebreaker="dense")
    suffix_doc = np.full(len(order), np.iinfo(np.int64).max)
    windows = np.arange(counts.sum()) + np.repeat(np.array(starts) - np.cumsum(counts) + counts, counts)
    own = np.repeat(ids.to_numpy().astype(np.int64), counts)
    suffix_doc[windows] = own
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(suffix_doc[order], nodes), np.diff(np.append(nodes, len(order))))
    return first[windows] < own


def _rank(doc: str) -> Column:
    """Documents in order of their ids, NULL last."""
    return F.struct(F.col(doc).isNull().alias("none"), F.col(doc).alias("doc"))


def repeated_word_spans(
    documents: DataFrame, window: int = 50, group_symbols: int = repeats.GROUP_SYMBOLS
) -> DataFrame:
    """Word ranges (``first``, ``last``) of ``doc``, ``body`` whose windows an earlier document has."""
    found = repeats.repeated_contexts(documents, word_values, window)
    place = F.struct(_rank("doc").alias("rank"), "body", "start", "windows", "lead")
    known = materialize(found.groupBy("anchor", "context").agg(F.min(place).alias("place")))
    size = F.col("place.windows") + F.lit(window - window // 2)
    unsure = known.groupBy("anchor").agg(
        F.min("place.rank").alias("earliest"), F.max("place.rank").alias("latest"), F.sum(size).alias("symbols")
    ).where("earliest < latest").select("anchor", (F.col("symbols") > group_symbols).alias("hot"))
    places = known.join(unsure, "anchor").select(
        "place.rank.doc", "place.body", "place.start", "place.windows", "place.lead", "anchor", "context", "hot"
    )
    texts = materialize(repeats.with_symbols(documents, places, word_values, window))

    # Anchors split the suffixes into groups; a group too large for one task is split on by the
    # longest prefix of interest, the window itself, whose groups need only their first document.
    searched = repeats.resolve_groups(texts.where("not hot"), lambda table: _earlier(table, window), width=8)
    split = repeats.window_fingerprints(texts.where("hot"), _stored, window)
    firsts = split.groupBy("anchor", "window").agg(F.min(_rank("doc")).alias("first"))
    split = split.join(firsts, ["anchor", "window"]).where(F.col("first") < _rank("doc"))
    split = split.withColumn("run", F.lit(1).cast("long")).select(searched.columns)
    partly = searched.unionByName(split).select("anchor", "context", F.col("doc").alias("owner"), "at", "run")

    # What holds for the first document with a context holds for all places it has there;
    # any later document repeats the context as a whole.
    own = found.join(partly, ["anchor", "context"]).where(F.col("doc").eqNullSafe(F.col("owner")))
    begin = F.col("start") + F.col("at")
    spans = own.select("doc", "body", begin.alias("first"), (begin + F.col("run") + (window - 1)).alias("last"))
    owners = known.select("anchor", "context", F.col("place.rank").alias("owner"))
    later = found.join(owners, ["anchor", "context"]).where(F.col("owner") < _rank("doc"))
    return spans.unionByName(
        later.select("doc", "body", F.col("start").alias("first"), (F.col("start") + F.col("windows") + (window - 1)).alias("last"))
    )


def remove_repeated_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50,
    group_symbols: int = repeats.GROUP_SYMBOLS,
) -> DataFrame:
    """Cut out every word covered by a ``window``-word sequence that a document with a smaller id has.

    Words are runs of characters other than spaces, tabs and line ends, taken
    unchanged from whole texts; sequences are judged on the input.  The first
    document keeps its copy, also of passages it repeats itself.

    Returns the input with its text column cut and two more columns,
    ``n_words`` and ``n_removed``.  A removed run goes together with the white
    space after it; texts without one stay exactly as they were.  NULL texts
    stay NULL and have no words.  Rows with the same id never remove each
    other's text; a NULL id counts as the largest.
    """
    documents = repeats.keyed_documents(docs, id_col, text_col)
    spans = repeated_word_spans(documents, window, group_symbols)
    per_document = spans.groupBy("doc", "body").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    body = F.xxhash64(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")))
    joined = docs.join(
        per_document, docs[id_col].eqNullSafe(per_document["doc"]) & (body == per_document["body"]), "left"
    )
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rows = joined.select(*[docs[c] for c in columns], per_document["spans"].alias("_spans"))
    schema = T.StructType(
        [docs.schema[c] for c in columns] + [T.StructField(n, T.LongType()) for n in ("n_words", "n_removed")]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, spans in zip(batch.column(text_col), batch.column("_spans").to_pylist()):
                kept, total, gone = _without_words(text.as_py(), spans)
                texts.append(kept)
                counts.append(total)
                removed.append(gone)
            out = {c: batch.column(c) for c in columns}
            out[text_col] = pa.array(texts, batch.column(text_col).type)
            yield pa.RecordBatch.from_pydict(
                out | {"n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            )

    return rows.mapInArrow(cut, schema)


def _without_words(text: str | None, spans: list[dict] | None) -> tuple[str | None, int, int]:
    """The text without the word ranges, its number of words and how many of them went."""
    raw = (text or "").encode()
    if not spans:
        return text, len(raw.split()), 0
    starts = [m.start() for m in _WORD.finditer(raw)]
    cuts = repeats.removed_ranges([(s["first"], s["last"]) for s in spans], len(starts))
    starts.append(len(raw))
    edges = [0, *(starts[x] for cut in cuts for x in cut), len(raw)]
    kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return kept.decode(), len(starts) - 1, sum(b - a for a, b in cuts)
