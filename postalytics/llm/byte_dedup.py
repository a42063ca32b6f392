"""Removal of long byte strings that occur more than once in a document table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics.llm import repeats
from postalytics.llm.suffix_array import permuted_common_prefixes, suffix_array
from postalytics.llm.windows import BYTE_VALUES
from postalytics.runtime import materialize

_MARK, _SYMBOLS = 257, 258  # symbols of a shard: 0 ends a context, bytes are 1 to 256, 257 stands for an anchor


def _values(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]


def _shard_text(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All contexts as one symbol string, and where each starts in it.

    The anchor, which is the same text throughout its group, is written as a
    mark and the group's number in three digits.
    """
    anchors = table.column("anchor").to_numpy()
    group = np.concatenate(([0], np.cumsum(anchors[1:] != anchors[:-1])))
    one, end = np.uint16(1), np.zeros(1, np.uint16)
    parts, starts, at = [], [], 0
    for g, left, right in zip(group.tolist(), *(table.column(n).to_pylist() for n in ("left", "right"))):
        mark = np.array([_MARK, 1 + (g >> 16), 1 + (g >> 8) % 256, 1 + g % 256], np.uint16)
        parts += [np.frombuffer(left, np.uint8) + one, mark, np.frombuffer(right, np.uint8) + one, end]
        starts.append(at)
        at += len(left) + len(right) + 5
    return np.concatenate(parts), np.array(starts)


def _repeated(table: pa.Table, window: int) -> np.ndarray:
    """For every window of every context, whether the same window lies in another context."""
    text, starts = _shard_text(table)
    order = suffix_array(text, _SYMBOLS)
    shared = permuted_common_prefixes(text, order)
    deep = shared >= window - window // 2 + 4
    repeated = deep.copy()
    repeated[order[:-1]] |= deep[order[1:]]
    counts = table.column("windows").to_numpy()
    first = np.cumsum(counts) - counts
    return repeated[np.arange(counts.sum()) + np.repeat(starts - first, counts)]


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400,
    group_symbols: int = repeats.GROUP_SYMBOLS,
) -> DataFrame:
    """Cut out every byte covered by a ``window``-byte string that also starts anywhere else.

    Texts are taken whole, as UTF-8 bytes; strings never cross documents and
    are judged on the input, so every copy goes.  Candidate stretches meet by
    shared anchors (see :mod:`postalytics.llm.windows`); a suffix array with
    its common prefixes then finds the repeated strings among them.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes).
    NULL texts count as empty; texts shorter than ``window`` stay whole;
    repeated rows are copies of each other and lose their long strings; rows
    with a NULL id are treated like others; an empty table gives an empty
    result.  Other columns are ignored.
    """
    documents = repeats.keyed_documents(docs, id_col, text_col)
    found = repeats.repeated_contexts(documents, _values, window)
    place = F.struct("doc", "body", "start", "windows", "lead")
    known = materialize(
        found.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("place"))
    )
    # A context that occurs again as a whole needs no search, only those that occur once do,
    # against one specimen of every other context around the same anchor.
    size = (F.col("place.windows") + F.lit(window - window // 2)).cast("long")
    unsure = known.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("contexts"), F.count_if(F.col("copies") == 1).alias("single"), F.sum(size).alias("symbols")
    ).where("contexts > 1 and single > 0").select("anchor", (F.col("symbols") > group_symbols).alias("hot"))
    places = known.join(unsure, "anchor").select("place.*", "anchor", "context", "copies", "hot")
    texts = materialize(repeats.with_symbols(documents, places, memoryview, window))

    searched = repeats.resolve_groups(texts.where("not hot"), lambda table: _repeated(table, window))
    split = repeats.window_fingerprints(texts.where("hot"), _values, window)
    again = split.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1")
    split = split.join(again, ["anchor", "window"], "left_semi").withColumn("run", F.lit(1).cast("long"))
    partly = searched.unionByName(split.select(searched.columns))
    begin = F.col("start") + F.col("at")
    spans = partly.select("doc", "body", begin.alias("first"), (begin + F.col("run") + (window - 1)).alias("last"))
    whole = found.join(known.where("copies > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")
    spans = spans.unionByName(
        whole.select("doc", "body", F.col("start").alias("first"), (F.col("start") + F.col("windows") + (window - 1)).alias("last"))
    )
    per_document = spans.groupBy("doc", "body").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    rows = documents.join(per_document, repeats.same_document(documents, per_document), "left")
    rows = rows.select(documents["doc"], "text", "spans")
    numbers = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    schema = T.StructType([rows.schema["doc"], *numbers, T.StructField("kept", T.BinaryType())])
    return rows.mapInArrow(_without_spans, schema).withColumnRenamed("doc", id_col)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, runs, kept = [], [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            cuts = repeats.removed_ranges([(s["first"], s["last"]) for s in spans or ()], len(text))
            edges = [0, *(x for cut in cuts for x in cut), len(text)]
            rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            sizes.append(len(text))
            removed.append(len(text) - len(rest))
            runs.append(len(cuts))
            kept.append(rest)
        yield pa.RecordBatch.from_pydict(
            {"doc": batch.column("doc"), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
             "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())}
        )
