"""Shared steps of the repeated-window searches over a document table.

Rows are told apart by their id and a hash of their text, so repeated ids,
repeated rows and NULL ids all keep their own results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics.llm import windows
from postalytics.runtime import materialize

# An anchor whose contexts hold more symbols than this is split by whole windows instead of
# being searched in one task's memory.
GROUP_SYMBOLS = 1_500_000
SHARD_SYMBOLS = 500_000
# Texts whose words are held in memory at once, which takes some thirty times as much.
SLICE_BYTES = 8_000_000
NUMBERS = ("start", "windows", "lead", "anchor", "context")


def keyed_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id as ``doc``, the text's UTF-8 bytes as ``text`` (NULL: empty) and their hash as ``body``."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.select(F.col(id_col).alias("doc"), text.alias("text")).withColumn("body", F.xxhash64("text"))


def same_document(left: DataFrame, right: DataFrame):
    return left["doc"].eqNullSafe(right["doc"]) & (left["body"] == right["body"])


def key_fields(documents: DataFrame) -> list[T.StructField]:
    return [documents.schema["doc"], documents.schema["body"]]


def take_rows(batch: pa.RecordBatch, names: list[str], index, new: dict) -> pa.RecordBatch:
    """Columns ``names`` of the batch's rows ``index`` beside ``new`` columns."""
    index = pa.array(index, pa.int64())
    return pa.RecordBatch.from_pydict(
        {n: batch.column(n).take(index) for n in names}
        | {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in new.items()}
    )


def text_slices(batch: pa.RecordBatch, column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch's rows in slices of about ``slice_bytes`` of text, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // slice_bytes
    return (batch.slice(a, b - a) for a, b in _runs(part))


def repeated_contexts(documents: DataFrame, values: Callable[[bytes], np.ndarray], window: int) -> DataFrame:
    """Every context whose anchor occurs more than once; no other context can hold a repeated window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [windows.contexts(values(text.as_py()), window) for text in batch.column("text")]
            if found:
                rows = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
                columns = dict(zip(NUMBERS, map(np.concatenate, zip(*found))))
                yield take_rows(batch, ["doc", "body"], rows, columns)

    schema = T.StructType(key_fields(documents) + [T.StructField(n, T.LongType()) for n in NUMBERS])
    rows = materialize(documents.mapInArrow(find, schema))
    # Stored first, so that the join reads both sides from plain shuffles and can split a hot anchor.
    common = materialize(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    return materialize(rows.join(common, "anchor", "left_semi"))


def with_symbols(documents: DataFrame, places: DataFrame, symbols: Callable[[bytes], object], window: int) -> DataFrame:
    """``places`` with the text of each context before (``left``) and after (``right``) its anchor.

    ``symbols`` turns a text into something whose slices convert to bytes.
    The anchor itself is left out: all contexts compared with each other share it.
    """
    wanted = places.groupBy("doc", "body").agg(F.collect_list(F.struct(*places.columns)).alias("places"))
    rows = documents.join(wanted, same_document(documents, wanted)).select(documents["text"], "places")
    out = T.StructType(places.schema.fields + [T.StructField(n, T.BinaryType()) for n in ("left", "right")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, left, right = batch.column("places"), [], []
            flat = lists.flatten()
            columns = dict(zip((f.name for f in flat.type), flat.flatten()))
            spans = zip(*(columns[n].to_pylist() for n in ("start", "lead", "windows")))
            for text, count in zip(batch.column("text"), lists.value_lengths().to_pylist()):
                whole = symbols(text.as_py())
                for _ in range(count):
                    start, lead, owned = next(spans)
                    left.append(bytes(whole[start : start + lead]))
                    right.append(bytes(whole[start + lead + window // 2 : start + owned + window - 1]))
            yield pa.RecordBatch.from_pydict(
                columns | {"left": pa.array(left, pa.binary()), "right": pa.array(right, pa.binary())}
            )

    return rows.mapInArrow(cut, out)


def resolve_groups(rows: DataFrame, decide: Callable[[pa.Table], np.ndarray], width: int = 1) -> DataFrame:
    """Run ``decide`` on memory-sized sets of whole anchor groups.

    ``decide`` gets the contexts' rows and returns, for all their windows one
    after another, which are repeated.  The result lists those windows as
    ``doc``, ``body``, ``start``, ``anchor``, ``context`` and the offset
    ``at`` and length ``run`` of each unbroken run.
    """
    names = ["doc", "body", "start", "anchor", "context"]
    schema = T.StructType([rows.schema[n] for n in names] + [T.StructField(n, T.LongType()) for n in ("at", "run")])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        kept, size = [], 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            for first, last in _runs(anchors):
                if size >= SHARD_SYMBOLS * width and anchors[first] != kept[-1].column("anchor")[-1].as_py():
                    yield pa.Table.from_batches(kept)
                    kept, size = [], 0
                part = batch.slice(first, last - first)
                kept.append(part)
                size += part.column("left").nbytes + part.column("right").nbytes
        if kept:
            yield pa.Table.from_batches(kept)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in shards(batches):
            table = table.combine_chunks()
            counts = table.column("windows").to_numpy()
            ends = np.cumsum(counts)
            hit = decide(table)
            row = np.repeat(np.arange(len(counts)), counts)
            starts = np.flatnonzero(hit & np.concatenate(([True], ~hit[:-1] | (row[1:] != row[:-1]))))
            stops = np.flatnonzero(hit & np.concatenate((~hit[1:] | (row[1:] != row[:-1]), [True]))) + 1
            of = row[starts]
            batch = table.to_batches()[0]
            yield take_rows(batch, names, of, {"at": starts - (ends - counts)[of], "run": stops - starts})

    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, schema)


def _runs(keys: np.ndarray) -> zip:
    """Start and end of each run of equal keys."""
    cuts = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    return zip([0, *cuts], [*cuts, len(keys)]) if len(keys) else zip()


def window_fingerprints(rows: DataFrame, values: Callable[[bytes], np.ndarray], window: int) -> DataFrame:
    """One row per window of each context: its offset ``at`` and a hash of its symbols as ``window``.

    For anchors with too many contexts for one task's memory; equal windows
    then meet in a partially aggregated grouping.
    """
    names = [c for c in rows.columns if c not in ("left", "right")]
    schema = T.StructType([rows.schema[n] for n in names] + [T.StructField(n, T.LongType()) for n in ("at", "window")])
    length = window - window // 2

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, at, prints = [], [], []
            sides = zip(*(batch.column(n).to_pylist() for n in ("left", "right", "lead", "windows")))
            for i, (left, right, lead, count) in enumerate(sides):
                sums = windows.range_sums(values(left + right))
                starts = np.arange(count)
                hashes = windows.range_hashes(sums, starts, starts + length)
                of.append(np.full(count, i))
                at.append(starts)
                prints.append((hashes + (lead - starts).astype(np.uint64)).view(np.int64))
            if of:
                new = {"at": np.concatenate(at), "window": np.concatenate(prints)}
                yield take_rows(batch, names, np.concatenate(of), new)

    return rows.mapInArrow(explode, schema)


def removed_ranges(lists, size: int) -> list[tuple[int, int]]:
    """Merge (start, end) ranges, overlapping or touching, into maximal runs within ``size`` symbols."""
    merged: list[list[int]] = []
    for start, end in sorted(lists):
        end = min(end, size)
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]
