"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics.operators.graph import connected_components
from postalytics.runtime import materialize, temporary_tables

_BITS = 64
_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text over word shingles: each bit as in most of the shingles' hashes.

    A-Z count as lower case; words are split at spaces, tabs and line ends
    and joined by one space.  A text with fewer words is one shingle; one
    without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :]
    first = np.concatenate(([0], ends + 1))[: len(last)]
    shingles = map(joined.__getitem__, map(slice, first.tolist(), last.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.dtype(">u8"), len(last))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text_col: str, shingle_words: int, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and ``_fingerprint``, a signed 64-bit number; NULL texts count as empty."""
    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("_bytes"))
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField("_fingerprint", T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column("_bytes")]
            columns = {c: batch.column(c) for c in keep}
            prints = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_pydict(columns | {"_fingerprint": prints})

    return rows.mapInArrow(add, schema)


def _long(bits: int) -> Column:
    """A 64-bit pattern as Spark's signed number."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def _segments(bits: Column, count: int) -> list[tuple[Column, int]]:
    """The fingerprint cut into ``count`` segments, each with its width."""
    edges = [_BITS * i // count for i in range(count + 1)]
    return [
        (F.shiftrightunsigned(bits, low).bitwiseAND(_long((1 << (high - low)) - 1)), high - low)
        for low, high in zip(edges, edges[1:])
    ]


def _candidate_keys(bits: Column, segments: int, ball: bool) -> Column:
    """(segment number, value) keys of a fingerprint: its own values, or also those one bit away.

    Only zero bits are set: of two values that differ in one bit, the one
    lacking it reaches the other, so each pair of values meets once.
    """
    keys = []
    for number, (value, width) in enumerate(_segments(bits, segments)):
        masks = F.array(_long(0), *[_long(1 << i) for i in range(width if ball else 0)])
        near = F.array_distinct(F.transform(masks, value.bitwiseOR))
        keys.append(F.arrays_zip(F.array_repeat(F.lit(number), F.size(near)).alias("segment"), near.alias("value")))
    return F.flatten(F.array(*keys))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct values in ``prints.bits`` that differ in 1 to ``max_bits`` bits.

    With ``max_bits // 2 + 1`` segments, two such fingerprints differ in at
    most one bit of some segment.  Each fingerprint looks up that small
    Hamming ball in the index of all segments; whole distances are verified
    inside the join.
    """
    segments = max_bits // 2 + 1
    index = prints.select(F.col("bits").alias("b"), F.explode(_candidate_keys(F.col("bits"), segments, False)).alias("key"))
    probes = prints.select(F.col("bits").alias("a"), F.explode(_candidate_keys(F.col("bits"), segments, max_bits > 0)).alias("key"))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return probes.join(index, (probes["key"] == index["key"]) & near).select("a", "b")


def _groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """The distinct fingerprints of ``rows`` as ``bits``, each with the smallest one it is linked with."""
    prints = materialize(rows.select(F.col("_fingerprint").alias("bits")).distinct())
    linked = connected_components(fingerprint_links(prints, max_bits))
    return prints.join(linked, prints["bits"] == linked["node"], "left").select(
        "bits", F.coalesce("component", "bits").alias("group")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable.  Every row gets a result:
    NULL and empty texts have fingerprint zero and link like any other; equal
    texts share a component; rows with a NULL id join components without
    naming them (a component of such rows alone has NULL).  Only distinct
    fingerprints are compared, so copies cost nothing.
    """
    rows = materialize(with_fingerprints(docs, text_col, shingle_words, [id_col]))
    with temporary_tables(docs.sparkSession) as tables:
        groups = materialize(_groups(rows, max_bits))
        first = rows.groupBy(F.col("_fingerprint").alias("bits")).agg(F.min(id_col).alias("first"))
        smallest = groups.join(first, "bits").groupBy("group").agg(F.min("first").alias("component_id"))
        components = tables.keep(groups.join(materialize(smallest), "group").select("bits", "component_id"))
    return rows.join(components, rows["_fingerprint"] == components["bits"]).select(
        rows[id_col], F.lower(F.lpad(F.hex("_fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """The input rows with one document of each group of :func:`near_duplicates` left, the smallest id.

    A NULL id counts as the largest.  Of rows that repeat the chosen id, one
    stays.
    """
    row = {"_row": F.xxhash64(id_col, text_col), "_body": F.xxhash64(text_col)}
    marked = docs.withColumns(row)
    with temporary_tables(docs.sparkSession) as tables:
        rows = materialize(with_fingerprints(marked, text_col, shingle_words, [id_col, *row]))
        groups = materialize(_groups(rows, max_bits))
        best = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), *row)).alias("best")
        first = rows.groupBy(F.col("_fingerprint").alias("bits")).agg(best)
        kept = groups.join(first, "bits").groupBy("group").agg(F.min("best").alias("best"))
        kept = tables.keep(kept.select(*[F.col(f"best.{name}") for name in row]))
    return marked.join(kept, list(row), "left_semi").dropDuplicates(list(row)).select(*docs.columns)
