"""Exact nearest neighbours by cosine, from int8 tiles of a block matrix join."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics.llm import vectors
from postalytics.runtime import materialize

# Rows of the query and candidate sides that meet in one tile.
QUERY_BLOCK = 1_024
CANDIDATE_BLOCK = 16_384
_STRIP = 128  # queries scored at once within a tile


def _quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, each row's scale and the length of its rounding error.

    The codes are held as float32, in which products of int8 vectors of up to
    a thousand components are exact and use the fast matrix routines.
    """
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    error = np.sqrt(((units - codes * scale[:, None]) ** 2).sum(axis=1))
    return codes.astype(np.float32), scale, error


def tile_neighbours(query_ids, queries, ids, candidates, k: int):
    """The ``k`` nearest candidates of each query within a tile, as (query, id, score) rows.

    A pair's true cosine lies within the two rounding errors of its int8
    estimate.  Pairs that cannot be among the ``k`` best by these bounds are
    dropped; the rest are scored again from the original vectors.
    """
    queries, candidates = vectors.unit(queries), vectors.unit(candidates)
    left, left_scale, left_error = _quantised(queries)
    right, right_scale, right_error = _quantised(candidates)
    rows = []
    for start in range(0, len(queries), _STRIP):
        strip = slice(start, start + _STRIP)
        estimate = (left[strip] @ right.T) * left_scale[strip, None] * right_scale
        doubt = left_error[strip, None] * (1 + right_error) + right_error + 1e-6
        own = query_ids[strip, None] == ids
        low = np.where(own, -np.inf, estimate - doubt)
        floor = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(low), -np.inf)
        of, at = np.nonzero(~own & (estimate + doubt >= floor[:, None]))
        scores = np.concatenate(
            [vectors.cosines(queries[strip][of[i : i + 65536]], candidates[at[i : i + 65536]]) for i in range(0, len(of), 65536)]
            or [np.zeros(0)]
        )
        ends = np.searchsorted(of, np.arange(len(low) + 1))
        for query, (a, b) in enumerate(zip(ends, ends[1:]), start):
            best = heapq.nsmallest(k, zip((-scores[a:b]).tolist(), ids[at[a:b]].tolist()))
            rows += [(query_ids[query], found, -score) for score, found in best]
    return rows


def nearest_neighbours(
    rows: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds, by cosine.

    Queries and candidates are dealt into blocks and every pair of blocks is
    one tile, so neither side has to fit into a task or on the driver.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and
    ``score``, ties to the smaller id.  Rows that share the query's id are
    not its neighbours.  Rows without an id, and vectors that are NULL, empty,
    zero or hold a NULL or non-finite component, take no part; vectors are
    compared only with vectors of the same length.
    """
    usable = vectors.usable_vectors(rows, id_col, vector_col, is_query.alias("query")).where("id is not null")
    usable = materialize(usable.withColumn("width", F.size("vector")))
    count, wanted = usable.agg(F.count(F.lit(1)), F.count_if("query")).first()
    bands, groups = (max(1, -(-n // size)) for n, size in ((wanted, query_block), (count, candidate_block)))
    spread = lambda parts: F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    own = [F.col(c).alias(c) for c in ("id", "vector", "width")]  # new columns: a cogroup's sides may not share any
    queries = usable.where("query").select(*own, spread(bands).alias("band"), every(groups).alias("part"))
    candidates = usable.select(*own, every(bands).alias("band"), spread(groups).alias("part"))
    id_type = usable.schema["id"].dataType
    schema = T.StructType(
        [T.StructField("query_id", id_type), T.StructField("id", id_type), T.StructField("score", T.DoubleType())]
    )

    def as_table(found: list[tuple], like: pa.DataType) -> pa.Table:
        query, ids, scores = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, like), "id": pa.array(ids, like), "score": pa.array(scores, pa.float64())})

    def tile(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        like = left.schema.field("id").type
        if not len(left) or not len(right):
            return as_table([], like)
        width = key[0].as_py()
        sides = (x for t in (left, right) for x in (t["id"].to_numpy(), vectors.matrix(t["vector"], width)))
        return as_table(tile_neighbours(*sides, k), like)

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pairs = zip((-table["score"].to_numpy()).tolist(), table["id"].to_pylist())
        best = heapq.nsmallest(k, pairs)
        return pa.table({
            "query_id": pa.array([key[0].as_py()] * len(best), table.schema.field("id").type),
            "rank": pa.array(range(1, len(best) + 1), pa.int32()),
            "id": pa.array([i for _, i in best], table.schema.field("id").type),
            "score": pa.array([-s for s, _ in best], pa.float64()),
        })

    tiles = queries.groupBy("width", "band", "part").cogroup(candidates.groupBy("width", "band", "part"))
    found = tiles.applyInArrow(tile, schema)
    ranked = T.StructType([schema["query_id"], T.StructField("rank", T.IntegerType()), schema["id"], schema["score"]])
    return found.groupBy("query_id").applyInArrow(merge, ranked).withColumnRenamed("id", id_col)
