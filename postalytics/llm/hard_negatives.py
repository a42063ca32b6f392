"""Hard negatives for contrastive training: vectors of other labels nearly as close as an anchor's positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics.llm import vectors
from postalytics.runtime import materialize, temporary_tables

# Anchors that share one list on average; the clusters' centres are fitted on at most SAMPLE_ANCHORS of them.
CLUSTER_ANCHORS = 128
MAX_CLUSTERS = 256
SAMPLE_ANCHORS = 20_000
# Anchors and candidates that meet in one tile.
ANCHOR_BLOCK = 8_192
CANDIDATE_BLOCK = 16_384
_STEP = 512  # candidates taken from a list at a time
_NONE = -(1 << 62)  # below every score; its negative is a number too
# Scaled vectors may be this long, so that scores and their tie order fit into 64 bits.
LONGEST = 2.0**20


def _angles(codes: np.ndarray, lengths: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(codes @ centre / np.maximum(lengths, 1e-300), -1, 1))


def walk_list(anchors, low, high, allowed, candidates, wanted: int) -> np.ndarray:
    """For one cluster of anchors the best candidates in each of several score ranges.

    No member lies further from the cluster's centre than the widest one, so
    a candidate's angle to the centre bounds its score with every member.
    The list is sorted by that bound once; all members walk it until no later
    candidate can be among the ``wanted`` best of any of their ranges, which
    run from ``low`` to ``high``, both (anchors x ranges).  ``allowed(rows, columns)``
    tells which pairs may match.  Returns candidate numbers (anchors x ranges x
    wanted), best first, ties to the smaller number; -1 where there are too few.
    """
    lengths, reaches = (np.sqrt((x * x).sum(axis=1)) for x in (candidates, anchors))
    centre = vectors.unit((anchors[reaches > 0] / reaches[reaches > 0, None]).sum(axis=0, keepdims=True) + 1e-12)[0]
    widest = _angles(anchors[reaches > 0], reaches[reaches > 0], centre).max(initial=0)
    bound = lengths * np.cos(np.clip(_angles(candidates, lengths, centre) - widest, 0, np.pi)) + 1e-6 * lengths
    order = np.argsort(-bound, kind="stable")
    bits = len(candidates).bit_length()
    best = np.full((*low.shape, wanted), _NONE)
    active = np.arange(len(anchors))
    for first in range(0, len(order), _STEP):
        limit = reaches[active] * bound[order[first]] + 1e-3
        needed = np.maximum(low[active], best[active, :, -1] >> bits)
        active = active[(limit[:, None] >= needed).any(axis=1)]
        if not len(active):
            break
        some = order[first : first + _STEP]
        scores = np.rint(anchors[active] @ candidates[some].T).astype(np.int64)
        keys = np.where(allowed(active, some), (scores << bits) + (len(candidates) - some), _NONE)
        for i in range(low.shape[1]):
            least = np.maximum(low[active, i] << bits, best[active, i, -1])
            hits = (keys > least[:, None]) & (scores <= high[active, i, None])
            rows = np.flatnonzero(hits.any(axis=1))
            found = np.concatenate((best[active[rows], i], np.where(hits[rows], keys[rows], _NONE)), axis=1)
            best[active[rows], i] = -np.sort(-np.partition(found, -wanted, axis=1)[:, -wanted:], axis=1)
    return np.where(best == _NONE, -1, len(candidates) - (best & ((1 << bits) - 1)))


def _clusters(anchors: DataFrame, sample: int) -> DataFrame:
    """``anchors`` with ``cluster``: anchors in similar directions share one."""
    clusters = min(MAX_CLUSTERS, anchors.count() // CLUSTER_ANCHORS)
    features = anchors.where(vectors.usable("vector")).withColumn("features", array_to_vector("vector"))
    widths = features.select("width").distinct().limit(2).collect()
    if clusters < 2 or len(widths) != 1:
        return anchors.withColumn("cluster", F.lit(0))
    model = KMeans(k=clusters, seed=1, maxIter=8, distanceMeasure="cosine").fit(features.orderBy(F.xxhash64("row")).limit(sample))
    placed = model.transform(features).select("row", F.col("prediction").alias("cluster"))
    return anchors.join(placed, "row", "left").withColumn("cluster", F.coalesce("cluster", F.lit(0)))


def _search(anchors: DataFrame, candidates: DataFrame, bands: int, parts: int, same: bool, wanted: int) -> DataFrame:
    """The ``wanted`` best candidates for every range (``low``, ``high``) of every anchor: ``row``, ``slot``, ``rank``, ``other``, ``score``.

    Every band of anchors meets every part of the candidates in one tile; the
    tiles' best are then ranked together.
    """
    id_type = candidates.schema["id"].dataType
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    new = lambda *names: [F.col(c).alias(c) for c in names]  # a cogroup's sides may not share columns
    left = anchors.select(*new("width", "row", "id", "label", "vector", "cluster", "low", "high", "band"), every(parts).alias("part"))
    right = candidates.select(*new("width", "id", "label", "vector"), every(bands).alias("band"), F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part"))
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("slot", T.LongType()), T.StructField("other", id_type), T.StructField("score", T.LongType()),
    ])

    def tile(key: tuple[pa.Scalar, ...], asked: pa.Table, offered: pa.Table) -> pa.Table:
        out = {"row": [], "slot": [], "other": [], "score": []}
        ids = offered["id"].combine_chunks()
        if len(asked) and len(offered):
            offered = offered.take(pc.sort_indices(ids))  # ties go to the smaller id
            ids = offered["id"].combine_chunks()
            numbers = lambda name: np.split(
                pa.chunked_array([*asked[name].chunks, *offered[name].chunks]).combine_chunks().dictionary_encode().indices.to_numpy(), [len(asked)]
            )
            (own, others), (label, labels) = numbers("id"), numbers("label")
            codes, theirs = (vectors.matrix(t["vector"], key[0].as_py()) for t in (asked, offered))
            low, high = (np.stack(asked[n].to_pylist()).astype(np.int64) for n in ("low", "high"))
            cluster, rows = (asked[n].to_numpy() for n in ("cluster", "row"))
            for number in np.unique(cluster):
                members = np.flatnonzero(cluster == number)

                def allowed(which, some, members=members):
                    among = members[which][:, None]
                    return ((label[among] == labels[some]) == same) & (own[among] != others[some])

                found = walk_list(codes[members], low[members], high[members], allowed, theirs, wanted)
                anchor, slot, rank = np.nonzero(found >= 0)
                at = found[anchor, slot, rank]
                out["row"].append(rows[members[anchor]])
                out["slot"].append(slot)
                out["other"].append(at)
                out["score"].append(np.rint((codes[members[anchor]] * theirs[at]).sum(axis=1)))
        columns = {n: np.concatenate([*x, np.zeros(0)]).astype(np.int64) for n, x in out.items()}
        return pa.table(columns | {"other": ids.take(pa.array(columns["other"]))})

    tile_of = ["width", "band", "part"]
    found = left.groupBy(*tile_of).cogroup(right.groupBy(*tile_of)).applyInArrow(tile, schema)
    order = Window.partitionBy("row", "slot").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
    anchor_block: int = ANCHOR_BLOCK, candidate_block: int = CANDIDATE_BLOCK, sample_anchors: int = SAMPLE_ANCHORS,
) -> DataFrame:
    """Hard negatives for each positive of every row for which ``is_anchor`` holds.

    Components are scaled and rounded down to whole numbers, so inner products
    are exact.  An anchor's positives are the ``positives`` other rows of its
    label with the highest scores; a positive's negatives are the best
    ``negatives`` rows of other labels that score between ``least_percent``
    and ``most_percent`` of it.  Nearly as close but not too close: closer
    ones are often mislabelled.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; positives without such rows are
    left out.  Rows whose id, label or vector is NULL or that hold a NULL or
    non-finite component take no part, nor do empty vectors and those longer
    than ``LONGEST`` once scaled.  Zero vectors score 0.  Vectors of different
    length are not compared, nor are rows with the anchor's id.
    """
    column = F.col(vector_col).cast("array<double>")
    whole = F.transform(column, lambda x: F.floor(F.when(F.abs(x) * scale <= LONGEST, x * scale)).cast("double"))
    with temporary_tables(rows.sparkSession) as tables:
        usable = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole.alias("vector"), is_anchor.alias("anchor"))
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        usable = usable.where((F.size("vector") > 0) & (squares <= LONGEST**2) & F.col("id").isNotNull() & F.col("label").isNotNull())
        usable = materialize(usable.withColumn("width", F.size("vector")).withColumn("row", F.monotonically_increasing_id()))
        count, asked = usable.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
        bands, parts = (max(1, -(-n // size)) for n, size in ((asked, anchor_block), (count, candidate_block)))

        anchors = materialize(_clusters(usable.where("anchor"), sample_anchors))
        # Clusters stay together; those larger than a tile are dealt over several.
        sizes = F.broadcast(anchors.groupBy("cluster").agg(F.ceil(4 * F.count(F.lit(1)) / anchor_block).alias("pieces")))
        piece = F.pmod(F.xxhash64("row"), F.col("pieces"))
        anchors = anchors.join(sizes, "cluster").withColumn("band", F.pmod(F.xxhash64("cluster", piece), F.lit(bands)).cast("int"))
        edge = int(LONGEST**2) + 1
        open_range = anchors.withColumns({"low": F.array(F.lit(-edge)), "high": F.array(F.lit(edge))})
        best = materialize(_search(open_range, usable, bands, parts, True, positives))

        share = lambda percent: F.col("score") * percent
        ranges = best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
            "rank", F.ceil(share(least_percent) / 100).alias("low"), F.floor(share(most_percent) / 100).alias("high")
        ))).alias("ranges"))
        # Every anchor has the same number of ranges; those it lacks a positive for are empty.
        fill = F.array_repeat(F.struct(F.lit(0).alias("rank"), F.lit(edge).alias("low"), F.lit(-edge).alias("high")), positives)
        ranges = ranges.select("row", F.slice(F.concat("ranges", fill), 1, positives).alias("ranges"))
        closed = anchors.join(ranges, "row").withColumns({"low": F.col("ranges.low"), "high": F.col("ranges.high")})
        found = _search(closed, usable, bands, parts, False, negatives)

        positive = best.select("row", (F.col("rank") - 1).cast("long").alias("slot"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
        named = found.join(positive, ["row", "slot"]).join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
        return tables.keep(named.select(
            "anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ))
