"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products within them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics.llm import vectors
from postalytics.operators.graph import connected_components
from postalytics.runtime import materialize, temporary_tables

# Vectors that the cell centres are fitted on; all vectors are then assigned and compared.
SAMPLE_ROWS = 20_000
# Vectors of one label that a cell is meant to hold.
CELL_ROWS = 16_384
# Components of the vectors that one side of a comparison holds in memory, and cosines held at once.
BLOCK_VALUES = 1 << 22
PRODUCT_VALUES = 1 << 22


def _centres(distinct: DataFrame, cells: int, sample_rows: int) -> np.ndarray:
    """Unit centres of ``cells`` spherical k-means cells."""
    sample = distinct.orderBy(F.xxhash64("vector")).limit(sample_rows)
    model = KMeans(k=cells, seed=1, maxIter=8, distanceMeasure="cosine").fit(
        sample.select(array_to_vector(F.col("vector").cast("array<double>")).alias("features"))
    )
    return vectors.unit(np.array(model.clusterCenters()))


def _cells_of(units: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether each vector's home is, and whether it must also be seen in, each cell.

    A vector within ``reach`` of another one lies at most that far beyond the
    plane between the two vectors' cells.
    """
    closeness = units @ centres.T
    home = closeness.argmax(axis=1)
    gaps = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))[home]
    seen = closeness.max(axis=1, keepdims=True) - closeness <= reach * gaps + 1e-9
    return np.arange(len(centres)) == home[:, None], seen


def _linked_groups(linked: np.ndarray, homes: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column of a link matrix is connected with."""
    top = max(homes.max(), members.max())
    while True:
        members_now = np.minimum(members, np.where(linked, homes[:, None], top).min(axis=0))
        homes_now = np.minimum(homes, np.where(linked, members_now, top).min(axis=1))
        if np.array_equal(homes_now, homes) and np.array_equal(members_now, members):
            return homes, members
        homes, members = homes_now, members_now


def near_duplicate_vectors(
    rows: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label", sample_rows: int = SAMPLE_ROWS, cell_rows: int = CELL_ROWS, block_rows: int | None = None,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold`` and keep one per group.

    Equal vectors are compared once and counted as often as they occur.  A
    vector belongs to the cell of its nearest centre and is also shown to
    every cell before its own that may hold a partner, so each pair of cells
    meets once and no link is lost at cell borders.  Cells that outgrow a
    task's memory are compared in blocks of ``block_rows`` (by default as many
    as ``BLOCK_VALUES`` allows).

    Returns ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is
    the row's own id).  Rows whose label or id is NULL, and vectors that are
    NULL, empty, zero or hold a NULL or non-finite component, link with
    nothing and are kept.
    """
    spark = rows.sparkSession
    # Floats stay floats until they are multiplied, which halves what is stored and shuffled.
    floats = rows.schema[vector_col].dataType == T.ArrayType(T.FloatType())
    vector = F.col(vector_col).cast("array<float>" if floats else "array<double>")
    labelled = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    comparable = vectors.usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull()
    with temporary_tables(spark) as tables:
        distinct = materialize(
            labelled.where(comparable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        )
        links, edges = _compare(distinct, threshold, sample_rows, cell_rows, block_rows)
        groups = connected_components(edges)
        totals = links.groupBy("id").agg(F.sum("links").alias("links"))
        known = distinct.join(totals, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        known = tables.keep(known.select("label", "vector", n_links.alias("n_links"), F.coalesce("component", "id").alias("component")))
    key = (labelled["label"] == known["label"]) & (labelled["vector"] == known["vector"]) & labelled["id"].isNotNull()
    component = F.coalesce(known["component"], labelled["id"])
    return labelled.join(known, key, "left").select(
        labelled["id"].alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(labelled["id"]).alias("kept"),
    )


def _links(
    homes: np.ndarray, members: np.ndarray, home_ids: np.ndarray, member_ids: np.ndarray, home_copies: np.ndarray,
    member_copies: np.ndarray, visiting: np.ndarray, threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, their numbers of linked rows, and smaller ids that they are connected with, for some homes at a time.

    Links of ``visiting`` members are counted for both ends, as no other
    comparison sees them.  Members of the home cell are homes elsewhere.
    """
    order = np.argsort(member_ids)
    roots = member_ids.copy()
    step = max(1, PRODUCT_VALUES // len(members))
    for first in range(0, len(homes), step):
        ids = home_ids[first : first + step]
        linked = homes[first : first + step] @ members.T >= threshold
        own = order[np.minimum(np.searchsorted(member_ids, ids, sorter=order), len(order) - 1)]
        linked[np.arange(len(ids)), own] &= member_ids[own] != ids
        rows, columns = (np.flatnonzero(linked.any(axis=axis)) for axis in (1, 0))
        if len(rows) == 0:
            continue
        linked = linked[np.ix_(rows, columns)]
        yield ids[rows], linked @ member_copies[columns], ids[rows]
        guests = visiting[columns]
        yield member_ids[columns[guests]], home_copies[first + rows] @ linked[:, guests], member_ids[columns[guests]]
        home_roots, new = _linked_groups(linked, ids[rows], roots[columns])
        yield ids[rows], np.zeros_like(rows), home_roots
        # A member's earlier root is linked with its new one, which keeps earlier groups connected.
        changed = new != roots[columns]
        old, at = np.unique(np.column_stack((roots[columns], new))[changed], axis=0).T
        yield old, np.zeros(len(old), np.int64), at
        roots[columns] = new


def _compare(
    distinct: DataFrame, threshold: float, sample_rows: int, cell_rows: int, block_rows: int | None
) -> tuple[DataFrame, DataFrame]:
    """Numbers of rows linked with distinct vectors other than themselves, and edges that connect linked vectors."""
    per_label = distinct.groupBy("label", F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    sizes = {r["width"]: r["n"] for r in per_label.groupBy("width").agg(F.max("n").alias("n")).collect()}
    centres = {
        width: _centres(distinct.where(F.size("vector") == width), -(-n // cell_rows), sample_rows) if n > cell_rows else None
        for width, n in sizes.items()
    }
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
    id_type = distinct.schema["id"].dataType
    long = T.LongType()
    placed_schema = T.StructType(distinct.schema.fields + [T.StructField("cell", long), T.StructField("home", T.BooleanType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.take(pa.array(np.flatnonzero(widths == width)))
                if centres[width] is None:
                    seen = home = np.ones((len(part), 1), bool)
                else:
                    units = vectors.unit(vectors.matrix(part.column("vector"), width))
                    home, seen = _cells_of(units, centres[width], reach)
                    seen &= np.arange(home.shape[1]) <= home.argmax(axis=1)[:, None]
                of, cell = np.nonzero(seen)
                out = part.take(pa.array(of))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(cell.astype(np.int64)), pa.array(home[of, cell])], names=placed_schema.names
                )

    placed = materialize(distinct.mapInArrow(place, placed_schema).withColumn("width", F.size("vector")))
    cell = ["label", "width", "cell"]
    size = F.lit(block_rows) if block_rows else F.greatest(F.lit(1), F.floor(F.lit(BLOCK_VALUES) / F.col("width")))
    blocks = placed.groupBy(*cell).agg(
        F.ceil(F.count_if("home") / size).alias("home_blocks"), F.ceil(F.count(F.lit(1)) / size).alias("blocks")
    )
    dealt = placed.join(blocks, cell)
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    new = lambda *names: [F.col(c).alias(c) for c in names]  # a cogroup's sides may not share columns
    homes = dealt.where("home").select(*new(*cell, "id", "vector", "copies"), own("home_blocks").alias("a"), every("blocks").alias("b"))
    members = dealt.where("home_blocks > 0").select(
        *new(*cell, "id", "vector", "copies", "home"), every("home_blocks").alias("a"), own("blocks").alias("b")
    )
    schema = T.StructType([T.StructField("id", id_type), T.StructField("links", long), T.StructField("root", id_type)])

    def compare(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        like = left.schema.field("id").type
        found = []
        if len(left) and len(right):
            a, b = (vectors.unit(vectors.matrix(t["vector"], key[1].as_py())) for t in (left, right))
            ids, copies = ([t[c].to_numpy() for t in (left, right)] for c in ("id", "copies"))
            found = list(_links(a, b, *ids, *copies, ~right["home"].to_numpy(), threshold))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pa.table([pa.array(x, t) for x, t in zip(columns, (like, pa.int64(), like))], names=schema.names)

    tile = [*cell, "a", "b"]
    found = materialize(homes.groupBy(*tile).cogroup(members.groupBy(*tile)).applyInArrow(compare, schema))
    return found, found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b"))
