"""Connected components: of any edge table, and of municipalities linked by shared postal codes.

Components are found with the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): each
step links nodes to the smallest id in their neighbourhood, so every component
collapses into a star around its smallest node in O(log² n) steps, whatever
its diameter.  Each step is a partially aggregated minimum per node plus a
join, edges never outnumber the input links, and no pairs are formed within a
group.  The edge table is stored after each step so lineage stays short.

A node may be linked to a third of all others.  Minima too many to broadcast
are stored before they are joined, and the joined edges are stored before
they are deduplicated; adaptive execution can then split the large node's
edges over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions.postal import trimmed
from postalytics.runtime import BROADCAST_ROW_LIMIT, materialize, materialize_measured, temporary_tables


def postal_code_edges(df: DataFrame) -> DataFrame:
    """Distinct (municipality code, trimmed postal code) links, both non-NULL."""
    return (
        df.select(F.col(S.CODE_INSEE).alias("node"), trimmed(S.CODE_POSTAL).alias("code"))
        .where(F.col("node").isNotNull() & F.col("code").isNotNull())
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select(
        F.col("e.a").alias("src"), F.col("e.b").alias("dst")
    )


def _normalized(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (smaller, larger) without self-loops or repeats."""
    return (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _joined(big: DataFrame, per_key: DataFrame, key: str, small: bool) -> DataFrame:
    """``big`` joined to its per-key values, such that one key's rows can be split over tasks."""
    if small:
        return big.join(F.broadcast(per_key), key)
    return materialize(big.join(materialize(per_key), key))


def _star(edges: DataFrame, large: bool, small_nodes: bool) -> DataFrame:
    """One large-star or small-star step."""
    d = _both_ways(edges) if large else edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    low = d.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
    joined = _joined(d, low, "src", small_nodes)
    if large:
        # At most one row per input edge and never a self-loop (dst > src >= _m); repeats are
        # left for the small-star step, whose output is deduplicated, saving a shuffle.
        return joined.where(F.col("dst") > F.col("src")).select(F.col("_m").alias("a"), F.col("dst").alias("b"))
    # The centre itself is linked too, by the row of its smallest neighbour.
    child = F.when(F.col("dst") == F.col("_m"), F.col("src")).otherwise(F.col("dst"))
    return _normalized(joined.select(child.alias("a"), F.col("_m").alias("b")))


def connected_components(edges: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Each node of ``edges`` (columns ``a`` and ``b`` of one orderable type) with its component.

    Returns ``node`` and ``component``, the smallest node it is connected
    with.  Edges may repeat, run either way or join a node to itself; NULL
    ends are ignored.
    """
    spark = edges.sparkSession
    measures = {"n": F.count(F.lit(1)), "sum": F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))}
    edges = edges.select("a", "b").where("a is not null and b is not null")
    with temporary_tables(spark) as tables:
        loops = materialize(edges.where("a = b").select(F.col("a").alias("node")).distinct())
        edges, seen = materialize_measured(_normalized(edges), **measures)
        small = 2 * seen["n"] <= broadcast_rows
        while True:
            stepped = _star(_star(edges, large=True, small_nodes=small), large=False, small_nodes=small)
            edges, now = materialize_measured(stepped, **measures)
            if now == seen:
                break
            seen = now
        # Every component is now a star around its smallest node.
        members = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        centres = edges.select("a").union(loops).distinct().select(F.col("a").alias("node"), F.col("a").alias("component"))
        labels = members.unionByName(centres).groupBy("node").agg(F.min("component").alias("component"))
        return tables.keep(labels)


def components(df: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row per municipality: its component (smallest member code) and size.

    Each postal code first becomes a star around its smallest municipality,
    which removes code nodes from the graph without changing which
    municipalities are connected.
    """
    links = materialize(postal_code_edges(df))
    code_min = links.groupBy("code").agg(F.min("node").alias("_root"))
    edges = _joined(links, code_min, "code", links.count() <= broadcast_rows)
    labels = connected_components(edges.select(F.col("node").alias("a"), F.col("_root").alias("b")), broadcast_rows)
    alone = df.select(F.col(S.CODE_INSEE).alias("node")).where(F.col("node").isNotNull()).distinct()
    labels = materialize(
        labels.unionByName(alone.withColumn("component", F.col("node")))
        .groupBy("node").agg(F.min("component").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    out = labels.join(materialize(sizes), "component")
    return out.select(F.col("node").alias(S.CODE_INSEE), "component", F.col("component_size").cast("long"))
