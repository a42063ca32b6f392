"""Map tiles of limited size: crowded tiles are quartered until they are not."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.runtime import bounded_broadcast, materialize

TILE = ["level", "tile_lat", "tile_lon"]
# Rows of one tile that go into one file; a tile of the last level may hold any number.
FILE_ROWS = 1_000_000


def on_map() -> Column:
    """Whether a row's ``latitude`` and ``longitude`` are known and lie on the map."""
    return F.coalesce(F.col(S.LATITUDE).between(-90, 90) & F.col(S.LONGITUDE).between(-180, 180), F.lit(False))


def _band(value: str, half: int, bands: int) -> Column:
    """Which of ``bands`` equal bands from ``-half`` to ``half`` holds the value; dividing lines belong to the upper one.

    The lines are exact numbers, so comparing with them corrects the rounding
    of the division.
    """
    place = F.least(F.floor((F.col(value) + half) / (2 * half) * bands), F.lit(bands - 1))
    line = lambda n: n * (2 * half / bands) - half
    return place - (F.col(value) < line(place)).cast("long") + ((F.col(value) >= line(place + 1)) & (place < bands - 1)).cast("long")


def _tile(level: Column, levels: int) -> dict[str, Column]:
    """The tile of ``level`` in which band ``_i``, ``_j`` of ``2**levels`` lies."""
    bands = F.pow(F.lit(2.0), levels - level)
    return {"level": level.cast("long"), "tile_lat": F.floor(F.col("_i") / bands), "tile_lon": F.floor(F.col("_j") / bands)}


def crowded_tiles(rows: DataFrame, max_rows: int, levels: int) -> DataFrame:
    """Every tile with more than ``max_rows`` rows, with its number of rows ``_n``.

    Rows are counted in large tiles first, and a few levels deeper only where
    these are crowded.  So a task holds few counts, however many different
    places the rows have.
    """
    found, counted, top = [], rows, 0
    for level in [*range(8, levels, 4), levels]:
        tile = _tile(F.lit(level), levels)
        counts = counted.groupBy(tile["tile_lat"].alias("_i"), tile["tile_lon"].alias("_j")).agg(F.count(F.lit(1)).alias("_n"))
        above = counts.withColumn("level", F.explode(F.sequence(F.lit(top), F.lit(level)))).withColumns(_tile(F.col("level"), level))
        found.append(materialize(above.groupBy(*TILE).agg(F.sum("_n").alias("_n")).where(F.col("_n") > max_rows)))
        deepest = found[-1].where(F.col("level") == level).select(*TILE)
        if deepest.isEmpty():
            break
        counted = rows.withColumns(tile).join(bounded_broadcast(deepest, materialized=True), TILE, "left_semi")
        top = level + 1
    return functools.reduce(DataFrame.unionByName, found)


def with_tiles(rows: DataFrame, max_rows: int = 10_000, levels: int = 20) -> DataFrame:
    """Rows on the map with their final tile: ``level``, ``tile_lat``, ``tile_lon`` and ``file``.

    Tile 0 is the whole map; a tile with more than ``max_rows`` rows is
    replaced by its quarters, down to level ``levels``.  ``file`` numbers
    the parts into which a very large tile is split when it is written.
    """
    rows = rows.withColumns({"_i": _band(S.LATITUDE, 90, 1 << levels), "_j": _band(S.LONGITUDE, 180, 1 << levels)})
    crowded = bounded_broadcast(crowded_tiles(rows, max_rows, levels))
    # The crowded tiles around a row lie inside each other from level 0 on, so bisection finds how many there are.
    placed = rows.withColumns({"_depth": F.lit(0), "_rows": F.lit(0).cast("long")})
    for step in [1 << bit for bit in reversed(range((levels + 1).bit_length()))]:
        placed = placed.withColumns(_tile(F.col("_depth") + (step - 1), levels)).join(crowded, TILE, "left")
        placed = placed.withColumns({
            "_depth": F.col("_depth") + F.when(F.col("_n").isNotNull(), step).otherwise(0), "_rows": F.coalesce("_n", "_rows")
        }).drop(*TILE, "_n")
    files = F.when(F.col("_depth") > levels, F.ceil(F.col("_rows") / FILE_ROWS)).otherwise(1)
    placed = placed.withColumns(_tile(F.least("_depth", F.lit(levels)), levels))
    # The row's number deals out copies of one row too.
    return placed.withColumn("file", F.pmod(F.monotonically_increasing_id(), files)).drop("_i", "_j", "_depth", "_rows")
