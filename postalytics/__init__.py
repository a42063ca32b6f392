"""Spark-native analytics over postal locality data.

The package turns a raw postal-code table (one row per routing entry, GPS as
text) into refined localities, department rankings and distance statistics,
and adds data-quality, change-feed, spatial, catalog and streaming jobs around
it.  Every operator is a DataFrame transformation built on Spark's own
expressions, so Catalyst plans it and executors run it; nothing is collected
to the driver.

Layout:

* ``functions``  -- Column -> Column building blocks (postal rules, GPS
  parsing, distances, name normalisation, format checks).
* ``operators``  -- DataFrame -> DataFrame transformations.
* ``sources``    -- readers, writers and catalog tables.
* ``plans``      -- named queries of the form ``(spark, data_dir) -> DataFrame``
  and the end-to-end batch jobs.
* ``streaming``  -- Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
