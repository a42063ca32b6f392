"""Named queries ``(spark, data_dir) -> DataFrame`` and end-to-end batch jobs."""
