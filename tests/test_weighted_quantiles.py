"""Order statistics of rows that count several times."""

import pytest
from pyspark.sql import functions as F

from postalytics.operators.quantiles import group_quantile
from postalytics.operators.summaries import distance_stats_exact


@pytest.mark.parametrize("limit", [1, 50_000])
def test_weights_equal_repeated_rows(spark, limit):
    rows = [("a", float(v % 7), 1 + v % 4) for v in range(30)] + [("b", None, 5), ("b", 2.0, 1), (None, 1.0, 2), ("c", None, 3)]
    table = spark.createDataFrame(rows, "k string, v double, n long")
    repeated = table.select("k", "v", F.explode(F.expr("sequence(1L, n)")))
    for q in (0.1, 0.5, 0.9):
        args = dict(q=q, count_name="count", exact_limit=limit)
        assert set(group_quantile(table, ["k"], "v", weight="n", **args).collect()) == set(group_quantile(repeated, ["k"], "v", **args).collect())


def test_billions_of_copies(spark):
    rows = [("x", 1.0, 3_000_000_000), ("x", 2.0, 1_000_000_000), ("x", None, 9_000_000_000)]
    table = spark.createDataFrame(rows, "departement string, distance double, n long")
    assert [tuple(r) for r in distance_stats_exact(table, weight="n").collect()] == [("x", 1.0, 1.25)]
