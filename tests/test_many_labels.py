"""Models and counts on hand-built points: thousands of labels, dense patches."""

import math
import random

import pytest
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.operators import learn

RAW = ", ".join(f"{c} string" for c in S.RAW_COLUMNS)


def test_models_take_thousands_of_labels(spark):
    # Made-up codes whose first two characters give 6,400 different labels, each around its own point.
    letters = [chr(0x4E00 + i) for i in range(80)]
    rows = []
    for i, a in enumerate(letters):
        for j, b in enumerate(letters):
            for k in range(3):
                rows.append(("01001", "n", f"{a}{b}00{k}", None, None, f"{i + k / 1000},{j}"))
    rows.append(("01001", "far", f"{letters[0]}{letters[0]}009", None, None, "70.0,70.0"))
    df = spark.createDataFrame(rows, RAW)
    suspects = learn.suspect_postal_codes(df).collect()
    assert [(r.nom_de_la_commune, r.likely_departement) for r in suspects] == [("far", letters[70] * 2)]
    predicted = learn.classify_departments(df.where("nom_de_la_commune = 'n'"))
    assert predicted.count() == len(rows) - 1
    assert predicted.where(F.col("predicted") != F.col(S.DEPARTMENT)).count() == 0


def test_only_far_rows_are_compared_with_other_departments(spark, monkeypatch):
    compared = []
    predict = learn.nearest_centre_predictions
    monkeypatch.setattr(learn, "nearest_centre_predictions", lambda df, *rest: compared.append(df.count()) or predict(df, *rest))
    rows = [(str(i), "n", f"{d}000", None, None, f"{lat + i / 1000},3.0") for d, lat in ((40, 44), (75, 48)) for i in range(20)]
    rows.append(("99", "far", "40000", None, None, "48.0,3.0"))
    suspects = learn.suspect_postal_codes(spark.createDataFrame(rows, RAW)).collect()
    assert [(r.nom_de_la_commune, r.likely_departement) for r in suspects] == [("far", "75")]
    assert compared == [1]


def test_forest_points_stay_bounded(spark, monkeypatch):
    fitted = []
    fit = learn.RandomForestClassifier.fit
    monkeypatch.setattr(learn.RandomForestClassifier, "fit", lambda self, points: fitted.append(points.count()) or fit(self, points))
    rows = [(str(i), "n", f"{d}000", None, None, f"{lat + i % 3},3.0") for d, lat in ((40, 40), (75, 50)) for i in range(600)]
    out = learn.classify_departments(spark.createDataFrame(rows, RAW), num_trees=3, forest_points=50)
    assert out.count() == len(rows)
    assert out.where(F.col("predicted") != F.col(S.DEPARTMENT)).count() == 0
    assert len(fitted) == 1 and fitted[0] <= 50 + 6


def test_training_points_stand_for_every_row(spark):
    cells = spark.createDataFrame([("a", 1000), ("b", 7), ("c", 0)], "label string, trained long")
    for most, points in ((5000, {"a": 1000, "b": 7}), (100, {"a": 100, "b": 1})):
        found = learn.training_points(cells, most).groupBy("label").agg(F.count("*").alias("n"), F.sum("w").alias("w")).collect()
        assert {r.label: round(r.w) for r in found} == {"a": 1000, "b": 7}
        assert all(r.n <= points[r.label] for r in found)


def test_few_centres_are_compared_like_many(spark, monkeypatch):
    rng = random.Random(8)
    points = spark.createDataFrame([(rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(300)] + [(0.0, 0.0)] * 2, f"{S.LATITUDE} double, {S.LONGITUDE} double")
    centres = spark.createDataFrame([("b", 1.0, 0.0), ("a", -1.0, 0.0), ("c", 3.0, 3.0)], "label string, clat double, clon double")
    few = sorted(learn.nearest_centre_predictions(points, centres).collect())
    monkeypatch.setattr(learn, "FEW_CENTRES", 0)
    assert few == sorted(learn.nearest_centre_predictions(points, centres).collect())
    assert [r.predicted for r in few if r[0] == 0.0] == ["a", "a"]


def test_clustering_tasks_follow_the_table(spark, monkeypatch):
    parts = []
    fit = learn.KMeans.fit
    monkeypatch.setattr(learn.KMeans, "fit", lambda self, points: parts.append(points.rdd.getNumPartitions()) or fit(self, points))
    rows = [(str(i), "n", "40000", None, None, f"{44 + i % 4 + i / 1000},3.0") for i in range(100)]
    out = learn.kmeans_clusters(spark.createDataFrame(rows, RAW), k=4, task_rows=10)
    assert parts == [10]
    assert out.count() == 100 and out.select("cluster").distinct().count() == 4
