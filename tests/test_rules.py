"""Row-level rules on small inputs built here: departments, GPS parsing, seats, distances."""

import math

import pytest
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import postal
from postalytics.operators import refine, summaries

RAW = "code_commune_insee string, nom_de_la_commune string, code_postal string, ligne_5 string, libelle_d_acheminement string, coordonnees_gps string"


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


@pytest.mark.parametrize(
    "code,expected",
    [
        ("30000", "30"),
        ("20000", "2A"),
        ("25000", "2B"),
        ("01400", "01"),
        ("1400", "14"),
        ("19999", "19"),
        ("20199", "2A"),
        ("20200", "2B"),
        ("21000", "2B"),
        ("29999", "2B"),
        ("97600", "97"),
        ("AB123", "AB"),
        (" 20100 ", "2A"),
        (" 01400 ", " 0"),
        ("+20100", "2A"),
        ("7", "7"),
        ("", ""),
        (None, None),
    ],
)
def test_department_rule_native_and_udf(spark, code, expected):
    df = raw(spark, [("x", "n", code, None, None, None)])
    assert refine.with_department(df).first()[S.DEPARTMENT] == expected
    assert refine.with_department_udf(df).first()[S.DEPARTMENT] == expected
    assert postal.department_of_value(code) == expected


def test_native_and_udf_rules_agree_on_all_five_digit_codes(spark):
    codes = spark.range(0, 100000).select(F.lpad(F.col("id").cast("string"), 5, "0").alias("code_postal"))
    both = codes.withColumn("a", postal.department("code_postal")).withColumn(
        "b", refine.department_udf()(F.col("code_postal"))
    )
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_corrected_ranges(spark):
    df = raw(spark, [("x", "n", c, None, None, None) for c in ["25000", "20250", "20999", "21000", "20100"]])
    out = refine.with_department(df, ranges=postal.CORRECTED_CORSICA_RANGES)
    assert [r[S.DEPARTMENT] for r in out.collect()] == ["25", "2B", "2B", "21", "2A"]


@pytest.mark.parametrize(
    "gps,lat,lon",
    [
        ("44.726373096,5.373096726", 44.726373096, 5.373096726),
        ("-45.111111111,-4.3222222222", -45.111111111, -4.3222222222),
        ("46.1, 4.9", 46.1, 4.9),
        ("46.1", 46.1, None),
        ("1,2,3", 1.0, 2.0),
        ("nord,4.7", None, 4.7),
        ("45.5;2.25", None, None),
        ("", None, None),
        ("N/A", None, None),
        ("NaN,Infinity", None, None),
        (None, None, None),
    ],
)
def test_split_coordinates(spark, gps, lat, lon):
    out = refine.split_coordinates(raw(spark, [("x", "n", "1", None, None, gps)])).first()
    assert out[S.LATITUDE] == lat and out[S.LONGITUDE] == lon
    assert S.GPS not in out.asDict()


def test_corsica_fold(spark):
    df = spark.createDataFrame([("25",), ("2A",), ("2B",), ("2a",), (None,)], "departement string")
    out = [r[S.DEPARTMENT] for r in refine.with_folded_department(df).collect()]
    assert out == ["25", "20", "20", "2a", None]


def test_counts_and_ranking_order(spark):
    codes = ["2A000", "2A001", "2A002", "25000", "25001", "2B100"]
    postal_codes = ["20000", "20001", "20002", "30000", "30001", "25000"]
    df = raw(spark, [(c, "n", p, None, None, None) for c, p in zip(codes, postal_codes)])
    ranking = summaries.ranked(summaries.department_counts(refine.with_department(df)))
    assert [(r[0], r[1], r[2]) for r in ranking.collect()] == [("2A", 3, 1), ("30", 2, 2), ("2B", 1, 3)]


def test_ranking_ties_by_department_with_null_first(spark):
    counts = spark.createDataFrame([("B", 2), (None, 2), ("A", 2), ("C", 5)], "departement string, nb_localites bigint")
    assert [r[0] for r in summaries.ranked(counts).collect()] == ["C", None, "A", "B"]


def test_distance_stats_from_given_distances(spark):
    rows = [("10", d) for d in (0.0, 0.14142135623730587, 0.2828427124746161)] + [
        ("30", d) for d in (0.0, 0.14142135623730587, 0.14242135623730587)
    ]
    df = spark.createDataFrame(rows, "departement string, distance double")
    exact = {r[0]: r for r in summaries.distance_stats_exact(df).collect()}
    approx = {r[0]: r for r in summaries.distance_stats_approx(df).collect()}
    for stats in (exact, approx):
        assert stats["10"]["dist_mean"] == 0.14142135623730587
        assert math.isclose(stats["10"]["dist_avg"], 0.14142135623730734, rel_tol=1e-12)
        assert stats["30"]["dist_mean"] == 0.14142135623730587
        assert math.isclose(stats["30"]["dist_avg"], 0.09461423749153725, rel_tol=1e-12)


def test_lower_median_never_interpolates(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)], "departement string, distance double")
    assert summaries.distance_stats_exact(df).first()["dist_mean"] == 2.0


def test_default_plans_have_no_python_evaluation(spark, small_dir, capsys):
    from postalytics.plans import departments

    for q in (departments.department_counts, departments.prefecture_distance, departments.distance_stats):
        capsys.readouterr()
        q(spark, small_dir).explain()
        plan = capsys.readouterr().out
        assert "EvalPython" not in plan
