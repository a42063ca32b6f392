"""Property checks on generated text: the native rules equal their plain-Python statements."""

from hypothesis import given, settings
from hypothesis import strategies as st

from postalytics.functions import postal
from postalytics.operators import refine

CODE_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\s{0,2}[+-]?[0-9]{1,7}\s{0,2}", fullmatch=True),
    st.text(alphabet=st.sampled_from(list("0123456789 AB+-\t.é")), max_size=8),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(CODE_TEXT, min_size=200, max_size=400))
def test_native_department_equals_python_rule(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "code_postal string")
    native = [r[0] for r in df.select(postal.department("code_postal")).collect()]
    corrected = [r[0] for r in df.select(postal.department("code_postal", postal.CORRECTED_CORSICA_RANGES)).collect()]
    udf = [r[0] for r in df.select(refine.department_udf()("code_postal")).collect()]
    assert native == [postal.department_of_value(c) for c in codes] == udf
    assert corrected == [postal.department_of_value(c, postal.CORRECTED_CORSICA_RANGES) for c in codes]


GPS_PIECE = st.one_of(
    st.from_regex(r" ?[+-]?[0-9]{1,3}(\.[0-9]{0,10})? ?", fullmatch=True),
    st.sampled_from(["", "N/A", "inconnu", "nord", ".5", "5.", "-", "1e5", "NaN"]),
)


def _decimal(piece):
    import re

    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*", piece or "")
    return float(m.group(1)) if m else None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(GPS_PIECE, min_size=1, max_size=3).map(",".join)), min_size=100, max_size=200))
def test_split_coordinates_equals_python_parse(spark, texts):
    df = spark.createDataFrame([("c", "n", "1", None, None, t) for t in texts],
                               "code_commune_insee string, nom_de_la_commune string, code_postal string, "
                               "ligne_5 string, libelle_d_acheminement string, coordonnees_gps string")
    got = [(r["latitude"], r["longitude"]) for r in refine.split_coordinates(df).collect()]
    want = []
    for t in texts:
        parts = t.split(",") if t is not None else []
        want.append((_decimal(parts[0]) if parts else None, _decimal(parts[1]) if len(parts) > 1 else None))
    assert got == want
