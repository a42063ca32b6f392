"""Reading extracts, validating rows and classifying raw lines, on small files built here."""

import os


from postalytics import schemas as S
from postalytics.operators import quality
from postalytics.functions import text
from postalytics.sources import files

HEADER = "code_commune_insee;nom_de_la_commune;code_postal;ligne_5;libelle_d_acheminement;coordonnees_gps"


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_read_extracts_keeps_text_exactly(spark, scratch_dir):
    # Made-up extract lines: accents, a lost-zero-free code, empty fields, a quoted ';', a CR ending.
    _write(scratch_dir, "a.csv", [
        "﻿" + HEADER,
        "01001;VAL-D'ÉTÉ;01400;;VAL D ETE;46.1,4.9",
        "97601;ÎLE BASSE;97600;LE PORT;ILE BASSE;",
        '40714;LE SALCORANS;40020;"HAMEAU; BIS";LE SALCORANS;44.4,0.25\r',
        "   ",
        "",
        "02001; LA  VILLE ;02100",
        "03001;X;03100;;;1,2;extra;fields",
    ])
    _write(scratch_dir, "b.csv", [HEADER, "04001;Y;04100;;Y;"])
    rows = sorted(map(tuple, files.read_extracts(spark, scratch_dir).collect()), key=repr)
    assert rows == sorted([
        ("01001", "VAL-D'ÉTÉ", "01400", None, "VAL D ETE", "46.1,4.9"),
        ("97601", "ÎLE BASSE", "97600", "LE PORT", "ILE BASSE", None),
        ("40714", "LE SALCORANS", "40020", "HAMEAU; BIS", "LE SALCORANS", "44.4,0.25"),
        ("02001", " LA  VILLE ", "02100", None, None, None),
        ("03001", "X", "03100", None, None, "1,2"),
        ("04001", "Y", "04100", None, "Y", None),
    ], key=repr)


def test_validation_reasons(spark):
    rows = [
        ("01001", "A", "01400", None, None, "46.1, 4.9"),
        ("2A004", "A", "20000", None, None, None),
        ("2a004", "A", "1400", None, None, "   "),
        ("01001", "  ", "01400", None, None, "91,0"),
        (None, None, None, None, None, "1,2,3"),
        ("01001", "A", "01400", None, None, "45.5;2.25"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in S.RAW_COLUMNS))
    got = [(r["is_valid"], r["reasons"]) for r in quality.validated(df).collect()]
    assert got == [
        (True, ""),
        (True, ""),
        (False, "postal_code,insee_code"),
        (False, "name,gps"),
        (False, "postal_code,insee_code,name,gps"),
        (False, "gps"),
    ]


def test_field_count_and_line_status(spark):
    lines = ["a;b;c;d;e;f", 'a;"b;c";d;e;f;g', "a;b;c;d;e;f\r", "", "   ", 'a;"open;b;c', "x"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    counts = [r[0] for r in df.select(text.field_count(text.without_final_cr("line"))).collect()]
    assert counts == [6, 6, 6, 1, 1, 2, 1]


def test_name_normalisation_reconciles_spellings(spark):
    # Made-up spellings of one name.
    names = ["Ste  Belle", "STE BELLE", "STE-BÉLLE", "ste’belle", "ŚTE BELLE ", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(text.normalized_name("n")).collect()]
    assert got == ["STE BELLE"] * 5 + [None]


def test_postal_code_repair(spark):
    codes = ["1400", " 20100 ", "CEDEX", "750001", None, "01400", "2900"]
    df = spark.createDataFrame([("x", "n", c, None, None, None) for c in codes], ", ".join(f"{c} string" for c in S.RAW_COLUMNS))
    got = [(r["code_postal_clean"], r[S.DEPARTMENT]) for r in quality.repaired_postal_codes(df).collect()]
    assert got == [("01400", "01"), ("20100", "2A"), (None, None), (None, None), (None, None), ("01400", "01"), ("02900", "02")]
