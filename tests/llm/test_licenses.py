"""Licence scans against a plain search, and licence expressions by hand."""

import re

import pytest

from postalytics.llm import licenses, queries


@pytest.mark.parametrize(
    "expression, families, restriction",
    [
        ("MIT", {"mit"}, 0.1),
        ("GPL-3.0-or-later OR MIT", {"gpl", "mit"}, 0.1),
        ("GPL-2.0+ and Apache-2.0", {"gpl", "apache"}, 0.8),
        ("MIT OR GPL-2.0 AND AGPL-3.0", {"mit", "gpl", "agpl"}, 0.1),  # AND binds tighter
        ("(MIT OR GPL-2.0) AND AGPL-3.0", {"mit", "gpl", "agpl"}, 0.9),
        ("GPL-2.0 WITH Classpath-exception-2.0 OR AGPL-3.0", {"gpl", "agpl"}, 0.4),
        ("CC-BY-NC-4.0", {"cc-by-nc"}, 0.9),
        ("Made-Up-1.0", set(), 1.0),
        ("MIT AND", {"mit"}, 1.0), ("(MIT", {"mit"}, 1.0), ("MIT)", {"mit"}, 1.0), ("", set(), 1.0), ("MIT ISC", {"mit"}, 1.0),
    ],
)
def test_expressions(expression, families, restriction):
    assert licenses.evaluate(expression) == (families, restriction)


TEXTS = [
    "Released under the MIT License. mit-license, MIT LICENSE!", "the summit license", "GNU Lesser General Public License v3",
    "Apache Éditions license", "apache\tlicense " * 3000, "", None, " \n", "Licensed under CC BY-NC 4.0.", "Released under the MIT License. mit-license, MIT LICENSE!",
    "# SPDX-License-Identifier: MIT OR Apache-2.0\ncode", "générale mit license 中文 general public license",
]


def test_documents(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in queries.license_notices(spark, str(tmp_path)).collect()}
    assert len(found) == len(TEXTS)
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for number, text in enumerate(TEXTS):
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        row = found[number]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1
    assert found[10]["labels"] == "apache,mit"
    assert found[8]["labels"] == "cc-by,cc-by-nc"
