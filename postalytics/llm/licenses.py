"""Licence notices and identifier tags in texts, and how much the licences found restrict reuse."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postalytics.llm import repeats

# Licence families and how much each restricts reuse, from 0 (not at all) to 1 (no reuse granted).
RESTRICTIONS = {
    "cc0": 0.05, "unlicense": 0.05, "mit": 0.1, "isc": 0.1, "bsd": 0.1, "bsl": 0.1, "apache": 0.15, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.8, "agpl": 0.9, "cc-by-nc": 0.9, "cc-by-nd": 0.9,
    "proprietary": 1.0,
}
# An exception (``GPL-2.0 WITH Classpath-exception-2.0``) lifts part of a licence's terms.
EXCEPTION = 0.5
# Words of a notice and the family that they name.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "isc license": "isc",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "free and unencumbered software released into the public domain": "unlicense",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"

_EXPRESSION = re.compile(rb"spdx-license-identifier:([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# Bytes of words in lower case; all others separate words. Bytes from 128 on belong to letters of other scripts.
_WORDS = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def family(identifier: str) -> str | None:
    """The family of a licence identifier such as ``GPL-3.0-or-later``; None if it is unknown."""
    parts = identifier.lower().rstrip("+").split("-")
    names = ("-".join(parts[:end]) for end in range(len(parts), 0, -1))
    return next((name for name in names if name in RESTRICTIONS), None)


def evaluate(expression: str) -> tuple[set[str], float]:
    """Families named by a licence expression, and its restriction.

    ``OR`` leaves the choice, so the milder side counts; with ``AND`` the
    stricter one does; ``WITH`` names an exception.  ``WITH`` binds tightest
    and ``OR`` loosest.  Unknown licences and expressions that cannot be read
    restrict fully.
    """
    families, values, operators, operand_next = set(), [], [], True

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append({"or": min, "and": max, "with": lambda a, b: a * b}[operator](left, right))

    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand_next != (word not in _PRECEDENCE and word != ")"):
            return families, 1.0
        if word == "(":
            operators.append(word)
        elif word == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                return families, 1.0
            operators.pop()
        elif word in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[word]:
                apply()
            operators.append(word)
            operand_next = True
        elif operators and operators[-1] == "with":
            values.append(EXCEPTION)
            operand_next = False
        else:
            known = family(token)
            families |= {known} - {None}
            values.append(RESTRICTIONS.get(known, 1.0))
            operand_next = False
    if operand_next or "(" in operators:
        return families, 1.0
    while operators:
        apply()
    return families, values[0]


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*NOTICES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: bytes) -> dict:
    """The row of :func:`scan_licenses` for one text, without its id."""
    words = text.translate(_WORDS).split(b" ")
    words = [word for word in words if word]
    line = f" {b' '.join(words).decode('latin-1')} "  # one character per byte
    found = sorted((end - len(phrase) - 1, -end, phrase) for end, phrase in _automaton().iter(line))
    notices, families, restriction, reach = [], set(), 0.0, 0
    word = at = 0
    for start, end, phrase in found:
        word, at = word + line.count(" ", at, start), start
        if phrase == TAG:
            continue
        notices.append({"phrase": phrase, "license": NOTICES[phrase], "word": word})
        families.add(NOTICES[phrase])
        if -end > reach:  # else part of a longer notice, which says more
            restriction, reach = max(restriction, RESTRICTIONS[NOTICES[phrase]]), -end
    expressions = []
    if any(phrase == TAG for _, _, phrase in found):
        expressions = [e.decode("utf-8", "replace").strip(" \t*/#->") for e in _EXPRESSION.findall(text)]
    for expression in expressions:
        named, strictness = evaluate(expression)
        families, restriction = families | named, max(restriction, strictness)
    return {
        "n_words": len(words), "notices": notices, "expressions": expressions, "licenses": sorted(families), "restriction": restriction,
    }


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that each whole text names.

    Words are runs of ASCII letters and digits and of all other scripts'
    characters, compared with A-Z in lower case.  Returns one row per input
    row: ``id_col``, ``n_words``, ``notices`` (every place where a notice's
    words stand: ``phrase``, ``license`` and ``word``, the number of its first
    word from 0), ``expressions`` (what follows an SPDX identifier tag),
    ``licenses`` (families, sorted) and ``restriction``: 0 without any
    licence, else that of the strictest one named.  NULL texts are empty and
    name none.
    """
    notice = T.StructType([T.StructField("phrase", T.StringType()), T.StructField("license", T.StringType()), T.StructField("word", T.LongType())])
    found = T.StructType([
        T.StructField("n_words", T.LongType()), T.StructField("notices", T.ArrayType(notice)),
        T.StructField("expressions", T.ArrayType(T.StringType())), T.StructField("licenses", T.ArrayType(T.StringType())),
        T.StructField("restriction", T.DoubleType()),
    ])
    rows = docs.select(docs[id_col].alias("_id"), docs[text_col].cast("binary").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in repeats.text_slices(whole, "_text")):
            scans = [scan(text.as_py() or b"") for text in batch.column("_text")]
            columns = {field.name: pa.array([s[field.name] for s in scans], like) for field, like in zip(found, _ARROW)}
            yield pa.RecordBatch.from_pydict({id_col: batch.column("_id")} | columns)

    return rows.mapInArrow(run, T.StructType([docs.schema[id_col], *found]))


_ARROW = [
    pa.int64(), pa.list_(pa.struct([("phrase", pa.string()), ("license", pa.string()), ("word", pa.int64())])),
    pa.list_(pa.string()), pa.list_(pa.string()), pa.float64(),
]
