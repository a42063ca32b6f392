"""Postal-code rules as Spark column expressions.

A French department is normally the first two characters of the postal
code.  Corsica shares the prefix ``20`` and is split into ``2A`` and ``2B``
by numeric ranges.  The default ``2B`` range runs to 29999, so mainland
departments 21-29 also land in ``2B``; that keeps existing outputs
unchanged, and the corrected ranges are an option.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default Corsica ranges, 2B running to 29999: (lowest code, highest code, department).
DEFAULT_CORSICA_RANGES = ((20000, 20199, "2A"), (20200, 29999, "2B"))
# Corsica ranges with 2B ending at 20999, so 21-29 keep their own codes.
CORRECTED_CORSICA_RANGES = ((20000, 20199, "2A"), (20200, 20999, "2B"))

# An integer with an optional sign, surrounded by optional white space.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def postal_number(code) -> Column:
    """The postal code as a long when it is an integer (spaces ignored), else NULL.

    Never fails: non-numeric text, NULL and overflowing digit strings give NULL.
    """
    return F.regexp_extract(_col(code), INTEGER_TEXT, 1).try_cast("long")


def department(code, ranges=DEFAULT_CORSICA_RANGES) -> Column:
    """Department of a postal code.

    Codes whose integer value falls in one of ``ranges`` get that range's
    department; every other code gives its first two characters as written
    (spaces included).  NULL stays NULL.  Built only from native
    expressions, so it runs inside whole-stage code generation.
    """
    code = _col(code)
    n = postal_number(code)
    expr = None
    for lo, hi, dept in ranges:
        cond = n.between(lo, hi)
        expr = F.when(cond, F.lit(dept)) if expr is None else expr.when(cond, F.lit(dept))
    fallback = F.substring(code, 1, 2)
    return fallback if expr is None else expr.otherwise(fallback)


def department_of_value(code: str | None, ranges=DEFAULT_CORSICA_RANGES) -> str | None:
    """The department rule on one Python string, used by the per-row UDF."""
    if code is None:
        return None
    text = code.strip(" \t\n\r\f\v")
    body = text[1:] if text[:1] in "+-" else text
    if body and body.isascii() and body.isdigit():
        n = int(text)
        for lo, hi, dept in ranges:
            if lo <= n <= hi:
                return dept
    return code[:2]


def fold_corsica(dept) -> Column:
    """Map the two Corsican departments to ``20``; anything else is unchanged."""
    dept = _col(dept)
    return F.when(dept.isin("2A", "2B"), F.lit("20")).otherwise(dept)


def repaired_postal_code(code) -> Column:
    """Trimmed five-digit postal code, restoring a lost leading zero.

    Five ASCII digits are kept, four get a leading ``0``, anything else
    (letters, other lengths, NULL) gives NULL.
    """
    t = F.regexp_replace(_col(code), r"^\s+|\s+$", "")
    return (
        F.when(t.rlike(r"^[0-9]{5}$"), t)
        .when(t.rlike(r"^[0-9]{4}$"), F.concat(F.lit("0"), t))
    )


def zip_to_postal_code(zip_code) -> Column:
    """A numeric postal code as five-character text, or NULL when out of range."""
    z = _col(zip_code)
    return F.when(z.between(1000, 99999), F.lpad(z.cast("string"), 5, "0"))


def trimmed(c) -> Column:
    """Text with surrounding white space removed (tabs and newlines too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
