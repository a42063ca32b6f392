"""Text normalisation and raw-line parsing helpers."""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters read as word separators when comparing municipality names:
# the hyphen and the straight, right and modifier-letter apostrophes.
NAME_SEPARATORS = "-'’ʼ"
_SEPARATOR_TABLE = str.maketrans({ch: " " for ch in NAME_SEPARATORS})


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@functools.lru_cache(maxsize=65536)
def normalize_name_value(text: str) -> str:
    """Comparable form of a municipality name.

    Compatibility decomposition, combining marks removed, upper case,
    hyphens and apostrophes turned into spaces, white space runs collapsed
    and trimmed.  ``'STE-BÉLLE'`` and ``'Ste  Belle'`` both give ``'STE BELLE'``.
    """
    decomposed = unicodedata.normalize("NFKD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return " ".join(bare.upper().translate(_SEPARATOR_TABLE).split())


@F.pandas_udf(T.StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(lambda v: None if v is None or v is pd.NA else normalize_name_value(v))


def normalized_name(c) -> Column:
    """Municipality name in comparable form (Arrow-batched, NULL stays NULL).

    Spark has no Unicode decomposition function, so this one step runs as a
    vectorised pandas UDF; names repeat heavily, so a per-worker cache keeps
    it cheap.
    """
    return _normalize_names(_col(c))


def normalized_person_name(c) -> Column:
    """White space runs collapsed, trimmed, upper-cased; accents kept."""
    return F.upper(F.regexp_replace(F.regexp_replace(_col(c), r"\s+", " "), r"^ | $", ""))


def without_final_cr(c) -> Column:
    """The line without one final carriage return."""
    return F.regexp_replace(_col(c), "\r$", "")


def field_count(line, sep: str = ";") -> Column:
    """Number of ``sep``-separated fields outside double quotes.

    Every double quote toggles quoting, so quoted segments (or an
    unterminated one) are removed before counting separators.  An empty
    line has one field.
    """
    outside = F.regexp_replace(_col(line), r'"[^"]*("|$)', "")
    return F.length(outside) - F.length(F.replace(outside, F.lit(sep), F.lit(""))) + F.lit(1)
