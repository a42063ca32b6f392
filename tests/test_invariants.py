"""Invariants over the dirty odd tables: ANSI mode, input partitioning, totals."""

import pytest
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.operators import refine
from postalytics.sources import tables


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_udf_and_native_rules_agree_on_dirty_codes(spark, odd_dir):
    loc = tables.localities(spark, odd_dir)
    both = refine.with_department_udf(refine.with_department(loc), out_col="u")
    assert both.where(~F.col(S.DEPARTMENT).eqNullSafe(F.col("u"))).count() == 0
