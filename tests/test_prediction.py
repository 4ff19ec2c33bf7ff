"""Models used on people they have not seen."""

from __future__ import annotations

import math

import numpy as np
import pytest

from attrition_lens import schema as S
from attrition_lens.operators import features as FE
from attrition_lens.plans.staff_reports import cleaned_staff


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return cleaned_staff(spark, sf001).cache()


def _staff(spark, rows):
    """Complete staff records made up for the test from (id, experience, department, attrition)."""
    return spark.createDataFrame([(i, 30, "Female", dept, "Engineer", years, "Bachelor", "Remote", 50000.0 + i, left)
                                  for i, years, dept, left in rows], S.STAFF_SCHEMA)


def test_parts_keep_employees_together(spark, clean):
    parts = clean.select(S.EMPLOYEE_ID, FE.keyed_part(3).alias("part")).distinct()
    assert parts.groupBy(S.EMPLOYEE_ID).count().where("count > 1").isEmpty()
    shares = [r["count"] / parts.count() for r in parts.groupBy("part").count().collect()]
    assert len(shares) == 3 and all(0.25 < s < 0.42 for s in shares)
