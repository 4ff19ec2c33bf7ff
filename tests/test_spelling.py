"""Spelling variants merge, and nothing else does."""

from __future__ import annotations

from attrition_lens import schema as S
from attrition_lens.operators.spelling import distinct_records, standardise
from attrition_lens.plans.staff_reports import standardised_staff


def test_most_frequent_spelling_wins(spark):
    values = ["Sales"] * 3 + ["SALES", "sales ", " Sales", None, "HR", "Café", "Café", "CAFÉ", "b", "B", "", "  "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, Department string")
    found = [r.Department for r in standardise(df, ["Department"]).orderBy("i").collect()]
    assert found == ["Sales"] * 6 + [None, "HR", "Café", "Café", "Café", "B", "B", "", ""]


def test_copies_and_versions(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, nan), (1, nan), (1, None), (1, None), (1, 2.0), (2, 2.0), (None, 2.0)], "k int, v double")
    found = sorted((r.k or 0, repr(r.v), r.copies, r.versions) for r in distinct_records(df, "k").collect())
    assert found == [(0, "2.0", 1, 1), (1, "2.0", 1, 3), (1, "None", 2, 3), (1, "nan", 2, 3), (2, "2.0", 1, 1)]


def test_copies_and_versions_share_a_shuffle(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0)], "k int, v double")
    plan = distinct_records(df, "k")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan


def test_second_run_changes_nothing(spark, odd, tmp_path):
    once = standardised_staff(spark, odd).cache()
    assert once.agg({"copies": "sum"}).first()[0] == spark.read.parquet(f"{odd}/staff.parquet").count()
    once.select(*S.STAFF_COLUMNS).write.parquet(f"{tmp_path}/staff.parquet")
    twice = standardised_staff(spark, str(tmp_path))
    assert twice.where("copies > 1").isEmpty()
    assert twice.select(*S.STAFF_COLUMNS).exceptAll(once.select(*S.STAFF_COLUMNS)).isEmpty()
