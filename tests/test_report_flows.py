"""Report flows write every chart table, each equal to its standalone job."""

from __future__ import annotations

import pytest

from attrition_lens.operators import  histogram
from attrition_lens.plans import dashboards, staff_reports
from compare import assert_same_rows

DESCRIPTIVE_TABLES = {
    "class_counts": staff_reports.class_counts,
    "department_crosstab": staff_reports.department_class_crosstab,
    "age_histogram": staff_reports.age_histogram,
    "salary_box": staff_reports.salary_box_by_class,
    "experience_salary_points": staff_reports.experience_salary_points,
}


def _rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_descriptive_report_tables_equal_their_jobs(spark, request, scratch, base):
    base_dir = request.getfixturevalue(base)
    out = f"{scratch}/descriptive"
    returned = dashboards.descriptive_report(spark, base_dir, out_dir=out)
    tables = dashboards.report_tables(spark, out)
    assert set(DESCRIPTIVE_TABLES) <= set(tables)
    assert_same_rows(_rows(returned, returned.columns), _rows(tables["class_counts"], returned.columns))
    for name, job in DESCRIPTIVE_TABLES.items():
        expected = job(spark, base_dir)
        assert sorted(tables[name].columns) == sorted(expected.columns), name
        assert_same_rows(_rows(tables[name], expected.columns), _rows(expected, expected.columns))


def _assert_tables(spark, out, expected):
    tables = dashboards.report_tables(spark, out)
    for name, want in expected.items():
        assert sorted(tables[name].columns) == sorted(want.columns), name
        assert_same_rows(_rows(tables[name], want.columns), _rows(want, want.columns))


def test_failed_table_write_is_raised_after_the_others(spark, scratch):
    ok = spark.range(3)
    dashboards.write_all({"first": ok}, scratch)
    with pytest.raises(Exception):
        dashboards.write_all({"first": ok, "second": ok}, scratch)
    assert spark.read.parquet(f"{scratch}/second").count() == 3
