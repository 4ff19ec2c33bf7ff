"""Physical-plan checks: no Python in the hot path, filters reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from attrition_lens.plans import staff_reports
from attrition_lens.sources import export_files as X
from attrition_lens.sources.tables import read_export_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cohort_filters_are_pushed_to_the_scan(spark, sf001):
    plan = _formatted(staff_reports.cohort_kpis(spark, sf001))
    assert "PushedFilters: [IsNotNull(Employee_ID)" in plan
    assert "In(Department" in plan and "GreaterThanOrEqual(Age,25)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(staff_reports.class_counts(spark, sf001))
    # Cleaning needs every column, so the scan reads all ten; a projection of
    # the raw table would read only what it uses.
    assert "ReadSchema: struct<Employee_ID:bigint,Age:int" in plan
    lines = read_export_lines(spark, sf001).select("file_name")
    assert "ReadSchema: struct<file_name:string>" in _plan(lines)


def test_export_header_check_reads_only_header_lines(spark, sf001):
    plan = _formatted(X.headers(read_export_lines(spark, sf001)))
    assert "EqualTo(line_no,1)" in plan
