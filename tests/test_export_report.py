"""The report over export files: every table comes from one load."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.plans.dashboards import report_tables
from attrition_lens.plans.export_report import attrition_report_from_csv
from attrition_lens.plans.exports import export_file_summary, export_load
from attrition_lens.sources import export_files as X


@pytest.fixture(scope="module")
def report(spark, sf001, tmp_path_factory):
    out = f"{tmp_path_factory.mktemp('report')}/out"
    return attrition_report_from_csv(spark, sf001, out).first(), report_tables(spark, out)


def test_headline_figures_and_model(spark, sf001, report):
    row, _ = report
    loaded = export_load(spark, sf001)
    assert row.total_employees == loaded.count() == row.train_rows + row.test_rows
    assert row.employees_left == loaded.where("Attrition = 'Yes'").count()
    assert row.data_lines == export_file_summary(spark, sf001).agg(F.sum("data_lines")).first()[0]
    assert abs(row.train_rows - 0.7 * row.total_employees) <= 4 * math.sqrt(0.21 * row.total_employees)
    assert row.weighted_recall == pytest.approx(row.accuracy)


def test_chart_tables(report):
    row, tables = report
    assert {"records", "class_counts", "department_crosstab", "age_histogram", "salary_box",
            "experience_salary_points", "class_shares", "correlation_matrix"} <= set(tables)
    for name in ("class_counts", "age_histogram", "salary_box", "experience_salary_points", "class_shares"):
        assert tables[name].agg(F.sum("n")).first()[0] == row.total_employees, name
    numbers = {S.EMPLOYEE_ID, S.AGE, S.EXPERIENCE, S.SALARY}
    assert {r.column_x for r in tables["correlation_matrix"].collect()} == numbers


def _write_lines(spark, path, rows):
    spark.createDataFrame(rows, "file_name string, line_no int, line string").withColumn(
        "received_at", F.lit("2025-01-02").cast("timestamp")).write.parquet(f"{path}/staff_export_lines.parquet")


def test_steps_are_shown_and_new_numbers_correlate(spark, tmp_path, capfd):
    """A column that the files have beyond the usual ten counts if it holds numbers."""
    head = ",".join([*S.STAFF_COLUMNS, "Commute_km", "Badge"])
    body = [f"{i},{20 + i % 40},Female,Sales,Clerk,{i % 20},PhD,Remote,{50000 + 7 * i},{'Yes' if i % 4 else 'No'},{i},b{i}"
            for i in range(60)]
    _write_lines(spark, tmp_path, [("a.csv", n, line) for n, line in enumerate([head, *body, "61,NA"], 1)])
    row = attrition_report_from_csv(spark, str(tmp_path), f"{tmp_path}/out").first()
    shown = capfd.readouterr().out
    assert "data_type" in shown and shown.count("a.csv|") == 5 and "prediction" in shown
    assert (row.data_lines, row.total_employees, row.employees_left) == (61, 60, 45)
    cells = {(r.column_x, r.column_y): r.r for r in report_tables(spark, f"{tmp_path}/out")["correlation_matrix"].collect()}
    assert cells["Commute_km", S.SALARY] == pytest.approx(1.0)
    assert not any("Badge" in c for c in cells)


def test_no_complete_records(spark, tmp_path):
    _write_lines(spark, tmp_path, [("a.csv", 1, ",".join(S.STAFF_COLUMNS)), ("a.csv", 2, "1,2")])
    row = attrition_report_from_csv(spark, str(tmp_path), f"{tmp_path}/out").first()
    assert tuple(row) == (1, 0, 0, None, None, 0, 0, None, None, None)


def test_preview_reads_on_until_there_are_enough(spark):
    """Files that hold a record or none come before one with many."""
    head = ",".join(S.STAFF_COLUMNS)
    rows = [("a.csv", 1, head), ("b.csv", 1, head), ("b.csv", 2, "1"), ("c.csv", 2, "no header"), ("d.csv", 1, head),
            *[("d.csv", n, str(n)) for n in range(2, 9)]]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").withColumn(
        "received_at", F.lit("2025-01-02").cast("timestamp"))
    found = [(r.file_name, r.line_no) for r in X.preview(lines).collect()]
    assert found == [("b.csv", 2), ("d.csv", 2), ("d.csv", 3), ("d.csv", 4), ("d.csv", 5)]
    assert X.preview(lines, 50).count() == 8


def test_rejected_lines_match_the_file_summary(spark, odd):
    from attrition_lens.plans.exports import export_rejects
    lines = export_rejects(spark, odd).where("reason != 'header'").groupBy("file_name").agg(F.countDistinct("line_no").alias("n"))
    summary = export_file_summary(spark, odd).where("header_ok and dropped_lines > 0")
    assert {tuple(r) for r in lines.collect()} == {(r.file_name, r.dropped_lines) for r in summary.collect()}
