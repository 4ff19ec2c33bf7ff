"""Hand-checked results on a 12-row employee CSV.

The rows are invented for the tests; rows 11 and 12 have a missing field and
are dropped by cleaning.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.operators import boxplot, cleaning, cohorts, correlation, features
from attrition_lens.operators import histogram, kpis
from attrition_lens.sources import csv_files

GOLDEN_CSV = """Employee_ID,Age,Gender,Department,Job_Title,Experience_Years,Education_Level,Location,Salary,Attrition
1,22,Female,Sales,Analyst,0,Bachelor,Austin,40000,Yes
2,24,Male,Sales,Analyst,2,Bachelor,Boston,44000,Yes
3,28,Female,Engineering,Engineer,4,Master,Austin,60000,Yes
4,30,Male,Sales,Manager,8,Bachelor,Denver,52000,Yes
5,30,Female,HR,Analyst,6,Bachelor,Boston,50000,No
6,34,Male,HR,Manager,10,Master,Austin,60000,No
7,36,Female,Engineering,Engineer,12,Master,Denver,70000,No
8,40,Male,Engineering,Engineer,15,PhD,Boston,80000,No
9,44,Female,Sales,Manager,20,Bachelor,Austin,90000,No
10,52,Male,Engineering,Director,28,PhD,Denver,250000,No
11,29,Female,HR,Analyst,5,Bachelor,Austin,,Yes
12,61,Male,Legal,Director,35,PhD,,120000,No
"""


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "employees.csv"
    path.write_text(GOLDEN_CSV)
    raw = csv_files.read_csv(spark, str(path), required=S.STAFF_COLUMNS)
    return cleaning.drop_incomplete(raw).cache()


def test_cleaning_keeps_complete_rows(golden):
    assert sorted(r[0] for r in golden.select(S.EMPLOYEE_ID).collect()) == list(range(1, 11))


def test_facets(golden):
    rows = golden.transform(cohorts.facet_values).orderBy("column_name", "position").collect()
    assert [(r.column_name, r.value, r.position) for r in rows] == [
        ("Department", "Engineering", 1), ("Department", "HR", 2), ("Department", "Sales", 3),
        ("Gender", "Female", 1), ("Gender", "Male", 2)]
    bounds = {r.column_name: r for r in cohorts.facet_bounds(golden).collect()}
    assert (bounds["Age"].min_int, bounds["Age"].max_int) == (22, 52)
    assert (bounds["Experience_Years"].min_int, bounds["Experience_Years"].max_int) == (0, 28)
    assert (bounds["Salary"].min_value, bounds["Salary"].max_value) == (40000.0, 250000.0)


def test_kpis_and_labels(golden):
    r = kpis.with_kpi_labels(kpis.headline_figures(golden)).first()
    assert (r.total_employees, r.employees_left, r.attrition_rate, r.avg_salary) == (10, 4, 40.0, 79600.0)
    assert (r.rate_label, r.salary_label) == ("40.0%", "$79600.0")


def test_cohort(golden):
    cohort = cohorts.Cohort(departments=["Sales"], age=(24, 44))
    rows = cohorts.cohort_rows(golden, cohort)
    assert sorted(r[0] for r in rows.select(S.EMPLOYEE_ID).collect()) == [2, 4, 9]
    r = kpis.headline_figures(rows).first()
    assert (r.total_employees, r.employees_left, r.attrition_rate, r.avg_salary) == (3, 2, 66.67, 62000.0)


def test_age_histogram(golden):
    rows = histogram.histogram(golden, S.AGE).orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 1, 0, 1, 2, 0, 1, 1, 0, 1, 0, 1, 0, 0, 1]
    assert [r.lower_edge for r in rows] == [22.0 + 2 * i for i in range(15)]
    assert rows[-1].upper_edge == 52.0


def test_box_plot(golden):
    rows = {r.Attrition: r for r in boxplot.box_summary(golden).collect()}
    no, yes = rows["No"], rows["Yes"]
    assert (no.q1, no.median, no.q3, no.whisker_low, no.whisker_high) == (62500, 75000, 87500, 50000, 90000)
    assert (no.n_low_outliers, no.n_high_outliers) == (0, 1)
    assert (yes.q1, yes.median, yes.q3, yes.whisker_low, yes.whisker_high) == (43000, 48000, 54000, 40000, 60000)
    assert (yes.n_low_outliers, yes.n_high_outliers) == (0, 0)
    out = boxplot.box_outliers(golden).collect()
    assert [(r.Employee_ID, r.Salary, r.side) for r in out] == [(10, 250000.0, "high")]


def test_correlation(golden):
    r = {(x.column_x, x.column_y): x.r for x in correlation.correlation_matrix(golden).collect()}
    assert r[("Age", "Experience_Years")] == pytest.approx(0.995392, abs=1e-6)
    assert r[("Age", "Salary")] == pytest.approx(0.837498, abs=1e-6)
    assert r[("Experience_Years", "Salary")] == pytest.approx(0.858136, abs=1e-6)
    assert r[("Salary", "Age")] == r[("Age", "Salary")]
    assert r[("Age", "Age")] == 1.0


def test_category_dictionaries(golden):
    d = {(r.column_name, r.value): r.category_index
         for r in features.category_dictionaries(golden).collect()}
    assert (d[("Gender", "Female")], d[("Gender", "Male")]) == (0.0, 1.0)
    assert (d[("Department", "Engineering")], d[("Department", "Sales")], d[("Department", "HR")]) == (0.0, 1.0, 2.0)
    assert (d[("Attrition", "No")], d[("Attrition", "Yes")]) == (0.0, 1.0)


def test_string_indexer_agrees_with_dictionaries(golden):
    indexer = features.fit_indexer(golden)
    d = features.category_dictionaries(golden)
    for column in S.CATEGORICAL_COLUMNS:
        expected = [r.value for r in d.where(F.col("column_name") == column)
                    .orderBy("category_index").collect()]
        assert features.labels_of(indexer, column) == expected
