"""Jobs started from a CSV file and with a cohort of the caller's choice."""

from __future__ import annotations

from attrition_lens import schema as S
from attrition_lens.operators.cohorts import Cohort
from attrition_lens.plans import dashboards, staff_reports
from attrition_lens.sources.tables import read_staff


def test_jobs_run_on_a_csv_file(spark, sf001, scratch):
    path = f"{scratch}/staff.csv"
    # By default the writer trims the text, which the file of an export would keep.
    (read_staff(spark, sf001).select(*reversed(S.STAFF_COLUMNS)).write
     .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
    for job in (staff_reports.cohort_kpis, staff_reports.department_kpis, dashboards.dashboard_refresh):
        assert sorted(map(tuple, job(spark, path).collect())) == sorted(map(tuple, job(spark, sf001).collect()))


def test_fields_of_the_wrong_type_are_null(spark, tmp_path):
    # Made-up line with a word for an age and a grouped salary.
    (tmp_path / "s.csv").write_text(",".join(S.STAFF_COLUMNS)
                                    + '\n7,old,Female,Sales,Analyst,3,Bachelor,Austin,"81,250",No\n')
    row = read_staff(spark, str(tmp_path / "s.csv")).first()
    assert (row.Employee_ID, row.Age, row.Salary, row.Attrition) == (7, None, None, "No")


def test_cohort_of_choice(spark, sf001):
    cohort = Cohort(departments=["Sales"], age=(None, 40))
    rows = staff_reports.cohort_rows(spark, sf001, cohort)
    clean = staff_reports.cleaned_staff(spark, sf001)
    assert rows.count() == clean.where("Department = 'Sales' and Age <= 40").count() > 0
    assert staff_reports.cohort_kpis(spark, sf001, cohort).first().total_employees == rows.count()
