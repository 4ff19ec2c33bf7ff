"""Parsing of delivered export files, on small invented deliveries.

All employee rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from attrition_lens import schema as S
from attrition_lens.sources import csv_files, export_files as X
from attrition_lens.operators import cleaning

HEADER = ",".join(S.STAFF_COLUMNS)
BOM = "﻿"
T0 = dt.datetime(2025, 3, 1, 8, 0, 0)
T1 = dt.datetime(2025, 3, 9, 8, 0, 0)


def lines_df(spark, deliveries):
    """deliveries: list of (file_name, received_at, [line texts])."""
    rows = [(f, i + 1, text, t) for f, t, texts in deliveries for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, S.EXPORT_LINE_SCHEMA)


ODD_FILE = [
    BOM + HEADER + "\r",
    '1,30,Female,Sales,"Director, Sales",8,Master,Austin,81250,No\r',
    "2,NA,Male,Sales,Analyst,3,Bachelor,Austin,50000,Yes\r",
    '3,31,Female,Sales,Analyst,3,Bachelor,Austin,"81,250",No\r',
    "4, 32,Female,Sales,Analyst,3,Bachelor,Austin,51000,No\r",
    "5,33,Female,Sales,Analyst,3,Bachelor,Austin,NaN,No\r",
    "6,34,Female,Sales\r",
    "7,35,NA, Sales ,Analyst,4,Bachelor,Austin,52000.5,No,surplus\r",
    "\r",
    '8,36,"",Sales,Analyst,4,Bachelor,Austin,53000,No\r',
]


def test_load_records_applies_the_field_rules(spark):
    lines = lines_df(spark, [("hr_export_20250301_p0_1.csv", T0, ODD_FILE)])
    rows = {r.line_no: r for r in X.load_records(lines).collect()}
    assert sorted(rows) == [2, 8]
    assert rows[2].Job_Title == "Director, Sales" and rows[2].Salary == 81250.0
    assert (rows[8].Gender, rows[8].Department, rows[8].Salary) == ("NA", " Sales ", 52000.5)


def test_typed_records_null_unparsable_numbers(spark):
    lines = lines_df(spark, [("hr_export_20250301_p0_1.csv", T0, ODD_FILE)])
    rows = {r.line_no: r for r in X.typed_records(lines).collect()}
    assert rows[3].Age is None
    assert rows[4].Salary is None
    assert rows[5].Age is None
    assert rows[6].Salary is None
    assert rows[7].Job_Title is None and rows[7].Attrition is None
    assert rows[10].Gender is None
    assert 9 not in rows


def test_latest_delivery_wins_and_copies_count_once(spark):
    old = [HEADER, "1,30,Female,Sales,Analyst,3,Bachelor,Austin,50000,No"]
    new = [HEADER, "1,30,Female,Sales,Analyst,3,Bachelor,Austin,55000,Yes",
           "2,40,Male,HR,Analyst,9,Master,Boston,60000,No",
           "2,40,Male,HR,Analyst,9,Master,Boston,60000,No"]
    lines = lines_df(spark, [("f.csv", T1, new), ("f.csv", T0, old)])
    # A loader retry wrote the last line twice: same file, line number and time.
    lines = lines.union(lines.where("line_no = 3 and received_at = timestamp'2025-03-09 08:00:00'"))
    rows = sorted((r.line_no, r.Salary) for r in X.load_records(lines).collect())
    assert rows == [(2, 55000.0), (3, 60000.0), (4, 60000.0)]
    summary = X.file_summary(lines).first()
    assert (summary.deliveries, summary.data_lines, summary.loaded_rows, summary.header_ok) == (2, 3, 3, True)


def test_bad_header_yields_no_rows(spark):
    bad = ["id,age,gender", "1,30,Female"]
    lines = lines_df(spark, [("bad.csv", T0, bad), ("good.csv", T0, [HEADER] + ODD_FILE[1:2])])
    assert [r.file_name for r in X.load_records(lines).collect()] == ["good.csv"]
    flags = {r.file_name: r.header_ok for r in X.file_summary(lines).collect()}
    assert flags == {"bad.csv": False, "good.csv": True}


def test_header_order_decides_field_mapping(spark):
    cols = list(S.STAFF_COLUMNS)
    cols[1], cols[5] = cols[5], cols[1]
    text = "1,8,Female,Sales,Analyst,30,Master,Austin,50000,No"
    lines = lines_df(spark, [("swapped.csv", T0, [",".join(cols), text])])
    r = X.load_records(lines).first()
    assert (r.Age, r.Experience_Years) == (30, 8)


def test_inferred_schema_and_coercion(spark):
    lines = lines_df(spark, [("hr_export_20250301_p0_1.csv", T0, ODD_FILE)])
    types = {r.column_name: r.data_type for r in X.inferred_schema(lines).collect()}
    assert types["Employee_ID"] == "int"
    assert types["Age"] == "string"
    assert types["Salary"] == "string"
    coerced = {r.column_name: (r.inferred_type, r.final_type)
               for r in X.numeric_coercion(lines).collect()}
    assert coerced["Employee_ID"] == ("int", "int")
    assert coerced["Age"] == ("string", "string")


def test_preview_returns_raw_text(spark):
    lines = lines_df(spark, [("hr_export_20250301_p0_1.csv", T0, ODD_FILE)])
    rows = X.preview(lines).collect()
    assert [r.line_no for r in rows] == [2, 3, 4, 5, 6]
    assert rows[1].Age == "NA" and rows[2].Salary == "81,250" and rows[3].Age == " 32"


def test_read_export_files_numbers_lines(spark, tmp_path):
    path = tmp_path / "hr_export_20250301_p0_1.csv"
    path.write_text("\n".join([HEADER] + ODD_FILE[1:3]) + "\n")
    lines = X.read_export_files(spark, str(tmp_path))
    got = sorted((r.file_name, r.line_no) for r in lines.collect())
    assert got == [(path.name, 1), (path.name, 2), (path.name, 3)]


DIRTY_CSV = 'id,amount,score,note\n1,10,1.5,a\n2,NA,2.5,\n3,30,NaN,b\n4,40,4.5,NA\n5,50\n6,60,6.5,c,surplus\n7,70,7.5,""\n'


def test_dirty_csv_load_clean_and_coerce(spark, tmp_path):
    path = tmp_path / "dirty.csv"
    path.write_text(DIRTY_CSV)
    raw = csv_files.read_csv(spark, str(path))
    assert [f.dataType.simpleString() for f in raw.schema.fields] == ["int", "string", "double", "string"]
    clean = cleaning.drop_incomplete(raw)
    assert sorted(r.id for r in clean.collect()) == [1, 4, 6]
    coerced = cleaning.coerce_numeric(clean)
    assert [f.dataType.simpleString() for f in coerced.schema.fields] == ["int", "bigint", "double", "string"]


def test_missing_required_column_fails_at_load(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text("Employee_ID,Age\n1,30\n")
    with pytest.raises(ValueError):
        csv_files.read_csv(spark, str(path), required=S.STAFF_COLUMNS)


def test_day_summary_groups_files_by_export_day(spark):
    good = "1,30,Female,Sales,Analyst,3,Bachelor,Austin,50000,No"
    bad = "2,NA,Male,Sales,Analyst,3,Bachelor,Austin,50000,Yes"
    utc = dt.timezone.utc
    evening = dt.datetime(2025, 3, 1, 20, 0, 0, tzinfo=utc)
    later = dt.datetime(2025, 3, 9, 8, 0, 0, tzinfo=utc)
    lines = lines_df(spark, [
        ("hr_export_20250301_p0_1.csv", evening, [HEADER, good, good, bad]),
        ("hr_export_20250301_p0_2.csv", evening, [HEADER, good, good]),
        ("hr_export_20250301_p0_2.csv", later, [HEADER, good]),
        ("hr_export_20250301_p1_1.csv", evening, ["Employee_ID,Age", good]),
        ("hr_export_20251399_p0_1.csv", evening, [HEADER, good]),
        ("other_name.csv", evening, [HEADER, good]),
    ])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        rows = {r.export_day: r for r in X.day_summary(lines).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    day = rows[dt.date(2025, 3, 1)]
    assert (day.files, day.late_files, day.redelivered_files, day.bad_header_files) == (3, 1, 1, 1)
    assert (day.data_lines, day.loaded_rows, day.dropped_lines, day.max_delay_days) == (5, 3, 2, 8)
    unnamed = rows[None]
    assert (unnamed.files, unnamed.late_files, unnamed.loaded_rows, unnamed.max_delay_days) \
        == (2, 0, 2, None)
    assert set(rows) == {dt.date(2025, 3, 1), None}


def test_wide_and_differing_headers(spark):
    """Made up for the test: three leading columns, a later file with one more, and a file without its first line."""
    import datetime as dt

    from attrition_lens import schema as S
    from attrition_lens.sources import export_files as X

    now, names, values = dt.datetime(2026, 1, 2), ",".join(S.STAFF_COLUMNS), '7,30,Female,Sales,"Director, Sales",5,PhD,Remote,100.5,No'
    lines = spark.createDataFrame([("a.csv", 1, f"X,Y,Z,{names}", now), ("a.csv", 2, f"1,2,,{values}", now),
                                   ("b.csv", 1, f"{names},Notes,More", now), ("b.csv", 2, f"{values},said \"\",9", now),
                                   ("c.csv", 2, values, now)], "file_name string, line_no int, line string, received_at timestamp")
    assert [(r.Employee_ID, r.Job_Title, r.Attrition) for r in X.load_records(lines).collect()] == [(7, "Director, Sales", "No")] * 2
    types = X.schema_dict(X.inferred_schema(lines))
    assert list(types) == ["X", "Y", "Z", *S.STAFF_COLUMNS, "Notes", "More"] and types["More"] == "int"
    assert {(r.file_name, r.X, r.More) for r in X.inferred_records(lines, types).collect()} == {("a.csv", 1, None), ("b.csv", None, 9)}
    assert {r.file_name: r.data_lines for r in X.file_summary(lines).collect()} == {"a.csv": 1, "b.csv": 1, "c.csv": 1}


def test_coerced_table_values(spark):
    """Made up for the test: a text column that turns numeric once incomplete records are gone."""
    good = "1,30,Female,Sales,7,3,Bachelor,Austin,50000,No"
    lines = lines_df(spark, [("a.csv", T0, [HEADER, good, "2,31,Male,Sales,n/a,4,,Austin,1.5,No", good.replace("7", "8.5")])])
    assert dict(X.inferred_records(lines).dtypes)["Job_Title"] == "string"
    table = X.coerce_numeric_records(lines)
    assert dict(table.dtypes)["Job_Title"] == "double" and dict(table.dtypes)["Salary"] == "double"
    assert sorted((r.line_no, r.Job_Title, r.Salary, r.Gender) for r in table.collect()) == [
        (2, 7.0, 50000.0, "Female"), (4, 8.5, 50000.0, "Female")]


def test_summary_reads_the_text_twice(spark, tmp_path):
    """Once for the headers and once for the data lines."""
    lines_df(spark, [("a.csv", T0, ODD_FILE)]).write.parquet(f"{tmp_path}/lines")
    plan = X.file_summary(spark.read.parquet(f"{tmp_path}/lines"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("line:string") <= 1


def test_inferred_fields_are_picked_out_once(spark, sf001):
    records = X.inferred_records(spark.read.parquet(f"{sf001}/staff_export_lines.parquet"))
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_position(") == len(S.STAFF_COLUMNS)
