"""Streaming jobs: stop and resume without losing or recounting rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.operators import cleaning, kpis
from attrition_lens.sources import export_files as X
from attrition_lens.sources.tables import read_staff
from attrition_lens.streaming import live

HEADER = ",".join(S.STAFF_COLUMNS)


def _append_parts(df, folder, parts):
    for part in parts:
        df.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _split(df, n):
    return df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % n)


def test_live_kpis_resume(spark, sf001, tmp_path):
    staff = _split(read_staff(spark, sf001), 4)
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    _append_parts(staff, src, [0, 1])
    first = live.live_kpis(spark, src, out, files_per_trigger=1).first()
    _append_parts(staff, src, [2, 3])
    final = live.live_kpis(spark, src, out, files_per_trigger=1).first()
    expected = kpis.headline_figures(cleaning.drop_incomplete(read_staff(spark, sf001))).first()
    assert first.total_employees < final.total_employees
    assert tuple(final) == tuple(expected)
    # A rerun with nothing new changes nothing.
    assert tuple(live.live_kpis(spark, src, out).first()) == tuple(expected)


def test_export_ingest_keeps_latest_delivery_in_any_order(spark, tmp_path):
    t0, t1 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 9)
    # Invented deliveries: the file is sent twice; the later copy raises a salary.
    early = [("f.csv", 1, HEADER, t0), ("f.csv", 2, "1,30,Female,Sales,Analyst,3,Bachelor,Austin,50000,No", t0)]
    late = [("f.csv", 1, HEADER, t1), ("f.csv", 2, "1,30,Female,Sales,Analyst,3,Bachelor,Austin,57000,No", t1),
            ("f.csv", 3, "2,41,Male,HR,Analyst,9,Master,Boston,61000,Yes", t1)]
    other = [("g.csv", 1, HEADER, t0), ("g.csv", 2, "3,29,Female,HR,Analyst,2,Master,Boston,45000,No", t0)]
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    for batch in (late, other, early):
        spark.createDataFrame(batch, S.EXPORT_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        result = live.ingest_exports(spark, src, out, files_per_trigger=1)
    got = sorted((r.file_name, r.line_no, r.Salary) for r in result.collect())
    assert got == [("f.csv", 2, 57000.0), ("f.csv", 3, 61000.0), ("g.csv", 2, 45000.0)]
    lines = spark.read.parquet(src)
    batch = sorted((r.file_name, r.line_no, r.Salary) for r in X.load_records(lines).collect())
    assert got == batch


def test_failed_redelivery_hides_older_records(spark, tmp_path):
    t0, t1, t2 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 9), dt.datetime(2025, 1, 12)
    # Invented deliveries of one file: a good one, then a bad header, then all lines incomplete.
    good = [("f.csv", 1, HEADER, t0), ("f.csv", 2, "1,30,Female,Sales,Analyst,3,Bachelor,Austin,50000,No", t0)]
    bad_header = [("f.csv", 1, "id,age", t1), ("f.csv", 2, "1,30", t1)]
    incomplete = [("f.csv", 1, HEADER, t2), ("f.csv", 2, "1,30,Female,Sales", t2)]
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame(good, S.EXPORT_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    assert live.ingest_exports(spark, src, out).count() == 1
    spark.createDataFrame(bad_header, S.EXPORT_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    assert live.ingest_exports(spark, src, out).count() == 0
    spark.createDataFrame(incomplete, S.EXPORT_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    assert live.ingest_exports(spark, src, out).count() == 0
    assert X.load_records(spark.read.parquet(src)).count() == 0


def test_unreadable_result_is_an_error(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        live._result(spark, str(tmp_path), lambda: spark.range(0)).collect()


def test_ingest_rebuilds_only_the_days_it_touched(spark, tmp_path):
    t = dt.datetime(2025, 1, 9)
    # Made-up deliveries of two export days.
    row = "1,30,Female,Sales,Analyst,3,Bachelor,Austin,50000,No"
    src, out = str(tmp_path / "in"), tmp_path / "out"
    written = []
    for day in ("20250102", "20250103"):
        name = f"hr_export_{day}_1_1.csv"
        spark.createDataFrame([(name, 1, HEADER, t), (name, 2, row, t)], S.EXPORT_LINE_SCHEMA) \
             .coalesce(1).write.mode("append").parquet(src)
        assert live.ingest_exports(spark, src, str(out)).count() == len(written) + 1
        written.append({p.name for p in (out / "records" / "export_day=2025-01-02").glob("*.parquet")})
    assert written[0] == written[1]
