"""Edge cases of the operators: empty, constant and degenerate inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.operators import boxplot, cleaning, cohorts, correlation, features
from attrition_lens.operators import histogram, kpis, scatter

STAFF_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.STAFF_SCHEMA.fields)


def staff(spark, rows):
    """Employee rows from (age, experience, salary, attrition[, department]) tuples."""
    full = [(i + 1, r[0], "Female", r[4] if len(r) > 4 else "Sales", "Analyst", r[1],
             "Bachelor", "Austin", float(r[2]), r[3]) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, STAFF_DDL)


def values(spark, xs, dtype="double"):
    cast = float if dtype == "double" else int
    return spark.createDataFrame([(cast(x),) for x in xs], f"v {dtype}")


def test_empty_cohort_gives_zero_counts_and_null_ratios(spark):
    df = staff(spark, [(30, 5, 50000, "Yes")])
    empty = cohorts.cohort_rows(df, cohorts.Cohort(departments=[]))
    assert empty.count() == 0
    r = kpis.with_kpi_labels(kpis.headline_figures(empty)).first()
    assert tuple(r) == (0, 0, None, None, None, None)


def test_rate_rounds_after_dividing_with_ties_to_even(spark):
    one_of_32 = staff(spark, [(30, 5, 1, "Yes")] + [(30, 5, 1, "No")] * 31)
    assert kpis.headline_figures(one_of_32).first().attrition_rate == 3.12
    rows = [(30, 5, 1, "Yes")] * 23 + [(30, 5, 1, "No")] * 137
    assert kpis.headline_figures(staff(spark, rows)).first().attrition_rate == 14.37


def test_fractional_top_salary_is_truncated_in_slider_bounds(spark):
    df = staff(spark, [(30, 5, 1000, "No"), (31, 6, 90000.5, "No")])
    b = {r.column_name: r for r in cohorts.facet_bounds(df).collect()}["Salary"]
    assert (b.max_value, b.max_int) == (90000.5, 90000)
    kept = df.where(cohorts.default_cohort_predicate(df))
    assert kept.count() == 1


def test_experience_bands_place_outliers_and_edges(spark):
    rows = [(30, -1, 10, "Yes"), (30, 0, 20, "No"), (30, 4, 30, "Yes"), (30, 5, 40, "Yes"),
            (30, 5, 40, "Yes"), (30, 11, 50, "No")]
    out = {r.band_start: r for r in kpis.band_figures(staff(spark, rows)).collect()}
    assert sorted(out) == [-5, 0, 5, 10]
    assert tuple(out[-5])[:4] == (-5, -1, 1, 1)
    assert tuple(out[0]) == (0, 4, 2, 1, 50.0, 25.0, 25.0)
    assert tuple(out[5])[2:] == (2, 2, 100.0, 40.0, 50.0)
    assert out[10].leaver_share == 0.0
    assert sum(r.total_employees for r in out.values()) == len(rows)


def test_experience_bands_without_leavers_have_null_share(spark):
    out = kpis.band_figures(staff(spark, [(30, 3, 1, "No"), (30, 7, 1, "No")]), width=1)
    assert [(r.band_start, r.band_end, r.leaver_share) for r in out.orderBy("band_start").collect()] \
        == [(3, 3, None), (7, 7, None)]
    with pytest.raises(ValueError):
        kpis.band_figures(staff(spark, [(30, 3, 1, "No")]), width=0)


def test_histogram_of_constant_column(spark):
    rows = histogram.histogram(values(spark, [30, 30, 30], "int"), "v").orderBy("bin").collect()
    assert rows[0].lower_edge == 29.5 and rows[-1].upper_edge == 30.5
    assert [r.n for r in rows] == [0] * 7 + [3] + [0] * 7


def test_histogram_of_empty_input(spark):
    rows = histogram.histogram(values(spark, []), "v").orderBy("bin").collect()
    assert len(rows) == 15 and all(r.n == 0 for r in rows)
    assert (rows[0].lower_edge, rows[-1].upper_edge) == (0.0, 1.0)


def test_histogram_edges_follow_the_edge_rule(spark):
    xs = [i / 10 for i in range(16)]
    rows = histogram.histogram(values(spark, xs), "v").orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 1, 2, 0, 1, 2, 1, 0, 1, 1, 1, 2, 0, 2, 1]


def test_grouped_histogram_sums_to_overall(spark):
    df = staff(spark, [(20 + i % 30, 1, 1, "Yes" if i % 3 else "No") for i in range(100)])
    overall = {r.bin: r.n for r in histogram.histogram(df, S.AGE).collect()}
    by_class = histogram.histogram(df, S.AGE, by=[S.ATTRITION]).groupBy("bin").agg(F.sum("n"))
    assert {r[0]: r[1] for r in by_class.collect()} == overall


def test_box_plot_interpolates_and_clamps_whiskers(spark):
    r = boxplot.box_summary(values(spark, [10, 20, 30, 40, 50, 200]).withColumn("g", F.lit(1)),
                            "v", by=["g"]).first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_high_outliers) == (
        22.5, 35.0, 47.5, 10.0, 50.0, 1)
    r = boxplot.box_summary(values(spark, [0, 0, 0, 100]).withColumn("g", F.lit(1)), "v", by=["g"]).first()
    assert (r.q3, r.whisker_high, r.n_high_outliers) == (25.0, 25.0, 1)


def test_weighted_box_plot_matches_unweighted(spark):
    xs = [10, 10, 20, 30, 30, 30, 45, 200]
    plain = boxplot.box_summary(values(spark, xs).withColumn("g", F.lit(1)), "v", by=["g"]).first()
    counts = values(spark, xs).groupBy("v").count().withColumn("g", F.lit(1))
    weighted = boxplot.box_summary(counts, "v", by=["g"], weight="count").first()
    assert tuple(plain) == tuple(weighted)


def test_approximate_quartiles_are_values_within_rank_error(spark):
    xs = list(range(1, 1001))
    r = boxplot.box_summary(values(spark, xs).withColumn("g", F.lit(1)), "v", by=["g"],
                            approx=True).first()
    for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
        assert q in xs and abs(xs.index(q) - p * 999) <= 10


def test_points_count_duplicates(spark):
    df = staff(spark, [(30, 5, 50000, "No"), (31, 5, 50000, "No")])
    assert [tuple(r) for r in scatter.point_counts(df).collect()] == [(5, 50000.0, 2)]


def test_correlation_is_null_for_constant_or_single_row(spark):
    const = staff(spark, [(30, 5, 1000 + i, "No") for i in range(5)])
    r = {(x.column_x, x.column_y): x.r for x in correlation.correlation_matrix(const).collect()}
    assert r[("Age", "Salary")] is None and r[("Age", "Age")] is None
    assert r[("Salary", "Salary")] == 1.0
    one = staff(spark, [(30, 5, 1000, "No")])
    assert all(x.r is None for x in correlation.correlation_matrix(one).collect())


def test_correlation_finds_the_numeric_columns(spark):
    df = spark.range(5).selectExpr("id", "cast(-id as double) as down", "'x' as name", "1 as grp")
    found = {(x.column_x, x.column_y): x.r for x in correlation.correlation_matrix(df, columns=None, by=["grp"]).collect()}
    assert set(found) == {(a, b) for a in ("id", "down") for b in ("id", "down")}
    assert found["id", "down"] == pytest.approx(-1)


def test_weighted_and_moment_correlation_match_plain(spark):
    rows = [(20 + i % 17, i % 11, 30000 + 137 * (i % 23), "No") for i in range(200)]
    df = staff(spark, rows)
    plain = {(x.column_x, x.column_y): x.r for x in correlation.correlation_matrix(df).collect()}
    cube = df.groupBy(*S.MEASURES).agg(F.count(F.lit(1)).alias("w"))
    weighted = {(x.column_x, x.column_y): x.r
                for x in correlation.correlation_matrix(cube, weight="w").collect()}
    for key, value in plain.items():
        assert weighted[key] == pytest.approx(value, abs=1e-9)


def test_constant_group_never_raises_under_ansi(spark):
    df = staff(spark, [(30, 5, 1000, "No"), (30, 5, 1000, "No"), (31, 6, 2000, "Yes")])
    out = correlation.correlation_matrix(df, by=[S.ATTRITION]).where(F.col("r").isNotNull())
    assert out.count() == 0


def test_numeric_coercion_is_all_or_nothing(spark):
    df = spark.createDataFrame([("007", "1e3", "1d", " 1"), ("1", "1", "1", "2")],
                               "a string, b string, c string, d string")
    out = cleaning.coerce_numeric(df)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {"a": "bigint", "b": "double", "c": "string", "d": "string"}


def test_frequency_order_decides_the_label(spark):
    df = staff(spark, [(30, 5, 1, "Yes")] * 3 + [(30, 5, 1, "No")])
    labels = features.labels_of(features.fit_indexer(df), S.ATTRITION)
    assert labels == ["Yes", "No"]


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(2000).select(F.col("id").alias(S.EMPLOYEE_ID))
    one = {tuple(r) for r in features.keyed_split(df.coalesce(1)).collect()}
    four = {tuple(r) for r in features.keyed_split(df.repartition(4)).collect()}
    assert one == four
    share = sum(1 for _, s in one if s == "train") / len(one)
    assert 0.66 < share < 0.74


def test_random_split_is_disjoint_and_complete(spark):
    df = spark.range(5000).select(F.col("id").alias(S.EMPLOYEE_ID))
    out = features.random_split(df)
    assert out.count() == 5000 and out.select(S.EMPLOYEE_ID).distinct().count() == 5000
    train = out.where(F.col("split") == "train").count()
    assert abs(train - 3500) <= 4 * (0.21 * 5000) ** 0.5


METRIC_CASES = [
    ([(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2, (0.7, 0.695238, 0.7)),
    ([(0, 0)] * 6 + [(1, 0)] * 4, (0.6, 0.36, 0.6)),
]


def test_grouped_box_plot_matches_percentile(spark):
    rows = [(20 + i % 30, 1, 1000 + (i * 7919) % 5003 + (i % 3) * 0.25, "Yes" if i % 4 else "No",
             "Sales" if i % 5 else "HR") for i in range(600)]
    df = staff(spark, rows)
    by = [S.DEPARTMENT, S.ATTRITION]
    boxes = {tuple(r[:2]): r for r in boxplot.box_summary(df, S.SALARY, by=by).collect()}
    direct = df.groupBy(*by).agg(F.count("*"), F.expr("percentile(Salary, array(0.25, 0.5, 0.75))")).collect()
    assert len(direct) == len(boxes) == 4
    for department, attrition, n, quartiles in direct:
        box = boxes[department, attrition]
        assert box.n == n and [box.q1, box.median, box.q3] == pytest.approx(quartiles, rel=1e-12)
