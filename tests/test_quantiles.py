"""Exact quantiles agree with NumPy's linear interpolation, however the values lie."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition_lens.operators.quantiles import exact_quantiles, ordered_counts

PROBS = [0.25, 0.5, 0.75]


def _ordered(spark, rows):
    df = spark.createDataFrame(rows, "g string, _v double")
    return ordered_counts(df.groupBy("g", "_v").agg(F.count(F.lit(1)).alias("_n")), ["g"])


@pytest.fixture()
def many_ranges(spark):
    """Keep small ranges apart, as they are with much data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_numpy(spark, many_ranges, seed):
    rng = random.Random(seed)
    rows = [("hot", float(rng.choice([rng.randint(0, 50), rng.random() * 1e5])))
            for _ in range(3000)]
    rows += [(f"g{i}", float(rng.randint(-5, 5))) for i in range(7) for _ in range(rng.randint(1, 9))]
    rows += [("one", 42.0)]
    got = {r.g: (r.n, r._q) for r in exact_quantiles(_ordered(spark, rows), ["g"], PROBS).collect()}
    for g in {r[0] for r in rows}:
        xs = np.array([v for k, v in rows if k == g])
        n, q = got[g]
        assert n == len(xs)
        assert q == pytest.approx(list(np.percentile(xs, [25, 50, 75])), rel=1e-12, abs=1e-9)


def test_one_extreme_value_leaves_the_work_spread(spark, many_ranges):
    xs = [float(i) for i in range(4000)] + [1e300]
    ordered = _ordered(spark, [("a", x) for x in xs])
    sizes = [r["count"] for r in ordered.groupBy("_part").count().collect()]
    assert len(sizes) == 4 and max(sizes) < len(xs) / 2
    assert exact_quantiles(ordered, ["g"], PROBS).first()._q == [1000.0, 2000.0, 3000.0]


def test_no_rows_give_no_groups(spark):
    assert exact_quantiles(_ordered(spark, []), ["g"], PROBS).count() == 0
