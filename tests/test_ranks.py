"""Quantiles and running totals against NumPy, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortforge.operators.ranks import column_quantiles, cumulative_sums


def test_column_quantiles_equal_numpy(spark):
    r = np.random.default_rng(3)
    a, b = r.normal(size=501), r.integers(0, 9, 501)
    rows = [(float(x), int(y) if i % 5 else None, None) for i, (x, y) in enumerate(zip(a, b))]
    got = {q.column_name: q.q for q in column_quantiles(spark.createDataFrame(rows, "a double, b int, c double"), ["a", "b", "c"], [0.25, 0.5, 0.9]).collect()}
    assert got["a"] == pytest.approx(np.quantile(a, [0.25, 0.5, 0.9]))
    assert got["b"] == pytest.approx(np.quantile([y for i, y in enumerate(b) if i % 5], [0.25, 0.5, 0.9]))
    assert got["c"] == [None] * 3


def test_running_totals_over_many_ranges(spark):
    df = spark.range(1000).select((F.col("id") % 2).alias("g"), F.pmod(F.col("id") * 7919, F.lit(500)).alias("v"), F.lit(1).alias("n"))
    rows = cumulative_sums(df, ["g"], "v", ["n"], rows_per_range=50).collect()
    assert len(rows) == 1000
    for r in rows[::37]:
        assert r["cum_n"] == sum(x["g"] == r["g"] and x["v"] <= r["v"] for x in rows)
