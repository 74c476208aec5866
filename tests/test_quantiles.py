"""Exact quantiles against NumPy, and the box-plot rule on the documented example."""

from decimal import Decimal

import numpy as np
import pytest

from wageline.operators.quantiles import approx_quantiles, exact_quantiles
from wageline.plans import reports as R


def test_linear_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("hot", 3000), ("small", 7), ("one", 1), ("ties", 500), ("half", 4001)):
        vals = rng.integers(0, 50, n) if g == "ties" else rng.normal(100, 30, n).round(2)
        if g == "half":  # half of all rows share one value
            vals[::2] = 100.0
        rows += [(g, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in exact_quantiles(df, "x", [0.01, 0.5, 0.99], ["g"]).collect()}
    for g in ("hot", "small", "one", "ties", "half"):
        vals = np.array([x for k, x in rows if k == g])
        for i, p in enumerate([0.01, 0.5, 0.99]):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-9)
        assert got[g]["n"] == len(vals)


def test_ranges_of_values_do_not_change_quantiles(spark):
    values = [float(v) for v in np.random.default_rng(5).integers(0, 3000, 9000)]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as many ranges as with much data
    try:
        found = exact_quantiles(frame, "x", [0.0, 0.001, 0.37, 0.5, 1.0]).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert list(found)[1:] == pytest.approx(np.quantile(values, [0.0, 0.001, 0.37, 0.5, 1.0]).tolist())


def test_hazen_box_example(spark):
    df = spark.createDataFrame([("d", float(v)) for v in (1, 2, 3, 4, 5, 6, 7, 100)], "department string, x double")
    q = exact_quantiles(df, "x", [0.25, 0.5, 0.75], ["department"], rule="hazen").collect()[0]
    assert (q["q0"], q["q1"], q["q2"]) == (2.5, 4.5, 6.5)


def test_box_stats_and_outlier_points(spark):
    # Invented view rows for one department; total_comp follows the documented example.
    rows = [(f"p{v}", "D", "T", 2021, Decimal(v)) for v in (1, 2, 3, 4, 5, 6, 7, 100)]
    df = spark.createDataFrame(rows, "name string, department string, job_title string, fiscal_year int, "
                                     "total_comp decimal(17,2)")
    box = R.box_stats_top4(df).collect()[0]
    assert (box["q1"], box["median"], box["q3"]) == (2.5, 4.5, 6.5)
    assert (box["lower_whisker"], box["upper_whisker"], box["outlier_count"]) == (1.0, 7.0, 1)
    assert [r["name"] for r in R.box_outlier_points(df).collect()] == ["p100"]


def test_p99_example_and_no_outliers_for_equal_values(spark):
    vals = (1, 2, 3, 4, 5, 6, 7, 100)
    df = spark.createDataFrame([(f"p{v}", "D", "T", v, v, Decimal(v)) for v in vals],
                               "name string, department string, job_title string, base_pay int, overtime int, "
                               "total_comp decimal(17,2)")
    assert R.p99_threshold(df).collect()[0]["threshold"] == pytest.approx(93.49)
    same = spark.createDataFrame([("a", "D", "T", 1, 1, Decimal(5))] * 4, df.schema)
    assert R.outliers_above_p99(same).count() == 0


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(0, 1, 20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = approx_quantiles(df, "x", [0.25, 0.5, 0.75], rank_error=0.001).collect()[0]
    n = len(vals)
    for i, p in enumerate([0.25, 0.5, 0.75]):
        below = (vals < got[f"q{i}"]).sum()
        at_or_below = (vals <= got[f"q{i}"]).sum()
        assert below <= p * n + 0.001 * n and at_or_below >= p * n - 0.001 * n
