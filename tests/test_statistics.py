"""Moments, exact quantiles, scalers, bins, histograms and Kendall's tau on hand-checked values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadrank.functions.numeric import band_label, right_closed_band
from leadrank.operators import profile as P
from leadrank.operators.quantiles import exact_quantiles

X = [1, 2, 2, 3, 4, 7, 9, 20]


@pytest.fixture
def xs(spark):
    return spark.createDataFrame([(float(v),) for v in X], "x double")


def test_moments_are_population_std_and_corrected_shape(xs):
    m = P.numeric_profile(xs, ["x"]).first()
    assert m["mean"] == pytest.approx(6.0)
    assert m["median"] == pytest.approx(3.5)
    assert m["range"] == pytest.approx(19.0)
    assert m["std"] == pytest.approx(5.873670, abs=1e-6)
    assert m["skew"] == pytest.approx(1.911066, abs=1e-6)
    assert m["kurtosis"] == pytest.approx(3.862571, abs=1e-6)


def test_constant_and_small_columns(spark):
    const = spark.createDataFrame([(5.0,)] * 6, "x double")
    m = P.moments(const, ["x"]).first()
    assert m["skew"] == 0.0 and m["kurtosis"] == 0.0 and m["std"] == 0.0
    two = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    m = P.moments(two, ["x"]).first()
    assert m["skew"] is None and m["kurtosis"] is None
    empty = spark.createDataFrame([(None,)], "x double")
    assert P.numeric_profile(empty, ["x"]).first()["median"] is None


def test_quartiles_interpolate(xs):
    q = exact_quantiles(xs, ["x"], [0.25, 0.5, 0.75])["x"]
    assert (q[0.25], q[0.5], q[0.75]) == (2.0, 3.5, 7.5)


@pytest.mark.parametrize("limit", [1, 50, 100000])
def test_quantiles_match_numpy_with_a_hot_value(spark, limit):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.lognormal(10, 1, 2000), np.full(1000, 2630.0), rng.integers(0, 50, 500).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, ["x"], probs, collect_limit=limit)["x"]
    want = np.quantile(values, probs)
    for p, w in zip(probs, want):
        assert got[p] == pytest.approx(w, rel=1e-12)


def test_scalers(spark, xs):
    from leadrank.operators.features import _scale

    q = exact_quantiles(xs, ["x"], [0.25, 0.5, 0.75])["x"]
    robust = xs.select(_scale(F.col("x"), q[0.5], q[0.25], q[0.75]).alias("s")).where("x = 20").first()["s"]
    assert robust == pytest.approx(3.0)
    lo, hi = min(X), max(X)
    mm = xs.select(_scale(F.col("x"), None, float(lo), float(hi)).alias("s")).where("x = 4").first()["s"]
    assert mm == pytest.approx(0.157895, abs=1e-6)


def test_right_closed_bands(spark):
    df = spark.createDataFrame([(a,) for a in (20, 21, 25, 30, 31, 80, 81)], "age long")
    lo, hi = right_closed_band(F.col("age"), 20, 80, 5)
    got = {r["age"]: r["band"] for r in df.select("age", band_label(lo, hi).alias("band")).collect()}
    assert got == {20: None, 21: "(20, 25]", 25: "(20, 25]", 30: "(25, 30]", 31: "(30, 35]", 80: "(75, 80]", 81: None}


def test_fixed_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    got = [r["rows"] for r in P.fixed_histogram(df, ["x"], 4).orderBy("bin").collect()]
    assert got == [1, 1, 1, 2]


def test_kendall_tau_b(spark):
    a = [0, 0, 0, 1, 1, 1, 1, 0]
    b = [1, 1, 2, 2, 3, 3, 1, 2]
    df = spark.createDataFrame(list(zip(a, b)), "a int, b int")
    got = {(r["x"], r["y"]): r["tau_b"] for r in P.kendall_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.436436, abs=1e-6)
    assert got[("a", "a")] == pytest.approx(1.0)


def test_pearson_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=300)
    y = 2 * x + rng.normal(size=300)
    rows = [(float(a), float(b) if i % 10 else None) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x double, y double")
    got = {(r["x"], r["y"]): r["r"] for r in P.pearson_matrix(df, ["x", "y"]).collect()}
    keep = [i for i in range(300) if i % 10]
    assert got[("x", "y")] == pytest.approx(np.corrcoef(x[keep], y[keep])[0, 1], abs=1e-9)
    assert got[("x", "y")] == got[("y", "x")]
