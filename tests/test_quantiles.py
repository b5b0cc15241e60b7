"""Exact quantiles against a brute-force computation, including the refinement paths."""

import random

import numpy as np
import pytest

from tambo.operators import quantiles as Q


def brute(values, p):
    v = sorted(values)
    if not v:
        return None
    pos = p * (len(v) - 1)
    lo = int(pos // 1)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def sample(seed, n):
    rng = random.Random(seed)
    hot = [7.0] * (n // 3)  # one value holding a third of the rows
    rest = [round(rng.lognormvariate(8, 2), 2) * rng.choice([1, 1, 1, -1]) for _ in range(n - len(hot))]
    vals = hot + rest + [None] * 11
    rng.shuffle(vals)
    return vals


@pytest.mark.parametrize("seed", [1, 2])
def test_global_quantiles_match_brute_force(spark, seed):
    vals = sample(seed, 3000)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    n, got = Q.global_quantiles(df, {"x": probs})["x"]
    clean = [v for v in vals if v is not None]
    assert n == len(clean)
    for p, g in zip(probs, got):
        assert g == pytest.approx(brute(clean, p), rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("limit", [40, 1])
def test_stretches_too_long_to_fetch_are_narrowed(spark, monkeypatch, limit):
    monkeypatch.setattr(Q, "MAX_COLLECT", limit)
    vals = sample(3, 4000)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    clean = [v for v in vals if v is not None]
    n, got = Q.global_quantiles(df, {"x": [0.1, 0.5, 0.9]}, accuracy=100)["x"]
    assert got == pytest.approx([brute(clean, p) for p in (0.1, 0.5, 0.9)])


def test_ranks_on_values_that_many_rows_repeat(spark, monkeypatch):
    monkeypatch.setattr(Q, "MAX_COLLECT", 2)
    vals = [float(x) for x in [1] * 500 + [2] * 700 + [3] * 2 + [4] * 800 + list(range(5, 40))]
    df = spark.createDataFrame([(v, -v) for v in vals], "x double, y double")
    probs = [0.0, 0.25, 0.5, 0.59, 0.75, 0.99, 1.0]
    got = Q.global_quantiles(df, {"x": probs, "y": probs}, accuracy=50)
    assert got["x"][1] == pytest.approx([brute(vals, p) for p in probs])
    assert got["y"][1] == pytest.approx([brute([-v for v in vals], p) for p in probs])


def test_empty_input_gives_nulls(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert Q.global_quantiles(df, {"x": [0.5]})["x"] == (0, [None])


@pytest.mark.parametrize("buckets", [Q.BUCKETS, 4])
def test_grouped_quantiles(spark, monkeypatch, buckets):
    """A hot group with a hot value, close and distant values, both signs, infinity, and groups with few or no values."""
    monkeypatch.setattr(Q, "BUCKETS", buckets)
    rng = np.random.default_rng(7)
    rows = [("hot", float(x)) for x in [*rng.integers(0, 50, 900), *[7.0] * 400, *rng.normal(1e9, 1e-6, 300)]]
    rows += [("b", float(x)) for x in rng.normal(0, 1, 40)] + [("c", 5.0), ("d", None), ("d", float("nan")), (None, 2.0), (None, 4.0)]
    rows += [("e", x) for x in (1e308, -1e308, 1e-300, 2e-300, 0.0, 3e-300, 1e308, -5.0)]
    df = spark.createDataFrame([(k, v, None if v is None else -v) for k, v in rows], "g string, v double, w double")
    probs = [0.0, 0.5, 0.77, 0.9, 1.0]
    got = {r.g: r for r in Q.group_quantiles(df, {"v": probs, "w": [0.25]}, ["g"]).collect()}
    assert set(got) == {"hot", "b", "c", "e", None}
    for g, r in got.items():
        vals = [v for k, v in rows if k == g]
        assert r.n_v == r.n_w == len(vals)
        assert [r[f"v_q{i}"] for i in range(5)] == pytest.approx([brute(vals, p) for p in probs], rel=1e-15)
        assert r.w_q0 == pytest.approx(brute([-v for v in vals], 0.25), rel=1e-15)
    one = {r.g: (r.n, r.low) for r in Q.exact_quantiles(df, "v", [0.5], ["g"], names=["low"]).collect()}
    assert one == {g: (r.n_v, r.v_q1) for g, r in got.items()}
