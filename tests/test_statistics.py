"""Statistics operators against direct computations on small built inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tally.operators import joins
from tally.operators.statistics import describe, exact_quantiles, histogram_density, pearson, to_long


def _direct_histogram(values: list[float], bins: int) -> list[tuple]:
    x = np.array(values, dtype=float)
    n, lo, hi = len(x), x.min(), x.max()
    w = (hi - lo) / bins
    s = x.std(ddof=1) if n > 1 else float("nan")
    h = s * n ** (-0.2) if n > 1 else float("nan")
    rows = []
    for i in range(1, bins + 1):
        if w > 0:
            own = np.minimum(np.floor((x - lo) / w).astype(int) + 1, bins)
        else:
            own = np.ones(n, dtype=int)
        centre = lo + (i - 0.5) * w
        density = None
        if h > 0:
            density = float(np.exp(-0.5 * ((centre - x) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)))
        rows.append((i, lo + (i - 1) * w, lo + i * w, int((own == i).sum()), density))
    return rows


@pytest.mark.parametrize(
    "values",
    [
        [0, 0, 0, 1, 0, 2, 0, 0, 3, 0, 1, 8],
        [5, 5, 5],
        [2],
        [0.5, 1.25, 1.25, 7.0, -3.0],
    ],
)
def test_histogram_density_matches_direct_computation(spark, values):
    rows = [(float(v),) for v in values] + [(None,)]
    df = spark.createDataFrame(rows, "v double")
    got = [tuple(r) for r in histogram_density(df, "v", bins=10).collect()]
    want = _direct_histogram(values, 10)
    assert len(got) == len(want)
    for g, e in zip(got, want):
        assert g[0] == e[0] and g[3] == e[3]
        assert g[1] == pytest.approx(e[1]) and g[2] == pytest.approx(e[2])
        if e[4] is None:
            assert g[4] is None
        else:
            assert g[4] == pytest.approx(e[4], rel=1e-9)


def test_histogram_of_empty_input_has_no_rows(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert histogram_density(df, "v").count() == 0


def test_describe_quartiles_follow_linear_interpolation(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (10, 3.0)], "a int, b double")
    out = {r["column_name"]: r for r in describe(df, ["a", "b"]).collect()}
    a = out["a"]
    assert a["n"] == 4 and a["mean"] == pytest.approx(4.0) and a["std"] == pytest.approx(4.082483, rel=1e-6)
    assert (a["p25"], a["p50"], a["p75"]) == (1.75, 2.5, 4.75)
    b = out["b"]
    assert b["n"] == 3 and (b["p25"], b["p50"], b["p75"]) == (2.0, 3.0, 3.0)


def test_exact_quantiles_agree_with_numpy_on_many_values(spark):
    rng = np.random.default_rng(7)
    data = rng.integers(0, 50, size=3000).tolist()
    df = spark.createDataFrame([(int(v),) for v in data], "v int")
    probs = [0.1, 0.25, 0.5, 0.9, 0.999]
    names = [f"q{i}" for i in range(len(probs))]
    row = exact_quantiles(to_long(df, ["v"]), "column_name", "value", probs, names).collect()[0]
    for name, p in zip(names, probs):
        assert row[name] == pytest.approx(float(np.quantile(data, p)))


def test_quantiles_of_more_groups_than_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "FEW_KEYS", 2)
    df = spark.createDataFrame([(float(i), float(i * i), 7.0) for i in range(11)], "a double, b double, c double")
    found = {r["column_name"]: (r["n"], r["mean"], r["p50"]) for r in describe(df, ["a", "b", "c"]).collect()}
    assert found == {"a": (11, 5.0, 5.0), "b": (11, 35.0, 25.0), "c": (11, 7.0, 7.0)}


def test_pearson_is_null_for_constant_or_single_rows(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, None)], "x int, y int")
    assert df.agg(pearson("x", "y")).collect()[0][0] is None
    one = spark.createDataFrame([(1, 2)], "x int, y int")
    assert one.agg(pearson("x", "y")).collect()[0][0] is None
    pairs = [(1, 2), (2, 4), (3, 7), (None, 1), (4, None)]
    d = spark.createDataFrame(pairs, "x int, y int")
    r = d.agg(pearson("x", "y")).collect()[0][0]
    assert r == pytest.approx(float(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1]))
