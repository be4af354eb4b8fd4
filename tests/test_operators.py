"""Operators against direct Python computations on small inputs built here, odd rows included."""

from __future__ import annotations

import random
from collections import Counter
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tally.functions.numeric import as_money, as_percent, band, round_ratio_units, trunc_ratio_units
from tally.functions.text import month_order, starts_with
from tally.operators.joins import bounded_broadcast
from tally.operators.metrics import covers_all, crosstab, flag_rate, share_of_total, with_grand_total
from tally.operators.quality import drop_where, duplicate_count, key_violations, orphans, recode
from tally.operators.ranking import leader, pareto, running_sum, top_and_bottom, top_k_per_group


def _pairs():
    rng = random.Random(11)
    pairs = [(201, 200), (-201, 200), (1, 3), (2, 3), (-2, 3), (5, -2), (0, 7), (7, 0), (None, 3), (3, None)]
    pairs += [(5 * 10**13 + 1, 2), (10**14, 3), (-(10**14) - 1, 7)]
    pairs += [(rng.randint(-10**9, 10**9), rng.choice([-1, 1]) * rng.randint(1, 10**6)) for _ in range(400)]
    return pairs


def _ref(n, d, places, rounding):
    if n is None or d is None or d == 0:
        return None
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=rounding)
    return int(q.scaleb(places))


def test_rounding_and_truncation_are_exact(spark):
    pairs = _pairs()
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select(
        "n", "d", round_ratio_units("n", "d").alias("r"), trunc_ratio_units("n", "d", 4).alias("t")
    ).collect()
    for row in got:
        assert row["r"] == _ref(row["n"], row["d"], 2, ROUND_HALF_UP), row
        assert row["t"] == _ref(row["n"], row["d"], 4, ROUND_DOWN), row


def test_display_texts_and_bands(spark):
    df = spark.createDataFrame([(1230,), (5,), (-250,), (None,)], "u bigint")
    rows = df.select(
        as_percent("u").alias("p"),
        as_percent("u", null_as_sign=False).alias("pn"),
        as_money("u").alias("m"),
        band("u", [0, 1000], ["low", "mid", "high"]).alias("b"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("12.30%", "12.30%", "$12.30", "high"),
        ("0.05%", "0.05%", "$0.05", "mid"),
        ("-2.50%", "-2.50%", "$-2.50", "low"),
        ("%", None, "$", "high"),
    ]


def test_prefix_test_and_month_order_never_null(spark):
    df = spark.createDataFrame([("C1", "March"), (None, None), ("c2", "Smarch")], "inv string, m string")
    rows = df.select(starts_with("inv", "C").alias("c"), month_order("m").alias("o")).collect()
    assert [tuple(r) for r in rows] == [(True, 3), (False, 13), (False, 13)]


@pytest.mark.parametrize("descending", [False, True])
def test_running_sum_matches_direct_cumulative_sum_with_ties(spark, descending):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), rng.randint(0, 40), rng.randint(1, 9)) for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, v int, w int")
    got = running_sum(df, "v", "w", "cum", partition=["g"], descending=descending, buckets=8).collect()
    for r in got:
        before = [w for g, v, w in rows if g == r["g"] and ((v >= r["v"]) if descending else (v <= r["v"]))]
        assert r["cum"] == sum(before)
    assert len(got) == len(rows)


def test_running_sum_without_partition(spark):
    rows = [(v, 1) for v in [3, 1, 2, 2, 5, 5, 5, 0]]
    df = spark.createDataFrame(rows, "v int, w int")
    got = sorted((r["v"], r["cum"]) for r in running_sum(df, "v", "w", "cum", buckets=4).collect())
    assert got == [(0, 1), (1, 2), (2, 4), (2, 4), (3, 5), (5, 8), (5, 8), (5, 8)]


def test_pareto_shares_tied_totals_and_drops_nulls(spark):
    rows = [("a", 50), ("b", 20), ("c", 20), ("d", 10), ("e", None)]
    df = spark.createDataFrame(rows, "k string, t bigint")
    got = {r["k"]: (r["cum"], r["share"]) for r in pareto(df, "t", "cum", "share").collect()}
    assert got == {"a": (50, 5000), "b": (90, 9000), "c": (90, 9000), "d": (100, 10000)}


def test_leader_prefers_largest_then_smallest_label_then_non_null(spark):
    rows = [("g1", "x", 3), ("g1", "a", 3), ("g1", None, 3), ("g2", None, 5), ("g2", "z", 1), ("g3", "q", None)]
    df = spark.createDataFrame(rows, "g string, label string, m int")
    got = {r["g"]: tuple(r["best"]) for r in df.groupBy("g").agg(leader(df, ["g"], "label", "m").alias("best")).collect()}
    assert got["g1"] == ("a", 3)
    assert got["g2"] == (None, 5)


def test_top_and_bottom_can_hold_one_row_twice(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    out = top_and_bottom(df, [F.desc("v"), "k"], [F.asc("v"), "k"], 2, "side", "Top", "Bottom").collect()
    assert Counter((r["k"], r["side"]) for r in out) == Counter(
        {("a", "Top"): 1, ("b", "Top"): 1, ("a", "Bottom"): 1, ("b", "Bottom"): 1}
    )


def test_top_k_per_group_keeps_ties(spark):
    rows = [("g", "a", 5), ("g", "b", 5), ("g", "c", 4), ("h", "d", 1)]
    df = spark.createDataFrame(rows, "g string, k string, v int")
    kept = top_k_per_group(df, ["g"], [F.desc("v")], 1).collect()
    assert sorted(r["k"] for r in kept) == ["a", "b", "d"]


def test_key_audit_orphans_and_repeats(spark):
    parent = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    assert Counter((r["id"], r["n"]) for r in key_violations(parent, ["id"]).collect()) == Counter([(None, 1), ("a", 2)])
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "id string")
    assert [(r["id"], r["n"]) for r in orphans(child, parent, ["id"]).collect()] == [("z", 2)]
    rows = spark.createDataFrame([(1, None), (1, None), (1, 2), (2, 2), (2, 2), (2, 2)], "a int, b int")
    assert tuple(duplicate_count(rows).collect()[0]) == (6, 3)


def test_cleaning_steps_keep_unknowns_and_match_whole_values(spark):
    df = spark.createDataFrame([("?", 0), ("??", None), (" ?", 1), (None, 2), ("damages?", 3)], "d string, n int")
    recoded = recode(df, "d", {None: "Unknown", "?": "Unknown", "??": "Unknown", "damages?": "Damages"})
    assert [r["d"] for r in recoded.collect()] == ["Unknown", "Unknown", " ?", "Unknown", "Damages"]
    kept = drop_where(df, F.col("n") == 0)
    assert kept.count() == 4


def test_shares_rates_rollup_and_crosstab(spark):
    rows = [("r", 1), ("r", 0), ("c", 1), ("c", 1), ("c", 0), ("c", 1), (None, 0)]
    df = spark.createDataFrame(rows, "h string, x int")
    shares = {r["h"]: r["pct"] for r in share_of_total(df, ["h"], "n").collect()}
    assert shares == {"r": pytest.approx(200 / 7), "c": pytest.approx(400 / 7)}
    rates = {r["h"]: (r["n"], r["f"], r["rate"]) for r in flag_rate(df, ["h"], "x", "n", "f").collect()}
    assert rates["c"] == (4, 3, 0.75)
    totals = with_grand_total(df.filter("h IS NOT NULL"), ["h"], "h", "All", [F.count(F.lit(1)).alias("n")])
    assert {r["h"]: r["n"] for r in totals.collect()} == {"r": 2, "c": 4, "All": 6}
    wide = crosstab(df.filter("h IS NOT NULL"), ["h"], "x", [0, 1, 2]).collect()
    assert {r["h"]: (r["0"], r["1"], r["2"]) for r in wide} == {"r": (1, 1, 0), "c": (1, 3, 0)}


def test_covers_all_is_relational_division(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 1), ("c", 1), ("c", 2), ("d", 1), ("d", 3)], "k string, i int")
    universe = spark.createDataFrame([(1,), (2,), (2,)], "i int")
    got = sorted(r["k"] for r in covers_all(df, "k", F.col("i"), universe, "n").collect())
    assert got == ["a", "c"]


def test_broadcast_only_below_the_size_bound(spark):
    small = spark.createDataFrame([(1,), (2,)], "k int")
    big = spark.range(50).withColumnRenamed("id", "k")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(bounded_broadcast(small, max_rows=2))
    assert not hinted(bounded_broadcast(big, max_rows=10))
