"""Distributed statistics: correlation, exact quantiles, column summaries, histograms.

Everything here is an aggregation Spark can split: partial aggregates per
task, merged after one shuffle. Exact quantiles never sort a column in one
task: values are counted per distinct value, a bucketed running count
(:func:`tally.operators.ranking.running_sum`) gives each value its rank
range, and the wanted ranks are picked by a filter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.joins import broadcast_if, few_groups
from tally.operators.ranking import running_sum
from tally.sources.sinks import materialize


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation over rows where both are non-null.

    Null for fewer than 2 such rows or when either side is constant there.
    Built from the sample covariance and variances (Welford-style merges,
    stable at any row count) so a constant column gives null, not an error.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    vx, vy = F.var_samp(xs), F.var_samp(ys)
    return F.when((vx > 0) & (vy > 0), F.covar_samp(xs, ys) / F.sqrt(vx * vy))


def to_long(df: DataFrame, columns: Sequence[str], key: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (column, non-null value) of ``columns``, values as double."""
    cells = F.array(
        *[F.struct(F.lit(c).alias(key), F.col(c).cast("double").alias(value)) for c in columns]
    )
    return (
        df.select(F.explode(cells).alias("_c"))
        .select(f"_c.{key}", f"_c.{value}")
        .filter(F.col(value).isNotNull())
    )


def value_counts(long: DataFrame, key: str, value: str, weight: str = "_k") -> DataFrame:
    """Rows per (key, value): the one pass over the data that quantiles and moments share.

    The counts are checkpointed (a reliable write, one row per distinct
    value), so the later steps read them back instead of recomputing the scan,
    and a lost executor does not send them back to the raw data.
    """
    return materialize(long.groupBy(key, value).agg(F.count(F.lit(1)).alias(weight)))


def quantiles_from_counts(
    counts: DataFrame, key: str, value: str, weight: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per ``key``: quantiles by linear interpolation at position (n - 1) * p, from value counts.

    A running count over the sorted distinct values gives each value its
    range of zero-based positions; the wanted positions are picked by a
    filter. The running count is bucketed, so no task orders every value.
    """
    ranged = running_sum(counts, value, weight, "_upto", partition=[key]).withColumn(
        "_from", F.col("_upto") - F.col(weight)
    )
    sizes = counts.groupBy(key).agg(F.sum(weight).alias("_n"))
    ranged = ranged.join(broadcast_if(few_groups(counts, [key]), sizes), key)

    picks = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_from") <= rank) & (rank < F.col("_upto"))
            picks.append(F.max(F.when(hit, F.col(value))).alias(f"_{side}{i}"))
        picks.append(F.first(pos - F.floor(pos)).alias(f"_frac{i}"))
    picked = ranged.groupBy(key).agg(*picks)
    return picked.select(
        key,
        *[
            (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_frac{i}")).alias(name)
            for i, name in enumerate(names)
        ],
    )


def exact_quantiles(
    long: DataFrame, key: str, value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per ``key``: quantiles of ``value`` by linear interpolation at position (n - 1) * p.

    ``long`` holds non-null values. The work is a count per distinct value
    and a running count over those counts, so the cost follows the number of
    distinct values, and no task holds a whole column.
    """
    return quantiles_from_counts(value_counts(long, key, value), key, value, "_k", probs, names)


def moments_from_counts(counts: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Per ``key``: n, mean, sample std (null for n < 2), min and max from value counts.

    Two passes over the counts (the mean, then squared deviations from it),
    which stays accurate however large the values or the counts are.
    """
    first = counts.groupBy(key).agg(
        F.sum(weight).alias("n"),
        (F.sum(F.col(weight) * F.col(value)) / F.sum(weight)).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    spread = (
        counts.join(broadcast_if(few_groups(counts, [key]), first.select(key, "mean")), key)
        .groupBy(key)
        .agg(F.sum(F.col(weight) * F.pow(F.col(value) - F.col("mean"), 2)).alias("_ss"))
    )
    return first.join(spread, key).withColumn(
        "std", F.when(F.col("n") >= 2, F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    ).drop("_ss")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: n, mean, std (sample), min, p25, p50, p75, max, in the order of ``columns``.

    The table is read once, into counts per (column, value); moments and
    exact quartiles both come from those counts. A column that holds only
    nulls has n = 0 and null figures.
    """
    counts = value_counts(to_long(df, columns), "column_name", "value")
    moments = moments_from_counts(counts, "column_name", "value", "_k")
    quartiles = quantiles_from_counts(
        counts, "column_name", "value", "_k", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]
    )
    listed = F.posexplode(F.array(*[F.lit(c) for c in columns])).alias("_order", "column_name")
    return (
        df.sparkSession.range(1).select(listed)
        .join(moments.join(quartiles, "column_name"), "column_name", "left")
        .orderBy("_order")
        .select("column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "std", "min", "p25", "p50", "p75", "max")
    )


def mean_interval(df: DataFrame, keys: Sequence[str], value: str, z: float = 1.96) -> DataFrame:
    """Per ``keys``: n, mean and the normal interval mean -/+ z * s / sqrt(n) (null for n < 2)."""
    n, mean, sd = F.count(value), F.avg(value), F.stddev_samp(value)
    half = F.lit(z) * sd / F.sqrt(n)
    return df.groupBy(*keys).agg(
        n.alias("n"),
        mean.alias("mean"),
        F.when(n >= 2, mean - half).alias("ci_low"),
        F.when(n >= 2, mean + half).alias("ci_high"),
    )


def histogram_density(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``value`` with a Gaussian kernel density at each bin centre.

    Bins span [min, max]; the maximum falls in the last bin, and when all
    values are equal every value is in bin 1. Empty bins are kept. The
    density uses Scott's bandwidth ``h = s * n ** (-1/5)`` and is null when
    ``h`` is 0 or null.

    Values are first counted per distinct value; each distinct value then
    adds its weighted kernel term to every bin centre (``bins`` terms per
    distinct value, summed in one aggregation), so no pairing of rows
    happens and the cost follows the number of distinct values.
    """
    values = df.select(F.col(value).cast("double").alias("x")).filter(F.col("x").isNotNull())
    counted = materialize(values.groupBy("x").agg(F.count(F.lit(1)).alias("k")))
    n, mean = F.sum("k"), F.sum(F.col("k") * F.col("x")) / F.sum("k")
    off = counted.withColumn("_mean", counted.agg(mean).scalar())
    stats = off.agg(
        F.coalesce(n, F.lit(0)).alias("n"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.when(n >= 2, F.sqrt(F.sum(F.col("k") * F.pow(F.col("x") - F.col("_mean"), 2)) / (n - 1))).alias("s"),
    )
    # One-row statistics enter the per-value work as scalar subqueries,
    # evaluated once, so no join is needed.
    n = stats.select("n").scalar()
    lo = stats.select("lo").scalar()
    w = stats.select(((F.col("hi") - F.col("lo")) / bins).alias("w")).scalar()
    bandwidth = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    h = stats.select(F.when(bandwidth > 0, bandwidth).alias("h")).scalar()

    # Higher-order functions cannot hold subqueries, so the scalars become
    # columns first (evaluated once, then constant per row).
    framed = counted.select("x", "k", n.alias("_n"), lo.alias("_lo"), w.alias("_w"), h.alias("_h"))
    lo_c, w_c, h_c = F.col("_lo"), F.col("_w"), F.col("_h")
    bin_of = F.when(
        w_c > 0, F.least(F.floor((F.col("x") - lo_c) / w_c).cast("int") + 1, F.lit(bins))
    ).otherwise(F.lit(1))
    norm = 1.0 / math.sqrt(2.0 * math.pi)

    def kernel(i: Column) -> Column:
        centre = lo_c + (i.cast("double") - 0.5) * w_c
        u = (centre - F.col("x")) / h_c
        return F.col("k") * F.lit(norm) * F.exp(-0.5 * u * u)

    terms = framed.select(
        bin_of.alias("_own"),
        "k",
        "_n",
        "_h",
        F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(bins)), kernel)).alias("_pos", "_term"),
    )
    per_bin = terms.groupBy((F.col("_pos") + 1).alias("bin")).agg(
        F.sum(F.when(F.col("_own") == F.col("_pos") + 1, F.col("k")).otherwise(0)).alias("bookings"),
        (F.sum("_term") / (F.first("_n") * F.first("_h"))).alias("density"),
    )
    edges = stats.filter(F.col("n") > 0).select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", (F.col("hi") - F.col("lo")).alias("span")
    ).select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("span") / bins).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("span") / bins).alias("upper"),
    )
    return (
        edges.join(per_bin, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            "lower",
            "upper",
            F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
            "density",
        )
        .orderBy("bin")
    )
