"""Counting, shares, rates and reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.sources.sinks import materialize


def frequencies(df: DataFrame, cols: Sequence[str], name: str = "bookings") -> DataFrame:
    """Rows per value combination, null keys dropped (the pandas ``value_counts`` rule)."""
    return df.dropna(subset=list(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def share_of_total(
    df: DataFrame,
    keys: Sequence[str],
    count_name: str,
    pct_name: str = "pct",
    drop_null_keys: bool = True,
) -> DataFrame:
    """Rows per group and their percentage of all rows (unrounded double).

    The denominator is every input row, null keys included. The input is
    grouped once; the total comes from the materialised group counts.
    """
    groups = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)))
    total = groups.agg(F.sum(count_name)).scalar()
    if drop_null_keys:
        groups = groups.dropna(subset=list(keys))
    return groups.withColumn(pct_name, F.col(count_name) * F.lit(100.0) / total)


def flag_rate(
    df: DataFrame,
    keys: Sequence[str],
    flag: Column | str,
    count_name: str,
    flag_name: str,
    rate_name: str = "rate",
) -> DataFrame:
    """Per ``keys``: rows, the sum of a 0/1 ``flag`` and their ratio (a fraction; null for no rows)."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(f).cast("bigint").alias(flag_name),
    ).withColumn(rate_name, F.try_divide(F.col(flag_name), F.col(count_name).cast("double")))


def with_grand_total(
    df: DataFrame,
    keys: Sequence[str],
    total_key: str,
    label: str,
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate per ``keys`` and once more over ``keys[:-1]`` with ``total_key`` set to ``label``.

    ``total_key`` must be the last key. One ``rollup`` pass.
    """
    out = df.rollup(*keys).agg(*aggs, F.grouping_id(*keys).alias("_gid"))
    # grouping id 0: every key set; 1: only the last key rolled up. Higher ids
    # are totals over the leading keys, which are not wanted.
    return (
        out.filter(F.col("_gid") <= 1)
        .withColumn(
            total_key,
            F.when(F.col("_gid") == 1, F.lit(label)).otherwise(F.col(total_key)),
        )
        .drop("_gid")
    )


def penetration_units(ev: Column | str, total: Column | str) -> Column:
    """100 x sum(ev) / sum(total) truncated to 2 decimals, in hundredths of a percent.

    Nulls are ignored in both sums; null for a zero or null denominator. Use
    inside an aggregation.
    """
    from tally.functions.numeric import trunc_ratio_units

    return trunc_ratio_units(F.sum(ev), F.sum(total), places=4)


def growth_rate(last: Column, first: Column, span: Column) -> Column:
    """(last / first) ^ (1 / span) - 1, null for a zero span or an undefined result."""
    ratio = F.try_divide(last.cast("double"), first.cast("double"))
    value = F.pow(ratio, F.try_divide(F.lit(1.0), span.cast("double"))) - 1
    return F.when((span != 0) & ~F.isnan(value), value)


def crosstab(
    df: DataFrame,
    rows: Sequence[str],
    col: str,
    values: Sequence[str],
    fill_zero: bool = True,
) -> DataFrame:
    """Long to wide counts: one column per listed value of ``col``.

    The value list is passed to ``pivot`` so Spark does not run an extra job
    to discover it; values outside the list are not shown.
    """
    wide = df.groupBy(*rows).pivot(col, list(values)).count()
    if fill_zero:
        wide = wide.fillna(0, subset=[str(v) for v in values])
    return wide


def to_long(
    df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str, value: str
) -> DataFrame:
    """Wide to long, one row per (id, value column), zero cells kept."""
    return df.unpivot(list(ids), list(values), name, value)


def covers_all(
    df: DataFrame, key: str, item: Column, universe: DataFrame, name: str
) -> DataFrame:
    """Keys that have every non-null value of ``universe``'s only column among their ``item``, with how many those are.

    Relational division by counting: items outside the universe do not count.
    """
    wanted = universe.select(F.col(universe.columns[0]).alias("_item")).distinct()
    target = wanted.agg(F.count("_item")).scalar()
    return (
        df.select(key, item.alias("_item"))
        .join(wanted, "_item", "left_semi")
        .groupBy(key)
        .agg(F.count_distinct("_item").alias(name))
        .filter(F.col(name) == target)
    )
