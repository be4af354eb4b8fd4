"""Ranking, top-k, leaders, running sums and Pareto cuts.

Windows here are always partitioned by a grouping key over an aggregate, or
bucketed (``running_sum``), so no window moves a whole fact table into one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.joins import bounded_broadcast, broadcast_if, few_groups


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Exactly ``k`` rows (fewer if fewer exist) by a total order.

    Callers end ``order`` with tie-breaks on the remaining output columns so
    the cut is deterministic. Planned as a per-partition top-k followed by a
    merge of ``k`` rows per partition, not a full sort.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
    keep_ties: bool = True,
) -> DataFrame:
    """Rows whose rank within ``partition`` is at most ``k``.

    With ``keep_ties`` ties share a rank and may give more than ``k`` rows;
    otherwise ``row_number`` cuts them (``order`` should then be total).
    Spark plans the filter on the rank as a group limit before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    fn = F.rank() if keep_ties else F.row_number()
    return df.withColumn(name, fn.over(w)).filter(F.col(name) <= k)


def top_and_bottom(
    df: DataFrame,
    top_order: Sequence[Column],
    bottom_order: Sequence[Column],
    k: int,
    label_col: str,
    top_label: str,
    bottom_label: str,
) -> DataFrame:
    """The ``k`` best and ``k`` worst rows, labelled; a row can be in both."""
    top = top_k(df, top_order, k).withColumn(label_col, F.lit(top_label))
    bottom = top_k(df, bottom_order, k).withColumn(label_col, F.lit(bottom_label))
    return top.unionByName(bottom)


def leader(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    measure: str,
) -> Column:
    """Aggregate expression: the (label, measure) struct of the row with the largest measure.

    Ties go to the smallest label, non-null labels before null. Use inside
    ``groupBy(keys).agg``.
    """
    ordering = F.struct(
        (-F.col(measure)).alias("m"),
        F.col(label).isNull().alias("n"),
        F.col(label).alias("l"),
    )
    return F.min_by(F.struct(F.col(label).alias("label"), F.col(measure).alias("value")), ordering)


def running_sum(
    df: DataFrame,
    order_col: str,
    weight_col: str,
    out_col: str,
    partition: Sequence[str] = (),
    descending: bool = False,
    buckets: int = 256,
    accuracy: int = 10000,
) -> DataFrame:
    """Cumulative sum of ``weight_col`` in ``order_col`` order; tied rows share one value.

    ``out_col`` is the sum of the weights of every row (within ``partition``)
    whose order value is at or before this row's. Rows with a null order value
    must be removed first.

    Distributed in three steps, so no task sees more than one bucket:
    approximate quantiles cut the order values into ``buckets`` ranges (equal
    values always share a range); a small table of per-bucket totals gives
    each bucket its offset; a window within each bucket adds the rest. The
    cut points only affect balance, never the answer. Cut points and offsets
    are broadcast while ``partition`` has few distinct values (for example one
    per column being ranked), and joined by Spark's own plan beyond.

    Equal values share a bucket, so callers whose values repeat heavily pass
    one row per distinct value with its summed weight (as :func:`pareto` and
    the quantile operators do); then no bucket grows with a hot value.
    """
    parts = list(partition)
    key = -F.col(order_col) if descending else F.col(order_col)
    keyed = df.withColumn("_key", key)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = keyed.groupBy(*parts).agg(F.percentile_approx("_key", probs, accuracy).alias("_cuts"))
    small = few_groups(df, parts)
    if parts:
        keyed = keyed.join(broadcast_if(small, cuts), parts)
    else:
        keyed = keyed.withColumn("_cuts", cuts.select("_cuts").scalar())
    keyed = keyed.withColumn(
        "_bucket", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("_key")))
    ).drop("_cuts")

    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*parts, "_bucket")
        .agg(F.sum(weight_col).alias("_bucket_sum"))
        .withColumn("_offset", F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)))
        .drop("_bucket_sum")
    )
    within = (
        Window.partitionBy(*parts, "_bucket")
        .orderBy("_key")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        keyed.join(broadcast_if(small, offsets), [*parts, "_bucket"])
        .withColumn(out_col, F.sum(weight_col).over(within) + F.col("_offset"))
        .drop("_key", "_bucket", "_offset")
    )


def pareto(
    totals: DataFrame,
    value_col: str,
    cumulative_col: str = "cumulative",
    share_col: str = "cumulative_share_units",
    at_most: int | None = None,
) -> DataFrame:
    """Attach the cumulative total of all values at or above each row's, and its share.

    Rows with a null ``value_col`` are dropped. Tied values share one
    cumulative total. The running sum runs over distinct values (with their
    summed weight), so a value shared by many rows is one row there; rows
    get it back through an equi-join on the value, broadcast when the number
    of distinct values is within the broadcast bound. The totals and the
    cumulative table are read by several steps, so they are materialised once
    (see :func:`tally.sources.sinks.materialize`). ``share_col`` is the
    percentage of the grand total in hundredths, rounded half away from zero.
    With ``at_most``, values with a larger share are cut before rows join.
    """
    from tally.functions.numeric import round_ratio_units
    from tally.sources.sinks import materialize

    valued = materialize(totals.filter(F.col(value_col).isNotNull()))
    distinct_values = valued.groupBy(value_col).agg(F.sum(value_col).alias("_weight"))
    # The grand total enters once as a column; referencing the subquery
    # inside the rounding expression would plan it once per reference.
    cumulative = (
        running_sum(distinct_values, value_col, "_weight", cumulative_col, descending=True)
        .withColumn("_grand", valued.agg(F.sum(value_col)).scalar())
        .withColumn(share_col, round_ratio_units(F.col(cumulative_col) * 100, F.col("_grand")))
        .drop("_weight", "_grand")
    )
    if at_most is not None:
        cumulative = cumulative.filter(F.col(share_col) <= at_most)
    # One row per distinct value: broadcast when its size allows, so a value
    # shared by a large share of the rows is never a hot key of a shuffled join.
    return valued.join(bounded_broadcast(materialize(cumulative)), value_col)
