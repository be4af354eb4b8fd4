"""Data-quality operators: key audits, profiles, null counts, repeats, cleaning steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null or occur more than once, with ``n`` rows each.

    All rows with a null in any key column form one group per null pattern.
    Partial aggregation counts on the map side first, so a hot key costs no
    more shuffle than any other.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.max(null_key).alias("_null_key"))
        .filter((F.col("n") > 1) | F.col("_null_key"))
        .drop("_null_key")
    )


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null child key values absent from ``parent``, with ``n`` child rows each.

    Counts per key before the anti join, so the join sees one row per key.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counts = child.filter(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(parent.select(*keys).distinct(), list(keys), "left_anti")


def drop_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is unknown stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with a constant of that column's type."""
    return df.fillna(dict(defaults))


def recode(df: DataFrame, column: str, mapping: Mapping[object, object]) -> DataFrame:
    """Replace whole values of ``column`` exactly (case- and space-sensitive).

    A ``None`` key maps nulls as well.
    """
    c = F.col(column)
    expr = None
    for old, new in mapping.items():
        cond = c.isNull() if old is None else (c == F.lit(old))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(new))
    if expr is None:
        return df
    return df.withColumn(column, expr.otherwise(c))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``duplicate_rows``, the rows beyond the first of each identical set.

    Nulls compare equal. One aggregation over all columns; equal rows meet
    in partial aggregates before the shuffle.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_k"))
        .agg(
            F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        )
    )


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_counts(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, non_null, n_rows; a single scan.

    Built as two SQL expression lists, so planning costs a couple of calls
    into the JVM however many columns the table has.
    """
    fields = df.schema.fields
    counts = ["count(1) AS n_rows"] + [f"count(`{f.name.replace('`', '``')}`) AS _nn{i}" for i, f in enumerate(fields)]
    cells = ", ".join(
        f"named_struct('position', {i}, 'column_name', {_sql_text(f.name)}, "
        f"'data_type', {_sql_text(f.dataType.simpleString())}, 'non_null', _nn{i})"
        for i, f in enumerate(fields)
    )
    return df.selectExpr(*counts).selectExpr(
        f"inline(array({cells}))", "n_rows"
    ).select("position", "column_name", "data_type", "non_null", "n_rows")


def profile(df: DataFrame) -> DataFrame:
    """Shape and per-column summary: column_name, data_type, non_null, n_rows, n_columns."""
    return _column_counts(df).select(
        "column_name",
        "data_type",
        "non_null",
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column: column_name, nulls (every column, zeros included)."""
    return _column_counts(df).select(
        "column_name", (F.col("n_rows") - F.col("non_null")).alias("nulls")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """column_name, data_type, n_rows, non_null and nulls per column, in column order."""
    return _column_counts(df).select(
        "position",
        "column_name",
        "data_type",
        "n_rows",
        "non_null",
        (F.col("n_rows") - F.col("non_null")).alias("nulls"),
    )
