"""Data-quality monitoring across every domain table: column profiles and repeated rows.

Each table is summarised by one aggregation (all column counts in a single
pass, or a full-row group for repeats) and the per-table results, a few rows
each, are appended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.quality import column_profile, duplicate_count
from tally.sources.schemas import DECLARED
from tally.sources.tables import DOMAIN_TABLES, read_table


def table_column_profile(spark: SparkSession, root: str, tables: tuple[str, ...] = DOMAIN_TABLES) -> DataFrame:
    """Per (table, column): type as read, row count, non-null and null counts."""
    parts = [
        column_profile(read_table(spark, root, t)).select(
            F.lit(t).alias("table_name"), "position", "column_name", "data_type", "n_rows", "non_null", "nulls"
        )
        for t in tables
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .orderBy(F.array_position(F.array(*[F.lit(t) for t in tables]), F.col("table_name")), "position")
        .drop("position")
    )


def _profile_sql() -> str:
    parts = []
    for t in DOMAIN_TABLES:
        for f in DECLARED[t].fields:
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                f"count(*) AS n_rows, count({f.name}) AS non_null, count(*) - count({f.name}) AS nulls FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_COLUMN_PROFILE_SQL = _profile_sql()


def table_duplicate_rows(spark: SparkSession, root: str, tables: tuple[str, ...] = DOMAIN_TABLES) -> DataFrame:
    """Per table: rows and rows beyond the first of each set of equal rows (nulls equal)."""
    parts = [
        duplicate_count(read_table(spark, root, t)).select(F.lit(t).alias("table_name"), "n_rows", "duplicate_rows")
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


TABLE_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in DOMAIN_TABLES
)


# Columns whose values name something, so two spellings of one name split a report; tables of one name are read together.
NAMES = (
    ("card_customers", "city", ("card_customers",)),
    ("sales_by_makers", "maker_name", ("sales_by_makers",)),
    ("sales_by_state", "state", ("sales_by_state",)),
    ("retail_combined", "description", ("retail_sheet_2009_2010", "retail_sheet_2010_2011")),
)


def spelling_groups(df: DataFrame, keys: list[str], spelling: str, n: str) -> DataFrame:
    """Spellings that differ only by case or outer spaces from another one, each with the ``preferred`` one.

    ``df`` holds one row per ``keys`` and ``spelling`` with its number of rows
    ``n``. The most frequent spelling is preferred, or else the first in order.
    """
    same = [*keys, "_name"]
    named = df.where(F.col(spelling).isNotNull()).withColumn("_name", F.lower(F.trim(spelling)))
    best = named.groupBy(*same).agg(
        F.count("*").alias("_spellings"), F.min_by(spelling, F.struct((-F.col(n)).alias("n"), spelling)).alias("preferred")
    )
    return named.join(best.where("_spellings > 1"), same).select(*keys, spelling, "preferred", n)


def table_spelling_groups(
    spark: SparkSession, root: str, names: tuple[tuple[str, str, tuple[str, ...]], ...] = NAMES
) -> DataFrame:
    """Names that differ only by case or outer spaces, per table and column, with the spelling to use instead."""
    values = [
        read_table(spark, root, table).select(
            F.lit(label).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("spelling")
        )
        for label, column, tables in names
        for table in tables
    ]
    counts = reduce(DataFrame.unionByName, values).groupBy("table_name", "column_name", "spelling").agg(F.count("*").alias("n"))
    return spelling_groups(counts, ["table_name", "column_name"], "spelling", "n")


_SPELLINGS = "\n  UNION ALL ".join(
    f"SELECT '{label}' AS table_name, '{column}' AS column_name, {column} AS spelling FROM {table}"
    for label, column, tables in NAMES
    for table in tables
)

TABLE_SPELLING_GROUPS_SQL = f"""
WITH counts AS (
  SELECT table_name, column_name, spelling, count(*) AS n, lower(trim(spelling, ' ')) AS name
  FROM ({_SPELLINGS}) WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, spelling,
       first_value(spelling) OVER (PARTITION BY table_name, column_name, name ORDER BY n DESC, spelling) AS preferred, n
FROM counts QUALIFY count(*) OVER (PARTITION BY table_name, column_name, name) > 1
"""
