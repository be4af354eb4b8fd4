"""Scanning the input tables.

Every input is one Parquet dataset per table under a root folder:
``<root>/<name>.parquet``. Reads are lazy, so the filters and column choices
of each analysis reach the Parquet scan (pushed filters, pruned columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The ten raw tables of the five business domains.
DOMAIN_TABLES = (
    "card_customers",
    "card_spends",
    "athlete_events",
    "athlete_events_noc_regions",
    "dim_date",
    "sales_by_makers",
    "sales_by_state",
    "hotel_bookings",
    "retail_sheet_2009_2010",
    "retail_sheet_2010_2011",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Whole table ``name`` under ``root`` as a lazy DataFrame."""
    return spark.read.parquet(table_path(root, name))
