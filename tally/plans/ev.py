"""Electric-vehicle sales: maker rankings, state penetration, growth and seasonality.

Inputs are ``sales_by_makers`` and ``sales_by_state`` (monthly filings; many
rows per key that add up) and ``dim_date``, a fiscal calendar with one row
per month start. Fiscal analyses join filings to the calendar on the exact
date, so mid-month and out-of-calendar filings drop out; calendar-year
analyses filter on the date itself.

The calendar is small by construction (one row per month) and is broadcast
after a size check, so the join never shuffles the filings. Every analysis
aggregates the filings in one shuffle keyed by what it reports (maker, state,
quarter, ...); partial aggregation before that shuffle absorbs the dozen
large makers. Windows and top-k cuts run only over those aggregates.

For chosen fiscal years the filings scan also carries the first and last date
that the calendar gives those years, so Parquet row groups outside are skipped.

Analyses named ``..._as_reported`` keep the original report's arithmetic
(growth from single filings, pooled calendar years); their plain-named
siblings compute the figure the report meant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numeric import as_percent, trunc_ratio_units, units_to_double
from tally.operators.joins import bounded_broadcast
from tally.operators.metrics import growth_rate, penetration_units
from tally.operators.quality import orphans
from tally.operators.ranking import top_and_bottom, top_k, top_k_per_group
from tally.plans.sqltext import trunc_units
from tally.sources.conform import conform
from tally.sources.schemas import DIM_DATE, SALES_BY_MAKERS, SALES_BY_STATE
from tally.sources.sinks import output_root, write_table
from tally.sources.tables import read_table

MAKERS_TABLE = "sales_by_makers"
STATES_TABLE = "sales_by_state"
CALENDAR_TABLE = "dim_date"

TWO_WHEELERS = "2-Wheelers"
FOUR_WHEELERS = "4-Wheelers"


def _makers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MAKERS_TABLE)


def _states(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STATES_TABLE)


def _calendar(spark: SparkSession, root: str) -> DataFrame:
    cal = read_table(spark, root, CALENDAR_TABLE).select("date", "fiscal_year", "quarter")
    return bounded_broadcast(cal)


def _calendar_year_bounds(first: int, last: int) -> Column:
    return (F.col("date") >= F.lit(dt.date(first, 1, 1))) & (
        F.col("date") < F.lit(dt.date(last + 1, 1, 1))
    )


def _fiscal(
    spark: SparkSession, root: str, facts: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Filings with fiscal_year and quarter, joined on the exact date, restricted to ``first..last``."""
    cal = _calendar(spark, root)
    if first is not None:
        last = first if last is None else last
        cal = cal.filter(F.col("fiscal_year").between(first, last))
        begin, end = cal.agg(F.min("date")).scalar(), cal.agg(F.max("date")).scalar()
        facts = facts.filter((F.col("date") >= begin) & (F.col("date") <= end))
    return facts.join(cal, "date")


def _rate_text(units: Column) -> Column:
    """Truncated penetration in hundredths of a percent as ``'7.05%'``; null stays null."""
    return as_percent(units, 2, null_as_sign=False)


# ---------------------------------------------------------------------------
# Loading and calendar audit


def load_filings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply declared schemas, attach the fiscal calendar, quarantine undated filings, write.

    Filings whose date is not a calendar month start (mid-month, or outside
    the calendar) are written to ``filings_quarantine`` with the table name
    and reason; the others go to ``maker_filings`` and ``state_filings`` with
    fiscal_year and quarter. Repeated rows, nulls, case and spacing are kept.
    Values that do not fit the declared types are listed, with the row's keys
    as delivered, in ``maker_filings_rejects`` and ``state_filings_rejects``.
    Returns the written state filings.
    """
    base = output_root(spark, out)
    cal = conform(read_table(spark, root, CALENDAR_TABLE), DIM_DATE).data
    cal = write_table(cal, f"{base}/calendar")
    small_cal = bounded_broadcast(cal.select("date", "fiscal_year", "quarter"))

    quarantined = []
    written = {}
    for table, schema, name, keys in (
        (MAKERS_TABLE, SALES_BY_MAKERS, "maker_filings", ("date", "vehicle_category", "maker_name")),
        (STATES_TABLE, SALES_BY_STATE, "state_filings", ("date", "vehicle_category", "state")),
    ):
        rows = conform(read_table(spark, root, table), schema, report_keys=keys)
        write_table(rows.rejects, f"{base}/{name}_rejects")
        dated = rows.data.join(small_cal, "date", "left").withColumn("_dated", F.col("fiscal_year").isNotNull())
        written[name] = write_table(dated.filter("_dated").drop("_dated"), f"{base}/{name}")
        quarantined.append(
            dated.filter(~F.col("_dated"))
            .select(
                F.lit(table).alias("table_name"),
                F.to_json(F.struct(*[F.col(f.name) for f in schema.fields])).alias("row"),
                F.when(F.col("date").isNull(), F.lit("date missing"))
                .otherwise(F.lit("date not in calendar"))
                .alias("reason"),
            )
        )
    write_table(quarantined[0].unionByName(quarantined[1]), f"{base}/filings_quarantine")
    return written["state_filings"]


LOAD_FILINGS_SQL = """
SELECT s.date, s.state, s.vehicle_category, s.electric_vehicles_sold, s.total_vehicles_sold,
       d.fiscal_year, d.quarter
FROM sales_by_state s JOIN dim_date d ON s.date = d.date
"""


def calendar_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Per filings table and date: filings whose non-null date has no calendar row."""
    cal = _calendar(spark, root).select("date")
    parts = [
        orphans(read_table(spark, root, t).select("date"), cal, ["date"]).select(
            F.lit(t).alias("table_name"), "date", "n"
        )
        for t in (MAKERS_TABLE, STATES_TABLE)
    ]
    return parts[0].unionByName(parts[1])


CALENDAR_ORPHANS_SQL = """
SELECT 'sales_by_makers' AS table_name, date, count(*) AS n FROM sales_by_makers
WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM dim_date) GROUP BY date
UNION ALL
SELECT 'sales_by_state' AS table_name, date, count(*) AS n FROM sales_by_state
WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM dim_date) GROUP BY date
"""


# ---------------------------------------------------------------------------
# Makers


def top_bottom_makers(
    spark: SparkSession, root: str, fiscal_year: int, category: str = TWO_WHEELERS, k: int = 3
) -> DataFrame:
    """The ``k`` largest and ``k`` smallest makers by total sales in one fiscal year."""
    filings = _makers(spark, root).filter(F.col("vehicle_category") == category)
    totals = (
        _fiscal(spark, root, filings, fiscal_year)
        .groupBy("maker_name")
        .agg(F.sum("sales_count").alias("total_sales"))
        .select("maker_name", F.lit(fiscal_year).alias("fiscal_year"), "total_sales")
    )
    name = F.col("maker_name").asc_nulls_last()
    return top_and_bottom(
        totals,
        [F.col("total_sales").desc_nulls_first(), name],
        [F.col("total_sales").asc_nulls_last(), name],
        k,
        "category",
        f"Top {k}",
        f"Bottom {k}",
    )


def top_bottom_makers_fy2023(spark: SparkSession, root: str) -> DataFrame:
    """Top and bottom three two-wheeler makers of fiscal 2023."""
    return top_bottom_makers(spark, root, 2023)


def top_bottom_makers_fy2024(spark: SparkSession, root: str) -> DataFrame:
    """Top and bottom three two-wheeler makers of fiscal 2024."""
    return top_bottom_makers(spark, root, 2024)


def _top_bottom_sql(year: int) -> str:
    return f"""
WITH t AS (
  SELECT m.maker_name, {year} AS fiscal_year, sum(m.sales_count) AS total_sales
  FROM sales_by_makers m JOIN dim_date d ON m.date = d.date
  WHERE m.vehicle_category = '2-Wheelers' AND d.fiscal_year = {year}
  GROUP BY m.maker_name
)
(SELECT *, 'Top 3' AS category FROM t ORDER BY total_sales DESC NULLS FIRST, maker_name LIMIT 3)
UNION ALL
(SELECT *, 'Bottom 3' AS category FROM t ORDER BY total_sales ASC NULLS LAST, maker_name LIMIT 3)
"""


TOP_BOTTOM_MAKERS_FY2023_SQL = _top_bottom_sql(2023)
TOP_BOTTOM_MAKERS_FY2024_SQL = _top_bottom_sql(2024)


def quarterly_top_makers(
    spark: SparkSession, root: str, first: int = 2022, last: int = 2024, k: int = 5
) -> DataFrame:
    """Four-wheeler makers ranked by sales volume within each fiscal quarter; rank at most ``k``."""
    filings = _makers(spark, root).filter(F.col("vehicle_category") == FOUR_WHEELERS)
    volume = (
        _fiscal(spark, root, filings, first, last)
        .groupBy("maker_name", "fiscal_year", "quarter")
        .agg(F.sum("sales_count").alias("sales_volume"))
    )
    return (
        top_k_per_group(volume, ["fiscal_year", "quarter"], [F.col("sales_volume").desc_nulls_first()], k)
        .select("maker_name", "quarter", "fiscal_year", "sales_volume")
        .orderBy("quarter", "fiscal_year", F.col("sales_volume").desc_nulls_first(), "maker_name")
    )


QUARTERLY_TOP_MAKERS_SQL = """
WITH v AS (
  SELECT m.maker_name, d.fiscal_year, d.quarter, sum(m.sales_count) AS sales_volume
  FROM sales_by_makers m JOIN dim_date d ON m.date = d.date
  WHERE m.vehicle_category = '4-Wheelers' AND d.fiscal_year BETWEEN 2022 AND 2024
  GROUP BY m.maker_name, d.fiscal_year, d.quarter
), r AS (
  SELECT *, rank() OVER (PARTITION BY fiscal_year, quarter ORDER BY sales_volume DESC NULLS FIRST) AS rk FROM v
)
SELECT maker_name, quarter, fiscal_year, sales_volume FROM r WHERE rk <= 5
"""


def _r2(value: Column) -> Column:
    """Round half away from zero to two decimals."""
    return F.round(value, 2)


def maker_cagr_as_reported(
    spark: SparkSession, root: str, first: int = 2022, last: int = 2024, k: int = 5
) -> DataFrame:
    """Growth from the largest and smallest single filing of each four-wheeler maker; lowest ``k``.

    The original report divides the maker's largest single monthly filing by
    its smallest and spreads that over the span of fiscal years seen.
    """
    filings = _makers(spark, root).filter(
        (F.col("vehicle_category") == FOUR_WHEELERS)
        & F.col("sales_count").isNotNull()
        & (F.col("sales_count") != 0)
    )
    per_maker = (
        _fiscal(spark, root, filings, first, last)
        .groupBy("maker_name")
        .agg(
            F.max("sales_count").alias("_hi"),
            F.min("sales_count").alias("_lo"),
            (F.max("fiscal_year") - F.min("fiscal_year")).alias("_span"),
        )
        .select("maker_name", _r2(growth_rate(F.col("_hi"), F.col("_lo"), F.col("_span"))).alias("cagr"))
    )
    return top_k(per_maker, [F.col("cagr").asc_nulls_last(), F.col("maker_name").asc_nulls_last()], k)


def _cagr_sql(value: str) -> str:
    return f"CASE WHEN isnan({value}) THEN NULL ELSE round({value}, 2) END"


MAKER_CAGR_AS_REPORTED_SQL = f"""
WITH g AS (
  SELECT m.maker_name, max(m.sales_count) AS hi, min(m.sales_count) AS lo,
         max(d.fiscal_year) - min(d.fiscal_year) AS span
  FROM sales_by_makers m JOIN dim_date d ON m.date = d.date
  WHERE m.vehicle_category = '4-Wheelers' AND d.fiscal_year BETWEEN 2022 AND 2024
    AND m.sales_count IS NOT NULL AND m.sales_count <> 0
  GROUP BY m.maker_name
), c AS (
  SELECT maker_name,
         CASE WHEN span = 0 THEN NULL
              ELSE {_cagr_sql("pow(CAST(hi AS DOUBLE) / lo, 1.0 / span) - 1")} END AS cagr
  FROM g
)
SELECT maker_name, cagr FROM c ORDER BY cagr ASC NULLS LAST, maker_name LIMIT 5
"""


def _first_last_growth(yearly: DataFrame, key: str, total: str) -> DataFrame:
    """Per ``key``: growth between the totals of its earliest and latest fiscal year.

    ``yearly`` has one row per (key, fiscal_year). Columns: key, cagr (null
    when the span is 0 or the first total is not positive), _span, _first.
    """
    return (
        yearly.groupBy(key)
        .agg(
            F.min_by(total, "fiscal_year").alias("_first"),
            F.max_by(total, "fiscal_year").alias("_last"),
            (F.max("fiscal_year") - F.min("fiscal_year")).alias("_span"),
        )
        .withColumn(
            "cagr",
            F.when(
                (F.col("_span") > 0) & (F.col("_first") > 0),
                _r2(growth_rate(F.col("_last"), F.col("_first"), F.col("_span"))),
            ),
        )
    )


def maker_cagr(
    spark: SparkSession, root: str, first: int = 2022, last: int = 2024, k: int = 5
) -> DataFrame:
    """Compound annual growth of four-wheeler maker totals, first to last fiscal year; highest ``k``."""
    filings = _makers(spark, root).filter(F.col("vehicle_category") == FOUR_WHEELERS)
    yearly = (
        _fiscal(spark, root, filings, first, last)
        .groupBy("maker_name", "fiscal_year")
        .agg(F.sum("sales_count").alias("_total"))
    )
    growth = _first_last_growth(yearly, "maker_name", "_total").select("maker_name", "cagr")
    return top_k(growth, [F.col("cagr").desc_nulls_last(), F.col("maker_name").asc_nulls_last()], k)


def _first_last_sql(table: str, key: str, value: str, where: str) -> str:
    return f"""
WITH y AS (
  SELECT t.{key}, d.fiscal_year, sum(t.{value}) AS total
  FROM {table} t JOIN dim_date d ON t.date = d.date
  WHERE d.fiscal_year BETWEEN 2022 AND 2024 {where}
  GROUP BY t.{key}, d.fiscal_year
), e AS (
  SELECT {key}, min(fiscal_year) AS fy0, max(fiscal_year) AS fy1 FROM y GROUP BY {key}
), g AS (
  SELECT e.{key}, a.total AS first_total, b.total AS last_total, e.fy1 - e.fy0 AS span
  FROM e JOIN y a ON a.{key} = e.{key} AND a.fiscal_year = e.fy0
         JOIN y b ON b.{key} = e.{key} AND b.fiscal_year = e.fy1
)
"""


MAKER_CAGR_SQL = (
    _first_last_sql("sales_by_makers", "maker_name", "sales_count", "AND t.vehicle_category = '4-Wheelers'")
    + f"""
SELECT maker_name,
       CASE WHEN span > 0 AND first_total > 0
            THEN {_cagr_sql("pow(CAST(last_total AS DOUBLE) / first_total, 1.0 / span) - 1")} END AS cagr
FROM g ORDER BY cagr DESC NULLS LAST, maker_name LIMIT 5
"""
)


# ---------------------------------------------------------------------------
# States


def top_penetration_states_as_reported(
    spark: SparkSession, root: str, year: int = 2024, k: int = 5
) -> DataFrame:
    """The ``k`` states with the highest EV share of sales in one calendar year, categories pooled."""
    rates = (
        _states(spark, root)
        .filter(_calendar_year_bounds(year, year))
        .groupBy("state")
        .agg(penetration_units("electric_vehicles_sold", "total_vehicles_sold").alias("_units"))
    )
    top = top_k(rates, [F.col("_units").desc_nulls_first(), F.col("state").asc_nulls_last()], k)
    return top.select("state", _rate_text(F.col("_units")).alias("penetration_rate"))


def _rate_units_sql(ev: str = "electric_vehicles_sold", total: str = "total_vehicles_sold") -> str:
    return trunc_units(f"sum({ev})", f"sum({total})")


def _rate_text_sql(units: str) -> str:
    return f"CASE WHEN {units} IS NULL THEN NULL ELSE printf('%.2f', CAST({units} AS DOUBLE) / 100) || '%' END"


TOP_PENETRATION_STATES_AS_REPORTED_SQL = f"""
WITH r AS (
  SELECT state, {_rate_units_sql()} AS u FROM sales_by_state
  WHERE year(date) = 2024 GROUP BY state
)
SELECT state, {_rate_text_sql("u")} AS penetration_rate FROM r
ORDER BY u DESC NULLS FIRST, state LIMIT 5
"""


def top_penetration_states(
    spark: SparkSession, root: str, fiscal_year: int = 2024, k: int = 5
) -> DataFrame:
    """Per vehicle category, the ``k`` states with the highest EV share in one fiscal year."""
    rates = (
        _fiscal(spark, root, _states(spark, root), fiscal_year)
        .groupBy("vehicle_category", "state")
        .agg(penetration_units("electric_vehicles_sold", "total_vehicles_sold").alias("_units"))
    )
    order = [F.col("_units").desc_nulls_last(), F.col("state").asc_nulls_last()]
    return (
        top_k_per_group(rates, ["vehicle_category"], order, k, "_n", keep_ties=False)
        .select("vehicle_category", "state", _rate_text(F.col("_units")).alias("penetration_rate"))
        .orderBy("vehicle_category", "_n")
    )


TOP_PENETRATION_STATES_SQL = f"""
WITH r AS (
  SELECT s.vehicle_category, s.state, {_rate_units_sql()} AS u
  FROM sales_by_state s JOIN dim_date d ON s.date = d.date
  WHERE d.fiscal_year = 2024 GROUP BY s.vehicle_category, s.state
), n AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_category ORDER BY u DESC NULLS LAST, state) AS rn FROM r
)
SELECT vehicle_category, state, {_rate_text_sql("u")} AS penetration_rate FROM n WHERE rn <= 5
"""


def penetration_all_states_as_reported(
    spark: SparkSession, root: str, first: int = 2022, last: int = 2024
) -> DataFrame:
    """EV share of every state pooled over calendar years ``first..last``, lowest first."""
    rates = (
        _states(spark, root)
        .filter(_calendar_year_bounds(first, last))
        .groupBy("state")
        .agg(penetration_units("electric_vehicles_sold", "total_vehicles_sold").alias("_units"))
    )
    return rates.orderBy(F.col("_units").asc_nulls_last(), "state").select(
        "state", _rate_text(F.col("_units")).alias("penetration_rate")
    )


PENETRATION_ALL_STATES_AS_REPORTED_SQL = f"""
SELECT state, {_rate_text_sql(_rate_units_sql())} AS penetration_rate FROM sales_by_state
WHERE year(date) BETWEEN 2022 AND 2024 GROUP BY state
"""


def penetration_decline(
    spark: SparkSession, root: str, before: int = 2022, after: int = 2024
) -> DataFrame:
    """States whose EV share in fiscal ``after`` is strictly below that in fiscal ``before``.

    Rates are compared exactly (as integer cross products), then shown
    truncated to two decimals. One aggregation per state with both years'
    sums side by side.
    """
    rows = _fiscal(spark, root, _states(spark, root), before, after).filter(
        F.col("fiscal_year").isin(before, after)
    )

    def year_sum(col: str, year: int) -> Column:
        return F.sum(F.when(F.col("fiscal_year") == year, F.col(col)))

    sums = rows.groupBy("state").agg(
        year_sum("electric_vehicles_sold", before).alias("_ev0"),
        year_sum("total_vehicles_sold", before).alias("_tot0"),
        year_sum("electric_vehicles_sold", after).alias("_ev1"),
        year_sum("total_vehicles_sold", after).alias("_tot1"),
    )
    wide = "decimal(38,0)"
    valid = (F.col("_tot0") != 0) & (F.col("_tot1") != 0) & F.col("_ev0").isNotNull() & F.col("_ev1").isNotNull()
    # ev1/tot1 < ev0/tot0 without division; the sign of the product of the
    # denominators decides the direction of the inequality.
    lhs = F.col("_ev1").cast(wide) * F.col("_tot0").cast(wide)
    rhs = F.col("_ev0").cast(wide) * F.col("_tot1").cast(wide)
    positive = (F.col("_tot0") > 0) == (F.col("_tot1") > 0)
    fell = F.when(positive, lhs < rhs).otherwise(lhs > rhs)
    return (
        sums.filter(valid & fell)
        .select(
            "state",
            units_to_double(trunc_ratio_units(F.col("_ev0"), F.col("_tot0"), 4)).alias(f"penetration_{before}"),
            units_to_double(trunc_ratio_units(F.col("_ev1"), F.col("_tot1"), 4)).alias(f"penetration_{after}"),
        )
        .orderBy("state")
    )


PENETRATION_DECLINE_SQL = f"""
WITH r AS (
  SELECT s.state, d.fiscal_year, sum(s.electric_vehicles_sold) AS ev, sum(s.total_vehicles_sold) AS tot
  FROM sales_by_state s JOIN dim_date d ON s.date = d.date
  WHERE d.fiscal_year IN (2022, 2024) GROUP BY s.state, d.fiscal_year
), w AS (
  SELECT a.state, a.ev AS ev0, a.tot AS tot0, b.ev AS ev1, b.tot AS tot1
  FROM r a JOIN r b ON a.state = b.state AND a.fiscal_year = 2022 AND b.fiscal_year = 2024
  WHERE a.tot <> 0 AND b.tot <> 0 AND a.ev IS NOT NULL AND b.ev IS NOT NULL
)
SELECT state, CAST({trunc_units("ev0", "tot0")} AS DOUBLE) / 100 AS penetration_2022,
       CAST({trunc_units("ev1", "tot1")} AS DOUBLE) / 100 AS penetration_2024
FROM w WHERE CAST(ev1 AS DOUBLE) / tot1 < CAST(ev0 AS DOUBLE) / tot0
"""


def state_comparison(
    spark: SparkSession, root: str, states: tuple[str, ...] = ("Delhi", "Karnataka"), year: int = 2024
) -> DataFrame:
    """EV sales and EV share of the named states in one calendar year, highest share first."""
    rates = (
        _states(spark, root)
        .filter(_calendar_year_bounds(year, year) & F.col("state").isin(*states))
        .groupBy("state")
        .agg(
            F.sum("electric_vehicles_sold").alias("total_electric_vehicles"),
            penetration_units("electric_vehicles_sold", "total_vehicles_sold").alias("_units"),
        )
    )
    return rates.orderBy(F.col("_units").desc_nulls_last(), "state").select(
        "state", "total_electric_vehicles", _rate_text(F.col("_units")).alias("penetration_rate")
    )


STATE_COMPARISON_SQL = f"""
SELECT state, sum(electric_vehicles_sold) AS total_electric_vehicles,
       {_rate_text_sql(_rate_units_sql())} AS penetration_rate
FROM sales_by_state WHERE year(date) = 2024 AND state IN ('Delhi', 'Karnataka') GROUP BY state
"""


def state_cagr_as_reported(
    spark: SparkSession, root: str, first: int = 2022, last: int = 2024, k: int = 10
) -> DataFrame:
    """Growth from the largest and smallest single state filing of total sales; highest ``k``.

    As in the original report: per state, the largest over the smallest
    single-filing total over the span of fiscal years seen.
    """
    filings = _states(spark, root).filter(
        F.col("total_vehicles_sold").isNotNull() & (F.col("total_vehicles_sold") != 0)
    )
    per_state = (
        _fiscal(spark, root, filings, first, last)
        .groupBy("state")
        .agg(
            F.max("total_vehicles_sold").alias("_hi"),
            F.min("total_vehicles_sold").alias("_lo"),
            (F.max("fiscal_year") - F.min("fiscal_year")).alias("_span"),
        )
        .filter((F.col("_lo") > 0) & (F.col("_span") > 0))
        .select("state", _r2(growth_rate(F.col("_hi"), F.col("_lo"), F.col("_span"))).alias("cagr"))
    )
    return top_k(per_state, [F.col("cagr").desc_nulls_last(), F.col("state").asc_nulls_last()], k)


STATE_CAGR_AS_REPORTED_SQL = f"""
WITH g AS (
  SELECT s.state, max(s.total_vehicles_sold) AS hi, min(s.total_vehicles_sold) AS lo,
         max(d.fiscal_year) - min(d.fiscal_year) AS span
  FROM sales_by_state s JOIN dim_date d ON s.date = d.date
  WHERE d.fiscal_year BETWEEN 2022 AND 2024
    AND s.total_vehicles_sold IS NOT NULL AND s.total_vehicles_sold <> 0
  GROUP BY s.state
)
SELECT state, {_cagr_sql("pow(CAST(hi AS DOUBLE) / lo, 1.0 / span) - 1")} AS cagr
FROM g WHERE lo > 0 AND span > 0 ORDER BY cagr DESC NULLS LAST, state LIMIT 10
"""


def state_cagr(
    spark: SparkSession, root: str, first: int = 2022, last: int = 2024, k: int = 10
) -> DataFrame:
    """Compound annual growth of state total sales, first to last fiscal year; highest ``k``."""
    yearly = (
        _fiscal(spark, root, _states(spark, root), first, last)
        .groupBy("state", "fiscal_year")
        .agg(F.sum("total_vehicles_sold").alias("_total"))
    )
    growth = (
        _first_last_growth(yearly, "state", "_total")
        .filter((F.col("_span") > 0) & (F.col("_first") > 0))
        .select("state", "cagr")
    )
    return top_k(growth, [F.col("cagr").desc_nulls_last(), F.col("state").asc_nulls_last()], k)


STATE_CAGR_SQL = (
    _first_last_sql("sales_by_state", "state", "total_vehicles_sold", "")
    + f"""
SELECT state, {_cagr_sql("pow(CAST(last_total AS DOUBLE) / first_total, 1.0 / span) - 1")} AS cagr
FROM g WHERE span > 0 AND first_total > 0 ORDER BY cagr DESC NULLS LAST, state LIMIT 10
"""
)


# ---------------------------------------------------------------------------
# Seasonality


def _monthly_ev(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return (
        _fiscal(spark, root, _states(spark, root), first, last)
        .groupBy("fiscal_year", F.month("date").alias("month"))
        .agg(F.sum("electric_vehicles_sold").alias("ev_sold"))
    )


def peak_month(spark: SparkSession, root: str) -> DataFrame:
    """Per fiscal year, the calendar month with the most EV sales (a null sum counts as largest)."""
    months = _monthly_ev(spark, root)
    order = [F.col("ev_sold").desc_nulls_first(), F.col("month")]
    return (
        top_k_per_group(months, ["fiscal_year"], order, 1, keep_ties=False)
        .select("fiscal_year", "month", "ev_sold", "rank")
        .orderBy("fiscal_year")
    )


PEAK_MONTH_SQL = """
WITH m AS (
  SELECT d.fiscal_year, CAST(month(s.date) AS INTEGER) AS month, sum(s.electric_vehicles_sold) AS ev_sold
  FROM sales_by_state s JOIN dim_date d ON s.date = d.date GROUP BY d.fiscal_year, month(s.date)
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY fiscal_year ORDER BY ev_sold DESC NULLS FIRST, month) AS INTEGER)
         AS rank FROM m
)
SELECT fiscal_year, month, ev_sold, rank FROM r WHERE rank = 1
"""


def peak_low_months(spark: SparkSession, root: str, first: int = 2022, last: int = 2024) -> DataFrame:
    """Per fiscal year ``first..last``: the peak and the low month of EV sales (null sums ignored)."""
    months = _monthly_ev(spark, root, first, last).filter(F.col("ev_sold").isNotNull())
    best = F.min_by(F.struct("month", "ev_sold"), F.struct((-F.col("ev_sold")).alias("m"), F.col("month")))
    worst = F.min_by(F.struct("month", "ev_sold"), F.struct(F.col("ev_sold"), F.col("month")))
    picked = months.groupBy("fiscal_year").agg(best.alias("peak"), worst.alias("low"))
    seasons = F.array(
        F.struct(F.lit("peak").alias("season"), F.col("peak").alias("m")),
        F.struct(F.lit("low").alias("season"), F.col("low").alias("m")),
    )
    return (
        picked.select("fiscal_year", F.explode(seasons).alias("s"))
        .select("fiscal_year", "s.season", F.col("s.m.month").alias("month"), F.col("s.m.ev_sold").alias("ev_sold"))
        .orderBy("fiscal_year", F.col("season").desc())
    )


PEAK_LOW_MONTHS_SQL = """
WITH m AS (
  SELECT d.fiscal_year, CAST(month(s.date) AS INTEGER) AS month, sum(s.electric_vehicles_sold) AS ev_sold
  FROM sales_by_state s JOIN dim_date d ON s.date = d.date
  WHERE d.fiscal_year BETWEEN 2022 AND 2024 GROUP BY d.fiscal_year, month(s.date)
  HAVING sum(s.electric_vehicles_sold) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY ev_sold DESC, month) AS hi,
            row_number() OVER (PARTITION BY fiscal_year ORDER BY ev_sold ASC, month) AS lo FROM m
)
SELECT fiscal_year, 'peak' AS season, month, ev_sold FROM r WHERE hi = 1
UNION ALL
SELECT fiscal_year, 'low' AS season, month, ev_sold FROM r WHERE lo = 1
"""
