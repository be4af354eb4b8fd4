"""Retail invoice lines: combining yearly sheets, cleaning, returns and top items.

The lines arrive as one table per yearly sheet (``retail_sheet_2009_2010``
and ``retail_sheet_2010_2011``); both hold the same lines for the first week
of December 2010 and both are kept, as delivered. Cleaning is row by row
(missing customers become 0, placeholder descriptions become ``Unknown`` or
``Damages``), so it never shuffles; every analysis is then a filtered count
with partial aggregation, which absorbs the customer holding a tenth of the
lines and the long descriptions alike.

A negative quantity is a return; an invoice starting with ``C`` marks a
cancellation, and other returns carry a free-text reason in the description.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import starts_with
from tally.operators.quality import column_profile, fill_missing, null_counts, profile, recode
from tally.operators.ranking import top_and_bottom, top_k
from tally.sources.conform import conform
from tally.sources.delimited import read_delimited
from tally.sources.schemas import RETAIL_LINES
from tally.sources.sinks import output_root, write_table
from tally.sources.tables import read_table
from tally.sources.workbooks import read_workbooks, rejected_cells

SHEETS = ("retail_sheet_2009_2010", "retail_sheet_2010_2011")

# Whole description values that stand for a missing or vague description,
# with their replacement; matched exactly and case-sensitively.
DESCRIPTION_FIXES = {None: "Unknown", "0": "Unknown", "?": "Unknown", "??": "Unknown", "damages?": "Damages"}

COLUMNS = [f.name for f in RETAIL_LINES.fields]


def _sheet(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name).select(*COLUMNS)


def combined(spark: SparkSession, root: str) -> DataFrame:
    """Every line of both sheets, appended by column name; nothing removed or changed."""
    first, second = (_sheet(spark, root, s) for s in SHEETS)
    return first.unionByName(second)


COMBINED_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM retail_sheet_2009_2010
UNION ALL BY NAME
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM retail_sheet_2010_2011
"""


def clean_lines(df: DataFrame) -> DataFrame:
    """Missing customer to 0 and placeholder descriptions normalised; one row out per row in."""
    return recode(fill_missing(df, {"customer_id": 0}), "description", DESCRIPTION_FIXES)


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lines of both sheets."""
    return clean_lines(combined(spark, root))


_CLEANED_CTE = f"""
WITH combined AS ({COMBINED_SQL}),
cleaned AS (
  SELECT invoice, stock_code,
         CASE WHEN description IS NULL OR description IN ('0', '?', '??') THEN 'Unknown'
              WHEN description = 'damages?' THEN 'Damages' ELSE description END AS description,
         quantity, invoice_date, price, coalesce(customer_id, 0) AS customer_id, country
  FROM combined
)
"""


def load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read both sheets in the declared schema, append, profile, clean and write the lines.

    Writes under ``out`` (default: a new run folder in the session's shared
    checkpoint folder):
    ``lines_rejects`` (values that do not fit the declared types),
    ``lines_profile`` (per column type and null counts of the combined lines)
    and ``lines_cleaned``. Returns the cleaned table.
    """
    base = output_root(spark, out)
    parts = [conform(read_table(spark, root, s), RETAIL_LINES) for s in SHEETS]
    lines = parts[0].data.unionByName(parts[1].data)
    write_table(parts[0].rejects.unionByName(parts[1].rejects), f"{base}/lines_rejects")
    write_table(column_profile(lines), f"{base}/lines_profile")
    return write_table(clean_lines(lines), f"{base}/lines_cleaned")


LOAD_SQL = _CLEANED_CTE + "SELECT * FROM cleaned"


def ingest_csv(spark: SparkSession, path: str, out: str | None = None, multi_line: bool = True) -> DataFrame:
    """Invoice lines delivered as CSV files with a header; quoted texts may hold commas, quotes and line breaks.

    Empty fields are missing values. A value that cannot be read is null in the
    lines and listed, with its file, record and column, in ``csv_rejects``
    under ``out`` (default: a new run folder in the session's shared checkpoint
    folder). Without ``multi_line`` texts hold no line breaks, and several tasks
    read a large file.
    """
    parsed = read_delimited(spark, path, RETAIL_LINES, null_tokens=("",), multi_line=multi_line)
    write_table(parsed.rejects, f"{output_root(spark, out)}/csv_rejects")
    return parsed.data


def load_workbooks(spark: SparkSession, path: str, sheets: Sequence[str], out: str | None = None) -> DataFrame:
    """Write the invoice lines of the named sheets of all workbooks, and return the cells that cannot be read.

    The lines go to ``workbook_lines`` under ``out`` (default: a new run folder
    in the session's shared checkpoint folder), with null for such cells. Each of
    these is returned with its file, sheet, row, column, text and invoice.
    """
    lines = read_workbooks(spark, path, sheets, RETAIL_LINES, rejected="rejected")
    lines = write_table(lines, f"{output_root(spark, out)}/workbook_lines")
    return rejected_cells(lines, "rejected", keep=["invoice"])


def combined_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the combined lines: type, non-null count, row count and column count."""
    return profile(combined(spark, root))


def _per_column_sql(measure: str) -> str:
    parts = "\nUNION ALL\n".join(
        f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count({f.name}) AS non_null, count(*) AS n_rows FROM combined"
        for f in RETAIL_LINES.fields
    )
    return f"WITH combined AS ({COMBINED_SQL}), c AS ({parts}) {measure}"


COMBINED_PROFILE_SQL = _per_column_sql(
    f"SELECT column_name, data_type, non_null, n_rows, CAST({len(COLUMNS)} AS INTEGER) AS n_columns FROM c"
)


def first_last_lines(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` earliest and ``n`` latest combined lines, labelled ``first`` and ``last``.

    Lines are ordered by invoice date, then by every other column, so the
    cut is the same on every run; a line can be both first and last.
    """
    lines = combined(spark, root)
    ties = [c for c in COLUMNS if c != "invoice_date"]
    ascending = [F.col("invoice_date").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties]]
    descending = [F.col("invoice_date").desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in ties]]
    both = top_and_bottom(lines, ascending, descending, n, "position", "first", "last")
    return both.select("position", *COLUMNS)


FIRST_LAST_LINES_SQL = f"""
WITH combined AS ({COMBINED_SQL})
(SELECT 'first' AS position, * FROM combined
 ORDER BY invoice_date ASC NULLS LAST, invoice ASC NULLS LAST, stock_code ASC NULLS LAST,
          description ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST,
          customer_id ASC NULLS LAST, country ASC NULLS LAST LIMIT 5)
UNION ALL
(SELECT 'last' AS position, * FROM combined
 ORDER BY invoice_date DESC NULLS LAST, invoice DESC NULLS LAST, stock_code DESC NULLS LAST,
          description DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST,
          customer_id DESC NULLS LAST, country DESC NULLS LAST LIMIT 5)
"""


def combined_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of the combined lines, most first."""
    return null_counts(combined(spark, root)).orderBy(F.desc("nulls"), "column_name")


COMBINED_NULL_COUNTS_SQL = _per_column_sql("SELECT column_name, n_rows - non_null AS nulls FROM c")


# ---------------------------------------------------------------------------
# Returns


def _is_return() -> Column:
    return F.col("quantity") < 0


def _is_cancellation() -> Column:
    return starts_with("invoice", "C")


def return_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of returned lines (negative quantity)."""
    return cleaned(spark, root).agg(F.count_if(_is_return()).alias("return_lines"))


RETURN_COUNT_SQL = _CLEANED_CTE + "SELECT count(*) FILTER (WHERE quantity < 0) AS return_lines FROM cleaned"


def _kinds(counts: DataFrame, kinds: list[str], total: str) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("lines")) for k in kinds])
    return counts.select(F.explode(rows).alias("r"), F.col(total).alias("_total")).select(
        "r.kind",
        "r.lines",
        F.when(F.col("_total") > 0, F.col("r.lines") * 100.0 / F.col("_total")).alias("pct"),
    )


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation returns, other returns, all returns and non-returns as percentages of all lines."""
    counts = cleaned(spark, root).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(_is_return() & _is_cancellation()).alias("c_return"),
        F.count_if(_is_return() & ~_is_cancellation()).alias("other_return"),
        F.count_if(_is_return()).alias("all_return"),
        F.count_if(F.col("quantity") >= 0).alias("not_return"),
    )
    return _kinds(counts, ["c_return", "other_return", "all_return", "not_return"], "_all")


_C = "coalesce(starts_with(invoice, 'C'), false)"

RETURN_RATES_SQL = _CLEANED_CTE + f"""
, k AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE quantity < 0 AND {_C}) AS c_return,
         count(*) FILTER (WHERE quantity < 0 AND NOT {_C}) AS other_return,
         count(*) FILTER (WHERE quantity < 0) AS all_return,
         count(*) FILTER (WHERE quantity >= 0) AS not_return
  FROM cleaned
)
SELECT 'c_return' AS kind, c_return AS lines, 100.0 * c_return / n AS pct FROM k
UNION ALL SELECT 'other_return', other_return, 100.0 * other_return / n FROM k
UNION ALL SELECT 'all_return', all_return, 100.0 * all_return / n FROM k
UNION ALL SELECT 'not_return', not_return, 100.0 * not_return / n FROM k
"""


def return_split(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation returns and other returns as percentages of all returns."""
    counts = cleaned(spark, root).filter(_is_return()).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(_is_cancellation()).alias("c_return"),
        F.count_if(~_is_cancellation()).alias("other_return"),
    )
    return _kinds(counts, ["c_return", "other_return"], "_all")


RETURN_SPLIT_SQL = _CLEANED_CTE + f"""
, k AS (
  SELECT count(*) AS r, count(*) FILTER (WHERE {_C}) AS c_return,
         count(*) FILTER (WHERE NOT {_C}) AS other_return
  FROM cleaned WHERE quantity < 0
)
SELECT 'c_return' AS kind, c_return AS lines, CASE WHEN r > 0 THEN 100.0 * c_return / r END AS pct FROM k
UNION ALL SELECT 'other_return', other_return, CASE WHEN r > 0 THEN 100.0 * other_return / r END FROM k
"""


def _count_lines(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))


def returns_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Returned lines per country, most first."""
    return _count_lines(cleaned(spark, root).filter(_is_return()), "country").orderBy(F.desc("lines"), "country")


RETURNS_BY_COUNTRY_SQL = _CLEANED_CTE + """
SELECT country, count(*) AS lines FROM cleaned WHERE quantity < 0 AND country IS NOT NULL GROUP BY country
"""


def _top_lines(df: DataFrame, key: str, k: int) -> DataFrame:
    return top_k(_count_lines(df, key), [F.desc("lines"), F.col(key)], k)


def _top_sql(key: str, where: str) -> str:
    return _CLEANED_CTE + f"""
SELECT {key}, count(*) AS lines FROM cleaned WHERE {where} AND {key} IS NOT NULL
GROUP BY {key} ORDER BY lines DESC, {key} LIMIT 10
"""


def top_return_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most returned lines."""
    return _top_lines(cleaned(spark, root).filter(_is_return()), "country", k)


TOP_RETURN_COUNTRIES_SQL = _top_sql("country", "quantity < 0")


def top_sales_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most sale lines (positive quantity)."""
    return _top_lines(cleaned(spark, root).filter(F.col("quantity") > 0), "country", k)


TOP_SALES_COUNTRIES_SQL = _top_sql("country", "quantity > 0")


def top_returned_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` descriptions with the most returned lines."""
    return _top_lines(cleaned(spark, root).filter(_is_return()), "description", k)


TOP_RETURNED_ITEMS_SQL = _top_sql("description", "quantity < 0")


def top_ordered_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` descriptions with the most sale lines."""
    return _top_lines(cleaned(spark, root).filter(F.col("quantity") > 0), "description", k)


TOP_ORDERED_ITEMS_SQL = _top_sql("description", "quantity > 0")


def top_return_reasons(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent descriptions on returns that are not invoice cancellations."""
    return _top_lines(cleaned(spark, root).filter(_is_return() & ~_is_cancellation()), "description", k)


TOP_RETURN_REASONS_SQL = _top_sql("description", f"quantity < 0 AND NOT {_C}")


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines and units sold per calendar month of the invoice date."""
    sales = cleaned(spark, root).filter((F.col("quantity") > 0) & F.col("invoice_date").isNotNull())
    return (
        sales.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"))
        .orderBy("year", "month")
    )


MONTHLY_SALES_SQL = _CLEANED_CTE + """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       count(*) AS lines, sum(quantity) AS units
FROM cleaned WHERE quantity > 0 AND invoice_date IS NOT NULL GROUP BY 1, 2
"""
