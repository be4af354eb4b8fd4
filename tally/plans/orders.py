"""What invoice lines of both retail sheets tell together: returns and their purchases, items bought together, revenue.

The two yearly sheets hold the same lines for one week. Analyses that ask
whether something happened read distinct facts, which repeated lines do not
change; revenue counts amounts, so it first merges the sheets into one table
in which every line occurs as often as in the sheet that has it more often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.joins import latest_before
from tally.operators.ranking import top_k_per_group
from tally.plans.retail import COLUMNS, COMBINED_SQL, SHEETS, combined
from tally.sources.sinks import output_root, write_table
from tally.sources.tables import read_table

#: Items of one invoice that one task pairs with each other.
BASKET_PART = 256


def return_matching(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, item and return invoice: the latest purchase of that item until then, and the days in between.

    A return without such a purchase stays, with nulls. Lines without a
    customer cannot be traced and are left out. Of purchases at one instant
    the smallest invoice is named.
    """
    lines = combined(spark, root).where("customer_id is not null")
    returns = lines.where("quantity < 0").groupBy("customer_id", "stock_code", F.col("invoice").alias("return_invoice"))
    returns = returns.agg(F.min("invoice_date").alias("returned_at"))
    purchases = lines.where("quantity > 0").groupBy("customer_id", "stock_code", F.col("invoice_date").alias("purchased_at"))
    purchases = purchases.agg(F.min("invoice").alias("purchase_invoice"))
    found = latest_before(returns, purchases, ["customer_id", "stock_code"], "returned_at", "purchased_at")
    kept = F.datediff(F.to_date("returned_at"), F.to_date("purchased_at")).alias("days_kept")
    return found.select(*returns.columns, "purchase_invoice", "purchased_at", kept)


RETURN_MATCHING_SQL = f"""
WITH lines AS (SELECT * FROM ({COMBINED_SQL}) WHERE customer_id IS NOT NULL),
returned AS (
  SELECT customer_id, stock_code, invoice AS return_invoice, min(invoice_date) AS returned_at
  FROM lines WHERE quantity < 0 GROUP BY ALL
),
matched AS (
  SELECT r.*, (SELECT max(p.invoice_date) FROM lines p WHERE p.quantity > 0 AND p.customer_id = r.customer_id
               AND p.stock_code = r.stock_code AND p.invoice_date <= r.returned_at) AS purchased_at
  FROM returned r
)
SELECT customer_id, stock_code, return_invoice, returned_at,
       (SELECT min(p.invoice) FROM lines p WHERE p.quantity > 0 AND p.customer_id = m.customer_id
        AND p.stock_code = m.stock_code AND p.invoice_date = m.purchased_at) AS purchase_invoice,
       purchased_at, CAST(date_diff('day', CAST(purchased_at AS DATE), CAST(returned_at AS DATE)) AS INTEGER) AS days_kept
FROM matched m
"""


def basket_items(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """One row for each ``basket``, with its different items in order as ``items``; repeated lines and null items change nothing."""
    return lines.groupBy(basket).agg(F.sort_array(F.collect_set(item)).alias("items"))


def pair_counts(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """``item``, ``partner`` and ``n``, the number of baskets that hold both, once for each pair with item < partner.

    Each item of a basket meets those after it. The items of a large basket
    are dealt over several tasks, ``BASKET_PART`` at a time. Lines without a
    basket have no pairs.
    """
    size = F.size("items")
    starts = F.when(F.col(basket).isNotNull() & (size > 1), F.sequence(F.lit(1), size, F.lit(BASKET_PART)))
    parts = basket_items(lines, basket, item).select(basket, "items", F.explode(starts).alias("_start"))
    parts = parts.select(basket, "_start", F.slice("items", F.col("_start"), size).alias("_rest")).repartition(basket, "_start")
    own = parts.select("_rest", F.posexplode(F.slice("_rest", 1, BASKET_PART)).alias("_place", item))
    pairs = own.select(item, F.explode(F.slice("_rest", F.col("_place") + 2, F.size("_rest"))).alias("partner"))
    return pairs.groupBy(item, "partner").agg(F.count("*").alias("n"))


def bought_together(spark: SparkSession, root: str, partners: int = 5) -> DataFrame:
    """Per item the ``partners`` other items that share most invoices with it, and their share of its invoices."""
    lines = combined(spark, root).where("quantity > 0")
    pairs = pair_counts(lines, "invoice", "stock_code")
    ways = F.array(*(F.struct(F.col(a).alias("stock_code"), F.col(b).alias("partner")) for a, b in (("stock_code", "partner"), ("partner", "stock_code"))))
    both = pairs.select(F.explode(ways).alias("way"), F.col("n").alias("baskets")).select("way.*", "baskets")
    best = top_k_per_group(both, ["stock_code"], [F.desc("baskets"), F.col("partner")], partners, "position", keep_ties=False)
    items = basket_items(lines, "invoice", "stock_code").select(F.explode("items").alias("stock_code"))
    own = items.groupBy("stock_code").agg(F.count("*").alias("_invoices"))
    share = (F.col("baskets") / F.col("_invoices")).alias("share")
    return best.join(own, "stock_code").select("stock_code", "position", "partner", "baskets", share)


BOUGHT_TOGETHER_SQL = f"""
WITH baskets AS (SELECT DISTINCT invoice, stock_code FROM ({COMBINED_SQL}) WHERE quantity > 0),
pairs AS (
  SELECT a.stock_code, b.stock_code AS partner, count(*) AS baskets
  FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY baskets DESC, partner) AS position FROM pairs)
SELECT stock_code, CAST(position AS INTEGER) AS position, partner, baskets,
       baskets / (SELECT count(*) FROM baskets b WHERE b.stock_code = r.stock_code) AS share
FROM ranked r WHERE position <= 5
"""


def merge_sheets(first: DataFrame, second: DataFrame) -> DataFrame:
    """Distinct rows of both tables with ``copies``, the larger of the numbers of times that either holds them."""
    sides = first.withColumn("_side", F.lit(0)).unionByName(second.withColumn("_side", F.lit(1)))
    copies = F.greatest(F.count_if(F.col("_side") == 0), F.count_if(F.col("_side") == 1))
    return sides.groupBy(*first.columns).agg(copies.alias("copies"))


def net_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales value, returned value and their sum per month and country, over the merged sheets.

    The merged lines are written to ``merged_lines`` under ``out`` (default: a
    new run folder in the session's shared checkpoint folder), one row per
    distinct line with the number of its ``copies``.
    """
    sheets = [read_table(spark, root, sheet).select(*COLUMNS) for sheet in SHEETS]
    lines = write_table(merge_sheets(*sheets), f"{output_root(spark, out)}/merged_lines")
    value = F.col("quantity") * F.col("price") * F.col("copies")
    parts = [
        F.coalesce(F.sum(F.when(wanted, value)), F.lit(0.0)).alias(name)
        for name, wanted in (("sales_value", F.col("quantity") > 0), ("returns_value", F.col("quantity") < 0))
    ]
    months = lines.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "country").agg(*parts)
    return months.withColumn("net_revenue", F.col("sales_value") + F.col("returns_value"))


_LINES = ", ".join(COLUMNS)

NET_REVENUE_SQL = f"""
WITH numbered AS (
  SELECT {_LINES}, row_number() OVER (PARTITION BY {_LINES}) AS copy FROM {SHEETS[0]}
  UNION
  SELECT {_LINES}, row_number() OVER (PARTITION BY {_LINES}) AS copy FROM {SHEETS[1]}
)
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month, country,
       coalesce(sum(quantity * price) FILTER (WHERE quantity > 0), 0) AS sales_value,
       coalesce(sum(quantity * price) FILTER (WHERE quantity < 0), 0) AS returns_value,
       coalesce(sum(quantity * price) FILTER (WHERE quantity > 0), 0)
       + coalesce(sum(quantity * price) FILTER (WHERE quantity < 0), 0) AS net_revenue
FROM numbered GROUP BY 1, 2, 3
"""
