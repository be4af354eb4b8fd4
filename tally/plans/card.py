"""Card spending: customer demographics, income utilization, spend rankings, Pareto.

Inputs are ``card_customers`` (one row per card holder, key ``customer_id``)
and ``card_spends`` (one row per monthly spend record). Every mean or share
that a report rounds is computed exactly: sums and counts stay integers and
:mod:`tally.functions.numeric` rounds half away from zero in hundredths.

Spend is skewed per customer and grows with the data, so every analysis that
needs customer attributes first aggregates spends down to one row per
customer (or per customer and category, month, ...) and only then joins the
customer table. The join sees at most one row per customer on each side, and
partial aggregation before the shuffle absorbs hot customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.numeric import (
    as_money,
    as_percent,
    band,
    round_ratio_units,
    units_to_double,
)
from tally.operators.quality import key_violations, orphans
from tally.operators.ranking import pareto, running_sum, top_k_per_group
from tally.plans.sqltext import money_text, percent_text, r2_units, units_double
from tally.sources.conform import conform
from tally.sources.schemas import CUSTOMERS, MAX_LENGTHS, SPENDS
from tally.sources.sinks import materialize, output_root, publish, write_table
from tally.sources.tables import read_table, table_path

CUSTOMERS_TABLE = "card_customers"
SPENDS_TABLE = "card_spends"
MONTHLY_VIEW = "card_monthly_city_occupation"
UTILIZATION_FUNCTION = "get_avg_income_utilization"


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CUSTOMERS_TABLE)


def _spends(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SPENDS_TABLE)


def _desc(c: str) -> Column:
    """Descending with nulls first: nulls rank as the largest values."""
    return F.col(c).desc_nulls_first()


def _units_sum_mean(units: str) -> Column:
    """Rounded mean of a column of hundredths, in hundredths (exact)."""
    return round_ratio_units(F.sum(units), F.count(units), places=0)


# ---------------------------------------------------------------------------
# Loading and audits


def load_customers(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Apply the declared customer schema, report misfits, audit the key, write the table.

    An ``age_group`` longer than its declared 10 characters becomes null and
    is listed (with its customer_id) in ``customers_rejects``; null or
    repeated keys go to ``customers_key_audit``. Nothing is trimmed or
    re-cased. Tables are written under ``out`` (default: a new run folder in
    the session's shared checkpoint folder); two runs on the same input write
    the same rows. Returns the written customer table.
    """
    base = output_root(spark, out)
    conformed = conform(
        _customers(spark, root),
        CUSTOMERS,
        max_lengths=MAX_LENGTHS[CUSTOMERS_TABLE],
        report_keys=("customer_id",),
    )
    table = write_table(conformed.data, f"{base}/customers")
    write_table(conformed.rejects, f"{base}/customers_rejects")
    write_table(key_violations(table, ["customer_id"]), f"{base}/customers_key_audit")
    return table


def load_spends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the declared spend schema, report orphan customer ids, write the table.

    Every row is kept, repeated rows and orphans included; orphans (non-null
    ids with no customer) are listed in ``spends_orphans``.
    """
    base = output_root(spark, out)
    conformed = conform(_spends(spark, root), SPENDS)
    table = write_table(conformed.data, f"{base}/spends")
    write_table(conformed.rejects, f"{base}/spends_rejects")
    parent = _customers(spark, root).select("customer_id")
    write_table(orphans(table, parent, ["customer_id"]), f"{base}/spends_orphans")
    return table


def customer_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """customer_id values that are null or repeated, with their row counts."""
    return key_violations(_customers(spark, root), ["customer_id"])


def orphan_spends(spark: SparkSession, root: str) -> DataFrame:
    """Spend customer_id values that no customer carries, with their spend rows."""
    return orphans(_spends(spark, root), _customers(spark, root).select("customer_id"), ["customer_id"])


CUSTOMER_KEY_AUDIT_SQL = """
SELECT customer_id, count(*) AS n FROM card_customers
GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
"""

ORPHAN_SPENDS_SQL = """
SELECT s.customer_id, count(*) AS n FROM card_spends s
WHERE s.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM card_customers c WHERE c.customer_id = s.customer_id)
GROUP BY s.customer_id
"""

LOAD_CUSTOMERS_SQL = """
SELECT customer_id,
       CASE WHEN length(age_group) > 10 THEN NULL ELSE age_group END AS age_group,
       city, occupation, gender, marital_status, avg_income
FROM card_customers
"""

LOAD_SPENDS_SQL = "SELECT customer_id, month, category, payment_type, spend FROM card_spends"


# ---------------------------------------------------------------------------
# Demographics


def _share_by(spark: SparkSession, root: str, key: str) -> DataFrame:
    counts = _customers(spark, root).groupBy(key).agg(F.count("customer_id").alias("total_customers"))
    total = counts.agg(F.sum("total_customers")).scalar()
    return (
        counts.withColumn("_total", total)
        .select(
            key,
            "total_customers",
            as_percent(round_ratio_units(F.col("total_customers") * 100, F.col("_total"))).alias(
                "customers_percentage"
            ),
        )
        .orderBy(_desc("total_customers"), F.col(key).asc_nulls_last())
    )


def customers_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Customers per age group (as delivered) with their share of all customers."""
    return _share_by(spark, root, "age_group")


def customers_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Customers per gender with their share of all customers."""
    return _share_by(spark, root, "gender")


def _share_sql(key: str) -> str:
    pct = percent_text(r2_units("100 * total_customers", "sum(total_customers) OVER ()"))
    return f"""
WITH g AS (SELECT {key}, count(customer_id) AS total_customers FROM card_customers GROUP BY {key})
SELECT {key}, total_customers, {pct} AS customers_percentage FROM g
"""


CUSTOMERS_BY_AGE_SQL = _share_sql("age_group")
CUSTOMERS_BY_GENDER_SQL = _share_sql("gender")


def customers_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Customers per city as delivered, cities in descending name order."""
    return (
        _customers(spark, root)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("total_customers"))
        .orderBy(_desc("city"))
    )


CUSTOMERS_BY_CITY_SQL = "SELECT city, count(*) AS total_customers FROM card_customers GROUP BY city"


def customers_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Customers per occupation; the null group counts 0 (only named occupations count)."""
    return (
        _customers(spark, root)
        .groupBy("occupation")
        .agg(F.count("occupation").alias("total_customers"))
        .orderBy(_desc("total_customers"), F.col("occupation").asc_nulls_last())
    )


CUSTOMERS_BY_OCCUPATION_SQL = """
SELECT occupation, count(occupation) AS total_customers FROM card_customers GROUP BY occupation
"""


def median_income(spark: SparkSession, root: str) -> DataFrame:
    """Median monthly income, null incomes ranked as the largest values.

    The middle one or two positions of all rows are found from value counts
    and a distributed running count, so no task holds the income column.
    A middle position that falls on a null income contributes nothing to
    the mean. ``median_income`` is rounded half away from zero.
    """
    incomes = _customers(spark, root).select("avg_income")
    counts = materialize(incomes.groupBy("avg_income").agg(F.count(F.lit(1)).alias("_k")))
    n = counts.agg(F.coalesce(F.sum("_k"), F.lit(0))).scalar()
    ranged = (
        running_sum(counts.filter(F.col("avg_income").isNotNull()), "avg_income", "_k", "_upto")
        .withColumn("_from", F.col("_upto") - F.col("_k"))
        .withColumn("_n", n)
    )
    # zero-based middle positions: (n - 1) div 2 and n div 2 (equal when n is odd)
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)

    def covers(position: Column) -> Column:
        return (F.col("_from") <= position) & (position < F.col("_upto"))

    picked = ranged.select(
        F.when(covers(lo), F.col("avg_income")).alias("_a"),
        F.when(covers(hi) & (lo != hi), F.col("avg_income")).alias("_b"),
    )
    return picked.agg(
        units_to_double(
            round_ratio_units(
                F.coalesce(F.sum("_a"), F.lit(0)) + F.coalesce(F.sum("_b"), F.lit(0)),
                F.count("_a") + F.count("_b"),
            )
        ).alias("median_income")
    )


MEDIAN_INCOME_SQL = f"""
WITH o AS (
  SELECT avg_income, row_number() OVER (ORDER BY avg_income ASC NULLS LAST) - 1 AS pos,
         count(*) OVER () AS n
  FROM card_customers
), m AS (
  SELECT avg_income FROM o WHERE pos = (n - 1) // 2 OR pos = n // 2
)
SELECT {units_double(r2_units("sum(avg_income)", "count(avg_income)"))} AS median_income FROM m
"""


# ---------------------------------------------------------------------------
# Income utilization


def utilization(spark: SparkSession, root: str) -> DataFrame:
    """One row per known customer with spends, in hundredths.

    Columns: the customer's attributes, ``spend_units`` (the rounded mean of
    the customer's non-null spends) and ``utilization_units`` (the rounded
    ``100 * mean / income``, computed from the already rounded mean). Spends
    are averaged per customer before the join, so the join is one row per
    customer on each side.
    """
    spend_per_customer = (
        _spends(spark, root)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("spend").alias("_total"), F.count("spend").alias("_n"))
    )
    return (
        spend_per_customer.join(_customers(spark, root), "customer_id")
        .withColumn("spend_units", round_ratio_units("_total", "_n"))
        .withColumn("utilization_units", round_ratio_units("spend_units", "avg_income"))
        .drop("_total", "_n")
    )


def _per_customer(spark: SparkSession, root: str, per_customer: DataFrame | None) -> DataFrame:
    """The given per-customer utilization table, or one computed from the raw tables."""
    return per_customer if per_customer is not None else utilization(spark, root)


def income_utilization(
    spark: SparkSession, root: str, per_customer: DataFrame | None = None
) -> DataFrame:
    """Per customer with spends: income, rounded mean spend and its share of income."""
    return _per_customer(spark, root, per_customer).select(
        "customer_id",
        "avg_income",
        units_to_double("spend_units").alias("avg_spends"),
        units_to_double("utilization_units").alias("avg_income_utilization"),
    )


_UTIL_CTE = f"""
WITH s AS (
  SELECT customer_id, sum(spend) AS total, count(spend) AS n
  FROM card_spends WHERE customer_id IS NOT NULL GROUP BY customer_id
), a AS (
  SELECT c.*, {r2_units("s.total", "s.n")} AS su
  FROM s JOIN card_customers c ON c.customer_id = s.customer_id
), u AS (
  SELECT a.*, {r2_units("su", "avg_income")} AS uu FROM a
)"""

INCOME_UTILIZATION_SQL = f"""{_UTIL_CTE}
SELECT customer_id, avg_income, {units_double("su")} AS avg_spends,
       {units_double("uu")} AS avg_income_utilization FROM u
"""


def income_utilization_function(spark: SparkSession, root: str) -> DataFrame:
    """Register the per-customer utilization as a SQL table function and call it.

    ``get_avg_income_utilization()`` is (re)defined over the files of the two
    tables, so SQL callers can join it like a table and each call reads the
    tables as they are then, rows added later included. Returns the function's rows, whose columns
    carry the ``out_`` prefix.
    """
    customers, spends = (
        f"parquet.`{table_path(root, name).replace('`', '``')}`" for name in (CUSTOMERS_TABLE, SPENDS_TABLE)
    )
    spark.sql(
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION {UTILIZATION_FUNCTION}()
RETURNS TABLE (out_customer_id STRING, out_avg_income INT,
               out_avg_spends DOUBLE, out_avg_income_utilization DOUBLE)
RETURN
WITH s AS (
  SELECT customer_id, CAST(sum(spend) AS DECIMAL(38,0)) AS total,
         CAST(count(spend) AS DECIMAL(38,0)) AS n
  FROM {spends} WHERE customer_id IS NOT NULL GROUP BY customer_id
), a AS (
  SELECT c.customer_id, c.avg_income,
         CASE WHEN s.n > 0 THEN
           (CASE WHEN s.total < 0 THEN -1 ELSE 1 END) * ((200 * abs(s.total) + s.n) div (2 * s.n))
         END AS su
  FROM s JOIN {customers} c ON c.customer_id = s.customer_id
), b AS (
  SELECT customer_id, avg_income, CAST(su AS DECIMAL(38,0)) AS su,
         CAST(avg_income AS DECIMAL(38,0)) AS inc FROM a
)
SELECT customer_id, avg_income, CAST(su AS DOUBLE) / 100,
       CAST(CASE WHEN inc <> 0 THEN
              (CASE WHEN (su < 0) <> (inc < 0) THEN -1 ELSE 1 END) *
              ((200 * abs(su) + abs(inc)) div (2 * abs(inc)))
            END AS DOUBLE) / 100
FROM b
"""
    )
    return spark.sql(f"SELECT * FROM {UTILIZATION_FUNCTION}()")


INCOME_UTILIZATION_FUNCTION_SQL = f"""{_UTIL_CTE}
SELECT customer_id AS out_customer_id, avg_income AS out_avg_income,
       {units_double("su")} AS out_avg_spends, {units_double("uu")} AS out_avg_income_utilization
FROM u
"""


def utilization_by_customer(
    spark: SparkSession, root: str, per_customer: DataFrame | None = None
) -> DataFrame:
    """Per-customer utilization as display text, largest unrounded utilization first."""
    u = _per_customer(spark, root, per_customer)
    return u.select(
        "customer_id",
        "avg_income",
        as_money("spend_units").alias("avg_spends"),
        as_percent("utilization_units").alias("avg_income_utilization"),
        F.try_divide(F.col("spend_units").cast("double"), F.col("avg_income").cast("double")).alias("_order"),
    ).orderBy(_desc("_order"), "customer_id").drop("_order")


UTILIZATION_BY_CUSTOMER_SQL = f"""{_UTIL_CTE}
SELECT customer_id, avg_income, {money_text("su")} AS avg_spends,
       {percent_text("uu")} AS avg_income_utilization FROM u
"""


def _utilization_by(
    spark: SparkSession, root: str, key: str, name: str, per_customer: DataFrame | None = None
) -> DataFrame:
    return (
        _per_customer(spark, root, per_customer)
        .groupBy(key)
        .agg(_units_sum_mean("utilization_units").alias("_mean"))
        .orderBy(_desc("_mean"), F.col(key).asc_nulls_last())
        .select(key, as_percent("_mean").alias(name))
    )


def _utilization_by_sql(key: str, name: str) -> str:
    mean = r2_units("sum(uu)", "count(uu)", 1)
    return f"{_UTIL_CTE}\nSELECT {key}, {percent_text(mean)} AS {name} FROM u GROUP BY {key}\n"


def utilization_by_occupation(
    spark: SparkSession, root: str, per_customer: DataFrame | None = None
) -> DataFrame:
    """Mean per-customer utilization per occupation, as percentage text, largest first."""
    return _utilization_by(spark, root, "occupation", "income_utilization_by_occupation", per_customer)


def utilization_by_gender(
    spark: SparkSession, root: str, per_customer: DataFrame | None = None
) -> DataFrame:
    """Mean per-customer utilization per gender, as percentage text."""
    return _utilization_by(spark, root, "gender", "income_utilization_by_gender", per_customer)


def utilization_by_city(
    spark: SparkSession, root: str, per_customer: DataFrame | None = None
) -> DataFrame:
    """Mean per-customer utilization per city as delivered, as percentage text."""
    return _utilization_by(spark, root, "city", "income_utilization_by_city", per_customer)


def utilization_by_age(
    spark: SparkSession, root: str, per_customer: DataFrame | None = None
) -> DataFrame:
    """Mean per-customer utilization per age group, as percentage text."""
    return _utilization_by(spark, root, "age_group", "income_utilization_by_age_group", per_customer)


UTILIZATION_BY_OCCUPATION_SQL = _utilization_by_sql("occupation", "income_utilization_by_occupation")
UTILIZATION_BY_GENDER_SQL = _utilization_by_sql("gender", "income_utilization_by_gender")
UTILIZATION_BY_CITY_SQL = _utilization_by_sql("city", "income_utilization_by_city")
UTILIZATION_BY_AGE_SQL = _utilization_by_sql("age_group", "income_utilization_by_age_group")


def utilization_by_marital_status(
    spark: SparkSession, root: str, per_customer: DataFrame | None = None
) -> DataFrame:
    """Mean rounded spend (a number) and mean utilization (text) per marital status."""
    return (
        _per_customer(spark, root, per_customer)
        .groupBy("marital_status")
        .agg(
            _units_sum_mean("spend_units").alias("_spend"),
            _units_sum_mean("utilization_units").alias("_util"),
        )
        .orderBy(_desc("_util"), F.col("marital_status").asc_nulls_last())
        .select(
            "marital_status",
            units_to_double("_spend").alias("avg_spend"),
            as_percent("_util").alias("income_utilization"),
        )
    )


UTILIZATION_BY_MARITAL_STATUS_SQL = f"""{_UTIL_CTE}
SELECT marital_status, {units_double(r2_units("sum(su)", "count(su)", 1))} AS avg_spend,
       {percent_text(r2_units("sum(uu)", "count(uu)", 1))} AS income_utilization
FROM u GROUP BY marital_status
"""


def _utilization_sums(
    spark: SparkSession, root: str, per_customer: DataFrame | None = None
) -> DataFrame:
    return (
        _per_customer(spark, root, per_customer)
        .groupBy("gender", "age_group", "occupation")
        .agg(
            units_to_double(F.sum("spend_units")).alias("total_spends"),
            units_to_double(F.sum("utilization_units")).alias("total_income_utilization"),
        )
    )


def utilization_rank_gender_age(
    spark: SparkSession, root: str, per_customer: DataFrame | None = None
) -> DataFrame:
    """Summed rounded spend and utilization per (gender, age group, occupation), ranked within gender and age."""
    w = Window.partitionBy("gender", "age_group").orderBy(_desc("total_income_utilization"))
    return _utilization_sums(spark, root, per_customer).withColumn("rank_gender_age", F.rank().over(w))


def utilization_rank_occupation(
    spark: SparkSession, root: str, per_customer: DataFrame | None = None
) -> DataFrame:
    """The same summed groups, ranked within each occupation."""
    w = Window.partitionBy("occupation").orderBy(_desc("total_income_utilization"))
    return _utilization_sums(spark, root, per_customer).withColumn("rank_occupation", F.rank().over(w))


def _rank_sql(partition: str, name: str) -> str:
    return f"""{_UTIL_CTE}, g AS (
  SELECT gender, age_group, occupation, {units_double("sum(su)")} AS total_spends,
         {units_double("sum(uu)")} AS total_income_utilization
  FROM u GROUP BY gender, age_group, occupation
)
SELECT g.*, CAST(rank() OVER (PARTITION BY {partition}
       ORDER BY total_income_utilization DESC NULLS FIRST) AS INTEGER) AS {name} FROM g
"""


UTILIZATION_RANK_GENDER_AGE_SQL = _rank_sql("gender, age_group", "rank_gender_age")
UTILIZATION_RANK_OCCUPATION_SQL = _rank_sql("occupation", "rank_occupation")


def low_income_utilization(
    spark: SparkSession,
    root: str,
    max_income: int = 50422,
    bounds: tuple[int, ...] = (35000, 50422, 70000),
    labels: tuple[str, ...] = ("Very Low", "Low Income", "Mid Income", "High Income"),
    per_customer: DataFrame | None = None,
) -> DataFrame:
    """Utilization of customers with income at most ``max_income``, with an income band."""
    return (
        _per_customer(spark, root, per_customer)
        .filter(F.col("avg_income") <= max_income)
        .select(
            "customer_id",
            "avg_income",
            units_to_double("utilization_units").alias("utilization"),
            band("avg_income", bounds, labels).alias("income_level"),
        )
    )


LOW_INCOME_UTILIZATION_SQL = f"""{_UTIL_CTE}
SELECT customer_id, avg_income, {units_double("uu")} AS utilization,
       CASE WHEN avg_income <= 35000 THEN 'Very Low' WHEN avg_income <= 50422 THEN 'Low Income'
            WHEN avg_income <= 70000 THEN 'Mid Income' ELSE 'High Income' END AS income_level
FROM u WHERE avg_income <= 50422
"""


# ---------------------------------------------------------------------------
# Spend rankings


def category_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked by their rounded mean spend (all spend rows)."""
    w = Window.orderBy(_desc("_units"))
    return (
        _spends(spark, root)
        .groupBy("category")
        .agg(round_ratio_units(F.sum("spend"), F.count("spend")).alias("_units"))
        # one row per category: the unpartitioned rank runs on a tiny aggregate
        .withColumn("category_ranking", F.rank().over(w))
        .select("category", as_money("_units").alias("average_spends"), "category_ranking")
    )


CATEGORY_RANKING_SQL = f"""
WITH g AS (SELECT category, {r2_units("sum(spend)", "count(spend)")} AS au FROM card_spends GROUP BY category)
SELECT category, {money_text("au")} AS average_spends,
       CAST(rank() OVER (ORDER BY au DESC NULLS FIRST) AS INTEGER) AS category_ranking FROM g
"""


def top_occupations_per_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Within each category, occupations ranked by rounded mean spend, rank at most ``k``.

    Spends are summed per (customer, category) before joining customers, then
    sums and counts are added up per occupation, which keeps the mean exact.
    """
    per = (
        _spends(spark, root)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "category")
        .agg(F.sum("spend").alias("_s"), F.count("spend").alias("_n"))
    )
    means = (
        per.join(_customers(spark, root).select("customer_id", "occupation"), "customer_id")
        .groupBy("occupation", "category")
        .agg(round_ratio_units(F.sum("_s"), F.sum("_n")).alias("_units"))
    )
    return top_k_per_group(means, ["category"], [_desc("_units")], k, "spends_ranking").select(
        "occupation", "category", units_to_double("_units").alias("average_spends"), "spends_ranking"
    )


TOP_OCCUPATIONS_PER_CATEGORY_SQL = f"""
WITH g AS (
  SELECT c.occupation, s.category, {r2_units("sum(s.spend)", "count(s.spend)")} AS au
  FROM card_spends s JOIN card_customers c ON c.customer_id = s.customer_id
  GROUP BY c.occupation, s.category
), r AS (
  SELECT occupation, category, {units_double("au")} AS average_spends,
         CAST(rank() OVER (PARTITION BY category ORDER BY au DESC NULLS FIRST) AS INTEGER) AS spends_ranking
  FROM g
)
SELECT * FROM r WHERE spends_ranking <= 5
"""


def avg_spend_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Rounded mean spend per payment type."""
    return (
        _spends(spark, root)
        .groupBy("payment_type")
        .agg(units_to_double(round_ratio_units(F.sum("spend"), F.count("spend"))).alias("average_spends"))
    )


AVG_SPEND_BY_PAYMENT_SQL = f"""
SELECT payment_type, {units_double(r2_units("sum(spend)", "count(spend)"))} AS average_spends
FROM card_spends GROUP BY payment_type
"""


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    """Total spend per known customer, largest first, every customer with spends."""
    totals = (
        _spends(spark, root)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("spend").alias("total_spends"))
    )
    known = _customers(spark, root).select("customer_id")
    return totals.join(known, "customer_id", "left_semi").orderBy(_desc("total_spends"), "customer_id")


TOP_SPENDERS_SQL = """
SELECT s.customer_id, CAST(sum(s.spend) AS BIGINT) AS total_spends
FROM card_spends s JOIN card_customers c ON c.customer_id = s.customer_id
GROUP BY s.customer_id
"""


def _ranked_totals(
    spark: SparkSession, root: str, keys: list[str], within: str, total: str, rank: str
) -> DataFrame:
    w = Window.partitionBy(within).orderBy(_desc(total))
    return (
        _spends(spark, root)
        .groupBy(*keys)
        .agg(F.sum("spend").alias(total))
        .withColumn(rank, F.rank().over(w))
    )


def top_categories_per_payment(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Within each payment type, categories by total spend, rank at most ``k``."""
    return _ranked_totals(
        spark, root, ["category", "payment_type"], "payment_type", "total_spent", "spend_ranking"
    ).filter(F.col("spend_ranking") <= k)


TOP_CATEGORIES_PER_PAYMENT_SQL = """
WITH r AS (
  SELECT category, payment_type, CAST(sum(spend) AS BIGINT) AS total_spent,
         CAST(rank() OVER (PARTITION BY payment_type ORDER BY sum(spend) DESC NULLS FIRST) AS INTEGER)
           AS spend_ranking
  FROM card_spends GROUP BY category, payment_type
)
SELECT * FROM r WHERE spend_ranking <= 3
"""


def payment_rank_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Payment types ranked by total spend within each category, all rows."""
    return _ranked_totals(
        spark, root, ["payment_type", "category"], "category", "total_spends", "rank_in_category"
    )


PAYMENT_RANK_PER_CATEGORY_SQL = """
SELECT payment_type, category, CAST(sum(spend) AS BIGINT) AS total_spends,
       CAST(rank() OVER (PARTITION BY category ORDER BY sum(spend) DESC NULLS FIRST) AS INTEGER)
         AS rank_in_category
FROM card_spends GROUP BY payment_type, category
"""


def monthly_city_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Occupations ranked by total spend within each (city, month), published as a view.

    The result is registered as the session view ``card_monthly_city_occupation``
    for later queries. Spends are summed per (customer, month) before the join.
    """
    per = (
        _spends(spark, root)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "month")
        .agg(F.sum("spend").alias("_s"))
    )
    w = Window.partitionBy("city", "month").orderBy(_desc("total_spends"))
    ranked = (
        per.join(_customers(spark, root).select("customer_id", "city", "occupation"), "customer_id")
        .groupBy("city", "month", "occupation")
        .agg(F.sum("_s").alias("total_spends"))
        .withColumn("city_month_spends_ranking", F.rank().over(w))
    )
    return publish(ranked, MONTHLY_VIEW)


MONTHLY_CITY_OCCUPATION_SQL = """
SELECT c.city, s.month, c.occupation, CAST(sum(s.spend) AS BIGINT) AS total_spends,
       CAST(rank() OVER (PARTITION BY c.city, s.month ORDER BY sum(s.spend) DESC NULLS FIRST) AS INTEGER)
         AS city_month_spends_ranking
FROM card_spends s JOIN card_customers c ON c.customer_id = s.customer_id
GROUP BY c.city, s.month, c.occupation
"""


def monthly_for_city(spark: SparkSession, root: str, city: str = "Bengaluru") -> DataFrame:
    """Rows of the published monthly view for one city (exact text).

    The city filter is on a window partition key, so Spark applies it below
    the window and reads only that city's groups.
    """
    monthly_city_occupation(spark, root)
    return spark.table(MONTHLY_VIEW).filter(F.col("city") == city)


MONTHLY_FOR_CITY_SQL = f"SELECT * FROM ({MONTHLY_CITY_OCCUPATION_SQL}) WHERE city = 'Bengaluru'"


def pareto_customers(spark: SparkSession, root: str, limit_pct: int = 80) -> DataFrame:
    """Largest spenders whose rounded cumulative share of all spend is at most ``limit_pct``.

    Totals per customer_id over all spend rows (null id is one group). Tied
    totals share one cumulative sum; the running sum is bucketed, so no
    single task orders all customers.
    """
    totals = _spends(spark, root).groupBy("customer_id").agg(F.sum("spend").alias("total_spend"))
    return (
        pareto(totals, "total_spend", "cumulative_spend", "_share", at_most=limit_pct * 100)
        .select(
            "customer_id",
            "total_spend",
            "cumulative_spend",
            units_to_double("_share").alias("cumulative_percentage"),
        )
        .orderBy(F.desc("total_spend"), "customer_id")
    )


PARETO_CUSTOMERS_SQL = f"""
WITH t AS (
  SELECT customer_id, sum(spend) AS total_spend FROM card_spends GROUP BY customer_id
  HAVING sum(spend) IS NOT NULL
), c AS (
  SELECT customer_id, total_spend,
         sum(total_spend) OVER (ORDER BY total_spend DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_spend,
         sum(total_spend) OVER () AS grand
  FROM t
), p AS (
  SELECT customer_id, CAST(total_spend AS BIGINT) AS total_spend, CAST(cumulative_spend AS BIGINT) AS cumulative_spend,
         {r2_units("100 * cumulative_spend", "grand")} AS pu
  FROM c
)
SELECT customer_id, total_spend, cumulative_spend, {units_double("pu")} AS cumulative_percentage
FROM p WHERE pu <= 8000
"""


# ---------------------------------------------------------------------------
# Utilization reports over one per-customer table

# Analyses built on the per-customer utilization, by report name.
UTILIZATION_ANALYSES = {
    "income_utilization": income_utilization,
    "utilization_by_customer": utilization_by_customer,
    "utilization_by_occupation": utilization_by_occupation,
    "utilization_by_gender": utilization_by_gender,
    "utilization_by_city": utilization_by_city,
    "utilization_by_age": utilization_by_age,
    "utilization_by_marital_status": utilization_by_marital_status,
    "utilization_rank_gender_age": utilization_rank_gender_age,
    "utilization_rank_occupation": utilization_rank_occupation,
    "low_income_utilization": low_income_utilization,
}


def report(spark: SparkSession, root: str, out: str | None = None) -> dict[str, DataFrame]:
    """Compute the per-customer utilization once, write it, and return every analysis built on it.

    The spends are aggregated per customer and joined to the customers once
    (one shuffle of the spends); the table is written under ``out`` (default:
    a new run folder in the session's shared checkpoint folder), and each
    returned DataFrame reads that written table.
    """
    table = write_table(utilization(spark, root), f"{output_root(spark, out)}/utilization")
    return {name: fn(spark, root, per_customer=table) for name, fn in UTILIZATION_ANALYSES.items()}
