"""Hotel bookings: ingestion, cleaning, profiling and booking/cancellation analyses.

``hotel_bookings`` is a raw export with repeated records, gaps in children,
country, agent and company, and bookings without guests. Cleaning fills the
gaps (0, or ``'unknown'`` for country), keeps one copy of each set of equal
rows and drops guestless bookings; every analysis except the raw profiles
runs over those cleaned rows.

Removing repeats compares all 32 columns, so it is one full shuffle of the
table. A pipeline runs :func:`clean` once and hands the written table to the
analyses through their ``bookings`` argument; called without it, an analysis
cleans the raw rows itself. Everything after cleaning is a grouped count,
sum or correlation: partial aggregates per task and one small shuffle, so
the hot travel agent that holds a fifth of the rows costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import month_order
from tally.operators.metrics import (
    crosstab,
    flag_rate,
    frequencies,
    share_of_total,
    to_long,
    with_grand_total,
)
from tally.operators.quality import (
    column_profile,
    drop_where,
    duplicate_count,
    fill_missing,
    null_counts,
    profile,
)
from tally.operators.ranking import top_k
from tally.operators.statistics import describe as describe_columns
from tally.operators.statistics import histogram_density, mean_interval, pearson
from tally.sources.conform import conform
from tally.sources.delimited import NULL_TOKENS, read_delimited
from tally.sources.schemas import HOTEL_BOOKINGS
from tally.sources.sinks import output_root, write_table
from tally.sources.tables import read_table

TABLE = "hotel_bookings"

# Values that stand in for missing ones, per column.
FILL = {"company": 0, "agent": 0, "children": 0, "country": "unknown"}

# Assigned room types shown as columns of the room matrix.
ROOM_TYPES = ("A", "B", "C", "D", "E", "F", "G", "H", "I", "K", "L", "P")

NUMERIC_COLUMNS = tuple(
    f.name for f in HOTEL_BOOKINGS.fields if f.dataType.simpleString() in ("int", "double")
)
ALL_HOTELS = "All"


def raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw bookings, columns in declared order."""
    return read_table(spark, root, TABLE).select(*[f.name for f in HOTEL_BOOKINGS.fields])


def fill_gaps(df: DataFrame) -> DataFrame:
    return fill_missing(df, FILL)


def _guestless() -> Column:
    return F.col("adults") + F.col("children") + F.col("babies") == 0


def clean_rows(df: DataFrame) -> DataFrame:
    """Fill gaps, keep one copy of equal rows, drop bookings with no guests (unknown sums stay)."""
    return drop_where(fill_gaps(df).distinct(), _guestless())


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned bookings computed from the raw table."""
    return clean_rows(raw(spark, root))


def _bookings(spark: SparkSession, root: str, bookings: DataFrame | None) -> DataFrame:
    return bookings if bookings is not None else cleaned(spark, root)


_CLEANED_CTE = """
WITH filled AS (
  SELECT * REPLACE (coalesce(children, 0) AS children, coalesce(country, 'unknown') AS country,
                    coalesce(agent, 0) AS agent, coalesce(company, 0) AS company)
  FROM hotel_bookings
), cleaned AS (
  SELECT * FROM (SELECT DISTINCT * FROM filled)
  WHERE NOT coalesce(adults + children + babies = 0, false)
)
"""


# ---------------------------------------------------------------------------
# Ingestion, profiles and cleaning


def clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profile the raw bookings, clean them and write the cleaned table with step reports.

    Writes under ``out`` (default: a new run folder in the session's shared
    checkpoint folder): ``rejects`` (values that do not fit the declared
    types, which count as missing from then on), ``raw_profile`` (type, row count, non-null and null
    count per raw column), ``cleaned`` (the cleaned bookings), ``duplicates``
    (repeated rows after filling) and ``steps`` (rows before and after each
    step). The full-row shuffle and the one full write happen once, for
    ``cleaned``; the step counts come from the written profile, the written
    table, and a de-duplication of the guestless bookings alone, which are
    few. Cleaning the written table again gives the same rows. Returns the
    cleaned table.
    """
    base = output_root(spark, out)
    typed = conform(read_table(spark, root, TABLE), HOTEL_BOOKINGS)
    write_table(typed.rejects, f"{base}/rejects")
    source = typed.data
    profiled = write_table(column_profile(source), f"{base}/raw_profile")
    filled_rows = fill_gaps(source)
    table = write_table(drop_where(filled_rows.distinct(), _guestless()), f"{base}/cleaned")

    guestless = filled_rows.filter(F.coalesce(_guestless(), F.lit(False))).distinct()
    counts = (
        profiled.agg(F.max("n_rows").alias("raw"))
        .withColumn("kept", table.agg(F.count(F.lit(1))).scalar())
        .withColumn("dropped", guestless.agg(F.count(F.lit(1))).scalar())
        .withColumn("distinct", F.col("kept") + F.col("dropped"))
    )
    write_table(
        counts.select((F.col("raw") - F.col("distinct")).alias("duplicate_rows")), f"{base}/duplicates"
    )

    def step(name: str, before: str, after: str) -> Column:
        return F.struct(
            F.lit(name).alias("step"),
            F.col(before).alias("rows_before"),
            F.col(after).alias("rows_after"),
            (F.col(before) - F.col(after)).alias("removed"),
        )

    steps = counts.select(
        F.explode(
            F.array(
                step("fill gaps", "raw", "raw"),
                step("remove repeats", "raw", "distinct"),
                step("drop guestless", "distinct", "kept"),
            )
        ).alias("s")
    ).select("s.*")
    write_table(steps, f"{base}/steps")
    return table


CLEAN_SQL = _CLEANED_CTE + "SELECT * FROM cleaned"


def ingest_csv(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Bookings delivered as CSV files with a header, in the declared 32-column schema.

    ``null_tokens`` are read as missing values; other values that do not
    parse to their declared type become null and are written, one row per
    value with its file, record and row, to ``csv_rejects`` under ``out``
    (default: the session's shared checkpoint folder). Returns the parsed rows;
    spaces are kept. Exports whose texts hold no line breaks load in parallel
    within each file without ``multi_line``.
    """
    parsed = read_delimited(spark, path, HOTEL_BOOKINGS, null_tokens, multi_line=multi_line)
    write_table(parsed.rejects, f"{output_root(spark, out)}/csv_rejects")
    return parsed.data


def raw_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column: its type, non-null count, the row count and the column count."""
    return profile(raw(spark, root))


def _raw_columns_sql(measure: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count({f.name}) AS non_null, count(*) AS n_rows FROM hotel_bookings"
        for f in HOTEL_BOOKINGS.fields
    ).join(["WITH c AS (", f") {measure}"])


RAW_PROFILE_SQL = _raw_columns_sql(
    "SELECT column_name, data_type, non_null, n_rows, "
    f"CAST({len(HOTEL_BOOKINGS.fields)} AS INTEGER) AS n_columns FROM c"
)


def most_missing(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` raw columns with the most nulls (ties by name)."""
    return top_k(null_counts(raw(spark, root)), [F.col("nulls").desc(), F.col("column_name")], k)


MOST_MISSING_SQL = _raw_columns_sql(
    "SELECT column_name, n_rows - non_null AS nulls FROM c ORDER BY nulls DESC, column_name LIMIT 5"
)


def filled(spark: SparkSession, root: str) -> DataFrame:
    """Raw bookings with the known gaps filled; every row kept."""
    return fill_gaps(raw(spark, root))


FILLED_SQL = _CLEANED_CTE + "SELECT * FROM filled"


def duplicates_after_fill(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond the first of each set of equal filled rows."""
    return duplicate_count(filled(spark, root)).select("duplicate_rows")


DUPLICATES_AFTER_FILL_SQL = _CLEANED_CTE + """
SELECT (SELECT count(*) FROM filled) - (SELECT count(*) FROM (SELECT DISTINCT * FROM filled)) AS duplicate_rows
"""


def describe(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the 20 numeric columns."""
    return describe_columns(_bookings(spark, root, bookings), NUMERIC_COLUMNS)


def _describe_sql() -> str:
    parts = [
        f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM cleaned"""
        for c in NUMERIC_COLUMNS
    ]
    return _CLEANED_CTE + "\nUNION ALL\n".join(parts)


DESCRIBE_SQL = _describe_sql()


# ---------------------------------------------------------------------------
# Shares and counts


def booking_share(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings per hotel and their percentage of all cleaned bookings."""
    return share_of_total(_bookings(spark, root, bookings), ["hotel"], "bookings").orderBy(F.desc("bookings"))


BOOKING_SHARE_SQL = _CLEANED_CTE + """
SELECT hotel, count(*) AS bookings, 100.0 * count(*) / (SELECT count(*) FROM cleaned) AS pct
FROM cleaned WHERE hotel IS NOT NULL GROUP BY hotel
"""


def meal_preference(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings per meal plan (labels as delivered) and their percentage of all cleaned bookings."""
    return share_of_total(_bookings(spark, root, bookings), ["meal"], "bookings").orderBy(F.desc("bookings"))


MEAL_PREFERENCE_SQL = _CLEANED_CTE + """
SELECT meal, count(*) AS bookings, 100.0 * count(*) / (SELECT count(*) FROM cleaned) AS pct
FROM cleaned WHERE meal IS NOT NULL GROUP BY meal
"""


def cancellation_rates(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings, cancelled, kept and cancelled percentage per hotel and for all hotels."""
    b = _bookings(spark, root, bookings)
    out = with_grand_total(
        b,
        ["hotel"],
        "hotel",
        ALL_HOTELS,
        [
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(F.col("is_canceled") == 1).alias("cancelled"),
            F.count_if(F.col("is_canceled") == 0).alias("not_cancelled"),
        ],
    )
    return out.withColumn("pct", F.col("cancelled") * 100.0 / F.col("bookings"))


CANCELLATION_RATES_SQL = _CLEANED_CTE + """
SELECT coalesce(hotel, 'All') AS hotel, count(*) AS bookings,
       count(*) FILTER (WHERE is_canceled = 1) AS cancelled,
       count(*) FILTER (WHERE is_canceled = 0) AS not_cancelled,
       100.0 * count(*) FILTER (WHERE is_canceled = 1) / count(*) AS pct
FROM cleaned GROUP BY ROLLUP (hotel)
"""


def _per_hotel_and_all(b: DataFrame, key: str) -> DataFrame:
    return with_grand_total(
        b.filter(F.col(key).isNotNull() & F.col("hotel").isNotNull()),
        [key, "hotel"],
        "hotel",
        ALL_HOTELS,
        [F.count(F.lit(1)).alias("bookings")],
    )


def bookings_by_month(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings per arrival month, per hotel and for all hotels, January first."""
    out = _per_hotel_and_all(_bookings(spark, root, bookings), "arrival_date_month")
    return out.orderBy(month_order("arrival_date_month"), "arrival_date_month", "hotel")


BOOKINGS_BY_MONTH_SQL = _CLEANED_CTE + """
SELECT arrival_date_month, hotel, count(*) AS bookings FROM cleaned
WHERE arrival_date_month IS NOT NULL AND hotel IS NOT NULL GROUP BY arrival_date_month, hotel
UNION ALL
SELECT arrival_date_month, 'All', count(*) FROM cleaned
WHERE arrival_date_month IS NOT NULL AND hotel IS NOT NULL GROUP BY arrival_date_month
"""


def bookings_by_year(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings per arrival year, per hotel and for all hotels."""
    out = _per_hotel_and_all(_bookings(spark, root, bookings), "arrival_date_year")
    return out.orderBy("arrival_date_year", "hotel")


BOOKINGS_BY_YEAR_SQL = _CLEANED_CTE + """
SELECT arrival_date_year, hotel, count(*) AS bookings FROM cleaned
WHERE arrival_date_year IS NOT NULL AND hotel IS NOT NULL GROUP BY arrival_date_year, hotel
UNION ALL
SELECT arrival_date_year, 'All', count(*) FROM cleaned
WHERE arrival_date_year IS NOT NULL AND hotel IS NOT NULL GROUP BY arrival_date_year
"""


def _count_by(b: DataFrame, keys: list[str], name: str = "bookings") -> DataFrame:
    return frequencies(b, keys, name)


def top_countries(
    spark: SparkSession, root: str, k: int = 10, bookings: DataFrame | None = None
) -> DataFrame:
    """The ``k`` countries with the most kept (not cancelled) bookings."""
    b = _bookings(spark, root, bookings).filter(F.col("is_canceled") == 0)
    return top_k(_count_by(b, ["country"]), [F.desc("bookings"), F.col("country")], k)


TOP_COUNTRIES_SQL = _CLEANED_CTE + """
SELECT country, count(*) AS bookings FROM cleaned WHERE is_canceled = 0 AND country IS NOT NULL
GROUP BY country ORDER BY bookings DESC, country LIMIT 10
"""


def stay_length(spark: SparkSession, root: str, k: int = 30, bookings: DataFrame | None = None) -> DataFrame:
    """The ``k`` most common (total nights, hotel) pairs."""
    b = _bookings(spark, root, bookings).withColumn(
        "total_nights", F.col("stays_in_week_nights") + F.col("stays_in_weekend_nights")
    )
    counts = _count_by(b, ["total_nights", "hotel"])
    return top_k(counts, [F.desc("bookings"), F.col("total_nights"), F.col("hotel")], k)


STAY_LENGTH_SQL = _CLEANED_CTE + """
SELECT stays_in_week_nights + stays_in_weekend_nights AS total_nights, hotel, count(*) AS bookings
FROM cleaned WHERE stays_in_week_nights + stays_in_weekend_nights IS NOT NULL AND hotel IS NOT NULL
GROUP BY 1, 2 ORDER BY bookings DESC, total_nights, hotel LIMIT 30
"""


def night_totals(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Total week nights and weekend nights over all cleaned bookings."""
    return _bookings(spark, root, bookings).agg(
        F.sum("stays_in_week_nights").cast("bigint").alias("week_nights"),
        F.sum("stays_in_weekend_nights").cast("bigint").alias("weekend_nights"),
    )


NIGHT_TOTALS_SQL = _CLEANED_CTE + """
SELECT sum(stays_in_week_nights) AS week_nights, sum(stays_in_weekend_nights) AS weekend_nights FROM cleaned
"""


def night_distribution(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings per number of week nights and per number of weekend nights (long form)."""
    b = _bookings(spark, root, bookings).select("stays_in_week_nights", "stays_in_weekend_nights")
    long = to_long(b, [], ["stays_in_week_nights", "stays_in_weekend_nights"], "night_type", "nights")
    return long.groupBy("night_type", "nights").agg(F.count(F.lit(1)).alias("bookings")).orderBy(
        "night_type", "nights"
    )


NIGHT_DISTRIBUTION_SQL = _CLEANED_CTE + """
SELECT 'stays_in_week_nights' AS night_type, stays_in_week_nights AS nights, count(*) AS bookings
FROM cleaned GROUP BY stays_in_week_nights
UNION ALL
SELECT 'stays_in_weekend_nights', stays_in_weekend_nights, count(*) FROM cleaned GROUP BY stays_in_weekend_nights
"""


def customer_types(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings per (customer type, hotel)."""
    return _count_by(_bookings(spark, root, bookings), ["customer_type", "hotel"]).orderBy("customer_type", "hotel")


CUSTOMER_TYPES_SQL = _CLEANED_CTE + """
SELECT customer_type, hotel, count(*) AS bookings FROM cleaned
WHERE customer_type IS NOT NULL AND hotel IS NOT NULL GROUP BY customer_type, hotel
"""


def year_matrix(
    spark: SparkSession,
    root: str,
    hotels: tuple[str, ...] | None = None,
    bookings: DataFrame | None = None,
) -> DataFrame:
    """Arrival year by hotel booking counts, one column per listed (else every) hotel; absent cells stay null."""
    b = _bookings(spark, root, bookings)
    if hotels is None:
        names = (raw(spark, root) if bookings is None else bookings).select("hotel").dropna().distinct()
        hotels = tuple(row["hotel"] for row in names.orderBy("hotel").collect())
    return crosstab(b, ["arrival_date_year"], "hotel", hotels, fill_zero=False).orderBy("arrival_date_year")


YEAR_MATRIX_SQL = _CLEANED_CTE + """
SELECT arrival_date_year,
       CASE WHEN count(*) FILTER (WHERE hotel = 'City Hotel') > 0
            THEN count(*) FILTER (WHERE hotel = 'City Hotel') END AS "City Hotel",
       CASE WHEN count(*) FILTER (WHERE hotel = 'Resort Hotel') > 0
            THEN count(*) FILTER (WHERE hotel = 'Resort Hotel') END AS "Resort Hotel"
FROM cleaned GROUP BY arrival_date_year
"""


def room_matrix(
    spark: SparkSession, root: str, room_types: tuple[str, ...] = ROOM_TYPES, bookings: DataFrame | None = None
) -> DataFrame:
    """Hotel by assigned room type counts; listed types only, empty cells 0."""
    b = _bookings(spark, root, bookings)
    return crosstab(b, ["hotel"], "assigned_room_type", room_types).orderBy("hotel")


ROOM_MATRIX_SQL = _CLEANED_CTE + "SELECT hotel, " + ", ".join(
    f"count(*) FILTER (WHERE assigned_room_type = '{t}') AS {t}" for t in ROOM_TYPES
) + " FROM cleaned GROUP BY hotel"


def room_long(
    spark: SparkSession, root: str, room_types: tuple[str, ...] = ROOM_TYPES, bookings: DataFrame | None = None
) -> DataFrame:
    """The room matrix as (room type, hotel, bookings) rows, zero cells kept."""
    wide = room_matrix(spark, root, room_types, bookings)
    return to_long(wide, ["hotel"], list(room_types), "assigned_room_type", "bookings").select(
        "assigned_room_type", "hotel", "bookings"
    )


ROOM_LONG_SQL = _CLEANED_CTE + """
SELECT t.assigned_room_type, h.hotel, count(c.hotel) AS bookings
FROM (SELECT DISTINCT hotel FROM cleaned) h
CROSS JOIN (SELECT unnest(['A','B','C','D','E','F','G','H','I','K','L','P']) AS assigned_room_type) t
LEFT JOIN cleaned c ON c.hotel IS NOT DISTINCT FROM h.hotel AND c.assigned_room_type = t.assigned_room_type
GROUP BY t.assigned_room_type, h.hotel
"""


def _got_diff_room() -> Column:
    same = F.coalesce(F.col("reserved_room_type") == F.col("assigned_room_type"), F.lit(False))
    return F.when(same, F.lit(0)).otherwise(F.lit(1))


def _any_child() -> Column:
    above = F.coalesce(F.col("children") > 0, F.lit(False)) | F.coalesce(F.col("babies") > 0, F.lit(False))
    return F.when(above, F.lit(1)).otherwise(F.lit(0))


_FLAGS_SQL = """
, flagged AS (
  SELECT *, CASE WHEN coalesce(reserved_room_type = assigned_room_type, false) THEN 0 ELSE 1 END AS got_diff_room,
         CASE WHEN coalesce(children > 0, false) OR coalesce(babies > 0, false) THEN 1 ELSE 0 END
           AS any_child_or_babies
  FROM cleaned
)
"""


def room_changes(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings that got a different room (1) or the reserved one (0)."""
    b = _bookings(spark, root, bookings)
    return b.groupBy(_got_diff_room().alias("got_diff_room")).agg(F.count(F.lit(1)).alias("bookings"))


ROOM_CHANGES_SQL = _CLEANED_CTE + _FLAGS_SQL + """
SELECT got_diff_room, count(*) AS bookings FROM flagged GROUP BY got_diff_room
"""


def corr_room_children(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Correlation of getting a different room with travelling with children or babies."""
    b = _bookings(spark, root, bookings)
    return b.agg(pearson(_got_diff_room(), _any_child()).alias("r"))


def _corr_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN var_samp(CAST({x} AS DOUBLE)) > 0 AND var_samp(CAST({y} AS DOUBLE)) > 0 "
        f"THEN corr(CAST({x} AS DOUBLE), CAST({y} AS DOUBLE)) END"
    )


CORR_ROOM_CHILDREN_SQL = _CLEANED_CTE + _FLAGS_SQL + f"""
SELECT {_corr_sql("got_diff_room", "any_child_or_babies")} AS r FROM flagged
"""


def child_rate_by_room_change(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Share of bookings with children or babies, per room change flag and hotel."""
    b = _bookings(spark, root, bookings).withColumn("got_diff_room", _got_diff_room())
    return flag_rate(b, ["got_diff_room", "hotel"], _any_child(), "bookings", "with_children")


CHILD_RATE_BY_ROOM_CHANGE_SQL = _CLEANED_CTE + _FLAGS_SQL + """
SELECT got_diff_room, hotel, count(*) AS bookings, sum(any_child_or_babies) AS with_children,
       sum(any_child_or_babies) / count(*) AS rate
FROM flagged GROUP BY got_diff_room, hotel
"""


def corr_repeat_cancel(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Correlation of being a repeat guest with cancelling."""
    return _bookings(spark, root, bookings).agg(pearson("is_repeated_guest", "is_canceled").alias("r"))


CORR_REPEAT_CANCEL_SQL = _CLEANED_CTE + f"""
SELECT {_corr_sql("is_repeated_guest", "is_canceled")} AS r FROM cleaned
WHERE is_repeated_guest IS NOT NULL AND is_canceled IS NOT NULL
"""


def cancel_rate_by_repeat(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Cancellation rate of repeat and first-time guests per hotel."""
    b = _bookings(spark, root, bookings)
    return flag_rate(b, ["is_repeated_guest", "hotel"], "is_canceled", "bookings", "cancelled")


CANCEL_RATE_BY_REPEAT_SQL = _CLEANED_CTE + """
SELECT is_repeated_guest, hotel, count(*) AS bookings, sum(is_canceled) AS cancelled,
       sum(is_canceled) / count(*) AS rate
FROM cleaned GROUP BY is_repeated_guest, hotel
"""


def corr_lead_cancel(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Correlation of lead time with cancelling."""
    return _bookings(spark, root, bookings).agg(pearson("lead_time", "is_canceled").alias("r"))


CORR_LEAD_CANCEL_SQL = _CLEANED_CTE + f"""
SELECT {_corr_sql("lead_time", "is_canceled")} AS r FROM cleaned
WHERE lead_time IS NOT NULL AND is_canceled IS NOT NULL
"""


def lead_time_by_cancel(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Mean lead time of cancelled and kept bookings per hotel."""
    return (
        _bookings(spark, root, bookings)
        .groupBy("is_canceled", "hotel")
        .agg(F.avg("lead_time").alias("mean_lead_time"))
    )


LEAD_TIME_BY_CANCEL_SQL = _CLEANED_CTE + """
SELECT is_canceled, hotel, avg(lead_time) AS mean_lead_time FROM cleaned GROUP BY is_canceled, hotel
"""


def corr_requests_children(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Correlation of special requests with travelling with children, overall and per hotel."""
    b = _bookings(spark, root, bookings)
    return with_grand_total(
        b,
        ["hotel"],
        "hotel",
        ALL_HOTELS,
        [pearson("total_of_special_requests", _any_child()).alias("r")],
    )


CORR_REQUESTS_CHILDREN_SQL = _CLEANED_CTE + _FLAGS_SQL + f"""
SELECT coalesce(hotel, 'All') AS hotel,
       {_corr_sql("CASE WHEN total_of_special_requests IS NOT NULL THEN total_of_special_requests END",
                  "CASE WHEN total_of_special_requests IS NOT NULL THEN any_child_or_babies END")} AS r
FROM flagged GROUP BY ROLLUP (hotel)
"""


def top_agents(spark: SparkSession, root: str, k: int = 10, bookings: DataFrame | None = None) -> DataFrame:
    """The ``k`` travel agents with the most bookings, leaving out the filler agent 0."""
    b = _bookings(spark, root, bookings).filter(F.col("agent") != 0)
    return top_k(_count_by(b, ["agent"]), [F.desc("bookings"), F.col("agent")], k)


TOP_AGENTS_SQL = _CLEANED_CTE + """
SELECT agent, count(*) AS bookings FROM cleaned WHERE agent <> 0
GROUP BY agent ORDER BY bookings DESC, agent LIMIT 10
"""


def cancellations_by_meal(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Cancelled bookings per meal plan."""
    b = _bookings(spark, root, bookings).filter(F.col("is_canceled") != 0)
    return b.groupBy("meal").agg(F.count(F.lit(1)).alias("cancelled")).orderBy(F.desc("cancelled"))


CANCELLATIONS_BY_MEAL_SQL = _CLEANED_CTE + """
SELECT meal, count(*) AS cancelled FROM cleaned WHERE is_canceled <> 0 GROUP BY meal
"""


def _with_cancelled(b: DataFrame, keys: list[str]) -> DataFrame:
    return b.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("is_canceled") == 1).alias("cancelled")
    )


def meal_by_hotel(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings and cancellations per (meal plan, hotel)."""
    return _with_cancelled(_bookings(spark, root, bookings), ["meal", "hotel"]).orderBy("meal", "hotel")


MEAL_BY_HOTEL_SQL = _CLEANED_CTE + """
SELECT meal, hotel, count(*) AS bookings, count(*) FILTER (WHERE is_canceled = 1) AS cancelled
FROM cleaned GROUP BY meal, hotel
"""


def market_segments(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings per market segment, most first."""
    return _count_by(_bookings(spark, root, bookings), ["market_segment"]).orderBy(
        F.desc("bookings"), "market_segment"
    )


MARKET_SEGMENTS_SQL = _CLEANED_CTE + """
SELECT market_segment, count(*) AS bookings FROM cleaned WHERE market_segment IS NOT NULL GROUP BY market_segment
"""


def cancellations_by_segment(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Cancelled bookings per (market segment, hotel)."""
    b = _bookings(spark, root, bookings).filter(F.col("is_canceled") == 1)
    return b.groupBy("market_segment", "hotel").agg(F.count(F.lit(1)).alias("cancelled"))


CANCELLATIONS_BY_SEGMENT_SQL = _CLEANED_CTE + """
SELECT market_segment, hotel, count(*) AS cancelled FROM cleaned WHERE is_canceled = 1
GROUP BY market_segment, hotel
"""


def repeat_guests(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings by repeat guests per hotel."""
    b = _bookings(spark, root, bookings).filter(F.col("is_repeated_guest") == 1)
    return b.groupBy("hotel").agg(F.count(F.lit(1)).alias("bookings"))


REPEAT_GUESTS_SQL = _CLEANED_CTE + """
SELECT hotel, count(*) AS bookings FROM cleaned WHERE is_repeated_guest = 1 GROUP BY hotel
"""


def deposit_by_hotel(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Bookings and cancellations per (deposit type, hotel)."""
    return _with_cancelled(_bookings(spark, root, bookings), ["deposit_type", "hotel"]).orderBy(
        "deposit_type", "hotel"
    )


DEPOSIT_BY_HOTEL_SQL = _CLEANED_CTE + """
SELECT deposit_type, hotel, count(*) AS bookings, count(*) FILTER (WHERE is_canceled = 1) AS cancelled
FROM cleaned GROUP BY deposit_type, hotel
"""


def parking_distribution(
    spark: SparkSession, root: str, bins: int = 10, bookings: DataFrame | None = None
) -> DataFrame:
    """Histogram of required parking spaces with a Gaussian kernel density at each bin centre."""
    return histogram_density(_bookings(spark, root, bookings), "required_car_parking_spaces", bins)


def parking_by_cancel(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Mean required parking spaces of cancelled and kept bookings with a 95 percent interval."""
    return mean_interval(_bookings(spark, root, bookings), ["is_canceled"], "required_car_parking_spaces")


PARKING_BY_CANCEL_SQL = _CLEANED_CTE + """
SELECT is_canceled, count(required_car_parking_spaces) AS n, avg(required_car_parking_spaces) AS mean,
       CASE WHEN count(required_car_parking_spaces) >= 2 THEN avg(required_car_parking_spaces)
            - 1.96 * stddev_samp(required_car_parking_spaces) / sqrt(count(required_car_parking_spaces)) END AS ci_low,
       CASE WHEN count(required_car_parking_spaces) >= 2 THEN avg(required_car_parking_spaces)
            + 1.96 * stddev_samp(required_car_parking_spaces) / sqrt(count(required_car_parking_spaces)) END AS ci_high
FROM cleaned GROUP BY is_canceled
"""


# ---------------------------------------------------------------------------
# All reports over one cleaning

# Analyses of the cleaned bookings, by report name.
CLEANED_ANALYSES = {
    "describe": describe,
    "booking_share": booking_share,
    "meal_preference": meal_preference,
    "cancellation_rates": cancellation_rates,
    "bookings_by_month": bookings_by_month,
    "bookings_by_year": bookings_by_year,
    "top_countries": top_countries,
    "stay_length": stay_length,
    "night_totals": night_totals,
    "night_distribution": night_distribution,
    "customer_types": customer_types,
    "year_matrix": year_matrix,
    "room_matrix": room_matrix,
    "room_long": room_long,
    "room_changes": room_changes,
    "corr_room_children": corr_room_children,
    "child_rate_by_room_change": child_rate_by_room_change,
    "corr_repeat_cancel": corr_repeat_cancel,
    "cancel_rate_by_repeat": cancel_rate_by_repeat,
    "corr_lead_cancel": corr_lead_cancel,
    "lead_time_by_cancel": lead_time_by_cancel,
    "corr_requests_children": corr_requests_children,
    "top_agents": top_agents,
    "cancellations_by_meal": cancellations_by_meal,
    "meal_by_hotel": meal_by_hotel,
    "market_segments": market_segments,
    "cancellations_by_segment": cancellations_by_segment,
    "repeat_guests": repeat_guests,
    "deposit_by_hotel": deposit_by_hotel,
    "parking_distribution": parking_distribution,
    "parking_by_cancel": parking_by_cancel,
}


def report(spark: SparkSession, root: str, out: str | None = None) -> dict[str, DataFrame]:
    """Clean the bookings once and return every analysis of the cleaned table, by name.

    :func:`clean` runs first (one full-row shuffle; tables written under
    ``out`` or a new run folder in the shared checkpoint folder); each
    returned DataFrame then reads the written cleaned table, so the raw
    bookings are de-duplicated once for the whole report.
    """
    table = clean(spark, root, out)
    return {name: fn(spark, root, bookings=table) for name, fn in CLEANED_ANALYSES.items()}
