"""Hotel stays in the calendar: rooms taken each night, and the rates of booking early or late.

All analyses read the cleaned bookings of :mod:`tally.plans.hotel` and accept
them through ``bookings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.numeric import band
from tally.functions.text import month_order
from tally.operators.statistics import exact_quantiles
from tally.plans.hotel import _CLEANED_CTE, _bookings

#: Days between booking and arrival, by inclusive upper bound.
AHEAD = {"0-7": 7, "8-30": 30, "31-90": 90, "91-180": 180, "181+": None}


def arrival_date() -> Column:
    """Date of arrival, or null where year, month name and day name no real date."""
    year, day, month = F.col("arrival_date_year"), F.col("arrival_date_day_of_month"), month_order("arrival_date_month")
    known = year.between(1, 9999) & (month <= 12) & day.between(1, 31)
    date = F.date_add(F.make_date(F.when(known, year), F.when(known, month), F.when(known, F.lit(1))), day - 1)
    return F.when(F.month(date) == month, date)


def nightly_occupancy(spark: SparkSession, root: str, bookings: DataFrame | None = None) -> DataFrame:
    """Per hotel and night: rooms taken, guests, and the sum of daily rates, from bookings that were kept.

    A booking takes one room for all its nights, from the arrival date on.
    Bookings are added up per arrival date and length first, so only one row
    for each of these is spread over its nights.
    """
    kept = _bookings(spark, root, bookings).where("is_canceled = 0").withColumn("arrival", arrival_date())
    nights = F.col("stays_in_week_nights") + F.col("stays_in_weekend_nights")
    stays = kept.withColumn("nights", nights).where("arrival is not null and nights > 0").groupBy("hotel", "arrival", "nights")
    stays = stays.agg(
        F.count("*").alias("rooms"),
        F.sum(sum(F.coalesce(guest, F.lit(0)) for guest in ("adults", "children", "babies"))).alias("guests"),
        F.sum("adr").alias("room_revenue"),
    )
    night = F.explode(F.sequence("arrival", F.date_add("arrival", F.col("nights") - 1))).alias("night")
    spread = stays.select("hotel", night, "rooms", "guests", "room_revenue")
    return spread.groupBy("hotel", "night").agg(*(F.sum(name).alias(name) for name in ("rooms", "guests", "room_revenue")))


NIGHTLY_OCCUPANCY_SQL = _CLEANED_CTE + """
, stays AS (
  SELECT hotel, try_cast(try_strptime(concat_ws(' ', arrival_date_year, arrival_date_month, arrival_date_day_of_month),
                                      '%Y %B %-d') AS DATE) AS arrival,
         stays_in_week_nights + stays_in_weekend_nights AS nights,
         coalesce(adults, 0) + coalesce(children, 0) + coalesce(babies, 0) AS guests, adr
  FROM cleaned WHERE is_canceled = 0
)
SELECT hotel, CAST(arrival + CAST(n AS INTEGER) AS DATE) AS night, count(*) AS rooms,
       CAST(sum(guests) AS BIGINT) AS guests, sum(adr) AS room_revenue
FROM (SELECT *, unnest(range(nights)) AS n FROM stays WHERE arrival IS NOT NULL) GROUP BY 1, 2
"""


def best_rates(
    spark: SparkSession, root: str, bookings: DataFrame | None = None, ahead: dict[str, int | None] = AHEAD
) -> DataFrame:
    """Per hotel, arrival month and time of booking: bookings, their median daily rate, and its rank from the lowest.

    ``ahead`` names bands of days between booking and arrival with their last
    day, the last band without one. Bookings without a positive rate are left
    out; equal medians share a rank.
    """
    *bounds, _ = ahead.values()
    keys = ["hotel", "arrival_date_month", "booked_ahead"]
    priced = _bookings(spark, root, bookings).where("adr > 0").withColumn("booked_ahead", band("lead_time", bounds, list(ahead)))
    priced = priced.select(F.struct(*keys).alias("group"), "adr")
    medians = exact_quantiles(priced, "group", "adr", [0.5], ["median"])
    counts = priced.groupBy("group").agg(F.count("*").alias("bookings"))
    rates = counts.join(medians, "group").select("group.*", "bookings", F.round("median", 4).alias("median_adr"))
    cheapest = Window.partitionBy("hotel", "arrival_date_month").orderBy("median_adr")
    return rates.withColumn("rate_rank", F.rank().over(cheapest))


BEST_RATES_SQL = _CLEANED_CTE + """
, rates AS (
  SELECT hotel, arrival_date_month,
         CASE WHEN lead_time <= 7 THEN '0-7' WHEN lead_time <= 30 THEN '8-30' WHEN lead_time <= 90 THEN '31-90'
              WHEN lead_time <= 180 THEN '91-180' ELSE '181+' END AS booked_ahead,
         count(*) AS bookings, round(median(adr), 4) AS median_adr
  FROM cleaned WHERE adr > 0 GROUP BY 1, 2, 3
)
SELECT *, CAST(rank() OVER (PARTITION BY hotel, arrival_date_month ORDER BY median_adr) AS INTEGER) AS rate_rank FROM rates
"""
