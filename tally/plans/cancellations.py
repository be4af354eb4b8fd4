"""The chance that a hotel booking gets cancelled, learnt from earlier bookings.

A logistic regression over what is known before arrival. Numbers enter as
bands, so their effect may rise and fall; every value of every column is
hashed to one of a fixed number of weights, so new countries or agents need no
dictionary and the model stays small however many there are.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.hotel import _bookings

#: Known before arrival, taken as they are.
CATEGORIES = (
    "hotel",
    "arrival_date_month",
    "meal",
    "country",
    "market_segment",
    "distribution_channel",
    "is_repeated_guest",
    "reserved_room_type",
    "deposit_type",
    "agent",
    "company",
    "customer_type",
)
#: Known before arrival, taken as bands between powers of two.
NUMBERS = (
    "lead_time",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "babies",
    "previous_cancellations",
    "previous_bookings_not_canceled",
    "booking_changes",
    "days_in_waiting_list",
    "adr",
    "required_car_parking_spaces",
    "total_of_special_requests",
)
SHOWN = (
    "hotel",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_day_of_month",
    "lead_time",
    "deposit_type",
    "is_canceled",
)


def _band(name: str) -> Column:
    """-1 below zero, else how often one more than the value can be halved."""
    value = F.col(name).cast("double")
    return F.when(value < 0, -1).otherwise(F.floor(F.log2(F.greatest(value, F.lit(0.0)) + 1))).cast("string").alias(name)


def cancellation_risk(
    spark: SparkSession,
    root: str,
    bookings: DataFrame | None = None,
    first_year: int = 2017,
    weights: int = 1 << 12,
    penalty: float = 1e-3,
) -> DataFrame:
    """Bookings that arrive from ``first_year`` on with ``cancel_probability``, learnt from all earlier ones.

    What happens after the booking (status, assigned room) is not read. With
    earlier bookings of one outcome only, their share is the probability of
    all; without any it is one half.
    """
    rows = _bookings(spark, root, bookings)
    known = [F.col(name).cast("string").alias(name) for name in CATEGORIES] + [_band(name) for name in NUMBERS]
    past = rows.where((F.col("arrival_date_year") < first_year) & F.col("is_canceled").isNotNull())
    later = rows.where(F.col("arrival_date_year") >= first_year).select(*SHOWN, F.struct(*known).alias("known"))
    n, cancelled = past.agg(F.count("*"), F.sum("is_canceled")).first()
    if not n or cancelled in (0, n):
        return later.select(*SHOWN, F.lit(cancelled / n if n else 0.5).alias("cancel_probability"))

    hasher = FeatureHasher(inputCols=[*CATEGORIES, *NUMBERS], outputCol="features", numFeatures=weights)
    learner = LogisticRegression(labelCol="is_canceled", regParam=penalty, maxIter=50, standardization=False)
    model = learner.fit(hasher.transform(past.select(F.col("is_canceled").cast("double").alias("is_canceled"), *known)))
    features = hasher.transform(later.select(F.struct(*SHOWN).alias("shown"), "known.*"))
    scored = model.setFeaturesCol("features").transform(features.select("shown", "features"))
    return scored.select("shown.*", vector_to_array("probability")[1].alias("cancel_probability"))
