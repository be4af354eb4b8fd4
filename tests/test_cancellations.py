"""Cancellation probabilities: quality on later bookings, and what may not change them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tally.plans import hotel
from tally.plans.cancellations import cancellation_risk


def order_quality(scores: np.ndarray, cancelled: np.ndarray) -> float:
    """Share of pairs of a cancelled and a kept booking in which the cancelled one scores higher; ties count half."""
    kept = np.sort(scores[~cancelled])
    below, upto = (np.searchsorted(kept, scores[cancelled], side) for side in ("left", "right"))
    return float((below + upto).mean() / 2 / len(kept))


def test_later_bookings_are_ordered_and_calibrated(spark, data_dir):
    rows = cancellation_risk(spark, f"{data_dir}/sf0.1").select("is_canceled", "cancel_probability").toPandas()
    scores, cancelled = rows["cancel_probability"].to_numpy(), rows["is_canceled"].to_numpy() == 1
    assert len(rows) >= 2000 and ((scores >= 0) & (scores <= 1)).all()
    assert order_quality(scores, cancelled) >= 0.7
    assert abs(scores.mean() - cancelled.mean()) <= 0.05


def test_what_happens_later_never_changes_a_score(spark, odd):
    rows = hotel.cleaned(spark, odd).withColumn("country", F.when(F.col("arrival_date_year") >= 2017, "new").otherwise(F.col("country")))
    later = F.col("arrival_date_year") >= 2017
    changed = {
        "is_canceled": 1 - F.col("is_canceled"),
        "reservation_status": F.lit("No-Show"),
        "reservation_status_date": F.lit(None).cast("date"),
        "assigned_room_type": F.lit("P"),
    }
    other = rows.withColumns({name: F.when(later, value).otherwise(F.col(name)) for name, value in changed.items()})
    other = other.unionByName(other.where(later).limit(3))
    shown = ["hotel", "arrival_date_month", "arrival_date_day_of_month", "lead_time", "deposit_type", "cancel_probability"]
    before, after = (
        {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in cancellation_risk(spark, odd, bookings=df).select(*shown).collect()}
        for df in (rows, other)
    )
    assert before == after and before


def test_without_earlier_outcomes_all_score_alike(spark, odd):
    rows = hotel.cleaned(spark, odd)
    none = cancellation_risk(spark, odd, bookings=rows.where("arrival_date_year >= 2017"))
    kept = cancellation_risk(spark, odd, bookings=rows.where("arrival_date_year >= 2017 or is_canceled = 0"))
    assert {r[0] for r in none.select("cancel_probability").distinct().collect()} == {0.5}
    assert {r[0] for r in kept.select("cancel_probability").distinct().collect()} == {0.0}
