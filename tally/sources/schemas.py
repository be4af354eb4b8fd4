"""Declared schemas of the domain tables.

Each analysis reads its inputs with these types. ``MAX_LENGTHS`` lists the
text columns whose declared type carries a length limit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object], required: tuple[str, ...] = ()) -> StructType:
    return StructType([StructField(n, t, n not in required) for n, t in fields])


S, I, L, D, DT, TS = StringType(), IntegerType(), LongType(), DoubleType(), DateType(), TimestampNTZType()

CUSTOMERS = _schema(
    ("customer_id", S),
    ("age_group", S),
    ("city", S),
    ("occupation", S),
    ("gender", S),
    ("marital_status", S),
    ("avg_income", I),
)
CUSTOMER_KEY = ("customer_id",)

SPENDS = _schema(
    ("customer_id", S),
    ("month", S),
    ("category", S),
    ("payment_type", S),
    ("spend", I),
)

ATHLETE_EVENTS = _schema(
    ("id", L),
    ("name", S),
    ("sex", S),
    ("age", S),
    ("height", S),
    ("weight", S),
    ("team", S),
    ("noc", S),
    ("games", S),
    ("year", I),
    ("season", S),
    ("city", S),
    ("sport", S),
    ("event", S),
    ("medal", S),
)

NOC_REGIONS = _schema(("noc", S), ("region", S), ("notes", S))

DIM_DATE = _schema(("date", DT), ("fiscal_year", I), ("quarter", S))

SALES_BY_MAKERS = _schema(
    ("date", DT),
    ("vehicle_category", S),
    ("maker_name", S),
    ("sales_count", I),
)

SALES_BY_STATE = _schema(
    ("date", DT),
    ("state", S),
    ("vehicle_category", S),
    ("electric_vehicles_sold", I),
    ("total_vehicles_sold", I),
)

HOTEL_BOOKINGS = _schema(
    ("hotel", S),
    ("is_canceled", I),
    ("lead_time", I),
    ("arrival_date_year", I),
    ("arrival_date_month", S),
    ("arrival_date_week_number", I),
    ("arrival_date_day_of_month", I),
    ("stays_in_weekend_nights", I),
    ("stays_in_week_nights", I),
    ("adults", I),
    ("children", I),
    ("babies", I),
    ("meal", S),
    ("country", S),
    ("market_segment", S),
    ("distribution_channel", S),
    ("is_repeated_guest", I),
    ("previous_cancellations", I),
    ("previous_bookings_not_canceled", I),
    ("reserved_room_type", S),
    ("assigned_room_type", S),
    ("booking_changes", I),
    ("deposit_type", S),
    ("agent", I),
    ("company", I),
    ("days_in_waiting_list", I),
    ("customer_type", S),
    ("adr", D),
    ("required_car_parking_spaces", I),
    ("total_of_special_requests", I),
    ("reservation_status", S),
    ("reservation_status_date", DT),
)

RETAIL_LINES = _schema(
    ("invoice", S),
    ("stock_code", S),
    ("description", S),
    ("quantity", I),
    ("invoice_date", TS),
    ("price", D),
    ("customer_id", L),
    ("country", S),
)

# Text columns declared with a maximum length, in characters.
MAX_LENGTHS = {"card_customers": {"age_group": 10}}

# Declared schema of each raw domain table.
DECLARED = {
    "card_customers": CUSTOMERS,
    "card_spends": SPENDS,
    "athlete_events": ATHLETE_EVENTS,
    "athlete_events_noc_regions": NOC_REGIONS,
    "dim_date": DIM_DATE,
    "sales_by_makers": SALES_BY_MAKERS,
    "sales_by_state": SALES_BY_STATE,
    "hotel_bookings": HOTEL_BOOKINGS,
    "retail_sheet_2009_2010": RETAIL_LINES,
    "retail_sheet_2010_2011": RETAIL_LINES,
}
