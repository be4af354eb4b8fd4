"""Column-level helpers: exact rounding, display text and small predicates."""

from tally.functions.numeric import (
    as_money,
    as_percent,
    band,
    decimal_text,
    round_ratio_units,
    trunc_ratio_units,
    units_to_double,
)
from tally.functions.text import month_order, starts_with

__all__ = [
    "as_money",
    "as_percent",
    "band",
    "decimal_text",
    "month_order",
    "round_ratio_units",
    "starts_with",
    "trunc_ratio_units",
    "units_to_double",
]
