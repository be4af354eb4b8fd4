"""Text predicates and category orderings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order, as they appear in the source data.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def starts_with(value: Column | str, prefix: str) -> Column:
    """Case-sensitive prefix test that is false, never null, for a missing value."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v.startswith(prefix), F.lit(False))


def order_by_list(value: Column | str, values: Sequence[str]) -> Column:
    """Position of ``value`` in a caller-given order (1-based); unknown values sort last."""
    v = F.col(value) if isinstance(value, str) else value
    pos = F.array_position(F.array(*[F.lit(x) for x in values]), v)
    return F.when(pos > 0, pos).otherwise(F.lit(len(values) + 1))


def month_order(value: Column | str) -> Column:
    """Calendar position of an English month name; other names sort after December."""
    return order_by_list(value, MONTH_NAMES)
