"""Exact rounding and number formatting as Spark column expressions.

Ratios in the reports are rounded or truncated to a fixed number of decimals.
Doing that on doubles (or on Spark's six-digit decimal quotients) rounds
twice and can move the last digit, so every helper here works on integers:
a value rounded to ``places`` decimals is carried as an integer count of
``10 ** -places`` units (hundredths by default). Integer division keeps the
answer exact for any input size, and ``decimal(38, 0)`` keeps products from
overflowing ``bigint``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(n: Column, d: Column) -> Column:
    """Exact quotient of two non-negative whole decimals, rounded down."""
    return ((n - n % d) / d).cast("bigint")


def round_ratio_units(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero, as a count of ``10**-places`` units.

    Exact for integral inputs whose result fits in a bigint (ratios, shares
    and means do). Null when either side is null or ``den`` is 0.
    ``round_ratio_units(201, 200)`` is 101 (1.01); ``(-201, 200)`` is -101.
    """
    n = _col(num).cast(_WIDE)
    d = F.nullif(_col(den).cast(_WIDE), F.lit(0).cast(_WIDE))
    scale = 10**places
    magnitude = _int_div(F.abs(n) * (2 * scale) + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    return F.when(negative, -magnitude).otherwise(magnitude)


def trunc_ratio_units(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` truncated toward zero, as a count of ``10**-places`` units.

    Null when either side is null or ``den`` is 0. 29 of 100 at ``places=4``
    (a percentage with two decimals) is 2900; 2 of 3 is 6666.
    """
    n = _col(num).cast(_WIDE)
    d = F.nullif(_col(den).cast(_WIDE), F.lit(0).cast(_WIDE))
    magnitude = _int_div(F.abs(n) * (10**places), F.abs(d))
    negative = (n < 0) != (d < 0)
    return F.when(negative, -magnitude).otherwise(magnitude)


def units_to_double(units: Column | str, places: int = 2) -> Column:
    """The number a unit count stands for, as a double (nearest double to the exact value)."""
    return _col(units).cast("double") / F.lit(10**places).cast("double")


def decimal_text(units: Column | str, places: int = 2) -> Column:
    """Plain text with exactly ``places`` decimals: no padding, separators or exponent."""
    exact = (_col(units).cast(_WIDE) / F.lit(10**places)).cast(f"decimal(38,{places})")
    return exact.cast("string")


def as_percent(units: Column | str, places: int = 2, null_as_sign: bool = True) -> Column:
    """``'12.30%'`` from a unit count.

    With ``null_as_sign`` a null value gives ``'%'`` (text joining that skips
    nulls); otherwise the result is null.
    """
    text = decimal_text(units, places)
    if null_as_sign:
        return F.concat_ws("", text, F.lit("%"))
    return F.concat(text, F.lit("%"))


def as_money(units: Column | str, places: int = 2) -> Column:
    """``'$612.40'`` from a unit count; a null value gives ``'$'``."""
    return F.concat_ws("", F.lit("$"), decimal_text(units, places))


def band(value: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by inclusive upper bound: the first ``bounds[i]`` that ``value`` does not exceed.

    ``labels`` has one more entry than ``bounds``: the label above the last
    bound. Like SQL ``CASE``, a null value falls through to that last label.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("band needs exactly one more label than bounds")
    v = _col(value)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = (F.when if expr is None else expr.when)(v <= F.lit(bound), F.lit(label))
    if expr is None:
        return F.lit(labels[0])
    return expr.otherwise(F.lit(labels[-1]))
