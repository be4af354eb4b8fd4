"""Text fragments shared by the DuckDB statements that specify the analyses.

They spell out, in DuckDB, the exact rounding rules the Spark code follows:
integers throughout, so no double rounding.
"""


def r2_units(num: str, den: str, scale: int = 100) -> str:
    """``num / den`` rounded half away from zero, in ``1/scale`` units (HUGEINT)."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * {scale} * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
    )


def trunc_units(num: str, den: str, scale: int = 10000) -> str:
    """``num / den`` truncated toward zero, in ``1/scale`` units (HUGEINT)."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((({scale} * abs({n})) // abs({d}))) END)"
    )


def units_double(units: str, scale: int = 100) -> str:
    return f"(CAST({units} AS DOUBLE) / {scale})"


def units_text(units: str, scale: int = 100) -> str:
    """Two-decimal text of a unit count, null for null."""
    return f"printf('%.2f', CAST({units} AS DOUBLE) / {scale})"


def percent_text(units: str, scale: int = 100) -> str:
    """``'12.30%'``; ``'%'`` for null (text joining that skips nulls)."""
    return f"concat({units_text(units, scale)}, '%')"


def money_text(units: str) -> str:
    """``'$612.40'``; ``'$'`` for null."""
    return f"concat('$', {units_text(units)})"
