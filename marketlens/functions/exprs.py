"""Exact arithmetic and date helpers as JVM-side column expressions.

Rates and means are computed from exact integer or decimal sums and rounded
once, half away from zero.  The rounding is done in whole numbers, so a value
such as 283.29 / 2 rounds to 141.65 and one just below a half rounds down,
however large the sums are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, places: int, precision: int = 10) -> Column:
    """``num / den`` rounded half away from zero to ``places``; NULL when ``den`` is 0.

    Both are columns or SQL expressions of exact values (integers, or decimals of
    at most two places).  Scale a percentage by multiplying the numerator by 100.
    """
    # Hundredths as whole numbers; the factors are the same on both sides.
    n, d = ((side if isinstance(side, Column) else F.expr(side)).cast("decimal(26,2)") * 100 for side in (num, den))
    n, d = n.cast("decimal(26,0)"), d.cast("decimal(26,0)")
    scale = F.lit(10**places)
    rounded = F.call_function("div", 2 * F.abs(n) * scale + F.abs(d), F.nullif(2 * F.abs(d), F.lit(0)))
    signed = rounded.cast("decimal(20,0)") * (F.sign(n) * F.sign(d)).cast("int")
    return (signed / scale).cast(DecimalType(precision, places))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from ``start`` to ``end`` (timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` as a double; NULL if either is NULL."""
    return micros_between(start, end) / F.lit(float(_MICROS_PER_DAY))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from ``start`` to ``end`` (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def months_between_buckets(later: Column | str, earlier: Column | str) -> Column:
    """12 x year difference + month difference of two dates (calendar months apart)."""
    later, earlier = _col(later), _col(earlier)
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def short_id(c: Column | str, keep: int = 12) -> Column:
    """First ``keep`` characters of an id followed by '...', for display."""
    return F.concat(F.substring(_col(c), 1, keep), F.lit("..."))


MICROS_PER_DAY = _MICROS_PER_DAY


def sql_ratio(num: str, den: str, places: int, precision: int = 10) -> str:
    """SQL text for ``ratio`` in engines without exact decimal division (e.g. DuckDB).

    ``num`` and ``den`` must be integer expressions (scale money to cents
    first).  Rounds half away from zero in integer arithmetic, so the result
    agrees digit for digit with ``ratio``.
    """
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    scale = 10**places
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    rounded = f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d}))))"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST({rounded} AS DECIMAL(38,0)) * {unit} "
        f"AS DECIMAL({precision},{places})) END)"
    )


def sql_cents(expr: str) -> str:
    """SQL text turning a 2-place decimal amount into integer cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"
