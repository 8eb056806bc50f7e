"""Numeric helpers: lenient casts, safe division and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text, optionally signed, with an optional exponent and
# surrounding blanks.  Spark would otherwise accept forms such as "1d" or
# "Infinity" as doubles.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """Null for NaN and for positive or negative infinity, otherwise the value."""
    col = _col(c)
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(col)


def lenient_double(c: Column | str) -> Column:
    """Decimal text as a finite double; anything else becomes null, never NaN."""
    col = _col(c)
    text = col.cast("string")
    parsed = F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))
    return finite_or_null(parsed)


def lenient_whole(c: Column | str) -> Column:
    """A number written as text, kept as a bigint only if it is whole.

    ``"2020"`` and ``"2020.0"`` give 2020; ``"2020.5"`` and ``"x"`` give null.
    """
    value = lenient_double(c)
    whole = (value == F.floor(value)) & (F.abs(value) < F.lit(9.2e18))
    return F.when(whole, value.cast("bigint"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that is null for a null operand, a zero divisor or a non-finite result."""
    return finite_or_null(F.try_divide(numerator.cast("double"), denominator.cast("double")))


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Round half to even at ``scale`` decimals, on the value's decimal text."""
    return F.bround(_col(c), scale)


def mean_half_even(c: Column | str, scale: int = 2) -> Column:
    """Aggregate: the mean of non-null numbers as decimals, rounded half to even at ``scale`` decimals.

    The numbers are added and divided exactly, up to 15 decimals each, so the
    order of the rows never decides a tie.  A group with a number that has no
    such form (NaN, infinity, or a billion and more) gets its mean in floating point.
    """
    value = _col(c).cast("double")
    plain = F.abs(value) < 1e9  # false for NaN, which is greater than any number
    count = F.count(value).cast("decimal(19,0)")
    total = F.sum(F.when(plain, value).cast("decimal(24,15)")) * F.lit(10 ** scale).cast(f"decimal({scale + 1},0)")
    rest = F.pmod(total, count)
    below = F.floor((total - rest) / count + F.lit(0.5)).cast("long")  # a whole number but for the division's last digits
    up = (2 * rest > count) | ((2 * rest == count) & (F.pmod(below, F.lit(2)) == 1))
    exact = (below + up.cast("long")) / F.lit(10.0 ** scale)
    return F.when(F.count(value) == 0, None).when(F.count_if(~plain) > 0, round_half_even(F.avg(value), scale)).otherwise(exact)
