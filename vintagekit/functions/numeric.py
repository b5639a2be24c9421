"""Exact numeric helpers: text to number, and half-up rounding of ratios.

Spark divides decimals with a bounded result scale and rounds there, so rounding a
quotient again can round twice. :func:`div_round_half_up` avoids that by working on
integers: round(a / b, s) half away from zero is ``sign * ((2|a|10^s + |b|) div 2|b|)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation: optional sign, digits, optional point and digits.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number; null text gives false."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def digits_only_bigint(c: str | Column) -> Column:
    """The text as BIGINT when it is only ASCII digits (and fits), else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("decimal(38,0)")).try_cast("bigint")


def round_text_half_up(c: str | Column, scale: int) -> Column:
    """Numeric text rounded half-up to ``scale`` places, as DECIMAL(38, scale).

    Null when the text is not a number or has more than 20 integer digits.
    """
    c = _col(c)
    exact = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("decimal(38,18)"))
    return F.round(exact, scale).cast(f"decimal(38,{scale})")


def decimal_text(c: str | Column, scale: int) -> Column:
    """Plain decimal text of a number with exactly ``scale`` places (no grouping)."""
    c = _col(c)
    if scale == 0:
        return c.cast("decimal(38,0)").cast("string")
    return c.cast(f"decimal(38,{scale})").cast("string")


def div_round_half_up(num: Column, den: Column, scale: int, multiplier: int = 1,
                      input_scale: int = 3) -> Column:
    """round_half_up(multiplier * num / den, scale) computed exactly.

    ``num`` and ``den`` are exact numbers with at most ``input_scale`` places. Returns
    DECIMAL(18, scale); null when either is null or ``den`` is zero.
    """
    unit = 10 ** input_scale
    a = (num.cast("decimal(38,6)") * F.lit(unit)).cast("decimal(38,0)")
    b = (den.cast("decimal(38,6)") * F.lit(unit)).cast("decimal(38,0)")
    a_abs = F.abs(a) * F.lit(multiplier * 10 ** scale)
    b_abs = F.abs(b)
    magnitude = _int_div(F.lit(2) * a_abs + b_abs, F.lit(2) * b_abs)
    signed = F.when((F.signum(a) * F.signum(b)) < 0, -magnitude).otherwise(magnitude)
    value = signed / F.lit(10 ** scale).cast("decimal(38,0)")
    return F.when(b != 0, value.cast(f"decimal(18,{scale})"))


def _int_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative integral decimals, toward zero."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
