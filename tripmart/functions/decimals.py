"""Exact decimal ratios and means, rounded half-up.

Spark divides decimals exactly and rounds the quotient half-up at the result
scale. The operands are cast to narrow decimals first so that the quotient
keeps at least 14 fractional digits before the final rounding: rounding twice
can then only differ from rounding once for denominators above 10**12.
Longs are cast too, because long / long would be a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def to_cents(column: str | Column) -> Column:
    """A decimal(10,2) as a whole number of cents, which sums much faster than wide decimals do."""
    return F.rint(_c(column).cast("double") * F.lit(100.0)).cast("long")


def from_cents(column: str | Column) -> Column:
    """A whole number of cents as decimal(22,2)."""
    return _c(column).cast(DecimalType(19, 0)) * F.lit(Decimal("0.01"))


def exact_ratio(num: str | Column, den: str | Column, scale: int, out: DecimalType,
                num_type: DecimalType = DecimalType(24, 2),
                den_type: DecimalType = DecimalType(22, 2)) -> Column:
    """``num / den`` rounded half-up to ``scale`` places; NULL when ``den`` is 0 or NULL."""
    quotient = F.try_divide(_c(num).cast(num_type), _c(den).cast(den_type))
    return F.round(quotient, scale).cast(out)


def percent_of(num: str | Column, den: str | Column, out: DecimalType = DecimalType(12, 2),
               num_type: DecimalType = DecimalType(22, 2),
               den_type: DecimalType = DecimalType(22, 2)) -> Column:
    """``num * 100 / den`` rounded half-up to 2 places; NULL when ``den`` is 0 or NULL.

    ``num_type`` must hold ``num`` itself; the product by 100 gets three more digits.
    """
    scaled = _c(num).cast(num_type) * F.lit(100)
    return exact_ratio(scaled, den, 2, out,
                       num_type=DecimalType(num_type.precision + 3, num_type.scale),
                       den_type=den_type)


def exact_mean(total: str | Column, count: str | Column, scale: int, out: DecimalType) -> Column:
    """Mean from a decimal sum and a count of non-NULL values, rounded half-up.

    NULL when no value was counted.
    """
    quotient = F.try_divide(_c(total).cast(DecimalType(22, 2)), _c(count).cast(DecimalType(20, 0)))
    return F.round(quotient, scale).cast(out)


def mean6_then_cents(total: str | Column, count: str | Column) -> Column:
    """A mart average: exact mean rounded half-up to 6 places, then to cents."""
    return exact_mean(total, count, 6, DecimalType(14, 6)).cast(DecimalType(10, 2))
