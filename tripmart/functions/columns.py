"""Per-row column expressions used to type and derive silver trip fields.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import D10


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def nz(column: str | Column) -> Column:
    """NULL as 0.0."""
    return F.coalesce(_c(column), F.lit(0.0))


def to_money(column: str | Column) -> Column:
    """Round a double half-up to cents from its shortest decimal form.

    NaN, infinities and values beyond decimal(10,2) give NULL instead of
    failing the job, so validation can reject the row.

    Writing a double out in decimal is slow. Below 99,999 the product by 100 is
    within a millionth of the true cents, so unless it lies near a half cent its
    nearest whole number is the answer; only the other values are written out.
    """
    value = _c(column)
    cents = value * F.lit(100.0)
    whole = F.rint(cents)
    clear = (F.abs(value) < 99_999) & (F.abs(cents - whole) < 0.4999)
    # decimal(7,0) times decimal(2,2) is decimal(10,2), so no further cast is needed.
    return F.when(clear, whole.cast("int").cast("decimal(7,0)") * F.lit(Decimal("0.01"))).otherwise(value.try_cast(D10))


def money(column: str | Column) -> Column:
    """NULL as 0, then rounded to cents (see :func:`to_money`)."""
    return to_money(nz(column))


def flag_is_yes(column: str | Column) -> Column:
    """True only for exactly ``'Y'``; lower case, blanks and NULL are false."""
    return _c(column).eqNullSafe(F.lit("Y"))


def day_name(ts: str | Column) -> Column:
    """Full English day name, ``'Unknown'`` when the time is missing."""
    return F.coalesce(F.date_format(_c(ts), "EEEE"), F.lit("Unknown"))


def weekend_flag(ts: str | Column) -> Column:
    """Saturday or Sunday; false when the time is missing."""
    return F.coalesce(F.dayofweek(_c(ts)).isin(1, 7), F.lit(False))


def duration_minutes(seconds: str | Column) -> Column:
    """Recorded trip seconds as minutes in cents; NULL stays NULL."""
    return to_money(_c(seconds) / F.lit(60.0))


def sum_of(columns: list[str]) -> Column:
    """Left-to-right double sum of columns, NULL as 0, rounded once to cents."""
    total = nz(columns[0])
    for name in columns[1:]:
        total = total + nz(name)
    return to_money(total)


def average_speed(miles: str | Column, seconds: str | Column) -> Column:
    """Miles per hour from raw miles and recorded seconds; NULL unless seconds > 0."""
    secs = _c(seconds)
    return to_money(F.when(secs > 0, _c(miles) / (secs / F.lit(3600.0))))


def airport_flag(fee: str | Column) -> Column:
    """A trip that paid an airport fee."""
    return nz(fee) > 0
