"""Exact numeric expressions.

Money stays decimal end to end. Ratios that are shown rounded are computed
with integer arithmetic so that half-way cases round away from zero exactly,
whatever the size of the operands; floating point never decides a tie.
Sums of floating-point measures go through decimals so the result does not
depend on the order in which partitions are combined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = T.DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pow10(n: int) -> Column:
    return F.lit(Decimal(10) ** n).cast(_INT)


def round_ratio(
    num: Column | str,
    den: Column | str,
    places: int,
    num_scale: int = 0,
    den_scale: int = 0,
    precision: int = 20,
) -> Column:
    """round(num / den, places) as decimal(precision, places), half away from zero.

    ``num_scale`` and ``den_scale`` are the decimal scales of the operands (0
    for integers). NULL when ``den`` is NULL or zero. A result that does not fit
    ``precision`` digits fails the job, since NULL would read as "no value".
    """
    n, d = _col(num), _col(den)
    n_int = (n * _pow10(num_scale)).cast(_INT)
    d_int = (d * _pow10(den_scale)).cast(_INT)
    shift = den_scale - num_scale + places
    if shift >= 0:
        n_int = (n_int * _pow10(shift)).cast(_INT)
    else:
        d_int = (d_int * _pow10(-shift)).cast(_INT)
    two = F.lit(2).cast(_INT)
    mag = F.call_function("div", (F.abs(n_int) * two + F.abs(d_int)).cast(_INT), (F.abs(d_int) * two).cast(_INT))
    signed = F.when((n_int < 0) != (d_int < 0), -mag).otherwise(mag)
    scaled = signed.cast(_INT) * F.lit(Decimal(1).scaleb(-places))
    return F.when(d_int != 0, scaled.cast(T.DecimalType(precision, places)))


def exact_sum(c: Column | str, scale: int = 6) -> Column:
    """Sum of a floating-point column as exact decimal(24, scale) values, returned as double."""
    return F.sum(_col(c).cast(T.DecimalType(24, scale))).cast(T.DoubleType())


def exact_avg(c: Column | str, scale: int = 6) -> Column:
    """Mean of the non-NULL values, summed exactly, as double (NULL when none)."""
    v = _col(c)
    return (F.sum(v.cast(T.DecimalType(24, scale))).cast(T.DoubleType()) / F.count(v)).cast(T.DoubleType())


def round_half_away(c: Column | str, places: int, scale: int = 10) -> Column:
    """Round a double to ``places`` half away from zero after clearing binary noise.

    The value is first fixed to ``scale`` decimal places, so a double that
    prints as 12.35 rounds to 12.4 even if its binary value is a hair lower.
    """
    return F.round(_col(c).cast(T.DecimalType(38, scale)), places)
