"""Exact decimal rounding for reported metrics.

Every rounded metric is a ratio of integers (seconds over 60, listening over length, a sum over a
count, ...). Rounding such a ratio through binary doubles gives answers that depend on the
engine and on addition order, so the ratio is rounded with integer arithmetic instead:

    n / d to p places, half away from zero  =  sign(n) * ((2|n|10^p + |d|) div 2|d|) / 10^p

and only the final value is converted to a double (the double nearest to that decimal).
Values that were already rounded to p places are summed as exact integers scaled by 10^p.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def rounded_units(n, d, places: int) -> Column:
    """round(n/d, places) times 10^places, as an exact integer (DECIMAL(38,0)).

    NULL when n or d is NULL or d is 0.
    """
    n = _col(n).cast(_WIDE)
    d = _col(d).cast(_WIDE)
    scale = F.lit(10**places).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    q = F.floor(_exact_div(F.abs(n) * scale * two + F.abs(d), F.abs(d) * two))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1)).cast(_WIDE)
    return F.when(d != 0, (q * sign).cast(_WIDE))


def _exact_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative integers (truncating), without a decimal quotient."""
    return (a - F.pmod(a, b)) / b


def round_ratio(n, d, places: int) -> Column:
    """n/d rounded half away from zero to ``places`` decimals, as DOUBLE; NULL when d is 0."""
    return units_to_double(rounded_units(n, d, places), places)


def units_to_double(units: Column, places: int) -> Column:
    """An exact integer count of 10^-places units -> the nearest DOUBLE."""
    return (units.cast("double") / F.lit(float(10**places))).cast("double")


def to_units(value: Column, places: int) -> Column:
    """A DOUBLE already rounded to ``places`` decimals -> its exact integer count of units."""
    return F.round(value * F.lit(float(10**places))).cast("long")


def mean_of_rounded(value: Column, places: int, out_places: int) -> Column:
    """Aggregate: exact mean of values rounded to ``places``, rounded to ``out_places``."""
    total = F.sum(to_units(value, places))
    count = F.count(value)
    return round_ratio(total, count * F.lit(10**places), out_places)


def exact_mean(value: Column, places: int) -> Column:
    """Aggregate: the exact mean of values rounded to ``places``, as the nearest DOUBLE."""
    total = F.sum(to_units(value, places)).cast("double")
    count = F.count(value).cast("double")
    return F.when(count > 0, total / (count * F.lit(float(10**places))))


def exact_sum(value: Column, places: int) -> Column:
    """Aggregate: the exact sum of values rounded to ``places``, as the nearest DOUBLE."""
    return units_to_double(F.sum(to_units(value, places)), places)
