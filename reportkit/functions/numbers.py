"""Numeric expressions with report semantics for missing values.

A missing total (NULL) acts as 0 in a difference, and a ratio whose divisor
is missing or zero is missing rather than an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportkit.functions.dates import as_col


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; NULL when either side is NULL or ``den`` is 0."""
    num, den = as_col(num).cast("double"), as_col(den).cast("double")
    return F.when(den != 0, num / den)


def growth(current: Column | str, prior: Column | str) -> Column:
    """``(current - prior) / prior`` with a missing current counted as 0.

    -1 when there is no current value, NULL when there is no prior value or it is 0.
    """
    current, prior = as_col(current), as_col(prior)
    return ratio(F.coalesce(current.cast("double"), F.lit(0.0)) - prior.cast("double"), prior)


def compound_rate(current: Column | str, base: Column | str, years: float) -> Column:
    """Compound annual growth ``r ** (1 / years) - 1`` with ``r = current / base``.

    A missing current counts as 0; a missing or zero base makes ``r`` 0, so the
    rate is -1; a negative ``r`` has no real root and gives NULL.
    """
    current, base = as_col(current).cast("double"), as_col(base).cast("double")
    r = F.when(base.isNull() | (base == 0), F.lit(0.0)).otherwise(F.coalesce(current, F.lit(0.0)) / base)
    return F.when(r >= 0, F.pow(r, F.lit(1.0 / years)) - 1)


def missing_as_null(x: Column | str) -> Column:
    """NaN read as missing, like NULL, so aggregates skip it."""
    x = as_col(x)
    return F.when(~F.isnan(x), x)


def money(x: Column | str, precision: int = 38) -> Column:
    """Totals of money as ``decimal(precision, 2)``."""
    return as_col(x).cast(f"decimal({precision},2)")


PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def lenient_number(text: Column | str, type_name: str = "double") -> Column:
    """Text to a number after trimming outer spaces; anything that is not a plain
    decimal number (``NULL``, empty, ``n/a``, ``1,000``) becomes NULL, never an error."""
    t = F.trim(as_col(text))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(type_name))
