"""Date expressions shared by the calendar dimensions and the measures.

All functions take and return ``Column`` objects and stay JVM-side, so they
fuse into whole-stage code generation.  Week and fiscal rules:

* day of week ``dow = pmod(weekday(d) - s, 7)``, ``s`` being 0 for weeks that
  start on Monday and 6 for weeks that start on Sunday;
* week of year ``floor((day_of_year - 1 + dow(1 January)) / 7) + 1``, so week 1
  holds 1 January (this is *not* ISO numbering and reaches 54);
* the fiscal year is named for the calendar year it ends in: fiscal parts are
  the calendar parts of the date shifted ``(13 - start_month) % 12`` months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_START = {"mon": 0, "sun": 6}


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Date to an integer ``yyyyMMdd`` key."""
    d = as_col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key to a date; NULL when the key is not a valid date."""
    return F.try_to_date(as_col(k).cast("string"), "yyyyMMdd")


def month_start_key(k: Column | str) -> Column:
    """Key of the first day of the key's month: ``key - key % 100 + 1``."""
    k = as_col(k)
    return (k - k % 100 + 1).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def month_index(d: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month - 1``; consecutive months differ by 1."""
    d = as_col(d)
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def month_of_index(mi: Column | str) -> Column:
    """First day of the month with month index ``mi``."""
    mi = as_col(mi)
    return F.make_date(F.floor(mi / 12).cast("int"), (F.pmod(mi, F.lit(12)) + 1).cast("int"), F.lit(1))


def shift_months(d: Column | str, months: int) -> Column:
    """Shift by whole months, keeping the day number and clipping to the month's length.

    A month end maps to the month end (``2023-02-28 + 12 months = 2024-02-29``),
    the convention of calendar-table period shifts.
    """
    d = as_col(d)
    shifted = F.add_months(d, months)
    return F.when(d == F.last_day(d), F.last_day(shifted)).otherwise(shifted)


def day_of_week(d: Column | str, week_start: str = "mon") -> Column:
    """0-6 day of week counted from ``week_start`` (``"mon"`` or ``"sun"``)."""
    return F.pmod(F.weekday(as_col(d)) - F.lit(WEEK_START[week_start]), F.lit(7)).cast("int")


def week_of_year(d: Column | str, week_start: str = "mon") -> Column:
    """Week number in which week 1 holds 1 January and weeks begin on ``week_start``."""
    d = as_col(d)
    jan1 = F.trunc(d, "year")
    return (F.floor((F.dayofyear(d) - 1 + day_of_week(jan1, week_start)) / 7) + 1).cast("int")


def week_of_month(d: Column | str, week_start: str = "mon") -> Column:
    """Week number within the month, week 1 holding the 1st."""
    d = as_col(d)
    first = F.trunc(d, "month")
    return (F.floor((F.dayofmonth(d) - 1 + day_of_week(first, week_start)) / 7) + 1).cast("int")


def start_of_week(d: Column | str, week_start: str = "mon") -> Column:
    d = as_col(d)
    return F.date_sub(d, day_of_week(d, week_start))


def fiscal_shift(start_month: int) -> int:
    """Months to add to a date so that its calendar parts are its fiscal parts."""
    if not 1 <= start_month <= 12:
        raise ValueError(f"start_month must be 1-12, got {start_month}")
    return (13 - start_month) % 12


def fiscal_date(d: Column | str, start_month: int) -> Column:
    return F.add_months(as_col(d), fiscal_shift(start_month))


def fiscal_year(d: Column | str, start_month: int) -> Column:
    return F.year(fiscal_date(d, start_month)).cast("int")


def fiscal_quarter(d: Column | str, start_month: int) -> Column:
    return F.quarter(fiscal_date(d, start_month)).cast("int")


def fiscal_month(d: Column | str, start_month: int) -> Column:
    return F.month(fiscal_date(d, start_month)).cast("int")


def fiscal_from_parts(year: Column | str, month: Column | str, start_month: int) -> dict[str, Column]:
    """Fiscal year, quarter and month from year and month numbers, with no date.

    ``fiscal_month = pmod(month - start, 12) + 1``; the year moves forward for
    months on or after the start month, except for a January start, where the
    fiscal year is the calendar year.
    """
    year, month = as_col(year), as_col(month)
    fm = (F.pmod(month - F.lit(start_month), F.lit(12)) + 1).cast("int")
    fq = F.ceil(fm / 3).cast("int")
    if start_month == 1:
        fy = year.cast("int")
    else:
        fy = F.when(month >= start_month, year + 1).when(month < start_month, year).cast("int")
    return {"fiscal_year": fy, "fiscal_quarter": fq, "fiscal_month": fm}


def fiscal_year_name(fy: Column | str) -> Column:
    return F.concat(F.lit("FY "), as_col(fy).cast("string"))


def quarter_name(q: Column | str) -> Column:
    return F.concat(F.lit("Q"), as_col(q).cast("string"))


def month_name(d: Column | str) -> Column:
    return F.date_format(as_col(d), "MMMM")


def month_abbr(d: Column | str) -> Column:
    return F.date_format(as_col(d), "MMM")


def day_name(d: Column | str) -> Column:
    return F.date_format(as_col(d), "EEEE")


def day_abbr(d: Column | str) -> Column:
    return F.date_format(as_col(d), "EEE")


def year_month_label(d: Column | str) -> Column:
    """``Jan 2024``."""
    return F.date_format(as_col(d), "MMM yyyy")


def padded(c: Column, width: int) -> Column:
    """Fixed-width text, as a ``CHAR(n)`` column stores it: cut or right-padded."""
    return F.rpad(c, width, " ")
