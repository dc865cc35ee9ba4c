"""Date spines and date dimensions.

Spines are generated with ``explode(sequence(lo, hi))`` from a one-row bounds
frame, so a fact-driven calendar costs one partial/final ``min``/``max``
aggregate over a single pruned column and never collects anything to the
driver.  Dimension columns are plain projections over the spine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import dates as D


def _checked_bounds(lo: Column, hi: Column) -> Column:
    """``sequence(lo, hi)`` of days, refusing reversed bounds (``sequence`` would count down)."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(
        F.raise_error(F.concat(F.lit("reversed date bounds: "), lo.cast("string"), F.lit(" > "), hi.cast("string")))
    )


def spine_from_bounds(bounds: DataFrame, lo: str = "lo", hi: str = "hi", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` of a bounds frame, both ends included.

    ``keep`` columns of the bounds frame are carried to every day.  A bounds row
    whose ends are NULL yields no days.
    """
    b = bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull())
    return b.select(*keep, F.explode(_checked_bounds(F.col(lo), F.col(hi))).alias("date"))


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day from ``start`` to ``end``, both included."""
    bounds = spark.range(1).select(F.lit(start).cast("date").alias("lo"), F.lit(end).cast("date").alias("hi"))
    return spine_from_bounds(bounds)


def fact_bounds(fact: DataFrame, col: str, kind: str = "date") -> DataFrame:
    """One row ``(lo, hi)``: the earliest and latest non-NULL day of a fact column.

    ``kind`` says how the column holds a day: ``date``, ``key`` (``yyyyMMdd``
    integer) or ``text`` (``yyyy-MM-dd``).  Keys and text are converted before
    ``min``/``max`` so that text order cannot pick the wrong day.
    """
    c = F.col(col)
    if kind == "key":
        # Integer yyyyMMdd keys sort like the days they encode.
        keys = fact.agg(F.min(c).alias("_lo"), F.max(c).alias("_hi"))
        return keys.select(D.key_to_date("_lo").alias("lo"), D.key_to_date("_hi").alias("hi"))
    if kind == "text":
        day = F.try_to_date(c)
    else:
        day = c.cast("date")
    return fact.select(day.alias("_d")).agg(F.min("_d").alias("lo"), F.max("_d").alias("hi"))


def date_spine_from_fact(fact: DataFrame, col: str, kind: str = "date") -> DataFrame:
    """Every day from a fact's earliest to its latest date."""
    return spine_from_bounds(fact_bounds(fact, col, kind))


def date_spine_years(spark: SparkSession, from_year: int | None = None, to_year: int | None = None) -> DataFrame:
    """1 January of ``from_year`` to 31 December of ``to_year``; default the current year."""
    this_year = dt.date.today().year
    fy, ty = from_year or this_year, to_year or this_year
    return date_spine(spark, dt.date(fy, 1, 1), dt.date(ty, 12, 31))


# --- column groups -------------------------------------------------


def add_date_key(df: DataFrame, date: str = "date", name: str = "date_key") -> DataFrame:
    return df.withColumn(name, D.date_key(date))


def date_part_columns(date: str = "date") -> dict[str, Column]:
    d = F.col(date)
    return {
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "day_of_year": F.dayofyear(d).cast("int"),
        "days_in_month": F.dayofmonth(F.last_day(d)).cast("int"),
    }


def date_label_columns(date: str = "date", pad: bool = False) -> dict[str, Column]:
    """Labels; ``pad=True`` gives the fixed widths of ``CHAR(3)``/``CHAR(10)`` columns."""
    d = F.col(date)
    cols = {
        "quarter_name": D.quarter_name(F.quarter(d)),
        "month_name": D.month_name(d),
        "month_abbr": D.month_abbr(d),
        "day_name": D.day_name(d),
        "day_abbr": D.day_abbr(d),
        "year_month": D.year_month_label(d),
        "year_month_code": (F.year(d) * 100 + F.month(d)).cast("int"),
    }
    if pad:
        cols["month_abbr"] = D.padded(cols["month_abbr"], 3)
        cols["day_abbr"] = D.padded(cols["day_abbr"], 3)
        cols["month_name"] = D.padded(cols["month_name"], 10)
        cols["day_name"] = D.padded(cols["day_name"], 10)
    return cols


def period_bound_columns(date: str = "date") -> dict[str, Column]:
    d = F.col(date)
    soq = F.trunc(d, "quarter")
    return {
        "start_of_year": F.trunc(d, "year"),
        "end_of_year": F.make_date(F.year(d), F.lit(12), F.lit(31)),
        "start_of_month": F.trunc(d, "month"),
        "end_of_month": F.last_day(d),
        "start_of_quarter": soq,
        "end_of_quarter": F.last_day(F.add_months(soq, 2)),
    }


def week_columns(date: str = "date", week_start: str = "mon") -> dict[str, Column]:
    d = F.col(date)
    sow = D.start_of_week(d, week_start)
    return {
        "day_of_week": D.day_of_week(d, week_start),
        "week_of_year": D.week_of_year(d, week_start),
        "week_of_month": D.week_of_month(d, week_start),
        "start_of_week": sow,
        "end_of_week": F.date_add(sow, 6),
    }


def fiscal_columns(date: str = "date", start_month: int = 10) -> dict[str, Column]:
    d = F.col(date)
    fy = D.fiscal_year(d, start_month)
    fq = D.fiscal_quarter(d, start_month)
    return {
        "fiscal_year": fy,
        "fiscal_quarter": fq,
        "fiscal_month": D.fiscal_month(d, start_month),
        "fiscal_year_name": D.fiscal_year_name(fy),
        "fiscal_quarter_name": D.quarter_name(fq),
    }


def offset_columns(date: str, today: Column) -> dict[str, Column]:
    """Signed offsets from ``today``; they count boundaries crossed, not elapsed time."""
    d = F.col(date)
    dy = F.year(d) - F.year(today)
    return {
        "day_offset": F.datediff(d, today).cast("int"),
        "month_offset": (dy * 12 + F.month(d) - F.month(today)).cast("int"),
        "year_offset": dy.cast("int"),
        "quarter_offset": (dy * 4 + F.quarter(d) - F.quarter(today)).cast("int"),
    }


def add_month_start(df: DataFrame, key: str, name: str = "month_start_key") -> DataFrame:
    """Month-start key from a ``yyyyMMdd`` key."""
    return df.withColumn(name, D.month_start_key(key))


# --- complete dimensions ------------------------------------------

FIXED_COLUMNS = [
    "date_key", "date", "year", "quarter", "quarter_name", "month", "month_name", "month_abbr",
    "day", "day_of_week", "day_name", "day_abbr",
]
FISCAL_COLUMNS = FIXED_COLUMNS + [
    "fiscal_year", "fiscal_quarter", "fiscal_month", "year_month", "fiscal_year_name", "fiscal_quarter_name",
]
FULL_COLUMNS = [
    "date", "year", "start_of_year", "end_of_year", "month", "start_of_month", "end_of_month",
    "days_in_month", "day", "day_name", "day_of_week", "day_of_year", "month_name", "month_abbr",
    "quarter", "start_of_quarter", "end_of_quarter", "week_of_year", "week_of_month", "start_of_week",
    "end_of_week", "fiscal_year", "fiscal_quarter", "fiscal_month", "day_offset", "month_offset",
    "year_offset", "quarter_offset", "year_month", "year_month_code",
]
COMPACT_COLUMNS = ["date", "year", "month", "day", "quarter", "month_name", "day_of_week", "week_of_year"]


def _fixed_exprs(pad: bool) -> dict[str, Column]:
    parts, labels = date_part_columns(), date_label_columns(pad=pad)
    return {
        "date_key": D.date_key("date"),
        "date": F.col("date"),
        "year": parts["year"],
        "quarter": parts["quarter"],
        "quarter_name": labels["quarter_name"],
        "month": parts["month"],
        "month_name": labels["month_name"],
        "month_abbr": labels["month_abbr"],
        "day": parts["day"],
        "day_of_week": F.dayofweek("date").cast("int"),
        "day_name": labels["day_name"],
        "day_abbr": labels["day_abbr"],
    }


def dim_date_fixed_from_spine(spine: DataFrame, pad: bool = False) -> DataFrame:
    """Twelve columns; day of week 1 (Sunday) to 7."""
    exprs = _fixed_exprs(pad)
    return spine.select(*[exprs[c].alias(c) for c in FIXED_COLUMNS])


def dim_date_fixed(spark: SparkSession, start: str = "2009-01-01", end: str = "2049-12-31",
                   pad: bool = False) -> DataFrame:
    return dim_date_fixed_from_spine(date_spine(spark, start, end), pad)


def dim_date_fiscal_from_spine(spine: DataFrame, start_month: int = 10, pad: bool = False) -> DataFrame:
    """Eighteen columns with a fiscal year named for the year it ends in."""
    exprs = {**_fixed_exprs(pad), **fiscal_columns("date", start_month)}
    exprs["year_month"] = date_label_columns(pad=pad)["year_month"]
    if pad:
        exprs["year_month"] = F.concat(D.padded(D.month_abbr("date"), 3), F.lit(" "), F.year("date").cast("string"))
    return spine.select(*[exprs[c].alias(c) for c in FISCAL_COLUMNS])


def dim_date_fiscal(fact: DataFrame, key: str = "date_key", start_month: int = 10) -> DataFrame:
    """The fiscal dimension over the day range of a fact's ``yyyyMMdd`` keys."""
    return dim_date_fiscal_from_spine(date_spine_from_fact(fact, key, kind="key"), start_month)


def dim_date_full_from_bounds(bounds: DataFrame, start_month: int = 1, week_start: str = "mon") -> DataFrame:
    """Thirty columns.

    ``bounds`` is one row with ``from_year``, ``to_year`` and ``today``; days run
    from 1 January of ``from_year`` to 31 December of ``to_year``.
    """
    b = bounds.select(
        F.make_date("from_year", F.lit(1), F.lit(1)).alias("lo"),
        F.make_date("to_year", F.lit(12), F.lit(31)).alias("hi"),
        F.col("today").cast("date").alias("today"),
    )
    spine = spine_from_bounds(b, keep=("today",))
    exprs = {
        "date": F.col("date"),
        **date_part_columns(),
        **period_bound_columns(),
        **week_columns(week_start=week_start),
        **fiscal_columns(start_month=start_month),
        **offset_columns("date", F.col("today")),
        **date_label_columns(),
    }
    return spine.select(*[exprs[c].alias(c) for c in FULL_COLUMNS])


def dim_date_full(spark: SparkSession, from_year: int, to_year: int, today: dt.date,
                  start_month: int = 1, week_start: str = "mon") -> DataFrame:
    bounds = spark.range(1).select(
        F.lit(from_year).alias("from_year"), F.lit(to_year).alias("to_year"), F.lit(today).cast("date").alias("today")
    )
    return dim_date_full_from_bounds(bounds, start_month, week_start)


def dim_date_compact(fact: DataFrame, date: str = "date", week_start: str = "sun") -> DataFrame:
    """Eight columns over a fact's date range; weeks start on Sunday."""
    spine = date_spine_from_fact(fact, date)
    exprs = {
        "date": F.col("date"),
        **date_part_columns(),
        "month_name": D.month_name("date"),
        "day_of_week": D.day_of_week("date", week_start),
        "week_of_year": D.week_of_year("date", week_start),
    }
    return spine.select(*[exprs[c].alias(c) for c in COMPACT_COLUMNS])


def month_start_from_parts(year: str, month: str) -> Column:
    """First day of the month from year and month numbers."""
    return F.make_date(F.col(year), F.col(month), F.lit(1))


def join_calendar(fact: DataFrame, calendar: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Many-to-one join through which calendar columns reach a fact.

    The calendar must hold one row per key.  Its size is a count of days, so
    adaptive execution broadcasts it at run time; a fact row whose key has no
    calendar day keeps NULL calendar columns.  ``how="full"`` also keeps calendar
    days without a fact row.
    """
    return fact.join(calendar, on, how)


def within_bounds(df: DataFrame, col: str, bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Rows whose ``col`` lies between the ``lo`` and ``hi`` of a one-row bounds frame, inclusive.

    The bounds frame is broadcast -- it holds one row by construction (for
    example a global ``min``/``max`` aggregate); a NULL bound keeps no rows.
    """
    b = bounds.select(F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))
    return df.join(F.broadcast(b), how="cross").where(F.col(col).between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")
