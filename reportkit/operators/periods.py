"""Period series: the shared core of every time-intelligence measure.

Every measure follows one pattern:

1. aggregate the fact to ``(by, period)`` -- the only step that reads all rows,
   with partial (map-side) aggregation so hot groups cost one row per task;
2. make the aggregate dense -- every group, every period -- so an empty period
   is a NULL row rather than a missing one;
3. evaluate ``rangeBetween`` frames on an integer period index, never row
   offsets, over that small result;
4. compute ratios last.

Gaps are filled from the aggregate itself (each row spans the months up to its
group's next row), so the dense series costs the number of groups times the
number of periods, independent of the fact's row count, and the fact is read
once.  Frames without ``by`` run in one task over that small series -- a few
hundred months or a few thousand days.
"""

from __future__ import annotations

import calendar
import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.session import checkpointed

MI = "mi"  # integer month index column
DN = "dn"  # integer day number column (days since 1970-01-01)


BROADCAST_ROW_LIMIT = 1_000_000


def checked_small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """An aggregate to join back to raw rows, broadcast only when its counted size allows.

    The planner cannot size an aggregate before running it, so a join back to
    the raw rows would shuffle them even when the aggregate is tiny.  The
    aggregate is written once to the shared checkpoint folder and counted; up to
    ``max_rows`` rows it is broadcast (the raw side is never shuffled), beyond
    that it is joined normally.
    """
    saved = checkpointed(df)
    return F.broadcast(saved) if saved.count() <= max_rows else saved


def one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a frame that holds exactly one row (a global aggregate).

    The one-row side is broadcast: its size is fixed by construction, so this
    is a projection, not a cross product.
    """
    return df.join(F.broadcast(one_row), how="cross")


# --- monthly ---------------------------------------------------------------------------


def monthly_totals(fact: DataFrame, date: str, value: str, by: Sequence[str] = (),
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """``(by, mi, total, rows, **extra)``: sum of ``value`` and row count per month.

    Rows with a NULL date are left out; a NULL value adds nothing, and a month
    with no non-NULL value has a NULL total.
    """
    d = F.col(date)
    aggs = [F.sum(value).alias("total"), F.count(F.lit(1)).alias("rows")]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return fact.where(d.isNotNull()).groupBy(*by, D.month_index(d).alias(MI)).agg(*aggs)


def fill_gaps(agg: DataFrame, index: str, by: Sequence[str] = (), through: Column | None = None) -> DataFrame:
    """Make an aggregate dense: every group gets a row for every index value from the
    overall first to the overall last (or ``through``), with NULL values where it had none.

    Each aggregate row spans the gap up to its group's next row (``lead``), and a
    group's first row also covers the stretch from the overall first index
    (``lag``).  For a single series the bounds come from an unpartitioned window
    over the aggregate itself (a few thousand rows).  With groups the aggregate is
    materialized once and the bounds are a one-row aggregate of it, so no task
    holds every group.  Either way the fact is read once.
    """
    values = [c for c in agg.columns if c not in (*by, index)]
    g = Window.partitionBy(*by).orderBy(index)
    if by:
        # Many groups: take the overall bounds from a one-row aggregate rather than
        # an unpartitioned window, so no task has to hold every group's rows.  The
        # group x period aggregate is materialized once in the shared folder, so
        # both uses read it instead of the fact.
        agg = checkpointed(agg)
        bounds = agg.agg(F.min(index).alias("_lo"), F.max(index).alias("_hi"))
        t = one_row_join(agg, bounds).select("*", F.lag(index).over(g).alias("_prev"),
                                             F.lead(index).over(g).alias("_next"))
        if through is not None:
            t = t.withColumn("_hi", through)
    else:
        # One series (months or days): the unpartitioned window is over the aggregate.
        everything = Window.partitionBy()
        hi = F.max(index).over(everything) if through is None else through
        t = agg.select("*", F.min(index).over(everything).alias("_lo"), hi.alias("_hi"),
                       F.lag(index).over(g).alias("_prev"), F.lead(index).over(g).alias("_next"))
    start = F.when(F.col("_prev").isNull(), F.col("_lo")).otherwise(F.col(index))
    end = F.coalesce(F.col("_next") - 1, F.col("_hi"))
    spread = t.select(*by, *values, F.col(index).alias("_own"), F.explode(F.sequence(start, end)).alias(index))
    own = F.col(index) == F.col("_own")
    return spread.select(*by, index, *[F.when(own, F.col(c)).alias(c) for c in values])


def dense_months(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every group for every month from the first to the last month of ``totals``."""
    return fill_gaps(totals, MI, by)


def month_window(by: Sequence[str] = (), *partition: Column | str) -> Window:
    return Window.partitionBy(*by, *partition).orderBy(MI)


def trailing_sum(col: str, months: int, by: Sequence[str] = ()) -> Column:
    """Sum over the month and the ``months - 1`` before it; NULL when all are NULL."""
    return F.sum(col).over(month_window(by).rangeBetween(-(months - 1), 0))


def lagged_sum(col: str, first: int, last: int, by: Sequence[str] = ()) -> Column:
    """Sum over months ``first`` to ``last`` before the current one (``first >= last``)."""
    return F.sum(col).over(month_window(by).rangeBetween(-first, -last))


def to_date_sum(col: str, period: Column, by: Sequence[str] = ()) -> Column:
    """Running sum from the first month of ``period`` (a year, quarter or fiscal year)."""
    return F.sum(col).over(month_window(by, period).rangeBetween(Window.unboundedPreceding, 0))


def month_start_col() -> Column:
    return D.month_of_index(MI).alias("month_start")


# --- daily -----------------------------------------------------------------------------


def day_number(d: Column | str) -> Column:
    return F.unix_date(D.as_col(d))


def daily_totals(fact: DataFrame, date: str, value: str) -> DataFrame:
    """``(date, total, rows)`` per day with a non-NULL date."""
    d = F.col(date)
    return fact.where(d.isNotNull()).groupBy(d.alias("date")).agg(
        F.sum(value).alias("total"), F.count(F.lit(1)).alias("rows"))


def dense_days(totals: DataFrame, through_month_end: bool = True) -> DataFrame:
    """Every day from the first to the last day of ``totals`` (to its month end if asked)."""
    t = totals.select(day_number("date").alias(DN), *[c for c in totals.columns if c != "date"])
    through = None
    if through_month_end:
        through = F.unix_date(F.last_day(F.date_from_unix_date(F.max(DN).over(Window.partitionBy()))))
    dense = fill_gaps(t, DN, through=through)
    return dense.select(F.date_from_unix_date(DN).alias("date"), *[c for c in dense.columns if c != "date"])


def running_totals(days: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add prefix sums ``c_<col>`` and non-NULL counts ``n_<col>`` in day order.

    A window sum over ``(x - k, x]`` is then ``c(x) - c(x - k)``: an equi-join
    on the day before the window, which handles windows of varying length
    (whole calendar months) that a fixed frame cannot.
    """
    w = Window.orderBy(DN).rangeBetween(Window.unboundedPreceding, 0)
    out = days
    for c in cols:
        out = out.withColumn(f"c_{c}", F.sum(F.coalesce(F.col(c), F.lit(0))).over(w)).withColumn(
            f"n_{c}", F.count(c).over(w))
    return out


def _python_shift(d: dt.date, months: int) -> dt.date:
    """The month shift of :func:`reportkit.functions.dates.shift_months`, on one Python date."""
    y, m = divmod(d.year * 12 + d.month - 1 + months, 12)
    last = calendar.monthrange(y, m + 1)[1]
    at_end = d.day == calendar.monthrange(d.year, d.month)[1]
    return dt.date(y, m + 1, last if at_end else min(d.day, last))


@functools.lru_cache(maxsize=None)
def shift_distances(*shifts: int) -> tuple[int, ...]:
    """Every day distance ``d - s(d)`` that the month shifts ``shifts`` (applied in turn)
    can produce, found over one full 400-year cycle of the Gregorian calendar."""
    out, d, end = set(), dt.date(2000, 1, 1), dt.date(2400, 1, 1)
    while d < end:
        t = d
        for months in shifts:
            t = _python_shift(t, months)
        out.add((d - t).days)
        d += dt.timedelta(days=1)
    return tuple(sorted(out))


def value_at(col: str, target: Column, distances: Sequence[int]) -> Column:
    """The value of ``col`` on day ``target`` of a dense daily series, NULL before its start.

    ``target`` lies one of ``distances`` days before the current day; each
    candidate is a fixed-offset frame ``rangeBetween(-k, -k)``, and the one whose
    date equals ``target`` is taken.  All frames share one ordering, so this is
    a single pass over the series instead of a self-join.
    """
    expr = None
    for k in distances:
        v = F.max(col).over(Window.orderBy(DN).rangeBetween(-k, -k))
        cond = F.date_sub(F.col("date"), k) == target
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr
