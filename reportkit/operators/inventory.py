"""Inventory cover: days on hand against backward, forward and grown sales rates.

Inventory is a month-end snapshot, summed per month after keeping each
snapshot once.  Sales rates come from daily totals: the fact is aggregated to
one row per day first, so every window below runs over a few thousand days
whatever the fact's size.  ``periods_per_year`` (12 by default) turns a
monthly-stored rate into a daily one as ``rate * periods_per_year / 365``;
pass 365 for facts that hold daily totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.functions.numbers import compound_rate, money, ratio
from reportkit.operators import periods as P
from reportkit.operators.periods import DN, MI


def monthly_inventory(snapshots: DataFrame, date: str = "snapshot_date", value: str = "inventory_value",
                      snapshot_id: str | None = "snapshot_id", kind: str | None = "snapshot_kind",
                      kind_value: str = "month_end") -> DataFrame:
    """``(mi, inventory)``: the month's sum of snapshot values, each snapshot once.

    Resent copies share a snapshot id and are counted once.  NULL when the month
    has no value.
    """
    s = snapshots
    if kind:
        s = s.where(F.col(kind) == kind_value)
    s = s.where(F.col(date).isNotNull())
    if snapshot_id:
        # Keep one row per snapshot; copies are identical, so any one will do.
        s = s.groupBy(snapshot_id).agg(F.first(date).alias(date), F.first(value).alias(value))
    return s.groupBy(D.month_index(date).alias(MI)).agg(money(F.sum(value)).alias("inventory"))


def _month_ends(days: DataFrame) -> DataFrame:
    return days.where(F.col("date") == F.last_day("date"))


def _doh(inventory: Column, daily_rate: Column, periods_per_year: int) -> Column:
    return ratio(inventory, daily_rate * F.lit(periods_per_year) / F.lit(365.0))


def daily_window_average(days: DataFrame, length: int) -> DataFrame:
    """Mean of the non-NULL day totals over the ``length`` days ending each day."""
    w = Window.orderBy(DN).rangeBetween(-(length - 1), 0)
    return days.select("date", DN, ratio(F.sum("total").over(w), F.count("total").over(w)).alias("avg_sales"))


def backward_doh(fact: DataFrame, date: str, value: str, inventory: DataFrame, days: int = 90,
                 periods_per_year: int = 12) -> DataFrame:
    """``inventory / (mean daily sales of the last N days * periods_per_year / 365)``."""
    series = P.dense_days(P.daily_totals(fact, date, value))
    avg = _month_ends(daily_window_average(series, days)).select(D.month_index("date").alias(MI), "avg_sales")
    out = avg.join(inventory, [MI], "left")
    return out.select(P.month_start_col(), "inventory", F.col("avg_sales").alias(f"avg_daily_sales_{days}"),
                      _doh(F.col("inventory"), F.col("avg_sales"), periods_per_year).alias("days_on_hand"))


def prior_year_sales_rate(fact: DataFrame, date: str, value: str, days: int = 90, shift_years: int = 1) -> DataFrame:
    """Mean daily sales of the N days ending at the same month's end ``shift_years`` earlier.

    The window average is taken at every month end, then read ``12 * shift_years``
    months back with a month frame -- the same month end of the earlier year.
    """
    series = P.dense_days(P.daily_totals(fact, date, value))
    ends = _month_ends(daily_window_average(series, days)).select(D.month_index("date").alias(MI), "avg_sales")
    back = 12 * shift_years
    prior = F.max("avg_sales").over(P.month_window().rangeBetween(-back, -back))
    return ends.select(P.month_start_col(), prior.alias("prior_year_avg_daily_sales"))


def grown_daily_sales(fact: DataFrame, date: str, value: str, years: int = 2) -> DataFrame:
    """Per day: its total ``s(d)`` and ``s(d) * (1 + g(d))``.

    ``g(d)`` is the compound annual growth of ``T(d)``, the sum of day totals over
    ``(d - 12 months, d]``, over ``T(d - 12 * years months)``.  Each ``T`` is a
    difference of prefix sums, and the prefix sum on a shifted day is read with
    fixed-offset frames (:func:`periods.value_at`), so the whole computation is
    window passes over the dense daily series -- no self-joins.
    """
    days = P.running_totals(P.dense_days(P.daily_totals(fact, date, value)), ["total"])
    back = -12 * years
    y1 = D.shift_months("date", -12)
    yb = D.shift_months("date", back)
    yb1 = D.shift_months(D.shift_months("date", back), -12)

    def prefix(col: str, target: Column, *shifts: int) -> Column:
        return F.coalesce(P.value_at(col, target, P.shift_distances(*shifts)), F.lit(0))

    t_now = F.col("c_total") - prefix("c_total", y1, -12)
    n_now = F.col("n_total") - prefix("n_total", y1, -12)
    t_base = prefix("c_total", yb, back) - prefix("c_total", yb1, back, -12)
    n_base = prefix("n_total", yb, back) - prefix("n_total", yb1, back, -12)
    with_t = days.select("date", DN, "total", F.when(n_now > 0, t_now).alias("now_t"),
                         F.when(n_base > 0, t_base).alias("base_t"))
    g = compound_rate("now_t", "base_t", years)
    return with_t.select("date", DN, "total", (F.col("total").cast("double") * (1 + g)).alias("grown"))


def forward_doh(fact: DataFrame, date: str, value: str, inventory: DataFrame, years: int = 2,
                periods_per_year: int = 12) -> DataFrame:
    """``inventory / (mean over the trailing year of s(d) * (1 + g(d)) * periods_per_year / 365)``."""
    grown = grown_daily_sales(fact, date, value, years)
    per_month = grown.groupBy(D.month_index("date").alias(MI)).agg(
        F.sum("grown").alias("g_sum"), F.count("grown").alias("g_n"))
    w = P.month_window().rangeBetween(-11, 0)
    m = per_month.select(MI, ratio(F.sum("g_sum").over(w), F.sum("g_n").over(w)).alias("m"))
    out = m.join(inventory, [MI], "left")
    return out.select(MI, "inventory", _doh(F.col("inventory"), F.col("m"), periods_per_year).alias("days_on_hand"))


def prior_forward_doh(fact: DataFrame, date: str, value: str, inventory: DataFrame, years: int = 2,
                      periods_per_year: int = 12) -> DataFrame:
    """Forward days on hand of the month twelve months earlier, beside each month; shifted once."""
    return _year_earlier(forward_doh(fact, date, value, inventory, years, periods_per_year))


def _year_earlier(monthly: DataFrame) -> DataFrame:
    """``inventory`` and ``days_on_hand`` of the month twelve months earlier, by a month frame."""
    w = P.month_window().rangeBetween(-12, -12)
    return monthly.select(P.month_start_col(), F.max("inventory").over(w).alias("prior_inventory"),
                          F.max("days_on_hand").over(w).alias("prior_days_on_hand"))


def forward_l12m_doh(fact: DataFrame, date: str, value: str, inventory: DataFrame) -> DataFrame:
    """``inventory / (t12 * (1 + g) / 365)`` with ``g`` the growth of t12 over the 12 months before."""
    totals = P.monthly_totals(fact, date, value)
    s = P.dense_months(totals).select(MI, money("total").alias("sales"))
    t = s.select(MI, money(P.trailing_sum("sales", 12)).alias("t12"), money(P.lagged_sum("sales", 23, 12)).alias("p12"))
    p12 = F.col("p12").cast("double")
    g = F.when(p12.isNull() | (p12 == 0), F.lit(0.0)).otherwise(
        (F.coalesce(F.col("t12").cast("double"), F.lit(0.0)) - p12) / p12)
    out = t.select(MI, "t12", g.alias("growth_12m")).join(inventory, [MI], "left")
    doh = ratio(F.col("inventory"), F.col("t12").cast("double") * (1 + F.col("growth_12m")) / F.lit(365.0))
    return out.select(P.month_start_col(), "inventory", "t12", "growth_12m", doh.alias("days_on_hand"))


def align_months(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Monthly sales and month-end inventory on one grain, without fan-out.

    Both sides are aggregated to one row per month before a full outer join.
    """
    out = sales.join(inventory, [MI], "full")
    lines = F.coalesce("sales_lines", F.lit(0)).cast("long").alias("sales_lines")
    return out.select(P.month_start_col(), "sales", lines, "inventory")


def prior_forward_l12m_doh(fact: DataFrame, date: str, value: str, inventory: DataFrame) -> DataFrame:
    """Trailing-12-month cover of the same month one year earlier, beside each month."""
    cur = forward_l12m_doh(fact, date, value, inventory)
    return _year_earlier(cur.select(D.month_index("month_start").alias(MI), "inventory", "days_on_hand"))


def cover_on_dates(day_sales: DataFrame, stock: DataFrame, by: Sequence[str], days: int = 90) -> DataFrame:
    """``stock`` with the mean day total of its group over the ``days`` days up to each row's own ``date``.

    ``day_sales`` is ``(by, date, total)`` and ``stock`` any rows with ``by`` and
    ``date``, on whatever dates they fall.  Both go into one ordered series per group,
    so sparse days need no filling and no range join.  Days without a total are
    skipped; without any the mean is NULL.
    """
    rows = day_sales.withColumn("_stock", F.lit(False)).unionByName(stock.withColumn("_stock", F.lit(True)), allowMissingColumns=True)
    recent = Window.partitionBy(*by).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    n = F.count("total").over(recent)
    mean = F.when(n > 0, F.sum("total").over(recent).cast("double") / n)
    return rows.withColumn("avg_daily_sales", mean).where("_stock").drop("_stock", "total")


def planned_cover(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``t12`` and ``days_on_hand`` to the months of each group (``total`` sales and ``inventory``, either may be NULL).

    ``inventory / (t12 * (1 + g) / 365)`` with ``g`` the growth of t12 over the 12
    months before, 0 without such sales.  Months without a row count as months without sales.
    """
    w = Window.partitionBy(*by).orderBy(MI)
    sums = monthly.withColumns({"t12": money(F.sum("total").over(w.rangeBetween(-11, 0))),
                                "p12": F.sum("total").over(w.rangeBetween(-23, -12)).cast("double")})
    t12 = F.col("t12").cast("double")
    grown = t12 * (1 + F.coalesce(ratio(t12 - F.col("p12"), "p12"), F.lit(0.0))) / 365
    return sums.withColumn("days_on_hand", ratio(F.col("inventory").cast("double"), grown)).drop("p12")
