"""Time-intelligence measures: trailing, prior-period, to-date, growth, CAGR.

Each function takes a fact frame, its date and value columns and optional
grouping columns ``by``, and returns one row per group and month from the
first to the last month holding a dated row, without gaps.  Totals are
``decimal(38,2)``; ratios are doubles.  The fact is aggregated once to
months (see :mod:`reportkit.operators.periods`); all frames run on that
aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.functions.numbers import compound_rate, growth, money, ratio
from reportkit.operators import periods as P
from reportkit.operators.periods import MI

SALES = "sales"


def monthly_series(fact: DataFrame, date: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Dense ``(by, mi, sales, lines)``: the month's sum (NULL if none) and row count."""
    totals = P.monthly_totals(fact, date, value, by)
    series = P.dense_months(totals, by)
    return series.select(*by, MI, money("total").alias(SALES), F.coalesce("rows", F.lit(0)).alias("lines"))


def period_total(fact: DataFrame, date: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Base sum per month."""
    s = monthly_series(fact, date, value, by)
    return s.select(*by, P.month_start_col(), SALES)


def monthly_overview(fact: DataFrame, date: str, value: str, by: Sequence[str] = (),
                     fiscal_start_month: int = 10) -> DataFrame:
    """Sales with trailing 3 and 12 months, prior-year month, fiscal YTD and growth on the prior year."""
    s = monthly_series(fact, date, value, by)
    fy = D.fiscal_year(D.month_of_index(MI), fiscal_start_month)
    out = s.select(
        *by, MI, SALES,
        money(P.trailing_sum(SALES, 3, by)).alias("trailing_3m"),
        money(P.trailing_sum(SALES, 12, by)).alias("trailing_12m"),
        money(P.lagged_sum(SALES, 12, 12, by)).alias("prior_year_sales"),
        money(P.to_date_sum(SALES, fy, by)).alias("fiscal_ytd"),
    )
    return out.select(*by, P.month_start_col(), SALES, "trailing_3m", "trailing_12m", "prior_year_sales",
                      "fiscal_ytd", growth(SALES, "prior_year_sales").alias("growth_vs_prior_year"))


def trailing_months(fact: DataFrame, date: str, value: str, by: Sequence[str] = (), months: int = 12) -> DataFrame:
    """Monthly sales and the sum over the month and the ``months - 1`` before."""
    s = monthly_series(fact, date, value, by)
    return s.select(*by, P.month_start_col(), SALES,
                    money(P.trailing_sum(SALES, months, by)).alias(f"trailing_{months}m"))


def prior_year(fact: DataFrame, date: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """The month's sales one year earlier and growth on it."""
    s = monthly_series(fact, date, value, by)
    out = s.select(*by, MI, SALES, money(P.lagged_sum(SALES, 12, 12, by)).alias("prior_year_sales"))
    return out.select(*by, P.month_start_col(), SALES, "prior_year_sales",
                      growth(SALES, "prior_year_sales").alias("growth_vs_prior_year"))


def growth_3m(fact: DataFrame, date: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Trailing 3 months against the 3 whole months before them."""
    s = monthly_series(fact, date, value, by)
    out = s.select(*by, MI, money(P.trailing_sum(SALES, 3, by)).alias("trailing_3m"),
                   money(P.lagged_sum(SALES, 5, 3, by)).alias("prior_3m"))
    return out.select(*by, P.month_start_col(), "trailing_3m", "prior_3m",
                      growth("trailing_3m", "prior_3m").alias("growth_3m"))


def growth_vs_prior_month(fact: DataFrame, date: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """The month against the whole month before it."""
    s = monthly_series(fact, date, value, by)
    out = s.select(*by, MI, SALES, money(P.lagged_sum(SALES, 1, 1, by)).alias("prior_month_sales"))
    return out.select(*by, P.month_start_col(), SALES, "prior_month_sales",
                      growth(SALES, "prior_month_sales").alias("growth"))


def rolling_cagr(fact: DataFrame, date: str, value: str, by: Sequence[str] = (), years: int = 2) -> DataFrame:
    """``(trailing 12 months now / trailing 12 months N years ago) ** (1/N) - 1``.

    A missing or zero base gives -1, as the base counts as 0; a negative ratio gives NULL.
    """
    s = monthly_series(fact, date, value, by)
    back = 12 * years
    out = s.select(*by, MI, money(P.trailing_sum(SALES, 12, by)).alias("trailing_12m"),
                   money(P.lagged_sum(SALES, back + 11, back, by)).alias(f"base_12m"))
    return out.select(*by, P.month_start_col(), "trailing_12m", "base_12m",
                      compound_rate("trailing_12m", "base_12m", years).alias(f"cagr_{years}y"))


def to_date(fact: DataFrame, date: str, value: str, by: Sequence[str] = (), fiscal_start_month: int = 10) -> DataFrame:
    """Calendar YTD, fiscal YTD and QTD running sums per month."""
    s = monthly_series(fact, date, value, by)
    m = D.month_of_index(MI)
    return s.select(
        *by, P.month_start_col(), SALES,
        money(P.to_date_sum(SALES, F.year(m), by)).alias("calendar_ytd"),
        money(P.to_date_sum(SALES, D.fiscal_year(m, fiscal_start_month), by)).alias("fiscal_ytd"),
        money(P.to_date_sum(SALES, F.trunc(m, "quarter"), by)).alias("quarter_to_date"),
    )


# The report period labels a selector offers, in display order.
PERIOD_LABELS = ["Last Month", "Last 3 Months", "Last 12 Months", "QTD", "Calendar YTD", "Fiscal YTD"]


def select_period_measure(fact: DataFrame, date: str, value: str, choices: DataFrame,
                          label: str = "measure", fiscal_start_month: int = 10) -> DataFrame:
    """For every month and every row of ``choices``, the measure its label names.

    Labels are compared exactly; an unknown or NULL label gives NULL.  The six
    measures are computed once per month, then each choice row picks one.
    """
    s = monthly_series(fact, date, value)
    m = D.month_of_index(MI)
    measures = s.select(
        MI,
        F.col(SALES).alias("m_last_month"),
        money(P.trailing_sum(SALES, 3)).alias("m_last_3"),
        money(P.trailing_sum(SALES, 12)).alias("m_last_12"),
        money(P.to_date_sum(SALES, F.trunc(m, "quarter"))).alias("m_qtd"),
        money(P.to_date_sum(SALES, F.year(m))).alias("m_ytd"),
        money(P.to_date_sum(SALES, D.fiscal_year(m, fiscal_start_month))).alias("m_fytd"),
    )
    # Every choice meets every month; the calendar bounds the months, so they are broadcast.
    grid = choices.join(F.broadcast(measures), how="cross")
    lab = F.col(label)
    picked = None
    for text, column in zip(PERIOD_LABELS, ["m_last_month", "m_last_3", "m_last_12", "m_qtd", "m_ytd", "m_fytd"]):
        picked = F.when(lab == text, F.col(column)) if picked is None else picked.when(lab == text, F.col(column))
    return grid.select(P.month_start_col(), *choices.columns, money(picked).alias("value"))


def filtered_total(fact: DataFrame, date: str, value: str, col: str, equals: str, by: Sequence[str]) -> DataFrame:
    """Per month and group, the group's sales and the month's sales for ``col == equals``.

    The category filter overrides any grouping on ``col``: every group of a month
    shows the same filtered total (grouping on the other ``by`` columns still
    applies).  One row per month and group with a dated row.
    """
    d = F.col(date)
    hit = F.when(F.col(col) == F.lit(equals), F.col(value))
    agg = fact.where(d.isNotNull()).groupBy(F.trunc(d, "month").alias("month_start"), *by).agg(
        F.sum(value).alias("_sales"), F.sum(hit).alias("_hit"))
    w = Window.partitionBy("month_start", *[b for b in by if b != col])
    return agg.select("month_start", *by, money("_sales").alias(SALES),
                      money(F.sum("_hit").over(w)).alias(f"{equals.strip().lower()}_sales"))


def moving_average(fact: DataFrame, date: str, value: str, months: int = 2, days: int | None = None) -> DataFrame:
    """Mean daily total over a trailing window ending each month, over days with sales.

    By default the window is the month and the ``months - 1`` before it; with
    ``days`` it is the ``days`` days ending on the month's last day.
    """
    if days is not None:
        series = P.dense_days(P.daily_totals(fact, date, value))
        w = Window.orderBy(P.DN).rangeBetween(-(days - 1), 0)
        avg = series.select("date", ratio(F.sum("total").over(w), F.count("total").over(w)).alias("avg_daily_sales"))
        return avg.where(F.col("date") == F.last_day("date")).select(
            F.trunc("date", "month").alias("month_start"), "avg_daily_sales")
    daily = P.daily_totals(fact, date, value)
    per_month = daily.groupBy(D.month_index("date").alias(MI)).agg(
        F.sum("total").alias("total"), F.count("total").alias("days"))
    s = P.dense_months(per_month)
    w = P.month_window().rangeBetween(-(months - 1), 0)
    return s.select(P.month_start_col(), ratio(F.sum("total").over(w), F.sum("days").over(w)).alias("avg_daily_sales"))


def fiscal_year_to_date_daily(fact: DataFrame, date: str, value: str, year_end: str = "09-30") -> DataFrame:
    """Running sum per day from the day after the last fiscal year end (``MM-dd``).

    Works for any year end, including one in mid-month, because it runs at day
    grain: each day belongs to the fiscal year that ends on the next ``year_end``
    on or after it, and the sum runs over the days of that year up to the day.
    """
    month, day = (int(x) for x in year_end.split("-"))
    series = P.dense_days(P.daily_totals(fact, date, value), through_month_end=False)
    d = F.col("date")
    end_this_year = F.make_date(F.year(d), F.lit(month), F.lit(day))
    fiscal_year = F.when(d <= end_this_year, F.year(d)).otherwise(F.year(d) + 1)
    w = Window.partitionBy("_fy").orderBy(P.DN).rangeBetween(Window.unboundedPreceding, 0)
    return series.withColumn("_fy", fiscal_year).select(
        "date", money("total").alias(SALES), money(F.sum("total").over(w)).alias("fiscal_ytd"))


# --- windows over report dates -----------------------------------------------------------


def range_sums(points: DataFrame, bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of ``points.total`` over ``lo <= k < hi`` for every bounds row.

    ``points`` holds ``(k, total, n)`` with distinct ``k`` (``n`` counts non-NULL
    values); ``bounds`` holds ``keys`` plus ``lo`` and ``hi``.  Instead of a
    range join, both ends of every window are merged into the ordered key list
    as markers; one running sum then gives, at each marker ``x``, the total over
    keys below ``x``, and a window's sum is its ``hi`` marker minus its ``lo``
    marker.  The result is NULL when no non-NULL value falls in the window.
    Repeated bounds rows give as many equal result rows.
    """
    wanted, keys = keys, [*keys, "_copies"]
    bounds = bounds.groupBy(*wanted, "lo", "hi").agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    marker_cols = [F.col(k) for k in keys]
    zero = F.lit(None).cast(points.schema["total"].dataType)
    marks = bounds.select(*marker_cols, F.explode(F.array(
        F.struct(F.col("lo").alias("k"), F.lit(-1).alias("sign")),
        F.struct(F.col("hi").alias("k"), F.lit(1).alias("sign")))).alias("_m")).select(
        *keys, "_m.k", "_m.sign", zero.alias("total"), F.lit(0).cast("long").alias("n"), F.lit(0).alias("_data"))
    data = points.select(*[F.lit(None).cast(bounds.schema[k].dataType).alias(k) for k in keys],
                         "k", F.lit(0).alias("sign"), "total", "n", F.lit(1).alias("_data"))
    w = Window.orderBy("k", "_data").rowsBetween(Window.unboundedPreceding, 0)
    running = data.unionByName(marks).select(
        *keys, "sign", "_data", F.sum(F.coalesce("total", F.lit(0))).over(w).alias("c"), F.sum("n").over(w).alias("cn"))
    per_window = running.where(F.col("_data") == 0).groupBy(*keys).agg(
        F.sum(F.col("c") * F.col("sign")).alias("_s"), F.sum(F.col("cn") * F.col("sign")).alias("_n"))
    total = F.when(F.col("_n") > 0, money("_s"))
    return per_window.select(*wanted, F.explode(F.array_repeat(total, F.col("_copies"))).alias(SALES))


def trailing_by_key(fact: DataFrame, key: str, value: str, as_of: DataFrame, as_of_key: str,
                    deltas: Sequence[int] = (10000, 300, 100)) -> DataFrame:
    """Sum over integer keys ``as_of - delta <= k < as_of``, kept literal.

    A delta of 300 or 100 is meant as 3 or 1 months but is plain integer
    arithmetic: ``20240101 - 300 = 20239801``, a window no real date key falls in.
    """
    points = fact.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("k")).agg(
        F.sum(value).alias("total"), F.count(value).alias("n"))
    d = F.explode(F.array(*[F.lit(x) for x in deltas])).alias("delta")
    bounds = as_of.select(F.col(as_of_key), d).select(
        as_of_key, "delta", (F.col(as_of_key) - F.col("delta")).cast("long").alias("lo"),
        F.col(as_of_key).cast("long").alias("hi"))
    out = range_sums(points, bounds, [as_of_key, "delta"])
    return out.select(F.col(as_of_key).cast("int").alias(as_of_key), F.col("delta").cast("int"), SALES)


def trailing_before(fact: DataFrame, date: str, value: str, as_of: DataFrame, as_of_date: str,
                    months: int = 12) -> DataFrame:
    """Sum over ``as_of - N months <= date < as_of`` with calendar month arithmetic."""
    points = fact.where(F.col(date).isNotNull()).groupBy(P.day_number(date).alias("k")).agg(
        F.sum(value).alias("total"), F.count(value).alias("n"))
    bounds = as_of.select(F.col(as_of_date), F.add_months(as_of_date, -months).alias("window_start")).select(
        as_of_date, "window_start", P.day_number("window_start").alias("lo"), P.day_number(as_of_date).alias("hi"))
    out = range_sums(points, bounds.drop("window_start"), [as_of_date])
    return out.select(as_of_date, F.add_months(as_of_date, -months).alias("window_start"), SALES)
