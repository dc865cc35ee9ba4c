"""Time-intelligence measures and inventory cover on a small hand-checked fact."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reportkit.operators import inventory as I
from reportkit.operators import measures as M
from reportkit.operators import periods as P

SALES = [
    ("2022-01-15", 100), ("2023-01-15", 200), ("2023-09-30", 10), ("2023-10-01", 20), ("2023-12-31", 30),
    ("2024-01-01", 40), ("2024-01-31", 360), ("2024-02-29", 50), ("2024-04-30", 70),
]


@pytest.fixture(scope="module")
def fact(spark):
    df = spark.createDataFrame([(d, Decimal(v)) for d, v in SALES], "d string, sales decimal(18,2)")
    return df.select(F.to_date("d").alias("date"), "sales",
                     F.date_format(F.to_date("d"), "yyyyMMdd").cast("int").alias("date_key"))


def by_month(df, col):
    return {r.month_start.strftime("%Y-%m"): r[col] for r in df.collect()}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))


EXPECTED = {
    # month: sales, trailing 12, trailing 3, growth vs prior year, growth 3m, growth vs prior month,
    #        2-year CAGR, calendar YTD, fiscal YTD (October), QTD
    "2023-01": (200, 200, 200, 1, None, None, -1, 200, 200, 200),
    "2024-01": (400, 460, 430, 1, 13.333333, 12.333333, 1.144761, 400, 450, 400),
    "2024-03": (None, 510, 450, None, 8, -1, 1.258318, 450, 500, 450),
    "2024-04": (70, 580, 120, None, -0.72093, None, 1.408319, 520, 570, 70),
}


def test_monthly_measures(fact):
    ov = by_month(M.monthly_overview(fact, "date", "sales"), "trailing_12m")
    t3 = by_month(M.monthly_overview(fact, "date", "sales"), "trailing_3m")
    gy = by_month(M.prior_year(fact, "date", "sales"), "growth_vs_prior_year")
    g3 = by_month(M.growth_3m(fact, "date", "sales"), "growth_3m")
    gm = by_month(M.growth_vs_prior_month(fact, "date", "sales"), "growth")
    cagr = by_month(M.rolling_cagr(fact, "date", "sales"), "cagr_2y")
    td = M.to_date(fact, "date", "sales")
    ytd, fytd, qtd = by_month(td, "calendar_ytd"), by_month(td, "fiscal_ytd"), by_month(td, "quarter_to_date")
    sales = by_month(M.period_total(fact, "date", "sales"), "sales")
    for m, e in EXPECTED.items():
        got = (sales[m], ov[m], t3[m], gy[m], g3[m], gm[m], cagr[m], ytd[m], fytd[m], qtd[m])
        assert all(close(a, b) for a, b in zip(got, e)), (m, got, e)


def test_series_is_dense(fact):
    months = M.period_total(fact, "date", "sales").count()
    assert months == 28  # 2022-01 .. 2024-04


def test_month_end_window_does_not_leak(fact):
    # A three-month window ending 30 April must not take in 31 January.
    assert by_month(M.trailing_months(fact, "date", "sales", months=3), "trailing_3m")["2024-04"] == Decimal("120.00")


def test_december_ytd_equals_trailing_12(fact):
    ov = M.monthly_overview(fact, "date", "sales")
    td = M.to_date(fact, "date", "sales")
    dec = td.join(ov, "month_start").where(F.month("month_start") == 12)
    assert dec.where(~F.col("calendar_ytd").eqNullSafe(F.col("trailing_12m"))).count() == 0


def test_trailing_by_key_is_literal(spark, fact):
    as_of = spark.createDataFrame([(20240101,)], "as_of_key int")
    out = {r.delta: r.sales for r in M.trailing_by_key(fact, "date_key", "sales", as_of, "as_of_key").collect()}
    assert out == {10000: Decimal("260.00"), 300: None, 100: None}


def test_trailing_before_excludes_as_of(spark, fact):
    as_of = spark.createDataFrame([(dt.date(2024, 1, 1),)], "as_of_date date")
    r = M.trailing_before(fact, "date", "sales", as_of, "as_of_date", months=3).first()
    assert r.sales == Decimal("50.00") and r.window_start == dt.date(2023, 10, 1)
    clipped = spark.createDataFrame([(dt.date(2020, 2, 29),)], "as_of_date date")
    assert M.trailing_before(fact, "date", "sales", clipped, "as_of_date").first().window_start == dt.date(2019, 2, 28)


def test_moving_average_skips_empty_days(fact):
    assert close(by_month(M.moving_average(fact, "date", "sales"), "avg_daily_sales")["2024-01"], 143.333333)


def inventory(spark):
    snaps = spark.createDataFrame([(1, "month_end", dt.date(2024, 1, 31), Decimal(860)),
                                   (1, "month_end", dt.date(2024, 1, 31), Decimal(860)),
                                   (2, "daily", dt.date(2024, 1, 15), Decimal(999))],
                                  "snapshot_id long, snapshot_kind string, snapshot_date date, inventory_value decimal(18,2)")
    return I.monthly_inventory(snaps)


def test_backward_doh_and_rate(spark, fact):
    inv = inventory(spark)
    b = by_month(I.backward_doh(fact, "date", "sales", inv), "days_on_hand")
    assert close(b["2024-01"], 182.5)
    daily = by_month(I.backward_doh(fact, "date", "sales", inv, periods_per_year=365), "days_on_hand")
    assert close(daily["2024-01"], 6.0)
    py = by_month(I.prior_year_sales_rate(fact, "date", "sales"), "prior_year_avg_daily_sales")
    assert close(py["2024-01"], 200.0) and py["2022-01"] is None


def test_forward_l12m_doh(spark, fact):
    out = by_month(I.forward_l12m_doh(fact, "date", "sales", inventory(spark)), "days_on_hand")
    assert close(out["2024-01"], 296.691871)


def test_forward_doh_matches_brute_force(spark, fact):
    """Forward cover against a direct day-by-day evaluation of its definition."""
    inv = inventory(spark)
    got = by_month(I.forward_doh(fact, "date", "sales", inv).select(P.month_start_col(), "days_on_hand"), "days_on_hand")
    s = {dt.date.fromisoformat(d): float(v) for d, v in SALES}

    def shift(d, months):
        import calendar
        y, m = divmod(d.year * 12 + d.month - 1 + months, 12)
        last = calendar.monthrange(y, m + 1)[1]
        is_end = d.day == calendar.monthrange(d.year, d.month)[1]
        return dt.date(y, m + 1, last if is_end else min(d.day, last))

    def trailing(x):
        lo = shift(x, -12)
        vals = [v for d, v in s.items() if lo < d <= x]
        return sum(vals) if vals else None

    def g(d):
        now, base = trailing(d), trailing(shift(d, -24))
        r = 0.0 if not base else (now or 0.0) / base
        return None if r < 0 else r ** 0.5 - 1

    a = dt.date(2024, 1, 31)
    lo = shift(a, -12)
    grown = [v * (1 + g(d)) for d, v in s.items() if lo < d <= a and g(d) is not None]
    m = sum(grown) / len(grown)
    assert close(got["2024-01"], 860 / (m * 12 / 365))


def test_filtered_total_overrides_grouping(spark):
    df = spark.createDataFrame([("2024-01-05", "Online", 10), ("2024-01-06", "Retail", 5), ("2024-01-07", None, 1),
                                ("2024-01-08", " online", 7)], "d string, t string, v int").select(
        F.to_date("d").alias("date"), "t", F.col("v").cast("decimal(18,2)").alias("v"))
    out = M.filtered_total(df, "date", "v", "t", "Online", ["t"]).collect()
    assert {r.t for r in out} == {"Online", "Retail", None, " online"}
    assert {r.online_sales for r in out} == {Decimal("10.00")}


def test_select_period_measure(spark, fact):
    choices = spark.createDataFrame([(1, "Last 3 Months"), (2, "Fiscal YTD"), (3, "Unknown"), (4, None)],
                                    "choice_index int, measure string")
    out = M.select_period_measure(fact, "date", "sales", choices)
    jan = {r.choice_index: r.value for r in out.where(F.col("month_start") == "2024-01-01").collect()}
    assert jan == {1: Decimal("430.00"), 2: Decimal("450.00"), 3: None, 4: None}
    assert out.count() == 28 * 4
