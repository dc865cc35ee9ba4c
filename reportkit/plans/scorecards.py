"""Sales scorecards: every measure for any report date or calendar grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.functions.numbers import growth
from reportkit.operators import windows as W
from reportkit.sources.tables import read_table


def store_scorecard_by_report_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing, to-date and daily sales of every store as of each report date, that day included."""
    sales = read_table(spark, base_dir, "revenue_lines", ["order_date", "store_code", "amount"])
    dates = read_table(spark, base_dir, "report_dates", ["as_of_date"]).where("as_of_date IS NOT NULL").distinct()
    a, fiscal = F.col("as_of_date"), D.fiscal_shift(10)
    spans = {
        "trailing_3m": W.trailing_span(a, 3), "trailing_12m": W.trailing_span(a, 12), "prior_12m": W.trailing_span(a, 12, skip=12),
        "quarter_to_date": (F.trunc(a, "quarter"), a), "year_to_date": (F.trunc(a, "year"), a),
        "fiscal_ytd": (F.add_months(F.trunc(D.fiscal_date(a, 10), "year"), -fiscal), a),
        "avg_daily_sales": W.trailing_span(a, 2),
    }
    days = W.day_totals(sales, "order_date", "amount", ["store_code"])
    out = W.span_totals(days, dates, spans, ["store_code"], means=["avg_daily_sales"])
    return out.select("as_of_date", "store_code", *list(spans)[:-1], growth("trailing_12m", "prior_12m").alias("growth_12m"),
                      "avg_daily_sales")


def sales_measures_by_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by day, month, quarter and year, with trailing 12 months and growth on the period and the year before."""
    days = W.day_totals(read_table(spark, base_dir, "revenue_lines", ["order_date", "amount"]), "order_date", "amount")
    start, end, months = F.col("period_start"), F.col("period_end"), F.col("months")
    year_before = F.add_months(start, -12)
    period_before = F.when(months > 0, F.add_months(start, -months)).otherwise(F.date_sub(start, 1))
    out = W.span_totals(days, W.periods_of_days(days), {
        "sales": (start, end), "trailing_12m": W.trailing_span(end, 12), "prior_period_sales": (period_before, F.date_sub(start, 1)),
        "prior_year_sales": (year_before, W.period_end(year_before, months))})
    return out.select("grain", "period_start", "sales", "trailing_12m",
                      "prior_period_sales", growth("sales", "prior_period_sales").alias("growth_vs_prior_period"),
                      "prior_year_sales", growth("sales", "prior_year_sales").alias("growth_vs_prior_year"))


# --- reference SQL (DuckDB) ---------------------------------------------------------------
# Every span is stated as a range condition on the days themselves.


def _back(day: str, months: int) -> str:
    shifted = f"CAST({day} - INTERVAL {months} MONTH AS DATE)"
    return f"(CASE WHEN {day} = last_day({day}) THEN last_day({shifted}) ELSE {shifted} END)"


def _growth(current: str, prior: str) -> str:
    return f"CASE WHEN {prior} <> 0 THEN (CAST(COALESCE({current}, 0) AS DOUBLE) - {prior}) / {prior} END"


STORE_SCORECARD_BY_REPORT_DATE_SQL = f"""
WITH d AS (SELECT store_code, order_date AS d, SUM(amount) AS s FROM revenue_lines WHERE order_date IS NOT NULL GROUP BY 1, 2),
a AS (SELECT DISTINCT as_of_date AS a FROM report_dates WHERE as_of_date IS NOT NULL),
t AS (
  SELECT a, g.store_code,
    SUM(s) FILTER (d > {_back('a', 3)}) AS t3, SUM(s) FILTER (d > {_back('a', 12)}) AS t12,
    SUM(s) FILTER (d > {_back('a', 24)} AND d <= {_back('a', 12)}) AS p12,
    SUM(s) FILTER (d >= date_trunc('quarter', a)) AS qtd, SUM(s) FILTER (year(d) = year(a)) AS ytd,
    SUM(s) FILTER (d >= make_date(CASE WHEN month(a) >= 10 THEN year(a) ELSE year(a) - 1 END, 10, 1)) AS fytd,
    AVG(CAST(s AS DOUBLE)) FILTER (d > {_back('a', 2)}) AS daily
  FROM a CROSS JOIN (SELECT DISTINCT store_code FROM d) g
  LEFT JOIN d ON d.store_code IS NOT DISTINCT FROM g.store_code AND d.d <= a GROUP BY 1, 2)
SELECT a AS as_of_date, store_code, {', '.join(f'CAST({c} AS DECIMAL(38,2))' for c in ('t3', 't12', 'p12', 'qtd', 'ytd', 'fytd'))},
  {_growth('t12', 'p12')} AS growth_12m, daily AS avg_daily_sales
FROM t"""

SALES_MEASURES_BY_GRAIN_SQL = f"""
WITH d AS (SELECT order_date AS d, SUM(amount) AS s FROM revenue_lines WHERE order_date IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series((SELECT MIN(d) FROM d), (SELECT MAX(d) FROM d), INTERVAL 1 DAY)) AS DATE) AS day),
p AS (
  SELECT DISTINCT grain, CAST(date_trunc(grain, day) AS DATE) AS first,
    CAST(date_trunc(grain, day) + CAST('1 ' || grain AS INTERVAL) - INTERVAL 1 DAY AS DATE) AS last
  FROM days CROSS JOIN (SELECT unnest(['day', 'month', 'quarter', 'year']) AS grain)),
s AS (SELECT grain, first, last, SUM(s) AS sales FROM p LEFT JOIN d ON d BETWEEN first AND last GROUP BY 1, 2, 3),
t AS (SELECT grain, first, SUM(s) AS t12 FROM p LEFT JOIN d ON d <= last AND d > {_back('last', 12)} GROUP BY 1, 2)
SELECT s.grain, s.first AS period_start, CAST(s.sales AS DECIMAL(38,2)), CAST(t12 AS DECIMAL(38,2)),
  CAST(b.sales AS DECIMAL(38,2)), {_growth('s.sales', 'b.sales')}, CAST(y.sales AS DECIMAL(38,2)), {_growth('s.sales', 'y.sales')}
FROM s JOIN t USING (grain, first)
LEFT JOIN s b ON b.grain = s.grain AND b.last = s.first - 1
LEFT JOIN s y ON y.grain = s.grain AND y.first = CAST(s.first - INTERVAL 1 YEAR AS DATE)"""
