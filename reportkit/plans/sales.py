"""Sales reporting jobs over ``revenue_lines``: monthly measures and summaries.

Sales lines are counted as loaded -- repeated rows included -- and a NULL
amount adds nothing.  Each job reads only the columns it needs, so the
Parquet scan prunes the rest (including the wide ``note`` column).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.functions.numbers import money
from reportkit.operators import calendar as C
from reportkit.operators import measures as M
from reportkit.operators import summaries as S
from reportkit.operators.shape import exclude_values
from reportkit.sources.tables import read_table

SALES_TABLE = "revenue_lines"


def _sales(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, SALES_TABLE, list(cols))


def monthly_sales_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales, trailing 3 and 12 months, prior-year month, October fiscal YTD and growth."""
    return M.monthly_overview(_sales(spark, base_dir, "order_date", "amount"), "order_date", "amount",
                              fiscal_start_month=10)


def trailing_sales_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly and trailing 12-month sales for every order type (as given; NULL is a group)."""
    out = M.trailing_months(_sales(spark, base_dir, "order_date", "order_type", "amount"), "order_date", "amount",
                            by=["order_type"], months=12)
    return out.select("order_type", "month_start", "sales", "trailing_12m")


def growth_3m_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 3 months against the three whole months before them."""
    return M.growth_3m(_sales(spark, base_dir, "order_date", "amount"), "order_date", "amount")


def growth_vs_prior_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month against the whole previous month."""
    return M.growth_vs_prior_month(_sales(spark, base_dir, "order_date", "amount"), "order_date", "amount")


def rolling_cagr_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-year compound annual growth of trailing 12-month sales."""
    return M.rolling_cagr(_sales(spark, base_dir, "order_date", "amount"), "order_date", "amount", years=2)


def to_date_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar year-to-date and quarter-to-date sales per month."""
    out = M.to_date(_sales(spark, base_dir, "order_date", "amount"), "order_date", "amount")
    return out.select("month_start", "sales", "calendar_ytd", "quarter_to_date")


def period_measure_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every month, the measure each report period label selects."""
    choices = read_table(spark, base_dir, "period_choices", ["choice_index", "measure"])
    return M.select_period_measure(_sales(spark, base_dir, "order_date", "amount"), "order_date", "amount", choices)


def moving_average_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily sales over this and the previous calendar month, days with sales only."""
    return M.moving_average(_sales(spark, base_dir, "order_date", "amount"), "order_date", "amount", months=2)


def online_sales_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and order type, the type's sales beside the month's Online sales."""
    out = M.filtered_total(_sales(spark, base_dir, "order_date", "order_type", "amount"), "order_date", "amount",
                           col="order_type", equals="Online", by=["order_type"])
    return out.select("month_start", "order_type", "sales", "online_sales")


def trailing_by_key_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales in literal integer date-key windows before each report date (deltas 10000, 300, 100)."""
    as_of = read_table(spark, base_dir, "report_dates", ["as_of_key"])
    return M.trailing_by_key(_sales(spark, base_dir, "date_key", "amount"), "date_key", "amount", as_of, "as_of_key")


def trailing_before_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales in the twelve calendar months before each report date, the date itself excluded."""
    as_of = read_table(spark, base_dir, "report_dates", ["as_of_date"])
    return M.trailing_before(_sales(spark, base_dir, "order_date", "amount"), "order_date", "amount", as_of,
                             "as_of_date", months=12)


def fiscal_quarter_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by October fiscal year and quarter, reached through the date dimension on the key.

    The dimension spans every day from the date of the smallest key to that of
    the largest, so a key joins a dimension row exactly when it encodes a valid
    date inside that span, and the row's fiscal columns are those of that date.
    The join is therefore evaluated per key, after the lines are aggregated to
    one row per key; keys that are NULL or match no day form the NULL group.
    One scan, no shuffle of lines.
    """
    sales = _sales(spark, base_dir, "date_key", "amount")
    per_key = sales.groupBy("date_key").agg(F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("_n"))
    everything = Window.partitionBy()  # over the per-key aggregate: one row per distinct key
    day = D.key_to_date("date_key")
    lo = D.key_to_date(F.min("date_key").over(everything))
    hi = D.key_to_date(F.max("date_key").over(everything))
    keyed = per_key.select("_s", "_n", F.when(day.between(lo, hi), day).alias("_day"))
    cal = C.fiscal_columns("_day", start_month=10)
    out = keyed.groupBy(cal["fiscal_year"].alias("fiscal_year"), cal["fiscal_quarter"].alias("fiscal_quarter")).agg(
        money(F.sum("_s")).alias("sales"), F.sum("_n").cast("long").alias("lines"))
    return out.select("fiscal_year", "fiscal_quarter",
                      F.when(F.col("fiscal_year").isNotNull(),
                             D.fiscal_year_name("fiscal_year")).alias("fiscal_year_name"),
                      "sales", "lines")


def sales_within_report_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines dated between the first and last report dates, both included.

    The two bounds come from a one-row aggregate of the small report-date
    table and are applied as literals, so the Parquet scan can skip row groups
    whose order dates lie outside them.
    """
    lo, hi = read_table(spark, base_dir, "report_dates", ["as_of_date"]).agg(
        F.min("as_of_date"), F.max("as_of_date")).first()
    lines = _sales(spark, base_dir, "line_id", "order_no", "order_date", "amount")
    if lo is None:
        return lines.where(F.lit(False))
    return lines.where(F.col("order_date").between(F.lit(lo), F.lit(hi)))


def quarterly_sales_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, lines and returned lines per store and calendar quarter."""
    s = _sales(spark, base_dir, "store_code", "order_date", "amount", "quantity").where(F.col("order_date").isNotNull())
    return s.groupBy("store_code", F.trunc("order_date", "quarter").alias("quarter_start")).agg(
        money(F.sum("amount")).alias("sales"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("quantity") < 0).alias("returned_lines"))


def account_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between each account's first and last order date."""
    return S.date_span_days(_sales(spark, base_dir, "account_id", "order_date"), "order_date", ["account_id"])


def late_loaded_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order month, lines loaded more than thirty days after their order date."""
    s = _sales(spark, base_dir, "order_date", "loaded_at").where(F.col("order_date").isNotNull())
    lag = F.datediff(D.utc_date("loaded_at"), F.col("order_date"))
    return s.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(lag > 30).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"))


def approx_distinct_accounts_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct ordering accounts per month (HyperLogLog++, 1% standard error)."""
    s = _sales(spark, base_dir, "order_date", "account_id").where(F.col("order_date").isNotNull())
    out = S.approx_distinct(s, "account_id", [F.trunc("order_date", "month").alias("month_start")], rsd=0.01)
    return out.select("month_start", F.col("approx_account_id").cast("long").alias("approx_accounts"), "lines")


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per order type."""
    return S.approx_quantiles(_sales(spark, base_dir, "order_type", "amount"), "amount", ["order_type"])


def account_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per account beside its master rows, without multiplying sales.

    Both sides are aggregated to one row per account before the join: the
    sales side with map-side partial aggregation, so the hot account costs one
    partial row per task, and the join is one-to-one with no skewed key left.
    """
    s = _sales(spark, base_dir, "account_id", "amount").groupBy("account_id").agg(
        money(F.sum("amount")).alias("sales"), F.count(F.lit(1)).alias("lines"))
    m = read_table(spark, base_dir, "account_master", ["account_id", "account_name"]).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("master_rows"), F.min("account_name").alias("account_name"))
    out = s.join(m, ["account_id"], "left")
    master_rows = F.coalesce("master_rows", F.lit(0)).cast("long").alias("master_rows")
    return out.select("account_id", "sales", "lines", master_rows, "account_name")


HISTORY_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def sales_history_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current and archived lines stacked, each side without the ``Return`` sentinel,
    the archive also without the report-date keys.

    Current lines are those loaded on or after 2024-01-01 UTC, archived lines the
    rest.  The two sides are disjoint filters of one table, so the union is one
    scan: each line is tagged with whether its key is a report date (a join with
    the small report-date list) and kept by the side's own rule.  ``<>`` and
    ``NOT IN`` drop NULL order types and, in the archive, NULL date keys.
    """
    cols = ["line_id", "order_no", "order_type", "date_key", "amount"]
    lines = _sales(spark, base_dir, *cols, "loaded_at")
    skip = read_table(spark, base_dir, "report_dates", ["as_of_key"]).where(F.col("as_of_key").isNotNull()).distinct()
    tagged = lines.join(skip.select(F.col("as_of_key").alias("date_key"), F.lit(True).alias("_report_key")),
                        ["date_key"], "left")
    cutoff = F.lit(HISTORY_CUTOFF).cast("timestamp")
    not_return = F.col("order_type") != "Return"
    current = (F.col("loaded_at") >= cutoff) & not_return
    history = ((F.col("loaded_at") < cutoff) & not_return & F.col("date_key").isNotNull()
               & F.col("_report_key").isNull())
    return tagged.where(current | history).select(*cols)


def drop_helper_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines without the helper columns ``note`` and ``unit_price``."""
    from reportkit.operators.shape import drop_columns

    return drop_columns(read_table(spark, base_dir, SALES_TABLE), ["note", "unit_price"])


def cast_sales_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Several sales columns converted in place: key to text, quantity to bigint,
    amount to double, load time to its UTC date."""
    from reportkit.operators.shape import cast_columns

    lines = _sales(spark, base_dir, "line_id", "date_key", "quantity", "amount", "loaded_at")
    return cast_columns(lines, {"date_key": "string", "quantity": "bigint", "amount": "double",
                                "loaded_at": D.utc_date("loaded_at")})



def order_type_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw order type spelling beside the type it normalizes to (trimmed, case-folded
    to an initial capital), with its lines and sales -- the cleanup list for stray
    case and spaces.  NULL stays NULL."""
    s = _sales(spark, base_dir, "order_type", "amount")
    agg = s.groupBy("order_type").agg(F.count(F.lit(1)).alias("lines"), money(F.sum("amount")).alias("sales"))
    return agg.select(F.initcap(F.trim("order_type")).alias("normalized_type"), "order_type", "lines", "sales")


def trailing_sales_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly and trailing 12-month sales for every store, every month of the sales range."""
    out = M.trailing_months(_sales(spark, base_dir, "order_date", "store_code", "amount"), "order_date", "amount",
                            by=["store_code"], months=12)
    return out.select("store_code", "month_start", "sales", "trailing_12m")


def rolling_cagr_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-year compound annual growth of trailing 12-month sales for every store and month."""
    return M.rolling_cagr(_sales(spark, base_dir, "order_date", "store_code", "amount"), "order_date", "amount",
                          by=["store_code"], years=2)


def trading_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by October fiscal month and weekday, averaged over all calendar days, those without sales too.

    Lines reach the date dimension through their date key, after they are
    aggregated to one row per key.  Lines without a valid key form one row more.
    """
    sales = _sales(spark, base_dir, "date_key", "amount")
    per_key = sales.groupBy("date_key").agg(F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("_n"))
    days = C.dim_date_fiscal(sales, "date_key", start_month=10).select(
        "date_key", "date", "fiscal_year", "fiscal_month", F.dayofweek("date").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"))
    out = C.join_calendar(per_key, days, "date_key", "full").groupBy("fiscal_year", "fiscal_month", "day_of_week", "day_name").agg(
        F.count("date").alias("calendar_days"), F.count_if(F.col("date").isNotNull() & F.col("_n").isNotNull()).alias("trading_days"),
        money(F.sum("_s")).alias("sales"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("lines"))
    per_day = F.when(F.col("calendar_days") > 0, F.col("sales").cast("double") / F.col("calendar_days"))
    return out.withColumn("sales_per_day", per_day)


# --- reference SQL (DuckDB) ---------------------------------------------------------------
# Independent statements of the results above, over the raw tables registered as
# views under their names.  Window frames are restated as range self-joins.

_MONTH_SERIES = """
m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, SUM(amount) AS sales
  FROM revenue_lines WHERE order_date IS NOT NULL GROUP BY 1),
months AS (
  SELECT CAST(g AS DATE) AS month_start
  FROM (SELECT MIN(month_start) AS lo, MAX(month_start) AS hi FROM m) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH) AS t(g)),
s AS (SELECT months.month_start, m.sales FROM months LEFT JOIN m USING (month_start))"""

MONTHLY_SALES_OVERVIEW_SQL = f"""
WITH {_MONTH_SERIES},
w AS (
  SELECT cur.month_start, cur.sales,
    SUM(x.sales) FILTER (WHERE x.month_start > cur.month_start - INTERVAL 3 MONTH) AS t3,
    SUM(x.sales) FILTER (WHERE x.month_start > cur.month_start - INTERVAL 12 MONTH) AS t12,
    MAX(x.sales) FILTER (WHERE x.month_start = cur.month_start - INTERVAL 12 MONTH) AS py,
    SUM(x.sales) FILTER (WHERE x.month_start >= CASE WHEN month(cur.month_start) >= 10
                                THEN make_date(year(cur.month_start), 10, 1)
                                ELSE make_date(year(cur.month_start) - 1, 10, 1) END) AS fytd
  FROM s cur JOIN s x ON x.month_start BETWEEN cur.month_start - INTERVAL 12 MONTH AND cur.month_start
  GROUP BY cur.month_start, cur.sales)
SELECT month_start, CAST(sales AS DECIMAL(38,2)) AS sales, CAST(t3 AS DECIMAL(38,2)) AS trailing_3m,
  CAST(t12 AS DECIMAL(38,2)) AS trailing_12m, CAST(py AS DECIMAL(38,2)) AS prior_year_sales,
  CAST(fytd AS DECIMAL(38,2)) AS fiscal_ytd,
  CASE WHEN py IS NULL OR py = 0 THEN NULL
       ELSE (CAST(COALESCE(sales, 0) AS DOUBLE) - CAST(py AS DOUBLE)) / CAST(py AS DOUBLE) END AS growth_vs_prior_year
FROM w"""

TRAILING_SALES_BY_TYPE_SQL = """
WITH d AS (SELECT order_type, order_date, amount FROM revenue_lines WHERE order_date IS NOT NULL),
m AS (SELECT order_type, CAST(date_trunc('month', order_date) AS DATE) AS month_start, SUM(amount) AS sales
      FROM d GROUP BY 1, 2),
months AS (
  SELECT CAST(g AS DATE) AS month_start
  FROM (SELECT MIN(month_start) AS lo, MAX(month_start) AS hi FROM m) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH) AS t(g)),
grid AS (SELECT g.order_type, months.month_start FROM (SELECT DISTINCT order_type FROM d) g CROSS JOIN months),
s AS (SELECT grid.order_type, grid.month_start, m.sales FROM grid LEFT JOIN m
      ON grid.order_type IS NOT DISTINCT FROM m.order_type AND grid.month_start = m.month_start)
SELECT cur.order_type, cur.month_start, CAST(cur.sales AS DECIMAL(38,2)) AS sales,
  CAST(SUM(x.sales) AS DECIMAL(38,2)) AS trailing_12m
FROM s cur JOIN s x ON x.order_type IS NOT DISTINCT FROM cur.order_type
  AND x.month_start > cur.month_start - INTERVAL 12 MONTH AND x.month_start <= cur.month_start
GROUP BY cur.order_type, cur.month_start, cur.sales"""

GROWTH_3M_SALES_SQL = f"""
WITH {_MONTH_SERIES},
w AS (
  SELECT cur.month_start,
    SUM(x.sales) FILTER (WHERE x.month_start > cur.month_start - INTERVAL 3 MONTH) AS t3,
    SUM(x.sales) FILTER (WHERE x.month_start <= cur.month_start - INTERVAL 3 MONTH) AS p3
  FROM s cur JOIN s x ON x.month_start > cur.month_start - INTERVAL 6 MONTH AND x.month_start <= cur.month_start
  GROUP BY cur.month_start)
SELECT month_start, CAST(t3 AS DECIMAL(38,2)) AS trailing_3m, CAST(p3 AS DECIMAL(38,2)) AS prior_3m,
  CASE WHEN p3 IS NULL OR p3 = 0 THEN NULL
       ELSE (CAST(COALESCE(t3, 0) AS DOUBLE) - CAST(p3 AS DOUBLE)) / CAST(p3 AS DOUBLE) END AS growth_3m
FROM w"""

GROWTH_VS_PRIOR_MONTH_SQL = f"""
WITH {_MONTH_SERIES}
SELECT cur.month_start, CAST(cur.sales AS DECIMAL(38,2)) AS sales, CAST(p.sales AS DECIMAL(38,2)) AS prior_month_sales,
  CASE WHEN p.sales IS NULL OR p.sales = 0 THEN NULL
       ELSE (CAST(COALESCE(cur.sales, 0) AS DOUBLE) - CAST(p.sales AS DOUBLE)) / CAST(p.sales AS DOUBLE) END AS growth
FROM s cur LEFT JOIN s p ON p.month_start = cur.month_start - INTERVAL 1 MONTH"""

ROLLING_CAGR_SALES_SQL = f"""
WITH {_MONTH_SERIES},
w AS (
  SELECT cur.month_start,
    (SELECT SUM(x.sales) FROM s x WHERE x.month_start > cur.month_start - INTERVAL 12 MONTH
                                   AND x.month_start <= cur.month_start) AS t12,
    (SELECT SUM(x.sales) FROM s x WHERE x.month_start > cur.month_start - INTERVAL 36 MONTH
                                   AND x.month_start <= cur.month_start - INTERVAL 24 MONTH) AS base
  FROM s cur),
r AS (SELECT *, CASE WHEN base IS NULL OR base = 0 THEN 0.0
                     ELSE CAST(COALESCE(t12, 0) AS DOUBLE) / CAST(base AS DOUBLE) END AS r FROM w)
SELECT month_start, CAST(t12 AS DECIMAL(38,2)) AS trailing_12m, CAST(base AS DECIMAL(38,2)) AS base_12m,
  CASE WHEN r >= 0 THEN pow(r, 0.5) - 1 END AS cagr_2y
FROM r"""

TO_DATE_SALES_SQL = f"""
WITH {_MONTH_SERIES}
SELECT cur.month_start, CAST(cur.sales AS DECIMAL(38,2)) AS sales,
  CAST((SELECT SUM(x.sales) FROM s x WHERE x.month_start >= date_trunc('year', cur.month_start)
        AND x.month_start <= cur.month_start) AS DECIMAL(38,2)) AS calendar_ytd,
  CAST((SELECT SUM(x.sales) FROM s x WHERE x.month_start >= date_trunc('quarter', cur.month_start)
        AND x.month_start <= cur.month_start) AS DECIMAL(38,2)) AS quarter_to_date
FROM s cur"""

PERIOD_MEASURE_BY_LABEL_SQL = f"""
WITH {_MONTH_SERIES},
w AS (
  SELECT cur.month_start, cur.sales AS last_month,
    SUM(x.sales) FILTER (WHERE x.month_start > cur.month_start - INTERVAL 3 MONTH) AS last_3,
    SUM(x.sales) AS last_12,
    SUM(x.sales) FILTER (WHERE x.month_start >= date_trunc('quarter', cur.month_start)) AS qtd,
    SUM(x.sales) FILTER (WHERE x.month_start >= date_trunc('year', cur.month_start)) AS ytd,
    SUM(x.sales) FILTER (WHERE x.month_start >= CASE WHEN month(cur.month_start) >= 10
                                THEN make_date(year(cur.month_start), 10, 1)
                                ELSE make_date(year(cur.month_start) - 1, 10, 1) END) AS fytd
  FROM s cur JOIN s x ON x.month_start > cur.month_start - INTERVAL 12 MONTH AND x.month_start <= cur.month_start
  GROUP BY cur.month_start, cur.sales)
SELECT w.month_start, c.choice_index, c.measure,
  CAST(CASE c.measure WHEN 'Last Month' THEN last_month WHEN 'Last 3 Months' THEN last_3
       WHEN 'Last 12 Months' THEN last_12 WHEN 'QTD' THEN qtd WHEN 'Calendar YTD' THEN ytd
       WHEN 'Fiscal YTD' THEN fytd END AS DECIMAL(38,2)) AS value
FROM w CROSS JOIN period_choices c"""

MOVING_AVERAGE_DAILY_SALES_SQL = f"""
WITH {_MONTH_SERIES},
days AS (SELECT order_date AS d, SUM(amount) AS total FROM revenue_lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT s.month_start,
  (SELECT AVG(CAST(total AS DOUBLE)) FROM days
   WHERE d >= s.month_start - INTERVAL 1 MONTH AND d < s.month_start + INTERVAL 1 MONTH) AS avg_daily_sales
FROM s"""

ONLINE_SALES_BY_TYPE_SQL = """
WITH d AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, order_type, amount
           FROM revenue_lines WHERE order_date IS NOT NULL)
SELECT g.month_start, g.order_type, CAST(g.sales AS DECIMAL(38,2)) AS sales,
  CAST((SELECT SUM(amount) FROM d WHERE d.month_start = g.month_start AND d.order_type = 'Online')
       AS DECIMAL(38,2)) AS online_sales
FROM (SELECT month_start, order_type, SUM(amount) AS sales FROM d GROUP BY 1, 2) g"""

TRAILING_BY_KEY_SALES_SQL = """
SELECT r.as_of_key, k.delta,
  CAST((SELECT SUM(amount) FROM revenue_lines l
        WHERE l.date_key >= r.as_of_key - k.delta AND l.date_key < r.as_of_key) AS DECIMAL(38,2)) AS sales
FROM report_dates r CROSS JOIN (VALUES (10000), (300), (100)) AS k(delta)"""

TRAILING_BEFORE_SALES_SQL = """
SELECT r.as_of_date, CAST(r.as_of_date - INTERVAL 12 MONTH AS DATE) AS window_start,
  CAST((SELECT SUM(amount) FROM revenue_lines l
        WHERE l.order_date >= CAST(r.as_of_date - INTERVAL 12 MONTH AS DATE) AND l.order_date < r.as_of_date)
       AS DECIMAL(38,2)) AS sales
FROM report_dates r"""

FISCAL_QUARTER_SALES_SQL = """
WITH b AS (SELECT CAST(strptime(CAST(MIN(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS lo,
                  CAST(strptime(CAST(MAX(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS hi FROM revenue_lines),
cal AS (SELECT CAST(strftime(CAST(g AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
               year(CAST(g AS DATE) + INTERVAL 3 MONTH) AS fiscal_year,
               quarter(CAST(g AS DATE) + INTERVAL 3 MONTH) AS fiscal_quarter
        FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g))
SELECT CAST(cal.fiscal_year AS INTEGER) AS fiscal_year, CAST(cal.fiscal_quarter AS INTEGER) AS fiscal_quarter,
  CASE WHEN cal.fiscal_year IS NOT NULL THEN 'FY ' || cal.fiscal_year END AS fiscal_year_name,
  CAST(SUM(l.amount) AS DECIMAL(38,2)) AS sales, COUNT(*) AS lines
FROM revenue_lines l LEFT JOIN cal ON l.date_key = cal.date_key
GROUP BY 1, 2, 3"""

SALES_WITHIN_REPORT_RANGE_SQL = """
SELECT line_id, order_no, order_date, amount FROM revenue_lines
WHERE order_date BETWEEN (SELECT MIN(as_of_date) FROM report_dates) AND (SELECT MAX(as_of_date) FROM report_dates)"""

QUARTERLY_SALES_BY_STORE_SQL = """
SELECT store_code, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start,
  CAST(SUM(amount) AS DECIMAL(38,2)) AS sales, COUNT(*) AS lines, COUNT(*) FILTER (WHERE quantity < 0) AS returned_lines
FROM revenue_lines WHERE order_date IS NOT NULL GROUP BY 1, 2"""

ACCOUNT_ACTIVITY_SPAN_SQL = """
SELECT account_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
  CAST(date_diff('day', MIN(order_date), MAX(order_date)) AS INTEGER) AS span_days, COUNT(*) AS lines
FROM revenue_lines GROUP BY account_id"""

LATE_LOADED_LINES_SQL = """
WITH d AS (SELECT order_date, date_diff('day', order_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag
           FROM revenue_lines WHERE order_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, COUNT(*) AS lines,
  COUNT(*) FILTER (WHERE lag > 30) AS late_lines, CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM d GROUP BY 1"""

ACCOUNT_SALES_SUMMARY_SQL = """
SELECT s.account_id, CAST(s.sales AS DECIMAL(38,2)) AS sales, s.lines,
  (SELECT COUNT(*) FROM account_master m WHERE m.account_id = s.account_id) AS master_rows,
  (SELECT MIN(account_name) FROM account_master m WHERE m.account_id = s.account_id) AS account_name
FROM (SELECT account_id, SUM(amount) AS sales, COUNT(*) AS lines FROM revenue_lines GROUP BY 1) s"""

SALES_HISTORY_UNION_SQL = """
SELECT line_id, order_no, order_type, date_key, amount FROM revenue_lines
WHERE loaded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND order_type <> 'Return'
UNION ALL
SELECT line_id, order_no, order_type, date_key, amount FROM revenue_lines
WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AND order_type <> 'Return'
  AND date_key NOT IN (SELECT as_of_key FROM report_dates)"""

DROP_HELPER_COLUMNS_SQL = """
SELECT line_id, order_no, line_no, order_date, date_key, order_type, account_id, store_code, product_code,
  quantity, amount, loaded_at FROM revenue_lines"""

CAST_SALES_COLUMNS_SQL = """
SELECT line_id, CAST(date_key AS VARCHAR) AS date_key, CAST(quantity AS BIGINT) AS quantity,
  CAST(amount AS DOUBLE) AS amount, CAST(timezone('UTC', loaded_at) AS DATE) AS loaded_at FROM revenue_lines"""

APPROX_DISTINCT_ACCOUNTS_EXACT_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, COUNT(DISTINCT account_id) AS accounts,
  COUNT(*) AS lines FROM revenue_lines WHERE order_date IS NOT NULL GROUP BY 1"""

ORDER_TYPE_VARIANTS_SQL = """
SELECT CASE WHEN order_type IS NULL THEN NULL
            ELSE upper(left(trim(order_type), 1)) || lower(substr(trim(order_type), 2)) END AS normalized_type,
  order_type, COUNT(*) AS lines, CAST(SUM(amount) AS DECIMAL(38,2)) AS sales
FROM revenue_lines GROUP BY order_type"""

ROLLING_CAGR_BY_STORE_SQL = f"""
WITH {_MONTH_SERIES},
p AS (SELECT store_code, CAST(date_trunc('month', order_date) AS DATE) AS month_start, SUM(amount) AS sales
      FROM revenue_lines WHERE order_date IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT g.store_code, g.month_start,
    SUM(p.sales) FILTER (WHERE p.month_start > g.month_start - INTERVAL 12 MONTH) AS t12,
    SUM(p.sales) FILTER (WHERE p.month_start <= g.month_start - INTERVAL 24 MONTH) AS base
  FROM (SELECT * FROM (SELECT DISTINCT store_code FROM p), months) g
  LEFT JOIN p ON p.store_code IS NOT DISTINCT FROM g.store_code AND p.month_start <= g.month_start
             AND p.month_start > g.month_start - INTERVAL 36 MONTH
  GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN base IS NULL OR base = 0 THEN 0.0
                     ELSE CAST(COALESCE(t12, 0) AS DOUBLE) / CAST(base AS DOUBLE) END AS r FROM w)
SELECT store_code, month_start, CAST(t12 AS DECIMAL(38,2)) AS trailing_12m, CAST(base AS DECIMAL(38,2)) AS base_12m,
  CASE WHEN r >= 0 THEN pow(r, 0.5) - 1 END AS cagr_2y
FROM r"""

TRADING_DAY_PROFILE_SQL = """
WITH b AS (SELECT CAST(strptime(CAST(MIN(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS lo,
                  CAST(strptime(CAST(MAX(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS hi FROM revenue_lines),
cal AS (SELECT CAST(g AS DATE) AS d, CAST(strftime(CAST(g AS DATE), '%Y%m%d') AS INTEGER) AS date_key
        FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g))
SELECT CAST(year(d + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, CAST(month(d + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_month,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name, COUNT(DISTINCT d) AS calendar_days,
  COUNT(DISTINCT CASE WHEN l.line_id IS NOT NULL THEN d END) AS trading_days,
  CAST(SUM(l.amount) AS DECIMAL(38,2)) AS sales, COUNT(l.line_id) AS lines,
  CASE WHEN COUNT(d) > 0 THEN CAST(SUM(l.amount) AS DOUBLE) / COUNT(DISTINCT d) END AS sales_per_day
FROM cal FULL JOIN revenue_lines l ON l.date_key = cal.date_key
GROUP BY 1, 2, 3, 4"""

TRAILING_SALES_BY_STORE_SQL = TRAILING_SALES_BY_TYPE_SQL.replace("order_type", "store_code")
