"""Calendar jobs over the sales lines: date dimensions, spines and key conversions.

Every job takes ``(spark, base_dir)``, reads the raw tables it needs from
``base_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.operators import calendar as C
from reportkit.operators import periods as P
from reportkit.sources.tables import read_table


def date_dim_fiscal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eighteen-column dimension with an October fiscal year over the sales date-key range."""
    sales = read_table(spark, base_dir, "revenue_lines", ["date_key"])
    return C.dim_date_fiscal(sales, "date_key", start_month=10)


def date_dim_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-column dimension over whole years of sales, with offsets from the latest sale."""
    sales = read_table(spark, base_dir, "revenue_lines", ["order_date"])
    bounds = sales.agg(F.year(F.min("order_date")).alias("from_year"), F.year(F.max("order_date")).alias("to_year"),
                       F.max("order_date").alias("today"))
    return C.dim_date_full_from_bounds(bounds, start_month=1, week_start="mon")


def date_dim_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight-column dimension over the sales order-date range, weeks starting Sunday."""
    sales = read_table(spark, base_dir, "revenue_lines", ["order_date"])
    return C.dim_date_compact(sales, "order_date", week_start="sun")


def date_spine_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day from the earliest to the latest report date, numbered from 0."""
    rd = read_table(spark, base_dir, "report_dates", ["as_of_date"])
    spine = C.spine_from_bounds(rd.agg(F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi")), keep=("lo",))
    return spine.select("date", F.datediff("date", "lo").cast("int").alias("day_number"))


def date_spine_from_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day from the earliest to the latest order date, flagged when it has sales."""
    sales = read_table(spark, base_dir, "revenue_lines", ["order_date"])
    days_with_sales = sales.where(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("date")).agg(
        F.lit(True).alias("has_sales"))
    dense = P.dense_days(days_with_sales, through_month_end=False)
    return dense.select("date", F.coalesce("has_sales", F.lit(False)).alias("has_sales"))


def date_key_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date keys to dates and back, with the rows whose order date disagrees with the key."""
    sales = read_table(spark, base_dir, "revenue_lines", ["date_key", "order_date"])
    kd = D.key_to_date("date_key")
    agg = sales.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_date").isNotNull() & ~F.col("order_date").eqNullSafe(kd)).alias("rows_disagreeing"))
    return agg.select("date_key", kd.alias("key_date"), D.date_key(kd).alias("key_again"),
                      F.col("rows").cast("long"), F.col("rows_disagreeing").cast("long"))


def month_start_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each date key mapped to the key and date of its month's first day."""
    keys = read_table(spark, base_dir, "revenue_lines", ["date_key"]).where(F.col("date_key").isNotNull()).distinct()
    msk = D.month_start_key("date_key")
    return keys.select("date_key", msk.alias("month_start_key"), D.key_to_date(msk).alias("month_start"))


def fiscal_from_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """October fiscal parts of each track's release from year and month numbers only."""
    tracks = read_table(spark, base_dir, "track_stats", ["track_id", "release_year", "release_month"])
    f = D.fiscal_from_parts("release_year", "release_month", start_month=10)
    return tracks.select("track_id", f["fiscal_year"].alias("fiscal_year"), f["fiscal_quarter"].alias("fiscal_quarter"),
                         f["fiscal_month"].alias("fiscal_month"),
                         D.fiscal_year_name(f["fiscal_year"]).alias("fiscal_year_name"),
                         D.quarter_name(f["fiscal_quarter"]).alias("fiscal_quarter_name"))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_DAY_LABELS = """
  CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year,
  CAST(quarter(d) AS INTEGER) AS quarter, 'Q' || quarter(d) AS quarter_name, CAST(month(d) AS INTEGER) AS month,
  monthname(d) AS month_name, strftime(d, '%b') AS month_abbr, CAST(day(d) AS INTEGER) AS day,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name, strftime(d, '%a') AS day_abbr"""

DATE_DIM_FISCAL_SQL = f"""
WITH b AS (SELECT CAST(strptime(CAST(MIN(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS lo,
                  CAST(strptime(CAST(MAX(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS hi FROM revenue_lines),
days AS (SELECT CAST(g AS DATE) AS d FROM b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g))
SELECT {_DAY_LABELS},
  CAST(year(d + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, CAST(quarter(d + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_quarter,
  CAST(month(d + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_month, strftime(d, '%b %Y') AS year_month,
  'FY ' || year(d + INTERVAL 3 MONTH) AS fiscal_year_name, 'Q' || quarter(d + INTERVAL 3 MONTH) AS fiscal_quarter_name
FROM days"""

DATE_DIM_FULL_SQL = """
WITH b AS (SELECT year(MIN(order_date)) AS fy, year(MAX(order_date)) AS ty, MAX(order_date) AS today FROM revenue_lines),
days AS (SELECT CAST(g AS DATE) AS d, today FROM b,
         generate_series(CAST(make_date(b.fy, 1, 1) AS TIMESTAMP), CAST(make_date(b.ty, 12, 31) AS TIMESTAMP),
                         INTERVAL 1 DAY) AS t(g)),
x AS (SELECT d, today, (isodow(d) - 1) AS dow, (isodow(CAST(date_trunc('year', d) AS DATE)) - 1) AS dow_jan1,
             (isodow(CAST(date_trunc('month', d) AS DATE)) - 1) AS dow_first FROM days)
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(date_trunc('year', d) AS DATE) AS start_of_year,
  make_date(year(d), 12, 31) AS end_of_year, CAST(month(d) AS INTEGER) AS month,
  CAST(date_trunc('month', d) AS DATE) AS start_of_month, last_day(d) AS end_of_month,
  CAST(day(last_day(d)) AS INTEGER) AS days_in_month, CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_name,
  CAST(dow AS INTEGER) AS day_of_week, CAST(dayofyear(d) AS INTEGER) AS day_of_year, monthname(d) AS month_name,
  left(monthname(d), 3) AS month_abbr, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(date_trunc('quarter', d) AS DATE) AS start_of_quarter,
  CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS end_of_quarter,
  CAST(floor((dayofyear(d) - 1 + dow_jan1) / 7) + 1 AS INTEGER) AS week_of_year,
  CAST(floor((day(d) - 1 + dow_first) / 7) + 1 AS INTEGER) AS week_of_month,
  CAST(d - dow * INTERVAL 1 DAY AS DATE) AS start_of_week, CAST(d + (6 - dow) * INTERVAL 1 DAY AS DATE) AS end_of_week,
  CAST(year(d) AS INTEGER) AS fiscal_year, CAST(quarter(d) AS INTEGER) AS fiscal_quarter,
  CAST(month(d) AS INTEGER) AS fiscal_month, CAST(date_diff('day', today, d) AS INTEGER) AS day_offset,
  CAST(12 * (year(d) - year(today)) + month(d) - month(today) AS INTEGER) AS month_offset,
  CAST(year(d) - year(today) AS INTEGER) AS year_offset,
  CAST(4 * (year(d) - year(today)) + quarter(d) - quarter(today) AS INTEGER) AS quarter_offset,
  left(monthname(d), 3) || ' ' || year(d) AS year_month, CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month_code
FROM x"""

DATE_DIM_COMPACT_SQL = """
WITH b AS (SELECT MIN(order_date) AS lo, MAX(order_date) AS hi FROM revenue_lines),
days AS (SELECT CAST(g AS DATE) AS d FROM b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g))
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  CAST(quarter(d) AS INTEGER) AS quarter, monthname(d) AS month_name, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
  CAST(floor((dayofyear(d) - 1 + dayofweek(CAST(date_trunc('year', d) AS DATE))) / 7) + 1 AS INTEGER) AS week_of_year
FROM days"""

DATE_SPINE_RANGE_SQL = """
WITH b AS (SELECT MIN(as_of_date) AS lo, MAX(as_of_date) AS hi FROM report_dates)
SELECT CAST(g AS DATE) AS date, CAST(date_diff('day', b.lo, CAST(g AS DATE)) AS INTEGER) AS day_number
FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)"""

DATE_SPINE_FROM_ORDER_DATES_SQL = """
WITH b AS (SELECT MIN(order_date) AS lo, MAX(order_date) AS hi FROM revenue_lines)
SELECT CAST(g AS DATE) AS date,
  EXISTS (SELECT 1 FROM revenue_lines l WHERE l.order_date = CAST(g AS DATE)) AS has_sales
FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)"""

DATE_KEY_ROUNDTRIP_SQL = """
WITH k AS (SELECT date_key, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS key_date,
                  COUNT(*) AS rows,
                  COUNT(*) FILTER (WHERE order_date IS NOT NULL AND
                      order_date IS DISTINCT FROM CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE))
                    AS rows_disagreeing
           FROM revenue_lines WHERE date_key IS NOT NULL GROUP BY date_key)
SELECT date_key, key_date, CAST(year(key_date) * 10000 + month(key_date) * 100 + day(key_date) AS INTEGER) AS key_again,
  rows, rows_disagreeing FROM k"""

MONTH_START_KEYS_SQL = """
SELECT date_key, CAST(date_key - date_key % 100 + 1 AS INTEGER) AS month_start_key,
  CAST(try_strptime(CAST(date_key - date_key % 100 + 1 AS VARCHAR), '%Y%m%d') AS DATE) AS month_start
FROM (SELECT DISTINCT date_key FROM revenue_lines WHERE date_key IS NOT NULL)"""

FISCAL_FROM_YEAR_MONTH_SQL = """
SELECT track_id, CAST(CASE WHEN release_month >= 10 THEN release_year + 1
                           WHEN release_month < 10 THEN release_year END AS INTEGER) AS fiscal_year,
  CAST(ceil((((release_month - 10) % 12 + 12) % 12 + 1) / 3.0) AS INTEGER) AS fiscal_quarter,
  CAST(((release_month - 10) % 12 + 12) % 12 + 1 AS INTEGER) AS fiscal_month,
  'FY ' || CASE WHEN release_month >= 10 THEN release_year + 1 WHEN release_month < 10 THEN release_year END
    AS fiscal_year_name,
  'Q' || CAST(ceil((((release_month - 10) % 12 + 12) % 12 + 1) / 3.0) AS INTEGER) AS fiscal_quarter_name
FROM track_stats"""
