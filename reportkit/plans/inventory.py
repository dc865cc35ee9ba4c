"""Inventory cover jobs: sales lines against month-end stock snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.functions.numbers import money, ratio
from reportkit.operators import inventory as I
from reportkit.operators import periods as P
from reportkit.operators.periods import MI
from reportkit.session import checkpointed
from reportkit.sources.tables import read_table


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "revenue_lines", ["order_date", "amount"])


def _inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = read_table(spark, base_dir, "stock_snapshots",
                       ["snapshot_id", "snapshot_kind", "snapshot_date", "inventory_value"])
    return I.monthly_inventory(snaps)


def backward_days_on_hand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on hand against the mean daily sales of the trailing 90 days."""
    return I.backward_doh(_sales(spark, base_dir), "order_date", "amount", _inventory(spark, base_dir), days=90)


def prior_year_sales_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily sales of the 90 days ending one year before each month's end."""
    return I.prior_year_sales_rate(_sales(spark, base_dir), "order_date", "amount", days=90)


def forward_days_on_hand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on hand against a year of daily sales, each grown by its two-year CAGR."""
    out = I.forward_doh(_sales(spark, base_dir), "order_date", "amount", _inventory(spark, base_dir), years=2)
    return out.select(P.month_start_col(), "inventory", "days_on_hand")


def prior_forward_days_on_hand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward days on hand of the same month a year earlier."""
    return I.prior_forward_doh(_sales(spark, base_dir), "order_date", "amount", _inventory(spark, base_dir), years=2)


def forward_l12m_days_on_hand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on hand against trailing 12-month sales grown by their 12-month growth."""
    return I.forward_l12m_doh(_sales(spark, base_dir), "order_date", "amount", _inventory(spark, base_dir))


def prior_forward_l12m_days_on_hand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing-12-month days on hand of the same month a year earlier."""
    return I.prior_forward_l12m_doh(_sales(spark, base_dir), "order_date", "amount", _inventory(spark, base_dir))


def sales_inventory_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales and month-end inventory on one monthly grain."""
    sales = P.monthly_totals(_sales(spark, base_dir), "order_date", "amount").select(
        MI, money("total").alias("sales"), F.col("rows").alias("sales_lines"))
    return I.align_months(sales, _inventory(spark, base_dir))

def _site_sales(spark: SparkSession, base_dir: str, period: Column) -> DataFrame:
    """``total`` sales by site, product group and ``period``, a named part of the order date."""
    sales = read_table(spark, base_dir, "revenue_lines", ["order_date", "store_code", "product_code", "amount"])
    sites = read_table(spark, base_dir, "store_sites").where("site_code IS NOT NULL").select("store_code", "site_code")
    groups = read_table(spark, base_dir, "product_groups").where("product_group IS NOT NULL").select("product_code", "product_group")
    dated = sales.where("order_date IS NOT NULL").select("store_code", "product_code", "amount", period)
    time = dated.columns[-1]
    by_code = dated.groupBy("store_code", "product_code", time).agg(F.sum("amount").alias("total"))
    return by_code.join(P.checked_small_side(sites), "store_code").join(P.checked_small_side(groups), "product_code") \
        .groupBy("site_code", "product_group", time).agg(money(F.sum("total")).alias("total"))


def sales_daily_cover_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on hand of each site and product group on every snapshot date, against mean daily sales of 90 days.

    Stores and products without a site or group count nowhere.  Sales are totalled
    by day and code before the codes are looked up.
    """
    by = ["site_code", "product_group"]
    day_sales = _site_sales(spark, base_dir, F.col("order_date").alias("date"))
    snaps = read_table(spark, base_dir, "stock_snapshots", ["snapshot_id", *by, "snapshot_date", "snapshot_kind", "inventory_value"])
    stock = snaps.dropDuplicates(["snapshot_id"]).groupBy(*by, F.col("snapshot_date").alias("date"), "snapshot_kind").agg(
        money(F.sum("inventory_value")).alias("inventory"))
    daily = F.col("avg_daily_sales_90")
    return I.cover_on_dates(day_sales, stock, by, days=90).select(
        *by, F.col("date").alias("snapshot_date"), "snapshot_kind", "inventory", F.col("avg_daily_sales").alias("avg_daily_sales_90")) \
        .withColumns({"days_on_hand": ratio(F.col("inventory").cast("double"), daily * 12 / 365),
                      "daily_cover": ratio(F.col("inventory").cast("double"), daily)})


def site_stock_planning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward days on hand of each site and product group by month, a year earlier, and of the group over all sites.

    The group's cover is worked out from its sums over all sites, not from the
    sites' covers.  Months are those with a month-end snapshot.
    """
    by = ["site_code", "product_group"]
    sales = _site_sales(spark, base_dir, D.month_index("order_date").alias(MI))
    snaps = read_table(spark, base_dir, "stock_snapshots", ["snapshot_id", *by, "snapshot_date", "snapshot_kind", "inventory_value"])
    stock = snaps.where("snapshot_kind = 'month_end'").dropDuplicates(["snapshot_id"]).select(
        *by, D.month_index("snapshot_date").alias(MI), "inventory_value", F.lit(True).alias("stocked"))
    # Both facts stacked and summed once: no join, and months with only one of them stay.
    monthly = checkpointed(sales.unionByName(stock, allowMissingColumns=True).groupBy(*by, MI).agg(
        money(F.sum("total")).alias("total"), money(F.sum("inventory_value")).alias("inventory"), F.max("stocked").alias("stocked")))
    year_before = Window.partitionBy(*by).orderBy(MI).rangeBetween(-12, -12)
    sites = I.planned_cover(monthly, by).withColumn("prior_days_on_hand", F.max(F.when(F.col("stocked"), F.col("days_on_hand"))).over(year_before))
    all_sites = monthly.groupBy("product_group", MI).agg(money(F.sum("total")).alias("total"), money(F.sum("inventory")).alias("inventory"))
    groups = I.planned_cover(all_sites, ["product_group"]).select(
        F.col("product_group").alias("of_group"), F.col(MI).alias("of_month"), F.col("days_on_hand").alias("group_days_on_hand"))
    same = F.col("product_group").eqNullSafe(F.col("of_group")) & (F.col(MI) == F.col("of_month"))
    return sites.where("stocked").join(groups, same, "left").select(
        *by, P.month_start_col(), "inventory", "t12", "days_on_hand", "prior_days_on_hand", "group_days_on_hand")


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_INVENTORY = """
inv AS (SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS month_start,
               CAST(SUM(inventory_value) AS DECIMAL(38,2)) AS inventory
        FROM (SELECT DISTINCT ON (snapshot_id) snapshot_id, snapshot_date, inventory_value
              FROM stock_snapshots WHERE snapshot_kind = 'month_end')
        GROUP BY 1)"""

_MONTHS_AND_DAYS = """
days AS (SELECT order_date AS d, SUM(amount) AS total FROM revenue_lines WHERE order_date IS NOT NULL GROUP BY 1),
months AS (SELECT CAST(g AS DATE) AS month_start
           FROM (SELECT date_trunc('month', MIN(d)) AS lo, date_trunc('month', MAX(d)) AS hi FROM days) b,
                generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS t(g))"""

BACKWARD_DAYS_ON_HAND_SQL = f"""
WITH {_MONTHS_AND_DAYS}, {_INVENTORY},
r AS (SELECT m.month_start,
        (SELECT AVG(CAST(total AS DOUBLE)) FROM days
         WHERE d BETWEEN last_day(m.month_start) - INTERVAL 89 DAY AND last_day(m.month_start)) AS avg90
      FROM months m)
SELECT r.month_start, inv.inventory, r.avg90 AS avg_daily_sales_90,
  CASE WHEN r.avg90 * 12 / 365 <> 0 THEN CAST(inv.inventory AS DOUBLE) / (r.avg90 * 12 / 365) END AS days_on_hand
FROM r LEFT JOIN inv USING (month_start)"""

PRIOR_YEAR_SALES_RATE_SQL = f"""
WITH {_MONTHS_AND_DAYS}
SELECT m.month_start,
  (SELECT AVG(CAST(total AS DOUBLE)) FROM days
   WHERE d BETWEEN last_day(m.month_start - INTERVAL 12 MONTH) - INTERVAL 89 DAY
               AND last_day(m.month_start - INTERVAL 12 MONTH)) AS prior_year_avg_daily_sales
FROM months m"""

FORWARD_L12M_DAYS_ON_HAND_SQL = f"""
WITH {_MONTHS_AND_DAYS}, {_INVENTORY},
ms AS (SELECT m.month_start, (SELECT SUM(total) FROM days WHERE date_trunc('month', d) = m.month_start) AS sales
       FROM months m),
t AS (SELECT cur.month_start,
        (SELECT SUM(sales) FROM ms x WHERE x.month_start > cur.month_start - INTERVAL 12 MONTH
                                     AND x.month_start <= cur.month_start) AS t12,
        (SELECT SUM(sales) FROM ms x WHERE x.month_start > cur.month_start - INTERVAL 24 MONTH
                                     AND x.month_start <= cur.month_start - INTERVAL 12 MONTH) AS p12
      FROM ms cur),
g AS (SELECT *, CASE WHEN p12 IS NULL OR p12 = 0 THEN 0.0
                     ELSE (CAST(COALESCE(t12, 0) AS DOUBLE) - CAST(p12 AS DOUBLE)) / CAST(p12 AS DOUBLE) END AS g
      FROM t)
SELECT g.month_start, inv.inventory, CAST(g.t12 AS DECIMAL(38,2)) AS t12, g.g AS growth_12m,
  CASE WHEN CAST(g.t12 AS DOUBLE) * (1 + g.g) / 365 <> 0
       THEN CAST(inv.inventory AS DOUBLE) / (CAST(g.t12 AS DOUBLE) * (1 + g.g) / 365) END AS days_on_hand
FROM g LEFT JOIN inv USING (month_start)"""

SALES_INVENTORY_ALIGNMENT_SQL = f"""
WITH {_INVENTORY},
s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, CAST(SUM(amount) AS DECIMAL(38,2)) AS sales,
             COUNT(*) AS sales_lines FROM revenue_lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT COALESCE(s.month_start, inv.month_start) AS month_start, s.sales, COALESCE(s.sales_lines, 0) AS sales_lines,
  inv.inventory
FROM s FULL OUTER JOIN inv ON s.month_start = inv.month_start"""

SALES_DAILY_COVER_BY_SITE_SQL = """
WITH d AS (
  SELECT site_code, product_group, order_date, SUM(amount) AS s
  FROM revenue_lines JOIN store_sites USING (store_code) JOIN product_groups USING (product_code)
  WHERE order_date IS NOT NULL GROUP BY 1, 2, 3),
i AS (
  SELECT site_code, product_group, snapshot_date, snapshot_kind, SUM(inventory_value) AS inventory
  FROM (SELECT DISTINCT ON (snapshot_id) * FROM stock_snapshots) GROUP BY 1, 2, 3, 4),
t AS (
  SELECT i.*, (SELECT AVG(CAST(s AS DOUBLE)) FROM d WHERE d.site_code = i.site_code AND d.product_group = i.product_group
    AND order_date <= snapshot_date AND order_date > snapshot_date - 90) AS daily
  FROM i)
SELECT site_code, product_group, snapshot_date, snapshot_kind, CAST(inventory AS DECIMAL(38,2)), daily,
  CASE WHEN daily <> 0 THEN inventory / (daily * 12 / 365) END, CASE WHEN daily <> 0 THEN inventory / daily END
FROM t"""

SITE_STOCK_PLANNING_SQL = """
WITH s AS (
  SELECT site_code, product_group, date_trunc('month', order_date) AS m, amount
  FROM revenue_lines JOIN store_sites USING (store_code) JOIN product_groups USING (product_code)
  WHERE product_group IS NOT NULL AND site_code IS NOT NULL),
i AS (
  SELECT site_code, product_group, date_trunc('month', snapshot_date) AS m, SUM(inventory_value) AS inventory
  FROM (SELECT DISTINCT ON (snapshot_id) * FROM stock_snapshots WHERE snapshot_kind = 'month_end') GROUP BY 1, 2, 3),
every AS (SELECT site_code, product_group, m, inventory FROM i
          UNION ALL SELECT NULL, product_group, m, SUM(inventory) FROM i GROUP BY 2, 3),
t AS (
  SELECT every.*,
    (SELECT SUM(amount) FROM s WHERE (every.site_code IS NULL OR s.site_code = every.site_code) AND s.product_group = every.product_group
       AND s.m <= every.m AND s.m > every.m - INTERVAL 12 MONTH) AS t12,
    (SELECT SUM(amount) FROM s WHERE (every.site_code IS NULL OR s.site_code = every.site_code) AND s.product_group = every.product_group
       AND s.m <= every.m - INTERVAL 12 MONTH AND s.m > every.m - INTERVAL 24 MONTH) AS p12
  FROM every),
c AS (
  SELECT *, CAST(inventory AS DOUBLE) / NULLIF(CAST(t12 AS DOUBLE) * (1 + CASE WHEN p12 IS NULL OR p12 = 0 THEN 0
    ELSE (CAST(t12 AS DOUBLE) - CAST(p12 AS DOUBLE)) / CAST(p12 AS DOUBLE) END) / 365, 0) AS doh
  FROM t)
SELECT c.site_code, c.product_group, CAST(c.m AS DATE), CAST(c.inventory AS DECIMAL(38,2)), CAST(c.t12 AS DECIMAL(38,2)), c.doh, b.doh, g.doh
FROM c
LEFT JOIN c b ON b.site_code = c.site_code AND b.product_group IS NOT DISTINCT FROM c.product_group AND b.m = c.m - INTERVAL 12 MONTH
LEFT JOIN c g ON g.site_code IS NULL AND g.product_group IS NOT DISTINCT FROM c.product_group AND g.m = c.m
WHERE c.site_code IS NOT NULL"""
