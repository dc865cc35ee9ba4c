"""The sales mart: current sales lines, the lines set aside and monthly totals, refreshed as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.functions.numbers import money
from reportkit.operators import tables as TB
from reportkit.operators.periods import checked_small_side
from reportkit.session import checkpointed, run_folder
from reportkit.sources.tables import read_table

# Of versions loaded at the same time the greatest values win, in this order.
VERSION_ORDER = ["loaded_at", "amount", "order_date", "date_key", "order_type", "store_code", "product_code", "quantity"]


def current_lines(lines: DataFrame) -> DataFrame:
    """The current version of every line with its ``day``, repaired from the date key where the order date is missing."""
    latest = lines.groupBy("line_id").agg(F.max(F.struct(*VERSION_ORDER)).alias("v")).select("line_id", "v.*")
    return latest.withColumn("day", F.coalesce("order_date", D.key_to_date("date_key")))


def monthly_mart(lines: DataFrame, sites: DataFrame, groups: DataFrame) -> DataFrame:
    """Sales, units and lines by month, order type, site and product group; codes without an entry count under NULL."""
    sums = [F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("lines").alias("lines")]
    # Totals by code first: the joins then see one row for each combination, not each line.
    by_code = lines.groupBy(F.trunc("day", "month").alias("month_start"), F.lower(F.trim("order_type")).alias("order_type"),
                            "store_code", "product_code").agg(
        F.sum("amount").alias("sales"), F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines"))
    named = by_code.join(checked_small_side(sites.select("store_code", "site_code")), "store_code", "left") \
        .join(checked_small_side(groups.select("product_code", "product_group")), "product_code", "left")
    return named.groupBy("month_start", "order_type", "site_code", "product_group").agg(*sums).withColumn("sales", money("sales"))


def refresh_sales_mart(spark: SparkSession, lines: DataFrame, sites: DataFrame, groups: DataFrame, folder: str,
                       mart: str = "sales_mart") -> DataFrame:
    """Rebuild the tables ``{mart}_lines``, ``{mart}_quarantine`` and ``{mart}_monthly``; returns the last.

    All three are written to ``folder`` (a new one for each run) and put in force
    together, only if lines and quarantined lines (those without a day or an
    amount) add up to the distinct line ids.  A failed refresh leaves the earlier
    tables as they were; a repeated one replaces them.
    """
    current = checkpointed(current_lines(lines))
    complete = F.col("day").isNotNull() & F.col("amount").isNotNull()
    facts = TB.stage_table(current.where(complete), f"{folder}/lines")
    aside = TB.stage_table(current.where(~complete), f"{folder}/quarantine")
    n_facts, n_aside, n_ids = facts.count(), aside.count(), lines.agg(F.count_distinct("line_id")).first()[0]
    if n_facts + n_aside != n_ids:
        raise ValueError(f"{n_facts} lines and {n_aside} quarantined ones do not add up to {n_ids} line ids")
    monthly = TB.stage_table(monthly_mart(facts, sites, groups), f"{folder}/monthly")
    TB.switch_tables(spark, {f"{mart}_lines": f"{folder}/lines", f"{mart}_quarantine": f"{folder}/quarantine",
                             f"{mart}_monthly": f"{folder}/monthly"})
    return monthly


def sales_mart_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals of the sales mart after a refresh from the raw sales lines."""
    lines = read_table(spark, base_dir, "revenue_lines", ["line_id", *VERSION_ORDER])
    return refresh_sales_mart(spark, lines, read_table(spark, base_dir, "store_sites"), read_table(spark, base_dir, "product_groups"),
                              run_folder(spark, "sales_mart_refresh"))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

SALES_MART_REFRESH_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in VERSION_ORDER)}) AS version,
    COALESCE(order_date, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS day
  FROM revenue_lines)
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, lower(trim(order_type)) AS order_type, site_code, product_group,
  CAST(SUM(amount) AS DECIMAL(38,2)) AS sales, CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS lines
FROM v LEFT JOIN store_sites USING (store_code) LEFT JOIN product_groups USING (product_code)
WHERE version = 1 AND day IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2, 3, 4"""
