"""Account master and account feed jobs: reshaping, recoding and typing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.numbers import lenient_number, money
from reportkit.operators import shape as SH
from reportkit.operators.summaries import string_agg
from reportkit.sources.tables import read_table


def rename_account_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account master with report names for name, status and region columns."""
    master = read_table(spark, base_dir, "account_master")
    return SH.rename_columns(master, {"account_name": "name", "status_code": "status", "region_code": "region"})


def select_by_position(spark: SparkSession, base_dir: str, index: int = 2) -> DataFrame:
    """The account master column at a zero-based position, resolved at run time."""
    return SH.select_by_position(read_table(spark, base_dir, "account_master"), index)


def collapse_other_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status codes ``A``, ``I`` and the empty string kept; everything else ``Other``."""
    master = read_table(spark, base_dir, "account_master", ["account_id", "company_code", "status_code"])
    return master.withColumn("status_group", SH.collapse_other("status_code", ["A", "I"], "Other"))


def recode_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region codes expanded to labels; unmapped codes and NULL pass through."""
    master = read_table(spark, base_dir, "account_master", ["account_id", "company_code", "region_code"])
    labels = read_table(spark, base_dir, "code_labels").where(F.col("code_type") == "region")
    return SH.recode(master, "region_code", labels, name="region")


def combine_contact_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone and email joined with `` | ``, missing parts skipped."""
    master = read_table(spark, base_dir, "account_master", ["account_id", "company_code", "phone", "email"])
    return master.select("account_id", "company_code", SH.combine_text(["phone", "email"], " | ").alias("contact"))


def account_company_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's distinct company codes as one sorted, comma-separated text."""
    master = read_table(spark, base_dir, "account_master", ["account_id", "company_code"])
    out = string_agg(master, "company_code", ",", ["account_id"])
    return out.select("account_id", F.col("company_code_list").alias("company_codes"), F.col("count").alias("codes"))


def try_cast_credit_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed credit-limit text read leniently as doubles; junk becomes NULL."""
    feed = read_table(spark, base_dir, "account_feed", ["batch_id", "account_id", "credit_limit_text"])
    return feed.withColumn("credit_limit", lenient_number("credit_limit_text", "double"))


def staged_view_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct accounts per batch and source, through a temporary view."""
    from reportkit.operators.tables import staged_view

    feed = read_table(spark, base_dir, "account_feed", ["batch_id", "source_system", "account_id"])
    return staged_view(spark, feed, "account_feed_stage", """
        SELECT batch_id, source_system, COUNT(*) AS rows, COUNT(DISTINCT account_id) AS accounts
        FROM account_feed_stage
        GROUP BY batch_id, source_system
    """)


def account_overview(master: DataFrame, lines: DataFrame, web_orders: DataFrame) -> DataFrame:
    """One row per account found in the master, the sales lines or the web orders.

    The three are stacked and aggregated once, so no source multiplies another
    and an account may be missing from any of them.
    """
    def tagged(df: DataFrame, source: str, *cols: str) -> DataFrame:
        return df.where("account_id IS NOT NULL").select("account_id", F.lit(source).alias("source"), *cols)

    rows = tagged(master, "master", "account_name") \
        .unionByName(tagged(lines, "line", "amount", "order_date"), allowMissingColumns=True) \
        .unionByName(tagged(web_orders, "web", "amount", "order_date"), allowMissingColumns=True)

    def of(source: str, value: str) -> Column:
        return F.when(F.col("source") == source, F.col(value))

    return rows.groupBy("account_id").agg(
        F.min("account_name").alias("account_name"), F.count(of("master", "source")).alias("master_rows"),
        money(F.sum(of("line", "amount"))).alias("line_sales"), F.count(of("line", "source")).alias("lines"),
        money(F.sum(of("web", "amount"))).alias("web_sales"), F.count(of("web", "source")).alias("web_orders"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

RENAME_ACCOUNT_COLUMNS_SQL = """
SELECT account_id, company_code, account_name AS name, status_code AS status, region_code AS region, phone, email,
  credit_limit, extra, created_on FROM account_master"""

SELECT_BY_POSITION_SQL = "SELECT account_name FROM account_master"

COLLAPSE_OTHER_STATUS_SQL = """
SELECT account_id, company_code, status_code,
  CASE WHEN status_code IN ('A', 'I', '') THEN status_code ELSE 'Other' END AS status_group FROM account_master"""

RECODE_REGION_SQL = """
SELECT m.account_id, m.company_code, m.region_code,
  COALESCE((SELECT MIN(label) FROM code_labels c WHERE c.code_type = 'region' AND c.code = m.region_code),
           m.region_code) AS region
FROM account_master m"""

COMBINE_CONTACT_TEXT_SQL = "SELECT account_id, company_code, concat_ws(' | ', phone, email) AS contact FROM account_master"

ACCOUNT_COMPANY_LIST_SQL = """
SELECT account_id, string_agg(DISTINCT company_code, ',' ORDER BY company_code) AS company_codes,
  COUNT(DISTINCT company_code) AS codes FROM account_master GROUP BY account_id"""

TRY_CAST_CREDIT_LIMITS_SQL = """
SELECT batch_id, account_id, credit_limit_text,
  CASE WHEN regexp_full_match(trim(credit_limit_text), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(credit_limit_text) AS DOUBLE) END AS credit_limit
FROM account_feed"""

STAGED_VIEW_QUERY_SQL = """
SELECT batch_id, source_system, COUNT(*) AS rows, COUNT(DISTINCT account_id) AS accounts
FROM account_feed GROUP BY 1, 2"""
