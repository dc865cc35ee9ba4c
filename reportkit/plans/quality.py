"""Data-quality jobs: duplicates, current versions, batch conflicts and resends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators import quality as Q
from reportkit.operators import summaries as S
from reportkit.sources.tables import read_table


def revenue_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fully duplicated sales line once, with its number of copies."""
    return Q.duplicate_rows(read_table(spark, base_dir, "revenue_lines"), "copies")


def revenue_surplus_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The surplus copies of repeated sales lines (n - 1 of n)."""
    return Q.surplus_duplicates(read_table(spark, base_dir, "revenue_lines"))


def revenue_distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of each distinct sales line row."""
    return Q.distinct_rows(read_table(spark, base_dir, "revenue_lines"))


def order_line_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(order_no, line_no) pairs carried by more than one row."""
    lines = read_table(spark, base_dir, "revenue_lines", ["order_no", "line_no"])
    return Q.duplicate_keys(lines, ["order_no", "line_no"], "occurrences")


def revenue_current_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest loaded version of every sales line, with its number of distinct versions."""
    return Q.current_versions(read_table(spark, base_dir, "revenue_lines"), "line_id", ["loaded_at", "amount"])


def order_line_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each order numbered 1, 2, 3 ... by line number, line id, load time and amount."""
    lines = read_table(spark, base_dir, "revenue_lines", ["order_no", "line_no", "line_id", "loaded_at", "amount"])
    order = [F.col("line_no"), F.col("line_id"), F.col("loaded_at"), F.col("amount").asc_nulls_first()]
    return S.number_rows(lines, order, ["order_no"], "seq")


def feed_batch_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account feed keys with two or more differing rows in one batch."""
    feed = read_table(spark, base_dir, "account_feed")
    return Q.key_conflicts(feed, "batch_id", ["account_id", "company_code"], "extracted_at")


def snapshot_resend_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock snapshots received more than once, with copies and first and last receipt."""
    return Q.resend_audit(read_table(spark, base_dir, "stock_snapshots"), "snapshot_id", "received_at")


def model_relationship_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing keys, keys without a match and repeated lookup keys of the reporting model's relationships."""
    lines, master, feed, labels = (read_table(spark, base_dir, t) for t in ("revenue_lines", "account_master", "account_feed", "code_labels"))
    codes = {kind: labels.where(F.col("code_type") == kind).select("code") for kind in ("status", "region")}
    accounts = master.select("account_id")
    return Q.check_references(
        [("revenue_lines", lines, ["account_id", "store_code", "product_code"]), ("account_master", master, ["status_code", "region_code"]),
         ("account_feed", feed, ["account_id", "status_code", "region_code"])],
        {("revenue_lines", "account_id"): accounts, ("account_feed", "account_id"): accounts,
         ("revenue_lines", "store_code"): read_table(spark, base_dir, "store_sites", ["store_code"]),
         ("revenue_lines", "product_code"): read_table(spark, base_dir, "product_groups", ["product_code"]),
         **{(table, f"{kind}_code"): codes[kind] for table in ("account_master", "account_feed") for kind in codes}})


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_ALL_SALES_COLUMNS = ("line_id, order_no, line_no, order_date, date_key, order_type, account_id, store_code, "
                      "product_code, quantity, unit_price, amount, loaded_at, note")

REVENUE_DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL_SALES_COLUMNS}, COUNT(*) AS copies FROM revenue_lines GROUP BY ALL HAVING COUNT(*) > 1"""

REVENUE_SURPLUS_COPIES_SQL = f"""
SELECT {_ALL_SALES_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_ALL_SALES_COLUMNS}) AS copy_no FROM revenue_lines)
WHERE copy_no > 1"""

REVENUE_DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_ALL_SALES_COLUMNS} FROM revenue_lines"

ORDER_LINE_DUPLICATE_KEYS_SQL = """
SELECT order_no, line_no, COUNT(*) AS occurrences FROM revenue_lines GROUP BY 1, 2 HAVING COUNT(*) > 1"""

ORDER_LINE_NUMBERING_SQL = """
SELECT order_no, line_no, line_id, loaded_at, amount,
  CAST(row_number() OVER (PARTITION BY order_no ORDER BY line_no, line_id, loaded_at, amount NULLS FIRST) AS INTEGER) AS seq
FROM revenue_lines"""

REVENUE_CURRENT_LINE_KEYS_SQL = """
SELECT line_id, MAX(loaded_at) AS loaded_at,
  (SELECT MAX(amount) FROM revenue_lines x WHERE x.line_id = l.line_id AND x.loaded_at = MAX(l.loaded_at)) AS amount,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM revenue_lines y WHERE y.line_id = l.line_id)) AS versions
FROM revenue_lines l GROUP BY line_id"""

FEED_BATCH_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_feed WHERE account_id IS NOT NULL AND company_code IS NOT NULL),
g AS (SELECT batch_id, account_id, company_code, COUNT(*) AS distinct_rows, MAX(extracted_at) AS latest_extracted_at
      FROM d GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2)
SELECT g.*, (SELECT COUNT(*) FROM d WHERE d.batch_id = g.batch_id AND d.account_id = g.account_id
             AND d.company_code = g.company_code AND d.extracted_at = g.latest_extracted_at) >= 2 AS tied_latest
FROM g"""

SNAPSHOT_RESEND_AUDIT_SQL = """
SELECT snapshot_id, COUNT(*) AS copies,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_snapshots y WHERE y.snapshot_id = s.snapshot_id)) AS distinct_rows,
  MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM stock_snapshots s GROUP BY snapshot_id HAVING COUNT(*) > 1"""

_RELATIONSHIPS = [
    ("revenue_lines", "account_id", "SELECT account_id AS k FROM account_master"),
    ("account_feed", "account_id", "SELECT account_id AS k FROM account_master"),
    ("revenue_lines", "store_code", "SELECT store_code AS k FROM store_sites"),
    ("revenue_lines", "product_code", "SELECT product_code AS k FROM product_groups"),
    *[(t, f"{c}_code", f"SELECT code AS k FROM code_labels WHERE code_type = '{c}'")
      for t in ("account_master", "account_feed") for c in ("status", "region")],
]

MODEL_RELATIONSHIP_CHECK_SQL = " UNION ALL ".join(f"""
SELECT '{table}', '{column}', COUNT(*), COUNT(*) - COUNT({column}),
  COUNT(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT k FROM ({lookup}) WHERE k IS NOT NULL)),
  COUNT(DISTINCT {column}) FILTER ({column} NOT IN (SELECT k FROM ({lookup}) WHERE k IS NOT NULL)),
  (SELECT COUNT(*) FROM (SELECT k FROM ({lookup}) WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) > 1))
FROM {table}""" for table, column, lookup in _RELATIONSHIPS)
