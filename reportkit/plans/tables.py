"""Table maintenance jobs: merging and appending account feed batches, rewriting,
truncating and altering stored tables, and managing views.

Stored tables live under a fresh run folder in the session's shared checkpoint
folder and are registered in the catalog under names unique to the run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.functions import dates as D
from reportkit.functions.numbers import lenient_number
from reportkit.operators import shape as SH
from reportkit.operators import tables as TB
from reportkit.operators.history import version_intervals
from reportkit.session import run_folder
from reportkit.sources.storage import partition_values
from reportkit.sources.tables import read_table

ACCOUNT_KEYS = ["account_id", "company_code"]


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _batch_ids(feed: DataFrame) -> list[int]:
    """The distinct batch ids in ascending order (a handful of values)."""
    return [r.batch_id for r in feed.select("batch_id").distinct().orderBy("batch_id").collect()]


def conform_feed(feed: DataFrame, master_schema: T.StructType) -> DataFrame:
    """Every feed batch shaped like the master, in one pass.

    Per batch: exact copies once, the latest row per key, credit limit parsed
    leniently, ``extra`` NULL, ``created_on`` the load time.  ``batch_id`` is kept
    and ``_tied`` marks keys whose latest rows conflict.
    """
    latest = TB.latest_per_key(feed, ["batch_id", *ACCOUNT_KEYS], "extracted_at", fail_on_tie=False)
    return SH.conform(latest, master_schema, audit_col="created_on",
                      exprs={"credit_limit": lenient_number("credit_limit_text", "decimal(18,2)"),
                             "extra": F.lit(None)}, keep=["batch_id", "_tied"])


def merge_account_feed(spark: SparkSession, master: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Merge every feed batch into the master in batch order, resumable after a stop.

    The feed is conformed once for all batches and stored partitioned by batch;
    each batch is then read from its own partition and merged.  A batch with
    conflicting latest rows fails when its turn comes, after the batches before
    it have been merged and recorded.
    """
    staged = f"{folder}/conformed-{uuid.uuid4().hex[:8]}"
    shaped = conform_feed(feed, master.schema)
    shaped.write.partitionBy("batch_id").parquet(staged)
    conformed = spark.read.schema(shaped.schema).parquet(staged)
    fail = F.raise_error(F.concat(F.lit("conflicting source rows share the latest extracted_at for key "),
                                  F.to_json(F.struct(*ACCOUNT_KEYS))))
    batches = []
    # The batch ids are the partition folders just written: no extra pass over the feed.
    for b in sorted(int(v) for v in partition_values(staged, "batch_id")):
        rows = conformed.where(F.col("batch_id") == b)
        checked = rows.select(F.when(F.col("_tied"), fail).otherwise(F.col("account_id")).alias("account_id"),
                              *[c for c in master.columns if c != "account_id"])
        batches.append((b, checked.select(*master.columns)))
    return TB.merge_batches(spark, master, batches, ACCOUNT_KEYS, folder)


def account_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account master after merging feed batches 1..n on (account_id, company_code)."""
    master = read_table(spark, base_dir, "account_master")
    feed = read_table(spark, base_dir, "account_feed")
    return merge_account_feed(spark, master, feed, run_folder(spark, "account_upsert_merge"))


HISTORY_COLUMNS = ["batch_id", "account_id", "company_code", "account_name", "status_code", "region_code", "phone",
                   "email", "credit_limit", "source_system", "extracted_at"]


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with ``credit_limit_text`` replaced by a lenient ``decimal(18,2)``."""
    typed = feed.withColumn("credit_limit", lenient_number("credit_limit_text", "decimal(18,2)"))
    return typed.select(*HISTORY_COLUMNS)


def append_feed_history(spark: SparkSession, feed: DataFrame, folder: str) -> DataFrame:
    """Append each feed batch once, in batch order, to the history under ``folder``."""
    typed = typed_feed(feed)
    batches = [(b, typed.where(F.col("batch_id") == b)) for b in _batch_ids(feed)]
    out = TB.append_batches(spark, batches, folder, "batch_id")
    return out.select(*HISTORY_COLUMNS)


def account_feed_history_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account change history after appending every feed batch exactly once."""
    feed = read_table(spark, base_dir, "account_feed")
    return append_feed_history(spark, feed, run_folder(spark, "account_feed_history_append"))


TRACKED = ["account_name", "status_code", "region_code", "phone", "email", "credit_limit"]


def account_versions(feed: DataFrame, quarantine: str) -> DataFrame:
    """Every version of each account in the feed, with the time it held.

    Rows without a complete key are written to the new folder ``quarantine`` and
    give no version.
    """
    complete = F.col("account_id").isNotNull() & F.col("company_code").isNotNull()
    TB.stage_table(feed.where(~complete), quarantine)
    return version_intervals(typed_feed(feed.where(complete)), ACCOUNT_KEYS, TRACKED, "extracted_at").select(
        *ACCOUNT_KEYS, *TRACKED, "valid_from", "valid_to", "is_current", "conflicting")


def account_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full change history of accounts, the current versions marked."""
    run = run_folder(spark, "account_version_history")
    return account_versions(read_table(spark, base_dir, "account_feed"), f"{run}/quarantine")


def update_month_start_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the sales lines, set ``month_start_key`` on every row and rewrite the table."""
    run = run_folder(spark, "update_month_start_column")
    name = _name("sales_lines")
    TB.save_table(read_table(spark, base_dir, "revenue_lines"), name, f"{run}/v0")
    out = TB.update_columns(spark, name, {"month_start_key": D.month_start_key("date_key")}, f"{run}/v1")
    return out.select("line_id", "date_key", "month_start_key")


def truncate_feed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the account feed, then empty it, keeping the table and its schema."""
    name, run = _name("account_feed"), run_folder(spark, "truncate_feed_table")
    TB.save_table(read_table(spark, base_dir, "account_feed"), name, f"{run}/t")
    return TB.truncate_table(spark, name, staging=f"{run}/t_empty")


def add_account_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the account master, then add nullable ``segment`` and ``closed_on`` columns."""
    name = _name("account_master")
    TB.save_table(read_table(spark, base_dir, "account_master"), name, f"{run_folder(spark, 'add_account_columns')}/t")
    return TB.add_columns(spark, name, {"segment": "string", "closed_on": "date"})


def publish_sales_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the sales lines, create a monthly sales view, then redefine it by order type."""
    table, view = _name("sales_lines"), _name("monthly_sales")
    TB.save_table(read_table(spark, base_dir, "revenue_lines"), table, f"{run_folder(spark, 'publish_sales_view')}/t")
    TB.publish_view(spark, view, f"""
        SELECT trunc(order_date, 'MM') AS month_start, CAST(SUM(amount) AS DECIMAL(38,2)) AS sales
        FROM {table} WHERE order_date IS NOT NULL GROUP BY 1""")
    return TB.publish_view(spark, view, f"""
        SELECT trunc(order_date, 'MM') AS month_start, order_type,
               CAST(SUM(amount) AS DECIMAL(38,2)) AS sales, COUNT(*) AS lines
        FROM {table} WHERE order_date IS NOT NULL GROUP BY 1, 2""")


def drop_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the account feed and a view over it, then drop both; report what existed."""
    table, view = _name("account_feed"), _name("account_feed_view")
    TB.save_table(read_table(spark, base_dir, "account_feed"), table, f"{run_folder(spark, 'drop_relations')}/t")
    TB.publish_view(spark, view, f"SELECT * FROM {table}")
    rows = []
    for name, kind in ((view, "view"), (table, "table")):
        before, after = TB.drop_relation(spark, name, kind)
        rows.append((name, kind, before, after))
    return spark.createDataFrame(rows, "relation string, kind string, existed_before boolean, exists_after boolean")


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_LENIENT_DECIMAL = """CASE WHEN regexp_full_match(trim(credit_limit_text), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(credit_limit_text) AS DECIMAL(18,2)) END"""

ACCOUNT_FEED_HISTORY_APPEND_SQL = f"""
SELECT batch_id, account_id, company_code, account_name, status_code, region_code, phone, email,
  {_LENIENT_DECIMAL} AS credit_limit, source_system, extracted_at
FROM account_feed"""

ACCOUNT_VERSION_HISTORY_SQL = f"""
WITH r AS (
  SELECT DISTINCT account_id, company_code, extracted_at, account_name, status_code, region_code, phone, email,
    {_LENIENT_DECIMAL} AS credit_limit
  FROM account_feed WHERE account_id IS NOT NULL AND company_code IS NOT NULL),
s AS (
  SELECT account_id, company_code, extracted_at, COUNT(*) AS n, list_sort(list(CAST(
    {{'a': account_name, 'b': status_code, 'c': region_code, 'd': phone, 'e': email, 'f': credit_limit}} AS VARCHAR))) AS state
  FROM r GROUP BY 1, 2, 3),
c AS (SELECT *, lag(state) OVER (PARTITION BY account_id, company_code ORDER BY extracted_at) AS before FROM s),
v AS (
  SELECT *, lead(extracted_at) OVER (PARTITION BY account_id, company_code ORDER BY extracted_at) AS valid_to
  FROM c WHERE before IS NULL OR before <> state)
SELECT account_id, company_code, account_name, status_code, region_code, phone, email, credit_limit,
  extracted_at AS valid_from, valid_to, valid_to IS NULL AS is_current, n > 1 AS conflicting
FROM v JOIN r USING (account_id, company_code, extracted_at)"""

UPDATE_MONTH_START_COLUMN_SQL = """
SELECT line_id, date_key, CAST(date_key - date_key % 100 + 1 AS INTEGER) AS month_start_key FROM revenue_lines"""

TRUNCATE_FEED_TABLE_SQL = "SELECT * FROM account_feed WHERE false"

ADD_ACCOUNT_COLUMNS_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS segment, CAST(NULL AS DATE) AS closed_on FROM account_master"""

PUBLISH_SALES_VIEW_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, order_type,
  CAST(SUM(amount) AS DECIMAL(38,2)) AS sales, COUNT(*) AS lines
FROM revenue_lines WHERE order_date IS NOT NULL GROUP BY 1, 2"""
