"""Streaming jobs over arriving sales lines and gauge readings.

Each job streams the table's files from ``base_dir`` (see
:mod:`reportkit.streaming.reports`), keeps its progress in a checkpoint under
a fresh run folder in the session's shared checkpoint folder, and returns the
persisted result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reportkit.session import run_folder
from reportkit.sources.tables import read_table
from reportkit.streaming.reports import (stream_current_lines, stream_gauge_hourly, stream_monthly_sales,
                                         stream_sales_lines)


def _arriving(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """The folder to stream a table from, and the names of its files.

    A table is a folder of part files, or a single file beside other tables.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (str(path), "*.parquet") if files.getFileStatus(path).isDirectory() else (base_dir, f"{name}.parquet")


def _schema(spark: SparkSession, base_dir: str, name: str) -> T.StructType:
    return read_table(spark, base_dir, name).schema


def sales_lines_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales line exactly once in a table partitioned by order month."""
    run = run_folder(spark, "sales_lines_stream_load")
    return stream_sales_lines(spark, *_arriving(spark, base_dir, "revenue_lines"), f"{run}/table", f"{run}/checkpoint",
                              _schema(spark, base_dir, "revenue_lines"))


def streaming_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales totals over the whole stream of sales lines, late lines included."""
    return stream_monthly_sales(spark, *_arriving(spark, base_dir, "revenue_lines"), run_folder(spark, "streaming_monthly_sales"),
                                _schema(spark, base_dir, "revenue_lines"))


def streaming_current_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every sales line from the stream of loads and resends."""
    return stream_current_lines(spark, *_arriving(spark, base_dir, "revenue_lines"), run_folder(spark, "streaming_current_lines"),
                                _schema(spark, base_dir, "revenue_lines"))


def streaming_gauge_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly statistics per line and characteristic over the stream of readings."""
    return stream_gauge_hourly(spark, *_arriving(spark, base_dir, "gauge_readings"),
                               run_folder(spark, "streaming_gauge_hourly_stats"),
                               _schema(spark, base_dir, "gauge_readings"))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

SALES_LINES_STREAM_LOAD_SQL = """
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM revenue_lines"""

STREAMING_MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, CAST(SUM(amount) AS DECIMAL(38,2)) AS sales,
  COUNT(*) AS lines, MAX(loaded_at) AS last_loaded_at
FROM revenue_lines WHERE order_date IS NOT NULL GROUP BY 1"""

STREAMING_GAUGE_HOURLY_STATS_SQL = """
WITH r AS (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
                  date_trunc('hour', timezone('UTC', measured_at)) AS hour_start FROM gauge_readings)
SELECT line_code, characteristic, hour_start, COUNT(*) AS readings, COUNT(v) AS n, AVG(v) AS mean,
  MIN(v) AS min_value, MAX(v) AS max_value, COUNT(*) FILTER (WHERE v < lsl OR v > usl) AS out_of_spec
FROM r GROUP BY 1, 2, 3"""
