"""Jobs over the landing-folder table (one row per landed file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators.shape import split_literal
from reportkit.sources import files as FS
from reportkit.sources.tables import read_table

FILE_COLUMNS = ["file_path", "folder", "file_name", "length", "modified"]


def filter_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order files: exact folder ``/landing/orders``, name starting ``orders`` and
    containing ``.json``, both case-insensitive."""
    files = read_table(spark, base_dir, "landing_files", FILE_COLUMNS)
    picked = FS.filter_files(files, "/landing/orders", prefix="orders", contains=".json")
    return picked.select("file_path", "file_name", "length", "modified")


def split_file_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """File names split on the literal dot into parts, stem and extension."""
    files = read_table(spark, base_dir, "landing_files", ["file_path", "file_name"])
    parts = split_literal("file_name", ".")
    return files.select("file_path", parts.alias("parts")).select(
        "file_path", "parts", F.col("parts")[0].alias("stem"),
        F.when(F.size("parts") >= 2, F.element_at("parts", -1)).alias("extension"))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

FILTER_LANDING_FILES_SQL = """
SELECT file_path, file_name, length, modified FROM landing_files
WHERE folder = '/landing/orders' AND starts_with(lower(file_name), 'orders') AND contains(lower(file_name), '.json')"""

SPLIT_FILE_NAMES_SQL = """
SELECT file_path, string_split(file_name, '.') AS parts, string_split(file_name, '.')[1] AS stem,
  CASE WHEN len(string_split(file_name, '.')) >= 2 THEN string_split(file_name, '.')[-1] END AS extension
FROM landing_files"""

LANDING_FILE_MANIFEST_SQL = """
SELECT folder, file_name, length, modified FROM landing_files WHERE folder = '/landing/orders'"""
