"""Readers for the raw reporting tables and for catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{base_dir}/{name}.parquet``.

    Selecting ``columns`` here lets the Parquet scan read only those columns.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table by its (possibly qualified) name: all columns or a list."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A literal lookup table, such as period labels."""
    return spark.createDataFrame(list(rows), schema)
