"""Duplicate checks, current versions and batch validation.

Whole-row comparisons group by every column, which treats NULL as equal to
NULL and compares text exactly.  Every step is a partial/final aggregate, so
repeated copies collapse map-side and a hot key or a row copied many times
never has to fit in one task; nothing is collected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until it does not collide with a column."""
    while name in df.columns:
        name = f"_{name}"
    return name


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row."""
    return df.dropDuplicates()


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Each row that occurs more than once, once, with its number of copies."""
    n = _free_name(df, count_name)
    out = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(n)).where(F.col(n) > 1)
    return out.withColumnRenamed(n, count_name) if n != count_name and count_name not in df.columns else out


def surplus_duplicates(df: DataFrame) -> DataFrame:
    """The extra copies: a row present n times is returned n - 1 times.

    Equivalent to ``df.exceptAll(df.dropDuplicates())`` but with one shuffle
    instead of two scans and two shuffles.
    """
    n = _free_name(df, "_n")
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(n)).where(F.col(n) > 1)
    extra_copies = F.array_repeat(F.lit(0), (F.col(n) - 1).cast("int"))
    return counted.select(*df.columns, F.explode(extra_copies).alias("_r")).drop("_r")


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Key combinations carried by more than one row, with their counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def current_versions(df: DataFrame, key: str, latest: Sequence[str], versions: str | None = "versions") -> DataFrame:
    """Per key, the row that is greatest on ``latest`` (NULL lowest), and its count of distinct rows.

    Copies are collapsed by grouping on all columns (map-side first, so a key
    resent millions of times costs one row per task), then each key's versions
    are reduced with a partial/final aggregate.  The maximum is a ``max`` of a
    struct led by the ``latest`` columns, reduced within each task first, so no
    key's rows ever need to meet in one task.
    """
    rest = [c for c in df.columns if c not in latest]
    deduped = df.dropDuplicates()
    best = F.max(F.struct(*[F.col(c) for c in latest], *[F.col(c) for c in rest])).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(versions)] if versions else [])
    out = deduped.groupBy(F.col(key).alias("_key")).agg(*aggs)
    return out.select(*[F.col(f"_best.{c}").alias(c) for c in df.columns], *([versions] if versions else []))


def key_conflicts(df: DataFrame, batch: str, keys: Sequence[str], ts: str) -> DataFrame:
    """Keys with two or more differing rows inside one batch (exact copies count once).

    ``latest_<ts>`` is the greatest ``ts`` among those rows and ``tied_latest``
    tells whether two or more of them share it; such a tie makes the batch's
    winner undefined.  Keys with a NULL part are left out.
    """
    d = df
    for k in keys:
        d = d.where(F.col(k).isNotNull())
    # Copies collapse map-side in the whole-row grouping; the per-key steps are
    # partial/final aggregates, so a hot key never lands in one task whole.
    d = d.dropDuplicates()
    per_ts = d.groupBy(batch, *keys, ts).agg(F.count(F.lit(1)).alias("_n"))
    out = per_ts.groupBy(batch, *keys).agg(
        F.sum("_n").alias("distinct_rows"), F.max(ts).alias(f"latest_{ts}"),
        (F.max_by("_n", ts) >= 2).alias("tied_latest"))
    return out.where(F.col("distinct_rows") >= 2).select(
        batch, *keys, F.col("distinct_rows").cast("long"), f"latest_{ts}", "tied_latest")


def resend_audit(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Keys present in more than one row, with copies, distinct rows and first and last ``ts``."""
    # Whole-row grouping first (copies collapse map-side), then a partial/final
    # aggregate per key: resends of one key never gather in one task.
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy(key).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min(ts).alias(f"first_{ts}"), F.max(ts).alias(f"last_{ts}"))
    return out.where(F.col("copies") > 1).select(key, F.col("copies").cast("long"),
                                                 F.col("distinct_rows").cast("long"), f"first_{ts}", f"last_{ts}")


def check_references(links: Sequence[tuple[str, DataFrame, Sequence[str]]], lookups: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per reference from a table's column to a lookup column, with what is wrong there.

    ``links`` lists (table name, table, referring columns); ``lookups`` gives for
    (table name, column) the one-column frame of values that it must hold.
    Values are compared as text.  Each table is read and counted by value once
    for all its columns, so the join sees no repeated value.
    """
    def name(table: str, column: str) -> Column:
        return F.struct(F.lit(table).alias("from_table"), F.lit(column).alias("from_column")).alias("link")

    def values(table: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        cells = F.array(*[F.struct(name(table, c), F.col(c).cast("string").alias("value")) for c in columns])
        return df.select(F.explode(cells).alias("cell")).select("cell.*").groupBy("link", "value").agg(F.count("*").alias("rows"))

    def stacked(frames: Iterable[DataFrame]) -> DataFrame:
        return functools.reduce(DataFrame.unionByName, frames)

    used = stacked(values(table, df, columns) for table, df, columns in links)
    known = stacked(df.select(name(*link), F.col(df.columns[0]).cast("string").alias("value")) for link, df in lookups.items()) \
        .where("value IS NOT NULL").groupBy("link", "value").agg(F.count("*").alias("lookup_rows"))
    # Every reference has a row, also one from an empty table.
    every = used.sparkSession.range(1).select(F.explode(F.array(*[name(*link) for link in lookups])).alias("link"))
    orphan = F.col("value").isNotNull() & F.col("lookup_rows").isNull()
    found = used.join(known, ["link", "value"], "full").groupBy("link").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_rows"),
        F.sum(F.when(orphan, F.col("rows"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_values"),
        F.count_if(F.col("lookup_rows") > 1).alias("repeated_lookup_values"))
    return every.join(found, "link", "left").select("link.*", *[F.coalesce(c, F.lit(0)).alias(c) for c in found.columns[1:]])
