"""Projections, recodes, casts and filters: row-wise transforms with no shuffle."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.functions.numbers import lenient_number


def conform(df: DataFrame, schema: T.StructType, audit_col: str | None = None,
            now: dt.datetime | Column | None = None, exprs: Mapping[str, Column] | None = None,
            keep: Sequence[str] = ()) -> DataFrame:
    """Shape a source to a target schema.

    Fields present in both keep their values (cast to the target type), fields
    the source lacks are typed NULLs, ``exprs`` override single fields, and
    ``audit_col`` is set to ``now`` (default: the load time).  ``keep`` source
    columns are passed through after the target's.
    """
    exprs = dict(exprs or {})
    stamp = now if isinstance(now, Column) else (F.lit(now) if now is not None else F.current_timestamp())
    cols = []
    for f in schema.fields:
        if f.name in exprs:
            c = exprs[f.name]
        elif audit_col and f.name == audit_col:
            c = stamp
        elif f.name in df.columns:
            c = F.col(f.name)
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols, *keep)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping order and values."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove helper columns."""
    return df.drop(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType | Column]) -> DataFrame:
    """Convert several columns in place; a ``Column`` value gives the conversion itself."""
    return df.withColumns({n: t if isinstance(t, Column) else F.col(n).cast(t) for n, t in types.items()})


def try_cast_columns(df: DataFrame, types: Mapping[str, str], suffix: str = "") -> DataFrame:
    """Lenient number casts: junk text becomes NULL instead of failing the job."""
    return df.withColumns({f"{n}{suffix}": lenient_number(n, t) for n, t in types.items()})


def _column_at(df: DataFrame, index: int) -> str:
    if not 0 <= index < len(df.columns):
        raise IndexError(f"column position {index} outside 0..{len(df.columns) - 1}")
    return df.columns[index]


def select_by_position(df: DataFrame, index: int) -> DataFrame:
    """The column at a zero-based position, resolved when the job runs."""
    return df.select(F.col(_column_at(df, index)))


def copy_by_position(df: DataFrame, index: int, name: str) -> DataFrame:
    """A new column copying the one at a zero-based position."""
    return df.withColumn(name, F.col(_column_at(df, index)))


def collapse_other(col: str, keep: Sequence[str], other: str = "Other") -> Column:
    """Keep listed values and the empty string; everything else, NULL included, becomes ``other``."""
    c = F.col(col)
    return F.when(c.isin(*keep, ""), c).otherwise(F.lit(other))


def recode(df: DataFrame, col: str, mapping: DataFrame, code: str = "code", label: str = "label",
           name: str | None = None) -> DataFrame:
    """Expand codes to labels from a mapping frame; unmapped values and NULL pass through.

    The mapping is reduced to one row per code before the join so that it can
    never multiply rows; adaptive execution broadcasts it when it is small.
    """
    m = mapping.groupBy(F.col(code).alias("_code")).agg(F.first(label).alias("_label"))
    out = df.join(m, df[col] == m["_code"], "left")
    recoded = F.coalesce("_label", df[col])
    if name is None or name == col:
        return out.select(*[recoded.alias(c) if c == col else df[c] for c in df.columns])
    return out.select(*[df[c] for c in df.columns], recoded.alias(name))


def recode_values(col: str, mapping: Mapping[str, str]) -> Column:
    """Expand codes to labels from a literal mapping; unmapped values and NULL pass through."""
    c = F.col(col)
    expr = c
    for code, label in reversed(list(mapping.items())):
        expr = F.when(c == F.lit(code), F.lit(label)).otherwise(expr)
    return expr


def combine_text(cols: Sequence[str], sep: str) -> Column:
    """Join columns with a separator, skipping NULLs; all NULL gives the empty string."""
    return F.concat_ws(sep, *[F.col(c) for c in cols])


def split_literal(col: str, sep: str) -> Column:
    """Split on a literal separator (never a pattern), keeping empty pieces."""
    return F.split(F.col(col), "".join("\\" + ch if not ch.isalnum() else ch for ch in sep), -1)


def exclude_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """``NOT IN`` filter; as in SQL it also drops rows whose value is NULL."""
    return df.where(~F.col(col).isin(*values))


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Order by columns or expressions; give each key explicit NULL placement
    (``asc_nulls_last()`` and so on) for a stable report order."""
    return df.orderBy(*keys)


def append_history(current: DataFrame, history: DataFrame, exclude: Mapping[str, Sequence],
                   skip_keys: DataFrame | None = None, key: str | None = None) -> DataFrame:
    """Stack current and archived rows by position (``UNION ALL``).

    Both sides drop rows whose ``exclude`` columns hold a listed sentinel -- and,
    as ``<>``/``NOT IN`` do, rows where those columns are NULL.  The archive also
    drops rows whose ``key`` is in ``skip_keys`` (a one-column frame of keys) or
    is NULL.  The key list is a small lookup joined with an anti join.
    """
    for col, values in exclude.items():
        current = exclude_values(current, col, values)
        history = exclude_values(history, col, values)
    if skip_keys is not None and key is not None:
        skip = skip_keys.select(F.col(skip_keys.columns[0]).alias("_skip")).where(F.col("_skip").isNotNull())
        history = history.where(F.col(key).isNotNull()).join(skip, F.col(key) == F.col("_skip"), "left_anti")
    return current.union(history)
