"""Table maintenance on plain Parquet tables: upsert, batch append, rewrite,
truncate, schema change, views and drops.

Parquet tables have no row-level ``MERGE``/``UPDATE``/``DELETE``, so row
changes are DataFrame transforms whose result is written to a new folder;
the table is then pointed at that folder.  A failed write therefore leaves
the previous version whole.  These helpers assume a single writer per table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.sources.storage import canonical, data_files, read_entries, write_entry

# --- upsert --------------------------------------------------------------------------


def latest_per_key(source: DataFrame, keys: Sequence[str], order: str, fail_on_tie: bool = True) -> DataFrame:
    """De-duplicate change rows: exact copies once, then per non-NULL key the row
    with the greatest ``order``.

    Two differing rows tied on the greatest ``order`` make the key ambiguous:
    with ``fail_on_tie`` the job fails; otherwise the kept row carries
    ``_tied = true`` so the caller can fail at the right moment.  Rows with a
    NULL key part are all kept (``_tied`` false); they can never match a target
    row.  Include a batch column in ``keys`` to treat several batches at once.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    cols = source.columns
    unkeyed = source.where(~keyed).dropDuplicates().withColumn("_tied", F.lit(False))
    # Exact copies collapse map-side; the per-key steps are partial/final aggregates.
    src = source.where(keyed).dropDuplicates()
    # Per key and order value: the number of distinct rows and one of them; then
    # per key the entry with the greatest order value.
    per_ts = src.groupBy(*keys, order).agg(
        F.count(F.lit(1)).alias("_at"), F.max(F.struct(*cols)).alias("_row"))
    per_key = per_ts.groupBy(*keys).agg(F.max_by(F.struct("_row", "_at"), order).alias("_best"))
    checked = per_key.select(F.col("_best._row").alias("_row"), (F.col("_best._at") > 1).alias("_tied")).select(
        "_row.*", "_tied")
    if fail_on_tie:
        # The check sits in a key column, which every consumer reads, so it cannot be pruned away.
        fail = F.raise_error(F.concat(F.lit(f"conflicting source rows share the latest {order} for key "),
                                      F.to_json(F.struct(*keys))))
        checked = checked.withColumn(keys[0], F.when(F.col("_tied"), fail).otherwise(F.col(keys[0])))
        return unkeyed.unionByName(checked).drop("_tied")
    return unkeyed.unionByName(checked)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    Matched target rows take every source column (NULLs included); unmatched
    source rows are inserted; other target rows stay.  Keys compare with ``=``,
    so a NULL key part never matches.  ``source`` must hold at most one row per
    non-NULL key (see :func:`latest_per_key`); several source rows for one
    target row would be ambiguous.

    The plan is three joins against the (small) change batch rather than a full
    outer join, so adaptive execution can broadcast the batch and the target is
    never shuffled: matched rows are an inner join, kept rows a left anti join,
    inserts an anti join of the batch against the matched keys.
    """
    cols = target.columns
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    counts = source.where(keyed).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # Several source rows for one key make the result ambiguous: fail the job.
    checked = F.when(F.col("_n") > 1, F.raise_error(F.concat(
        F.lit("several source rows for key "), F.to_json(F.struct(*keys))))).otherwise(F.col(keys[0]))
    src_keys = counts.select(checked.alias(keys[0]), *keys[1:])
    src = source.select(*cols)
    matched = target.select(*keys).join(src, list(keys), "inner").select(*cols)
    kept = target.join(src_keys, list(keys), "left_anti")
    inserted = src.join(matched.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(matched).unionByName(inserted)


# --- persisted versions ----------------------------------------------------------------


def read_progress(spark: SparkSession, folder: str) -> list[dict]:
    """The completed steps recorded in a progress log, in step order (a base entry, if any, first)."""
    return sorted(read_entries(folder), key=lambda e: e["step"])


def record_progress(spark: SparkSession, folder: str, step: int, info: Mapping) -> None:
    """Record a completed step; called only after the step's data is in place."""
    write_entry(folder, f"step_{step:09d}.json", {"step": step, **dict(info)})


def apply_batch(spark: SparkSession, files: list[str], schema, batch: DataFrame, keys: Sequence[str],
                version: str, prune_from_files: int = 16, mode: str = "errorifexists") -> list[str]:
    """Upsert one batch into a table held as a list of Parquet files; return the new list.

    Copy-on-write at file level: a scan of only the key columns finds the files
    that hold any of the batch's keys; just those are merged with the batch
    (:func:`upsert`) and written to ``version``, and the new list is those new
    files beside the untouched ones.  Below ``prune_from_files`` files the search
    is not worth its scan and every file is rewritten.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    if len(files) < prune_from_files:
        touched = {canonical(f) for f in files}
    else:
        current = spark.read.schema(schema).parquet(*files)
        hits = current.select(*keys, F.col("_metadata.file_path").alias("_file")).join(
            batch.select(*keys).where(keyed).distinct(), list(keys), "left_semi").select("_file").distinct().collect()
        touched = {canonical(r._file) for r in hits}
    part = spark.read.schema(schema).parquet(*sorted(touched)) if touched else spark.createDataFrame([], schema)
    upsert(part, batch, keys).write.mode(mode).parquet(version)
    return [f for f in files if canonical(f) not in touched] + data_files(version)


def read_files(spark: SparkSession, files: list[str], schema) -> DataFrame:
    """A table held as a list of Parquet files (possibly none)."""
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def merge_batches(spark: SparkSession, target: DataFrame, batches: Iterable[tuple[int, DataFrame]],
                  keys: Sequence[str], folder: str, prune_from_files: int = 16) -> DataFrame:
    """Apply change batches in order, persisting the merged table after each one.

    A version of the table is a list of Parquet files, and each batch is applied
    with :func:`apply_batch` (file-level copy-on-write: only files holding the
    batch's keys are rewritten).  Each version's file list is logged in
    ``{folder}/_progress`` after its files are written, so a rerun resumes after
    the last logged batch, and a failed batch (for example on tied source rows)
    leaves the previous version in force.  Returns the final version.
    """
    log = f"{folder}/_progress"
    schema = target.schema
    done = read_progress(spark, log)
    if done:
        files = done[-1]["files"]
    else:
        base = f"{folder}/base"
        target.write.mode("errorifexists").parquet(base)
        files = data_files(base)
        write_entry(log, "base.json", {"step": -1, "files": files})
    finished = {e["step"] for e in done}
    for batch_id, batch in batches:
        if batch_id in finished:
            continue
        files = apply_batch(spark, files, schema, batch, keys, f"{folder}/v{batch_id:09d}", prune_from_files)
        record_progress(spark, log, batch_id, {"files": files})
    return read_files(spark, files, schema)


def append_batches(spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], folder: str,
                   partition: str) -> DataFrame:
    """Append change batches to a history table, each batch exactly once.

    Each batch is written to its own partition with dynamic partition
    overwrite, so a batch interrupted half-way is replaced, not doubled, when it
    is written again; batches already in the log are skipped.  A failed write
    raises.  Returns the history table read back.
    """
    log = f"{folder}/_progress"
    data = f"{folder}/data"
    finished = {e["step"] for e in read_progress(spark, log)}
    for batch_id, batch in batches:
        if batch_id in finished:
            continue
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(data))
        record_progress(spark, log, batch_id, {"rows_path": data})
    return spark.read.parquet(data)


# --- catalog tables and views -------------------------------------------------------------


def save_table(df: DataFrame, name: str, location: str) -> None:
    """Store ``df`` as a Parquet catalog table at a shared ``location``."""
    df.write.mode("errorifexists").option("path", location).format("parquet").saveAsTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table; errors propagate to the caller."""
    df.write.mode("append").insertInto(name)


def update_columns(spark: SparkSession, name: str, assignments: Mapping[str, Column], staging: str,
                   where: Column | None = None) -> DataFrame:
    """Set columns from expressions on every row (or rows matching ``where``) and rewrite.

    The new rows are written to ``staging`` first and the table is then pointed
    at it, so readers see the old version or the new one, never a partial one.
    New column names are added at the end.
    """
    current = spark.table(name)
    exprs = {c: (F.when(where, e).otherwise(F.col(c)) if where is not None and c in current.columns else e)
             for c, e in assignments.items()}
    updated = current.withColumns(exprs)
    updated.write.mode("errorifexists").parquet(staging)
    new_cols = [c for c in updated.columns if c not in current.columns]
    # The rows come first: a stop in between hides a new column, but never shows it empty.
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{staging}'")
    if new_cols:
        ddl = ", ".join(f"`{c}` {updated.schema[c].dataType.simpleString()}" for c in new_cols)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ddl})")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def stage_table(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to the new folder ``folder`` and read back, before any table uses it."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def switch_tables(spark: SparkSession, folders: Mapping[str, str]) -> None:
    """Point several Parquet tables at staged folders as one step; missing tables are created.

    Only catalog entries change.  If one of them can't, those already changed are
    put back, so the tables never stay at different versions.  Readers between two
    changes may still see both.  A table whose columns differ from its folder's is
    refused before anything changes.  The former folders are left for their owner.
    """
    schemas = {name: spark.read.parquet(folder).schema for name, folder in folders.items()}
    former = {}
    for name, schema in schemas.items():
        if not spark.catalog.tableExists(name):
            continue
        own = spark.table(name).schema
        if [(f.name, f.dataType) for f in own] != [(f.name, f.dataType) for f in schema]:
            raise ValueError(f"{name} has other columns than its new rows")
        former[name] = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first().data_type
    done = []
    try:
        for name, folder in folders.items():
            done.append(name)
            if name in former:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            else:
                spark.catalog.createTable(name, path=folder, source="parquet", schema=schemas[name])
            spark.catalog.refreshTable(name)
    except Exception:
        for name in done:
            if name in former:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{former[name]}'")
                spark.catalog.refreshTable(name)
            else:
                spark.sql(f"DROP TABLE IF EXISTS {name}")
        raise


def truncate_table(spark: SparkSession, name: str, staging: str | None = None) -> DataFrame:
    """Remove all rows and keep the table, its schema and its catalog entry.

    Managed tables use ``TRUNCATE TABLE``.  Spark refuses that on tables whose
    files live at an external location, so those are pointed at a new, empty
    folder at ``staging`` instead; the old files are left for their owner.
    """
    meta = spark.catalog.getTable(name)
    if meta.tableType == "MANAGED":
        spark.sql(f"TRUNCATE TABLE {name}")
    else:
        if not staging:
            raise ValueError(f"{name} is an external table: pass a staging folder for its empty version")
        current = spark.table(name)
        spark.createDataFrame([], current.schema).write.mode("errorifexists").parquet(staging)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{staging}'")
        spark.catalog.refreshTable(name)
    return spark.table(name)


def add_columns(spark: SparkSession, name: str, columns: Mapping[str, str]) -> DataFrame:
    """Add nullable columns at the end; existing rows read NULL and are not rewritten."""
    ddl = ", ".join(f"`{c}` {t}" for c, t in columns.items())
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ddl})")
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create a persistent view, or replace its definition if it exists."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def staged_view(spark: SparkSession, df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view, run ``query`` over it and drop the view.

    The query is analysed before the view is dropped, so the returned frame
    keeps its plan.
    """
    df.createOrReplaceTempView(name)
    try:
        out = spark.sql(query)
        out.schema  # force analysis while the view exists
    finally:
        spark.catalog.dropTempView(name)
    return out


def relation_kind(spark: SparkSession, name: str) -> str | None:
    """``table``, ``view`` or None when nothing of that name exists."""
    if not spark.catalog.tableExists(name):
        return None
    t = spark.catalog.getTable(name)
    return "view" if t.tableType in ("VIEW", "TEMPORARY") else "table"


def drop_relation(spark: SparkSession, name: str, kind: str) -> tuple[bool, bool]:
    """Drop a table or view if it exists; returns (existed before, exists after)."""
    if kind not in ("table", "view"):
        raise ValueError(f"kind must be table or view, got {kind}")
    before = spark.catalog.tableExists(name)
    spark.sql(f"DROP {kind.upper()} IF EXISTS {name}")
    return before, spark.catalog.tableExists(name)
