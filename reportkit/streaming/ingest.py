"""Structured Streaming jobs: exactly-once loads and continuously updated aggregates.

* Loads write through Spark's file sink, whose commit log makes every row land
  exactly once across restarts; the checkpoint remembers which input files
  were processed.
* Aggregates keep their state in the checkpoint's state store and publish each
  micro-batch's changed groups through :class:`VersionedUpsert`, a
  ``foreachBatch`` writer whose output for batch ``n`` is a complete table
  version at a path named for ``n``: replaying a batch after a failure
  rewrites the same version, so results are never doubled.

No watermark is set: late rows must still update old groups, so state is
kept for every group (months, lines, hours).  For very many groups, use the
RocksDB state store provider.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reportkit.functions.jsontext import parse_json_strict
from reportkit.operators.tables import apply_batch, read_progress, record_progress
from reportkit.sources.storage import data_files
from reportkit.sources.files import json_record


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_stream(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet", glob: str | None = None,
                max_files: int | None = None, **options: str) -> DataFrame:
    """A stream of the rows of files arriving in ``folder``, optionally filtered by name."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)


def load_partitioned(stream: DataFrame, target: str, checkpoint: str, partition_by: Sequence[str],
                     available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files partitioned by ``partition_by``, exactly once."""
    writer = (stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
              .partitionBy(*partition_by).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class VersionedUpsert:
    """``foreachBatch`` writer that upserts each micro-batch's rows into a table.

    The table is a list of Parquet files; batch ``n`` is applied with
    :func:`reportkit.operators.tables.apply_batch` (only files holding the
    batch's keys are rewritten, into ``{folder}/v{n}``) and the new file list is
    logged under step ``n``.  A replayed batch starts again from the list logged
    before it and rewrites its own folder, so the sink is idempotent.
    """

    def __init__(self, folder: str, keys: Sequence[str]):
        self.folder, self.keys = folder.rstrip("/"), list(keys)

    @property
    def log(self) -> str:
        return f"{self.folder}/_progress"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = [e for e in read_progress(spark, self.log) if e["step"] < batch_id]
        files = done[-1]["files"] if done else []
        version = f"{self.folder}/v{batch_id:09d}"
        if files:
            # The merge reads the batch several times; kept, its stateful work runs once.
            batch = batch.persist()
            files = apply_batch(spark, files, batch.schema, batch, self.keys, version, mode="overwrite")
            batch.unpersist()
        else:
            # First batch: the aggregate's rows (one per key) are the whole table.
            batch.write.mode("overwrite").parquet(version)
            files = data_files(version)
        record_progress(spark, self.log, batch_id, {"files": files})

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        done = read_progress(spark, self.log)
        if not done:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*done[-1]["files"]) if done[-1]["files"] else \
            spark.createDataFrame([], schema)


def aggregate_to_table(stream: DataFrame, keys: Sequence[str], aggs: Sequence[Column], sink: VersionedUpsert,
                       checkpoint: str, post: Mapping[str, Column] | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep ``aggs`` per ``keys`` current in ``sink`` as rows stream in (update mode)."""
    agg = stream.groupBy(*keys).agg(*aggs)
    if post:
        agg = agg.select(*[c.alias(n) for n, c in post.items()])
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- landing folder of JSON order files -------------------------------------------------


def landing_records(files: DataFrame, fields: Mapping[str, str], load_date: int) -> tuple[DataFrame, DataFrame]:
    """Parse whole-file texts into order records and quarantined lines.

    A file that is one JSON array gives one record per element; otherwise each
    non-blank line is one record.  A unit that is not a complete object, or a
    field that cannot take its type, goes to quarantine with the raw text.
    Works on batch and streaming frames alike.
    """
    v = parse_json_strict("value")
    arr = F.try_variant_get(v, "$", "array<variant>")
    from_array = F.transform(arr, lambda e: F.struct(e.alias("v"), F.to_json(e).alias("raw")))
    from_lines = F.transform(
        F.filter(F.split("value", r"\r?\n"), lambda line: F.trim(line) != ""),
        lambda line: F.struct(parse_json_strict(line).alias("v"), line.alias("raw")))
    units = files.select("file_name", F.explode(F.when(arr.isNotNull(), from_array).otherwise(from_lines)).alias("u"))
    rec, ok = json_record(F.col("u.v"), fields)
    parsed = units.select("file_name", F.col("u.raw").alias("raw_text"), rec.alias("r"), ok.alias("ok"))
    good = parsed.where("ok").select("r.*", "file_name", F.lit(load_date).cast("int").alias("load_date"))
    bad = parsed.where(~F.col("ok")).select("file_name", "raw_text", F.lit(load_date).cast("int").alias("load_date"))
    return good, bad


def ingest_landing(spark: SparkSession, folder: str, fields: Mapping[str, str], target: str, quarantine: str,
                   checkpoint: str, load_date: int | None = None, max_files: int | None = None) -> DataFrame:
    """Sweep ``*.json`` files directly in ``folder`` into ``target``, partitioned by load date.

    Each file is loaded once across runs: the stream checkpoints record which
    files were processed, so a rerun or a restart after a stop picks up only new
    files, and the file sink's commit log keeps rows from being written twice.
    Files starting with ``_`` or ``.`` are not picked up.  Bad lines go to
    ``quarantine`` with their file name and raw text.  Returns the files per
    load (``load_date``, ``files``) over both outputs.
    """
    load_date = load_date or int(dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d"))
    files = file_stream(spark, folder, "value string", fmt="text", glob="*.json", max_files=max_files,
                        wholetext="true").select("value", F.col("_metadata.file_name").alias("file_name"))
    good, bad = landing_records(files, fields, load_date)
    q1 = load_partitioned(good, target, f"{checkpoint}/records", ["load_date"])
    q2 = load_partitioned(bad, quarantine, f"{checkpoint}/quarantine", ["load_date"])
    run_to_end(q1)
    run_to_end(q2)
    return files_per_load(spark, target, quarantine)


def files_per_load(spark: SparkSession, target: str, quarantine: str) -> DataFrame:
    """Number of distinct files in each load, over loaded and quarantined rows."""
    parts = []
    for path in (target, quarantine):
        try:
            parts.append(spark.read.parquet(path).select("load_date", "file_name"))
        except Exception as exc:  # nothing written to this output yet
            if not any(m in str(exc) for m in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "Unable to infer schema")):
                raise
    if not parts:
        return spark.createDataFrame([], "load_date int, files bigint")
    u = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return u.groupBy("load_date").agg(F.count_distinct("file_name").alias("files"))
