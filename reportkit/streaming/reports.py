"""Streaming report jobs: sales lines and gauge readings as they arrive.

Each job streams the files of a folder (optionally filtered by name) with an
``availableNow`` trigger, keeps its progress in a checkpoint, and returns the
persisted result read back.  Rerun on the same folder and checkpoint, a job
processes only the files that arrived since the last run.  A backlog is taken
in micro-batches of at most ``MAX_FILES_PER_BATCH`` files, so a first run over
a large folder does not become one giant batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.functions import dates as D
from reportkit.functions.numbers import missing_as_null, money
from reportkit.streaming import ingest as S


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


MAX_FILES_PER_BATCH = 1000


def stream_sales_lines(spark: SparkSession, folder: str, glob: str, target: str, checkpoint: str,
                       schema: T.StructType, max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Load arriving sales lines unchanged into ``target``, partitioned by order month."""
    lines = S.file_stream(spark, folder, _ddl(schema), glob=glob, max_files=max_files)
    out = lines.withColumn("order_month", F.trunc("order_date", "month"))
    S.run_to_end(S.load_partitioned(out, target, checkpoint, ["order_month"]))
    full = T.StructType(schema.fields + [T.StructField("order_month", T.DateType())])
    return spark.read.schema(full).parquet(target).select(*[f.name for f in full.fields])


MONTHLY_SALES_SCHEMA = "month_start date, sales decimal(38,2), lines bigint, last_loaded_at timestamp"


def stream_monthly_sales(spark: SparkSession, folder: str, glob: str, run: str, schema: T.StructType,
                         max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Monthly sales, line counts and last load time, kept current as lines arrive."""
    lines = S.file_stream(spark, folder, _ddl(schema), glob=glob, max_files=max_files).where(
        F.col("order_date").isNotNull())
    sink = S.VersionedUpsert(f"{run}/table", ["month_start"])
    q = S.aggregate_to_table(
        lines.withColumn("month_start", F.trunc("order_date", "month")), ["month_start"],
        [F.sum("amount").alias("sales"), F.count(F.lit(1)).alias("lines"), F.max("loaded_at").alias("last_loaded_at")],
        sink, f"{run}/checkpoint",
        post={"month_start": F.col("month_start"), "sales": money("sales"), "lines": F.col("lines"),
              "last_loaded_at": F.col("last_loaded_at")})
    S.run_to_end(q)
    return sink.read(spark, MONTHLY_SALES_SCHEMA)


def stream_current_lines(spark: SparkSession, folder: str, glob: str, run: str, schema: T.StructType,
                         max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """The current version of every line: latest ``loaded_at``, then greatest amount.

    The state holds one struct per line (its maximum so far), so arrival order
    does not matter and exact copies collapse.
    """
    cols = [f.name for f in schema.fields]
    rest = [c for c in cols if c not in ("loaded_at", "amount")]
    lines = S.file_stream(spark, folder, _ddl(schema), glob=glob, max_files=max_files)
    sink = S.VersionedUpsert(f"{run}/table", ["line_id"])
    best = F.max(F.struct("loaded_at", "amount", *rest)).alias("_best")
    q = S.aggregate_to_table(lines, ["line_id"], [best], sink, f"{run}/checkpoint",
                             post={c: F.col(f"_best.{c}") for c in cols})
    S.run_to_end(q)
    return sink.read(spark, _ddl(schema))


GAUGE_HOURLY_SCHEMA = ("line_code string, characteristic string, hour_start timestamp, readings bigint, n bigint, "
                       "mean double, min_value double, max_value double, out_of_spec bigint")


def stream_gauge_hourly(spark: SparkSession, folder: str, glob: str, run: str, schema: T.StructType,
                        max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Hourly reading statistics per line and characteristic, updated as readings arrive."""
    r = S.file_stream(spark, folder, _ddl(schema), glob=glob, max_files=max_files)
    v = missing_as_null("value")
    keys = ["line_code", "characteristic", "hour_start"]
    sink = S.VersionedUpsert(f"{run}/table", keys)
    q = S.aggregate_to_table(
        r.withColumn("hour_start", D.utc_hour("measured_at")), keys,
        [F.count(F.lit(1)).alias("readings"), F.count(v).alias("n"), F.avg(v).alias("mean"),
         F.min(v).alias("min_value"), F.max(v).alias("max_value"),
         F.count_if(v.isNotNull() & ((v < F.col("lsl")) | (v > F.col("usl")))).alias("out_of_spec")],
        sink, f"{run}/checkpoint")
    S.run_to_end(q)
    return sink.read(spark, GAUGE_HOURLY_SCHEMA)
