"""Landing folders as tables of files, and readers for the JSON and XML files in them.

Spark's file sources skip files whose names start with ``_`` or ``.`` and
files that are empty, so a folder manifest cannot come from them.  Folders are
listed with ``pyarrow.fs`` (local, HDFS or object stores alike) -- metadata
only, the way Spark's own file index lists on the driver -- and, where every
file must be read, the bytes are read inside executor tasks from a
distributed list of paths.  Ordinary file reads (JSON lines, XML) use Spark's
readers directly.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.jsontext import is_object, parse_json_strict
from reportkit.sources.storage import fs_and_path

# The byte reader below runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER_FIELDS = {
    "order_no": "string",
    "account_id": "bigint",
    "order_date": "date",
    "amount": "decimal(18,2)",
    "currency": "string",
    "channel": "string",
}


def _display(path: str, relative_to: str | None) -> str:
    if relative_to and path.startswith(relative_to.rstrip("/")):
        return path[len(relative_to.rstrip("/")):] or "/"
    return path


def file_manifest(spark: SparkSession, folder: str, relative_to: str | None = None) -> DataFrame:
    """One row per file directly in ``folder``: folder, name, path, length, modification time.

    Hidden, temporary and empty files are included; subfolders are not rows and
    are not entered.  Contents are never read.  ``relative_to`` strips a mount
    root from the reported folder and path.
    """
    fs, path = fs_and_path(folder)
    info = fs.get_file_info(path)
    rows = []
    if info.type == pafs.FileType.Directory:
        for f in fs.get_file_info(pafs.FileSelector(path, recursive=False)):
            if f.type != pafs.FileType.File:
                continue
            full = f"{path.rstrip('/')}/{f.base_name}"
            rows.append((_display(path.rstrip("/"), relative_to), f.base_name, _display(full, relative_to),
                         int(f.size), int(f.mtime_ns // 1000)))
    df = spark.createDataFrame(rows, "folder string, file_name string, file_path string, length bigint, _us bigint")
    return df.select("folder", "file_name", "file_path", "length", F.timestamp_micros("_us").alias("modified"))


def filter_files(manifest: DataFrame, folder: str, prefix: str | None = None, contains: str | None = None) -> DataFrame:
    """Files in exactly ``folder`` (case matters) whose lower-case name starts with
    ``prefix`` and contains ``contains`` (both compared in lower case)."""
    name = F.lower(F.col("file_name"))
    cond = F.col("folder") == F.lit(folder)
    if prefix:
        cond = cond & name.startswith(prefix.lower())
    if contains:
        cond = cond & name.contains(contains.lower())
    return manifest.where(cond)


def visible(manifest: DataFrame) -> DataFrame:
    """Files whose names start with neither ``_`` nor ``.`` (not temporary or hidden)."""
    n = F.col("file_name")
    return manifest.where(~n.startswith("_") & ~n.startswith("."))


def _read_batches(path_col: str, root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            contents = []
            for p in pdf[path_col]:
                fs, real = fs_and_path(root.rstrip("/") + p if root else p)
                with fs.open_input_stream(real) as fh:
                    contents.append(fh.read())
            out = pdf.copy()
            out["content"] = contents
            yield out
    return run


def read_file_bytes(manifest: DataFrame, root: str = "", partitions: int | None = None) -> DataFrame:
    """Add each file's bytes as ``content``, read inside executor tasks.

    ``root`` is prefixed to ``file_path`` (the mount root of a relative manifest).
    The path list is spread over ``partitions`` tasks (default: the cluster's
    default parallelism) so the reads run on every executor.
    """
    n = partitions or manifest.sparkSession.sparkContext.defaultParallelism
    m = manifest.repartition(n, "file_path")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in m.schema.fields) + ", content binary"
    return m.mapInPandas(_read_batches("file_path", root), schema)


def newest_file(manifest: DataFrame) -> DataFrame:
    """The newest file: greatest modification time, ties to the smallest name in byte order."""
    return manifest.orderBy(F.col("modified").desc(), F.col("file_name").asc()).limit(1)


# --- JSON records ----------------------------------------------------------------------


def read_json(spark: SparkSession, path: str, multiline: bool = False, schema: str | None = None) -> DataFrame:
    """JSON lines, or whole-file JSON documents with ``multiline``; the schema is
    inferred when none is given (give one in production: inference reads the data
    an extra time)."""
    reader = spark.read.option("multiLine", str(multiline).lower())
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)

def _fits(raw: Column, t: str) -> Column:
    """Whether a JSON value is written as type ``t`` asks; casts alone also take true as 1, 7.9 as 7 and any text that starts with a date."""
    text = F.try_variant_get(raw, "$", "string")
    if t == "date":
        return text.rlike(r"^\d{4}-\d{2}-\d{2}\z")
    if t in ("tinyint", "smallint", "int", "bigint"):
        return text.rlike(r"^[+-]?\d+(\.0*)?\z")
    if t in ("float", "double") or t.startswith("decimal"):
        return F.schema_of_variant(raw) != "BOOLEAN"
    return F.lit(True)


def json_record(v: Column, fields: Mapping[str, str]) -> tuple[Column, Column]:
    """``(struct of typed fields, ok)`` for a parsed JSON object ``v``.

    Missing fields and JSON nulls are NULL; numbers given as text convert.  ``ok``
    is false when ``v`` is not an object or a present field cannot take its type:
    a boolean is no number, a fraction no whole number, a date is ``yyyy-MM-dd``.
    """
    typed, ok = [], is_object(v)
    for name, t in fields.items():
        raw = F.try_variant_get(v, f"$['{name}']", "variant")
        val = F.when(_fits(raw, t), F.try_variant_get(v, f"$['{name}']", t))
        present = raw.isNotNull() & ~F.coalesce(F.is_variant_null(raw), F.lit(False))
        ok = ok & ~(present & val.isNull())
        typed.append(val.alias(name))
    return F.struct(*typed), ok


def parse_json_lines(lines: DataFrame, text: str, fields: Mapping[str, str], keep: tuple[str, ...] = (),
                     strict_types: bool = True) -> tuple[DataFrame, DataFrame]:
    """JSON-lines text to typed records: ``(records, bad_lines)``; blank lines are ignored.

    A line is bad when it is not one complete JSON object, or -- with
    ``strict_types`` -- when a present field cannot take its type; otherwise
    such a field is NULL.
    """
    body = lines.where(F.trim(F.col(text)) != "")
    v = parse_json_strict(F.col(text))
    rec, ok = json_record(v, fields)
    if not strict_types:
        ok = is_object(v)
    parsed = body.select(*keep, F.col(text), rec.alias("_r"), ok.alias("_ok"))
    good = parsed.where("_ok").select(*keep, "_r.*")
    bad = parsed.where(~F.col("_ok")).select(*keep, F.col(text).alias("raw_text"))
    return good, bad


def read_json_lines(spark: SparkSession, path: str, fields: Mapping[str, str]) -> DataFrame:
    """Records of a JSON-lines file; blank lines and lines that are not a complete
    object are skipped.  Adds ``file_name``."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("file_name"))
    good, _ = parse_json_lines(lines, "value", fields, keep=("file_name",), strict_types=False)
    return good.select("file_name", *fields)


def read_latest_file(spark: SparkSession, folder: str, fields: Mapping[str, str] = ORDER_FIELDS,
                     relative_to: str | None = None, fmt: str = "json", **options: str) -> DataFrame:
    """Records of the newest visible file directly in ``folder``; empty if there is none.

    ``fmt="json"`` reads JSON lines into ``fields`` (lines that are not one
    complete object are skipped); any other Spark format is read with
    ``options`` and the ``fields`` schema.  Only the chosen file's name reaches
    the driver.
    """
    chosen = newest_file(visible(file_manifest(spark, folder, relative_to))).select("file_name").collect()
    schema = ", ".join(f"{n} {t}" for n, t in fields.items())
    if not chosen:
        return spark.createDataFrame([], f"file_name string, {schema}")
    # Spark reads a path as a pattern, so the name's own pattern characters are escaped.
    path = f"{folder.rstrip('/')}/" + re.sub(r"([\\\[\]{}*?])", r"\\\1", chosen[0].file_name)
    if fmt == "json":
        return read_json_lines(spark, path, fields)
    df = spark.read.format(fmt).options(**options).schema(schema).load(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), *fields)


def json_documents(files: DataFrame, fields: Mapping[str, str] = ORDER_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Files whose whole content is one JSON document -- an array of objects or one object.

    Returns ``(records, quarantine)``: one row per record with ``file_name``, and
    the names of files that are not one JSON document (JSON lines, empty, cut off).
    """
    doc = files.select("file_name", parse_json_strict(F.col("content").cast("string")).alias("_v"))
    arr = F.try_variant_get("_v", "$", "array<variant>")
    arr = F.when(F.forall(arr, is_object), arr)
    items = doc.select("file_name", F.when(arr.isNotNull(), arr).when(is_object(F.col("_v")), F.array("_v")).alias("_items"))
    records = items.where(F.col("_items").isNotNull()).select("file_name", F.explode("_items").alias("_e"))
    rec, _ = json_record(F.col("_e"), fields)
    out = records.select("file_name", rec.alias("_r")).select("file_name", "_r.*")
    quarantine = items.where(F.col("_items").isNull()).select("file_name")
    return out, quarantine


# --- XML records -----------------------------------------------------------------------


def read_xml_records(spark: SparkSession, folder: str, row_tag: str, schema: str,
                     glob: str = "*.xml", where: Column | None = None) -> DataFrame:
    """Records of one element type from the XML files directly in ``folder``.

    ``schema`` names the direct children to read; nested elements of the same
    name are not confused with them.  Text is kept exactly (no trimming),
    entities decoded.  No predicate means all records.  Adds ``file_name``.

    Spark's XML reader splits files into records as it streams them, but it
    skips files whose names start with ``_`` or ``.``.  Such files (found in the
    folder manifest; normally few) are read whole and parsed with ``from_xml``,
    taking the record elements that are children of the document root.
    """
    options = {"ignoreSurroundingSpaces": "false"}
    df = (spark.read.format("xml").option("rowTag", row_tag).options(**options)
          .option("pathGlobFilter", glob).schema(schema).load(folder))
    df = df.select("*", F.col("_metadata.file_name").alias("file_name"))
    if glob.startswith("*") and "*" not in glob[1:]:
        manifest = file_manifest(spark, folder)
        name = F.col("file_name")
        hidden = manifest.where(name.endswith(glob[1:]) & (name.startswith("_") | name.startswith(".")))
        if hidden.limit(1).count():
            record = spark.createDataFrame([], schema).schema.simpleString()
            parsed = read_file_bytes(hidden).select(
                "file_name", F.from_xml(F.col("content").cast("string"), f"{row_tag} array<{record}>", options).alias("_doc"))
            extra = parsed.select(F.explode(f"_doc.{row_tag}").alias("_r"), "file_name").select("_r.*", "file_name")
            df = df.unionByName(extra)
    return df.where(where) if where is not None else df
