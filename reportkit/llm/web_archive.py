"""Write payloads to WARC archives and read them back, a bounded piece at a time.

Payloads of any size travel as a table of chunks: record key, chunk number and
bytes.  Writers append the chunks of a record to its archive as they come;
readers turn archives into such a table again, each chunk with the size and
SHA-256 digest of the payload up to its end, so the last one has those of the whole
payload.  No step in Python holds more than a few chunks.

A payload that an earlier key already has is archived once; the other records
are revisits that refer to the first.

Tasks write files of their own and hand on only the names of finished ones.  What
a lost task leaves behind is therefore never read.
"""

from __future__ import annotations

import gzip
import hashlib
import sys
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.llm.tables import stored
from reportkit.operators.periods import checked_small_side
from reportkit.session import run_folder
from reportkit.sources.storage import fs_and_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 18
FILE_BYTES = 1 << 28  # an archive of more compressed bytes is closed and the next one begun
BATCH_BYTES = 1 << 23
SMALL_ROWS = 200_000
KEY_PREFIX = "urn:x-record:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("key string, record_type string, refers_to string, uri string, chunk int, last boolean, data binary, "
          "payload_bytes long, payload_digest string, intact boolean")


# --- writing -------------------------------------------------------------------------


def plan_records(df: DataFrame, key: str, uri: str, payload: str, least_bytes: int) -> DataFrame:
    """The rows as records: ``key``, ``uri``, ``body``, ``digest`` and, for revisits, the key they refer to."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = df.select(F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"), body.alias("body"), F.sha2(body, 256).alias("digest"))
    shared = rows.where(F.octet_length("body") >= least_bytes).groupBy("digest") \
        .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    planned = rows.join(checked_small_side(shared, SMALL_ROWS), "digest", "left")
    return planned.withColumn("refers_to", F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first"))).drop("first")


def _urn(key: str) -> Column:
    return F.concat(F.lit(f"<{KEY_PREFIX}"), F.coalesce(F.url_encode(F.col(key).cast("string")), F.lit("")), F.lit(">"))


def record_chunks(planned: DataFrame, captured: Column | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of archive records in writing order; the first of a record starts with its headers."""
    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("body")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    when = F.date_format(F.to_utc_timestamp(captured if captured is not None else F.current_timestamp(), F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _urn("key")), F.concat(F.lit("WARC-Date: "), when),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("uri", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _urn("refers_to"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT}")), F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(size)),
    ]
    head = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http)
    count = F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(size / chunk_bytes))).cast("int")
    data = F.when(revisit, F.lit(b"")).otherwise(F.substring("body", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
    return planned.select("body", "refers_to", head.alias("head"), count.alias("count"), F.explode(F.sequence(F.lit(0), count - 1)).alias("chunk")) \
        .select(F.when(F.col("chunk") == 0, F.col("head")).alias("head"), data.alias("data"), (F.col("chunk") == F.col("count") - 1).alias("last"))


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Append each record as a compressed member; one row for each finished archive."""
    fs, path = fs_and_path(folder)
    file = member = None
    name, records = "", 0

    def finished() -> pa.RecordBatch:
        size = file.tell()
        file.close()
        return pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [records], "bytes": [size]})

    for batch in batches:
        for head, data, last in zip(batch["head"], batch["data"], batch["last"]):
            if file is None:
                name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                fs.create_dir(path, recursive=True)
                file = fs.open_output_stream(f"{path}/{name}", compression=None)
            if head.is_valid:
                member = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=4, mtime=0)
                member.write(head.as_py().encode())
            member.write(data.as_buffer())
            if last.as_py():
                member.write(b"\r\n\r\n")
                member.close()
                records += 1
                if file.tell() >= file_bytes:
                    yield finished()
                    file = None
    if file is not None:
        yield finished()


def write_archives(df: DataFrame, key: str = "page_id", uri: str = "url", payload: str = "html", folder: str | None = None,
                   least_bytes: int = 100, captured: Column | None = None, chunk_bytes: int = CHUNK_BYTES,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive each row as a WARC record; returns ``file``, ``records`` and ``bytes`` of the archives.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    smallest key is the response that the others revisit; smaller payloads are
    always archived.  A null payload is an empty one, a null URI is left out and
    white space in URIs becomes ``%20``.  Rows without a key are archived too;
    rows that repeat the smallest key are all responses.  An empty table gives no
    archives.  ``folder`` must be shared by all executors and defaults to a new one
    under the session's checkpoint folder; ``captured`` is the time of capture (now
    by default).
    """
    folder = folder or run_folder(df.sparkSession, "web_archive")
    chunks = record_chunks(plan_records(df, key, uri, payload, least_bytes), captured, chunk_bytes)
    return stored(chunks.mapInArrow(partial(_write, folder=folder, file_bytes=file_bytes), "file string, records long, bytes long"))


# --- reading -------------------------------------------------------------------------


def _headers(stream: gzip.GzipFile) -> tuple[str, dict[str, str], int]:
    """The first line, the named fields (in lower case) and the bytes of a header, up to its empty line."""
    first, fields, size = stream.readline(), {}, 0
    size += len(first)
    while (line := stream.readline()).strip():
        size += len(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return first.decode("utf-8", "replace").strip(), fields, size + len(line)


def _records(stream: gzip.GzipFile, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    """Chunk rows of one archive."""
    while True:
        version, fields, _ = _headers(stream)
        if not version:
            return
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:80]!r}")
        left = int(fields["content-length"])
        kind = fields.get("warc-type")
        if fields.get("content-type", "").startswith("application/http"):
            left -= _headers(stream)[2]
        digest, size, chunk = hashlib.sha256(), 0, 0
        declared = fields.get("warc-payload-digest", "").removeprefix("sha256:")
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError("the archive ends inside a record")
            left -= len(data)
            size += len(data)
            digest.update(data)
            so_far = digest.hexdigest() if kind != "revisit" else declared
            yield (fields.get("warc-record-id"), kind, fields.get("warc-refers-to"), fields.get("warc-target-uri"), chunk,
                   not left, data if with_data else None, size, so_far, None if left else so_far == declared or not declared)
            chunk += 1
            if not left:
                break
        stream.read(4)


def _read(batches: Iterator[pa.RecordBatch], chunk_bytes: int, with_data: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for batch in batches:
        for name in batch["file"].to_pylist():
            fs, path = fs_and_path(name)
            with fs.open_input_stream(path, compression=None) as file, gzip.GzipFile(fileobj=file) as stream:
                for row in _records(stream, chunk_bytes, with_data):
                    if not with_data and not row[5]:
                        continue
                    rows.append(row)
                    held += 500 + len(row[6] or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives named in the column ``file``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the end of the
    chunk; ``last`` marks the chunk that completes it, and ``intact`` says there
    whether the digest is the one its record declares.  Without ``with_data`` only
    those last chunks are returned, without their bytes.  Revisits have one empty
    chunk, with the declared digest.  Keys are decoded from the record's address.
    """
    fields = [("key", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
              ("chunk", pa.int32()), ("last", pa.bool_()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("intact", pa.bool_())]
    names = files.select("file")
    # One archive a task, as far as there are partitions; archives are of bounded size.
    spread = names.repartition(max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "file")
    chunks = spread.mapInArrow(partial(_read, chunk_bytes=chunk_bytes, with_data=with_data, schema=pa.schema(fields)), CHUNKS)

    def key(name: str) -> Column:
        coded = F.regexp_extract(name, f"^<{KEY_PREFIX}(.*)>$", 1)
        return F.when(coded != "", F.url_decode(coded)).alias(name)

    return chunks.select(key("key"), "record_type", key("refers_to"), *[c for c in chunks.columns[3:]])


def archived_records(files: DataFrame) -> DataFrame:
    """One row for each record: key, type, the key it refers to, and size and digest of its full payload.

    Revisits take both from the response they refer to.  A payload that doesn't
    match its declared digest stops the job.
    """
    last = stored(read_archives(files, with_data=False))
    fail = F.raise_error(F.concat(F.lit("damaged payload of record "), F.coalesce("key", F.lit("without a key"))))
    last = last.withColumn("payload_digest", F.when(F.col("intact"), F.col("payload_digest")).otherwise(fail))
    # Repeated keys may hold different payloads, so a revisit finds its response by key and digest.
    pair = ["refers_to", "payload_digest"]
    wanted = last.where("record_type = 'revisit'").select(*pair).distinct()
    sizes = last.where("record_type = 'response'").select(F.col("key").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("full_bytes"))
    sizes = sizes.join(wanted, pair, "left_semi").distinct()
    found = last.join(checked_small_side(sizes, SMALL_ROWS), pair, "left")
    return found.select("key", "uri", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest",
                        "record_type", "refers_to")
