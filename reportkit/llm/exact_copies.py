"""Find exact copies of texts with an extendible-hash index kept in shared files.

1. Each task indexes its own rows, a batch at a time: equal texts of a batch
   become one entry with the ids that share it.  However many copies a text
   has, little of it moves.  The entries are written to the shared folder.
2. The directory maps the leading bits of a text's hash to a bucket.  It doubles
   until no bucket holds more than ``bucket_bytes`` of text, except where all
   of it has one hash; neighbouring buckets that fit in one share it.  It stops
   at ``MAX_DEPTH`` bits, which keeps it small enough to send to every task;
   owners read their buckets as a stream, so a larger bucket only takes longer.
3. Owner tasks read the entries of their buckets in key order.  Texts with the
   same hash are chained and told apart by comparing them byte for byte.

The index files outlive a lost executor, which then only repeats its own buckets.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportkit.session import run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DEPTH = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _batch_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each distinct text of a batch."""
    for whole in batches:
        for at in range(0, len(whole), 4096):
            batch = whole.slice(at, 4096)
            found: dict[str, int] = {}
            first, members = [], []
            ids = batch["id"].to_pylist()
            for row, text in enumerate(batch["body"].to_pylist()):
                entry = found.setdefault(text, len(found))
                if entry == len(first):
                    first.append(row)
                    members.append([])
                members[entry].append(ids[row])
            kept = batch.take(pa.array(first, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept["key"], kept["sha"], kept["body"], pa.array(members, pa.list_(batch["id"].type))],
                ["key", "sha", "body", "members"])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries in key order; ``link`` numbers the different texts of one key."""
    key, texts = None, []
    for batch in batches:
        links = []
        for own, text in zip(batch["key"].to_pylist(), batch["body"].to_pylist()):
            if own != key:
                key, texts = own, []
            if text not in texts:
                texts.append(text)
            links.append(texts.index(text))
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["sha"], batch["members"], pa.array(links, pa.int32())], ["key", "sha", "members", "link"])


def directory(entries: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """The bucket of each directory slot, and the directory's depth in bits.

    ``entries`` has ``key`` (64-bit) and ``bytes``.  A slot's bucket is the
    widest range of slots around it, halved again and again, that holds at most
    ``bucket_bytes``.
    """
    total = entries.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    depth = min(MAX_DEPTH, math.ceil(math.log2(max(2, total / bucket_bytes))))
    while True:
        slot = F.shiftrightunsigned("key", 64 - depth)
        sizes = entries.groupBy(slot.alias("slot")).agg(
            F.sum("bytes").alias("bytes"), (F.min("key") != F.max("key")).alias("splits"))
        if depth >= MAX_DEPTH or sizes.where(F.col("splits") & (F.col("bytes") > bucket_bytes)).isEmpty():
            break
        depth += 1
    levels = sizes.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth)))) \
        .withColumn("prefix", F.floor(F.col("slot") / F.pow(F.lit(2.0), F.lit(depth) - F.col("level"))))
    fits = levels.groupBy("level", "prefix").agg(F.sum("bytes").alias("held")) \
        .where((F.col("held") <= bucket_bytes) | (F.col("level") == depth))
    chosen = levels.join(fits, ["level", "prefix"]).groupBy("slot").agg(F.min(F.struct("level", "prefix")).alias("bucket"))
    return chosen, depth


def copy_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 16 << 20) -> DataFrame:
    """For every row: the row that stays of all rows with the same text, and how many there are.

    Texts are the same when they are identical after lower-casing A-Z; null
    counts as empty.  The row with the largest id stays (null ids are smallest).
    Returns id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of
    the lower-cased text).  Repeated rows with the largest id are all ``kept``.
    An empty table gives no rows; other columns are ignored.
    """
    spark = df.sparkSession
    body = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    id_type = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), body.alias("body")) \
        .select("id", "body", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("sha"))
    files = f"{run_folder(spark, 'exact_copies')}/entries"
    rows.mapInArrow(_batch_entries, f"key long, sha string, body string, members array<{id_type}>") \
        .withColumn("bytes", F.octet_length("body").cast("long")).write.parquet(files)
    entries = spark.read.parquet(files)
    slots, depth = directory(entries.select("key", "bytes"), bucket_bytes)
    owned = entries.withColumn("slot", F.shiftrightunsigned("key", 64 - depth)).join(F.broadcast(slots), "slot")
    chained = owned.select("bucket", "key", "sha", "body", "members").repartition("bucket").sortWithinPartitions("key") \
        .mapInArrow(_chain, f"key long, sha string, members array<{id_type}>, link int")
    ids = F.col("members")
    chained = chained.withColumn("largest", F.array_max(ids)).withColumn("n", F.size(ids).cast("long"))
    folder = f"{files}-chained"
    chained.write.parquet(folder)
    chained = spark.read.parquet(folder)
    groups = chained.groupBy("key", "link").agg(F.max("largest").alias("keep_id"), F.sum("n").alias("group_size"))
    return chained.join(groups, ["key", "link"]).select("keep_id", "group_size", "sha", F.explode("members").alias("id")).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"))
