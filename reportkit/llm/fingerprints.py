"""Document fingerprints that add up: a homomorphic multiset hash over paragraphs.

Every paragraph (a non-blank line, as written) hashes to one wide vector, and a
document's fingerprint is the lane-by-lane sum of its paragraphs' vectors
modulo a power of two.  Paragraph order does not matter, and a paragraph can be
added to or taken from a fingerprint without the rest of the text.

The vector has two parts:

* ``STRICT_LANES`` lanes of 64 bits derived from the paragraph's own hash.
  They decide equality.
* ``LIKENESS_LANES`` lanes of 32 bits.  Each pair of neighbouring words in the
  paragraph adds +1 or -1 to one lane, so the scalar product of two
  fingerprints estimates how many word pairs the documents share.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportkit.llm import texthash as th

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRICT_LANES = 8
LIKENESS_LANES = 128  # of 32 bits: more word pairs than the longest text Spark holds
_NEWLINE = th.byte_class((0, 9), (11, 255))
_SALTS = th.mix(np.arange(1, STRICT_LANES + 1, dtype=np.uint64))


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of texts: (rows, STRICT_LANES) uint64 and (rows, LIKENESS_LANES) uint32.

    Null, empty and blank texts have the all-zero fingerprint of no paragraphs.
    """
    strict = np.zeros((len(texts), STRICT_LANES), np.uint64)
    likeness = np.zeros((len(texts), LIKENESS_LANES), np.uint32)
    for part in th.slices(texts):
        rows = slice(part.first, part.first + part.rows)
        lines = th.words(part, _NEWLINE)
        found = th.words(part)
        if not len(found.start):
            continue
        word_hash = th.range_hashes(part.data, found.start, found.end)
        line = np.searchsorted(lines.start, found.start, "right") - 1
        filled = np.flatnonzero(np.diff(line, prepend=-1))  # first word of each non-blank line
        at = line[filled]
        own = th.range_hashes(part.data, lines.start[at], lines.end[at], exact=True)
        row = lines.row[at]
        opens = np.flatnonzero(np.diff(row, prepend=-1))
        strict[part.first + row[opens]] = np.add.reduceat(th.mix(own[:, None] + _SALTS), opens, axis=0)
        # Neighbouring words of one paragraph; a single word pairs with nothing.
        after = np.zeros_like(word_hash)
        same = line[1:] == line[:-1]
        after[:-1][same] = word_hash[1:][same]
        pair = th.mix(word_hash * np.uint64(3) + after)
        lane = (pair & np.uint64(LIKENESS_LANES - 1)).astype(np.int64)
        sign = 1.0 - 2.0 * ((pair >> np.uint64(32)) & np.uint64(1)).astype(np.float64)
        sums = np.bincount(found.row * LIKENESS_LANES + lane, sign, part.rows * LIKENESS_LANES)
        likeness[rows] = sums.astype(np.int64).astype(np.uint32).reshape(part.rows, LIKENESS_LANES)
    return strict, likeness


def combined(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the texts of ``a`` with the paragraphs of ``b`` added."""
    return a[0] + b[0], a[1] + b[1]


def reduced(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the texts of ``a`` with the paragraphs of ``b`` taken out."""
    return a[0] - b[0], a[1] - b[1]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """0 to 1 per row: 1 for equal fingerprints, else the cosine of the likeness lanes, at least 0."""
    x, y = (v[1].astype(np.int32).astype(np.float64) for v in (a, b))
    norm = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = np.divide((x * y).sum(1), norm, out=np.zeros(len(norm)), where=norm > 0)
    equal = (a[0] == b[0]).all(1) & (a[1] == b[1]).all(1)
    return np.where(equal, 1.0, np.clip(cosine, 0.0, 1.0))


def as_text(prints: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Lowercase hex, the strict lanes first."""
    return [s.tobytes().hex() + n.tobytes().hex() for s, n in zip(*prints)]


def edit_likeness(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the text as edited with a piece of the next document.

    The edit replaces the last quarter (rounded down) of a text's code points
    by as many from the start of the next document in ``id_col`` order (all of
    it when it is shorter); the last document is followed by the first.

    Returns id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts count
    as empty.  Rows with equal ids follow each other in no fixed order, rows
    without an id come first, and an empty table gives no rows.  Other columns
    are ignored.

    Documents are dealt out by ranges of the id, so each text moves once; the
    first document of a range is also sent to the range before it.
    """
    spark = df.sparkSession
    docs = df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                     F.col(id_col).alias("given"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = [i / parts for i in range(parts)]
    marks = docs.select(F.percentile_approx("id", cuts, 100 * parts), F.min("id")).first()
    firsts = np.unique(np.array([*(marks[0] or []), *([] if marks[1] is None else [marks[1]])], np.int64))

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        """A row's range and, for the first row of a range, minus one minus the range before it."""
        at = np.searchsorted(firsts, ids.to_numpy(), "right") - 1
        opens = firsts[at] == ids.to_numpy()
        return pd.Series([[a, -1 - (a - 1) % len(firsts)] if o else [a] for a, o in zip(at.tolist(), opens)])

    placed = docs.withColumn("place", F.explode(ranges("id")))
    guest = F.col("place") < 0
    placed = placed.select("id", "given", "text", guest.alias("guest"),
                           F.when(guest, -1 - F.col("place")).otherwise(F.col("place")).alias("range"))
    id_type = df.schema[id_col].dataType.simpleString()
    return (
        placed.repartition(parts, "range").sortWithinPartitions("range", "guest", "id")
        .mapInArrow(_compare, f"given {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double")
        .withColumnRenamed("given", id_col)
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range, own rows before guests; each own row meets the row after it."""
    held = None
    for whole in batches:
        for at in range(0, len(whole), 512):
            batch = whole.slice(at, 512)
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table]).combine_chunks()
            held = table.slice(len(table) - 1)
            if len(table) > 1:
                yield from _compared(table)


def _compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
    own = ~np.array(table["guest"].to_pylist()[:-1], bool)
    texts = table["text"].to_pylist()
    if not own.any():
        return
    edited, sizes = [], []
    for text, after in zip(texts, texts[1:]):
        cut = len(text) // 4
        edited.append(text[:len(text) - cut] + after[:cut])
        sizes.append(len(text))
    prints = fingerprints(pa.array(texts, pa.large_string()))
    here, following = tuple(p[:-1] for p in prints), tuple(p[1:] for p in prints)
    changed = fingerprints(pa.array(edited, pa.large_string()))
    out = pa.RecordBatch.from_arrays([
        table["given"].combine_chunks().slice(0, len(table) - 1),
        pa.array(sizes, pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array(as_text(here)), pa.array(as_text(changed)),
        pa.array(likeness(here, changed)), pa.array(likeness(here, following)),
    ], ["given", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
    yield out.filter(pa.array(own))
