"""Compress vectors to short codes: each of a vector's parts becomes the index of a codebook entry.

Codebooks are learned by Lloyd's rounds over all vectors in exact integers.
Every part keeps its entry and its exact distance between rounds.  While a
part's own entry stays where it was, no other unmoved entry can have come
nearer, so only the entries moved by the last round are compared with the stored
distance; a part whose entry moved is compared with all of them.

A round writes the parts' state to the shared folder and adds up each entry's
parts inside the tasks; only those sums, a fixed number, reach the driver.
"""

from __future__ import annotations

import functools
import hashlib
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_ROWS = 2048
LIMIT = 1 << 27  # larger components count as this, so that squared distances fit in 64 bits


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) ** 2 * 4 * points.shape[1] < 1 << 53:
        # Every intermediate value is an integer that doubles hold exactly.
        x, c = points.astype(float), entries.astype(float)
        return ((x * x).sum(1)[:, None] - 2 * x @ c.T + (c * c).sum(1)).astype(np.int64)
    out = np.zeros((len(points), len(entries)), np.int64)
    for i in range(points.shape[1]):
        out += (points[:, i, None] - entries[:, i]) ** 2
    return out


def nearest(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, own: np.ndarray, error: np.ndarray) -> None:
    """Bring ``own`` (nearest entries, the lower index in ties) and ``error`` (its distance) up to date in place.

    ``moved`` marks entries that changed since both were right; ``own`` is -1 where nothing is known.
    """
    again = np.flatnonzero((own < 0) | moved[own])
    if len(again):
        distance = _distances(points[again], entries)
        own[again] = distance.argmin(1)
        error[again] = distance.min(1)
    active = np.flatnonzero(moved)
    kept = np.setdiff1d(np.arange(len(points)), again, assume_unique=True)
    if len(active) and len(kept):
        distance = _distances(points[kept], entries[active])
        best, least = active[distance.argmin(1)], distance.min(1)
        nearer = (least < error[kept]) | ((least == error[kept]) & (best < own[kept]))
        own[kept[nearer]], error[kept[nearer]] = best[nearer], least[nearer]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    bounds = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel()))


def _assign(batches: Iterator[pa.RecordBatch], books: np.ndarray, moved: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows with each part's entry and error brought up to date; ``books`` is part x entry x position."""
    parts, _, width = books.shape
    for whole in batches:
        for at in range(0, len(whole), SLICE_ROWS):
            batch = whole.slice(at, SLICE_ROWS)
            points = _matrix(batch["vector"], parts * width).astype(np.int64).reshape(-1, parts, width)
            own, errors = _matrix(batch["own"], parts).astype(np.int32), _matrix(batch["errors"], parts).astype(np.int64)
            for part in range(parts):
                nearest(points[:, part], books[part], moved[part], own[:, part], errors[:, part])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["vector"], _lists(own), _lists(errors)], batch.schema.names)


def _add_up(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """Number and sum of a task's parts by part position and entry."""
    parts, entries, width = shape
    count, total = np.zeros((parts, entries), np.int64), np.zeros(shape, np.int64)
    for batch in batches:
        points = _matrix(batch["vector"], parts * width).astype(np.int64).reshape(-1, parts, width)
        own = _matrix(batch["own"], parts)
        for part in range(parts):
            count[part] += np.bincount(own[:, part], minlength=entries)
            np.add.at(total[part], own[:, part], points[:, part])
    part, entry = np.nonzero(count)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]),
         *[pa.array(total[part, entry, i]) for i in range(width)]], ["part", "entry", "n", *[f"s{i}" for i in range(width)]])


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int, scale: int) -> tuple[DataFrame, int]:
    """The vectors that can be coded, as integers ``floor(scale * x)``, and their length."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = df.where(F.col(vector_col).isNotNull() & whole & (F.size(vector_col) > 0) & (F.size(vector_col) % parts == 0))
    common = given.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else parts
    near = F.transform(vector_col, lambda x: F.floor(
        F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x.cast("double") * scale))).cast("int"))
    return given.where(F.size(vector_col) == size).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), near.alias("vector")), size


def code_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Each vector's id and label with ``codes`` (an entry for each part) and ``error``, and the codebooks.

    Components become integers ``floor(scale * x)``.  The codebook of each part
    starts with that part of the ``entries`` vectors with the smallest ids.  A
    round gives each part its nearest entry (squared Euclidean distance, the
    lower index in ties) and moves each entry to the rounded-down mean of its
    parts; entries without parts stay.  ``error`` adds up the final distances.

    Left out are vectors that are null or empty or hold a null, infinite or NaN
    component, or whose length is not the most common one that ``parts`` divides.
    Components beyond 2**27 after scaling count as that.  Rows that share an id each
    get their code but start one entry only; those without an id come last.  With
    fewer vectors than ``entries`` codebooks are shorter; an empty table gives no
    rows and empty codebooks.  Other columns are ignored.
    """
    rows, size = usable_vectors(df, id_col, vector_col, label_col, parts, scale)
    none = F.array_repeat(F.lit(-1), parts), F.array_repeat(F.lit(0).cast("long"), parts)
    state = stored(rows.select("id", "label", "vector", none[0].alias("own"), none[1].alias("errors")))
    # Ids alone find the range of the first ones, so no vector is shuffled for it.
    ids = [r.id for r in state.select("id").distinct().orderBy(F.asc_nulls_last("id")).limit(entries).collect()]
    early = F.lit(True) if None in ids or not ids else F.col("id") <= F.lit(ids[-1])
    first = state.where(early).groupBy("id").agg(F.min("vector").alias("vector")).orderBy(F.asc_nulls_last("id")).collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)
    width = size // parts
    for after in range(rounds + 1 if len(first) else 0):
        state = stored(state.mapInArrow(functools.partial(_assign, books=books, moved=moved), state.schema))
        if after == rounds:
            break
        sums = state.select("vector", "own").mapInArrow(
            functools.partial(_add_up, shape=books.shape),
            "part int, entry int, n long, " + ", ".join(f"s{i} long" for i in range(width)))
        means = sums.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(f"s{i}") for i in range(width)])
        before, books = books, books.copy()
        for part, entry, n, *total in means.collect():
            books[part, entry] = [t // n for t in total]
        moved = (books != before).any(2)
    coded = state.select(F.col("id").alias(id_col), F.col("label").alias(label_col), F.col("own").alias("codes"),
                         F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    return coded, books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def hex_code(codes: str, entries: int = 256) -> Column:
    """Entry indexes as lowercase hex of equal width (two digits for 256 entries), in part order."""
    digits = max(1, math.ceil(math.log(entries, 16)))
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.lower(F.hex(c)), digits, "0")), "")
