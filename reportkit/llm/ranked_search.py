"""Rank all documents for each text query by lexical relevance, exactly.

A document is a sparse vector of impacts, one for each query term in it, and a
query is the vector of its terms' weights; the score is their product.

1. Queries go in blocks of bounded size.  One pass over the documents keeps, of
   each, its length and the counts of the block's terms.
2. Documents are sorted by the length (norm) of their vectors and searched in
   buckets, longest first.  The Cauchy-Schwarz inequality bounds what a bucket
   can add to a query: where that is less than the query's tenth-best score so
   far, the bucket is skipped.
3. In the other buckets only documents with one of the query's heaviest terms
   can still reach that score.  Their known coordinates plus the same inequality
   for the rest leave few survivors, whose scores are added up in integers.

Bounds are floating-point numbers with a margin, so they never drop a result.
The best scores of the longest bucket are the starting limit of every task.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportkit.llm import texthash
from reportkit.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKET_ROWS = 4096
MARGIN = 1 + 1e-9


@dataclass
class Queries:
    """A block of queries: ``terms`` holds the hashes of all their terms, ascending."""

    terms: np.ndarray
    items: list[np.ndarray]  # of each query, its terms' places in ``terms``


def query_block(texts: list[str | None]) -> Queries:
    column = pa.array(texts, pa.large_string())
    found: list[np.ndarray] = []
    for part in texthash.slices(column):
        words = texthash.words(part, texthash.ALPHANUMERIC)
        hashes = texthash.range_hashes(part.data, words.start, words.end)
        found += [np.unique(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
    terms = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]))
    return Queries(terms, [np.searchsorted(terms, f) for f in found])


def _count_terms(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Of each document with a term: its length in terms, and which of ``terms`` it holds how often."""
    for batch in batches:
        for part in texthash.slices(batch["text"]):
            words = texthash.words(part, texthash.ALPHANUMERIC)
            hashes = texthash.range_hashes(part.data, words.start, words.end)
            place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
            hit = terms[place] == hashes if len(terms) else np.zeros(len(hashes), bool)
            keys, counts = np.unique(words.row[hit] * max(len(terms), 1) + place[hit], return_counts=True)
            rows, own = np.divmod(keys, max(len(terms), 1))
            sizes = np.diff(words.first)
            bounds = pa.array(np.searchsorted(rows, np.arange(part.rows + 1)).astype(np.int32))
            out = pa.RecordBatch.from_arrays([
                batch["id"].slice(part.first, part.rows), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(bounds, pa.array(own.astype(np.int32))),
                pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64()))], ["id", "size", "terms", "counts"])
            yield out.filter(pa.array(sizes > 0))


def weights(n_docs: int, frequencies: np.ndarray) -> np.ndarray:
    """``floor(1000 * ln((2 N + 2) / (2 df + 1)))`` for each document frequency."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)


def _add_impacts(batches: Iterator[pa.RecordBatch], weight: np.ndarray, n_docs: int, all_terms: int) -> Iterator[pa.RecordBatch]:
    """Impacts in place of counts, and the norm of the vector that they form with the square roots of the weights."""
    for batch in batches:
        size, lengths = batch["size"].to_numpy(), batch["terms"].value_lengths().to_numpy()
        if 90 * n_docs * int(size.max(initial=0)) >= 1 << 63:
            size = size.astype(object)
        rows = np.repeat(np.arange(len(batch)), lengths)
        damping = (10 + 90 * n_docs * size // max(all_terms, 1)).astype(np.int64)[rows]
        tf = batch["counts"].flatten().to_numpy()
        impacts = 1_000_000_000 * tf // (1000 * tf + 8 * damping)
        squares = weight[batch["terms"].flatten().to_numpy()] * impacts.astype(float) ** 2
        bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["terms"], pa.ListArray.from_arrays(pa.array(bounds), pa.array(impacts)),
             pa.array(np.sqrt(np.bincount(rows, squares, len(batch))))], ["id", "terms", "impacts", "norm"])


@dataclass
class Bucket:
    """Neighbouring documents in norm order, with the documents of each term."""

    norms: np.ndarray
    starts: np.ndarray  # of each term's entries in the next two
    rows: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, n_terms: int) -> Bucket:
        terms = batch["terms"].flatten().to_numpy()
        lengths = batch["terms"].value_lengths().to_numpy()
        order = np.argsort(terms, kind="stable")
        return cls(batch["norm"].to_numpy(), np.searchsorted(terms[order], np.arange(n_terms + 1)),
                   np.repeat(np.arange(len(batch)), lengths)[order], batch["impacts"].flatten().to_numpy()[order])

    def entries(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, impacts and the place in ``terms`` of all entries of some terms."""
        first, n = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return self.rows[at], self.impacts[at], np.repeat(np.arange(len(terms)), n)


def _scores(bucket: Bucket, terms: np.ndarray, weight: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a bucket whose score may reach ``limit`` (over 0), with their exact scores; ``terms`` by falling weight."""
    own = weight[terms]
    rest = np.sqrt(np.append(np.cumsum(own[::-1])[::-1], 0).astype(float)) * MARGIN
    top = bucket.norms.max(initial=0.0)
    if rest[0] * top < limit:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Without any of the first ``focus`` terms no document of the bucket reaches the limit.
    focus = int(np.argmax(rest * top < max(limit, 1)))
    rows, impacts, place = bucket.entries(terms[:focus])
    n = len(bucket.norms)
    known = np.bincount(rows, own[place] * impacts.astype(float), n)
    squares = np.bincount(rows, own[place] * impacts.astype(float) ** 2, n)
    held = np.bincount(rows, minlength=n) > 0
    left = np.sqrt(np.maximum(bucket.norms ** 2 * MARGIN - squares, 0))
    fits = held & ((known + rest[focus] * left) * MARGIN >= limit)
    rows, impacts, place = bucket.entries(terms)
    inside = fits[rows]
    totals = np.zeros(n, np.int64)
    np.add.at(totals, rows[inside], own[place[inside]] * impacts[inside])
    kept = np.flatnonzero(totals >= max(limit, 1))
    return kept, totals[kept]


def _search(batches: Iterator[pa.RecordBatch], items: list[np.ndarray], weight: np.ndarray, limits: list[int],
            top: int) -> Iterator[pa.RecordBatch]:
    """The ``top`` best documents of a task for each query, ids ascending where scores are equal."""
    items = [t[np.argsort(-weight[t], kind="stable")] for t in items]
    limits, id_type = list(limits), None
    best: list[list[tuple]] = [[] for _ in items]
    for whole in batches:
        id_type = whole["id"].type
        for at in range(0, len(whole), BUCKET_ROWS):
            batch = whole.slice(at, BUCKET_ROWS)
            bucket, ids = Bucket.of(batch, len(weight)), batch["id"]
            for item, terms in enumerate(items):
                if not len(terms):
                    continue
                rows, scores = _scores(bucket, terms, weight, limits[item])
                if not len(rows):
                    continue
                if len(rows) > top:
                    rows, scores = (x[scores >= np.partition(scores, -top)[-top]] for x in (rows, scores))
                found = zip(scores.tolist(), ids.take(pa.array(rows)).to_pylist())
                best[item] = sorted([*best[item], *found], key=lambda r: (-r[0], r[1] is None, r[1]))[:top]
                if len(best[item]) == top:
                    limits[item] = max(limits[item], best[item][-1][0])
    if id_type is not None:
        rows = [(item, i, score) for item, own in enumerate(best) for score, i in own]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], id_type),
             pa.array([r[2] for r in rows], pa.int64())], ["item", "id", "score"])


def _blocks(items: DataFrame, rows: int, size: int) -> Iterator[list[tuple]]:
    """The queries in blocks of at most ``rows`` rows and about ``size`` characters."""
    block, held = [], 0
    for row in items.toLocalIterator():
        block.append(tuple(row))
        held += len(row[1] or "")
        if len(block) >= rows or held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def search_documents(items: DataFrame, docs: DataFrame, top: int = 10, item_id: str = "item_id", item_text: str = "text",
                     doc_id: str = "doc_id", doc_text: str = "text", block_items: int = 1000,
                     block_chars: int = 4_000_000) -> DataFrame:
    """The ``top`` highest-scoring documents of each query: its id, ``rank`` (from 1), the document's id and ``score``.

    Terms are runs of ASCII letters, digits and all non-ASCII characters, A-Z
    lower-cased.  A term that ``df`` of N documents hold weighs
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``; ``tf`` occurrences in a document of
    ``n`` terms count ``10^9 tf div (1000 tf + 8 m)`` with
    ``m = 10 + 90 n N div L``, L being the terms of all documents.  Equal scores
    rank by ascending id.  Only scores above 0 count.

    Null or empty texts hold no term: such documents aren't counted and such
    queries find nothing.  Repeated rows are documents or queries of their own,
    null ids rank last, empty tables give no rows and other columns are ignored.
    ``block_items`` and ``block_chars`` bound the queries searched at a time; each
    block reads the documents once.
    """
    spark = docs.sparkSession
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("id"), F.col(doc_text).alias("text"))
    own_id = items.schema[item_id].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {own_id}, rank int, id {id_type}, score long")
    for block in _blocks(items.select(item_id, item_text), block_items, block_chars):
        queries = query_block([text for _, text in block])
        counted = stored(texts.mapInArrow(
            functools.partial(_count_terms, terms=queries.terms), f"id {id_type}, size long, terms array<int>, counts array<long>"))
        n_docs, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        frequencies = np.zeros(len(queries.terms), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            frequencies[term] = n
        weight = weights(n_docs, frequencies)
        vectors = stored(counted.mapInArrow(
            functools.partial(_add_impacts, weight=weight, n_docs=n_docs, all_terms=all_terms),
            f"id {id_type}, terms array<int>, impacts array<long>, norm double"))

        def search(rows: DataFrame, limits: list[int]) -> DataFrame:
            return rows.mapInArrow(functools.partial(_search, items=queries.items, weight=weight, limits=limits, top=top),
                                   f"item int, id {id_type}, score long")

        longest = vectors.orderBy(F.desc("norm"), "id").limit(BUCKET_ROWS)
        limits = [0] * len(block)
        for row in search(longest, limits).groupBy("item").agg(F.min("score").alias("score"), F.count("*").alias("n")).collect():
            limits[row.item] = row.score if row.n == top else 0
        ordered = vectors.repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = search(ordered, limits).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(block)], f"item int, item_id {own_id}")
        result = result.unionByName(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score"))
    return result.select(F.col("item_id").alias(item_id), "rank", F.col("id").alias(doc_id), "score")
