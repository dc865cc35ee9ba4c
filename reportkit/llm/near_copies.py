"""Near-duplicate documents from bottom-k sketches of one hash function.

1. Each text becomes its set of distinct five-word shingles, hashed once.  Texts
   with the same set are one class from here on.
2. The smallest hashes of a set are its sketch, ``RETAINED`` or more.  Inverted
   lists hold the classes by runs of neighbouring retained values.  How many are
   retained and how long runs are follows from the likeness asked for: sets that
   fit into their sketches always share a run, others but for odds of ``MISSED``.
3. Each list links its classes to its smallest one.  Classes connected that way
   form a family, and no similar pair lies across families.
4. Inside a family all classes meet, in blocks of bounded size.  The sketch of
   the union estimates the similarity; pairs that may pass, and are not connected
   yet, are verified on their full sets.  Only links that connect something come
   back, at most one per class and block, so no list of pairs is ever written.
5. The verified links give the groups.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportkit.llm import texthash as th
from reportkit.llm.components import components
from reportkit.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
RETAINED = 32
RUN = 3
MISSED = 1e-6
ESTIMATE = 64
BLOCK = 1000


def sketch_plan(percent: int) -> tuple[int, list[set[int]]]:
    """How many values to retain, and the lengths of runs to list for sets of 0, 1, ... values; the last entry is for all larger ones."""
    alike = percent / 100
    for run in range(RUN, 0, -1):
        # Chances that no run is complete yet and the last 0, 1, ... values are shared.
        open_runs, retained = np.eye(1, run)[0], 0
        while open_runs.sum() > MISSED:
            open_runs = np.concatenate([[open_runs.sum() * (1 - alike)], open_runs[:-1] * alike])
            retained += 1
        if retained <= 1.5 * RETAINED:
            break
    retained = max(retained, RETAINED)
    lengths = []
    for size in range(retained + 1):
        found = set()
        for union in range(size, min(100 * size // percent, retained + 1) + 1):
            apart = (100 - percent) * union // 100
            # Values that only one set has cut the shared ones into at most ``apart + 1`` runs; equal sets are one class.
            if union > retained:
                found.add(run)
            elif apart:
                found.add(min(run, -(-(union - apart) // (apart + 1))))
        lengths.append(found - {0})
    return retained, [*lengths, {run}]


def shingle_sets(part: th.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin (rows + 1 entries).

    A text with fewer words than a shingle has one, its whole sequence of words.
    """
    found = th.words(part)
    hashes = th.range_hashes(part.data, found.start, found.end)
    grams, rows = [], []
    counts = np.diff(found.first)
    for k in range(1, SHINGLE_WORDS + 1):
        values, at = th.row_grams(found, hashes, k)
        row = found.row[at]
        keep = slice(None) if k == SHINGLE_WORDS else counts[row] == k
        grams.append(values[keep])
        rows.append(row[keep])
    gram, row = np.concatenate(grams), np.concatenate(rows)
    order = np.lexsort((gram, row))
    gram, row = gram[order], row[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
    return gram[new], np.searchsorted(row[new], np.arange(part.rows + 1))


def _sketches(texts: pa.Array, retained: int, lengths: list[set[int]]) -> pa.Array:
    """Size and 128-bit key of each text's shingle set, and its runs of retained values, see :func:`sketch_plan`."""
    listed = {n: np.array([n in found for found in lengths]) for n in sorted(set().union(*lengths))}
    sizes, one, two, runs, run_sizes = [], [], [], [], []
    for part in th.slices(texts):
        values, bounds = shingle_sets(part)
        size = np.diff(bounds)
        row = np.repeat(np.arange(part.rows), size)
        for total, salt in ((one, 1), (two, 2)):
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(th.mix(values + np.uint64(salt)), out=sums[1:])
            total.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
        place = np.arange(len(values)) - bounds[row]
        found, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for n, wanted in listed.items():
            starts = np.flatnonzero((place + n <= np.minimum(size, retained)[row]) & wanted[np.minimum(size, retained + 1)][row])
            if len(starts):
                found.append(th.rolling(values, n)[starts].view(np.int64))
                owners.append(row[starts])
        owner = np.concatenate(owners)
        runs.append(np.concatenate(found)[np.argsort(owner, kind="stable")])
        run_sizes.append(np.bincount(owner, minlength=part.rows))
        sizes.append(size)
    flat = [np.concatenate([np.empty(0, np.int64), *v]).astype(np.int64) for v in (sizes, one, two, runs, run_sizes)]
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(flat[4])]).astype(np.int32)), pa.array(flat[3]))
    return pa.StructArray.from_arrays([*map(pa.array, flat[:3]), lists], ["n", "one", "two", "runs"])


def _full_sets(texts: pa.Array) -> pa.Array:
    return pa.array([values[a:b].tobytes() for part in th.slices(texts) for values, bounds in [shingle_sets(part)]
                     for a, b in zip(bounds, bounds[1:])], pa.binary())


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets (ascending hashes) that are at least ``percent`` alike, as few as connect them all."""
    sizes = np.array([len(s) for s in sets])
    far = np.uint64(0xFFFFFFFFFFFFFFFF)
    sketch = np.full((len(sets), ESTIMATE), far)
    for i, values in enumerate(sets):
        sketch[i, :min(ESTIMATE, len(values))] = values[:ESTIMATE]
    group, found = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        low, high = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        rest = rest[100 * low >= percent * high]
        if not len(rest):
            continue
        # Of the smallest values of both sketches together, how many stand in both?
        both = np.sort(np.concatenate([sketch[rest], np.broadcast_to(sketch[i], (len(rest), ESTIMATE))], 1), 1)
        twice = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != far)
        distinct = np.cumsum(np.concatenate([np.ones((len(rest), 1), int), ~twice & (both[:, 1:] != far)], 1), 1)
        seen = np.minimum(distinct[:, -1], ESTIMATE)
        shared = (twice & (distinct[:, 1:] <= ESTIMATE)).sum(1)
        # Five standard deviations below what is asked for.
        limit = percent / 100 - 5 * np.sqrt(percent / 100 * (1 - percent / 100) / ESTIMATE)
        for j in rest[shared >= limit * seen]:
            if group[i] != group[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    found.append((i, int(j)))
                    group[group == group[j]] = group[i]
    return found


def near_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets that are at least ``percent`` alike (Jaccard).

    Returns a row per input row: id, ``n_shingles``, ``component_id`` (the
    smallest id that can be reached over links, its own included) and ``kept``
    (the id is that smallest one).  Words are compared with A-Z in lower case.
    Texts without words, null ones included, are linked with nothing.  Ids are
    whole numbers; rows with the same id count as one document, and rows
    without an id keep a null ``component_id`` and are ``kept``.  An empty table
    gives no rows; other columns are ignored.
    """
    retained, lengths = sketch_plan(percent)

    def sketches(texts: pa.Array) -> pa.Array:
        return _sketches(texts, retained, lengths)

    scan = F.arrow_udf(sketches, "struct<n:bigint,one:bigint,two:bigint,runs:array<bigint>>")
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(docs.select("id", scan("text").alias("set")).select("id", "set.*"))
    filled = rows.where("n > 0 and id is not null")
    classes = stored(filled.groupBy("one", "two").agg(F.min("id").alias("class"), F.min_by("runs", "id").alias("runs")))
    postings = classes.select("class", F.explode("runs").alias("run"))
    first = postings.groupBy("run").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first != last")
    family = stored(components(postings.join(first, "run").select(F.col("class").alias("a"), F.col("first").alias("b"))))
    blocks = family.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = family.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    full = F.arrow_udf(_full_sets, "binary")
    # Members grow with the documents, so they are never sent to every task.
    sets = docs.join(members.withColumnRenamed("node", "id").hint("merge"), "id").select("component", "blocks", "own", "id", full("text").alias("set"))
    # Every two blocks of a family meet once.
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "id", "set")

    def verify(table: pa.Table) -> pa.Table:
        ids = table["id"].to_pylist()
        found = links([np.frombuffer(s, np.uint64) for s in table["set"].to_pylist()], percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()), "b": pa.array([ids[j] for _, j in found], pa.int64())})

    verified = met.groupBy("component", "x", "y").applyInArrow(verify, "a long, b long")
    groups = components(verified)
    named = classes.join(groups.withColumnRenamed("node", "class"), "class", "left") \
        .select("one", "two", F.coalesce("component", "class").alias("component_id"))
    grouped = filled.select("id", "n", "one", "two").join(named, ["one", "two"]).select("id", "n", "component_id")
    alone = rows.where("n = 0 or id is null").select("id", "n", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
