"""Find license notices by diagonal voting of word pairs.

Every pair of neighbouring words of every text is looked up among the word
pairs of known notices.  A pair at word ``p`` of a text and word ``t`` of a
notice votes for the diagonal ``p - t``: a literal copy puts all its votes on
one diagonal, and a copy with words added or left out puts them on neighbouring
ones, which are merged.  A span counts when enough of the notice stands in it.
Of notices that differ in a few words only, such as two versions of one license,
the one that fits a place best counts there.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportkit.llm import texthash as th
from reportkit.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Phrases that name a license; each must stand word for word.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Notices, by label; a span may differ from them in some words.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files to deal in the software without restriction",
    "bsd-terms": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "mit-release": "released under the mit license",
    **json.loads(resources.files("reportkit.llm").joinpath("license_notices.json").read_text(encoding="utf-8")),
}


def _pairs(texts: pa.Array) -> Iterator[tuple[th.Slice, th.Words, np.ndarray, np.ndarray]]:
    for part in th.slices(texts):
        found = th.words(part, th.ALPHANUMERIC)
        grams, at = th.row_grams(found, th.range_hashes(part.data, found.start, found.end), 2)
        yield part, found, grams.view(np.int64), at


def notice_pairs(phrases: Mapping[str, str], notices: Mapping[str, str]) -> list[tuple[int, str, bool, int, int]]:
    """(hash, label, word for word, position, pairs in all) of every word pair of the notices."""
    known = [(k, v, True) for k, v in phrases.items()] + [(k, v, False) for k, v in notices.items()]
    if not known:
        return []
    return [(int(gram), known[part.first + found.row[i]][0], known[part.first + found.row[i]][2],
             int(i - found.first[found.row[i]]), int(found.first[found.row[i] + 1] - found.first[found.row[i]] - 1))
            for part, found, grams, at in _pairs(pa.array([v for _, v, _ in known])) for gram, i in zip(grams, at)]


def alike_notices(known: list[tuple[int, str, bool, int, int]], coverage: float) -> dict[str, str]:
    """A common name for notices of which a copy of one would pass as another without holding all of it."""
    pairs: dict[str, set[int]] = {}
    for pair, label, exact, *_ in known:
        if not exact:
            pairs.setdefault(label, set()).add(pair)
    group = {label: label for label in pairs}
    for a in pairs:
        for b in pairs:
            if coverage <= len(pairs[a] & pairs[b]) / len(pairs[b]) < 1:
                group = {k: group[a] if v == group[b] else v for k, v in group.items()}
    return group


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
                  notices: Mapping[str, str] = NOTICES, coverage: float = 0.8, drift: int = 2) -> tuple[DataFrame, DataFrame]:
    """License notices in all texts, as (documents, spans).

    ``spans`` has a row per notice found: id, ``label``, ``exact`` (one of the
    ``phrases``), ``first_word``, ``last_word`` (from 0) and ``score``, the
    share of the notice's word pairs found.  ``notices`` need at least
    ``coverage`` of them, on diagonals at most ``drift`` apart.  Phrases and
    notices need two words or more.

    ``documents`` has a row per input row: id, ``n_words``, ``n_base`` (places
    with a phrase), ``first_word`` and ``last_word`` (smallest and largest start
    of those, else null), ``base_labels``, ``labels`` and ``score`` (best span,
    0 without one).  Null texts count as empty; repeated rows are all kept.
    """
    spark = df.sparkSession
    known = notice_pairs(phrases, notices)
    wanted = np.unique(np.array([k[0] for k in known], np.int64))
    marks = np.zeros(1 << 16, bool)
    marks[wanted & 0xFFFF] = True

    def scan(texts: pa.Array) -> pa.Array:
        """Word counts, and the word pairs that some notice may hold."""
        counts, sizes = np.zeros(len(texts), np.int64), np.zeros(len(texts) + 1, np.int64)
        places, hashes = [], []
        for part, found, grams, at in _pairs(texts):
            counts[part.first:part.first + part.rows] = np.diff(found.first)
            keep = np.flatnonzero(marks[grams & 0xFFFF])
            row = found.row[at[keep]]
            sizes[part.first + 1:part.first + part.rows + 1] = np.bincount(row, minlength=part.rows)
            places.append(at[keep] - found.first[row])
            hashes.append(grams[keep])
        offsets = pa.array(np.cumsum(sizes).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(v) if v else np.empty(0, np.int64), pa.int64()))
                 for v in (places, hashes)]
        return pa.StructArray.from_arrays([pa.array(counts), *lists], ["n_words", "at", "pair"])

    udf = F.arrow_udf(scan, "struct<n_words:bigint,at:array<bigint>,pair:array<bigint>>")
    rows = stored(df.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                                  udf(F.col(text_col).cast("string")).alias("_found")).select("_row", "_id", "_found.*"))
    table = spark.createDataFrame(known or [(0, "", False, 0, 1)], "pair long, label string, exact boolean, place long, pairs long")
    hits = rows.select("_row", F.explode(F.arrays_zip("at", "pair")).alias("hit")).select("_row", "hit.*")
    lines = hits.join(F.broadcast(table), "pair").groupBy("_row", "label", "exact", "pairs", (F.col("at") - F.col("place")).alias("diagonal")) \
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("places"))
    # Neighbouring diagonals join up when their words also lie within one notice's length.
    along = Window.partitionBy("_row", "label", "exact").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > drift) \
        | (F.col("first") - F.lag("last").over(along) > F.col("pairs"))
    lines = lines.withColumn("_span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
    # Each place of a notice votes once a span, so repeating a few of its words doesn't make up for the others.
    spans = lines.withColumn("place", F.explode("places")).groupBy("_row", "label", "exact", "pairs", "_span").agg(
        F.min("first").alias("first_word"), (F.max("last") + 1).alias("last_word"), F.count_distinct("place").alias("votes")) \
        .withColumn("score", F.least(F.col("votes") / F.col("pairs"), F.lit(1.0))) \
        .where(F.when(F.col("exact"), F.col("votes") == F.col("pairs")).otherwise(F.col("score") >= coverage))
    exact = F.col("exact")
    groups = alike_notices(known, coverage)
    named = spark.createDataFrame([(k, v) for k, v in groups.items()], "label string, alike string")
    # Spans of notices that are alike and overlap stand for one place; the best score there counts.
    beside = Window.partitionBy("_row", "exact", "alike").orderBy("first_word", "last_word", "label")
    reach = F.max("last_word").over(beside.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_word") > reach, F.lit(True)).cast("int")
    spans = spans.join(F.broadcast(named), "label", "left").withColumn("_begins", begins).withColumn("_place", F.sum("_begins").over(beside)) \
        .withColumn("_best", F.max("score").over(Window.partitionBy("_row", "exact", "alike", "_place"))) \
        .where(exact | (F.col("score") == F.col("_best"))).drop("alike", "_begins", "_place", "_best")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    summary = spans.groupBy("_row").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"), joined(F.when(exact, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("score").alias("score"))
    documents = rows.select("_row", "_id", "n_words").join(summary, "_row", "left").select(
        F.col("_id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
    found = spans.join(rows.select("_row", "_id"), "_row").select(
        F.col("_id").alias(id_col), "label", "exact", "first_word", "last_word", "score")
    return documents, found
