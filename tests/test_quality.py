"""Duplicate checks, current versions, upsert and batch conflicts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reportkit.operators import quality as Q
from reportkit.operators import tables as TB

ROWS = [(1, "x"), (1, "x"), (1, "x"), (2, None), (2, None), (1, "y")]


@pytest.fixture(scope="module")
def dupes(spark):
    return spark.createDataFrame(ROWS, "a int, b string")


def test_distinct_and_surplus_rebuild_the_table(dupes):
    distinct = dupes.transform(Q.distinct_rows).collect()
    surplus = dupes.transform(Q.surplus_duplicates).collect()
    assert len(distinct) == 3
    assert Counter(map(tuple, surplus)) == Counter({(1, "x"): 2, (2, None): 1})
    assert Counter(map(tuple, distinct + surplus)) == Counter(ROWS)


def test_duplicate_rows_and_keys(dupes):
    rows = {(r.a, r.b): r.copies for r in Q.duplicate_rows(dupes).collect()}
    assert rows == {(1, "x"): 3, (2, None): 2}
    keys = {r.a: r.occurrences for r in Q.duplicate_keys(dupes, ["a"]).collect()}
    assert keys == {1: 4, 2: 2}


def test_duplicate_count_name_never_collides(spark):
    df = spark.createDataFrame([(1, 5), (1, 5)], "a int, copies int")
    out = Q.duplicate_rows(df).first()
    assert out.copies == 5 and out._copies == 2


def test_current_versions(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([(1, t1, 5, "a"), (1, t2, None, "b"), (1, t2, 3, "c"), (1, t2, 3, "c"), (2, t1, 1, "z")],
                               "id int, loaded_at timestamp, amount int, note string")
    out = {r.id: r for r in Q.current_versions(df, "id", ["loaded_at", "amount"]).collect()}
    assert (out[1].loaded_at, out[1].amount, out[1].note, out[1].versions) == (t2, 3, "c", 3)
    assert out[2].versions == 1


def test_key_conflicts_flag_ties(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([(1, 7, "C1", "a", t1), (1, 7, "C1", "b", t2), (1, 7, "C1", "b", t2),
                                (1, 8, "C1", "a", t2), (1, 8, "C1", "b", t2), (1, 9, None, "a", t1), (1, 9, None, "b", t1)],
                               "batch int, id int, co string, v string, ts timestamp")
    out = {r.id: r for r in Q.key_conflicts(df, "batch", ["id", "co"], "ts").collect()}
    assert set(out) == {7, 8}
    assert (out[7].distinct_rows, out[7].tied_latest) == (2, False)
    assert (out[8].distinct_rows, out[8].tied_latest) == (2, True)


def test_upsert_semantics(spark):
    schema = "k1 int, k2 string, v string"
    target = spark.createDataFrame([(1, "a", "old"), (2, "a", "keep"), (None, "a", "t")], schema)
    source = spark.createDataFrame([(1, "a", None), (3, "a", "new"), (None, "a", "s")], schema)
    out = Counter(map(tuple, TB.upsert(target, source, ["k1", "k2"]).collect()))
    assert out == Counter([(1, "a", None), (2, "a", "keep"), (3, "a", "new"), (None, "a", "t"), (None, "a", "s")])


def test_upsert_twice_changes_nothing(spark):
    schema = "k1 int, k2 string, v string"
    target = spark.createDataFrame([(1, "a", "old"), (2, "a", "keep")], schema)
    source = spark.createDataFrame([(1, "a", "new"), (3, "b", "ins")], schema)
    once = TB.upsert(target, source, ["k1", "k2"])
    twice = TB.upsert(once, source, ["k1", "k2"])
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_upsert_rejects_ambiguous_source(spark):
    schema = "k1 int, k2 string, v string"
    target = spark.createDataFrame([(1, "a", "old")], schema)
    source = spark.createDataFrame([(1, "a", "x"), (1, "a", "y")], schema)
    with pytest.raises(Exception, match="several source rows"):
        TB.upsert(target, source, ["k1", "k2"]).collect()


def test_latest_per_key_fails_on_tie(spark):
    t = dt.datetime(2024, 1, 1)
    batch = spark.createDataFrame([(1, "a", "x", t), (1, "a", "y", t)], "k1 int, k2 string, v string, ts timestamp")
    with pytest.raises(Exception, match="conflicting source rows"):
        TB.latest_per_key(batch, ["k1", "k2"], "ts").collect()


def test_latest_per_key_keeps_latest_and_null_keys(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    batch = spark.createDataFrame([(1, "a", "x", t1), (1, "a", "y", t2), (1, "a", "y", t2), (None, "a", "n", t1),
                                   (None, "a", "m", t1)], "k1 int, k2 string, v string, ts timestamp")
    out = sorted(TB.latest_per_key(batch, ["k1", "k2"], "ts").select("v").collect())
    assert [r.v for r in out] == ["m", "n", "y"]
