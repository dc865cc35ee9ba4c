"""Batch merges and appends that survive reruns, staged rewrites and catalog changes."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reportkit.operators import tables as TB
from reportkit.session import run_folder

SCHEMA = "k1 int, k2 string, v string"


def test_merge_batches_resumes_after_last_batch(spark):
    folder = run_folder(spark, "test_merge")
    target = spark.createDataFrame([(1, "a", "t1"), (2, "a", "t2")], SCHEMA)
    b1 = spark.createDataFrame([(1, "a", "b1")], SCHEMA)
    b2 = spark.createDataFrame([(3, "a", "b2")], SCHEMA)
    first = TB.merge_batches(spark, target, [(1, b1)], ["k1", "k2"], folder)
    assert Counter(map(tuple, first.collect())) == Counter([(1, "a", "b1"), (2, "a", "t2")])
    # A rerun with both batches skips batch 1 and starts from its persisted version.
    poisoned = spark.createDataFrame([(1, "a", "must not be applied")], SCHEMA)
    final = TB.merge_batches(spark, target, [(1, poisoned), (2, b2)], ["k1", "k2"], folder)
    assert Counter(map(tuple, final.collect())) == Counter([(1, "a", "b1"), (2, "a", "t2"), (3, "a", "b2")])


def test_failed_batch_keeps_previous_version(spark):
    folder = run_folder(spark, "test_merge_fail")
    target = spark.createDataFrame([(1, "a", "t1")], SCHEMA)
    bad = spark.createDataFrame([(1, "a", "x"), (1, "a", "y")], SCHEMA)
    with pytest.raises(Exception):
        TB.merge_batches(spark, target, [(1, bad)], ["k1", "k2"], folder)
    assert [e["step"] for e in TB.read_progress(spark, f"{folder}/_progress")] == [-1]
    out = TB.merge_batches(spark, target, [], ["k1", "k2"], folder)
    assert [tuple(r) for r in out.collect()] == [(1, "a", "t1")]


def test_merge_rewrites_only_files_holding_batch_keys(spark):
    folder = run_folder(spark, "test_merge_files")
    target = spark.createDataFrame([(i, "a", f"t{i}") for i in range(6)], SCHEMA).repartition(6, "k1")
    batch = spark.createDataFrame([(0, "a", "new"), (9, "z", "ins")], SCHEMA)
    out = TB.merge_batches(spark, target, [(1, batch)], ["k1", "k2"], folder, prune_from_files=1)
    log = TB.read_progress(spark, f"{folder}/_progress")
    base_files, v1_files = set(log[0]["files"]), set(log[1]["files"])
    kept = base_files & v1_files
    # Only the one file holding key 0 is rewritten; every other file is carried forward.
    assert len(base_files) >= 2 and len(kept) == len(base_files) - 1
    got = {(r.k1, r.k2): r.v for r in out.collect()}
    assert got == {**{(i, "a"): f"t{i}" for i in range(1, 6)}, (0, "a"): "new", (9, "z"): "ins"}


def test_append_batches_exactly_once(spark):
    folder = run_folder(spark, "test_append")
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "batch_id int, v string")
    batches = [(b, rows.where(F.col("batch_id") == b)) for b in (1, 2)]
    TB.append_batches(spark, batches[:1], folder, "batch_id")
    out = TB.append_batches(spark, batches, folder, "batch_id")
    out = TB.append_batches(spark, batches, folder, "batch_id")
    assert Counter((r.batch_id, r.v) for r in out.collect()) == Counter([(1, "x"), (1, "x"), (2, "y")])


def test_rewrite_truncate_alter_and_views(spark):
    run = run_folder(spark, "test_catalog")
    name = f"t_{uuid.uuid4().hex[:8]}"
    TB.save_table(spark.createDataFrame([(20240131, 1), (None, 2)], "k int, x int"), name, f"{run}/v0")
    upd = TB.update_columns(spark, name, {"m": F.col("k") - F.col("k") % 100 + 1}, f"{run}/v1")
    assert sorted((r.k, r.m) for r in upd.collect() if r.k) == [(20240131, 20240101)]
    assert upd.where(F.col("k").isNull()).first().m is None
    added = TB.add_columns(spark, name, {"note": "string"})
    assert added.columns == ["k", "x", "m", "note"] and added.where(F.col("note").isNotNull()).count() == 0
    view = f"v_{uuid.uuid4().hex[:8]}"
    TB.publish_view(spark, view, f"SELECT k FROM {name}")
    assert TB.publish_view(spark, view, f"SELECT x FROM {name}").columns == ["x"]
    empty = TB.truncate_table(spark, name, staging=f"{run}/empty")
    assert empty.count() == 0 and empty.columns == ["k", "x", "m", "note"]
    TB.append_table(spark.createDataFrame([(1, 2, 3, "n")], "k int, x int, m int, note string"), name)
    assert spark.table(name).count() == 1
    assert TB.drop_relation(spark, view, "view") == (True, False)
    assert TB.drop_relation(spark, name, "table") == (True, False)
    assert TB.drop_relation(spark, name, "table") == (False, False)


def test_staged_view_is_dropped(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "a int")
    out = TB.staged_view(spark, df, "stage_tmp_view", "SELECT a, COUNT(*) AS n FROM stage_tmp_view GROUP BY a")
    assert not spark.catalog.tableExists("stage_tmp_view")
    assert sorted((r.a, r.n) for r in out.collect()) == [(1, 2), (2, 1)]
