"""Projections, recodes, lenient casts and text functions."""

from __future__ import annotations

from reportkit.functions.numbers import lenient_number
from reportkit.operators import shape as SH


def test_collapse_other(spark):
    df = spark.createDataFrame([("a",), ("b",), ("",), (None,)], "c string")
    assert [r.g for r in df.select(SH.collapse_other("c", ["a"]).alias("g")).collect()] == ["a", "Other", "", "Other"]


def test_lenient_number(spark):
    df = spark.createDataFrame([(" 1.5 ",), ("NULL",), ("",), ("1,000",), ("n/a",), ("-2e3",), ("NaN",), (None,)], "t string")
    out = [r.x for r in df.select(lenient_number("t").alias("x")).collect()]
    assert out == [1.5, None, None, None, None, -2000.0, None, None]


def test_lenient_decimal(spark):
    df = spark.createDataFrame([(" 2500.5 ",), ("1,000",)], "t string")
    out = [r.x for r in df.select(lenient_number("t", "decimal(18,2)").alias("x")).collect()]
    assert [str(x) if x is not None else None for x in out] == ["2500.50", None]


def test_recode_passes_unmapped_and_null(spark):
    df = spark.createDataFrame([("N",), ("ZZ",), (None,)], "r string")
    m = spark.createDataFrame([("N", "North"), ("N", "North")], "code string, label string")
    assert sorted(str(r.r) for r in SH.recode(df, "r", m).collect()) == ["None", "North", "ZZ"]
    named = SH.recode(df, "r", m, name="label_of_r")
    assert named.columns == ["r", "label_of_r"] and named.count() == 3


def test_combine_text(spark):
    df = spark.createDataFrame([("p", "e"), (None, "e"), (None, None), ("", "e")], "p string, e string")
    out = [r.c for r in df.select(SH.combine_text(["p", "e"], " | ").alias("c")).collect()]
    assert out == ["p | e", "e", "", " | e"]


def test_split_literal_dot(spark):
    df = spark.createDataFrame([("a.json.part",), ("noext",), ("x..y",), ("t.",)], "n string")
    out = [r.p for r in df.select(SH.split_literal("n", ".").alias("p")).collect()]
    assert out == [["a", "json", "part"], ["noext"], ["x", "", "y"], ["t", ""]]


def test_position_selection(spark):
    df = spark.createDataFrame([(1, "a", "b")], "x int, y string, z string")
    assert SH.select_by_position(df, 2).columns == ["z"]
    assert SH.copy_by_position(df, 1, "t").first().t == "a"
    try:
        SH.select_by_position(df, 3)
        raise AssertionError("expected an error")
    except IndexError:
        pass


def test_exclude_values_drops_null(spark):
    df = spark.createDataFrame([("Return",), ("Retail",), (None,), (" Return",)], "t string")
    assert sorted(r.t for r in SH.exclude_values(df, "t", ["Return"]).collect()) == [" Return", "Retail"]


def test_conform(spark):
    from pyspark.sql import types as T
    target = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                           T.StructField("extra", T.StringType()), T.StructField("loaded", T.TimestampType())])
    src = spark.createDataFrame([(1, "x", "junk")], "k int, v string, other string")
    out = SH.conform(src, target, audit_col="loaded")
    r = out.first()
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in target]
    assert (r.k, r.v, r.extra) == (1, "x", None) and r.loaded is not None
