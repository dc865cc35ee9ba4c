"""Smaller operators: calendar joins, bounds, recodes, string lists, sorting, history, JSON."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from reportkit.operators import calendar as C
from reportkit.operators import measures as M
from reportkit.operators import shape as SH
from reportkit.operators import summaries as S
from reportkit.session import run_folder
from reportkit.sources import files as FS


def test_join_calendar_and_bounds(spark):
    fact = spark.createDataFrame([(dt.date(2024, 1, 2), 5), (dt.date(2030, 1, 1), 7), (None, 1)], "date date, v int")
    cal = C.dim_date_compact(spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 5),)], "date date"), "date")
    joined = C.join_calendar(fact, cal, "date")
    assert joined.count() == 3 and joined.where(F.col("year").isNull()).count() == 2
    bounds = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 12, 31))], "lo date, hi date")
    assert [r.v for r in C.within_bounds(fact, "date", bounds).collect()] == [5]


def test_recode_values_and_string_agg(spark):
    df = spark.createDataFrame([(1, "A"), (1, "I"), (1, "A"), (2, None), (3, "x")], "id int, s string")
    out = [r.l for r in df.select(SH.recode_values("s", {"A": "Active", "I": "Inactive"}).alias("l")).collect()]
    assert out == ["Active", "Inactive", "Active", None, "x"]
    lists = {r.id: (r.s_list, r["count"]) for r in S.string_agg(df, "s", ",", ["id"]).collect()}
    assert lists == {1: ("A,I", 2), 2: (None, 0), 3: ("x", 1)}


def test_sort_rows_nulls_last(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "x int")
    assert [r.x for r in SH.sort_rows(df, [F.col("x").desc_nulls_last()]).collect()] == [2, 1, None]


def test_append_history(spark):
    schema = "t string, k int"
    cur = spark.createDataFrame([("Return", 1), ("Retail", 2), (None, 3)], schema)
    hist = spark.createDataFrame([("Retail", 5), ("Retail", None), ("Online", 6), ("Return", 7)], schema)
    skip = spark.createDataFrame([(6,), (None,)], "k int")
    out = sorted((r.t, r.k) for r in SH.append_history(cur, hist, {"t": ["Return"]}, skip, "k").collect())
    assert out == [("Retail", 2), ("Retail", 5)]


def test_moving_average_in_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), Decimal(40)), (dt.date(2024, 1, 31), Decimal(360)),
                                (dt.date(2023, 12, 31), Decimal(30))], "date date, v decimal(18,2)")
    out = {r.month_start: r.avg_daily_sales for r in M.moving_average(df, "date", "v", days=90).collect()}
    assert abs(out[dt.date(2024, 1, 1)] - 143.333333) < 1e-6


def test_read_json_multiline(spark):
    folder = run_folder(spark, "test_json")
    path = folder[len("file:"):] if folder.startswith("file:") else folder
    import os
    os.makedirs(path)
    with open(os.path.join(path, "a.json"), "w") as fh:
        fh.write(json.dumps([{"a": 1}, {"a": 2}], indent=1))
    df = FS.read_json(spark, folder, multiline=True, schema="a long")
    assert sorted(r.a for r in df.collect()) == [1, 2]


def test_small_calendar_and_table_helpers(spark):
    from reportkit.sources.tables import inline_table, scan_table
    from reportkit.operators import tables as TB
    df = inline_table(spark, [(dt.date(2024, 2, 29), 2024, 2)], "d date, y int, m int")
    out = C.add_month_start(C.add_date_key(df, "d"), "date_key").select(
        "date_key", "month_start_key", C.month_start_from_parts("y", "m").alias("ms")).first()
    assert (out.date_key, out.month_start_key, out.ms) == (20240229, 20240201, dt.date(2024, 2, 1))
    years = C.date_spine_years(spark, 2023, 2024)
    assert years.count() == 731
    lenient = SH.try_cast_columns(spark.createDataFrame([(" 7 ",), ("x",)], "t string"), {"t": "double"}, suffix="_n")
    assert [r.t_n for r in lenient.collect()] == [7.0, None]
    name = "helper_view_t"
    df.createOrReplaceTempView(name)
    assert scan_table(spark, name, ["y"]).columns == ["y"] and TB.relation_kind(spark, name) == "view"
    spark.catalog.dropTempView(name)
    assert TB.relation_kind(spark, name) is None


def test_fiscal_ytd_daily_agrees_with_monthly_at_month_ends(spark):
    rows = [(dt.date(2023, 9, 30), 10), (dt.date(2023, 10, 1), 20), (dt.date(2023, 12, 31), 30),
            (dt.date(2024, 1, 31), 360), (dt.date(2024, 6, 15), 5), (dt.date(2024, 6, 16), 7)]
    df = spark.createDataFrame(rows, "date date, v int").withColumn("v", F.col("v").cast("decimal(18,2)"))
    daily = {r.date: r.fiscal_ytd for r in M.fiscal_year_to_date_daily(df, "date", "v", "09-30").collect()}
    monthly = {r.month_start: r.fiscal_ytd for r in M.to_date(df, "date", "v").collect()}
    assert daily[dt.date(2024, 1, 31)] == monthly[dt.date(2024, 1, 1)] == Decimal("410.00")
    mid = {r.date: r.fiscal_ytd for r in M.fiscal_year_to_date_daily(df, "date", "v", "06-15").collect()}
    assert mid[dt.date(2024, 6, 15)] == Decimal("425.00") and mid[dt.date(2024, 6, 16)] == Decimal("7.00")


def test_filtered_total_keeps_other_groupings(spark):
    df = spark.createDataFrame([("2024-01-05", "Online", "S1", 10), ("2024-01-06", "Retail", "S1", 5),
                                ("2024-01-07", "Online", "S2", 3)], "d string, t string, s string, v int").select(
        F.to_date("d").alias("date"), "t", "s", F.col("v").cast("decimal(18,2)").alias("v"))
    out = {(r.t, r.s): r.online_sales for r in M.filtered_total(df, "date", "v", "t", "Online", ["t", "s"]).collect()}
    assert out == {("Online", "S1"): Decimal("10.00"), ("Retail", "S1"): Decimal("10.00"),
                   ("Online", "S2"): Decimal("3.00")}


def test_checked_small_side_over_the_limit_joins_normally(spark):
    from reportkit.operators.periods import checked_small_side
    rows = spark.range(0, 50).select((F.col("id") % 5).alias("g"), F.col("id").alias("v"))
    stats = rows.groupBy("g").agg(F.max("v").alias("top"))
    small = rows.join(checked_small_side(stats), "g")
    large = rows.join(checked_small_side(stats, max_rows=0), "g")
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_xml_records_include_hidden_files_but_not_subfolders(spark):
    import os
    folder = run_folder(spark, "test_xml")
    path = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(os.path.join(path, "sub"))
    # Made-up vendor exports for the test.
    docs = {"v1.xml": '<?xml version="1.0"?><data><VENDOR><ID>1</ID><NAME>A &amp; B</NAME>'
                      '<C><NAME>inner</NAME></C></VENDOR><VENDOR><ID>2</ID></VENDOR></data>',
            "_v2.xml": "<data><VENDOR><ID>3</ID><NAME> spaced </NAME></VENDOR></data>",
            "v3.txt": "<data><VENDOR><ID>9</ID></VENDOR></data>",
            "sub/v4.xml": "<data><VENDOR><ID>8</ID></VENDOR></data>"}
    for name, text in docs.items():
        with open(os.path.join(path, name), "w") as fh:
            fh.write(text)
    out = FS.read_xml_records(spark, folder, "VENDOR", "ID bigint, NAME string")
    got = sorted((r.ID, r.NAME, r.file_name) for r in out.collect())
    assert got == [(1, "A & B", "v1.xml"), (2, None, "v1.xml"), (3, " spaced ", "_v2.xml")]
