"""Calendar columns, spines and dimensions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.operators import calendar as C

EDGES = [
    # date, week of year (Mon), week of year (Sun), week of month (Mon), fiscal year/quarter/month (October start)
    ("2012-12-31", 54, 53, 6, (2013, 1, 3)),
    ("2023-01-01", 1, 1, 1, (2023, 2, 4)),
    ("2023-01-02", 2, 1, 2, (2023, 2, 4)),
    ("2024-02-29", 9, 9, 5, (2024, 2, 5)),
    ("2024-09-30", 40, 40, 6, (2024, 4, 12)),
    ("2024-10-01", 40, 40, 1, (2025, 1, 1)),
]


def test_week_and_fiscal_edges(spark):
    df = spark.createDataFrame([(e[0],) for e in EDGES], "d string").select(F.to_date("d").alias("d"))
    rows = df.select(
        "d", D.week_of_year("d", "mon").alias("wm"), D.week_of_year("d", "sun").alias("ws"),
        D.week_of_month("d", "mon").alias("wmm"), D.fiscal_year("d", 10).alias("fy"),
        D.fiscal_quarter("d", 10).alias("fq"), D.fiscal_month("d", 10).alias("fm")).orderBy("d").collect()
    for r, e in zip(rows, sorted(EDGES)):
        assert (r.wm, r.ws, r.wmm, (r.fy, r.fq, r.fm)) == e[1:], e[0]


def test_fiscal_from_parts_matches_date_rule(spark):
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("m"))
    for start in range(1, 13):
        f = D.fiscal_from_parts(F.lit(2024), F.col("m"), start)
        d = F.make_date(F.lit(2024), F.col("m"), F.lit(15))
        bad = months.where((f["fiscal_year"] != D.fiscal_year(d, start)) | (f["fiscal_month"] != D.fiscal_month(d, start))
                           | (f["fiscal_quarter"] != D.fiscal_quarter(d, start)))
        assert bad.count() == 0, start


def test_fiscal_from_parts_null_month(spark):
    df = spark.createDataFrame([(2024, None), (None, 11)], "y int, m int")
    f = D.fiscal_from_parts("y", "m", 10)
    rows = df.select(f["fiscal_year"].alias("fy"), f["fiscal_month"].alias("fm")).collect()
    assert [(r.fy, r.fm) for r in rows] == [(None, None), (None, 2)]


def test_spine_has_no_gaps_and_both_ends(spark):
    spine = C.date_spine(spark, "2024-02-27", "2024-03-02")
    days = [r.date for r in spine.orderBy("date").collect()]
    assert days == [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(5)]
    assert C.date_spine(spark, "2024-01-01", "2024-01-01").count() == 1


def test_reversed_bounds_raise(spark):
    with pytest.raises(Exception, match="reversed date bounds"):
        C.date_spine(spark, "2024-02-01", "2024-01-01").collect()


def test_fixed_dimension_size_and_columns(spark):
    dim = C.dim_date_fixed(spark)
    assert dim.columns == C.FIXED_COLUMNS
    assert dim.count() == 14975


def test_calendar_columns_agree_with_python(spark):
    dim = C.dim_date_fixed(spark, "2023-12-25", "2024-01-10").collect()
    for r in dim:
        d = r.date
        assert r.date_key == int(d.strftime("%Y%m%d"))
        assert r.month_name == d.strftime("%B") and r.day_abbr == d.strftime("%a")
        assert r.day_of_week == (d.isoweekday() % 7) + 1  # 1 = Sunday


def test_padded_labels(spark):
    dim = C.dim_date_fixed(spark, "2024-05-01", "2024-05-01", pad=True).first()
    assert dim.month_name == "May       " and dim.month_abbr == "May"


def test_key_roundtrip_invalid_keys(spark):
    df = spark.createDataFrame([(20240229,), (20230229,), (2024013,), (20241301,)], "k int")
    out = [r.d for r in df.select(D.key_to_date("k").alias("d")).collect()]
    assert out == [dt.date(2024, 2, 29), None, None, None]


def test_dim_from_fact_range(spark):
    fact = spark.createDataFrame([(dt.date(2024, 1, 30),), (None,), (dt.date(2024, 2, 2),)], "d date")
    dim = C.dim_date_compact(fact, "d")
    assert dim.count() == 4 and dim.columns == C.COMPACT_COLUMNS


def test_full_dimension_offsets(spark):
    dim = C.dim_date_full(spark, 2024, 2024, dt.date(2024, 5, 15))
    r = dim.where(F.col("date") == "2024-01-31").first()
    assert (r.day_offset, r.month_offset, r.quarter_offset, r.year_offset) == (-105, -4, -1, 0)
    assert r.start_of_quarter == dt.date(2024, 1, 1) and r.end_of_quarter == dt.date(2024, 3, 31)
    assert dim.columns == C.FULL_COLUMNS and dim.count() == 366


def test_spine_from_text_dates_parses_before_min_max(spark):
    # As text, "2024-10-01" < "2024-9-30"; parsed first, the range is 30 September to 1 October.
    fact = spark.createDataFrame([("2024-10-01",), ("2024-09-30",), ("junk",)], "d string")
    days = [r.date for r in C.date_spine_from_fact(fact, "d", kind="text").orderBy("date").collect()]
    assert days == [dt.date(2024, 9, 30), dt.date(2024, 10, 1)]
