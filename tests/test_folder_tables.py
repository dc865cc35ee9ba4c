"""Tables stored as folders of part files, and edge cases of readings and numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from reportkit.functions.numbers import lenient_number
from reportkit.operators.summaries import capability_summary, sigma_filter
from reportkit.plans import streams
from reportkit.streaming.ingest import ingest_landing


def test_streams_read_every_part_file(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/revenue_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "revenue_lines.parquet"))
    assert streams.sales_lines_stream_load(spark, str(tmp_path)).count() == lines.count()
    by_month = [sorted(map(tuple, streams.streaming_monthly_sales(spark, folder).collect())) for folder in (sf0001, str(tmp_path))]
    assert by_month[0] and by_month[0] == by_month[1]


def test_equal_readings_all_lie_within_the_band(spark):
    rows = spark.createDataFrame([("a", 0.1, 0.0, 1.0)] * 3, "line string, value double, lsl double, usl double")
    assert sigma_filter(rows, "value", ["line"]).count() == 3
    assert abs(capability_summary(rows, "value", "lsl", "usl", ["line"]).first()["within_sd"]) < 1e-12


def test_a_number_followed_by_a_line_break_is_not_plain(spark):
    rows = spark.createDataFrame([("12\n",), ("12",)], "t string")
    assert [r[0] for r in rows.select(lenient_number(F.col("t"))).collect()] == [None, 12.0]


def test_landing_folder_without_bad_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "orders.json").write_text('{"order_no": "A1"}\n')
    loads = ingest_landing(spark, str(tmp_path / "in"), {"order_no": "string"}, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "c"), 20240101)
    assert [tuple(r) for r in loads.collect()] == [(20240101, 1)]
