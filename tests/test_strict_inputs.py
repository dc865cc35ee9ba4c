"""Texts, file names and report dates that are easily taken for something else."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reportkit.functions.jsontext import parse_json_strict
from reportkit.operators import measures
from reportkit.sources import files


def test_only_one_whole_json_value_parses(spark):
    # Made up for the test: trailing text that closes the brackets of a wrapper.
    texts = ['{"a":1}', '{"a":1}] junk', '{"a":1}} junk', '{"a":1} {"a":2}', "[1,2]", '1,"x":2', ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = {r.i for r in df.where(parse_json_strict("t").isNotNull()).collect()}
    assert good == {0, 4}


def test_arrays_of_other_values_are_not_documents(spark):
    rows = [("a", b'[{"order_no":"x"}]'), ("b", b"[1,2]"), ("c", b"[]"), ("d", b'[{"order_no":"y"},3]')]
    records, rest = files.json_documents(spark.createDataFrame(rows, "file_name string, content binary"))
    assert [(r.file_name, r.order_no) for r in records.collect()] == [("a", "x")]
    assert {r.file_name for r in rest.collect()} == {"b", "d"}


def test_fields_keep_to_their_json_type(spark):
    # Made up for the test: values that a cast would bend into the field's type.
    lines = ['{"account_id":7}', '{"account_id":"7"}', '{"account_id":true}', '{"account_id":7.9}', '{"account_id":7.0}',
             '{"amount":true}', '{"amount":"1.50"}', '{"amount":2}', '{"order_date":"2024-01-02"}',
             '{"order_date":"2024-01-02Tjunk"}', '{"order_date":"2024-01"}', '{"order_date":null}']
    good, bad = files.parse_json_lines(spark.createDataFrame([(t,) for t in lines], "t string"), "t", files.ORDER_FIELDS, keep=("t",))
    assert {r.raw_text for r in bad.collect()} == {lines[i] for i in (2, 3, 5, 9, 10)}
    assert {r.account_id for r in good.collect()} == {7, None}


def test_newest_file_may_have_pattern_characters_in_its_name(spark, tmp_path):
    (tmp_path / "orders_[1]{x}.json").write_text('{"order_no":"x"}\n')
    assert [r.order_no for r in files.read_latest_file(spark, str(tmp_path)).collect()] == ["x"]


def test_repeated_report_dates_keep_their_own_sum(spark):
    day = dt.date(2024, 5, 1)
    fact = spark.createDataFrame([(dt.date(2024, 4, 1), 5)], "d date, v int").withColumn("v", F.col("v").cast("decimal(18,2)"))
    out = measures.trailing_before(fact, "d", "v", spark.createDataFrame([(day,), (day,)], "at date"), "at").collect()
    assert [int(r.sales) for r in out] == [5, 5]
