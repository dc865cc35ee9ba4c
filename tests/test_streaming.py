"""Streaming loads and aggregates: every row exactly once across stops and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import types as T

from reportkit.streaming import reports as ST
from reportkit.session import run_folder
from reportkit.sources.files import ORDER_FIELDS
from reportkit.streaming.ingest import ingest_landing

LINES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("order_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("loaded_at", T.TimestampType()),
])


def _local(uri: str) -> str:
    return "/" + uri[len("file:"):].lstrip("/") if uri.startswith("file:") else uri


def _write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_stream_load_restart_exactly_once(spark):
    run = run_folder(spark, "test_stream_load")
    src = f"{run}/landing"
    t = dt.datetime(2024, 3, 1)
    first = [(1, dt.date(2024, 1, 5), Decimal("10.00"), t), (1, dt.date(2024, 1, 5), Decimal("10.00"), t),
             (2, None, Decimal("5.00"), t)]
    late = [(3, dt.date(2023, 6, 1), Decimal("7.00"), t)]
    _write_batch(spark, src, "b1", first)
    out1 = ST.stream_sales_lines(spark, f"{src}/*", "*.parquet", f"{run}/table", f"{run}/ckpt", LINES)
    assert out1.count() == 3
    _write_batch(spark, src, "b2", late)
    out2 = ST.stream_sales_lines(spark, f"{src}/*", "*.parquet", f"{run}/table", f"{run}/ckpt", LINES)
    got = Counter((r.line_id, r.order_month) for r in out2.collect())
    assert got == Counter({(1, dt.date(2024, 1, 1)): 2, (2, None): 1, (3, dt.date(2023, 6, 1)): 1})


def test_streaming_aggregates_update_late_rows(spark):
    run = run_folder(spark, "test_stream_agg")
    src = f"{run}/landing"
    t1, t2 = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    _write_batch(spark, src, "b1", [(1, dt.date(2024, 1, 5), Decimal("10.00"), t1), (2, dt.date(2024, 2, 1), None, t1)])
    ST.stream_monthly_sales(spark, f"{src}/*", "*.parquet", f"{run}/monthly", LINES)
    _write_batch(spark, src, "b2", [(3, dt.date(2024, 1, 9), Decimal("5.50"), t2), (1, dt.date(2024, 1, 5), Decimal("12.00"), t2)])
    out = ST.stream_monthly_sales(spark, f"{src}/*", "*.parquet", f"{run}/monthly", LINES)
    got = {r.month_start: (r.sales, r.lines, r.last_loaded_at) for r in out.collect()}
    assert got == {dt.date(2024, 1, 1): (Decimal("27.50"), 3, t2), dt.date(2024, 2, 1): (None, 1, t1)}
    cur = ST.stream_current_lines(spark, f"{src}/*", "*.parquet", f"{run}/current", LINES)
    assert {r.line_id: r.amount for r in cur.collect()} == {1: Decimal("12.00"), 2: None, 3: Decimal("5.50")}


def test_landing_ingest_loads_each_file_once(spark):
    run = run_folder(spark, "test_landing")
    folder = _local(f"{run}/orders")
    os.makedirs(os.path.join(folder, "archive"))
    # Made-up order files for the test, including a cut-off line and a bad amount.
    rec = {"order_no": "A1", "account_id": 7, "order_date": "2024-01-02", "amount": "12.50", "currency": "USD",
           "channel": "Online", "coupon": {"code": "X"}}
    with open(os.path.join(folder, "orders_1.json"), "w") as fh:
        fh.write(json.dumps(rec) + "\n\n" + '{"order_no":"A2","amount":"abc"}\n' + '{"order_no":"A3","acc')
    with open(os.path.join(folder, "orders_2.json"), "w") as fh:
        fh.write("[\n" + json.dumps({"order_no": "B1", "amount": 3}) + ",\n" + json.dumps({"order_no": "B2"}) + "\n]")
    with open(os.path.join(folder, "_tmp_orders_3.json"), "w") as fh:
        fh.write(json.dumps({"order_no": "C1"}))
    with open(os.path.join(folder, "archive", "orders_4.json"), "w") as fh:
        fh.write(json.dumps({"order_no": "D1"}))
    out_dir, bad_dir, ckpt = f"{run}/out", f"{run}/bad", f"{run}/ckpt"
    ingest_landing(spark, folder, ORDER_FIELDS, out_dir, bad_dir, ckpt, load_date=20250101)
    with open(os.path.join(folder, "orders_5.json"), "w") as fh:
        fh.write(json.dumps({"order_no": "E1", "order_date": "2025-01-02"}))
    report = ingest_landing(spark, folder, ORDER_FIELDS, out_dir, bad_dir, ckpt, load_date=20250102)
    rows = spark.read.parquet(out_dir).collect()
    assert Counter(r.order_no for r in rows) == Counter(["A1", "B1", "B2", "E1"])
    a1 = next(r for r in rows if r.order_no == "A1")
    assert (a1.amount, a1.account_id, a1.load_date) == (Decimal("12.50"), 7, 20250101)
    bad = spark.read.parquet(bad_dir).collect()
    assert sorted(r.file_name for r in bad) == ["orders_1.json", "orders_1.json"]
    assert {r.load_date: r.files for r in report.collect()} == {20250101: 2, 20250102: 1}
