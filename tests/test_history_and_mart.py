"""Version history, spans of days and tables that change together, on small made-up rows."""

from __future__ import annotations

import calendar
import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from reportkit.operators import tables as TB
from reportkit.operators import windows as W
from reportkit.operators.history import version_intervals
from reportkit.plans import mart


def versions(rows):
    """Each key's states in time order, one after the other."""
    out = []
    for key in {r[0] for r in rows}:
        states = {}
        for k, at, *values in rows:
            if k == key:
                states.setdefault(at, set()).add(tuple(values))
        starts, before = [], None
        for at in sorted(states):
            if states[at] != before:
                starts.append(at)
            before = states[at]
        for at, end in zip(starts, [*starts[1:], None]):
            out += [(key, *v, at, end, end is None, len(states[at]) > 1) for v in states[at]]
    return sorted(out, key=repr)


def test_versions_equal_a_plain_walk(spark):
    pick = random.Random(4)
    rows = [(pick.randrange(12), pick.randrange(9), pick.choice(["a", "b", None]), pick.choice([1, None])) for _ in range(400)]
    rows += [(99, at, "same", 1) for at in range(9)] * 2
    for _ in range(2):
        pick.shuffle(rows)
        df = spark.createDataFrame(rows, "k int, at int, name string, size int").withColumn("other", F.rand())
        got = version_intervals(df, ["k"], ["name", "size"], "at")
        assert sorted(map(tuple, got.collect()), key=repr) == versions(rows)
    assert version_intervals(df.limit(0), ["k"], ["name", "size"], "at").count() == 0


def months_back(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    last = calendar.monthrange(year, month + 1)[1]
    at_end = day.day == calendar.monthrange(day.year, day.month)[1]
    return dt.date(year, month + 1, last if at_end else min(day.day, last))


def test_spans_of_days_by_group(spark):
    pick = random.Random(6)
    start = dt.date(2022, 12, 1)
    rows = [(pick.choice(["x", "y", None]), start + dt.timedelta(pick.randrange(500)), pick.choice([None, 5, -3, 8])) for _ in range(300)]
    rows += [("z", dt.date(2020, 2, 29), 1), ("x", None, 7)]
    points = [dt.date(2024, 2, 29), dt.date(2023, 2, 28), dt.date(2024, 3, 30), dt.date(2019, 1, 1)]
    days = W.day_totals(spark.createDataFrame(rows, "store string, day date, amount int"), "day", "amount", ["store"])
    a = F.col("a")
    got = W.span_totals(days, spark.createDataFrame([(p,) for p in points], "a date"),
                        {"t": W.trailing_span(a, 12), "p": W.trailing_span(a, 12, skip=12), "m": W.trailing_span(a, 2)}, ["store"], means=["m"])
    want = []
    for store in ("x", "y", "z", None):
        for p in points:
            def held(lo, hi):
                per_day = {}
                for s, d, v in rows:
                    if s == store and d and lo < d <= hi and v is not None:
                        per_day[d] = per_day.get(d, 0) + v
                return list(per_day.values())
            t, before, m = held(months_back(p, 12), p), held(months_back(p, 24), months_back(p, 12)), held(months_back(p, 2), p)
            want.append((store, p, sum(t) if t else None, sum(before) if before else None, round(sum(m) / len(m), 9) if m else None))
    found = [(r.store, r.a, r.t and int(r.t), r.p and int(r.p), r.m if r.m is None else round(r.m, 9)) for r in got.collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, [(s, p, t, b, m) for s, p, t, b, m in want]))


LINES = ("line_id long, loaded_at timestamp, amount decimal(18,2), order_date date, date_key int, order_type string, "
         "store_code string, product_code string, quantity int")


def test_failed_refresh_leaves_the_mart_as_it_was(spark, tmp_path):
    name = f"mart_{uuid.uuid4().hex[:8]}"
    sites = spark.createDataFrame([("s", "site")], "store_code string, site_code string")
    groups = spark.createDataFrame([("p", "group")], "product_code string, product_group string")
    rows = spark.sql("""SELECT * FROM VALUES
        (1L, timestamp'2024-01-02', 5.00BD, date'2024-01-01', 20240101, ' Web ', 's', 'p', 2),
        (1L, timestamp'2024-01-01', 9.00BD, date'2024-01-01', 20240101, 'web', 's', 'p', 9),
        (2L, timestamp'2024-01-01', 1.00BD, NULL, 20240105, 'web', 's', 'p', 1),
        (3L, timestamp'2024-01-01', NULL, date'2024-01-01', NULL, 'web', 's', 'p', 1),
        (4L, timestamp'2024-01-01', 2.00BD, NULL, 20241399, NULL, 'other', NULL, NULL)""").toDF(
        "line_id", "loaded_at", "amount", "order_date", "date_key", "order_type", "store_code", "product_code", "quantity").to(
        spark.createDataFrame([], LINES).schema)
    for run in ("one", "two"):
        monthly = mart.refresh_sales_mart(spark, rows.unionByName(rows), sites, groups, f"{tmp_path}/{run}", name)
        assert [tuple(map(str, r)) for r in monthly.collect()] == [("2024-01-01", "web", "site", "group", "6.00", "3", "2")]
        assert [r.line_id for r in spark.table(f"{name}_quarantine").orderBy("line_id").collect()] == [3, 4]
    # A line without an id is in no count of ids, so the parts don't add up.
    broken = rows.withColumn("line_id", F.when(F.col("line_id") > 1, F.col("line_id")))
    with pytest.raises(ValueError, match="do not add up to 3"):
        mart.refresh_sales_mart(spark, broken, sites, groups, f"{tmp_path}/three", name)
    assert spark.table(f"{name}_lines").count() == 2


def test_tables_change_together_or_not_at_all(spark, tmp_path, monkeypatch):
    one, two = (f"t{uuid.uuid4().hex[:8]}" for _ in range(2))
    for version in (1, 2):
        for table in (one, two):
            TB.stage_table(spark.range(version), f"{tmp_path}/{table}_{version}")
    TB.switch_tables(spark, {one: f"{tmp_path}/{one}_1", two: f"{tmp_path}/{two}_1"})
    plain = type(spark).sql

    def failing(session, query, *args, **kwargs):
        if query.startswith(f"ALTER TABLE {two}") and "_2" in query:
            raise RuntimeError("no catalog")
        return plain(session, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", failing)
    with pytest.raises(RuntimeError, match="no catalog"):
        TB.switch_tables(spark, {one: f"{tmp_path}/{one}_2", two: f"{tmp_path}/{two}_2"})
    assert (spark.table(one).count(), spark.table(two).count()) == (1, 1)
