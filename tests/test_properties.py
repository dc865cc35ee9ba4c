"""Property checks on random inputs: calendars against Python, dense series, window sums."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.operators import measures as M

SETTINGS = dict(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
days = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2060, 12, 31))


def python_week_of_year(d: dt.date, week_start: int) -> int:
    jan1 = dt.date(d.year, 1, 1)
    dow = (jan1.weekday() - week_start) % 7
    return (d.timetuple().tm_yday - 1 + dow) // 7 + 1


@settings(**SETTINGS)
@given(st.lists(days, min_size=1, max_size=30))
def test_week_and_fiscal_parts_match_python(spark, ds):
    df = spark.createDataFrame([(d,) for d in ds], "d date")
    rows = df.select("d", D.week_of_year("d", "mon").alias("wm"), D.week_of_year("d", "sun").alias("ws"),
                     D.fiscal_year("d", 10).alias("fy"), D.fiscal_month("d", 10).alias("fm")).collect()
    for r in rows:
        assert r.wm == python_week_of_year(r.d, 0) and r.ws == python_week_of_year(r.d, 6)
        assert r.fy == (r.d.year + 1 if r.d.month >= 10 else r.d.year)
        assert r.fm == (r.d.month - 10) % 12 + 1


@settings(**SETTINGS)
@given(st.lists(st.tuples(days, st.integers(-1000, 1000) | st.none()), min_size=1, max_size=40))
def test_trailing_sums_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "date date, v int").withColumn("v", F.col("v").cast("decimal(18,2)"))
    out = M.trailing_months(df, "date", "v", months=12).collect()
    months = [r.month_start for r in out]
    first, last = min(d for d, _ in rows).replace(day=1), max(d for d, _ in rows).replace(day=1)
    assert months[0] == first and months[-1] == last
    assert len(months) == (last.year - first.year) * 12 + last.month - first.month + 1  # no gaps
    for r in out:
        lo_index = r.month_start.year * 12 + r.month_start.month - 12
        vals = [v for d, v in rows if v is not None and lo_index <= d.year * 12 + d.month - 1 < lo_index + 12]
        assert r.trailing_12m == (sum(vals) if vals else None)
