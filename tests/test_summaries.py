"""Seasons, bins, top-N, rankings and process statistics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reportkit.operators import summaries as S

TRACKS = [
    (1, "a", dt.date(2024, 1, 1), 100, "C", 119),
    (2, "b", dt.date(2024, 1, 11), 50, "C", 120),
    (3, None, dt.date(2023, 7, 1), 30, "D", 139),
    (4, "d", None, 500, None, None),
]


@pytest.fixture(scope="module")
def tracks(spark):
    df = spark.createDataFrame(TRACKS, "track_id long, track_name string, release_date date, streams long, "
                                       "musical_key string, bpm int")
    return df.withColumn("release_month", F.month("release_date"))


def test_rate_since(tracks):
    out = S.rate_since(tracks, "streams", "release_date", dt.date(2024, 1, 11)).orderBy("track_id").collect()
    rates = [r.avg_streams_per_day for r in out]
    assert rates[:2] == [10.0, 50.0] and abs(rates[2] - 0.154639) < 1e-6 and rates[3] is None


def test_seasons(tracks):
    avg = {r.season: r.avg_streams for r in S.season_average(tracks, "release_month", "streams").collect()}
    cnt = {r.season: r.track_count for r in S.season_count(tracks, "release_month", "track_name").collect()}
    assert avg == {"Winter": 75.0, "Summer": 30.0, "Fall": 500.0}
    assert cnt == {"Winter": 2, "Summer": 0, "Fall": 1}


def test_bins(tracks):
    out = S.binned_summary(tracks, "bpm", "streams", "track_name", 20).collect()
    assert [(r.bin_label, r.streams_per_song) for r in out] == [("100-119", 100.0), ("120-139", 80.0), (None, 500.0)]


def test_top_n_and_distribution(tracks):
    order = [F.col("streams").desc_nulls_last(), F.col("track_id")]
    top = S.top_n(tracks, order, 2, not_null="musical_key")
    assert [r.track_id for r in top.orderBy("position").collect()] == [1, 2]
    assert {r.musical_key: r.track_count for r in S.top_n_distribution(top, "musical_key").collect()} == {"C": 2}


def test_global_rank_matches_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("streams"), F.col("id").alias("track_id"))
    df = df.withColumn("streams", F.when(F.col("track_id") % 97 == 0, None).otherwise(F.col("streams"))).repartition(7)
    order = [F.col("streams").desc_nulls_last(), F.col("track_id").asc()]
    from pyspark.sql import Window
    expected = {r.track_id: r.p for r in df.select("track_id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    got = {r.track_id: r.position for r in S.global_rank(df, order).collect()}
    assert got == expected


def test_process_statistics(spark):
    vals = [8.0, 9.0, 10.0, 11.0, 12.0, 22.0, None, float("nan")]
    lsl = [5.0, 6.0, 5.0, 6.0, 5.0, 6.0, 5.0, 6.0]
    df = spark.createDataFrame([("L", "c", v, lo, 20.0) for v, lo in zip(vals, lsl)],
                               "line_code string, characteristic string, value double, lsl double, usl double")
    st = S.overall_stats(df, "value", ["line_code", "characteristic"]).first()
    assert st.n == 6 and st.mean == 12.0
    assert math.isclose(st.sd_sample, 5.09902, rel_tol=1e-5) and math.isclose(st.sd_population, 4.654747, rel_tol=1e-6)
    kept = sorted(r.value for r in S.sigma_filter(df, "value", ["line_code", "characteristic"]).collect())
    assert kept == [8.0, 9.0, 10.0, 11.0, 12.0] or kept == [9.0, 10.0, 11.0, 12.0]
    cap = S.capability_summary(df, "value", "lsl", "usl", ["line_code", "characteristic"]).first()
    assert (cap.lsl, cap.usl, cap.mean) == (6.0, 20.0, 12.0)
    assert math.isclose(cap.overall_upper, 12 + 5.09902, rel_tol=1e-6)


def test_sigma_filter_reference_values(spark):
    """|x - 12| <= 1.3 * 4.654747 keeps 8..12 and drops 22; their population sd is 1.414214."""
    vals = [8.0, 9.0, 10.0, 11.0, 12.0, 22.0]
    df = spark.createDataFrame([("L", "c", v, 6.0, 20.0) for v in vals],
                               "line_code string, characteristic string, value double, lsl double, usl double")
    kept = sorted(r.value for r in S.sigma_filter(df, "value", ["line_code", "characteristic"]).collect())
    assert kept == [8.0, 9.0, 10.0, 11.0, 12.0]
    cap = S.capability_summary(df, "value", "lsl", "usl", ["line_code", "characteristic"]).first()
    assert math.isclose(cap.within_sd, 1.414214, rel_tol=1e-6)


def test_single_value_group_keeps_its_value(spark):
    df = spark.createDataFrame([("L", "c", 3.0)], "line_code string, characteristic string, value double")
    assert S.sigma_filter(df, "value", ["line_code", "characteristic"]).count() == 1
    st = S.overall_stats(df, "value", ["line_code", "characteristic"]).first()
    assert (st.sd_sample, st.sd_population) == (None, 0.0)


def test_approx_quantiles_are_members(spark):
    df = spark.range(1, 1001).select(F.lit("g").alias("g"), (F.col("id") * 3).cast("decimal(18,2)").alias("a"))
    r = S.approx_quantiles(df, "a", ["g"]).first()
    assert r.n == 1000
    for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        rank = int(v) // 3
        assert abs(rank - math.ceil(q * 1000)) <= 10
