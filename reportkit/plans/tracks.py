"""Track statistics jobs: rates, seasons, bins, top-N and rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators import shape as SH
from reportkit.operators import summaries as S
from reportkit.sources.tables import read_table

def streams_order() -> list:
    """Streams descending with NULL last, ties by ascending track id: a total order."""
    return [F.col("streams").desc_nulls_last(), F.col("track_id").asc()]


def _tracks(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, "track_stats", list(cols) or None)


def streams_rate_since_release(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 3, 14)) -> DataFrame:
    """Days since release and average streams per day as of a fixed date."""
    t = _tracks(spark, base_dir, "track_id", "track_name", "artist_name", "release_date", "streams")
    return S.rate_since(t, "streams", "release_date", as_of)


def season_average_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean streams per release season."""
    return S.season_average(_tracks(spark, base_dir, "release_month", "streams"), "release_month", "streams")


def season_track_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named tracks per release season."""
    return S.season_count(_tracks(spark, base_dir, "release_month", "track_name"), "release_month", "track_name")


def bpm_bin_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams per named track in 20-BPM bins, by bin start."""
    tracks = _tracks(spark, base_dir, "bpm", "streams", "track_name")
    return S.binned_summary(tracks, "bpm", "streams", "track_name", 20)


def _top_keyed(spark: SparkSession, base_dir: str, n: int) -> DataFrame:
    tracks = _tracks(spark, base_dir, "track_id", "musical_key", "streams")
    return S.top_n(tracks, streams_order(), n, not_null="musical_key")


def top_tracks_by_streams(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most-streamed tracks that have a musical key."""
    return _top_keyed(spark, base_dir, n).select("position", "track_id", "musical_key", "streams")


def top_streams_key_distribution(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """How the ``n`` most-streamed keyed tracks spread over musical keys."""
    return S.top_n_distribution(_top_keyed(spark, base_dir, n), "musical_key")


def track_stream_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every track numbered by streams, NULL streams last, ties by track id."""
    ranked = S.global_rank(_tracks(spark, base_dir, "track_id", "streams"), streams_order(), "position")
    return ranked.select("position", "track_id", "streams")


def copy_by_position(spark: SparkSession, base_dir: str, index: int = 1, name: str = "title") -> DataFrame:
    """A ``title`` column copying the track column at a zero-based position."""
    return SH.copy_by_position(_tracks(spark, base_dir), index, name).select("track_id", name)


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_SEASON = """CASE WHEN release_month IN (12, 1, 2) THEN 'Winter' WHEN release_month IN (3, 4, 5) THEN 'Spring'
                  WHEN release_month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END"""

STREAMS_RATE_SINCE_RELEASE_SQL = """
SELECT track_id, track_name, artist_name, release_date, streams,
  CAST(date_diff('day', release_date, DATE '2025-03-14') AS INTEGER) AS days_since_release,
  CASE WHEN date_diff('day', release_date, DATE '2025-03-14') = 0 THEN CAST(streams AS DOUBLE)
       ELSE CAST(streams AS DOUBLE) / date_diff('day', release_date, DATE '2025-03-14') END AS avg_streams_per_day
FROM track_stats"""

SEASON_AVERAGE_STREAMS_SQL = f"""
SELECT {_SEASON} AS season, AVG(CAST(streams AS DOUBLE)) AS avg_streams, COUNT(*) AS tracks FROM track_stats GROUP BY 1"""

SEASON_TRACK_COUNT_SQL = f"SELECT {_SEASON} AS season, COUNT(track_name) AS track_count FROM track_stats GROUP BY 1"

BPM_BIN_SUMMARY_SQL = """
SELECT CAST(floor(bpm / 20) * 20 AS INTEGER) AS bin_start, CAST(floor(bpm / 20) * 20 + 19 AS INTEGER) AS bin_end,
  CAST(floor(bpm / 20) * 20 AS INTEGER) || '-' || CAST(floor(bpm / 20) * 20 + 19 AS INTEGER) AS bin_label,
  CASE WHEN COUNT(track_name) = 0 THEN NULL ELSE CAST(SUM(streams) AS DOUBLE) / COUNT(track_name) END AS streams_per_song
FROM track_stats GROUP BY 1, 2, 3"""

TOP_TRACKS_BY_STREAMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY streams DESC NULLS LAST, track_id) AS INTEGER) AS position,
  track_id, musical_key, streams
FROM track_stats WHERE musical_key IS NOT NULL ORDER BY streams DESC NULLS LAST, track_id LIMIT 100"""

TOP_STREAMS_KEY_DISTRIBUTION_SQL = f"""
SELECT musical_key, COUNT(*) AS track_count FROM ({TOP_TRACKS_BY_STREAMS_SQL}) GROUP BY 1"""

TRACK_STREAM_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY streams DESC NULLS LAST, track_id) AS position, track_id, streams FROM track_stats"""

COPY_BY_POSITION_SQL = "SELECT track_id, track_name AS title FROM track_stats"
