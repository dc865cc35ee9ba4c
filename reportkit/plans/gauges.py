"""Process capability jobs over gauge readings, grouped by line and characteristic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.operators import summaries as S
from reportkit.sources.tables import read_table

GROUP = ["line_code", "characteristic"]


def gauge_overall_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and sample and population standard deviation per group."""
    r = read_table(spark, base_dir, "gauge_readings", [*GROUP, "value"])
    return S.overall_stats(r, "value", GROUP)


def gauge_sigma_filter(spark: SparkSession, base_dir: str, k: float = 1.3) -> DataFrame:
    """Readings within ``k`` population standard deviations of their group mean."""
    r = read_table(spark, base_dir, "gauge_readings", ["reading_id", *GROUP, "value"])
    return S.sigma_filter(r, "value", GROUP, k)


def capability_summary(spark: SparkSession, base_dir: str, k: float = 1.3) -> DataFrame:
    """Overall and within bands and specification limits per group."""
    r = read_table(spark, base_dir, "gauge_readings", [*GROUP, "value", "lsl", "usl"])
    return S.capability_summary(r, "value", "lsl", "usl", GROUP, k)


def process_performance_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings out of specification and the indices Pp and Ppk per group, month and pair of limits."""
    r = read_table(spark, base_dir, "gauge_readings", [*GROUP, "measured_at", "value", "lsl", "usl"])
    return S.process_performance(r, "value", "lsl", "usl", [*GROUP, F.trunc(D.utc_date("measured_at"), "month").alias("month_start")])


# --- reference SQL (DuckDB) ---------------------------------------------------------------

PROCESS_PERFORMANCE_BY_MONTH_SQL = """
WITH g AS (
  SELECT line_code, characteristic, CAST(date_trunc('month', measured_at) AS DATE) AS month_start, lsl, usl,
    COUNT(*) AS readings, COUNT(*) FILTER (WHERE value < lsl OR value > usl) AS out_of_spec, AVG(value) AS mean,
    CASE WHEN COUNT(*) > 1 AND MIN(value) = MAX(value) THEN 0 ELSE stddev_samp(value) END AS sd
  FROM gauge_readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3, 4, 5)
SELECT *, (usl - lsl) / (6 * NULLIF(sd, 0)) AS pp,
  CASE WHEN usl - mean < mean - lsl THEN usl - mean ELSE mean - lsl END / (3 * NULLIF(sd, 0)) AS ppk
FROM g"""

_CLEAN = """r AS (SELECT reading_id, line_code, characteristic, value, lsl, usl,
                 CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM gauge_readings)"""

GAUGE_OVERALL_STATS_SQL = f"""
WITH {_CLEAN}
SELECT line_code, characteristic, COUNT(v) AS n, AVG(v) AS mean, stddev_samp(v) AS sd_sample, stddev_pop(v) AS sd_population
FROM r GROUP BY 1, 2"""

GAUGE_SIGMA_FILTER_SQL = f"""
WITH {_CLEAN},
s AS (SELECT line_code, characteristic, AVG(v) AS mean, stddev_pop(v) AS sd FROM r GROUP BY 1, 2)
SELECT r.reading_id, r.line_code, r.characteristic, r.value
FROM r JOIN s USING (line_code, characteristic)
WHERE r.v IS NOT NULL AND abs(r.v - s.mean) <= 1.3 * s.sd"""

CAPABILITY_SUMMARY_SQL = f"""
WITH {_CLEAN},
s AS (SELECT line_code, characteristic, AVG(v) AS mean, stddev_pop(v) AS sd, stddev_samp(v) AS sds,
             MAX(lsl) AS lsl, MAX(usl) AS usl FROM r GROUP BY 1, 2),
w AS (SELECT r.line_code, r.characteristic, stddev_pop(r.v) AS within_sd
      FROM r JOIN s USING (line_code, characteristic)
      WHERE r.v IS NOT NULL AND abs(r.v - s.mean) <= 1.3 * s.sd GROUP BY 1, 2)
SELECT s.line_code, s.characteristic, s.mean, s.mean - s.sds AS overall_lower, s.mean + s.sds AS overall_upper,
  w.within_sd, s.mean - w.within_sd AS within_lower, s.mean + w.within_sd AS within_upper, s.lsl, s.usl
FROM s LEFT JOIN w USING (line_code, characteristic)"""
