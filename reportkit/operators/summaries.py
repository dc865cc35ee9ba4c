"""Summaries: seasons, bins, spans, top-N, rankings, statistics and sketches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportkit.functions.dates import as_col
from reportkit.functions.numbers import missing_as_null, ratio
from reportkit.operators.periods import checked_small_side
from reportkit.session import checkpointed


def season(month: Column | str) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer; anything else, NULL included, Fall."""
    m = as_col(month)
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").otherwise("Fall"))


def season_average(df: DataFrame, month: str, value: str) -> DataFrame:
    """Mean of non-NULL values per season, and the season's row count."""
    return df.groupBy(season(month).alias("season")).agg(
        F.avg(F.col(value).cast("double")).alias(f"avg_{value}"), F.count(F.lit(1)).alias("tracks"))


def season_count(df: DataFrame, month: str, col: str) -> DataFrame:
    """Non-NULL count of ``col`` per season."""
    return df.groupBy(season(month).alias("season")).agg(F.count(col).alias("track_count"))


def date_span_days(df: DataFrame, date: str, by: Sequence[str]) -> DataFrame:
    """First and last date per group and the days between them; 0 for one day."""
    return df.groupBy(*by).agg(
        F.min(date).alias("first_order_date"), F.max(date).alias("last_order_date"),
        F.count(F.lit(1)).alias("lines")).select(
        *by, "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").cast("int").alias("span_days"), "lines")


def binned_summary(df: DataFrame, col: str, value: str, count_col: str, width: int = 20) -> DataFrame:
    """Fixed-width bins with ``SUM(value) / COUNT(count_col)``, ordered by bin start.

    The ratio divides by the count of another column, so it is not an average.
    NULL input forms one NULL bin, reported last.
    """
    start = (F.floor(F.col(col) / width) * width).cast("int")
    agg = df.groupBy(start.alias("bin_start")).agg(F.sum(value).alias("_s"), F.count(count_col).alias("_n"))
    return agg.select(
        "bin_start", (F.col("bin_start") + (width - 1)).cast("int").alias("bin_end"),
        F.concat(F.col("bin_start").cast("string"), F.lit("-"),
                 (F.col("bin_start") + (width - 1)).cast("string")).alias("bin_label"),
        ratio("_s", "_n").alias(f"{value}_per_song"),
    ).orderBy(F.col("bin_start").asc_nulls_last())


def top_n(df: DataFrame, order: Sequence[Column], n: int, not_null: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` after dropping rows whose ``not_null`` is NULL.

    ``order`` must end in a unique tie-break so the result is deterministic.
    ``orderBy().limit()`` plans as a per-partition top-N and a final merge
    (``TakeOrderedAndProject``), so only ``n`` rows per task move.
    """
    if not_null:
        df = df.where(F.col(not_null).isNotNull())
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_distribution(top: DataFrame, key: str) -> DataFrame:
    """Count per key among top rows, most frequent first."""
    return top.groupBy(key).agg(F.count(F.lit(1)).alias("track_count")).orderBy(
        F.col("track_count").desc(), F.col(key).asc_nulls_last())


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row 1, 2, 3 ... in ``order`` without a single-partition window.

    Rows are range-partitioned and sorted by ``order`` (which must be a total
    order); the sorted frame is checkpointed to the shared checkpoint folder so
    that both passes see the same partitions.  Each partition's row count gives
    its offset (a frame with one row per partition, broadcast back), and a row's
    position is its partition's offset plus its index inside the partition.
    """
    sorted_df = df.orderBy(*order)
    tagged = checkpointed(sorted_df.select("*", F.monotonically_increasing_id().alias("_mid")))
    part = (F.col("_mid") / F.lit(1 << 33)).cast("long")
    local = F.col("_mid") - part * F.lit(1 << 33)
    tagged = tagged.select("*", part.alias("_part"), local.alias("_local"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_part", (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    out = tagged.join(F.broadcast(offsets), ["_part"])
    return out.select(*df.columns, (F.coalesce("_off", F.lit(0)) + F.col("_local") + 1).cast("long").alias(name))


def number_rows(df: DataFrame, order_by: Sequence[Column], by: Sequence[str], name: str = "seq") -> DataFrame:
    """Consecutive numbers from 1 per group in a stated order.

    A window partitioned by the group would put each group in one task, and a
    group may hold a large share of all rows.  Instead every row gets its global
    position in ``(by, order_by)`` order from :func:`global_rank`, whose range
    partitioning splits a large group over many tasks; a group's numbers are its
    positions minus the group's first position (a partial/final ``min`` per
    group, joined back -- adaptive execution splits a skewed join partition).
    """
    if not by:
        raise ValueError("number_rows needs grouping columns; use global_rank for one sequence")
    ranked = global_rank(df, [*[F.col(c).asc_nulls_first() for c in by], *order_by], "_pos")
    starts = ranked.groupBy(*by).agg(F.min("_pos").alias("_start")).select(
        *[F.col(c).alias(f"_g_{i}") for i, c in enumerate(by)], "_start")
    # Groups are matched NULL-safely: a NULL group is a group of its own.
    cond = None
    for i, c in enumerate(by):
        e = F.col(c).eqNullSafe(F.col(f"_g_{i}"))
        cond = e if cond is None else cond & e
    out = ranked.join(starts, cond)
    return out.select(*df.columns, (F.col("_pos") - F.col("_start") + 1).cast("int").alias(name))


def overall_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Count, mean, sample and population standard deviation of non-missing values.

    NaN counts as missing, like NULL.
    """
    v = missing_as_null(value)
    return df.groupBy(*by).agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                               F.stddev_samp(v).alias("sd_sample"), F.stddev_pop(v).alias("sd_population"))


def _group_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    v = missing_as_null(value)
    return df.groupBy(*by).agg(F.avg(v).alias("_mean"), F.stddev_pop(v).alias("_sd"),
                               F.stddev_samp(v).alias("_sds"), (F.min(v) == F.max(v)).alias("_flat"))


def _within(value: str, k: float) -> Column:
    v = missing_as_null(value)
    # Equal readings all lie within the band, although their mean may differ from them by a rounding error.
    return v.isNotNull() & (F.col("_flat") | (F.abs(v - F.col("_mean")) <= F.lit(k) * F.col("_sd")))


def sigma_filter(df: DataFrame, value: str, by: Sequence[str], k: float = 1.3) -> DataFrame:
    """Rows within ``k`` population standard deviations of their group mean, in one pass.

    Group statistics are an aggregate (one row per group) joined back to the
    rows; it is broadcast after a count of its rows, so the readings are never
    shuffled and a hot group never gathers in one task.
    """
    stats = checked_small_side(_group_stats(df, value, by))
    return df.join(stats, list(by)).where(_within(value, k)).select(*df.columns)


def capability_summary(df: DataFrame, value: str, lsl: str, usl: str, by: Sequence[str], k: float = 1.3) -> DataFrame:
    """Overall band (mean +- sample sd), within band (mean +- sd of the sigma-filtered
    values) and the specification limits -- the largest of each over the group."""
    stats = checked_small_side(_group_stats(df, value, by))
    v = missing_as_null(value)
    joined = df.join(stats, list(by))
    agg = joined.groupBy(*by).agg(
        F.first("_mean").alias("mean"), F.first("_sds").alias("_sds"),
        F.stddev_pop(F.when(_within(value, k), v)).alias("within_sd"),
        F.max(lsl).alias("lsl"), F.max(usl).alias("usl"), F.count(v).alias("_n"))
    m, sds, wsd = F.col("mean"), F.col("_sds"), F.col("within_sd")
    return agg.select(*by, "mean", (m - sds).alias("overall_lower"), (m + sds).alias("overall_upper"),
                      "within_sd", (m - wsd).alias("within_lower"), (m + wsd).alias("within_upper"), "lsl", "usl")


def approx_distinct(df: DataFrame, col: str, by: Sequence[Column], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per group; fixed-size state per group, merged map-side."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).alias(f"approx_{col}"),
                               F.count(F.lit(1)).alias("lines"))


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str], qs: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles per group: each is a value of the group whose rank is
    within ``n / accuracy`` of the exact rank; sketches merge map-side."""
    d = df.where(F.col(value).isNotNull())
    agg = d.groupBy(*by).agg(F.count(value).alias("n"), F.percentile_approx(value, list(qs), accuracy).alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(qs)])


def process_performance(df: DataFrame, value: str, lsl: str, usl: str, by: Sequence[Column | str]) -> DataFrame:
    """Per group and pair of limits: readings, those beyond a limit, mean, sample deviation, Pp and Ppk.

    NULL and NaN values are left out.  Equal readings have a deviation of exactly
    0; without a deviation above 0 both indices are NULL.
    """
    v, low, high = F.col(value), F.col(lsl), F.col(usl)
    same = (F.count(v) > 1) & (F.min(v) == F.max(v))
    out = df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*by, lsl, usl).agg(
        F.count(v).alias("readings"), F.count_if((v < low) | (v > high)).alias("out_of_spec"),
        F.when(F.min(v) == F.max(v), F.min(v)).otherwise(F.avg(v)).alias("mean"),
        F.when(same, F.lit(0.0)).otherwise(F.stddev_samp(v)).alias("sd"))
    sd, mean = F.when(F.col("sd") > 0, F.col("sd")), F.col("mean")
    nearest = F.when(low.isNotNull() & high.isNotNull(), F.least(high - mean, mean - low))
    return out.select("*", ((high - low) / (6 * sd)).alias("pp"), (nearest / (3 * sd)).alias("ppk"))


def rate_since(df: DataFrame, total: str, start: str, as_of: dt.date | Column) -> DataFrame:
    """Days since ``start`` and ``total`` per day; the total itself on day zero.

    A start after ``as_of`` gives a negative day count and rate.
    """
    a = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    days = F.datediff(a, F.col(start)).cast("int")
    rate = F.when(days == 0, F.col(total).cast("double")).otherwise(F.col(total).cast("double") / days)
    return df.withColumn("days_since_release", days).withColumn("avg_streams_per_day", rate)


def string_agg(df: DataFrame, col: str, sep: str, by: Sequence[str], distinct: bool = True) -> DataFrame:
    """Delimited list of a column's non-NULL values per group, sorted in byte order
    for a deterministic result; NULL when a group has none.  ``count`` is the
    number of values listed."""
    values = F.collect_set(col) if distinct else F.collect_list(col)
    agg = df.groupBy(*by).agg(F.array_sort(values).alias("_v"))
    return agg.select(*by, F.when(F.size("_v") > 0, F.array_join("_v", sep)).alias(f"{col}_list"),
                      F.size("_v").cast("long").alias("count"))
