"""Totals over any spans of days, for many report dates and groups in one pass.

The fact is read once and reduced to a total for each group and day.  Both ends
of every span then join the days of each group as markers.  One running sum
gives the total before each marker, and a span's total is the difference of its
two.  The cost is the number of days and markers, however long or many the
spans are and however they overlap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportkit.functions import dates as D
from reportkit.functions.numbers import money
from reportkit.operators.periods import checked_small_side, day_number
from reportkit.session import checkpointed

GRAINS = {"day": 0, "month": 1, "quarter": 3, "year": 12}  # months in a period


def day_totals(fact: DataFrame, date: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by, day, total)`` for every day with a row; stored, so later steps don't read the fact again."""
    return checkpointed(fact.where(F.col(date).isNotNull()).groupBy(*by, F.col(date).alias("day")).agg(
        money(F.sum(value)).alias("total")))


def span_totals(days: DataFrame, points: DataFrame, spans: Mapping[str, tuple[Column, Column]], by: Sequence[str] = (),
                means: Sequence[str] = ()) -> DataFrame:
    """Totals of :func:`day_totals` over ``spans`` for every group and every row of ``points``.

    A span is its first and last day, as expressions over ``points``, whose rows
    must differ.  Groups without days in a span are kept.  A span's column is
    NULL where no day in it has a total; those named in ``means`` hold the mean
    of the day totals instead of their sum.
    """
    edges = [F.struct(F.lit(i).alias("span"), F.lit(sign).alias("sign"), day_number(day).alias("k"))
             for i, (first, last) in enumerate(spans.values()) for sign, day in ((-1, first), (1, F.date_add(last, 1)))]
    marks = points.select(*points.columns, F.inline(F.array(*edges)))
    if by:  # every group is reported at every point, so this is the size of the result
        marks = days.select(*by).distinct().crossJoin(checked_small_side(marks))
    merged = days.select(*by, day_number("day").alias("k"), "total").unionByName(marks, allowMissingColumns=True)
    # A marker comes before the rows of its own day.
    order = Window.partitionBy(*by).orderBy("k", F.col("span").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    running = merged.select(*by, *points.columns, "span", "sign", F.coalesce(F.sum("total").over(order), money(F.lit(0))).alias("before"),
                            F.count("total").over(order).alias("n_before")).where("span IS NOT NULL")

    def difference(column: str, span: int) -> Column:
        return F.sum(F.when(F.col("span") == span, F.when(F.col("sign") > 0, F.col(column)).otherwise(-F.col(column))))

    out = []
    for i, name in enumerate(spans):
        total, n = difference("before", i), difference("n_before", i)
        out.append(F.when(n > 0, total.cast("double") / n if name in means else money(total)).alias(name))
    return running.groupBy(*by, *points.columns).agg(*out)


def trailing_span(last: Column, months: int, skip: int = 0) -> tuple[Column, Column]:
    """The ``months`` months up to ``last``, or up to ``skip`` months before it."""
    return F.date_add(D.shift_months(last, -months - skip), 1), D.shift_months(last, -skip) if skip else last


def periods_of_days(days: DataFrame) -> DataFrame:
    """``(grain, months, period_start, period_end)`` of all calendar periods from the first to the last day, without gaps."""
    ends = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grains = [ends.select(F.lit(grain).alias("grain"), F.lit(months).alias("months"), F.explode(F.sequence(
        F.trunc("lo", grain) if months else F.col("lo"), F.trunc("hi", grain) if months else F.col("hi"),
        F.expr(f"INTERVAL {months} MONTH" if months else "INTERVAL 1 DAY"))).alias("period_start"))
        for grain, months in GRAINS.items()]
    out = grains[0]
    for grain in grains[1:]:
        out = out.unionByName(grain)
    return out.withColumn("period_end", period_end(F.col("period_start"), F.col("months")))


def period_end(start: Column, months: Column) -> Column:
    """Last day of the period of ``months`` months (0: one day) that begins at ``start``."""
    return F.date_sub(F.add_months(start, months), F.when(months > 0, 1).otherwise(0))
