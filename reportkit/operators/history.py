"""Version history from repeated extracts: which values held for a key, and when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportkit.session import checkpointed


def version_intervals(rows: DataFrame, keys: Sequence[str], tracked: Sequence[str], at: str) -> DataFrame:
    """Every version of each key with the time it held.

    A key's state at a time is the set of different ``tracked`` values that its
    rows carry then.  A state that equals the one just before it continues that
    version; any other starts a new one.  Repeated and resent rows therefore
    change nothing, nor does their order.

    Returns one row per version and member of its state: ``keys``, ``tracked``,
    ``valid_from``, ``valid_to`` (the next version's start, NULL for the last),
    ``is_current`` and ``conflicting`` (the state has several members).  ``keys``
    and ``at`` must be filled; NULL tracked values equal each other.

    States are compared without being collected: a state equals the one before
    it if both have as many members and every member was last seen in that one.
    """
    members = checkpointed(rows.select(*keys, at, *tracked).distinct())
    last_seen = F.lag(at).over(Window.partitionBy(*keys, *tracked).orderBy(at))
    states = members.withColumn("_seen", last_seen).groupBy(*keys, at).agg(
        F.count(F.lit(1)).alias("_n"), F.count("_seen").alias("_known"), F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
    in_time = Window.partitionBy(*keys).orderBy(at)
    before = F.lag(at).over(in_time)
    same = (F.col("_known") == F.col("_n")) & (F.lag("_n").over(in_time) == F.col("_n")) \
        & (F.col("_first") == before) & (F.col("_last") == before)
    starts = states.withColumn("_same", F.coalesce(same, F.lit(False))).where(~F.col("_same"))
    versions = starts.select(*keys, at, F.lead(at).over(in_time).alias("valid_to"), (F.col("_n") > 1).alias("conflicting"))
    return versions.join(members, [*keys, at]).select(
        *keys, *tracked, F.col(at).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), "conflicting")
