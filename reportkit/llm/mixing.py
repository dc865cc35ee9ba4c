"""Mix sources to target weights with a low-discrepancy schedule of equal-sized blocks.

1. Every source gets a target number of words: its weight's share of the total,
   but at most ``max_passes`` times what it has; what is cut off goes to the
   others by weight.
2. A source's documents are put in a shuffled but repeatable order and its words
   are cut into blocks of ``block`` words.
3. Slot ``i`` of the schedule has the point ``frac(i * golden ratio)``.  Sources
   own intervals of [0, 1) as wide as their share of the blocks, so any stretch
   of the schedule holds the sources close to their target shares.
4. The r-th slot of a source takes its r-th block, starting again from the first
   block when a source is used more than once.

Positions come from a two-level running sum over cells of bounded size, so no
source has to fit in one task.  Only sources, slots and document sizes are
shuffled, never texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportkit.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (math.sqrt(5) - 1) / 2
CELL_ROWS = 128
_SPAN = 1 << 31


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_passes: int = 3) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source (``source``, ``size``).  Sources in code
    point order, null last, get the ``weights`` in turn.  Adds ``weight`` and
    ``target``; the targets add up to the sum of all sizes.

    A source is cut off when its limit per unit of weight is below the share
    per unit of weight left for it, so one pass in the order of that ratio
    settles all of them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("size") * F.lit(float(max_passes))
    ranked = sizes.withColumn("weight", F.get(turn, (F.row_number().over(order) - 1) % len(weights)))
    by_ratio = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = ((F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = ranked.withColumn("_share", share).withColumn("_limit", limit)
    # After the first source below its limit all later ones are below theirs, at the same share.
    open_share = F.min(F.when(F.col("_limit") > F.col("_share") * F.col("weight"),
                              F.struct(F.col("_limit") / F.col("weight"), F.col("_share")))).over(everything)["_share"]
    return ranked.withColumn("target", F.least("_limit", F.coalesce(open_share * F.col("weight"), F.col("_limit")))) \
        .drop("_share", "_limit")


def running_start(df: DataFrame, group: str, place: str, span: int, value: Column, rows: int,
                  tie: Sequence[str] = ()) -> DataFrame:
    """Add ``start``: the sum of ``value`` over the rows of the same group at earlier places.

    ``place`` is a whole number in [0, span).  Places are cut into a grid of
    cells of about ``CELL_ROWS`` of the ``rows`` each; sums over the cells,
    then over the rows of one cell, give the running sum without a window over
    a whole group.
    """
    fan = max(1, math.ceil(math.sqrt(rows / CELL_ROWS)))
    cell = F.floor(F.col(place).cast("double") * (fan * fan) / max(1, span)).cast("long")
    df = df.withColumn("_value", value).withColumn("_a", F.floor(cell / fan)).withColumn("_b", cell % fan)
    cells = df.groupBy(group, "_a", "_b").agg(F.sum("_value").alias("_sum"))
    coarse = cells.groupBy(group, "_a").agg(F.sum("_sum").alias("_sum"))

    def earlier(keys: list[str], order: list[str], of: str) -> Column:
        rows_before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(of).over(rows_before), F.lit(0))

    coarse = coarse.select(group, "_a", earlier([group], ["_a"], "_sum").alias("_before_a"))
    fine = cells.select(group, "_a", "_b", earlier([group, "_a"], ["_b"], "_sum").alias("_before_b"))
    offsets = fine.join(coarse, [group, "_a"]).select(group, "_a", "_b", (F.col("_before_a") + F.col("_before_b")).alias("_offset"))
    inside = df.withColumn("_inside", earlier([group, "_a", "_b"], [place, *tie], "_value"))
    return inside.join(offsets, [group, "_a", "_b"]).withColumn("start", F.col("_offset") + F.col("_inside")) \
        .drop("_a", "_b", "_value", "_inside", "_offset")


def _planned(targets: DataFrame, block: int) -> DataFrame:
    """Per source with words to take: its blocks in one pass and the slots that fill its target."""
    blocks = F.ceil(F.col("size") / block)
    quota = F.floor("target")
    rest = quota % F.col("size")
    return targets.where((F.col("size") > 0) & (F.floor("target") > 0)).select(
        "source_key", "size", quota.alias("quota"), blocks.alias("blocks"),
        (F.floor(quota / F.col("size")) * blocks + F.ceil(rest / block)).alias("slots"))


def schedule(plan: DataFrame) -> DataFrame:
    """Slots of the mix in order: ``slot``, ``source_key``, ``rank`` (0, 1, ... within the source).

    ``plan`` has one row per source with its number of ``slots``.  Every source
    gets exactly its slots: those a low-discrepancy sequence leaves over are
    dropped, and those it is short of follow at the end.
    """
    spark = plan.sparkSession
    total, sources = plan.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    upto = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    high = F.sum("slots").over(upto)
    grid = 4 * max(1, sources)
    shares = plan.withColumn("_high", high).select(
        "source_key", "slots", ((F.col("_high") - F.col("slots")) / max(1, total)).alias("_low"),
        (F.col("_high") / max(1, total)).alias("_top"))
    cells = shares.withColumn("_cell", F.explode(F.sequence(
        F.floor(F.col("_low") * grid), F.least(F.floor(F.col("_top") * grid), F.lit(grid - 1)))))
    # frac(i * golden ratio) in two steps keeps the precision of large i.
    step = 1 << 20
    point = (F.floor(F.col("id") / step) * F.lit((GOLDEN * step) % 1.0) % 1.0 + (F.col("id") % step) * F.lit(GOLDEN)) % 1.0
    slots = spark.range(total).select(F.col("id").alias("slot"), point.alias("_point"))
    slots = slots.withColumn("_cell", F.floor(F.col("_point") * grid))
    owned = slots.join(cells, "_cell").where("_point >= _low and _point < _top").select("slot", "source_key", "slots")
    ranked = running_start(owned, "source_key", "slot", total, F.lit(1), total).withColumnRenamed("start", "rank")
    found = owned.groupBy("source_key").agg(F.count("*").alias("_found"))
    late = plan.join(found, "source_key", "left").withColumn("_found", F.coalesce("_found", F.lit(0))) \
        .where("_found < slots").select("source_key", F.explode(F.sequence("_found", F.col("slots") - 1)).alias("rank"))
    return ranked.where("rank < slots").select("slot", "source_key", "rank").unionByName(
        late.select((F.lit(total) + F.col("rank")).alias("slot"), "source_key", "rank"))


def mix_sources(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), max_passes: int = 3, block: int = 256,
                seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The mix of all documents, as (documents, pieces).

    ``documents`` has a row per input row: id, ``source``, ``size`` (words of
    the text; 0 for null), ``source_size``, ``target`` (both of its source) and
    ``taken``, the words the mix takes from it, repeats counted.  ``pieces`` is
    the mix itself: ``slot``, id, ``first_word`` and ``words``; sort it by
    ``slot`` and ``first_word`` to read it in order.  A slot beyond the
    schedule may be shared by sources.

    A null source is a source of its own.  Empty documents are kept with
    nothing taken; an empty table gives empty results.  Equal input gives equal
    output, except that exact copies of a row are interchangeable.
    """
    sized = stored(df.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("+"), F.col(source_col)), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = sized.groupBy("source_key", "source").agg(F.sum("size").alias("size"))
    targets = stored(source_targets(sources, weights, max_passes))
    plan = _planned(targets, block)
    rows = sized.count()
    shuffled = sized.withColumn("_place", F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(_SPAN)))
    placed = running_start(shuffled, "source_key", "_place", _SPAN, F.col("size"), rows, ["id", "size"]).drop("_place")
    placed = stored(placed)
    blocks = placed.where("size > 0").select("source_key", "id", "start", (F.col("start") + F.col("size")).alias("end"), F.explode(
        F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))).alias("block"))
    order = schedule(plan).join(plan, "source_key").select(
        "slot", "source_key", (F.col("rank") % F.col("blocks")).alias("block"),
        (F.col("quota") - F.floor(F.col("rank") / F.col("blocks")) * F.col("size")).alias("_left"))
    first = F.greatest(F.col("start"), F.col("block") * block)
    # The last slot of a source stops where its target is met.
    last = F.least(F.col("end"), (F.col("block") + 1) * block, F.col("_left"))
    pieces = order.join(blocks, ["source_key", "block"]).select(
        "slot", "source_key", "id", "start", (first - F.col("start")).alias("first_word"), (last - first).alias("words")).where("words > 0")
    taken = pieces.groupBy("source_key", "start").agg(F.sum("words").alias("taken"))
    documents = placed.withColumn("_at", F.when(F.col("size") > 0, F.col("start"))) \
        .join(taken.withColumnRenamed("start", "_at"), ["source_key", "_at"], "left") \
        .join(targets.select("source_key", F.col("size").alias("source_size"), "target"), "source_key") \
        .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return documents, pieces.select("slot", F.col("id").alias(id_col), "first_word", "words")
