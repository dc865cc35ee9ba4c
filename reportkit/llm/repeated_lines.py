"""Remove lines that repeat an earlier line of any document, in DataFrame functions only.

An exact set-similarity join over the word sets of all lines:

1. Lines with the same set of words form a class; its first line (by document
   id, then line number) stands for it.
2. The words of a line are put in order of rarity, rare ones first.  Two lines
   that are alike enough share a word among the first few of each, their
   prefixes.  Rarity comes from word counts over all lines, in ``BUCKETS``
   hashed counters of one byte, which each task gets once.
3. Of each class, the two rarest words are taken, and ``DRAWN`` of the rarer half
   by a fixed hash, which mostly takes the same ones of like classes.  Each class is compared
   with the earliest one of which the same word was taken and with the ``BEFORE``
   classes right before it, then those not yet removed with all earlier ones
   of a similar length that share a prefix word.
   Copies that were each changed in another place are often alike to some of
   the group but not to its first, so a large group costs a few comparisons per
   copy, not one per pair.
4. Length, position in the prefix and the parity of hashed words bound how much
   two lines can share; pairs that may still be alike are verified on their full
   word sets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportkit.llm.tables import SHARED_KEYS, discard, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACES = "\t\n\x0b\x0c\r"
BUCKETS = 1 << 16
DRAWN = 2
BEFORE = 6
WINDOW_ROWS = 1 << 16
_BITS = 56
_PARITIES = ("low", "high")


def _split(line: Column) -> Column:
    """Words of a line, A-Z as a-z."""
    return F.array_remove(_pieces(line), "")


def _pieces(text: Column) -> Column:
    return F.split(F.translate(text, UPPER + SPACES, LOWER + " " * len(SPACES)), " ")


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(BUCKETS - 1).cast("int")


def _rarity(docs: DataFrame) -> DataFrame:
    """One row: for each bucket of words, twice the binary logarithm of how often they occur in all texts."""
    words = docs.select(F.explode(_pieces(F.col("text"))).alias("word")).where("word <> ''")
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).agg(F.count("*").alias("n"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"), F.lit(1).cast("long").alias("n"))
    level = (2 * F.log2(F.max("n"))).cast("byte").alias("level")
    levels = counts.unionByName(every).groupBy("bucket").agg(level)
    return stored(levels.agg(F.sort_array(F.collect_list(F.struct("bucket", "level")))["level"].alias("levels")))


def _with_words(lines: DataFrame, rarity: DataFrame) -> DataFrame:
    """``lines`` with hashes of the line's distinct words, rarest first, instead of the line.

    The level of rarity stands in the highest bits.
    """
    def ranked(hashed: Column) -> Column:
        return F.shiftrightunsigned(hashed, 64 - _BITS) + F.get("levels", _bucket(hashed)).cast("long") * F.lit(1 << _BITS)

    hashes = F.transform(_split(F.col("line")), lambda word: F.xxhash64(word))
    words = F.sort_array(F.array_distinct(F.transform(hashes, ranked)))
    # The table of levels is a subquery, which Spark works into the expression: it is no column of the rows.
    return lines.select("*", rarity.scalar().alias("levels")).select(*[c for c in lines.columns if c != "line"], words.alias("words"))


def _once(value: Column) -> Column:
    """``value`` as a generated row, so that several later uses do not each work it out again."""
    return F.explode(F.array(value))


def _parity(words: Column, half: int) -> Column:
    """64 bits, each telling whether an odd number of words picks it; every word belongs to one of the two halves."""
    def flip(bits: Column, word: Column) -> Column:
        own = word.bitwiseAND(1)
        # A shift goes by the last six bits of the hash.
        return bits.bitwiseXOR(F.call_function("shiftleft", own if half else 1 - own, F.hash(word)))

    return F.aggregate(words, F.lit(0).cast("long"), flip)


def _drawn(words: Column) -> Column:
    """The two rarest words, and those of the rarer half whose hashes without the level are the smallest."""
    half = F.transform(F.slice(words, 1, F.ceil(F.size(words) / 2).cast("int")), lambda word: word.bitwiseAND((1 << _BITS) - 1))
    return F.array_union(F.slice(half, 1, 2), F.slice(F.sort_array(half), 1, DRAWN))


def _before() -> Column:
    """Whether line ``y`` stands before line ``x``."""
    return (F.col("y.id") < F.col("x.id")) | ((F.col("y.id") == F.col("x.id")) & (F.col("y.at") < F.col("x.at")))


def _may_match(percent: int) -> Column:
    """Length and position filters for two classes ``x`` and ``y`` that share a prefix word.

    At the first word that two lines share, all they share still lies ahead; a
    pair that fails there cannot pass at a later word.  ``left`` counts the words
    from there on, and is negative for lines that need no more comparing.
    """
    shared = F.least(F.abs("x.left"), F.abs("y.left"))
    total = F.col("x.n") + F.col("y.n")
    # Each word that only one of the lines has flips one bit, so at least this many words differ.
    apart = sum((F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in _PARITIES), F.lit(0))
    return ((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & ((100 + percent) * shared >= percent * total) & ((100 + percent) * apart <= (100 - percent) * total))


def _sharing(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of a line ``x`` and an earlier one ``y`` that share a prefix word (``word``) and may match, unless ``x`` needs no more comparing.

    The longer line of a pair is looked up with its whole prefix, the shorter one
    with the part of it that suffices for lines that are no shorter.  Both lengths
    belong to the same or to neighbouring ones of classes that grow by a little
    more than a match can, so lines of other lengths never meet.
    """
    length = F.coalesce(F.floor(F.log("line.n") / math.log(101 / percent)).cast("int"), F.lit(0))
    # Both sides are the same rows until here, so Spark shuffles them once.
    rows = rows.repartition("word")
    longer = rows.select("word", length.alias("length"), F.col("line").alias("x"))
    enough = (100 + percent) * F.abs("line.left") >= 2 * percent * F.col("line.n")
    shorter = rows.select("word", F.explode_outer(F.when(enough, F.array(length, length + 1))).alias("length"), F.col("line").alias("y"))
    ordered = (F.col("y.n") < F.col("x.n")) | ((F.col("y.n") == F.col("x.n")) & _before())
    wanted = F.when(_before(), F.col("x.left")).otherwise(F.col("y.left")) > 0
    # Rows with the same id may have two lines in one place, of which none is earlier.
    apart = (F.col("x.id") != F.col("y.id")) | (F.col("x.at") != F.col("y.at"))
    pairs = longer.join(shorter, ["word", "length"]).where(ordered & apart & wanted & _may_match(percent))
    return pairs.select(F.when(_before(), F.col("x")).otherwise(F.col("y")).alias("x"), F.when(_before(), F.col("y")).otherwise(F.col("x")).alias("y"))


def _verified(pairs: DataFrame, docs: DataFrame, rarity: DataFrame, percent: int) -> DataFrame:
    """The ``x`` lines of the pairs that are alike enough on their full word sets."""
    pairs = stored(pairs.select("x.id", "x.at", F.struct("y.id", "y.at").alias("y")).distinct(), SHARED_KEYS)
    wanted = pairs.select("id", "at").unionByName(pairs.select("y.id", "y.at")).groupBy("id").agg(F.collect_set("at").alias("places"))
    # The same kind of join at every size, so that a small run tells what a large one costs.
    lines = docs.join(wanted.hint("merge"), "id").select("id", "places", F.split("text", "\n").alias("lines"))
    places = lines.select("id", "lines", F.explode("places").alias("at")).where("at < size(lines)")
    sets = stored(_with_words(places.select("id", "at", F.get("lines", "at").alias("line")), rarity).dropDuplicates(["id", "at"]))
    both = pairs.join(sets, ["id", "at"]).join(
        sets.select(F.struct("id", "at").alias("y"), F.col("words").alias("others")), "y")
    common = F.size(F.array_intersect("words", "others"))
    alike = stored(both.where((100 + percent) * common >= percent * (F.size("words") + F.size("others"))).select("id", "at").distinct())
    discard(pairs, sets)
    return alike


def _neighbours(drawn: DataFrame, percent: int) -> DataFrame:
    """Classes ``x`` with the earliest of those that have drawn the same word, and with the ones right before, where they may match."""
    # A word of very many lines is split into parts of about WINDOW_ROWS; what that parts, the later join compares.
    parts = F.ceil(F.count("*") / WINDOW_ROWS)
    frequent = stored(drawn.groupBy("word").agg(parts.alias("parts")).where("parts > 1"))
    rows = drawn.join(frequent, "word", "left").withColumn("part", F.pmod(F.hash("x.id", "x.at"), F.coalesce("parts", F.lit(1))))
    order = Window.partitionBy("word", "part").orderBy("x.id", "x.at")
    earlier = F.array(F.first("x").over(order), *[F.lag("x", n).over(order) for n in range(1, BEFORE + 1)])
    return rows.select("x", earlier.alias("earlier")).select("x", F.explode("earlier").alias("y")).where(_before() & _may_match(percent))


def first_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The lines (``id``, ``at``) whose word set is less than ``percent`` like that of every earlier line (Jaccard).

    Earlier means a smaller id, or the same id and a smaller line number, from
    0.  Every line with a word takes part; lines without one are left out.
    """
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    rarity = _rarity(docs)
    words = F.col("words")
    # The shortest line that can match has percent of the words; the prefix leaves one word fewer than both must share.
    prefix = F.slice(words, 1, (F.size(words) - F.ceil(F.size(words) * percent / 100) + 1).cast("int"))
    lines = _with_words(docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line")), rarity) \
        .select("id", "at", _once(words).alias("words")).where(F.size("words") > 0)
    line = F.struct("id", "at", F.size("words").alias("n"), _parity(words, 0).alias("low"), _parity(words, 1).alias("high"), 
                    F.transform(prefix, lambda word: F.hash(word)).alias("prefix"), _drawn(words).alias("drawn"))
    classes = stored(lines.select(F.xxhash64("words").alias("one"), F.xxhash64("words", F.lit(1)).alias("two"), line.alias("line"))
                     .groupBy("one", "two").agg(F.min("line").alias("line")).select("line.*"))

    drawn = classes.select(F.struct("id", "at", "n", F.col("n").alias("left"), *_PARITIES).alias("x"), F.explode("drawn").alias("word"))
    near_first = _verified(_neighbours(drawn, percent), docs, rarity, percent)
    marked = stored(classes.join(near_first.withColumn("gone", F.lit(True)), ["id", "at"], "left"))
    discard(classes, near_first)
    # The likest other set has one word more; below that size only equal sets match, and those are one class.
    rows = marked.where(100 * F.col("n") >= percent * (F.col("n") + 1)).select("*", F.posexplode("prefix").alias("place", "word"))
    left = F.col("n") - F.col("place")
    left = F.when(F.col("gone"), -left).otherwise(left).cast("int").alias("left")
    pairs = _sharing(rows.select("word", F.struct("id", "at", "n", left, *_PARITIES).alias("line")), percent)
    near_other = _verified(pairs, docs, rarity, percent)
    first = stored(marked.where("gone is null").select("id", "at").join(near_other, ["id", "at"], "left_anti"))
    discard(marked, near_other, rarity)
    return first


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """All rows and columns of ``df``, with repeated lines taken out of the text.

    See :func:`first_lines`; lines without a word always stay.  The lines that stay keep
    their order and wording; a text whose lines all repeat earlier ones becomes
    empty.  Null texts and rows without an id stay as they are.  Rows with the
    same id count as one document.  An empty table gives no rows.
    """
    first = first_lines(df, id_col, text_col, percent).groupBy("id").agg(F.collect_set("at").alias("first"))
    # The text stands beside the row, not in it too.
    rest = [F.col(f"`{c}`") for c in df.columns if c != text_col] or [F.col(id_col)]
    rows = df.select(F.struct(*rest).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.join(first, "id", "left").select("row", "id", "first", "text", F.split("text", "\n").alias("lines"))
    # Lines that are not first go, unless they have no words.
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    others = F.array_except(every, F.coalesce("first", F.array().cast("array<int>")))
    gone = F.filter(others, lambda at: F.get("lines", at).rlike(f"[^ {SPACES}]"))
    kept = F.array_join(F.transform(F.array_except(every, gone), lambda at: F.get("lines", at)), "\n")
    text = F.when(F.col("id").isNull() | F.col("text").isNull(), F.col("text")).otherwise(kept)
    return found.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in df.columns])
