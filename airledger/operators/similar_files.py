"""Delivered files that share many facts without saying that one corrects the other.

Comparing every two files that share some fact would compare nearly all files, since
a few facts are in most of them. Two rules of set overlap avoid that without losing
a pair:

* A pair that shares at least the share ``s`` of the smaller file cannot share only
  that file's most frequent facts, if these make up less than ``s`` of it. So a
  file looks for partners by its rarer facts alone.
* Files with the same facts are one class, however many copies there are. Classes are
  compared, and only the pairs found are written out for their files.

The frequent facts are counted at the end, for the pairs that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import join_small
from airledger.session import stage

KEYS = ("section", "code", "substance", "oktmo_code", "year", "value")
FACT = ["h1", "h2"]
LOW_HALF = 0xFFFFFFFF


def file_facts(facts: DataFrame) -> DataFrame:
    """``(file, h1, h2, times)``: how often each file holds each fact, a fact being
    named by two 64-bit hashes. A hash skips nulls, so flags stand in for them."""
    parts = [part for c in KEYS for part in (F.col(c), F.col(c).isNull())]
    hashes = [F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in zip(("first", "second"), FACT, strict=True)]
    return facts.select(F.col("source_file").alias("file"), *hashes).groupBy("file", *FACT).agg(F.count("*").alias("times"))


def file_classes(counted: DataFrame) -> DataFrame:
    """``(file, class, size)``: the smallest name among the files with the same facts,
    repetitions included, and their number of facts."""
    # Hashing the count with the fact and adding up halves keeps the sums far from overflow.
    hashes = [F.xxhash64(F.lit(seed), *FACT, "times") for seed in ("first", "second")]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(LOW_HALF)))]
    names = [f"sum{k}" for k in range(len(halves))]
    sums = [F.sum(half).alias(name) for half, name in zip(halves, names, strict=True)]
    files = counted.groupBy("file").agg(F.sum("times").alias("size"), *sums)
    same = files.groupBy("size", *names).agg(F.min("file").alias("class"))
    return files.join(same, ["size", *names]).select("file", "class", "size")


def similar_classes(counted: DataFrame, classes: DataFrame, share: float) -> DataFrame:
    """``(a, b, shared)`` for the classes that share at least ``share`` of the smaller one's facts."""
    sizes = classes.where("file = class").select("file", "size")
    held = join_small(counted, sizes, "file", "inner")
    spread = held.groupBy(*FACT).agg(F.count("*").alias("files")).where("files > 1")
    common = held.join(spread, FACT).withColumn("level", F.floor(F.log2("files")).cast("int"))
    common = stage(common, "common-facts")

    # A file's facts by level of frequency: a few dozen sums a file, however large it is.
    levels = common.groupBy("file", "size", "level").agg(F.sum("times").alias("times"))
    from_top = Window.partitionBy("file").orderBy(F.desc("level"))
    levels = levels.withColumn("frequent", F.sum("times").over(from_top.rowsBetween(Window.unboundedPreceding, 0)))
    too_few = F.col("frequent") < share * F.col("size")
    searched = levels.groupBy("file").agg(
        F.max(F.when(~too_few, F.col("level"))).alias("top"), F.coalesce(F.max(F.when(too_few, F.col("frequent"))), F.lit(0)).alias("rest")
    )
    searched = stage(searched.where("top is not null"), "searched-levels")

    mine = join_small(common, searched, "file", "inner").select(
        F.col("file").alias("a"), F.col("size").alias("a_size"), *FACT, F.col("times").alias("a_times"), "level", "top", "rest"
    )
    others = common.select(F.col("file").alias("b"), F.col("size").alias("b_size"), *FACT, F.col("times").alias("b_times"))
    larger = (F.col("b_size") > F.col("a_size")) | ((F.col("b_size") == F.col("a_size")) & (F.col("b") > F.col("a")))
    both = F.sum(F.least("a_times", "b_times")).alias("shared")
    rare = mine.where("level <= top").join(others, FACT).where(larger).groupBy("a", "b", "a_size", "rest").agg(both)
    likely = stage(rare.where(F.col("shared") + F.col("rest") >= share * F.col("a_size")).drop("rest"), "likely-pairs")

    frequent = mine.where("level > top").select("a", *FACT, "a_times")
    frequent = frequent.join(likely.select("a", "b"), "a").join(others, ["b", *FACT]).groupBy("a", "b").agg(both)
    total = likely.select("a", "b", "shared").union(frequent).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    return total.join(likely.select("a", "b", "a_size"), ["a", "b"]).where(F.col("shared") >= share * F.col("a_size")).select("a", "b", "shared")


def unmarked_corrections(facts: DataFrame, files: DataFrame, versions: DataFrame, share: float = 0.5) -> DataFrame:
    """Pairs of files that share at least ``share`` of the smaller one's facts.

    ``facts`` holds the clean rows of all files (``source_file`` and the fact's
    columns); a fact found m times in one file and n times in the other is shared
    min(m, n) times. Left out are files with exactly the same facts, which are plain
    copies, and files for which ``versions`` names the same current file, since the
    manifest marks their correction. ``file_name`` is the later delivery by the manifest
    ``files``; files it lacks come before all others, and equal times go by name.
    """
    counted = stage(file_facts(facts), "file-facts")
    classes = stage(file_classes(counted), "file-classes")
    found = similar_classes(counted, classes, share)

    known = files.select(F.col("file_name").alias("file"), "delivered_at")
    known = known.join(versions.select(F.col("file_name").alias("file"), "current_file"), "file", "left")
    members = classes.join(known, "file", "left")
    sides = [members.select(F.col("class").alias(side), F.struct("delivered_at", "file", "size", "current_file").alias(f"of_{side}")) for side in "ab"]
    pairs = found.join(sides[0], "a").join(sides[1], "b")
    pairs = pairs.where(~F.coalesce(F.col("of_a.current_file") == F.col("of_b.current_file"), F.lit(False)))
    # Structs compare field by field with nulls first: by time of delivery, then by name.
    pairs = pairs.select("shared", F.greatest("of_a", "of_b").alias("later"), F.least("of_a", "of_b").alias("earlier"))
    return pairs.select(
        F.col("later.file").alias("file_name"),
        F.col("earlier.file").alias("similar_file"),
        F.col("later.size").alias("rows"),
        F.col("earlier.size").alias("similar_rows"),
        F.col("shared").alias("shared_rows"),
    )
