"""Files that were delivered again under a new name.

The manifest does not mark them, so they are recognised by their content: the
multiset of a file's rows and lines. Each row is hashed to 128 bits, and the sums of
the hashes, which no order changes and every repetition does, stand for the file
together with its number of rows. One partial aggregate over all delivered data
gives them; everything after it handles one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import join_small
from airledger.sources.tables import RAW_FIELDS

LOW_HALF = 0xFFFFFFFF


def _sums(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row, each as two halves so that sums cannot overflow.

    A hash skips nulls; the flags keep a null apart from a shift of its neighbours.
    """
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    hashes = [F.xxhash64(F.lit(seed), *parts) for seed in ("first", "second")]
    return [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(LOW_HALF)))]


def file_contents(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file_name, rows, content)`` of every file with rows or lines; equal
    ``content`` means equal rows and lines, whatever their order."""
    names = ["h1", "h2", "h3", "h4"]
    of_rows = rows.select(F.col("source_file").alias("file_name"), *[c.alias(n) for c, n in zip(_sums(list(RAW_FIELDS)), names, strict=True)])
    of_lines = lines.select("file_name", *[c.alias(n) for c, n in zip(_sums(["line"]), names, strict=True)])
    summed = of_rows.unionByName(of_lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(n).alias(n) for n in names])
    return summed.select("file_name", "rows", F.concat_ws(":", "rows", *names).alias("content"))


def redelivered_files(contents: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose content an earlier file already delivered: ``file_name,
    original_file, rows``. A file that names the file it replaces is a correction
    and not listed, but may be an original. Files missing in the manifest ``files``
    have no delivery time and are left out."""
    known = contents.join(files.select("file_name", "delivered_at", "replaces_file"), "file_name")
    firsts = known.groupBy("content").agg(F.min_by("file_name", F.struct("delivered_at", "file_name")).alias("original_file"))
    again = known.where(F.col("replaces_file").isNull()).join(firsts, "content").where("file_name != original_file")
    return again.select("file_name", "original_file", "rows")


def files_not_counted(versions: DataFrame, copies: DataFrame) -> DataFrame:
    """``(file_name, outcome)`` of the files whose rows would count twice.

    ``redelivered``: an earlier file holds the same. ``replaced``: a later file
    corrects it, or corrects a copy of it. Files listed for both reasons are
    ``redelivered``.
    """
    old = versions.where(~F.col("is_current")).select("file_name")
    of_copies = join_small(copies, old, "file_name", "left_semi").select(F.col("original_file").alias("file_name"))
    replaced = old.union(of_copies).withColumn("outcome", F.lit("replaced"))
    both = copies.select("file_name", F.lit("redelivered").alias("outcome")).union(replaced)
    return both.groupBy("file_name").agg(F.min("outcome").alias("outcome"))  # 'redelivered' sorts first
