"""Incremental maintenance of the fact table as corrected files arrive.

Each run appends the rows of files that are new since the last one, in a single
write, and records the files that have been replaced. The current table is the
appended rows without those of replaced files: a merge-on-read layout, so a run
costs its own size and not the table's. Who replaces whom follows from delivery
times alone, so the result is the same whichever files arrive first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.joins import join_small
from airledger.operators.versions import successors
from airledger.plans.file_store import FileStore


def merge_corrected(spark: SparkSession, clean: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Take in the files of ``clean`` that the store at ``root`` lacks and return
    the current fact rows. ``files`` is the manifest known so far."""
    store = FileStore(spark, root)
    replaced = successors(files).select(F.col("file_name").alias("source_file"))
    new = store.new(clean, "source_file")
    names = new.select(F.col("source_file").alias("file_name"), F.lit("applied").alias("status")).distinct()
    store.append({"rows": new, "replaced": replaced}, names)
    return current_table(store, clean, replaced)


def current_table(store: FileStore, like: DataFrame, replaced: DataFrame) -> DataFrame:
    """Stored rows without those of replaced files, with the columns of ``like``."""
    gone = store.read("replaced", replaced).distinct()
    return join_small(store.read("rows", like), gone, "source_file", "left_anti").select(*like.columns)
