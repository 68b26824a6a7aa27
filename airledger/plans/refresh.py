"""The daily job: reporting tables from everything delivered so far.

Each delivered file is judged as a whole, whether it came as rows, as lines of text
or as both. A file that fails is set aside with its reason and, for the chain of
corrections, might as well never have arrived: whatever it was to replace keeps
standing, and a correction of the failed file corrects that instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators import quality, star
from airledger.operators.clean import DEFAULT_RULES, CleanRules
from airledger.operators.joins import join_small
from airledger.operators.redelivery import file_contents, files_not_counted, redelivered_files
from airledger.operators.versions import current_versions
from airledger.plans.delivery_load import STATUS_BAD_VALUE, STATUS_TOO_FEW_COLUMNS
from airledger.plans.load import STAGED_TEXT, StarPaths, read_star, read_stored, stage_complete_rows, write_star
from airledger.plans.table_sets import TableSets
from airledger.session import release_staged, stage, staged_paths
from airledger.sources.delivery import MIN_WIDTH, headers, parse_lines

# ``origin`` tells a file's rows from its lines, whose numbers may be the same.
KEYS = ("source_file", "origin", "line_no")
OUTCOMES_TABLE = "file_outcomes"
OUTCOMES = "file_name string, outcome string, reason string, rows_loaded bigint"


def without_failed(files: DataFrame, failed: DataFrame) -> DataFrame:
    """The manifest as if the failed files had never been sent.

    A correction that names a failed file names what that one named, over any number
    of failed files in a row. Each round doubles the distance that a pointer skips;
    pointers that still end at a failed file afterwards run in a circle and name nothing.
    """
    names = failed.select("file_name").distinct()
    skip = join_small(files, names, "file_name", "left_semi").select(F.col("file_name").alias("at"), F.col("replaces_file").alias("next"))
    skip = stage(skip, "failed-files")
    for _ in range(skip.count().bit_length()):
        ahead = skip.select(F.col("at").alias("next"), F.lit(True).alias("failed"), F.col("next").alias("beyond"))
        skip = stage(skip.join(ahead, "next", "left").select("at", F.when(F.col("failed"), F.col("beyond")).otherwise(F.col("next")).alias("next")), "failed-files")
    ends = skip.join(names.withColumnRenamed("file_name", "next"), "next", "left_anti").select(F.col("at").alias("replaces_file"), "next")
    at_failed = names.select(F.col("file_name").alias("replaces_file"), F.lit(True).alias("failed"))
    good = join_small(files, names, "file_name", "left_anti").join(at_failed, "replaces_file", "left").join(ends, "replaces_file", "left")
    return good.withColumn("replaces_file", F.when(F.col("failed"), F.col("next")).otherwise(F.col("replaces_file"))).drop("failed", "next")


def refresh_tables(
    spark: SparkSession, rows: DataFrame, lines: DataFrame, files: DataFrame, root: str, rules: CleanRules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the star schema under ``root`` and publish all its tables at once.

    Returns one row per delivered file: ``file_name, outcome, rows_loaded``, the outcome
    being ``failed``, ``redelivered``, ``replaced`` or ``loaded``. The published table
    ``file_outcomes`` has the failed files' reason too. A rerun, also after a stop at any
    point, gives the same tables.
    """
    earlier = staged_paths()
    delivered = rows.select("source_file", F.lit(0).alias("origin"), "line_no", *STAGED_TEXT)
    widths = headers(lines)
    parsed = parse_lines(lines, widths).select(F.col("file_name").alias("source_file"), F.lit(1).alias("origin"), "line_no", *STAGED_TEXT)
    typed = stage(stage_complete_rows(delivered.unionByName(parsed), rules, KEYS, fail_on_bad_value=False), "complete-rows")
    contents = stage(file_contents(rows, lines), "file-contents")

    sent_as_text = lines.select("file_name").distinct()
    narrow = join_small(sent_as_text, widths, "file_name", "left").where(F.coalesce("width", F.lit(0)) < MIN_WIDTH)
    broken = typed.where("bad_value").select(F.col("source_file").alias("file_name"))
    reasons = narrow.select("file_name", F.lit(STATUS_TOO_FEW_COLUMNS).alias("reason")).union(
        broken.select("file_name", F.lit(STATUS_BAD_VALUE).alias("reason"))
    )
    failed = stage(reasons.groupBy("file_name").agg(F.max("reason").alias("reason")), "failed-files")  # a narrow header comes first

    versions = current_versions(without_failed(files, failed))
    not_counted = files_not_counted(versions, redelivered_files(contents, files)).withColumnRenamed("outcome", "other")
    judged = join_small(join_small(contents.select("file_name"), failed, "file_name", "left"), not_counted, "file_name", "left")
    outcome = F.when(F.col("reason").isNotNull(), F.lit("failed")).otherwise(F.coalesce("other", F.lit("loaded")))
    judged = stage(judged.select("file_name", outcome.alias("outcome"), "reason"), "outcomes")

    loaded = judged.where("outcome = 'loaded'").select(F.col("file_name").alias("source_file"))
    clean = join_small(typed.where("is_clean"), loaded, "source_file", "left_semi")
    counts = clean.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("n"))

    sets = TableSets(spark, root)
    folder = sets.new_folder()
    write_star(clean, folder, KEYS)
    outcomes = join_small(judged, counts, "file_name", "left").select("file_name", "outcome", "reason", F.coalesce("n", F.lit(0)).alias("rows_loaded"))
    outcomes.write.parquet(StarPaths(folder).table(OUTCOMES_TABLE))
    quality.validate_tables(read_star(spark, folder), star.FACT_TABLE).collect()  # four rows; warns
    sets.publish(folder)
    release_staged(spark, keep=earlier)
    return read_outcomes(spark, root).select("file_name", "outcome", "rows_loaded")


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of each delivered file in the refresh that readers see."""
    return read_stored(spark, StarPaths(TableSets(spark, root).current()).table(OUTCOMES_TABLE), OUTCOMES)
