"""Loading line by line: good lines are kept, bad ones set aside with their reason.

Where the other loads judge whole files, this one judges every row and line alone, so
a faulty file loses its faulty lines only. Loaded and set-aside lines together are all
data lines that were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import parse_year
from airledger.operators.clean import DEFAULT_RULES, FACT_COLUMNS, CleanRules, classify, tokens_to_null
from airledger.plans.load import StarPaths, read_stored, write_fact
from airledger.plans.table_sets import TableSets
from airledger.session import release_staged, stage, staged_paths
from airledger.sources.delivery import MIN_WIDTH, headers, split_lines
from airledger.sources.tables import RAW_FIELDS

FACT_TABLE, SET_ASIDE_TABLE = "facts", "set_aside"
PLACE = ("origin", "file_name", "line_no")
SET_ASIDE = "origin string, file_name string, line_no bigint, reason string, text string"


def judged_lines(rows: DataFrame, lines: DataFrame, rules: CleanRules = DEFAULT_RULES) -> DataFrame:
    """Every delivered row and data line as a typed fact, or with the ``reason`` to set
    it aside and its ``text`` as delivered (a row's as JSON)."""
    own = rows.select(
        F.lit("rows").alias("origin"), F.col("source_file").alias("file_name"), "line_no", *RAW_FIELDS,
        F.to_json(F.struct(*RAW_FIELDS)).alias("text"), F.lit(None).cast("string").alias("misfit"),
    )
    misfit = F.when(F.coalesce("width", F.lit(0)) < MIN_WIDTH, F.lit("short_header")).when(~F.col("fits"), F.lit("surplus_fields"))
    split = split_lines(lines, headers(lines), "left").select(
        F.lit("lines").alias("origin"), "file_name", "line_no", *RAW_FIELDS, F.col("line").alias("text"), misfit.alias("misfit")
    )
    needed = [c for c in FACT_COLUMNS if c != "value"]
    nulled = tokens_to_null(own.unionByName(split).select(*PLACE, *needed, "value", "text", "misfit"), needed)
    reason = (
        F.when(F.col("misfit").isNotNull(), F.col("misfit"))
        .when(~F.col("is_complete"), F.lit("missing_field"))
        .when(F.col("bad_value"), F.lit("not_a_number"))
        .when(F.col("parsed_value") == rules.sentinel, F.lit("placeholder_value"))
        .when(F.col("substance").isin(*rules.markers), F.lit("marker_substance"))
    )
    judged = classify(nulled, rules, fail_on_bad_value=False).withColumn("reason", reason)
    return judged.select(
        *PLACE, "section", "code", "substance", F.col("parsed_value").alias("value"), "oktmo_code", parse_year(F.col("year")).alias("year"),
        "reason", F.when(F.col("reason").isNotNull(), F.col("text")).alias("text"),
    )


def load_with_quarantine(spark: SparkSession, rows: DataFrame, lines: DataFrame, root: str, rules: CleanRules = DEFAULT_RULES) -> DataFrame:
    """Write the loaded lines, by year, and the set-aside ones, and publish both at once;
    return the latter. A rerun, also after a stop, replaces both tables by the same."""
    earlier = staged_paths()
    judged = stage(judged_lines(rows, lines, rules), "judged-lines")
    sets = TableSets(spark, root)
    paths = StarPaths(folder := sets.new_folder())
    write_fact(judged.where("reason is null").drop("reason", "text"), paths.table(FACT_TABLE))
    judged.where("reason is not null").select(*PLACE, "reason", "text").write.parquet(paths.table(SET_ASIDE_TABLE))
    sets.publish(folder)
    release_staged(spark, keep=earlier)
    return read_stored(spark, paths.table(SET_ASIDE_TABLE), SET_ASIDE)
