"""Loading delivered text files one file at a time, in parallel.

Every file is judged on its own: it fails when its header has fewer than
fourteen fields (no value column) or when one of its complete rows carries a
value that is not a number. A failing file contributes nothing and the other
files load normally. All files are judged in one distributed pass: the
per-file verdict is an aggregate by ``file_name``, partial on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import parse_year
from airledger.operators.clean import DEFAULT_RULES, CleanRules, classify, tokens_to_null
from airledger.operators.joins import join_small
from airledger.plans.file_store import FileStore
from airledger.session import stage
from airledger.sources.delivery import MIN_WIDTH, headers, parse_lines

STATUS_TOO_FEW_COLUMNS = "too_few_columns"
STATUS_BAD_VALUE = "bad_value"
STATUS_LOADED = "loaded"

FACTS = ("section", "code", "substance", "oktmo_code", "year", "value")


def typed_lines(lines: DataFrame, widths: DataFrame, rules: CleanRules = DEFAULT_RULES) -> DataFrame:
    """Every parsed line as a typed row with ``is_clean`` and ``bad_value`` (a complete
    row whose value does not read as a number, whatever its substance)."""
    parsed = parse_lines(lines, widths).select("file_name", "line_no", *FACTS)
    checked = classify(tokens_to_null(parsed, FACTS[:-1]), rules, fail_on_bad_value=False)
    return checked.select(
        "file_name", "line_no", *FACTS[:4], parse_year(F.col("year")).alias("year"), F.col("parsed_value").alias("value"),
        "is_clean", "bad_value", F.when(F.col("bad_value"), F.col("value")).alias("bad_text"),
    )


def value_format_errors(lines: DataFrame, rules: CleanRules = DEFAULT_RULES) -> DataFrame:
    """Delivered lines whose value would abort a load: file, line and value text."""
    bad = typed_lines(lines, headers(lines), rules).where("bad_value")
    return bad.select("file_name", "line_no", F.col("bad_text").alias("value"))


def load_files(lines: DataFrame, rules: CleanRules = DEFAULT_RULES, typed: DataFrame | None = None) -> DataFrame:
    """Clean rows of every delivered file that does not fail. Needs the shared
    checkpoint folder. ``typed`` may hold the :func:`typed_lines` of ``lines``."""
    typed = typed_lines(lines, headers(lines), rules) if typed is None else typed
    # A header that is too short leaves no parsed line, so only broken values are left to find.
    # The failing files are an aggregate over all lines, computed once and read back.
    failed = typed.where("bad_value").select("file_name").distinct()
    good = join_small(typed.where("is_clean"), failed, "file_name", "left_anti", materialize=True)
    return good.select("file_name", "line_no", *FACTS)


def load_into(spark: SparkSession, lines: DataFrame, root: str, rules: CleanRules = DEFAULT_RULES) -> DataFrame:
    """Load the files that the store at ``root`` has not seen and return all its
    fact rows. Failing files go on record with their reason and are not retried."""
    store = FileStore(spark, root)
    new = store.new(lines, "file_name")
    typed = stage(typed_lines(new, headers(new), rules), "typed-lines")
    rows = load_files(new, rules, typed)
    store.append({"facts": rows}, file_status(new, rules, typed))
    return store.read("facts", rows)


def file_status(lines: DataFrame, rules: CleanRules = DEFAULT_RULES, typed: DataFrame | None = None) -> DataFrame:
    """Per delivered file: load status, rows parsed and rows loaded.

    The row counts and the value check come from one aggregate over the
    parsed rows; the rest are per-file tables. ``typed`` may hold the
    :func:`typed_lines` of ``lines``.
    """
    widths = headers(lines)
    typed = typed_lines(lines, widths, rules) if typed is None else typed
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.max(F.col("bad_value").cast("int")).alias("bad"),
        F.count_if(F.col("is_clean")).alias("rows_clean"),
    )
    files = lines.select("file_name").distinct()
    out = join_small(files, widths, "file_name", "left")
    out = join_small(out, per_file, "file_name", "left")
    # A file without a header line has no width and cannot load either.
    status = (
        F.when(F.coalesce(F.col("width"), F.lit(0)) < MIN_WIDTH, F.lit(STATUS_TOO_FEW_COLUMNS))
        .when(F.col("bad") == 1, F.lit(STATUS_BAD_VALUE))
        .otherwise(F.lit(STATUS_LOADED))
    )
    return out.select("file_name", status.alias("status"), "rows_read", "rows_clean").select(
        "file_name",
        "status",
        F.when(F.col("status") == STATUS_TOO_FEW_COLUMNS, F.lit(0))
        .otherwise(F.coalesce("rows_read", F.lit(0)))
        .cast("bigint")
        .alias("rows_read"),
        F.when(F.col("status") == STATUS_LOADED, F.coalesce("rows_clean", F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("rows_clean"),
    )
