"""Delivered files and their corrections.

A corrected file names the file it replaces. Corrections can be corrected in
turn, so the figure that stands for a file is found by following the chain
to its end. Chains are followed with pointer jumping: every round joins the
per-file table with itself and doubles the distance covered, so a chain of
length L takes about log2(L) rounds, each a distributed join. The per-file
table is written to the shared checkpoint folder between rounds to keep the
plan short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.numeric import as_double, exact_sum, round_half_even
from airledger.operators.joins import join_small
from airledger.session import stage


def replacements(files: DataFrame) -> DataFrame:
    """``(x, y, y_at)`` for every file y that replaces x: y names x and arrives later."""
    known = files.select(F.col("file_name").alias("x"), F.col("delivered_at").alias("x_at"))
    claims = files.where(F.col("replaces_file").isNotNull()).select(
        F.col("file_name").alias("y"), F.col("delivered_at").alias("y_at"), F.col("replaces_file").alias("x")
    )
    return join_small(claims, known, "x", "inner").where(F.col("y_at") > F.col("x_at")).select("x", "y", "y_at")


def successors(files: DataFrame) -> DataFrame:
    """``(file_name, successor)`` for every file that has been replaced.

    When several files replace one, the latest (ties: greatest name) is its
    successor and the other replacing files get that file as successor too,
    unless something replaces them directly.
    """
    edges = replacements(files)
    chosen = edges.groupBy("x").agg(F.max_by("y", F.struct("y_at", "y")).alias("successor"))
    direct = chosen.select(F.col("x").alias("file_name"), "successor")
    siblings = (
        join_small(edges, chosen, "x", "inner")
        .where(F.col("y") != F.col("successor"))
        .select(F.col("y").alias("file_name"), "successor")
    )
    siblings = join_small(siblings, direct.select("file_name"), "file_name", "left_anti")
    return direct.unionByName(siblings)


def current_versions(files: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Per file: the file that currently stands for it, the steps taken to get
    there and whether the file is itself current."""
    succ = successors(files)
    state = join_small(files.select("file_name"), succ, "file_name", "left").select(
        "file_name",
        F.coalesce("successor", "file_name").alias("target"),
        F.when(F.col("successor").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("hops"),
    )
    while True:
        if checkpoint:
            state = stage(state, "file-versions")
        ahead = state.select(
            F.col("file_name").alias("target"), F.col("target").alias("next_target"), F.col("hops").alias("next_hops")
        )
        moved = join_small(state, ahead, "target", "left")
        pending = moved.where(F.col("next_hops") > 0)
        if pending.isEmpty():
            break
        state = moved.select(
            "file_name",
            F.when(F.col("next_hops") > 0, F.col("next_target")).otherwise(F.col("target")).alias("target"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
        )
    return state.select(
        "file_name",
        F.col("target").alias("current_file"),
        F.col("hops").cast("int").alias("hops"),
        (F.col("hops") == 0).alias("is_current"),
    )


def current_rows(clean: DataFrame, versions: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows of current files and of files the manifest does not list."""
    replaced = versions.where(~F.col("is_current")).select(F.col("file_name").alias(file_col))
    return join_small(clean, replaced, file_col, "left_anti")


def restated_values(clean: DataFrame, files: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Figures a correction changed against the file it replaces.

    Both files' clean rows are summed exactly per (section, code, substance,
    oktmo_code, year), NULL keys equal; a group is reported where the sums
    differ or one file lacks it. ``raw_files`` lists files that have rows.
    """
    keys = ["section", "code", "substance", "oktmo_code", "year"]
    present = raw_files.select(F.col("source_file").alias("f")).distinct()
    pairs = files.where(F.col("replaces_file").isNotNull()).select(
        "file_name", F.col("replaces_file").alias("replaced_file")
    )
    pairs = join_small(pairs, present.withColumnRenamed("f", "file_name"), "file_name", "left_semi")
    pairs = join_small(pairs, present.withColumnRenamed("f", "replaced_file"), "replaced_file", "left_semi")
    involved = pairs.select(F.explode(F.array("file_name", "replaced_file")).alias("source_file"))
    sums = join_small(clean, involved, "source_file", "left_semi").groupBy("source_file", *keys).agg(exact_sum("value").alias("total"))
    new_side = join_small(
        sums.withColumnRenamed("source_file", "file_name"), pairs, "file_name", "inner"
    ).select("file_name", "replaced_file", *keys, F.lit(None).cast("decimal(38,10)").alias("old"), F.col("total").alias("new"))
    old_side = join_small(
        sums.withColumnRenamed("source_file", "replaced_file"), pairs, "replaced_file", "inner"
    ).select("file_name", "replaced_file", *keys, F.col("total").alias("old"), F.lit(None).cast("decimal(38,10)").alias("new"))
    both = new_side.unionByName(old_side).groupBy("file_name", "replaced_file", *keys).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    changed = both.where(F.col("old").isNull() | F.col("new").isNull() | (F.col("old") != F.col("new")))
    return changed.select(
        "file_name", "replaced_file", *keys, as_double("old").alias("old_value"), as_double("new").alias("new_value")
    )


def utc_year(time: str, session_time_zone: str) -> Column:
    return F.year(F.to_utc_timestamp(F.col(time), session_time_zone))


def known_totals(clean: DataFrame, files: DataFrame, session_time_zone: str) -> DataFrame:
    """Rows and tonnes of each reporting year as known at the end of each calendar year.

    A file counts from the year it arrived in until the year in which another file
    replaces it, or replaces the file that it was to replace itself. The facts are
    summed once per file; those few sums are then counted in every year of their file's
    span, so later corrections cannot touch earlier years and no year needs a run.
    """
    edges = replacements(files).withColumn("end", utc_year("y_at", session_time_zone))
    next_rival = F.lead("end").over(Window.partitionBy("x").orderBy("y_at", "y"))
    ends = edges.select(F.col("x").alias("file_name"), "end").union(edges.select("y", next_rival))
    ends = ends.groupBy("file_name").agg(F.min("end").alias("end"))
    arrived = files.select("file_name", utc_year("delivered_at", session_time_zone).alias("start"))
    last = arrived.agg(F.max("start")).first()[0]
    spans = arrived.join(ends, "file_name", "left").select(
        F.col("file_name").alias("source_file"), "start", (F.coalesce("end", F.lit(last).cast("int") + 1) - 1).alias("until")
    )
    sums = clean.where("value > 0 and year is not null").groupBy("source_file", "year").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("value").alias("value")
    )
    counted = join_small(sums, spans.where("start <= until"), "source_file", "inner")
    yearly = counted.select(F.explode(F.sequence("start", "until")).alias("known_by"), "year", "rows", "value")
    return yearly.groupBy("known_by", "year").agg(F.sum("rows").alias("rows"), exact_sum("value").alias("value"))


def correction_impact(enriched: DataFrame, files: DataFrame, raw_files: DataFrame) -> DataFrame:
    """How far each correction moves the total and every region's and substance's total.

    One row per pair of a correction and the file it replaces, ``scope`` (``total``,
    ``region``, ``substance``) and ``item``, unmoved items included. ``raw_files`` lists
    the files that have rows; both files of a pair must be among them.
    """
    present = raw_files.select(F.col("source_file").alias("file")).distinct()
    pairs = replacements(files).select(F.col("y").alias("file_name"), F.col("x").alias("replaced_file"))
    for name in ("file_name", "replaced_file"):
        pairs = join_small(pairs, present.withColumnRenamed("file", name), name, "left_semi")
    pairs = stage(pairs, "corrections")
    sides = pairs.select(F.col("file_name").alias("source_file"), "*", F.lit(True).alias("new")).union(
        pairs.select(F.col("replaced_file").alias("source_file"), "*", F.lit(False))
    )
    sums = join_small(enriched, sides.select("source_file").distinct(), "source_file", "left_semi").groupBy("source_file", "region", "substance")
    sums = join_small(sums.agg(exact_sum("value").alias("value")), sides, "source_file", "inner")
    scopes = F.array(*[F.struct(F.lit(name).alias("scope"), item.alias("item")) for name, item in (
        ("total", F.lit(None).cast("string")), ("region", F.col("region")), ("substance", F.col("substance")))])
    moved = sums.select("file_name", "replaced_file", "new", "value", F.explode(scopes).alias("of")).select("*", "of.*").drop("of")
    moved = moved.where("scope = 'total' or item is not null")
    totals = pairs.select("*", F.lit(True).alias("new"), F.lit(0.0).alias("value"), F.lit("total").alias("scope"), F.lit(None).cast("string").alias("item"))
    out = moved.unionByName(totals).groupBy("file_name", "replaced_file", "scope", "item").agg(
        exact_sum(F.when(F.col("new"), 0.0).otherwise(F.col("value"))).alias("old_value"),
        exact_sum(F.when(F.col("new"), F.col("value")).otherwise(0.0)).alias("new_value"),
    )
    return out.withColumn("change", round_half_even(F.col("new_value") - F.col("old_value"), 6))


def manifest_reconciliation(files: DataFrame, emission_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared row counts against the data rows present per file."""
    from_rows = emission_rows.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("n"))
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    from_lines = (
        lines.where((F.col("line_no") != 1) & (text != F.lit("")))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = (
        files.select("file_name")
        .unionByName(emission_rows.select(F.col("source_file").alias("file_name")))
        .unionByName(lines.select("file_name"))
        .distinct()
    )
    found = from_rows.unionByName(from_lines).groupBy("file_name").agg(F.sum("n").alias("rows_found"))
    out = join_small(names, found, "file_name", "left")
    out = join_small(out, files.select("file_name", "declared_rows"), "file_name", "left")
    rows_found = F.coalesce("rows_found", F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        F.col("declared_rows").cast("bigint").alias("declared_rows"),
        rows_found.alias("rows_found"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == rows_found).alias("matches"),
    )


def delivery_lag(clean: DataFrame, files: DataFrame, session_time_zone: str) -> DataFrame:
    """Per reporting year: rows, least and greatest delivery lag in years and
    rows delivered more than a year late. The lag uses the UTC calendar year
    of the delivery time."""
    manifest = files.select(F.col("file_name").alias("source_file"), utc_year("delivered_at", session_time_zone).alias("delivered_year"))
    rows = join_small(clean.where(F.col("year").isNotNull()), manifest, "source_file", "inner")
    lag = (F.col("delivered_year") - F.col("year")).cast("int")
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(lag).alias("min_lag"),
        F.max(lag).alias("max_lag"),
        F.count_if(lag > 1).alias("late_rows"),
    )
