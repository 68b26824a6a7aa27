"""Data-quality checks over the fact rows and the stored dimensions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.numeric import as_double, exact_sum
from airledger.operators.joins import join_small

log = logging.getLogger(__name__)

# (dimension table, key column) pairs checked against the fact rows.
REFERENCES = (
    ("indicator_codes", "code"),
    ("substance_types", "substance"),
    ("location_codes", "oktmo_code"),
)


def missing_keys(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """One row: ``missing_keys``, the distinct non-NULL fact keys for which
    ``key NOT IN (dimension keys)`` holds.

    With SQL ``NOT IN``, a single NULL among the dimension keys makes every
    test unknown, so the count is 0 then. The distinct fact keys are
    anti-joined with the distinct dimension keys; the NULL test is an
    aggregate of its own, and the two meet in a union, so nothing is
    collected and no nested-loop join is planned.
    """
    fact_keys = facts.where(F.col(key).isNotNull()).select(key).distinct()
    dim_keys = dim.where(F.col(key).isNotNull()).select(key).distinct()
    absent = join_small(fact_keys, dim_keys, key, "left_anti").agg(F.count(F.lit(1)).alias("absent"))
    nulls = dim.agg(F.count_if(F.col(key).isNull()).alias("nulls"))
    merged = absent.unionByName(nulls, allowMissingColumns=True).agg(
        F.max("absent").alias("absent"), F.max("nulls").alias("nulls")
    )
    return merged.select(
        F.when(F.col("nulls") > 0, F.lit(0)).otherwise(F.col("absent")).cast("bigint").alias("missing_keys")
    )


def check_references(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``(dimension, key_column, missing_keys)`` for the three references."""
    parts = [
        missing_keys(facts, dims[name], key).select(
            F.lit(name).alias("dimension"), F.lit(key).alias("key_column"), "missing_keys"
        )
        for name, key in REFERENCES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_rows(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose code, substance or territory code is unknown to the
    dimensions (NULL dimension keys ignored; a NULL territory is never
    missing). Each flag comes from a left join with the distinct keys."""
    flagged = facts.select("source_file", "line_no", "code", "substance", "oktmo_code")
    flags = []
    for name, key in REFERENCES:
        known = dims[name].where(F.col(key).isNotNull()).select(key).distinct().withColumn(f"known_{key}", F.lit(True))
        flagged = join_small(flagged, known, key, "left")
        flags.append(F.col(f"known_{key}").isNull() & F.col(key).isNotNull())
    code_missing, substance_missing, territory_missing = flags
    out = flagged.select(
        "source_file",
        "line_no",
        code_missing.alias("code_missing"),
        substance_missing.alias("substance_missing"),
        territory_missing.alias("territory_missing"),
    )
    return out.where(F.col("code_missing") | F.col("substance_missing") | F.col("territory_missing"))


def profile_tables(named: dict[str, DataFrame], sample_rows: int = 2, show: bool = True) -> DataFrame:
    """Rows, column names and an emptiness flag per table.

    With ``show``, prints ``sample_rows`` rows of every table and logs a
    warning for each empty one (small driver-side actions, bounded by the
    sample size).
    """
    parts = []
    for name, df in named.items():
        if show:
            df.show(sample_rows, truncate=60, vertical=False)
            if df.isEmpty():
                log.warning("table %s is empty", name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(", ".join(df.columns)).alias("column_names"),
                (F.col("rows") == 0).alias("is_empty"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validate_tables(tables: dict[str, DataFrame], facts: str) -> DataFrame:
    """Profile of a load's stored tables with ``missing_keys``: for a dimension, the
    fact keys it lacks; NULL for the fact table, named ``facts``.

    Shows two rows of each table and warns of empty tables and of missing keys,
    but never fails because of them. Only the three counts pass the driver.
    """
    checked = {r["dimension"]: r["missing_keys"] for r in check_references(tables[facts], tables).collect()}
    for name, missing in checked.items():
        if missing:
            log.warning("table %s lacks %d keys of the facts", name, missing)
    lacks = F.create_map(*[F.lit(x) for pair in checked.items() for x in pair])
    return profile_tables(tables).withColumn("missing_keys", F.try_element_at(lacks, F.col("table_name")))


def duplicate_records(clean: DataFrame) -> DataFrame:
    """Groups of identical fact records (NULLs equal) delivered two or more
    times, with the tonnes the repeats add."""
    keys = ["section", "code", "substance", "oktmo_code", "year", "value"]
    grouped = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files")
    )
    return grouped.where(F.col("copies") >= 2).select(
        *keys, "copies", "files", (F.col("value") * (F.col("copies") - 1)).alias("extra_tonnes")
    )


def fanout_inflation(positive_facts: DataFrame, enriched: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """For keys listed two or more times in their dimension and present in
    the facts: dimension rows, the facts' own sum and the sum after the join."""
    parts = []
    for name, key in (("indicator_codes", "code"), ("location_codes", "oktmo_code")):
        repeated = (
            dims[name].where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("dim_rows"))
            .where(F.col("dim_rows") >= 2)
        )
        # Only the repeated keys' rows are summed.
        fact_sum = join_small(positive_facts, repeated, key, "inner").groupBy(key, "dim_rows").agg(exact_sum("value").alias("fact_value"))
        joined_sum = join_small(enriched, repeated, key, "left_semi").groupBy(key).agg(exact_sum("value").alias("joined_value"))
        rows = join_small(fact_sum, joined_sum, key, "left")
        parts.append(
            rows.select(
                F.lit(name).alias("dimension"),
                F.col(key).alias("key_value"),
                F.col("dim_rows").cast("bigint").alias("dim_rows"),
                as_double("fact_value").alias("fact_value"),
                as_double("joined_value").alias("joined_value"),
            )
        )
    return parts[0].unionByName(parts[1])


def namesake_districts(location_codes: DataFrame) -> DataFrame:
    """District names used in two or more regions, with those regions."""
    pairs = location_codes.where(F.col("municipal_district").isNotNull() & F.col("region").isNotNull())
    grouped = pairs.groupBy("municipal_district").agg(F.sort_array(F.collect_set("region")).alias("region_list"))
    return grouped.where(F.size("region_list") >= 2).select(
        "municipal_district", F.size("region_list").cast("bigint").alias("regions"), "region_list"
    )


def label_collisions(catalog: DataFrame) -> DataFrame:
    """Labels carried by two or more substances, and the code a label resolves to."""
    grouped = catalog.groupBy("label").agg(F.sort_array(F.collect_set("substance")).alias("substances"))
    return grouped.where(F.size("substances") >= 2).select(
        "label", "substances", F.element_at("substances", -1).alias("chosen")
    )
