"""The load job: delivered rows -> validated Parquet star schema.

Order of work, chosen so that a failure leaves earlier tables intact:

1. One scan of the delivered rows classifies and types every complete row
   and stages them outside the output folder. A non-numeric value fails here,
   before anything is written there.
2. The fact table is written partitioned by ``year``; a range partitioning
   on (year, section, code, substance, territory, a hash of the row) splits a
   large year, and any frequent combination in it, over many files and sorts
   rows so Parquet min/max statistics skip row groups on the report filters.
3. The three dimensions are written from the same staged rows.
4. References are checked on the tables as written.

Every write replaces the table's earlier contents, so a rerun, also after a
stop at any point, leaves the same four tables and returns the same row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.operators import quality, star
from airledger.operators.clean import DEFAULT_RULES, CleanRules, classify, tokens_to_null
from airledger.functions.text import parse_year
from airledger.session import release_staged, stage, staged_paths

FACT_LAYOUT = ("year", "section", "code", "substance")
STAGED_TEXT = (
    "section",
    "code",
    "substance",
    "oktmo_code",
    "year",
    "value",
    "indicator",
    "source_type",
    "municipal_formation",
    "municipal_district",
    "region",
)

SUMMARY_SCHEMA = (
    "rows_read bigint, rows_complete bigint, rows_clean bigint, indicator_rows bigint, "
    "substance_rows bigint, location_rows bigint, total_rows bigint, orphan_codes bigint, "
    "orphan_substances bigint, orphan_territories bigint, status string"
)


@dataclass(frozen=True)
class StarPaths:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def stage_complete_rows(
    raw: DataFrame,
    rules: CleanRules = DEFAULT_RULES,
    keys: tuple[str, ...] = ("source_file", "line_no"),
    fail_on_bad_value: bool = True,
) -> DataFrame:
    """Complete rows, typed, with ``is_clean`` and ``bad_value``; fails on a
    non-numeric value unless told to mark it only. ``keys`` identify a row and
    give file order."""
    pushed = raw
    for name in rules.required:
        pushed = pushed.where(F.col(name).isNotNull())
    nulled = tokens_to_null(pushed.select(*keys, *STAGED_TEXT), [c for c in STAGED_TEXT if c != "value"])
    classified = classify(nulled, rules, fail_on_bad_value).where(F.col("is_complete"))
    value = F.col("parsed_value")
    return classified.select(
        *keys,
        "section",
        "code",
        "substance",
        "oktmo_code",
        parse_year(F.col("year")).alias("year"),
        value.alias("value"),
        *STAGED_TEXT[6:],
        "is_clean",
        "bad_value",
    )


def write_fact(fact: DataFrame, path: str) -> None:
    (
        fact.repartitionByRange(*FACT_LAYOUT, "oktmo_code", F.xxhash64(*fact.columns))
        .sortWithinPartitions(*FACT_LAYOUT, "oktmo_code")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")  # years that are gone go from the table too
        .partitionBy("year")
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A stored table with its columns in schema order; also one without rows."""
    table = spark.read.schema(schema).parquet(path)
    columns = [c.name for c in schema] if isinstance(schema, StructType) else [c.split()[0] for c in schema.split(", ")]
    return table.select(*columns)


def read_star(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The four stored tables of a load, by name. A filter on ``year`` over
    the fact table prunes its year partitions."""
    paths = StarPaths(out_dir)
    return {name: read_stored(spark, paths.table(name), schema) for name, schema in star.SCHEMAS.items()}


def write_dimension(dim: DataFrame, key: str, path: str) -> None:
    star.order_dim(dim, key).write.mode("overwrite").parquet(path)


def write_star(clean: DataFrame, out_dir: str, keys: tuple[str, ...] = ("source_file", "line_no")) -> None:
    """Write the fact table and the dimensions that the clean rows yield."""
    paths = StarPaths(out_dir)
    write_fact(star.fact(clean), paths.table(star.FACT_TABLE))
    write_dimension(star.indicator_dim(clean), "code", paths.table(star.INDICATOR_TABLE))
    write_dimension(star.substance_dim(clean, keys), "substance", paths.table(star.SUBSTANCE_TABLE))
    write_dimension(star.location_dim(clean), "oktmo_code", paths.table(star.LOCATION_TABLE))


def run_load(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    validate: bool = True,
    keys: tuple[str, ...] = ("source_file", "line_no"),
) -> DataFrame:
    """Clean ``raw``, write the star schema under ``out_dir`` and return the
    one-row run summary (counts, orphan keys, status). ``keys`` identify a
    delivered row and order rows as in their files (for rows read straight
    from files, :data:`airledger.sources.csv_files.ORDER_KEY`)."""
    earlier = staged_paths()
    staged = stage(stage_complete_rows(raw, keys=keys), "complete-rows")
    write_star(staged.where(F.col("is_clean")), out_dir, keys)

    tables = read_star(spark, out_dir)
    counts = {name: df.count() for name, df in tables.items()}
    orphans = {"code": 0, "substance": 0, "oktmo_code": 0}
    if validate:
        checked = quality.check_references(tables[star.FACT_TABLE], tables).collect()
        orphans = {row["key_column"]: row["missing_keys"] for row in checked}
    summary = (
        raw.count(),
        staged.count(),
        counts[star.FACT_TABLE],
        counts[star.INDICATOR_TABLE],
        counts[star.SUBSTANCE_TABLE],
        counts[star.LOCATION_TABLE],
        sum(counts.values()),
        orphans["code"],
        orphans["substance"],
        orphans["oktmo_code"],
        "COMPLETED",
    )
    release_staged(spark, keep=earlier)
    return spark.createDataFrame([summary], SUMMARY_SCHEMA)


def write_current_fact(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write clean rows (with source file and line) as a fact table
    partitioned by year, replacing earlier contents, and read it back."""
    write_fact(rows, path)
    return read_stored(spark, path, rows.schema)
