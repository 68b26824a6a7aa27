"""Reading the delivered and stored tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy:
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EMISSION_ROWS = "emission_rows"
DELIVERY_LINES = "delivery_lines"
DELIVERY_FILES = "delivery_files"
INDICATOR_CODES = "indicator_codes"
SUBSTANCE_TYPES = "substance_types"
LOCATION_CODES = "location_codes"

# The fourteen raw fields of a delivered row, in file order.
RAW_FIELDS = (
    "section",
    "indicator",
    "unit",
    "code",
    "substance",
    "source_type",
    "emission_type",
    "location_level",
    "region",
    "municipal_district",
    "municipal_formation",
    "oktmo_code",
    "year",
    "value",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def emission_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EMISSION_ROWS)


def delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DELIVERY_LINES)


def delivery_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DELIVERY_FILES)


def dimensions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored indicator, substance and location dimensions."""
    return (
        read_table(spark, tables_dir, INDICATOR_CODES),
        read_table(spark, tables_dir, SUBSTANCE_TYPES),
        read_table(spark, tables_dir, LOCATION_CODES),
    )
