"""The star schema built from clean rows: the fact table and three dimensions.

``air_emissions`` holds one row per clean row (repeats kept). The dimensions
are distinct on all their columns, not on their key: a code with two
descriptions, or a renamed territory, has two rows, and joining on the key
alone multiplies its facts. Reports keep that behaviour on purpose; see
:mod:`airledger.operators.enrich`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.clean import FACT_COLUMNS

FACT_TABLE = "air_emissions"
INDICATOR_TABLE = "indicator_codes"
SUBSTANCE_TABLE = "substance_types"
LOCATION_TABLE = "location_codes"

#: Columns of the stored tables. Reading with them also works for a table without rows,
#: which leaves no file to infer columns from.
SCHEMAS = {
    FACT_TABLE: "section string, code string, substance string, value double, oktmo_code string, year int",
    INDICATOR_TABLE: "code string, indicator string",
    SUBSTANCE_TABLE: "substance string, source_type string",
    LOCATION_TABLE: "oktmo_code string, municipal_formation string, municipal_district string, region string",
}

DIMENSION_EXTRAS = ("indicator", "source_type", "municipal_formation", "municipal_district", "region")


def fact(clean: DataFrame) -> DataFrame:
    """The fact table's six columns, one row per clean row."""
    return clean.select(*FACT_COLUMNS)


def indicator_dim(clean: DataFrame) -> DataFrame:
    """Distinct (code, indicator) pairs; NULL indicators form one value."""
    return clean.select("code", "indicator").distinct()


def substance_dim(clean: DataFrame, order: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Per substance, the source_type of its first clean row in file order
    (by default ``source_file``, then ``line_no``), even when that value is
    NULL. ``min_by`` is a partial aggregate, so a substance holding a large
    share of rows is reduced on the map side."""
    order = F.struct(*order)
    return clean.groupBy("substance").agg(F.min_by("source_type", order).alias("source_type"))


def location_dim(clean: DataFrame) -> DataFrame:
    """Distinct territory 4-tuples; NULLs count as equal."""
    return clean.select("oktmo_code", "municipal_formation", "municipal_district", "region").distinct()


def order_dim(dim: DataFrame, key: str) -> DataFrame:
    """A dimension sorted by its key, NULLs last."""
    return dim.orderBy(F.asc_nulls_last(key))


def table_counts(counts: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and a ``total`` row, from a name -> table mapping.

    Every count is a distributed aggregate; the rows are combined with a union
    and a rollup, so no count passes through the driver.
    """
    parts = [df.select(F.lit(name).alias("table_name")) for name, df in counts.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return (
        rows.rollup("table_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.coalesce("table_name", F.lit("total")).alias("table_name"), "rows")
    )


def star_counts(clean: DataFrame) -> DataFrame:
    """Row counts of the fact table and the three dimensions that ``clean``
    yields, and their total, from one scan of the clean rows.

    Distinct counts run over structs so that NULL members count as values,
    exactly as the dimensions' ``distinct`` does.
    """
    counts = clean.agg(
        F.count(F.lit(1)).alias(FACT_TABLE),
        F.count_distinct(F.struct("code", "indicator")).alias(INDICATOR_TABLE),
        F.count_distinct(F.struct("substance")).alias(SUBSTANCE_TABLE),
        F.count_distinct(
            F.struct("oktmo_code", "municipal_formation", "municipal_district", "region")
        ).alias(LOCATION_TABLE),
    )
    names = (FACT_TABLE, INDICATOR_TABLE, SUBSTANCE_TABLE, LOCATION_TABLE)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    entries = [F.struct(F.lit(n).alias("table_name"), F.col(n).alias("rows")) for n in names]
    entries.append(F.struct(F.lit("total").alias("table_name"), total.alias("rows")))
    return counts.select(F.explode(F.array(*entries)).alias("t")).select("t.*")
