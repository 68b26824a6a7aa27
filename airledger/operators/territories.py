"""Keys and names of indicators and territories as they were delivered.

Names vary, codes get damaged, and some rows have no code at all. These operators
choose one description for each key, date the names of a territory, repair codes and
find the territory of rows by their names. Everything that compares names works on
distinct names, whose number depends on the catalogs and not on the facts.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airledger.operators.joins import join_small

NAMES = ("municipal_formation", "municipal_district", "region")
CODE_DIGITS = 8


def most_frequent(rows: DataFrame, keys: list[str], columns: list[str], weight: Column | None = None) -> DataFrame:
    """For each key combination, the combination of ``columns`` on most rows.

    Ties go to the smallest, column by column, NULL last. ``variants`` counts the
    combinations and ``rows`` the rows of the one kept. Both steps are partial
    aggregates, so a key that holds most rows is combined where its rows are.
    """
    counted = rows.groupBy(*keys, *columns).agg(F.sum(weight if weight is not None else F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("n"), *[part for k, c in enumerate(columns) for part in (F.col(c).isNull().alias(f"u{k}"), F.col(c).alias(f"c{k}"))])
    best = counted.groupBy(*keys).agg(
        F.min_by(F.struct(*columns), order).alias("kept"), F.count(F.lit(1)).alias("variants"), F.max("n").alias("rows")
    )
    return best.select(*keys, "kept.*", "variants", "rows")


def description_counts(clean: DataFrame) -> DataFrame:
    """How many rows have each combination of keys and descriptions."""
    return clean.groupBy("code", "indicator", "oktmo_code", *NAMES).agg(F.count(F.lit(1)).alias("n"))


def unique_key_dimensions(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Indicator and territory dimensions with one row per key, from ``description_counts``."""
    indicators = most_frequent(counts.where("code is not null"), ["code"], ["indicator"], F.col("n"))
    return indicators, most_frequent(counts.where("oktmo_code is not null"), ["oktmo_code"], list(NAMES), F.col("n"))


def territory_history(clean: DataFrame) -> DataFrame:
    """The names of each territory with the years they were in use.

    ``valid_to`` is NULL for the latest names. Years without rows belong to the names
    before them, so facts join on code and year without being multiplied.
    """
    yearly = most_frequent(clean.where("oktmo_code is not null and year is not null"), ["oktmo_code", "year"], list(NAMES))
    order = Window.partitionBy("oktmo_code").orderBy("year")
    names = F.struct(*NAMES)
    changed = yearly.withColumn("same", names.eqNullSafe(F.lag(names).over(order))).where(~F.col("same"))
    return changed.select(
        "oktmo_code", F.col("year").alias("valid_from"), (F.lead("year").over(order) - 1).alias("valid_to"), *NAMES
    )


def _known(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """The keys of a dimension as column ``name``, with a flag that says so."""
    return dimension.where(F.col(key).isNotNull()).select(F.col(key).alias(name), F.lit(True).alias(f"{name}_known")).distinct()


def repair_keys(clean: DataFrame, indicator_codes: DataFrame, location_codes: DataFrame) -> DataFrame:
    """``clean`` with damaged codes repaired and the flags ``code_repaired`` and
    ``territory_repaired``.

    A code loses spaces around it and lower case; a territory code of digits gets its
    leading zeros back. Only a key that its dimension lacks is touched, and only if the
    repaired one is there, so repairing again changes nothing.
    """
    short = F.col("oktmo_code").rlike(f"^[0-9]{{1,{CODE_DIGITS - 1}}}$")
    repairs = (
        ("code", indicator_codes, F.upper(F.trim("code")), "code_repaired"),
        ("oktmo_code", location_codes, F.when(short, F.lpad("oktmo_code", CODE_DIGITS, "0")), "territory_repaired"),
    )
    out = clean
    for key, dimension, repaired, flag in repairs:
        out = join_small(out.withColumn("_new", repaired), _known(dimension, key, key), key, "left")
        out = join_small(out, _known(dimension, key, "_new"), "_new", "left")
        out = out.withColumn(flag, F.col(key).isNotNull() & F.col(f"{key}_known").isNull() & F.col("_new_known").isNotNull())
        out = out.withColumn(key, F.when(F.col(flag), F.col("_new")).otherwise(F.col(key))).drop("_new", "_new_known", f"{key}_known")
    return out.select(*clean.columns, "code_repaired", "territory_repaired")


def plain_name(name: str) -> str:
    """A name without differences in case, spaces and the composition of letters."""
    return re.sub(" +", " ", unicodedata.normalize("NFC", name)).strip(" ").casefold()


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def codes_by_names(names: DataFrame, location_codes: DataFrame) -> DataFrame:
    """The territory code of each combination of names that fits exactly one code.

    Returns the combinations as delivered with ``found_code``. Names are compared by
    ``plain_name``; NULL fits NULL only.
    """
    plain = [_plain_names(c).alias(f"plain_{c}") for c in NAMES]
    keys = [f"plain_{c}" for c in NAMES]
    codes = location_codes.where("oktmo_code is not null").select(*plain, "oktmo_code").groupBy(*keys)
    codes = codes.agg(F.count_distinct("oktmo_code").alias("codes"), F.min("oktmo_code").alias("found_code")).where("codes = 1")
    asked = names.select(*NAMES).distinct().select(*NAMES, *[p.alias(f"asked_{c}") for p, c in zip(plain, NAMES, strict=True)])
    same = [F.col(f"asked_{c}").eqNullSafe(F.col(f"plain_{c}")) for c in NAMES]
    return asked.join(codes, same).select(*NAMES, "found_code")


def without_known_code(clean: DataFrame, location_codes: DataFrame) -> DataFrame:
    """Rows whose territory code is missing or unknown."""
    return join_small(clean, _known(location_codes, "oktmo_code", "oktmo_code"), "oktmo_code", "left_anti")


def locate_rows(rows: DataFrame, location_codes: DataFrame) -> DataFrame:
    """The rows with a region whose names lead to one territory, with its ``found_code``."""
    named = rows.where("region is not null")
    codes = codes_by_names(named, location_codes).select(*[F.col(c).alias(f"its_{c}") for c in NAMES], "found_code")
    same = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in NAMES]
    return named.join(codes, same).drop(*[f"its_{c}" for c in NAMES])
