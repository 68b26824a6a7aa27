"""The enriched view every report reads, and the label catalogs.

``enriched_view`` joins the positive clean facts to the stored dimensions on
their keys alone, with plain equality (a NULL key matches nothing). Because
the stored dimensions are distinct on all columns rather than on the key, a
code with two descriptions or a territory listed under two names multiplies
its facts, and every sum over the view counts them again. This is the
documented behaviour of the reports; :mod:`airledger.operators.quality`
measures the effect (``fanout_inflation``).

The dimensions are small tables that the planner broadcasts by their size in bytes,
so the fact side is not shuffled for these joins and a hot territory code causes
no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.text import list_label
from airledger.operators.joins import join_small

ENRICHED_COLUMNS = (
    "source_file",
    "line_no",
    "section",
    "code",
    "substance",
    "value",
    "oktmo_code",
    "year",
    "indicator",
    "region",
    "municipal_district",
    "municipal_formation",
    "substance_name",
    "substance_display",
)

NO_DESCRIPTION = "(no description)"


def _usable(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def types_by_substance(substance_types: DataFrame) -> DataFrame:
    """Distinct non-empty source types per substance, ascending."""
    return (
        substance_types.where(_usable("source_type"))
        .groupBy("substance")
        .agg(F.sort_array(F.collect_set("source_type")).alias("types"))
    )


def substance_labels(types: DataFrame) -> DataFrame:
    """``substance_name`` and ``substance_display`` per substance.

    One type: both are the type. Several: the name is the first type and the
    display is ``code (t1, t2, ...)`` listing all of them.
    """
    n = F.size("types")
    first = F.element_at("types", 1)
    return types.select(
        "substance",
        first.alias("substance_name"),
        F.when(n == 1, first)
        .otherwise(F.concat(F.col("substance"), F.lit(" ("), F.array_join("types", ", "), F.lit(")")))
        .alias("substance_display"),
    )


def enriched_view(
    clean: DataFrame,
    indicator_codes: DataFrame,
    substance_types: DataFrame,
    location_codes: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Positive clean facts with descriptions, territory names and substance labels,
    and any ``extra`` columns of ``clean``.

    ``clean`` may be the clean rows (with ``source_file`` and ``line_no``) or
    the stored fact table, which has no row identity.
    """
    ids = [c for c in ("source_file", "line_no") if c in clean.columns]
    facts = clean.where(F.col("value") > 0).select(
        *ids, "section", "code", "substance", "value", "oktmo_code", "year", *extra
    )
    indicators = indicator_codes.select("code", "indicator")
    locations = location_codes.where(F.col("oktmo_code").isNotNull()).select(
        "oktmo_code", "region", "municipal_district", "municipal_formation"
    )
    labels = substance_labels(types_by_substance(substance_types))
    joined = join_small(facts, indicators, "code", "left")
    joined = join_small(joined, locations, "oktmo_code", "left")
    joined = join_small(joined, labels, "substance", "left")
    return joined.select(
        *ids,
        *ENRICHED_COLUMNS[2:12],
        F.coalesce("substance_name", "substance").alias("substance_name"),
        F.coalesce("substance_display", "substance").alias("substance_display"),
        *extra,
    )


def substance_catalog(substance_types: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """One display label per substance.

    Types are ordered by how many dimension rows carry them (most first, then
    by text). One type: the type. Several: ``code (t1, t2)``, with ``...``
    before the bracket beyond two. With ``clean``, substances of the clean
    rows (any value) that the dimension does not label are added, labelled
    with their own code. Callers that fall back to the code anyway (options,
    year-over-year labels) leave ``clean`` out and save a scan of the facts.
    """
    counted = (
        substance_types.where(_usable("source_type"))
        .groupBy("substance", "source_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = counted.groupBy("substance").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), F.col("source_type")))).alias("ranked")
    )
    types = F.transform("ranked", lambda r: r["source_type"])
    labelled = ranked.select(
        "substance",
        F.when(F.size(types) == 1, F.element_at(types, 1))
        .otherwise(F.concat(F.col("substance"), F.lit(" ("), list_label(types, ", ", 2), F.lit(")")))
        .alias("label"),
    )
    if clean is None:
        return labelled
    present = clean.where(F.col("substance").isNotNull()).select("substance").distinct()
    missing = join_small(present, labelled.select("substance"), "substance", "left_anti")
    return labelled.unionByName(missing.select("substance", F.col("substance").alias("label")))


def code_catalog(indicator_codes: DataFrame) -> DataFrame:
    """Descriptions per indicator code and the label ``code - d1; d2...``."""
    usable = indicator_codes.where(_usable("code") & F.col("indicator").isNotNull())
    grouped = usable.groupBy("code").agg(F.sort_array(F.collect_set("indicator")).alias("indicators"))
    return grouped.select(
        "code",
        "indicators",
        F.concat(F.col("code"), F.lit(" - "), list_label(F.col("indicators"), "; ", 2)).alias("label"),
    )
