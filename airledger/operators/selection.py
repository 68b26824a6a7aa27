"""User selections over the enriched view: facets, options, defaults, filters.

A :class:`Selection` is what a dashboard user picks. It turns into one
``Column`` predicate, so Catalyst pushes it into the scan (and, on the stored
fact table partitioned by year, prunes year partitions).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.text import section_key
from airledger.operators.enrich import NO_DESCRIPTION
from airledger.operators.joins import join_small
from airledger.session import stage

REGION = "region"
DISTRICT = "municipal_district"
LEVELS = {"region": REGION, "district": DISTRICT, REGION: REGION, DISTRICT: DISTRICT}

FACET_COLUMNS = ("section", "year", "region", "substance", "code")


@dataclass(frozen=True)
class Selection:
    """One section (or none) and lists of years, regions, substances and codes.

    An empty list means no filter on that column; NULL never matches a given
    value. ``level`` chooses whether reports group by region or by district.
    """

    section: str | None = None
    years: tuple[int, ...] = ()
    regions: tuple[str, ...] = ()
    substances: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()
    level: str = "region"

    @property
    def level_column(self) -> str:
        return LEVELS[self.level]

    def predicate(self) -> Column:
        cond = F.lit(True)
        if self.section is not None:
            cond = cond & (F.col("section") == F.lit(self.section))
        for column, values in (
            ("year", self.years),
            ("region", self.regions),
            ("substance", self.substances),
            ("code", self.codes),
        ):
            if values:
                cond = cond & F.col(column).isin(*values)
        return cond


# The whole first section, with no other filter: the default view of the
# report jobs.
SECTION_ONE = Selection(section="1")


def selected_rows(enriched: DataFrame, selection: Selection) -> DataFrame:
    return enriched.where(selection.predicate())


def is_empty_flags(enriched: DataFrame, selections: dict[str, Selection]) -> DataFrame:
    """One row per named selection with ``is_empty``.

    Each check stops at the first matching row of every partition (a limit of
    one), so it does not scan more than needed.
    """
    parts = [
        selected_rows(enriched, sel)
        .limit(1)
        .agg((F.count(F.lit(1)) == 0).alias("is_empty"))
        .select(F.lit(name).alias("selection"), "is_empty")
        for name, sel in selections.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def facets(enriched: DataFrame) -> DataFrame:
    """Distinct non-NULL values of section, year, region, substance and code,
    one row per (facet, value); years as decimal text."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value")) for c in FACET_COLUMNS]
    )
    return (
        enriched.select(F.explode(entries).alias("f"))
        .select("f.facet", "f.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


def _positions(options: DataFrame, key: str) -> DataFrame:
    # The option lists are the distinct substances or codes of the data: a
    # short list whatever the size of the facts, so one ordered window is fine.
    order = Window.orderBy(F.col("label"), F.col(key))
    return options.withColumn("position", F.row_number().over(order))


def substance_options(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Substances present in the view with their catalog label (or their own
    code), numbered by label then code."""
    present = enriched.where(F.col("substance").isNotNull()).select("substance").distinct()
    return label_substances(present, catalog)


def label_substances(present: DataFrame, catalog: DataFrame) -> DataFrame:
    """Numbered options for the distinct substances in ``present``."""
    labelled = join_small(present, catalog.select("substance", "label"), "substance", "left").select(
        "substance", F.coalesce("label", "substance").alias("label")
    )
    return _positions(labelled, "substance")


def code_options(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Codes present in the view with their catalog label, or
    ``code - (no description)``, numbered by label then code."""
    present = enriched.where(F.col("code").isNotNull()).select("code").distinct()
    labelled = join_small(present, catalog.select("code", "label"), "code", "left").select(
        "code",
        F.coalesce("label", F.concat(F.col("code"), F.lit(" - " + NO_DESCRIPTION))).alias("label"),
    )
    return _positions(labelled, "code")


def resolve_labels(options: DataFrame, labels: DataFrame, key: str = "substance") -> DataFrame:
    """Chosen labels mapped back to codes: per label that an option carries,
    the greatest code with it. Unknown labels give no row."""
    chosen = labels.select("label").distinct()
    return (
        join_small(options.select("label", key), chosen, "label", "left_semi")
        .groupBy("label")
        .agg(F.max(key).alias(key))
    )


def resolve_selection(
    section: DataFrame, substance_labels: DataFrame, code_labels: DataFrame, substances: DataFrame, codes: DataFrame
) -> DataFrame:
    """Everything picked in the selection panel as keys: ``field, label, key_value``.

    The first three tables hold the chosen texts in a column ``label``; ``substances``
    and ``codes`` are the option lists they were picked from. The section's key is the
    text before its first `` - `` and is not looked up. Labels that no option carries
    give no row, and a table without rows means no filter.
    """
    chosen_section = section.where("label is not null").select("label", section_key("label").alias("key_value")).distinct()
    return (
        chosen_section.select(F.lit("section").alias("field"), "label", "key_value")
        .union(resolve_labels(substances, substance_labels).select(F.lit("substance"), "label", "substance"))
        .union(resolve_labels(codes, code_labels, "code").select(F.lit("code"), "label", "code"))
    )


def _one_row(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Merge one-row frames that each fill some columns into a single row."""
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def default_selection(enriched: DataFrame, catalog: DataFrame, n_regions: int = 3, n_substances: int = 3) -> DataFrame:
    """The selection shown before any choice: least section, greatest year,
    region level, the first regions by name and the first substances by
    option position (resolved through their labels), no codes.

    Everything comes from the facets, which take one pass over the view and
    are written once to the shared folder: a short list of distinct values.
    """
    values = stage(facets(enriched), "facets")

    def facet(name: str) -> DataFrame:
        return values.where(F.col("facet") == name).select(F.col("value").alias(name))

    sections = facet("section").agg(F.min("section").alias("section"))
    years = facet("year").agg(F.max(F.col("year").cast("int")).alias("year"))
    regions = (
        facet("region").orderBy("region").limit(n_regions).agg(F.sort_array(F.collect_list("region")).alias("regions"))
    )
    options = label_substances(facet("substance"), catalog)
    first_labels = options.orderBy("position").limit(n_substances).select("label")
    substances = resolve_labels(options, first_labels).agg(
        F.sort_array(F.collect_set("substance")).alias("substances")
    )
    row = _one_row([sections, years, regions, substances], ["section", "year", "regions", "substances"])
    return row.select(
        "section",
        "year",
        F.lit("region").alias("level"),
        F.coalesce("regions", F.array().cast("array<string>")).alias("regions"),
        F.coalesce("substances", F.array().cast("array<string>")).alias("substances"),
        F.array().cast("array<string>").alias("codes"),
    )


def selection_from_row(row) -> Selection:
    """A :class:`Selection` from a row of :func:`default_selection`."""
    return Selection(
        section=row["section"],
        years=() if row["year"] is None else (int(row["year"]),),
        regions=tuple(row["regions"] or ()),
        substances=tuple(row["substances"] or ()),
        codes=tuple(row["codes"] or ()),
        level=row["level"],
    )
