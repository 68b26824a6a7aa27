"""The set of reports that applies to one selection.

Which reports apply depends on the selection:

* nothing selected matches: no report;
* always: headline figures, the detail table and substance statistics;
* at most one year chosen: top locations by substance;
* two or more years: yearly totals by label, year-over-year changes and
  their trend counts;
* codes chosen: totals by code and code statistics, plus yearly totals by
  code with two or more years;
* region level: totals by region; district level: the top districts.

The selection is summed once to the finest groups the reports tell apart. That
small table is written to the shared checkpoint folder and every report reads
it, so the source tables are scanned once however many reports apply.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators import enrich, reports, star
from airledger.operators import selection as selection_ops
from airledger.operators.selection import DISTRICT, Selection, selected_rows
from airledger.plans import load
from airledger.session import checkpoint_dir, stage


def selection_reports(enriched: DataFrame, selection: Selection, catalog: DataFrame) -> dict[str, DataFrame]:
    """Name -> report DataFrame for ``selection``; empty when nothing matches."""
    level = selection.level_column
    sel = stage(reports.report_groups(selected_rows(enriched, selection), level), "selection")
    if sel.isEmpty():
        return {}
    out: dict[str, DataFrame] = {"kpis": reports.kpis(sel, level)}
    if len(selection.years) <= 1:
        out["top_locations"] = reports.top_locations(sel, level)
        out["label_count"] = reports.label_count(out["top_locations"])
    if len(selection.years) >= 2:
        out["by_year_substance"] = reports.by_year_substance(sel)
        yoy = reports.year_over_year(sel, catalog)
        out["year_over_year"] = yoy
        out["trend_counts"] = reports.trend_counts(yoy)
    if selection.codes:
        out["by_code"] = reports.by_code(sel)
        if len(selection.years) >= 2:
            out["by_year_code"] = reports.by_year_code(sel)
    if level == DISTRICT:
        out["top_districts"] = reports.top_districts(sel)
    else:
        out["by_region"] = reports.by_region(sel)
    detail = reports.detail(sel, level)
    out["detail"] = detail
    out["substance_stats"] = reports.tonnes_stats(detail, "substance_display")
    if selection.codes:
        out["code_stats"] = reports.tonnes_stats(detail, "code")
    return out


def as_long_table(named: dict[str, DataFrame]) -> DataFrame | None:
    """All reports in one DataFrame: ``report`` and the row as JSON."""
    parts = [df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row")) for name, df in named.items()]
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class Dashboard:
    """Report sets over a stored star schema, for interactive use.

    The enriched view and the label catalogs are built once and persisted
    (memory, spilling to disk), so every selection reuses them instead of
    rereading the tables; :meth:`refresh` drops them and picks up a new load.
    """

    def __init__(self, spark: SparkSession, star_dir: str, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self.spark = spark
        self.star_dir = star_dir
        self.storage_level = storage_level
        self._cached: dict[str, DataFrame] = {}

    def _persisted(self, name: str, build) -> DataFrame:
        if name not in self._cached:
            self._cached[name] = build().persist(self.storage_level)
        return self._cached[name]

    def tables(self) -> dict[str, DataFrame]:
        return load.read_star(self.spark, self.star_dir)

    def enriched(self) -> DataFrame:
        def build() -> DataFrame:
            t = self.tables()
            return enrich.enriched_view(
                t[star.FACT_TABLE], t[star.INDICATOR_TABLE], t[star.SUBSTANCE_TABLE], t[star.LOCATION_TABLE]
            )

        return self._persisted("enriched", build)

    def substance_catalog(self) -> DataFrame:
        t = self.tables()
        return self._persisted(
            "substance_catalog", lambda: enrich.substance_catalog(t[star.SUBSTANCE_TABLE], t[star.FACT_TABLE])
        )

    def code_catalog(self) -> DataFrame:
        t = self.tables()
        return self._persisted("code_catalog", lambda: enrich.code_catalog(t[star.INDICATOR_TABLE]))

    def facets(self) -> DataFrame:
        return selection_ops.facets(self.enriched())

    def substance_options(self) -> DataFrame:
        return selection_ops.substance_options(self.enriched(), self.substance_catalog())

    def code_options(self) -> DataFrame:
        return selection_ops.code_options(self.enriched(), self.code_catalog())

    def default_selection(self) -> Selection:
        checkpoint_dir(self.spark)
        row = selection_ops.default_selection(self.enriched(), self.substance_catalog()).first()
        return selection_ops.selection_from_row(row)

    def reports(self, selection: Selection | None = None) -> dict[str, DataFrame]:
        chosen = selection or self.default_selection()
        return selection_reports(self.enriched(), chosen, self.substance_catalog())

    def refresh(self) -> None:
        """Forget cached tables and re-list the stored files."""
        for df in self._cached.values():
            df.unpersist()
        self._cached.clear()
        self.spark.catalog.refreshByPath(self.star_dir)
