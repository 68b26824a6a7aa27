"""Ready-made jobs over a folder of tables.

Every function takes a session and the folder holding the delivered and
stored tables (``emission_rows``, ``delivery_lines``, ``delivery_files``,
``indicator_codes``, ``substance_types``, ``location_codes``; one Parquet
dataset each) and returns a lazy DataFrame. Nothing is collected except where
a job needs a scalar to shape its plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators import clean as cleaning
from airledger.operators import clusters, enrich, quality, redelivery, reports, similar_files, star, stats, territories, trends, versions
from airledger.operators import selection as sel_ops
from airledger.operators.joins import join_small
from airledger.operators.selection import SECTION_ONE, Selection
from airledger.plans import dashboard, delivery_load, load, merge, quarantine, refresh
from airledger.session import checkpoint_dir, stage, work_dir
from airledger.sources import delivery, tables
from airledger.streaming import ingest

# ---------------------------------------------------------------- inputs


def clean_input(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows of ``emission_rows`` with their source file and line."""
    return cleaning.clean_rows(tables.emission_rows(spark, tables_dir), extra=extra)


def enriched_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive clean facts joined to the stored dimensions, with substance labels."""
    indicators, substances, locations = tables.dimensions(spark, tables_dir)
    return enrich.enriched_view(clean_input(spark, tables_dir), indicators, substances, locations)


def selection_input(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """The enriched rows a selection keeps."""
    return sel_ops.selected_rows(enriched_input(spark, tables_dir), selection)


def substance_catalog_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substance labels from the stored dimension plus the facts' unlabelled substances."""
    substance_types = tables.read_table(spark, tables_dir, tables.SUBSTANCE_TYPES)
    return enrich.substance_catalog(substance_types, clean_input(spark, tables_dir))


# ---------------------------------------------------------------- cleaning


def clean_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fact rows of every delivered emission row that passes cleaning."""
    return clean_input(spark, tables_dir)


def raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, complete and kept by cleaning, per delivered file."""
    return cleaning.row_counts(tables.emission_rows(spark, tables_dir))


def clean_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year range and distinct substances of the clean rows."""
    return cleaning.clean_profile(clean_input(spark, tables_dir))


# ---------------------------------------------------------------- star schema


def indicator_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (code, description) pairs of the clean rows."""
    return star.indicator_dim(clean_input(spark, tables_dir, extra=("indicator",)))


def substance_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each substance's name on its first clean row in file order."""
    return star.substance_dim(clean_input(spark, tables_dir, extra=("source_type",)))


def location_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct territory code and name combinations of the clean rows."""
    return star.location_dim(
        clean_input(spark, tables_dir, extra=("municipal_formation", "municipal_district", "region"))
    )


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the fact table and each dimension the load builds, and their total."""
    extra = ("indicator", "municipal_formation", "municipal_district", "region")
    return star.star_counts(clean_input(spark, tables_dir, extra=extra))


# ---------------------------------------------------------------- enrichment and catalogs


def enriched_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view every report reads: positive facts with descriptions, territories and labels."""
    return enriched_input(spark, tables_dir)


def types_by_substance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each substance's distinct usable names in the stored dimension."""
    return enrich.types_by_substance(tables.read_table(spark, tables_dir, tables.SUBSTANCE_TYPES))


def substance_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every substance's display label, unlabelled fact substances by their own code."""
    return substance_catalog_input(spark, tables_dir)


def code_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each indicator code's descriptions and display label."""
    return enrich.code_catalog(tables.read_table(spark, tables_dir, tables.INDICATOR_CODES))


# ---------------------------------------------------------------- selection


def dimension_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substance labels from the stored dimension alone (no scan of the facts)."""
    return enrich.substance_catalog(tables.read_table(spark, tables_dir, tables.SUBSTANCE_TYPES))


def substance_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substance choices in display order with their labels."""
    return sel_ops.substance_options(enriched_input(spark, tables_dir), dimension_catalog(spark, tables_dir))


def code_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator-code choices in display order with their labels."""
    codes = enrich.code_catalog(tables.read_table(spark, tables_dir, tables.INDICATOR_CODES))
    return sel_ops.code_options(enriched_input(spark, tables_dir), codes)


def resolve_labels(spark: SparkSession, tables_dir: str, labels: DataFrame) -> DataFrame:
    """Codes for chosen substance labels (a DataFrame with a ``label`` column)."""
    return sel_ops.resolve_labels(substance_options(spark, tables_dir), labels)


def resolve_selection(
    spark: SparkSession, tables_dir: str, section: DataFrame, substance_labels: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Keys of everything picked in the selection panel (each a DataFrame with a ``label`` column)."""
    return sel_ops.resolve_selection(
        section, substance_labels, code_labels, substance_options(spark, tables_dir), code_options(spark, tables_dir)
    )


def facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sections, years, regions, substances and codes users can filter on."""
    return sel_ops.facets(enriched_input(spark, tables_dir))


def default_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selection shown before the user chooses anything."""
    checkpoint_dir(spark)
    return sel_ops.default_selection(enriched_input(spark, tables_dir), dimension_catalog(spark, tables_dir))


def selected_rows(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """The enriched rows a selection keeps."""
    return selection_input(spark, tables_dir, selection)


def selection_is_empty(spark: SparkSession, tables_dir: str, selections: dict[str, Selection]) -> DataFrame:
    """Whether each named selection matches no rows."""
    return sel_ops.is_empty_flags(enriched_input(spark, tables_dir), selections)


# ---------------------------------------------------------------- reports


def kpis_region(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Headline figures of a selection at region level."""
    return reports.kpis(selection_input(spark, tables_dir, selection), "region")


def kpis_district(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Headline figures of a selection at district (name) level."""
    return reports.kpis(selection_input(spark, tables_dir, selection), "municipal_district")


def top_locations_region(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Emissions by region and substance label for the fifteen largest regions."""
    return reports.top_locations(selection_input(spark, tables_dir, selection), "region")


def top_locations_district(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Emissions by district name and substance label for the fifteen largest names."""
    return reports.top_locations(selection_input(spark, tables_dir, selection), "municipal_district")


def label_count(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Distinct substance labels in the top-regions breakdown."""
    return reports.label_count(top_locations_region(spark, tables_dir, selection))


def by_year_substance(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Emissions by year and substance label."""
    return reports.by_year_substance(selection_input(spark, tables_dir, selection))


def by_code(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Emissions by indicator code and description, largest first."""
    return reports.by_code(selection_input(spark, tables_dir, selection))


def by_year_code(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Emissions by year, indicator code and description."""
    return reports.by_year_code(selection_input(spark, tables_dir, selection))


def annual_totals(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Emissions by substance code and year."""
    return reports.annual_totals(selection_input(spark, tables_dir, selection))


def year_over_year(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Each substance's change against its previous reported year."""
    return reports.year_over_year(selection_input(spark, tables_dir, selection), dimension_catalog(spark, tables_dir))


def trend_counts(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Year-over-year rows that grew, declined or stayed stable (rounded change)."""
    return reports.trend_counts(year_over_year(spark, tables_dir, selection))


def by_region(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Emissions by region, smallest first."""
    return reports.by_region(selection_input(spark, tables_dir, selection))


def top_districts(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """The twenty largest (region, district) groups."""
    return reports.top_districts(selection_input(spark, tables_dir, selection))


def detail_region(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Detail table at region level: tonnes and kilotonnes per group."""
    return reports.detail(selection_input(spark, tables_dir, selection), "region")


def detail_district(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Detail table at district level: tonnes and kilotonnes per group."""
    return reports.detail(selection_input(spark, tables_dir, selection), "municipal_district")


def substance_stats(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Sum, mean, median and maximum of detail tonnes per substance label."""
    return reports.tonnes_stats(detail_region(spark, tables_dir, selection), "substance_display")


def code_stats(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Sum, mean, median and maximum of detail tonnes per indicator code."""
    return reports.tonnes_stats(detail_region(spark, tables_dir, selection), "code")


def flagship_top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first chart: section ``1`` in the latest year of the whole view,
    the fifteen regions that emitted most, by substance label."""
    enriched = enriched_input(spark, tables_dir)
    latest = enriched.agg(F.max("year").alias("year")).first()["year"]
    selection = Selection(section="1", years=() if latest is None else (latest,))
    chosen = sel_ops.selected_rows(enriched, selection)
    if latest is None:
        chosen = chosen.where(F.lit(False))
    return reports.top_locations(chosen, "region")


def section_year_region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions and row counts for every section, year and region."""
    return reports.section_year_region_totals(enriched_input(spark, tables_dir))


def territory_level_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region totals by delivered territorial level, with what region-wide rows count twice."""
    clean = clean_input(spark, tables_dir, extra=("location_level",))
    enriched = enrich.enriched_view(clean, *tables.dimensions(spark, tables_dir), extra=("location_level",))
    return reports.territory_level_totals(enriched)


# ---------------------------------------------------------------- delivered text files


def parse_delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen raw fields of every kept line of the delivered text files."""
    return delivery.parse_lines(tables.delivery_lines(spark, tables_dir))


def load_delivery_files(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load every delivered text file that the store lacks, one run per file;
    return the fact rows of all files that did not fail."""
    store = store_dir or work_dir(spark, "delivered-fact")
    return delivery_load.load_into(spark, tables.delivery_lines(spark, tables_dir), store)


def delivery_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered text file: load status and row counts."""
    return delivery_load.file_status(tables.delivery_lines(spark, tables_dir))


def value_format_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines whose value is not a number."""
    return delivery_load.value_format_errors(tables.delivery_lines(spark, tables_dir))


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared row counts against the rows actually delivered."""
    return versions.manifest_reconciliation(
        tables.delivery_files(spark, tables_dir),
        tables.emission_rows(spark, tables_dir),
        tables.delivery_lines(spark, tables_dir),
    )


# ---------------------------------------------------------------- corrections


def current_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every delivered file, the version that currently stands for it."""
    checkpoint_dir(spark)
    return versions.current_versions(tables.delivery_files(spark, tables_dir))


def restated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures that a corrected file changed against the file it replaces."""
    return versions.restated_values(
        clean_input(spark, tables_dir),
        tables.delivery_files(spark, tables_dir),
        tables.emission_rows(spark, tables_dir),
    )


def totals_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reporting year's emissions as they were known at the end of every calendar year."""
    return versions.known_totals(
        clean_input(spark, tables_dir), tables.delivery_files(spark, tables_dir), spark.conf.get("spark.sql.session.timeZone")
    )


def file_correction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each corrected file moves the total and the region and substance totals."""
    return versions.correction_impact(
        enriched_input(spark, tables_dir), tables.delivery_files(spark, tables_dir), tables.emission_rows(spark, tables_dir)
    )


def delivery_lag_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting year, how late its figures were delivered."""
    return versions.delivery_lag(
        clean_input(spark, tables_dir),
        tables.delivery_files(spark, tables_dir),
        spark.conf.get("spark.sql.session.timeZone"),
    )


# ---------------------------------------------------------------- data quality


def _dims_by_name(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    indicators, substances, locations = tables.dimensions(spark, tables_dir)
    return {"indicator_codes": indicators, "substance_types": substances, "location_codes": locations}


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys missing from the stored dimensions, with SQL ``NOT IN`` rules."""
    return quality.check_references(clean_input(spark, tables_dir), _dims_by_name(spark, tables_dir))


def orphan_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows whose code, substance or territory the dimensions do not know."""
    return quality.orphan_rows(clean_input(spark, tables_dir), _dims_by_name(spark, tables_dir))


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and emptiness of every delivered and stored table."""
    names = (
        tables.EMISSION_ROWS,
        tables.DELIVERY_LINES,
        tables.DELIVERY_FILES,
        tables.INDICATOR_CODES,
        tables.SUBSTANCE_TYPES,
        tables.LOCATION_CODES,
    )
    return quality.profile_tables({n: tables.read_table(spark, tables_dir, n) for n in names})


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact records delivered more than once and the tonnes the repeats add."""
    return quality.duplicate_records(clean_input(spark, tables_dir))


def fanout_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much repeated dimension keys inflate report sums."""
    dims = _dims_by_name(spark, tables_dir)
    clean = clean_input(spark, tables_dir)
    enriched = enrich.enriched_view(clean, dims["indicator_codes"], dims["substance_types"], dims["location_codes"])
    return quality.fanout_inflation(clean.where(F.col("value") > 0), enriched, dims)


def namesake_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District names used in more than one region."""
    return quality.namesake_districts(tables.read_table(spark, tables_dir, tables.LOCATION_CODES))


def label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substance labels shared by several substance codes."""
    return quality.label_collisions(substance_catalog_input(spark, tables_dir))


# ---------------------------------------------------------------- keys and names


def unique_key_dimensions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write indicator and territory dimensions with one row per key; return both, with the
    number of descriptions each key had and of rows that have the one kept."""
    out = load.StarPaths(out_dir or work_dir(spark, "unique-dimensions"))
    clean = clean_input(spark, tables_dir, extra=("indicator", *territories.NAMES))
    counts = stage(territories.description_counts(clean), "descriptions")
    parts = []
    for name, key, dim in zip(("indicator_codes", "location_codes"), ("code", "oktmo_code"), territories.unique_key_dimensions(counts), strict=True):
        dim = stage(dim, name)
        load.write_dimension(dim.drop("variants", "rows"), key, out.table(name))
        parts.append(dim.withColumnRenamed(key, "key_value").withColumn("dimension", F.lit(name)))
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select(
        "dimension", "key_value", "indicator", *territories.NAMES, "variants", "rows"
    )


def territory_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the territory dimension with the years in which each name was in use."""
    path = out_dir or work_dir(spark, "territory-history")
    history = territories.territory_history(clean_input(spark, tables_dir, extra=territories.NAMES))
    load.write_dimension(history, "oktmo_code", path)
    return load.read_stored(spark, path, history.schema)


def repair_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose indicator or territory code could be repaired, with the repaired codes."""
    indicators, _, locations = tables.dimensions(spark, tables_dir)
    repaired = territories.repair_keys(clean_input(spark, tables_dir), indicators, locations)
    return repaired.where("code_repaired or territory_repaired").select(
        "source_file", "line_no", "code", "oktmo_code", "code_repaired", "territory_repaired"
    )


def locate_uncoded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The territory, found by its names, of fact rows without a known territory code."""
    locations = tables.read_table(spark, tables_dir, tables.LOCATION_CODES)
    uncoded = territories.without_known_code(clean_input(spark, tables_dir, extra=territories.NAMES), locations)
    located = territories.locate_rows(stage(uncoded, "uncoded"), locations)
    return located.select("source_file", "line_no", F.col("found_code").alias("oktmo_code"))


def corrected_region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional totals in which each fact counts once and no territory is lost, next to
    the totals that the reports show."""
    indicators, _, locations = tables.dimensions(spark, tables_dir)
    facts = single_delivery_input(spark, tables_dir, extra=territories.NAMES).where("value > 0 and year is not null")
    facts = stage(territories.repair_keys(facts, indicators, locations), "single-facts")
    located = territories.locate_rows(territories.without_known_code(facts, locations), locations)
    coded = facts.select("section", "year", "value", "oktmo_code").union(located.select("section", "year", "value", "found_code"))
    regions = territories.most_frequent(
        locations.where("oktmo_code is not null and region is not null"), ["oktmo_code"], ["region"]
    ).select("oktmo_code", "region")
    # A located fact appears a second time with its unknown code, which has no region and drops out here.
    corrected = reports.section_year_region_totals(join_small(coded, regions, "oktmo_code", "inner"))
    reported = section_year_region_totals(spark, tables_dir).toDF("section", "year", "region", "reported_value", "reported_rows")
    none = {"value": 0.0, "rows": 0, "reported_value": 0.0, "reported_rows": 0}
    return corrected.join(reported, ["section", "year", "region"], "full").na.fill(none)


# ---------------------------------------------------------------- trends and distributions


def region_yoy_by_substance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every substance's year-over-year change in every region."""
    return trends.region_yoy_by_substance(enriched_input(spark, tables_dir))


def like_for_like_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's yearly change among what was reported in both years, and what started or ended."""
    return trends.like_for_like_change(enriched_input(spark, tables_dir))


def substance_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each substance's share of its region's yearly emissions."""
    return trends.substance_share_by_region(enriched_input(spark, tables_dir))


def territory_rank_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territories ranked within their region and year."""
    return trends.territory_rank_in_region(enriched_input(spark, tables_dir))


def cumulative_region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each region's emissions over the years."""
    return trends.cumulative_region_totals(enriched_input(spark, tables_dir))


def emission_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line trend and next-year forecast per region and substance."""
    return trends.emission_trend_forecast(enriched_input(spark, tables_dir))


def year_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory and substance series with missing years."""
    return trends.year_coverage_gaps(clean_input(spark, tables_dir))


def territory_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territories grouped by the mix of substances they emit (k-means)."""
    return clusters.territory_clusters(enriched_input(spark, tables_dir))


def approx_distinct_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of territories reporting each substance."""
    return stats.approx_distinct(clean_input(spark, tables_dir), "substance", "oktmo_code", "territories")


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of values per substance."""
    positive = clean_input(spark, tables_dir).where(F.col("value") > 0)
    return stats.approx_quantiles(positive, "substance", "value")


def approx_heavy_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territories holding at least one percent of the clean rows."""
    located = clean_input(spark, tables_dir).where(F.col("oktmo_code").isNotNull())
    return stats.heavy_hitters(located, "oktmo_code", share=0.01)


def value_outliers_mad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values far from their substance's median, in median absolute deviations."""
    checkpoint_dir(spark)
    positive = clean_input(spark, tables_dir).where(F.col("value") > 0)
    return stats.mad_outliers(positive, "substance", "value")


# ---------------------------------------------------------------- load jobs


def etl_load_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, write the star schema (to ``out_dir``, by default a new folder
    under the shared checkpoint folder), check it and summarise the run."""
    out = out_dir or work_dir(spark, "star")
    return load.run_load(spark, tables.emission_rows(spark, tables_dir), out)


def load_current_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fact rows of current file versions only, written partitioned by year."""
    checkpoint_dir(spark)
    current = versions.current_rows(
        clean_input(spark, tables_dir), versions.current_versions(tables.delivery_files(spark, tables_dir))
    )
    return load.write_current_fact(spark, current, out_dir or work_dir(spark, "current-fact"))


def validate_loaded_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the load, then profile each table it wrote and check the references between them."""
    out = out_dir or work_dir(spark, "star")
    load.run_load(spark, tables.emission_rows(spark, tables_dir), out, validate=False)
    return quality.validate_tables(load.read_star(spark, out), star.FACT_TABLE)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that were delivered again under a new name, with the file that came first."""
    contents = redelivery.file_contents(tables.emission_rows(spark, tables_dir), tables.delivery_lines(spark, tables_dir))
    return redelivery.redelivered_files(stage(contents, "file-contents"), tables.delivery_files(spark, tables_dir))


def unmarked_corrections(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """Pairs of files that share at least ``share`` of the smaller one's facts, though
    neither is marked as a correction of the other; both count in every total."""
    files = tables.delivery_files(spark, tables_dir)
    texts = load_delivery_files(spark, tables_dir).withColumnRenamed("file_name", "source_file")
    facts = clean_input(spark, tables_dir).unionByName(texts)
    return similar_files.unmarked_corrections(facts, files, versions.current_versions(files), share)


def single_delivery_input(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows without those of replaced files and of files delivered again."""
    current = versions.current_versions(tables.delivery_files(spark, tables_dir))
    not_counted = redelivery.files_not_counted(current, redelivered_files(spark, tables_dir))
    names = not_counted.select(F.col("file_name").alias("source_file"))
    clean = clean_input(spark, tables_dir, extra)
    return join_small(clean, names, "source_file", "left_anti", materialize=True).select(*clean.columns)


def load_each_delivery_once(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fact rows in which neither a replaced nor a repeated delivery counts twice, written by year."""
    rows = single_delivery_input(spark, tables_dir)
    return load.write_current_fact(spark, rows, out_dir or work_dir(spark, "single-fact"))


def refresh_reporting_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild and publish the reporting tables from all deliveries; what became of each file."""
    return refresh.refresh_tables(
        spark,
        tables.emission_rows(spark, tables_dir),
        tables.delivery_lines(spark, tables_dir),
        tables.delivery_files(spark, tables_dir),
        root or work_dir(spark, "reporting"),
    )


def load_with_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all deliveries line by line; return the lines set aside and why."""
    set_aside = quarantine.load_with_quarantine(
        spark, tables.emission_rows(spark, tables_dir), tables.delivery_lines(spark, tables_dir), root or work_dir(spark, "quarantine")
    )
    return set_aside.drop("text")


def merge_corrected_files(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply delivered files in order into an incrementally maintained fact table."""
    return merge.merge_corrected(
        spark,
        clean_input(spark, tables_dir),
        tables.delivery_files(spark, tables_dir),
        store_dir or work_dir(spark, "merged-fact"),
    )


def selection_reports(spark: SparkSession, tables_dir: str, selection: Selection = SECTION_ONE) -> DataFrame:
    """Every report that applies to ``selection``, one row per report row:
    the report's name and the row as JSON."""
    checkpoint_dir(spark)
    enriched = enriched_input(spark, tables_dir)
    catalog = dimension_catalog(spark, tables_dir)
    named = dashboard.selection_reports(enriched, selection, catalog)
    long = dashboard.as_long_table(named)
    if long is None:
        return spark.createDataFrame([], "report string, row string")
    return long


# ---------------------------------------------------------------- streaming


def streaming_fact_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream delivered rows into the fact table; returns the table's content."""
    root = root or work_dir(spark, "fact-stream")
    rows = ingest.read_stream(spark, tables.table_path(tables_dir, tables.EMISSION_ROWS))
    query = ingest.ingest_facts(rows, f"{root}/fact", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/fact").select(*clean_input(spark, tables_dir).columns)


def streaming_region_year_totals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running (region, year) totals kept while delivered rows stream in."""
    root = root or work_dir(spark, "totals-stream")
    rows = ingest.read_stream(spark, tables.table_path(tables_dir, tables.EMISSION_ROWS))
    query = ingest.running_region_year_totals(
        rows, tables.dimensions(spark, tables_dir), f"{root}/totals", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/totals")


def streaming_delivery_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Delivered text files loaded as their lines stream in."""
    root = root or work_dir(spark, "lines-stream")
    lines = ingest.read_stream(spark, tables.table_path(tables_dir, tables.DELIVERY_LINES))
    query = ingest.load_streamed_files(lines, f"{root}/state", f"{root}/checkpoint")
    query.awaitTermination()
    return ingest.streamed_file_rows(spark, f"{root}/state")


def emission_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section totals by every combination of year, region and substance,
    subtotals included, for dashboard lookups."""
    return reports.emission_cube(enriched_input(spark, tables_dir))
