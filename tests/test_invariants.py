"""Properties that must hold whatever the data or the partitioning."""

from pyspark.sql import functions as F

from airledger import queries
from airledger.operators.selection import SECTION_ONE


def collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {n: collect_sorted(getattr(queries, n)(spark, sf0001)) for n in ("by_region", "detail_region", "kpis_region", "year_over_year")}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {n: collect_sorted(getattr(queries, n)(spark, sf0001)) for n in one}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_breakdowns_never_exceed_total(spark, sf001):
    total = queries.kpis_region(spark, sf001).first().total_kt * 1000
    by_region = queries.by_region(spark, sf001).agg(F.sum("value")).first()[0]
    assert by_region <= total + 1e-6


def test_trend_counts_add_up(spark, sf001):
    yoy = queries.year_over_year(spark, sf001)
    counts = queries.trend_counts(spark, sf001).first()
    assert counts.growth + counts.decline + counts.stable == yoy.count()


def test_row_counts_add_up_to_load_summary(spark, sf001):
    per_file = queries.raw_row_counts(spark, sf001).agg(
        F.sum("rows_read"), F.sum("rows_complete"), F.sum("rows_clean")).first()
    assert per_file[2] <= per_file[1] <= per_file[0]
    assert per_file[2] == queries.clean_emissions(spark, sf001).count()


def test_stream_totals_equal_section_totals(spark, sf0001, scratch_dir):
    streamed = queries.streaming_region_year_totals(spark, sf0001, scratch_dir)
    summed = queries.section_year_region_totals(spark, sf0001).groupBy("region", "year").agg(
        F.sum("value").alias("value"), F.sum("rows").alias("rows"))
    a = {(r.region, r.year): (round(r.value, 6), r.rows) for r in streamed.collect()}
    b = {(r.region, r.year): (round(r.value, 6), r.rows) for r in summed.collect()}
    assert a == b


def test_default_report_selection_is_section_one():
    assert SECTION_ONE.section == "1" and not SECTION_ONE.years


def test_cube_levels_agree(spark, sf0001):
    cube = queries.emission_cube(spark, sf0001)
    per_section = {r.section: (round(r.value, 6), r.rows) for r in cube.where(F.col("level") == 7).collect()}
    finest = cube.where(F.col("level") == 0).groupBy("section").agg(F.sum("value").alias("v"), F.sum("rows").alias("n"))
    assert {r.section: (round(r.v, 6), r.n) for r in finest.collect()} == per_section
    # Substance summed over (bit 1): the section, year and region totals.
    by_region = cube.where((F.col("level") == 1) & F.col("region").isNotNull() & F.col("year").isNotNull())
    totals = queries.section_year_region_totals(spark, sf0001)
    assert by_region.count() == totals.count() > 0
    assert by_region.select("section", "year", "region", "value", "rows").exceptAll(totals).count() == 0
