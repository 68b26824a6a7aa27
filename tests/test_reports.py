"""Report sets of whole selections, and exact medians of groups split over ranges."""

import random
from statistics import median

import pytest

from airledger import queries
from airledger.operators import reports
from airledger.operators.selection import Selection
from airledger.operators.stats import by_rank, exact_median
from airledger.plans.dashboard import selection_reports

SELECTIONS = {
    "no year": (Selection(section="1"), {"top_locations", "label_count", "by_region"}),
    "two years": (Selection(years=(2019, 2020)), {"by_year_substance", "year_over_year", "trend_counts", "by_region"}),
    "codes": (Selection(codes=("E1", "E2", "E17"), years=(2019, 2020)), {"by_code", "by_year_code", "code_stats", "by_year_substance", "year_over_year", "trend_counts", "by_region"}),
    "districts": (Selection(section="1", level="district"), {"top_locations", "label_count", "top_districts"}),
}


def rounded(df):
    return sorted(repr([float(f"{x:.9g}") if isinstance(x, float) else x for x in row]) for row in df.collect())


@pytest.mark.parametrize("name", SELECTIONS)
def test_reports_equal_those_over_the_selected_rows(spark, sf0001, name):
    selection, expected = SELECTIONS[name]
    enriched, catalog = queries.enriched_input(spark, sf0001), queries.dimension_catalog(spark, sf0001)
    if selection.codes:  # codes that the data hold
        codes = [r.code for r in enriched.where("year in (2019, 2020)").select("code").distinct().orderBy("code").limit(3).collect()]
        selection = Selection(codes=tuple(codes), years=selection.years)
    named = selection_reports(enriched, selection, catalog)
    assert set(named) == expected | {"kpis", "detail", "substance_stats"}
    rows, level = enriched.where(selection.predicate()), selection.level_column
    direct = {
        "kpis": lambda: reports.kpis(rows, level),
        "top_locations": lambda: reports.top_locations(rows, level),
        "by_year_substance": lambda: reports.by_year_substance(rows),
        "year_over_year": lambda: reports.year_over_year(rows, catalog),
        "by_code": lambda: reports.by_code(rows),
        "by_year_code": lambda: reports.by_year_code(rows),
        "by_region": lambda: reports.by_region(rows),
        "top_districts": lambda: reports.top_districts(rows),
        "detail": lambda: reports.detail(rows, level),
    }
    for report in set(named) & set(direct):
        found = rounded(named[report])
        assert found and found == rounded(direct[report]()), report


def test_median_of_a_group_split_over_ranges(spark):
    draw = random.Random(5)
    rows = [("hot", float(draw.randrange(400)), draw.randrange(1, 4), k) for k in range(3001)]
    rows += [("same", 7.0, 1, k) for k in range(900)]
    rows += [("even", 1.0, 1, 0), ("even", 4.0, 1, 1), ("one", -2.5, 1, 0)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = by_rank(spark.createDataFrame(rows, "key string, x double, n int, tie int"), "key", "x", "tie")
        assert ranked.where("key = 'hot'").select("_range").distinct().count() > 2
        assert ranked.where("key = 'same'").select("_range").distinct().count() > 1
        found = {r.key: r.median for r in exact_median(ranked, "key", "x", "n").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    values = {}
    for key, x, n, _ in rows:
        values.setdefault(key, []).extend([x] * n)
    assert found == {key: median(xs) for key, xs in values.items()}


def test_equal_totals_go_to_the_smaller_name(spark):
    # 0.1 + 0.2 + 0.3 is a little more than 0.6 when added as doubles.
    rows = [("B", "x", 0.1), ("B", "y", 0.2), ("B", "z", 0.3), ("A", "x", 0.6)]
    top = reports.top_locations(spark.createDataFrame(rows, "region string, substance_display string, value double"), n=1)
    assert {r.region for r in top.collect()} == {"A"}
