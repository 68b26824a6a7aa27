"""End-to-end run over a small delivered file that exercises the edge cases.

The file below is made up for this test: invented territories, codes and
amounts chosen so that every cleaning rule and report rule changes a number.
"""

import pytest
from pyspark.sql import functions as F

from airledger.operators import enrich, reports, selection, star
from airledger.operators.clean import clean_rows
from airledger.operators.selection import Selection
from airledger.sources.delivery import parse_lines

EDGE_FILE = '''h1;h2;h3;h4;h5;h6;h7;h8;h9;h10;h11;h12;h13;h14
1;Emitted;t;A;0301;NO2;e;m;North;Lake;Town1;001;2019;100,0
1;Emitted;t;A;0301;NO2 alt;e;m;North;Lake;Town1;001;2020;150,0
1;Emitted;t;A;0301;NO2;e;m;South;Lake;Town2;002;2022;75,0
1;Emitted;t;A;0330;;e;m;North;Lake;Town1;001;2019;10000
1;Emitted;t;A;0330;SO2;e;m;North;Lake;Town1;001;2020;10001
1;Captured;t;B;0337;CO;e;m;South;Hill;Town3;003;2020;20
1;Recovered;t;B;0337;CO;e;m;South;Hill;Town3;003;2022;20
1;Emitted;t;A;0337;CO;e;m;East;Field;Town4;;2020;5
1;Emitted;t;A;0337;CO;e;m;North;Lake;Town1;001;unknown;7
2;Emitted;t;A;0301;NO2;e;m;North;Lake;Town1;001;2022;0,125
1;Emitted;t;A;0301;NO2;e;m;North;Lake;Town1;001;2022;0
1;Emitted;t;A;0301;NO2;e;m;North;Lake;Town1;001;2022;-3,5
1;Emitted;t;A;0301;NO2;e;m;North;Lake;Town1;001;2022;9999999999,0
1;Emitted;t;A;CD;x;e;m;North;Lake;Town1;001;2022;1
1;Emitted;t;A;ND;x;e;m;North;Lake;Town1;001;2022;1
1;Emitted;t;A;0301;NO2;e;m;North;Lake;Town1;001;2022;NA
1;Emitted;t;;0301;NO2;e;m;North;Lake;Town1;001;2022;1
1;Emitted;t;A;0301;NO2;e;m;North;Lake;Town1;001;2022
1;Emitted;t;A;0301;NO2;e;m;North;Lake;Town1;001;2022;1;extra
2;"Emitted; ""net""";t;C;0301;NO2;e;m;North;Lake;Town1;001;2022;1,5'''

DIM_EXTRA = ("indicator", "source_type", "municipal_formation", "municipal_district", "region")


@pytest.fixture(scope="module")
def edge(spark):
    lines = spark.createDataFrame(
        [("edge.csv", i + 1, line) for i, line in enumerate(EDGE_FILE.split("\n"))],
        "file_name string, line_no bigint, line string",
    )
    parsed = parse_lines(lines).withColumnRenamed("file_name", "source_file").cache()
    clean = clean_rows(parsed, extra=DIM_EXTRA).cache()
    dims = (star.indicator_dim(clean), star.substance_dim(clean), star.location_dim(clean))
    enriched = enrich.enriched_view(clean, *dims).cache()
    catalog = enrich.substance_catalog(dims[1], clean)
    return {"parsed": parsed, "clean": clean, "dims": dims, "enriched": enriched, "catalog": catalog}


def test_counts(edge):
    assert edge["parsed"].count() == 19
    clean = edge["clean"]
    assert clean.count() == 13
    ind, sub, loc = edge["dims"]
    assert (ind.count(), sub.count(), loc.count()) == (4, 3, 4)
    profile = clean.agg(F.min("year"), F.max("year"), F.count_distinct("substance")).first()
    assert tuple(profile) == (2019, 2022, 3)


def test_first_type_wins_even_when_null(edge):
    got = {r.substance: r.source_type for r in edge["dims"][1].collect()}
    assert got == {"0301": "NO2", "0330": None, "0337": "CO"}


def test_enriched_fanout(edge):
    assert edge["enriched"].count() == 13


def test_code_labels(edge):
    got = {r.code: r.label for r in enrich.code_catalog(edge["dims"][0]).collect()}
    assert got == {"A": "A - Emitted", "B": "B - Captured; Recovered", "C": 'C - Emitted; "net"'}


def test_kpis_and_breakdowns(edge):
    sel = selection.selected_rows(edge["enriched"], Selection(section="1"))
    k = reports.kpis(sel, "region").first()
    assert k.total_kt == pytest.approx(20.418)
    assert k.mean_kt == pytest.approx(10.2065)
    assert (k.locations, k.years) == (2, 3)
    assert {r.region: r.value for r in reports.by_region(sel).collect()} == {"South": 155.0, "North": 20258.0}
    by_name = reports.top_locations(sel, "municipal_district").groupBy("municipal_district").agg(F.sum("value")).collect()
    assert {r[0]: r[1] for r in by_name} == {"Lake": 20333.0, "Hill": 80.0}
    top = [(r.region, r.municipal_district, r.value) for r in reports.top_districts(sel).collect()]
    assert top == [("North", "Lake", 20258.0), ("South", "Hill", 80.0), ("South", "Lake", 75.0)]


def test_year_over_year(edge):
    sel = selection.selected_rows(edge["enriched"], Selection(section="1", years=(2019, 2020, 2022)))
    yoy = reports.year_over_year(sel, edge["catalog"])
    got = {(r.label, r.year): (r.change_pct, r.trend) for r in yoy.collect()}
    assert got == {
        ("NO2", 2020): (50.0, "growth"),
        ("NO2", 2022): (-50.0, "decline"),
        ("0330", 2020): (0.0, "growth"),
        ("CO", 2022): (-11.1, "decline"),
    }
    counts = reports.trend_counts(yoy).first()
    assert (counts.growth, counts.decline, counts.stable) == (1, 2, 1)


def test_detail_and_stats(edge):
    sel = selection.selected_rows(edge["enriched"], Selection(section="1"))
    detail = reports.detail(sel, "region")
    assert detail.count() == 9
    stats = {r.substance_display: (r.total, r.mean, r.median, r.maximum)
             for r in reports.tonnes_stats(detail, "substance_display").collect()}
    assert stats == {
        "NO2": (325.0, 108.3, 100.0, 150.0),
        "0330": (20001.0, 10000.5, 10000.5, 10001.0),
        "CO": (80.0, 20.0, 20.0, 20.0),
    }
    second = reports.detail(selection.selected_rows(edge["enriched"], Selection(section="2")), "region")
    got = {r.code: (r.tonnes, r.kilotonnes) for r in second.collect()}
    assert got == {"A": (0.12, 0.0), "C": (1.5, 0.002)}


def test_default_selection(edge):
    row = selection.default_selection(edge["enriched"], edge["catalog"]).first()
    assert (row.section, row.year, row.level) == ("1", 2022, "region")
    assert row.regions == ["North", "South"]
    assert row.substances == ["0301", "0330", "0337"]
    assert row.codes == []
    chosen = selection.selected_rows(edge["enriched"], selection.selection_from_row(row))
    assert chosen.count() == 3
    assert chosen.agg(F.sum("value")).first()[0] == 115.0


def test_empty_selection(edge):
    flags = selection.is_empty_flags(edge["enriched"], {"none": Selection(section="9"), "some": Selection(section="1")})
    assert {r.selection: r.is_empty for r in flags.collect()} == {"none": True, "some": False}
