"""Territory names and codes, levels, corrections over time and the selection panel, on made-up rows."""

import unicodedata

import pytest
from made_up import emission_rows, manifest, no_lines, row, write_tables
from pyspark.sql import functions as F

from airledger import queries
from airledger.operators import territories
from airledger.operators.clean import clean_rows
from airledger.operators.selection import resolve_selection
from airledger.operators.versions import known_totals

LOCATIONS = "oktmo_code string, municipal_formation string, municipal_district string, region string"
EXTRA = ("indicator", *territories.NAMES)


def clean(spark, *rows):
    return clean_rows(emission_rows(spark, list(rows)), extra=EXTRA)


def test_names_lead_to_one_territory_only(spark):
    rows = clean(
        spark,
        row("a", 1, oktmo_code=None, region="  north ", municipal_formation="TOWN", municipal_district="big   lake"),
        row("a", 2, oktmo_code="lost", region=unicodedata.normalize("NFD", "Край"), municipal_formation=None, municipal_district=None),
        row("a", 3, oktmo_code=None, region="Twice", municipal_formation=None, municipal_district=None),
        row("a", 4, oktmo_code=None, region="Nowhere"),
        row("a", 5, oktmo_code=None, region=None, municipal_formation=None, municipal_district=None),
        row("a", 6, oktmo_code="1", region="North"),
        row("a", 7, oktmo_code=None, region="край", municipal_formation="NA", municipal_district="x"),
    )
    locations = spark.createDataFrame(
        [("1", "Town", "Big Lake", "North"), ("2", None, None, "Край"), ("2", None, None, "Old name"), ("3", None, None, "Twice"), ("4", None, None, "twice"),
         (None, None, None, "Nowhere"), ("5", None, None, None)], LOCATIONS)
    found = territories.locate_rows(territories.without_known_code(rows, locations), locations)
    assert {(r.line_no, r.found_code) for r in found.collect()} == {(1, "1"), (2, "2")}


def test_a_second_repair_changes_nothing(spark):
    rows = clean(
        spark, row("a", 1, code=" е1 ", oktmo_code="123"), row("a", 2, code="x", oktmo_code="00000123"), row("a", 3, code="X", oktmo_code="999"),
        row("a", 4, code="y", oktmo_code=None), row("a", 5, code="unknown", oktmo_code="12a"), row("a", 6, code="x ", oktmo_code="7"),
    )
    indicators = spark.createDataFrame([("Е1",), ("X",), ("x",), ("x",), ("Y",)], "code string")
    locations = spark.createDataFrame([("00000123",), ("00000123",), ("7",), ("00000007",), (None,)], "oktmo_code string")
    once = territories.repair_keys(rows, indicators, locations)
    got = {r.line_no: (r.code, r.oktmo_code, r.code_repaired, r.territory_repaired) for r in once.collect()}
    assert got == {
        1: ("Е1", "00000123", True, True), 2: ("x", "00000123", False, False), 3: ("X", "999", False, False),
        4: ("Y", None, True, False), 5: ("unknown", "12a", False, False), 6: ("X", "7", True, False),
    }
    twice = territories.repair_keys(once.drop("code_repaired", "territory_repaired"), indicators, locations)
    assert twice.where("code_repaired or territory_repaired").count() == 0


def test_the_most_frequent_names_are_kept_with_null_last(spark):
    rows = [row("a", k, indicator=text) for k, text in enumerate(["b", "b", "a", "a", None, None, "c"])]
    rows += [row("a", 9, code="B", indicator=None), row("a", 10, code="B", indicator="NA"), row("a", 11, code="B", indicator="z")]
    indicators, places = territories.unique_key_dimensions(territories.description_counts(clean(spark, *rows)))
    assert {tuple(r) for r in indicators.collect()} == {("A", "a", 4, 2), ("B", None, 2, 2)}
    assert [tuple(r) for r in places.collect()] == [("00000001", "Town", "Lake", "North", 1, 10)]


def test_names_that_return_start_a_new_period(spark):
    names = {2010: "Old", 2012: "Old", 2015: "New", 2016: None, 2018: None, 2020: "Old"}
    rows = [row("a", year, year=str(year), region=name) for year, name in names.items()]
    rows += [row("a", 1, year="2015", region="New"), row("a", 2, year="2015", region="Older"), row("a", 3, oktmo_code=None), row("a", 4, year="?")]
    history = territories.territory_history(clean(spark, *rows))
    assert {(r.valid_from, r.valid_to, r.region) for r in history.collect()} == {(2010, 2014, "Old"), (2015, 2015, "New"), (2016, 2019, None), (2020, None, "Old")}


def test_later_corrections_never_change_earlier_years(spark):
    # Days after the start of 2020: a, then its rival corrections b and c, then d corrects c.
    files = [("a", 10, None), ("b", 400, "a"), ("c", 800, "a"), ("early", 5, None), ("gap", 2000, None)]
    rows = clean(spark, row("a", 1, value="1"), row("b", 1, value="10"), row("c", 1, value="100"), row("d", 1, value="1000"), row("early", 1, value="0,5"), row("unlisted", 1))

    def known(files):
        return {(r.known_by, r.year): (r.rows, r.value) for r in known_totals(rows, manifest(spark, *files), "UTC").collect()}

    before = known(files)
    assert before == {(2020, 2020): (2, 1.5), (2021, 2020): (2, 10.5), **{(k, 2020): (2, 100.5) for k in range(2022, 2026)}}
    after = known([*files, ("d", 1300, "c")])
    assert {k: v for k, v in after.items() if k[0] < 2023} == {k: v for k, v in before.items() if k[0] < 2023}
    assert after[2023, 2020] == after[2025, 2020] == (2, 1000.5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two corrections and two levels of one region, with the dimensions they need."""
    rows = [
        row("a", 1, value="5"), row("a", 2, value="7", substance="0330"), row("b", 1, value="5"), row("b", 2, value="9", substance="0330"),
        row("b", 3, value="100", location_level="субъект", oktmo_code="00000002"), row("b", 4, value="50", location_level="субъект", code="B", oktmo_code="00000002"),
        row("b", 5, value="3", location_level="NA", code="B"), row("empty", 1, value="-1"), row("empty too", 1, value="0"),
    ]
    return write_tables(
        str(tmp_path_factory.mktemp("tables")),
        emission_rows=emission_rows(spark, rows), delivery_lines=no_lines(spark),
        delivery_files=manifest(spark, ("a", 1, None), ("b", 2, "a"), ("empty", 1, None), ("empty too", 2, "empty"), ("no rows", 3, "b")),
        indicator_codes=spark.createDataFrame([("A", "Emitted"), ("B", "Captured")], "code string, indicator string"),
        substance_types=spark.createDataFrame([("0301", "Gas"), ("0330", "Gas")], "substance string, source_type string"),
        location_codes=spark.createDataFrame([("00000001", "Town", "Lake", "North"), ("00000002", None, None, "North")], LOCATIONS),
    )


def test_items_that_did_not_move_are_listed(spark, folder):
    got = {(r.file_name, r.scope, r.item): (r.old_value, r.new_value, r.change) for r in queries.file_correction_impact(spark, folder).collect()}
    assert got == {
        ("b", "total", None): (12.0, 167.0, 155.0), ("b", "region", "North"): (12.0, 167.0, 155.0),
        ("b", "substance", "0301"): (5.0, 158.0, 153.0), ("b", "substance", "0330"): (7.0, 9.0, 2.0), ("empty too", "total", None): (0.0, 0.0, 0.0),
    }


def test_levels_add_up_to_the_region(spark, folder):
    levels = queries.territory_level_totals(spark, folder)
    got = {r.location_level: (r.rows, r.value, r.double_counted) for r in levels.collect()}
    # Code B occurs at no other known level, so only code A is counted twice.
    assert got == {"m": (4, 26.0, 0.0), "субъект": (2, 150.0, 100.0), None: (1, 3.0, 0.0)}
    total = queries.section_year_region_totals(spark, folder).first()
    assert levels.agg(F.sum("value"), F.sum("rows")).first() == (total.value, total.rows)


def test_the_selection_panel_resolves_labels(spark, folder):
    def labels(*texts):
        return spark.createDataFrame([(t,) for t in texts], "label string")

    options = queries.substance_options(spark, folder), queries.code_options(spark, folder)
    got = resolve_selection(labels("1 - Air - all"), labels("Gas", "Gas", "unknown"), labels("A - Emitted"), *options)
    assert {tuple(r) for r in got.collect()} == {("section", "1 - Air - all", "1"), ("substance", "Gas", "0330"), ("code", "A - Emitted", "A")}
    assert resolve_selection(labels("2"), labels(), labels(), *options).collect() == [("section", "2", "2")]
