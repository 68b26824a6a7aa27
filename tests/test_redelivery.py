"""Files delivered again, refreshes of the reporting tables and checks of a load, on made-up files."""

import logging

import pytest
from made_up import LINES, emission_rows, manifest, no_lines, row, write_tables

from airledger import queries
from airledger.operators.redelivery import file_contents, redelivered_files
from airledger.plans import refresh
from airledger.plans.load import read_star
from airledger.plans.refresh import read_outcomes, refresh_tables, without_failed
from airledger.plans.table_sets import TableSets

HEADER = ";".join(f"h{k}" for k in range(14))


def again(spark, rows, lines, files):
    found = redelivered_files(file_contents(emission_rows(spark, rows), spark.createDataFrame(lines, LINES)), files)
    return {(r.file_name, r.original_file, r.rows) for r in found.collect()}


def test_content_decides_whatever_its_order(spark):
    a = [row("a", 2, value="1"), row("a", 3, value="2"), row("a", 4, region=None, municipal_district="North")]
    rows = a + [
        row("reordered", 9, region=None, municipal_district="North"), row("reordered", 3, value="2"), row("reordered", 7, value="1"),
        row("repeated", 2, value="1"), row("repeated", 3, value="2"), row("repeated", 4, region=None, municipal_district="North"), row("repeated", 5, value="2"),
        row("shifted", 2, value="1"), row("shifted", 3, value="2"), row("shifted", 4, region="North", municipal_district=None),
        row("correction", 2, value="1"), row("correction", 3, value="2"), row("correction", 4, region=None, municipal_district="North"),
        row("unlisted", 2, value="9"), row("listed", 2, value="9"),
        row("both", 2), row("rows only", 2), row("both too", 5),
    ]
    lines = [("both", 1, "x"), ("both too", 2, "x"), ("text", 1, "x")]
    names = ["a", "correction", "reordered", "repeated", "shifted", "listed", "both", "rows only", "both too", "text", "empty"]
    files = manifest(spark, *[(n, k, "a" if n == "correction" else None) for k, n in enumerate(names)])
    assert again(spark, rows, lines, files) == {("reordered", "a", 3), ("both too", "both", 2)}


def test_equal_times_go_by_name(spark):
    files = manifest(spark, ("q", 1, None), ("p", 1, None), ("r", 0, "p"))
    assert again(spark, [row(f, 2) for f in "pqr"], [], files) == {("p", "r", 1), ("q", "r", 1)}


def test_a_renamed_copy_changes_nothing(spark, scratch_dir):
    rows = [row("a", 2), row("a", 2), row("b", 2, value="7"), row("b2", 2, value="8")]
    files = [("a", 1, None), ("b", 2, None), ("b2", 3, "b")]

    def load(name, rows, files):
        folder = write_tables(
            f"{scratch_dir}/{name}", emission_rows=emission_rows(spark, rows), delivery_lines=no_lines(spark), delivery_files=manifest(spark, *files)
        )
        return sorted((r.source_file, r.value) for r in queries.load_each_delivery_once(spark, folder).collect())

    expected = [("a", 1.5), ("a", 1.5), ("b2", 8.0)]
    assert load("first", rows, files) == expected
    assert load("copy", [*rows, row("a again", 5), row("a again", 6)], [*files, ("a again", 9, None)]) == expected
    # A correction of the copy corrects the original too.
    corrected = [*rows, row("a again", 5), row("a again", 6), row("a3", 2, value="3")]
    assert load("corrected", corrected, [*files, ("a again", 9, None), ("a3", 10, "a again")]) == [("a3", 3.0), ("b2", 8.0)]


def test_chains_skip_failed_files(spark):
    files = manifest(
        spark, ("a", 1, None), ("b", 2, "a"), ("c", 3, "b"), ("d", 4, "c"), ("e", 5, "d"), ("x", 1, "y"), ("y", 2, "x"), ("z", 3, "y"), ("w", 4, "never sent")
    )
    failed = spark.createDataFrame([("b",), ("c",), ("d",), ("x",), ("y",), ("not listed",)], "file_name string")
    got = {r.file_name: r.replaces_file for r in without_failed(files, failed).collect()}
    assert got == {"a": None, "e": "a", "z": None, "w": "never sent"}


def refreshed(spark, root, rows, lines, files):
    got = refresh_tables(spark, emission_rows(spark, rows), spark.createDataFrame(lines, LINES), manifest(spark, *files), root)
    return {r.file_name: (r.outcome, r.rows_loaded) for r in got.collect()}


FILES = [("a", 1, None), ("b", 2, "a"), ("c", 3, None), ("copy", 5, None), ("narrow", 6, None), ("text", 7, None)]
DELIVERED = [row("a", 2, value="1"), row("b", 2, value="1 2"), row("c", 2, value="5"), row("copy", 3, value="5"), row("unlisted", 2, value="6"), row("unlisted", 3, value=None)]
TEXT = [("narrow", 1, "a;b"), ("narrow", 2, "1;2"), ("text", 1, HEADER), ("text", 2, "2;i;t;B;0330;SO2;e;m;South;Hill;Town2;00000002;2021;4,5")]


def test_a_failed_correction_leaves_the_earlier_figures(spark, scratch_dir):
    root = f"{scratch_dir}/reporting"
    outcomes = refreshed(spark, root, DELIVERED, TEXT, FILES)
    assert outcomes == {
        "a": ("loaded", 1), "b": ("failed", 0), "c": ("loaded", 1), "copy": ("redelivered", 0), "narrow": ("failed", 0), "text": ("loaded", 1), "unlisted": ("loaded", 1)
    }
    assert {r.file_name: r.reason for r in read_outcomes(spark, root).where("reason is not null").collect()} == {"b": "bad_value", "narrow": "too_few_columns"}
    tables = read_star(spark, TableSets(spark, root).current())
    assert sorted(r.value for r in tables["air_emissions"].collect()) == [1.0, 4.5, 5.0, 6.0]
    assert {r.code for r in tables["indicator_codes"].collect()} == {"A", "B"}
    # Once the correction of the failed file arrives, it replaces what that one was to replace.
    outcomes = refreshed(spark, root, [*DELIVERED, row("d", 2, value="2")], TEXT, [*FILES, ("d", 8, "b")])
    assert outcomes["a"] == ("replaced", 0) and outcomes["d"] == ("loaded", 1)
    assert read_star(spark, TableSets(spark, root).current())["air_emissions"].count() == 4


def test_a_stopped_refresh_shows_the_earlier_tables(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/reporting"
    before = refreshed(spark, root, DELIVERED, TEXT, FILES)
    with monkeypatch.context() as patch:
        patch.setattr(refresh.quality, "validate_tables", lambda *_: 1 / 0)  # stops after the tables, before they are published
        with pytest.raises(ZeroDivisionError):
            refreshed(spark, root, [row("other", 2)], [], FILES)
    assert {r.file_name: (r.outcome, r.rows_loaded) for r in read_outcomes(spark, root).collect()} == before
    assert refreshed(spark, root, [row("other", 2)], [], FILES) == {"other": ("loaded", 1)}


def test_an_empty_load_is_validated_and_warned_of(spark, scratch_dir, caplog):
    folder = write_tables(f"{scratch_dir}/in", emission_rows=emission_rows(spark, [row("a", 2, value=None)]))
    with caplog.at_level(logging.WARNING):
        got = {r.table_name: (r.rows, r.is_empty, r.missing_keys) for r in queries.validate_loaded_tables(spark, folder).collect()}
    assert got == {"air_emissions": (0, True, None), "indicator_codes": (0, True, 0), "substance_types": (0, True, 0), "location_codes": (0, True, 0)}
    assert sum("is empty" in r.message for r in caplog.records) == 4


def test_missing_keys_are_counted_and_warned_of(spark, scratch_dir, caplog):
    folder = write_tables(f"{scratch_dir}/in", emission_rows=emission_rows(spark, [row("a", 2), row("a", 3, code="B")]))
    queries.etl_load_run(spark, folder, f"{scratch_dir}/star")
    tables = read_star(spark, f"{scratch_dir}/star")
    tables["indicator_codes"] = tables["indicator_codes"].where("code = 'A'")
    with caplog.at_level(logging.WARNING):
        got = {r.table_name: r.missing_keys for r in queries.quality.validate_tables(tables, "air_emissions").collect()}
    assert got == {"air_emissions": None, "indicator_codes": 1, "substance_types": 0, "location_codes": 0}
    assert any("lacks 1 keys" in r.message for r in caplog.records)
