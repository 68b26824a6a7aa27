"""Loading line by line, on made-up rows and lines."""

from made_up import LINES, emission_rows, row

from airledger.plans.load import read_stored
from airledger.plans.quarantine import load_with_quarantine
from airledger.plans.table_sets import TableSets

HEADER = ";".join(f"h{k}" for k in range(14))


def line(value, substance="0301", more=""):
    return f"1;i;t;A;{substance};NO2;e;m;North;Lake;Town;00000001;2020;{value}{more}"


def test_each_line_is_judged_alone(spark, scratch_dir):
    rows = [row("a", 2), row("a", 3, value="1 2"), row("a", 4, section=None, value="1 2"), row("a", 5, value="9999999999"), row("a", 6, substance="ND"), row("a", 2), row("a", 7, year="?")]
    lines = [
        ("t", 1, HEADER), ("t", 2, line("1")), ("t", 3, line("<1", "CD")), ("t", 4, line("1", more=";")), ("t", 5, ""), ("t", 6, "\r"), ("t", 7, "1;short"), ("t", 8, line("NAN")),
        ("narrow", 1, "a;b"), ("narrow", 2, "1;2;3"), ("headless", 2, line("1")),
    ]
    args = spark, emission_rows(spark, rows), spark.createDataFrame(lines, LINES), f"{scratch_dir}/store"
    expected = {
        ("rows", "a", 3, "not_a_number"), ("rows", "a", 4, "missing_field"), ("rows", "a", 5, "placeholder_value"), ("rows", "a", 6, "marker_substance"),
        ("lines", "t", 3, "not_a_number"), ("lines", "t", 4, "surplus_fields"), ("lines", "t", 7, "missing_field"),
        ("lines", "narrow", 2, "short_header"), ("lines", "headless", 2, "short_header"),
    }
    for _ in range(2):  # a rerun gives the same tables
        aside = load_with_quarantine(*args).collect()
        assert {(r.origin, r.file_name, r.line_no, r.reason) for r in aside} == expected and len(aside) == len(expected)
        assert {r.text for r in aside if r.file_name == "t"} == {line("<1", "CD"), line("1", more=";"), "1;short"}
        facts = read_stored(spark, f"{TableSets(spark, args[-1]).current()}/facts", "file_name string, line_no bigint, value double, year int")
        assert sorted((r.file_name, r.line_no) for r in facts.collect()) == [("a", 2), ("a", 2), ("a", 7), ("t", 2), ("t", 8)]
