"""Selection helpers at sf0.01, checked against plain Python over the
verified facets and options."""

from airledger import queries
from airledger.operators import selection
from airledger.operators.selection import Selection


def test_default_selection_matches_facets(spark, sf001):
    facets = {}
    for r in queries.facets(spark, sf001).collect():
        facets.setdefault(r.facet, []).append(r.value)
    options = sorted(queries.substance_options(spark, sf001).collect(), key=lambda r: r.position)
    first_labels = {r.label for r in options[:3]}
    chosen = {}
    for r in options:
        if r.label in first_labels:
            chosen[r.label] = max(chosen.get(r.label, r.substance), r.substance)
    row = queries.default_selection(spark, sf001).first()
    assert row.section == min(facets["section"])
    assert row.year == max(int(y) for y in facets["year"])
    assert row.regions == sorted(facets["region"])[:3]
    assert row.substances == sorted(set(chosen.values()))
    assert (row.level, row.codes) == ("region", [])


def test_resolve_labels(spark, sf001):
    options = queries.substance_options(spark, sf001)
    expected = {}
    for r in options.collect():
        expected[r.label] = max(expected.get(r.label, r.substance), r.substance)
    # One label that no option carries, made up for this test.
    labels = options.select("label").unionByName(spark.createDataFrame([("no such label",)], "label string"))
    got = {r.label: r.substance for r in selection.resolve_labels(options, labels).collect()}
    assert got == expected


def test_empty_flags(spark, sf001):
    flags = queries.selection_is_empty(spark, sf001, {
        "some": Selection(section="1", years=(2020, 2021, 2022)),
        "none": Selection(section="no such section"),
    })
    assert {r.selection: r.is_empty for r in flags.collect()} == {"some": False, "none": True}


def test_option_positions_are_a_ranking(spark, sf001):
    rows = queries.code_options(spark, sf001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.label, r.code) for r in rows] == sorted((r.label, r.code) for r in rows)
