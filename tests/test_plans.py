"""Physical plans: no Python in the hot path, broadcast dimension joins,
filters and column lists that reach the scan."""

import re

from airledger import queries
from airledger.operators.selection import Selection


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_enrichment_broadcasts_and_stays_in_the_jvm(spark, sf0001, capsys):
    text = plan_text(queries.enriched_view(spark, sf0001), capsys)
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, flags=re.M)) == 3
    assert "SortMergeJoin" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_cleaning_pushes_filters_and_prunes_columns(spark, sf0001, capsys):
    text = plan_text(queries.by_code(spark, sf0001), capsys)
    assert "PushedFilters: [IsNotNull(value), IsNotNull(section), IsNotNull(code), IsNotNull(substance)]" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<section")]
    assert scan and "indicator" not in scan[0] and "municipal_formation" not in scan[0]


def test_reports_aggregate_partially_before_the_shuffle(spark, sf0001, capsys):
    text = plan_text(queries.kpis_region(spark, sf0001, Selection(section="1")), capsys)
    assert "partial_sum" in text


def test_top_locations_keep_at_most_fifteen_keys(spark, sf0001, capsys):
    text = plan_text(queries.top_locations_region(spark, sf0001), capsys)
    assert re.search(r"^\(\d+\) TakeOrderedAndProject\n.*\nArguments: 15,", text, flags=re.M)
