"""Delivered files read straight from storage, and reports over a stored load."""

import os

from pyspark.sql import functions as F

from airledger import queries
from airledger.operators import enrich, reports
from airledger.operators.clean import clean_rows
from airledger.operators.selection import Selection, selected_rows
from airledger.plans.dashboard import Dashboard
from airledger.plans.load import run_load
from airledger.sources.csv_files import ORDER_KEY, read_delivered_csv

from test_edge_file import EDGE_FILE


def test_edge_file_from_storage(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edge.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿" + EDGE_FILE.replace("\n", "\r\n") + "\r\n\r\n")
    raw = read_delivered_csv(spark, path)
    assert raw.count() == 19
    summary = run_load(spark, raw, f"{scratch_dir}/star", keys=ORDER_KEY).first()
    assert (summary.rows_read, summary.rows_complete, summary.rows_clean) == (19, 16, 13)
    assert (summary.indicator_rows, summary.substance_rows, summary.location_rows, summary.total_rows) == (4, 3, 4, 24)
    types = {r.substance: r.source_type for r in spark.read.parquet(f"{scratch_dir}/star/substance_types").collect()}
    assert types == {"0301": "NO2", "0330": None, "0337": "CO"}


def test_csv_round_trip(spark, sf0001, scratch_dir):
    rows = spark.read.parquet(f"{sf0001}/emission_rows.parquet")
    fields = [c for c in rows.columns if c not in ("source_file", "line_no")]
    # Write each delivered file back out as semicolon-separated text.
    (rows.orderBy("source_file", "line_no").select(*fields).coalesce(1).write
     .option("sep", ";").option("header", "true").option("quoteAll", "false").option("escape", '"')
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{scratch_dir}/csv"))
    back = clean_rows(read_delivered_csv(spark, f"{scratch_dir}/csv"), keys=ORDER_KEY)
    expected = queries.clean_emissions(spark, sf0001)
    cols = ["section", "code", "substance", "oktmo_code", "year", "value"]
    assert back.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_dashboard_over_stored_load(spark, sf0001, scratch_dir):
    queries.etl_load_run(spark, sf0001, f"{scratch_dir}/star")
    board = Dashboard(spark, f"{scratch_dir}/star")
    named = board.reports(Selection(section="1"))
    assert {"kpis", "top_locations", "by_region", "detail", "substance_stats"} <= set(named)
    # The load's own dimensions come from the same rows, so the stored view
    # equals the clean rows enriched with them.
    t = board.tables()
    own = enrich.enriched_view(
        queries.clean_input(spark, sf0001), t["indicator_codes"], t["substance_types"], t["location_codes"]
    )
    from_rows = reports.kpis(selected_rows(own, Selection(section="1")), "region").first()
    stored = named["kpis"].first()
    assert abs(stored.total_kt - from_rows.total_kt) < 1e-9
    assert (stored.locations, stored.years) == (from_rows.locations, from_rows.years)
    assert board.enriched().count() == own.count()
    year = board.facets().where(F.col("facet") == "year").agg(F.max("value")).first()[0]
    pruned = board.tables()["air_emissions"].where(F.col("year") == int(year))
    assert "PartitionFilters: [isnotnull(year" in pruned._jdf.queryExecution().executedPlan().toString()
    board.refresh()
    assert board.enriched().count() == own.count()
