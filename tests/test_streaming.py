"""Streaming jobs resume from their checkpoint without loss or repetition."""

import os

from airledger import queries
from airledger.plans.delivery_load import load_files
from airledger.streaming import ingest


def test_fact_stream_restarts_exactly_once(spark, sf0001, scratch_dir):
    rows = spark.read.parquet(f"{sf0001}/emission_rows.parquet")
    incoming = f"{scratch_dir}/incoming"
    # Two arrivals: the first half of the files, then the rest after a restart.
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    rows.where(rows.source_file.isin(half)).write.parquet(f"{incoming}/part1")
    table, checkpoint = f"{scratch_dir}/fact", f"{scratch_dir}/checkpoint"
    ingest.ingest_facts(ingest.read_stream(spark, incoming + "/*"), table, checkpoint).awaitTermination()
    rows.where(~rows.source_file.isin(half)).write.parquet(f"{incoming}/part2")
    ingest.ingest_facts(ingest.read_stream(spark, incoming + "/*"), table, checkpoint).awaitTermination()
    # A third run with nothing new changes nothing.
    ingest.ingest_facts(ingest.read_stream(spark, incoming + "/*"), table, checkpoint).awaitTermination()
    got = spark.read.parquet(table)
    expected = queries.clean_emissions(spark, sf0001)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


def test_streamed_files_equal_batch_load(spark, sf0001, scratch_dir):
    streamed = queries.streaming_delivery_load(spark, sf0001, scratch_dir)
    batch = load_files(spark.read.parquet(f"{sf0001}/delivery_lines.parquet"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_running_totals_restart_without_double_counting(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    rows = spark.read.parquet(f"{sf0001}/emission_rows.parquet")
    incoming = f"{scratch_dir}/incoming"
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    dims = tuple(spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("indicator_codes", "substance_types", "location_codes"))
    table, checkpoint = f"{scratch_dir}/totals", f"{scratch_dir}/checkpoint"
    rows.where(rows.source_file.isin(half)).write.parquet(f"{incoming}/part1")
    ingest.running_region_year_totals(ingest.read_stream(spark, incoming + "/*"), dims, table, checkpoint).awaitTermination()
    rows.where(~rows.source_file.isin(half)).write.parquet(f"{incoming}/part2")
    ingest.running_region_year_totals(ingest.read_stream(spark, incoming + "/*"), dims, table, checkpoint).awaitTermination()
    ingest.running_region_year_totals(ingest.read_stream(spark, incoming + "/*"), dims, table, checkpoint).awaitTermination()
    got = {(r.region, r.year): (round(r.value, 6), r.rows) for r in spark.read.parquet(table).collect()}
    batch = queries.section_year_region_totals(spark, sf0001).groupBy("region", "year").agg(
        F.sum("value").alias("value"), F.sum("rows").alias("rows"))
    assert got == {(r.region, r.year): (round(r.value, 6), r.rows) for r in batch.collect()}


def test_file_lines_arriving_split_and_out_of_order(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(f"{sf0001}/delivery_lines.parquet")
    incoming = f"{scratch_dir}/incoming"
    # Odd lines (the headers among them) arrive after the even ones.
    lines.where(lines.line_no % 2 == 0).write.parquet(f"{incoming}/part1")
    root, checkpoint = f"{scratch_dir}/state", f"{scratch_dir}/checkpoint"
    ingest.load_streamed_files(ingest.read_stream(spark, incoming + "/*"), root, checkpoint).awaitTermination()
    lines.where(lines.line_no % 2 == 1).write.parquet(f"{incoming}/part2")
    ingest.load_streamed_files(ingest.read_stream(spark, incoming + "/*"), root, checkpoint).awaitTermination()
    got = ingest.streamed_file_rows(spark, root)
    expected = load_files(lines)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def _micro_batches(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def test_running_totals_take_waiting_files_in_one_micro_batch(spark, sf0001, scratch_dir):
    rows = spark.read.parquet(f"{sf0001}/emission_rows.parquet")
    rows.repartition(6).write.parquet(f"{scratch_dir}/emission_rows.parquet")
    for name in ("indicator_codes", "substance_types", "location_codes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    totals = queries.streaming_region_year_totals(spark, scratch_dir, f"{scratch_dir}/run")
    assert totals.agg({"rows": "sum"}).first()[0] == queries.section_year_region_totals(spark, sf0001).agg({"rows": "sum"}).first()[0]
    assert _micro_batches(f"{scratch_dir}/run/checkpoint") == 1


def test_fact_stream_takes_waiting_files_in_one_micro_batch(spark, sf0001, scratch_dir):
    rows = spark.read.parquet(f"{sf0001}/emission_rows.parquet")
    rows.repartition(6).write.parquet(f"{scratch_dir}/emission_rows.parquet")
    facts = queries.streaming_fact_ingest(spark, scratch_dir, f"{scratch_dir}/run")
    assert facts.count() == queries.clean_emissions(spark, sf0001).count()
    assert _micro_batches(f"{scratch_dir}/run/checkpoint") == 1


def test_delivery_stream_judges_each_waiting_file_once(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(f"{sf0001}/delivery_lines.parquet")
    lines.repartition(6).write.parquet(f"{scratch_dir}/delivery_lines.parquet")
    loaded = queries.streaming_delivery_load(spark, scratch_dir, f"{scratch_dir}/run")
    assert loaded.count() == load_files(lines).count()
    verdicts = spark.read.parquet(f"{scratch_dir}/run/state/status")
    assert verdicts.count() == lines.select("file_name").distinct().count()
