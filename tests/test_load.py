"""The load job: writes, reruns and failure before any write."""

import os

import pytest

from airledger import queries
from airledger.plans.file_store import FileStore
from airledger.plans.load import run_load, write_current_fact


def test_load_twice_gives_same_tables(spark, sf0001, scratch_dir):
    first = queries.etl_load_run(spark, sf0001, scratch_dir).first().asDict()
    fact = spark.read.parquet(f"{scratch_dir}/air_emissions")
    assert "year" in fact.columns and os.path.isdir(f"{scratch_dir}/air_emissions")
    assert any(name.startswith("year=") for name in os.listdir(f"{scratch_dir}/air_emissions"))
    second = queries.etl_load_run(spark, sf0001, scratch_dir).first().asDict()
    assert first == second
    assert first["status"] == "COMPLETED"
    assert first["total_rows"] == sum(first[k] for k in ("rows_clean", "indicator_rows", "substance_rows", "location_rows"))
    assert (first["orphan_codes"], first["orphan_substances"], first["orphan_territories"]) == (0, 0, 0)


def test_bad_value_fails_before_any_write(spark, scratch_dir):
    # Made-up delivered rows, one with a broken number.
    raw = spark.createDataFrame(
        [("f", i, "1", "d", "t", "A", "0301", "NO2", "e", "m", "R", "D", "F", "001", "2020", v)
         for i, v in ((2, "1,5"), (3, "12 5"))],
        "source_file string, line_no bigint, section string, indicator string, unit string, code string, "
        "substance string, source_type string, emission_type string, location_level string, region string, "
        "municipal_district string, municipal_formation string, oktmo_code string, year string, value string",
    )
    with pytest.raises(Exception, match="not a number"):
        run_load(spark, raw, scratch_dir)
    assert not os.path.exists(f"{scratch_dir}/air_emissions")


def test_current_versions_written_by_year(spark, sf0001, scratch_dir):
    out = queries.load_current_versions(spark, sf0001, f"{scratch_dir}/fact")
    assert out.columns == ["source_file", "line_no", "section", "code", "substance", "oktmo_code", "year", "value"]
    assert any(name.startswith("year=") for name in os.listdir(f"{scratch_dir}/fact"))


def test_a_reload_with_fewer_years_drops_the_others(spark, scratch_dir):
    # Made-up fact rows of two years, then of one.
    schema = "section string, code string, substance string, value double, oktmo_code string, year int"
    rows = spark.createDataFrame([("1", "A", "0301", 1.0, "001", 2019), ("1", "A", "0301", 1.0, "001", 2020)], schema)
    assert write_current_fact(spark, rows, f"{scratch_dir}/fact").count() == 2
    assert [r.year for r in write_current_fact(spark, rows.where("year = 2020"), f"{scratch_dir}/fact").collect()] == [2020]


def test_text_files_load_once(spark, sf0001, scratch_dir):
    first = queries.load_delivery_files(spark, sf0001, f"{scratch_dir}/store").count()
    assert first > 0
    assert queries.load_delivery_files(spark, sf0001, f"{scratch_dir}/store").count() == first
    recorded = {r.file_name: r.status for r in FileStore(spark, f"{scratch_dir}/store").files().collect()}
    assert recorded == {r.file_name: r.status for r in queries.delivery_file_status(spark, sf0001).collect()}
