"""Corrected-file chains, restated figures and incremental merging."""

import datetime as dt

from pyspark.sql import functions as F

from airledger import queries
from airledger.operators.versions import current_versions, successors
from airledger.plans.merge import merge_corrected

MANIFEST = "file_name string, delivered_at timestamp, declared_rows bigint, replaces_file string"


def ts(day):
    return dt.datetime(2020, 1, day)


def manifest(spark, rows):
    return spark.createDataFrame(rows, MANIFEST)


def test_chains_and_siblings(spark):
    # Made-up manifest: a -> b -> c -> d chain, x replaced by y1 and y2
    # (y1 later, so y2 points at y1), a claim on a file that was never
    # delivered, and a "correction" that arrives before its original.
    files = manifest(spark, [
        ("a", ts(1), None, None), ("b", ts(2), None, "a"), ("c", ts(3), None, "b"), ("d", ts(4), None, "c"),
        ("x", ts(1), None, None), ("y2", ts(2), None, "x"), ("y1", ts(3), None, "x"),
        ("z", ts(5), None, "ghost"), ("early", ts(1), None, "late"), ("late", ts(2), None, None),
    ])
    got = {r.file_name: (r.current_file, r.hops, r.is_current) for r in current_versions(files).collect()}
    assert got == {
        "a": ("d", 3, False), "b": ("d", 2, False), "c": ("d", 1, False), "d": ("d", 0, True),
        "x": ("y1", 1, False), "y2": ("y1", 1, False), "y1": ("y1", 0, True),
        "z": ("z", 0, True), "early": ("early", 0, True), "late": ("late", 0, True),
    }
    assert {(r.file_name, r.successor) for r in successors(files).collect()} == {
        ("a", "b"), ("b", "c"), ("c", "d"), ("x", "y1"), ("y2", "y1")}


def test_tie_goes_to_greater_name(spark):
    files = manifest(spark, [("x", ts(1), None, None), ("p", ts(2), None, "x"), ("q", ts(2), None, "x")])
    got = {r.file_name: r.current_file for r in current_versions(files).collect()}
    assert got == {"x": "q", "p": "q", "q": "q"}


def test_merge_equals_current_versions_and_reruns(spark, sf001, scratch_dir):
    expected = queries.load_current_versions(spark, sf001, f"{scratch_dir}/current")
    store = f"{scratch_dir}/store"
    first = queries.merge_corrected_files(spark, sf001, store)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    again = queries.merge_corrected_files(spark, sf001, store)
    assert again.count() == expected.count()


def test_files_may_arrive_in_any_order(spark, scratch_dir):
    # Made-up files: c corrects a; each arrives in a run of its own, the latest first.
    files = manifest(spark, [("a", ts(1), None, None), ("b", ts(2), None, None), ("c", ts(3), None, "a")])
    rows = spark.createDataFrame([("a", 2), ("b", 2), ("b", 3), ("c", 2), ("unlisted", 2)], "source_file string, line_no bigint")
    arrived = []
    for name in ("c", "b", "unlisted", "a"):
        arrived.append(name)
        known = files.where(F.col("file_name").isin(arrived))
        table = merge_corrected(spark, rows.where(F.col("source_file").isin(arrived)), known, f"{scratch_dir}/store")
        expected = {"b": 2, "c": 1, "unlisted": 1, "a": 1}
        current = [n for n in arrived if n != "a"]
        assert {r.source_file: r["count"] for r in table.groupBy("source_file").count().collect()} == {n: expected[n] for n in current}


def test_an_unfinished_run_is_repeated(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 2)], "source_file string, line_no bigint")
    rows.write.parquet(f"{scratch_dir}/store/rows/run=rstopped")  # a run that never recorded its files
    files = manifest(spark, [("a", ts(1), None, None)])
    assert merge_corrected(spark, rows, files, f"{scratch_dir}/store").count() == 1


def test_restated_values_only_changes(spark, sf001):
    rows = queries.restated_values(spark, sf001)
    same = rows.where(F.col("old_value").isNotNull() & (F.col("old_value") == F.col("new_value")))
    assert same.count() == 0
