"""Corrections that don't name what they correct, against a comparison of all pairs of files."""

import random
from collections import Counter
from itertools import combinations

from made_up import manifest

from airledger import queries
from airledger.operators.similar_files import KEYS, unmarked_corrections
from airledger.operators.versions import current_versions

FACTS = "source_file string, section string, code string, substance string, oktmo_code string, year int, value double"


def compare_all(facts, files, versions, share=0.5):
    """Every pair of files, compared in plain Python."""
    held = {}
    for name, *fact in facts:
        held.setdefault(name, Counter())[tuple(fact)] += 1
    at = {r.file_name: r.delivered_at.timestamp() for r in files.collect()}
    current = {r.file_name: r.current_file for r in versions.collect()}
    found = set()
    for pair in combinations(held, 2):
        later, earlier = sorted(pair, key=lambda f: (f in at, at.get(f, 0), f), reverse=True)
        a, b = held[later], held[earlier]
        shared = (a & b).total()
        marked = later in current and current[later] == current.get(earlier)
        if a != b and not marked and shared >= share * min(a.total(), b.total()):
            found.add((later, earlier, a.total(), b.total(), shared))
    return found


def found_by_job(spark, facts, files, share=0.5):
    versions = current_versions(files)
    got = [tuple(r) for r in unmarked_corrections(spark.createDataFrame(facts, FACTS), files, versions, share).collect()]
    assert len(got) == len(set(got))
    return set(got), compare_all(facts, files, versions, share)


def fact(file, n, value=1.0, **other):
    return (file, "1", other.get("code", "A"), "0301", other.get("oktmo", str(n)), 2020, value)


def test_what_counts_as_an_unmarked_correction(spark):
    first = [fact("first", n) for n in range(4)]
    facts = first + [
        *[fact("corrected", n, value=9.0 if n == 3 else 1.0) for n in range(4)],  # not marked: found
        *[fact("marked", n, value=8.0 if n == 3 else 1.0) for n in range(4)],  # names the first file
        *[fact("copy", n) for n in range(4)],  # a plain copy of the first file
        *[fact("half", n) for n in (0, 1, 50, 51)],  # exactly half
        *[fact("less", n) for n in (0, 60, 61)],
        fact("repeated", 0), fact("repeated", 0), fact("repeated", 0), fact("repeated", 70),  # one of its four is shared
        ("nulls", "1", "A", "0301", None, None, 1.0), ("nulls", "1", "A", "0301", None, 2020, 1.0),
        ("other nulls", "1", "A", "0301", None, None, 1.0), fact("unlisted", 51),
    ]
    files = manifest(
        spark, ("first", 1, None), ("corrected", 5, None), ("marked", 3, "first"), ("copy", 4, None), ("half", 4, None),
        ("less", 5, None), ("repeated", 6, None), ("nulls", 7, None), ("other nulls", 7, None), ("empty", 8, None)
    )
    got, expected = found_by_job(spark, facts, files)
    assert got == expected
    assert ("corrected", "first", 4, 4, 3) in got and ("half", "first", 4, 4, 2) in got
    assert ("half", "unlisted", 4, 1, 1) in got and ("other nulls", "nulls", 1, 2, 1) in got
    assert not {("marked", "first"), ("copy", "first"), ("repeated", "first"), ("less", "first")} & {pair[:2] for pair in got}


def test_frequent_facts_lose_no_pair(spark):
    """Files of any mix of facts that all, some or no other files hold."""
    draw = random.Random(5)
    facts = []
    for k in range(60):
        frequent, rare = draw.randrange(12), draw.randrange(12)
        facts += [fact(f"f{k}", draw.randrange(14), code="everywhere") for _ in range(frequent)]
        facts += [fact(f"f{k}", draw.randrange(12) + 12 * (k // 4), code="rare") for _ in range(rare)]
    files = manifest(spark, *[(f"f{k}", k % 7, f"f{k - 7}" if k % 11 == 8 else None) for k in range(50)])
    for share in (0.3, 0.5, 0.9):
        got, expected = found_by_job(spark, facts, files, share)
        assert expected and got == expected


def test_delivered_tables(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/delivery_files.parquet")
    texts = queries.load_delivery_files(spark, sf0001).select("file_name", *KEYS)
    facts = [tuple(r) for r in queries.clean_emissions(spark, sf0001).select("source_file", *KEYS).union(texts).collect()]
    got = [tuple(r) for r in queries.unmarked_corrections(spark, sf0001).collect()]
    assert sorted(got) == sorted(compare_all(facts, files, current_versions(files)))
