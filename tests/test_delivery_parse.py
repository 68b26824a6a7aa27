"""Parsing delivered text lines, checked against Python's csv reader row by row."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from airledger.plans.delivery_load import file_status, load_files, value_format_errors
from airledger.sources.delivery import parse_lines, split_fields, unquote
from airledger.sources.tables import RAW_FIELDS


def brute_force(rows):
    """Expected parse of (file_name, line_no, line) rows, file by file."""
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, {})[n] = line
    out = {}
    for f, lines in by_file.items():
        if 1 not in lines:
            continue
        header = lines[1].removesuffix("\r").removeprefix("﻿")
        width = len(next(csv.reader([header], delimiter=";")))
        if width < 14:
            continue
        for n, line in lines.items():
            text = line.removesuffix("\r")
            if n == 1 or text == "":
                continue
            fields = next(csv.reader([text], delimiter=";"))
            if len(fields) > width:
                continue
            fields = fields + [None] * (14 - len(fields))
            out[(f, n)] = tuple(None if v in ("", None) else v for v in fields[:14])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_csv_reader(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/delivery_lines.parquet")
    expected = brute_force([tuple(r) for r in lines.select("file_name", "line_no", "line").collect()])
    got = {(r.file_name, r.line_no): tuple(r[c] for c in RAW_FIELDS) for r in parse_lines(lines).collect()}
    assert got.keys() == expected.keys()
    assert got == expected


def test_quoting_and_padding(spark):
    # Made-up lines for this test.
    rows = [
        ("f", 1, "﻿" + ";".join(f"h{i}" for i in range(14)) + "\r"),
        ("f", 2, '1;"a;b";"say ""hi""";;' + ";".join(["x"] * 9) + ";1,5\r"),
        ("f", 3, "1;short"),
        ("f", 4, ""),
        ("f", 5, "\r"),
        ("f", 6, ";".join(["y"] * 15)),
        ("g", 1, "a;b;c"),
        ("g", 2, "1;2;3"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in parse_lines(lines).collect()}
    assert sorted(got) == [2, 3]
    assert (got[2].indicator, got[2].unit, got[2].code, got[2].value) == ("a;b", 'say "hi"', None, "1,5")
    assert got[3].indicator == "short" and got[3].value is None


def test_file_verdicts(spark):
    # Made-up files for this test: one good, one with a broken value on a
    # marker row, one without a value column.
    header = ";".join(f"h{i}" for i in range(14))
    good = "1;d;t;A;0301;NO2;e;m;R;D;F;001;2020;1,5"
    bad = "1;d;t;A;CD;x;e;m;R;D;F;001;2020;1 234,5"
    rows = [("good", 1, header), ("good", 2, good), ("bad", 1, header), ("bad", 2, good), ("bad", 3, bad),
            ("narrow", 1, "a;b"), ("narrow", 2, "1;2")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    status = {r.file_name: (r.status, r.rows_read, r.rows_clean) for r in file_status(lines).collect()}
    assert status == {"good": ("loaded", 1, 1), "bad": ("bad_value", 2, 0), "narrow": ("too_few_columns", 0, 0)}
    loaded = load_files(lines).collect()
    assert [(r.file_name, r.line_no, r.value) for r in loaded] == [("good", 2, 1.5)]
    errors = [(r.file_name, r.line_no, r.value) for r in value_format_errors(lines).collect()]
    assert errors == [("bad", 3, "1 234,5")]


def test_bad_value_fails_clean(spark):
    from airledger.operators.clean import clean_rows

    # Made-up row with a broken number on a marker substance: the job fails.
    raw = spark.createDataFrame(
        [("f", 2, "1", "A", "CD", None, "2020", "1 234,5")],
        "source_file string, line_no bigint, section string, code string, substance string, oktmo_code string, year string, value string",
    )
    with pytest.raises(Exception, match="not a number"):
        clean_rows(raw).collect()
    assert clean_rows(raw, fail_on_bad_value=False).count() == 0
    assert raw.where(F.lit(False)).count() == 0


TOKENS = {"", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan",
          "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


def _number(text):
    try:
        return float(text)
    except ValueError:
        return None


def _year(text):
    v = None if text is None else _number(text)
    if v is None or v != v or v in (float("inf"), float("-inf")):
        return None
    return int(v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_loading_matches_brute_force(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/delivery_lines.parquet")
    rows = [tuple(r) for r in lines.select("file_name", "line_no", "line").collect()]
    parsed = brute_force(rows)
    widths = {}
    for f, n, line in rows:
        if n == 1:
            widths[f] = len(next(csv.reader([line.removesuffix("\r").removeprefix("﻿")], delimiter=";")))
    status, clean_rows, errors = {}, {}, set()
    for f in {r[0] for r in rows}:
        if widths.get(f, 0) < 14:
            status[f] = ("too_few_columns", 0, 0)
            continue
        mine = {k: v for k, v in parsed.items() if k[0] == f}
        kept, bad = [], False
        for (name, n), fields in mine.items():
            rec = dict(zip(RAW_FIELDS, [None if v in TOKENS else v for v in fields]))
            if any(rec[c] is None for c in ("value", "section", "code", "substance")):
                continue
            value = _number(rec["value"].replace(",", "."))
            if value is None:
                bad = True
                errors.add((name, n, fields[13]))
                continue
            if value == 9999999999.0 or rec["substance"] in ("CD", "ND"):
                continue
            kept.append(((name, n), (rec["section"], rec["code"], rec["substance"], rec["oktmo_code"],
                                     _year(rec["year"]), None if value != value else value)))
        status[f] = ("bad_value", len(mine), 0) if bad else ("loaded", len(mine), len(kept))
        if not bad:
            clean_rows.update(kept)
    got_status = {r.file_name: (r.status, r.rows_read, r.rows_clean) for r in file_status(lines).collect()}
    assert got_status == status
    got_rows = {(r.file_name, r.line_no): (r.section, r.code, r.substance, r.oktmo_code, r.year, r.value)
                for r in load_files(lines).collect()}
    assert got_rows == clean_rows
    got_errors = {(r.file_name, r.line_no, r.value) for r in value_format_errors(lines).collect()}
    assert got_errors == errors


def test_strict_cleaning_ignores_skipped_lines(spark):
    from airledger.operators.clean import clean_rows

    # Made-up file: an over-long line and a file too narrow to load, both
    # with broken numbers, must not fail the strict cleaning of the rest.
    header = ";".join(f"h{i}" for i in range(14))
    good = "1;d;t;A;0301;NO2;e;m;R;D;F;001;2020;1,5"
    rows = [("f", 1, header), ("f", 2, good), ("f", 3, "1;d;t;A;0301;x;e;m;R;D;F;001;2020;oops;extra"),
            ("n", 1, "a;b"), ("n", 2, "1;d")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    cleaned = clean_rows(parse_lines(lines), keys=("file_name", "line_no")).collect()
    assert [(r.file_name, r.line_no, r.value) for r in cleaned] == [("f", 2, 1.5)]


def test_long_and_open_quotes(spark):
    # Made-up fields, read as Python's csv module reads them.
    fields = ['"' + "x" * 100_000 + '"', '"a;b"c', '"a""b" "c"', 'a"b"', '""', '"open;to the end']
    line = ";".join(fields)
    parsed = spark.createDataFrame([(line,)], "line string").select(F.transform(split_fields(F.col("line")), unquote).alias("f")).first().f
    expected = next(csv.reader(io.StringIO(line, newline=""), delimiter=";"))
    assert parsed == [value or None for value in expected]
