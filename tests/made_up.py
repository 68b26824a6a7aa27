"""Made-up delivered rows for tests: invented territories, codes and amounts."""

import datetime as dt

from airledger.sources.tables import RAW_FIELDS

ROWS = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in RAW_FIELDS)
LINES = "file_name string, line_no bigint, line string"
MANIFEST = "file_name string, delivered_at timestamp, declared_rows bigint, replaces_file string"

DEFAULTS = {
    "section": "1", "indicator": "Emitted", "unit": "t", "code": "A", "substance": "0301", "source_type": "NO2", "emission_type": "e",
    "location_level": "m", "region": "North", "municipal_district": "Lake", "municipal_formation": "Town", "oktmo_code": "00000001",
    "year": "2020", "value": "1,5",
}


def row(source_file, line_no, **fields):
    """One delivered row; fields not given have a default."""
    return (source_file, line_no, *(fields.get(c, DEFAULTS[c]) for c in RAW_FIELDS))


def emission_rows(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def manifest(spark, *files):
    """A manifest of (name, day of delivery, replaced file)."""
    rows = [(name, dt.datetime(2020, 1, 1) + dt.timedelta(days=day), None, replaced) for name, day, replaced in files]
    return spark.createDataFrame(rows, MANIFEST)


def write_tables(folder, **tables):
    """The given tables as a tables folder."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def no_lines(spark):
    return spark.createDataFrame([], LINES)
