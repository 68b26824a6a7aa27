"""Parsing delivered semicolon-separated text files held as lines.

Input is one row per physical line (``file_name``, ``line_no``, ``line``).
Line 1 of a file is its header; its field count is the file's width. Other
lines are split at ``;`` outside double quotes, with the usual quoting
rules (quotes around a field removed, a doubled quote inside standing for
one). Lines are parsed where they lie: the header width reaches them by a
join on ``file_name`` whose small side has one row per file, so no file is ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import join_small
from airledger.sources.tables import RAW_FIELDS

MIN_WIDTH = len(RAW_FIELDS)

# One field after a ';' separator (a ';' is put before the whole line):
# either a quoted part, whose end may be missing, with any text up to the next
# separator, or plain text. The repetitions never give back what they matched,
# so fields of any length are read without recursion.
FIELD_PATTERN = r';("[^"]*+(?:""[^"]*+)*+(?:"[^;]*+)?|[^;]*+)'
QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'
BYTE_ORDER_MARK = "\ufeff"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Array of raw field texts of one line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A field's value: quotes around it removed, doubled quotes inside undone,
    text after the closing quote kept, and NULL for an empty field."""
    inner = F.replace(F.regexp_extract(field, QUOTED, 1), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED, 2))).otherwise(field)
    return F.when(value != F.lit(""), value)


def headers(lines: DataFrame) -> DataFrame:
    """Per file, the width of its header line (BOM and line end removed)."""
    first = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(strip_line_end(F.col("line")), "^" + BYTE_ORDER_MARK, "")
    return first.select("file_name", F.size(split_fields(text)).alias("width"))


def split_lines(lines: DataFrame, widths: DataFrame, how: str = "inner") -> DataFrame:
    """Every data line (neither header nor empty) with its ``width``, its ``fields`` as
    an array, ``fits`` and, on lines that fit, the fourteen raw fields.

    With ``how="left"``, lines of files that ``widths`` lacks stay too; they never fit.
    """
    text = strip_line_end(F.col("line"))
    # Fields are unquoted once per line, as an array, then picked by position.
    data = lines.where((F.col("line_no") != 1) & (text != F.lit(""))).select(
        "file_name", "line_no", "line", F.transform(split_fields(text), unquote).alias("fields")
    )
    joined = join_small(data, widths.select("file_name", "width"), "file_name", how)
    fits = F.coalesce((F.col("width") >= MIN_WIDTH) & (F.size("fields") <= F.col("width")), F.lit(False))
    # A field exists only on a line that fits the header and within the
    # header's width, so skipped lines carry no field at all. Stated this
    # way, a later check on the fields (such as the cleaning check that fails
    # a job on a broken number) gives the same answer wherever the optimizer
    # places it relative to the join.
    picked = [F.when(fits & (F.col("width") > F.lit(i)), F.get(F.col("fields"), i)).alias(name) for i, name in enumerate(RAW_FIELDS)]
    return joined.select("file_name", "line_no", "line", "width", "fields", fits.alias("fits"), *picked)


def parse_lines(lines: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Rows of the fourteen raw fields for every kept data line.

    A file whose header has fewer than fourteen fields yields nothing; empty
    lines and lines with more fields than the header are skipped; shorter
    lines are padded with NULL.
    """
    widths = headers(lines) if widths is None else widths
    split = split_lines(lines, widths.where(F.col("width") >= MIN_WIDTH))
    return split.where("fits").select("file_name", "line_no", *RAW_FIELDS)
