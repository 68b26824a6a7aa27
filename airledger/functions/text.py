"""Column expressions for delivered text: missing-value tokens, numbers, labels.

Everything here builds a ``Column`` from built-in Spark functions, so the
expressions stay inside whole-stage code generation and never call Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a delivered file uses for "no value". They become NULL in every
# text column; nothing else is trimmed or rewritten.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A finite or infinite number as a plain decimal reader accepts it: optional
# surrounding spaces, a sign, digits (single underscores allowed between
# digits) with an optional fraction, an optional exponent, or the words for
# infinity.
NUMBER_PATTERN = (
    r"^\s*[+-]?(?:(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:[eE][+-]?\d(?:_?\d)*)?"
    r"|(?i:inf|infinity))\s*$"
)
# The not-a-number word, which a decimal reader also accepts.
NAN_PATTERN = r"^\s*[+-]?(?i:nan)\s*$"

# Byte length of the longest token: longer texts skip the set lookup, which
# saves hashing long names and descriptions on every row.
_TOKEN_BYTES = max(len(t.encode("utf-8")) for t in NULL_TOKENS)

# Characters of plain decimal notation. A text made only of these is read the
# same way by Spark's cast and by a plain decimal reader, so it needs no
# pattern check.
_PLAIN_NUMBER_CHARS = "0123456789.+-eE"


def null_if_token(col: Column | str) -> Column:
    """NULL for a missing-value token, the text unchanged otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when((F.octet_length(c) > _TOKEN_BYTES) | ~c.isin(*NULL_TOKENS), c)


def is_missing(col: Column | str) -> Column:
    """True for NULL and for a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | ((F.octet_length(c) <= _TOKEN_BYTES) & c.isin(*NULL_TOKENS))


def parse_number(col: Column | str) -> Column:
    """Double value of a numeric text; NULL when the text is not a number
    and for the not-a-number word (see :func:`is_nan_text`).

    Spark's own cast also accepts forms such as ``1d``; the pattern check keeps
    to plain decimal notation. Texts of digits, points, signs and exponents
    only (nearly all of them) take a fast path without the pattern. The text
    is referenced only a few times, so the expression stays small when the
    optimizer copies it into filters.
    """
    c = F.col(col) if isinstance(col, str) else col
    plain = F.translate(c, _PLAIN_NUMBER_CHARS, "") == F.lit("")
    return F.when(plain, c.try_cast("double")).when(
        c.rlike(NUMBER_PATTERN), F.replace(c, F.lit("_"), F.lit("")).try_cast("double")
    )


def parse_decimal_comma(col: Column | str) -> Column:
    """:func:`parse_number` of a text whose decimal separator is a comma
    (every comma counts as a point). The common case costs one character
    check and one cast."""
    c = F.col(col) if isinstance(col, str) else col
    plain = F.translate(c, _PLAIN_NUMBER_CHARS + ",", "") == F.lit("")
    return F.when(plain, decimal_comma(c).try_cast("double")).otherwise(parse_number(decimal_comma(c)))


def is_nan_text(col: Column | str) -> Column:
    """True for the not-a-number word: a number, but one without a value."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(NAN_PATTERN)


def decimal_comma(col: Column | str) -> Column:
    """Text with every comma replaced by a point."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, ",", ".")


def parse_year(col: Column | str) -> Column:
    """Integer year of a text such as ``2015``, `` 2015`` or ``2015.0``.

    The text is read as a number and truncated; anything else, including
    ``2015 г.``, gives NULL.
    """
    return parse_number(col).try_cast("int")


def list_label(items: Column, sep: str, limit: int | None = None) -> Column:
    """Join array items with ``sep``; beyond ``limit`` items, show the first
    ``limit`` followed by ``...``."""
    if limit is None:
        return F.array_join(items, sep)
    head = F.array_join(F.slice(items, 1, limit), sep)
    return F.when(F.size(items) > limit, F.concat(head, F.lit("..."))).otherwise(head)


def section_key(col: Column | str) -> Column:
    """Text before the first `` - `` of a section label."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, " - ", 1)
