"""Cleaning delivered emission rows into typed fact rows.

The rules, in order:

1. In every text column a missing-value token (see ``NULL_TOKENS``) becomes
   NULL; nothing is trimmed.
2. Rows missing ``value``, ``section``, ``code`` or ``substance`` are dropped.
3. ``value`` has its commas replaced by points and is read as a double. A
   remaining row whose value is not a number fails the whole job: loading a
   file with a broken number must not silently lose figures. ``year`` is read
   leniently and becomes NULL when it is not a number.
4. Rows whose value is the sentinel ``9999999999`` and rows whose substance
   is exactly ``CD`` or ``ND`` (markers, not substances) are dropped.

Repeated records are kept: every delivered row is one fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.text import decimal_comma, is_missing, is_nan_text, null_if_token, parse_decimal_comma, parse_year

REQUIRED = ("value", "section", "code", "substance")
SENTINEL = 9999999999.0
MARKERS = ("CD", "ND")

FACT_COLUMNS = ("section", "code", "substance", "value", "oktmo_code", "year")
CLEAN_COLUMNS = ("section", "code", "substance", "oktmo_code", "year", "value")


@dataclass(frozen=True)
class CleanRules:
    """Parameters of cleaning; the defaults are the delivered data's conventions."""

    required: tuple[str, ...] = REQUIRED
    sentinel: float = SENTINEL
    markers: tuple[str, ...] = MARKERS


DEFAULT_RULES = CleanRules()


def _value_error(text: Column) -> Column:
    return F.raise_error(F.concat(F.lit("value is not a number: '"), text, F.lit("'")))


def _complete(rules: CleanRules) -> Column:
    """All required columns present. ``value`` is still the delivered text,
    the other columns have had their tokens nulled."""
    cond = F.lit(True)
    for name in rules.required:
        cond = cond & (~is_missing(name) if name == "value" else F.col(name).isNotNull())
    return cond


def tokens_to_null(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Replace missing-value tokens by NULL in the given text columns."""
    wanted = set(columns)
    return df.select(*[null_if_token(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def classify(df: DataFrame, rules: CleanRules = DEFAULT_RULES, fail_on_bad_value: bool = True) -> DataFrame:
    """Add ``is_complete``, ``parsed_value``, ``bad_value`` and ``is_clean``.

    ``value`` must still be the delivered text; the other text columns have
    had their tokens nulled. ``is_clean`` raises the job's error for a
    complete row with a non-numeric value. Keeping the check, the
    completeness test and the sentinel and marker tests in one expression
    means the optimizer cannot drop a marker row before its value has been
    checked. With ``fail_on_bad_value`` off, such a row is only marked not
    clean; callers use that after removing whole failing files.

    ``parsed_value`` is NULL for the not-a-number word, which counts as a
    number but leaves the row without a value. The expressions refer to the
    parsed value once each, because the optimizer copies them into filters.
    """
    complete = _complete(rules)
    on_bad = _value_error(F.col("value")) if fail_on_bad_value else F.lit(False)
    text = decimal_comma(F.col("value"))
    # NULL exactly when the value did not parse; then the text is either the
    # not-a-number word (a number, kept) or broken (the error, for any
    # substance).
    kept_value = F.coalesce(
        F.col("parsed_value") != F.lit(rules.sentinel), F.when(is_nan_text(text), F.lit(True)).otherwise(on_bad)
    )
    return (
        df.withColumn("is_complete", complete)
        .withColumn("parsed_value", parse_decimal_comma(F.col("value")))
        .withColumn("bad_value", F.col("is_complete") & F.col("parsed_value").isNull() & ~is_nan_text(text))
        .withColumn(
            "is_clean",
            F.when(~F.col("is_complete"), F.lit(False)).otherwise(kept_value & ~F.col("substance").isin(*rules.markers)),
        )
    )


def clean_rows(
    raw: DataFrame,
    keys: tuple[str, ...] = ("source_file", "line_no"),
    extra: tuple[str, ...] = (),
    rules: CleanRules = DEFAULT_RULES,
    fail_on_bad_value: bool = True,
) -> DataFrame:
    """Typed clean rows of a raw table.

    Returns ``keys``, then section, code, substance, oktmo_code, year (int),
    value (double), then any ``extra`` text columns (for example
    ``indicator`` or ``source_type``) with their tokens nulled.
    """
    text_cols = tuple(dict.fromkeys(("section", "code", "substance", "oktmo_code", "year", "value") + extra))
    # A raw NULL stays NULL after token mapping, so this filter is implied by
    # completeness; it is written on the raw columns so that it reaches the scan.
    pushed = raw
    for name in rules.required:
        pushed = pushed.where(F.col(name).isNotNull())
    projected = tokens_to_null(pushed.select(*keys, *text_cols), [c for c in text_cols if c != "value"])
    checked = classify(projected, rules, fail_on_bad_value).where(F.col("is_clean"))
    value = F.col("parsed_value")
    return checked.select(
        *keys,
        "section",
        "code",
        "substance",
        "oktmo_code",
        parse_year(F.col("year")).alias("year"),
        value.alias("value"),
        *extra,
    )


def row_counts(raw: DataFrame, by: str = "source_file", rules: CleanRules = DEFAULT_RULES) -> DataFrame:
    """Rows read, complete and clean per ``by`` value, in one pass."""
    cols = ("section", "code", "substance")
    projected = tokens_to_null(raw.select(by, *cols, "value"), cols)
    classified = classify(projected, rules)
    return classified.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("is_complete")).alias("rows_complete"),
        F.count_if(F.col("is_clean")).alias("rows_clean"),
    )


def clean_profile(clean: DataFrame) -> DataFrame:
    """Earliest and latest year and the number of distinct substances."""
    return clean.agg(
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count_distinct("substance").alias("substances"),
    )
