"""Numeric column expressions: exact sums, rounding, change and trend."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Fixed-point type used to add tonnes exactly.
EXACT = DecimalType(38, 10)
# Values below this add up in EXACT without overflow, however many rows there are.
EXACT_BELOW = 1e17

TREND_GROWTH = "growth"
TREND_DECLINE = "decline"
TREND_UNCHANGED = "unchanged"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_sum(col: Column | str) -> Column:
    """Sum of doubles that does not depend on their order.

    Values are added as fixed-point decimals. What that form cannot hold (digits
    beyond the tenth decimal, very large or infinite values, NaN) is added as
    doubles; it is zero for amounts as people report them.
    """
    value = _col(col)
    fits = F.abs(value) < F.lit(EXACT_BELOW)
    fixed = F.when(fits, value).cast(EXACT)
    rest = F.when(fits, value - fixed.cast("double")).otherwise(value)
    return F.coalesce(F.sum(fixed).cast("double"), F.lit(0.0)) + F.sum(rest)


def as_double(col: Column | str) -> Column:
    return _col(col).cast("double")


def round_half_even(col: Column | str, digits: int) -> Column:
    """``rint(x * 10^d) / 10^d``: round to ``digits`` places, ties to even,
    on the double itself (0.125 -> 0.12, 1.015 -> 1.01). Adding 0.0 turns a
    negative zero into zero."""
    scale = float(10**digits)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def kilotonnes(col: Column | str) -> Column:
    return _col(col) / F.lit(1000.0)


def pct_change(curr: Column | str, prev: Column | str) -> Column:
    """``(curr - prev) / prev * 100`` when ``prev > 0``, else 0."""
    c, p = _col(curr), _col(prev)
    return F.when(p > 0, (c - p) / p * F.lit(100.0)).otherwise(F.lit(0.0))


def trend(change: Column | str) -> Column:
    """``growth``, ``decline`` or ``unchanged`` by the sign of a change."""
    c = _col(change)
    return (
        F.when(c > 0, F.lit(TREND_GROWTH))
        .when(c < 0, F.lit(TREND_DECLINE))
        .otherwise(F.lit(TREND_UNCHANGED))
    )
