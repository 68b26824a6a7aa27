"""Distribution statistics of reported values: sketches and exact medians.

The approximate statistics use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, a quantile summary for percentiles), which are built per
partition and merged, so their cost stays linear and their memory fixed
however large a group grows.

The exact median never gathers a group: rows are dealt to ranges of (group,
value), the ranges' counts locate the middle position, and only the range that
holds it is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import join_small
from airledger.session import stage

# Relative standard deviation of the distinct-count sketch: estimates land
# within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, by: str, col: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ``col`` values per ``by``."""
    return df.groupBy(by).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(name))


def approx_quantiles(df: DataFrame, by: str, col: str, quantiles=(0.5, 0.9, 0.99), names=("p50", "p90", "p99")) -> DataFrame:
    """Estimated quantiles of ``col`` per ``by``; each is a value of the group."""
    q = F.percentile_approx(col, list(quantiles), PERCENTILE_ACCURACY)
    out = df.groupBy(by).agg(q.alias("q"))
    return out.select(by, *[F.element_at("q", i + 1).alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with their row counts.

    Counts are exact partial aggregates; only the grand total, one number,
    comes back to the driver to set the threshold.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    return counts.where(F.col("rows") >= F.lit(share * total)).select(key, F.col("rows").cast("bigint").alias("rows"))


def by_rank(rows: DataFrame, key: str, col: str, *ties: str) -> DataFrame:
    """``rows`` stored in ranges of (``key``, ``col``), numbered in ``_range``.

    A key that holds most of the table is spread over many ranges; ``ties`` are
    further columns that also split a value which many rows share.
    """
    ranged = rows.repartitionByRange(key, col, *ties).withColumn("_range", F.spark_partition_id())
    return stage(ranged, "ranges")


def exact_median(ranked: DataFrame, key: str, col: str, weight: str, name: str = "median") -> DataFrame:
    """Exact median of ``col`` per ``key`` over rows from :func:`by_rank` that count ``weight`` times.

    The sums of the ranges tell which of them holds the middle position; only
    that range's rows are sorted. For an even count the mean of the two middle
    values is taken.
    """
    sizes = ranked.groupBy(key, "_range").agg(F.sum(weight).alias("_inside"))
    whole = Window.partitionBy(key)
    sizes = sizes.withColumn("_start", F.sum("_inside").over(whole.orderBy("_range")) - F.col("_inside"))
    sizes = sizes.withColumn("_total", F.sum("_inside").over(whole))
    sizes = sizes.withColumns({"_low": F.expr("(_total + 1) div 2"), "_high": F.expr("_total div 2 + 1")})
    middle = sizes.where("_start < _high and _start + _inside >= _low")
    running = Window.partitionBy(key, "_range").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = join_small(ranked, middle, [key, "_range"], "inner")
    placed = placed.withColumn("_upto", F.col("_start") + F.sum(weight).over(running))
    at = [F.max(F.when(F.col(k).between(F.col("_upto") - F.col(weight) + 1, F.col("_upto")), F.col(col))) for k in ("_low", "_high")]
    return placed.groupBy(key).agg(((at[0] + at[1]) / 2).alias(name))


def mad_outliers(rows: DataFrame, key: str = "substance", col: str = "value", factor: float = 10.0) -> DataFrame:
    """Rows whose value lies more than ``factor`` median absolute deviations
    from their group's median (groups with a zero deviation excluded).

    Both medians come from one table of (group, value, copies): the deviation
    of a distinct value has the same multiplicity as the value. The rows are
    read twice in all: once for that table and once to flag them. Needs the
    shared checkpoint folder.
    """
    # The per-(group, value) counts feed both medians.
    counts = by_rank(rows.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("n")), key, col)
    medians = stage(exact_median(counts, key, col, "n"), "medians")
    deviations = join_small(counts, medians, key, "inner").select(
        key, F.abs(F.col(col) - F.col("median")).alias("deviation"), "n"
    )
    mads = exact_median(by_rank(deviations, key, "deviation"), key, "deviation", "n", "mad")
    limits = join_small(medians, mads, key, "inner", materialize=True).where(F.col("mad") > 0)
    flagged = join_small(rows, limits, key, "inner", materialize=True)
    return flagged.where(F.abs(F.col(col) - F.col("median")) > F.lit(factor) * F.col("mad")).select(
        "source_file", "line_no", key, col, "median", "mad"
    )
