"""Breakdowns of the whole enriched view over years, regions and territories.

All of them first sum value exactly per small key (region, substance,
territory, year) with a partial aggregate, then run windows over those sums.
A window partition therefore holds one region's or one series' yearly sums,
never raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.numeric import as_double, exact_sum, pct_change, round_half_even, trend
from airledger.operators.reports import compare_with_previous, sum_by
from airledger.session import stage

LONGEST_SPAN = 1_000_000


def region_yoy_by_substance(enriched: DataFrame) -> DataFrame:
    """Change of every substance in every region against its previous year present."""
    sums = sum_by(enriched, ["region", "substance", "year"])
    compared = compare_with_previous(sums, ["region", "substance"])
    return compared.select(
        "region",
        "substance",
        "year",
        as_double("value").alias("value"),
        round_half_even("change", 1).alias("change_pct"),
        trend("change").alias("trend"),
    )


def substance_share_by_region(enriched: DataFrame) -> DataFrame:
    """Each substance's share of its region's yearly emissions."""
    sums = sum_by(enriched, ["region", "year", "substance"])
    total = F.sum("value").over(Window.partitionBy("region", "year"))
    return sums.select(
        "region",
        "year",
        "substance",
        as_double("value").alias("value"),
        (as_double("value") / as_double(total)).alias("share"),
    )


def territory_rank_in_region(enriched: DataFrame) -> DataFrame:
    """Rank of each territory within its region and year (ties share a rank)."""
    sums = sum_by(enriched, ["region", "year", "oktmo_code"])
    rank = F.rank().over(Window.partitionBy("region", "year").orderBy(F.desc("value")))
    return sums.select(
        "region", "year", "oktmo_code", as_double("value").alias("value"), rank.cast("int").alias("rank")
    )


def cumulative_region_totals(enriched: DataFrame) -> DataFrame:
    """Running total of each region's emissions over its years."""
    sums = sum_by(enriched, ["region", "year"])
    running = F.sum("value").over(
        Window.partitionBy("region").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sums.select("region", "year", as_double("value").alias("value"), as_double(running).alias("cumulative"))


def like_for_like_change(enriched: DataFrame) -> DataFrame:
    """Each region's yearly change, split by what was reported in both years.

    A series is one territory, code and substance. Its yearly sums count for their own
    year and, as the year before, for the next year that its section and region have;
    there the two meet in one grouping.
    """
    place, series = ["section", "region"], ["oktmo_code", "code", "substance"]
    sums = enriched.where("region is not null and year is not null").groupBy(*place, "year", *series).agg(exact_sum("value").alias("value"))
    sums = stage(sums, "series")
    order = Window.partitionBy(*place).orderBy("year")
    years = sums.select(*place, "year").distinct().select("*", F.lag("year").over(order).alias("prev_year"), F.lead("year").over(order).alias("next_year"))
    dated = sums.join(years, [*place, "year"])
    now = dated.select(*place, "year", "prev_year", *series, F.col("value").alias("now"), F.lit(None).cast("double").alias("before"))
    before = dated.select(*place, "next_year", "year", *series, F.lit(None).cast("double"), "value").where("next_year is not null")
    both = now.where("prev_year is not null").union(before).groupBy(*place, "year", "prev_year", *series).agg(F.max("now").alias("now"), F.max("before").alias("before"))

    def total(column: str, other: str, kept: bool) -> Column:
        there = F.col(other).isNotNull() if kept else F.col(other).isNull()
        return F.coalesce(exact_sum(F.when(there, F.col(column))), F.lit(0.0))

    out = both.groupBy(*place, "year", "prev_year").agg(
        total("before", "now", True).alias("kept_before"),
        total("now", "before", True).alias("kept_now"),
        total("before", "now", False).alias("ended"),
        total("now", "before", False).alias("started"),
    )
    return out.withColumn("change_pct", round_half_even(pct_change("kept_now", "kept_before"), 1))


def emission_trend_forecast(enriched: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares line through each (region, substance)'s yearly sums and
    its value one year after the last.

    The fit is computed on deviations from the series' mean year and mean
    value, which keeps it accurate although years are large numbers; the
    window holding a series' yearly sums is a few rows long.
    """
    sums = sum_by(enriched, ["region", "substance", "year"])
    series = Window.partitionBy("region", "substance")
    x = F.col("year").cast("double")
    centred = sums.select(
        "region",
        "substance",
        "year",
        (x - F.avg(x).over(series)).alias("dx"),
        (F.col("value") - F.avg("value").over(series)).alias("dy"),
        F.avg(x).over(series).alias("x_mean"),
        F.avg("value").over(series).alias("y_mean"),
    )
    fitted = centred.groupBy("region", "substance").agg(
        F.count(F.lit(1)).alias("years"),
        F.max("year").alias("last_year"),
        (F.sum(F.col("dx") * F.col("dy")) / F.sum(F.col("dx") * F.col("dx"))).alias("slope"),
        F.first("x_mean").alias("x_mean"),
        F.first("y_mean").alias("y_mean"),
    )
    next_year = (F.col("last_year") + 1).cast("double")
    return fitted.where(F.col("years") >= min_years).select(
        "region",
        "substance",
        F.col("years").cast("bigint").alias("years"),
        F.col("last_year").cast("int").alias("last_year"),
        "slope",
        (F.col("y_mean") + F.col("slope") * (next_year - F.col("x_mean"))).alias("forecast"),
    )


def year_coverage_gaps(clean: DataFrame) -> DataFrame:
    """Territory and substance series with years missing between their first
    and last year. Each series keeps only its set of distinct years, which a
    partial aggregate builds on the map side.

    A series over more than ``LONGEST_SPAN`` years, as a mistyped year such as
    2000000000 makes, fails the job with the series' name: its missing years
    would not fit in memory.
    """
    rows = clean.where(F.col("oktmo_code").isNotNull() & F.col("year").isNotNull())
    series = rows.groupBy("oktmo_code", "substance").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.collect_set(F.col("year").cast("bigint")).alias("present"),
    )
    span = F.sequence(
        (F.col("first_year") + 1).cast("bigint"), (F.col("last_year") - 1).cast("bigint")
    )
    length = F.col("last_year").cast("bigint") - F.col("first_year")
    too_long = F.raise_error(F.concat_ws(" ", F.lit("years too far apart in territory"), "oktmo_code", F.lit("substance"), "substance"))
    missing = F.when(length > LONGEST_SPAN, too_long.cast("array<bigint>")).when(
        length >= 2, F.array_sort(F.array_except(span, F.col("present")))
    )
    out = series.select("oktmo_code", "substance", "first_year", "last_year", missing.alias("missing_years"))
    return out.where(F.size("missing_years") > 0)
