"""Reports over a selection of the enriched view.

Rules shared by every breakdown:

* Rows with a NULL grouping key are left out of that breakdown, while the
  headline total counts them, so breakdowns need not add up to the total.
* Sums are taken exactly (fixed-point), so results do not depend on how rows
  are split across tasks; they are returned as doubles.
* At district level, locations are district *names*: namesakes in different
  regions merge. Breakdowns by ``substance_display`` merge substances that
  share a label; ``annual_totals`` keeps substance codes apart.

Every aggregate is a partial aggregate before its shuffle, so a hot key
(one territory or substance holding a large share of rows) is combined on the
map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.numeric import as_double, exact_sum, kilotonnes, pct_change, round_half_even, trend
from airledger.operators.joins import join_small
from airledger.operators.stats import by_rank, exact_median
from airledger.session import stage

TOP_LOCATIONS = 15
TOP_DISTRICTS = 20


def _non_null(df: DataFrame, keys) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def sum_by(sel: DataFrame, keys, name: str = "value") -> DataFrame:
    """Exact sum of ``value`` per non-NULL key combination."""
    return _non_null(sel, keys).groupBy(*keys).agg(exact_sum("value").alias(name))


def report_groups(sel: DataFrame, level: str = "region") -> DataFrame:
    """The selection summed to the finest groups that any report tells apart.

    NULL keys stay, so every report gives the same over these groups as over the
    selected rows, while their number depends on the catalogs and not on the facts.
    """
    return sel.groupBy(*_detail_keys(level)).agg(exact_sum("value").alias("value"))


def _detail_keys(level: str) -> list[str]:
    places = ["region", "municipal_district"] if level == "municipal_district" else ["region"]
    return [*places, "code", "indicator", "substance", "substance_display", "year"]


def kpis(sel: DataFrame, level: str = "region") -> DataFrame:
    """Total and mean kilotonnes, locations and years covered, in one pass.

    The mean of per-location sums equals the sum over rows with a location
    divided by the number of distinct locations.
    """
    with_location = F.when(F.col(level).isNotNull(), F.col("value"))
    agg = sel.agg(
        exact_sum("value").alias("total"),
        exact_sum(with_location).alias("located"),
        F.count_distinct(level).alias("locations"),
        F.count_distinct("year").alias("years"),
    )
    return agg.select(
        kilotonnes(as_double(F.coalesce("total", F.lit(0.0)))).alias("total_kt"),
        F.when(F.col("locations") > 0, kilotonnes(as_double("located") / F.col("locations"))).alias("mean_kt"),
        F.col("locations").cast("bigint").alias("locations"),
        F.col("years").cast("bigint").alias("years"),
    )


def top_locations(sel: DataFrame, level: str = "region", n: int = TOP_LOCATIONS) -> DataFrame:
    """Sums by (location, substance label) for the ``n`` locations with the
    greatest totals; ties go to the smaller name."""
    grouped = sum_by(sel, [level, "substance_display"])
    top = (
        grouped.groupBy(level)
        .agg(exact_sum("value").alias("total"))
        .orderBy(F.desc("total"), F.asc(level))
        .limit(n)
        .select(level)
    )
    # ``top`` holds at most ``n`` distinct locations: a proven bound, so it is
    # broadcast. An inner join (not a semi join, which the optimizer would
    # push below the aggregate) lets both uses of ``grouped`` share one
    # shuffle, so the facts are read once.
    kept = grouped.join(F.broadcast(top), level, "inner")
    return kept.select(level, "substance_display", as_double("value").alias("value"))


def label_count(top: DataFrame) -> DataFrame:
    return top.agg(F.count_distinct("substance_display").cast("bigint").alias("labels"))


def by_year_substance(sel: DataFrame) -> DataFrame:
    return sum_by(sel, ["year", "substance_display"])


def by_code(sel: DataFrame) -> DataFrame:
    return sum_by(sel, ["code", "indicator"]).orderBy(F.desc("value"), "code", "indicator")


def by_year_code(sel: DataFrame) -> DataFrame:
    return sum_by(sel, ["year", "code", "indicator"])


def annual_totals(sel: DataFrame) -> DataFrame:
    return sum_by(sel, ["substance", "year"])


def by_region(sel: DataFrame) -> DataFrame:
    return sum_by(sel, ["region"]).orderBy("value", "region")


def top_districts(sel: DataFrame, n: int = TOP_DISTRICTS) -> DataFrame:
    """The ``n`` (region, district) groups with the greatest sums."""
    grouped = sum_by(sel, ["region", "municipal_district"])
    return grouped.orderBy(F.desc("value"), "region", "municipal_district").limit(n).select(
        "region", "municipal_district", as_double("value").alias("value")
    )


def compare_with_previous(totals: DataFrame, series: list[str], value: str = "value") -> DataFrame:
    """Each (series, year) against the greatest earlier year of its series.

    The first year of every series has nothing to compare with and is dropped.
    ``change`` is unrounded; the window holds one series' yearly totals, a few
    rows per series.
    """
    w = Window.partitionBy(*series).orderBy("year")
    prev = F.lag(value).over(w)
    return (
        totals.withColumn("prev", prev)
        .where(F.col("prev").isNotNull())
        .withColumn("change", pct_change(as_double(value), as_double("prev")))
    )


def year_over_year(sel: DataFrame, catalog: DataFrame) -> DataFrame:
    """Change of each substance's annual total against its previous year present."""
    compared = compare_with_previous(annual_totals(sel), ["substance"])
    labelled = join_small(compared, catalog.select("substance", "label"), "substance", "left")
    return labelled.select(
        "substance",
        F.coalesce("label", "substance").alias("label"),
        "year",
        round_half_even("change", 1).alias("change_pct"),
        round_half_even(as_double("value"), 1).alias("tonnes"),
        trend("change").alias("trend"),
    )


def trend_counts(yoy: DataFrame) -> DataFrame:
    """Growth, decline and stable rows judged on the rounded change."""
    c = F.col("change_pct")
    return yoy.agg(
        F.count_if(c > 0).alias("growth"),
        F.count_if(c < 0).alias("decline"),
        F.count_if(c == 0).alias("stable"),
    )


def detail(sel: DataFrame, level: str = "region") -> DataFrame:
    """Tonnes (2 dp) and kilotonnes (3 dp) per region (and district at
    district level), code, description, substance, label and year."""
    keys = _detail_keys(level)
    grouped = sum_by(sel, keys, name="total")
    total = as_double("total")
    return grouped.select(
        *keys,
        round_half_even(total, 2).alias("tonnes"),
        round_half_even(kilotonnes(total), 3).alias("kilotonnes"),
    )


def tonnes_stats(detail_rows: DataFrame, key: str) -> DataFrame:
    """Sum, mean, exact median and maximum of the detail rows' rounded tonnes
    per ``key``, each rounded to one decimal.

    The detail rows are stored in the shared checkpoint folder, in the order the
    median needs.
    """
    t = F.col("tonnes")
    rows = detail_rows.where(F.col(key).isNotNull()).select(key, t, F.xxhash64(*detail_rows.columns).alias("tie"), F.lit(1).alias("n"))
    # Stored first, because dealing rows to ranges reads them twice.
    rows = by_rank(stage(rows, "detail"), key, "tonnes", "tie")
    agg = rows.groupBy(key).agg(
        exact_sum(t).alias("total"),
        (exact_sum(t) / F.count(t)).alias("mean"),
        F.max(t).alias("maximum"),
    )
    agg = agg.join(exact_median(rows, key, "tonnes", "n"), key)
    return agg.select(key, *[round_half_even(c, 1).alias(c) for c in ("total", "mean", "median", "maximum")])


def section_year_region_totals(enriched: DataFrame) -> DataFrame:
    keys = ["section", "year", "region"]
    return _non_null(enriched, keys).groupBy(*keys).agg(
        as_double(exact_sum("value")).alias("value"), F.count(F.lit(1)).alias("rows")
    )


#: The territorial level of rows that describe a whole region.
REGION_WIDE = "субъект"


def territory_level_totals(enriched: DataFrame, region_wide: str = REGION_WIDE) -> DataFrame:
    """Region totals split by ``location_level``, the level that rows were delivered for.

    ``double_counted`` is the part of a region-wide value whose code and substance
    lower levels report too. Levels meet in a window over sums, a few rows for each
    code and substance, not over facts.
    """
    place, level = ["section", "year", "region"], F.col("location_level")
    sums = _non_null(enriched, place).groupBy(*place, "code", "substance", "location_level").agg(
        exact_sum("value").alias("value"), F.count(F.lit(1)).alias("rows")
    )
    below = F.max(F.coalesce(level != region_wide, F.lit(False))).over(Window.partitionBy(*place, "code", "substance"))
    twice = F.when(F.col("below") & (level == region_wide), F.col("value")).otherwise(0.0)
    return sums.withColumn("below", below).groupBy(*place, "location_level").agg(
        F.sum("rows").alias("rows"), exact_sum("value").alias("value"), exact_sum(twice).alias("double_counted")
    )


CUBE_KEYS = ("year", "region", "substance")


def emission_cube(enriched: DataFrame) -> DataFrame:
    """Totals per section for every combination of year, region and
    substance, with all subtotals, computed in one pass (grouping sets).

    ``level`` tells which keys a row is summed over: year adds 4, region 2
    and substance 1, so 0 is the finest level and 7 the section total. A
    NULL key on a row whose bit is clear is a NULL in the data, not a
    subtotal. A dashboard at
    scale looks its figures up here instead of scanning the facts per click.
    """
    # Every subset of the three keys, always within a section: 8 grouping sets
    # over the finest totals, so the facts themselves are not copied 8 times.
    sets = [["section", *[k for i, k in enumerate(CUBE_KEYS) if mask & (1 << i)]] for mask in range(1 << len(CUBE_KEYS))]
    finest = enriched.groupBy("section", *CUBE_KEYS).agg(exact_sum("value").alias("value"), F.count(F.lit(1)).alias("rows"))
    grouped = finest.groupingSets(sets, "section", *CUBE_KEYS).agg(
        exact_sum("value").alias("value"),
        F.sum("rows").alias("rows"),
        F.grouping_id().alias("level"),
    )
    return grouped.select("section", *CUBE_KEYS, F.col("level").cast("int").alias("level"), "value", "rows")
