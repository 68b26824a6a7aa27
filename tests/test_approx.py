"""Approximate statistics stay within their stated error of the exact ones."""

from pyspark.sql import functions as F

from airledger import queries


def test_distinct_territories_within_error(spark, sf001):
    clean = queries.clean_emissions(spark, sf001)
    exact = {r[0]: r[1] for r in clean.groupBy("substance").agg(F.count_distinct("oktmo_code")).collect()}
    approx = {r.substance: r.territories for r in queries.approx_distinct_territories(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(2, 0.05 * v), k


def test_quantiles_are_values_with_close_ranks(spark, sf001):
    positive = queries.clean_emissions(spark, sf001).where(F.col("value") > 0)
    values = {}
    for r in positive.select("substance", "value").collect():
        values.setdefault(r.substance, []).append(r.value)
    for row in queries.approx_value_quantiles(spark, sf001).collect():
        vs = sorted(values[row.substance])
        n = len(vs)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in vs
            lo, hi = vs.index(got), n - 1 - vs[::-1].index(got)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_heavy_territories(spark, sf001):
    located = queries.clean_emissions(spark, sf001).where(F.col("oktmo_code").isNotNull())
    n = located.count()
    exact = {r[0]: r[1] for r in located.groupBy("oktmo_code").count().collect()}
    got = {r.oktmo_code: r.rows for r in queries.approx_heavy_territories(spark, sf001).collect()}
    for code, rows in exact.items():
        if rows >= 0.01 * n:
            assert code in got
        if rows < 0.005 * n:
            assert code not in got
    for code, rows in got.items():
        assert abs(rows - exact[code]) <= 0.005 * n


def test_clusters_cover_every_territory(spark, sf0001):
    out = queries.territory_profile_clusters(spark, sf0001)
    enriched = queries.enriched_view(spark, sf0001).where(F.col("oktmo_code").isNotNull())
    assert out.select("oktmo_code").distinct().count() == enriched.select("oktmo_code").distinct().count()
    assert out.count() == out.select("oktmo_code").distinct().count()
