"""Grouping territories by the mix of substances they emit.

A territory's profile is the share of each substance in its total emissions
over the enriched view. Profiles are clustered with Spark ML's distributed
k-means (k-means|| initialisation), so the fit runs on the executors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.numeric import as_double, exact_sum
from airledger.session import stage

DEFAULT_CLUSTERS = 6
SEED = 20240601


def territory_profiles(enriched: DataFrame) -> DataFrame:
    """Per territory and substance: its share of the territory's emissions."""
    sums = (
        enriched.where(F.col("oktmo_code").isNotNull())
        .groupBy("oktmo_code", "substance")
        .agg(as_double(exact_sum("value")).alias("value"))
    )
    total = F.sum("value").over(Window.partitionBy("oktmo_code"))
    return sums.withColumn("share", F.col("value") / total)


def territory_clusters(enriched: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = SEED) -> DataFrame:
    """Cluster number, total tonnes and main substance of every territory."""
    # One row per territory and substance: written once for the many passes of the fit.
    profiles = stage(territory_profiles(enriched), "profiles")
    substances = [r[0] for r in profiles.select("substance").distinct().orderBy("substance").collect()]
    shares = F.map_from_entries(F.collect_list(F.struct("substance", "share")))
    vector = array_to_vector(F.transform(F.lit(substances), lambda s: F.coalesce(F.try_element_at(F.col("shares"), s), F.lit(0.0))))
    features = profiles.groupBy("oktmo_code").agg(shares.alias("shares")).select("oktmo_code", vector.alias("features"))
    k = min(k, features.count())
    if k > 1:
        features = stage(features, "features")
        features = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features).transform(features)
    else:  # a fit needs two clusters at least
        features = features.withColumn("cluster", F.lit(0))
    assigned = features.select("oktmo_code", F.col("cluster").cast("int").alias("cluster"))
    main = profiles.groupBy("oktmo_code").agg(
        F.max_by("substance", F.struct("share", "substance")).alias("main_substance"),
        F.sum("value").alias("tonnes"),
    )
    return assigned.join(main, "oktmo_code", "inner").select("oktmo_code", "cluster", "tonnes", "main_substance")
