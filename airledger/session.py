"""Session settings and the shared working folder used for lineage cuts and
job outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "airledger", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor reaches.
    Only a local session without the setting gets a fresh folder of its own.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="airledger-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


#: Folders staged by this process and not yet deleted, in the order made.
_staged: dict[str, None] = {}


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the shared
    checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but computes ``df`` only once
    (a reliable RDD checkpoint computes it a second time to save it), and a
    lost executor costs nothing: the table is already in shared storage.
    The folder stays while results may still read it; ``release_staged``
    deletes it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    _staged[path] = None
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_paths() -> list[str]:
    """The staged folders that still exist, oldest first; a mark for ``release_staged``."""
    return list(_staged)


def release_staged(spark: SparkSession, keep: list[str] | tuple[str, ...] = ()) -> None:
    """Delete the folders this process staged, except those in ``keep``.

    Call it once the results built on them are written or collected: a
    DataFrame that still reads a deleted folder fails.
    """
    for path in [p for p in _staged if p not in keep]:
        delete_folder(spark, path)
        del _staged[path]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
