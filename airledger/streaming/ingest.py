"""Structured Streaming jobs: rows and text files arriving over time.

Each job keeps its progress in a checkpoint folder, so a stopped job resumes
where it stopped without losing or repeating rows:

* ``ingest_facts`` cleans each arriving row (cleaning needs no other row) and
  appends it to a Parquet fact table through the file sink, whose commit log
  makes every micro-batch land exactly once.
* ``running_region_year_totals`` enriches arriving rows against the stored
  dimensions (a stream-static join) and keeps per (region, year) sums in the
  checkpointed state store; each micro-batch rewrites the small result table.
* ``load_streamed_files`` collects arriving lines per file and re-judges the
  files a micro-batch touched, so a file's verdict follows its lines in
  whatever order they come.

``trigger_once=True`` processes everything available and stops (the
``availableNow`` trigger); otherwise the query keeps running.

A micro-batch takes all files that wait. Each one has a fixed cost (planning,
commits, the state store, a new result table), so a backlog of many files must
not turn into as many micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.numeric import as_double, exact_sum
from airledger.operators.clean import clean_rows
from airledger.operators.enrich import enriched_view
from airledger.plans.delivery_load import file_status, load_files, typed_lines
from airledger.session import stage
from airledger.sources.delivery import headers

FILE_BUCKETS = 64

LOADED_ROWS_SCHEMA = (
    "file_name string, line_no bigint, section string, code string, substance string, "
    "oktmo_code string, year int, value double, batch int"
)


STATUS_SCHEMA = "file_name string, status string, rows_read bigint, rows_clean bigint, batch int"
STAGED_LINES_SCHEMA = "file_name string, line_no bigint, line string, bucket int, batch bigint"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _start(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet dataset read as a stream, with the schema of its current files.

    A stream watches a folder. A dataset stored as a single file is watched
    through its folder, keeping only files of that name. ``files_per_trigger``
    limits the files of one micro-batch; without it, all waiting files go together.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def ingest_facts(rows: DataFrame, table: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append the clean rows of a stream of delivered rows to ``table``."""
    clean = clean_rows(rows)
    writer = clean.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), trigger_once)


def running_region_year_totals(
    rows: DataFrame,
    dims: tuple[DataFrame, DataFrame, DataFrame],
    table: str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep per (region, year) value sums and row counts of the enriched
    stream in ``table``."""
    indicators, substances, locations = dims
    enriched = enriched_view(clean_rows(rows), indicators, substances, locations)
    totals = (
        enriched.where(F.col("region").isNotNull() & F.col("year").isNotNull())
        .groupBy("region", "year")
        .agg(exact_sum("value").alias("value"), F.count(F.lit(1)).alias("rows"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole current result; rewriting the
        # table with it makes a replayed batch harmless.
        batch.select("region", "year", as_double("value").alias("value"), "rows").write.mode("overwrite").parquet(table)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_once)


def load_streamed_files(lines: DataFrame, root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Stage arriving lines and re-judge every file a micro-batch touches.

    Staged lines are partitioned by a hash bucket of the file name, so
    re-reading the touched files reads only their buckets. Results of batch
    k go to ``rows/batch=k`` and ``status/batch=k``; a file's latest batch
    holds its current verdict and rows.
    """
    spark = lines.sparkSession
    staged_path = _path(root, "lines")

    def apply(batch: DataFrame, batch_id: int) -> None:
        bucketed = batch.withColumn("bucket", F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int"))
        bucketed = bucketed.withColumn("batch", F.lit(batch_id))
        (
            bucketed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch")
            .parquet(staged_path)
        )
        touched = bucketed.select("file_name", "bucket").distinct().cache()
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        staged = (
            spark.read.schema(STAGED_LINES_SCHEMA).parquet(staged_path)
            .where(F.col("bucket").isin(buckets) & (F.col("batch") <= batch_id))
            .join(touched.select("file_name"), "file_name", "left_semi")
            .select("file_name", "line_no", "line")
            .dropDuplicates(["file_name", "line_no"])
        )
        typed = stage(typed_lines(staged, headers(staged)), "typed-lines")
        status = file_status(staged, typed=typed).withColumn("batch", F.lit(batch_id))
        rows = load_files(staged, typed=typed).withColumn("batch", F.lit(batch_id))
        for df, name in ((rows, "rows"), (status, "status")):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(_path(root, name))
            )
        touched.unpersist()

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_once)


def streamed_file_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the streamed files: each file's latest verdict, and its
    rows from that batch when it loaded."""
    status = spark.read.schema(STATUS_SCHEMA).parquet(_path(root, "status"))
    latest = status.groupBy("file_name").agg(F.max("batch").alias("batch"))
    # Explicit schema: when no file has loaded yet the folder holds no data file.
    rows = spark.read.schema(LOADED_ROWS_SCHEMA).parquet(_path(root, "rows"))
    current = rows.join(latest, ["file_name", "batch"], "left_semi")
    return current.select("file_name", "line_no", "section", "code", "substance", "oktmo_code", "year", "value")


def streamed_file_status(spark: SparkSession, root: str) -> DataFrame:
    status = spark.read.schema(STATUS_SCHEMA).parquet(_path(root, "status"))
    latest = status.groupBy("file_name").agg(F.max("batch").alias("batch"))
    return status.join(latest, ["file_name", "batch"], "left_semi").drop("batch")
