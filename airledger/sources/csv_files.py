"""Reading delivered semicolon-separated files straight from storage.

Spark's CSV reader does the splitting and quoting in parallel over file
splits. Each file's first line is its header; its field count is the file's
width. A file narrower than fourteen fields yields nothing; a line with more
fields than its header is skipped, also when the surplus fields are empty
(empty fields are read as empty text, not NULL, so they still count); shorter
lines are padded with NULL; empty lines are skipped.

Rows keep an order key (``source_file``, ``block_start``, ``row_id``): the
file, the byte offset of the split that read the row and the row's rank in
that split. Ordering by it restores file order, which "first row wins"
rules need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airledger.operators.joins import join_small
from airledger.sources.tables import RAW_FIELDS

# Stands for NULL in the reader so that empty fields stay empty text.
_NO_NULL_TEXT = "\u0000"

ORDER_KEY = ("source_file", "block_start", "row_id")


def _schema(n: int) -> StructType:
    return StructType([StructField(f"f{i}", StringType()) for i in range(n)])


def _fields_to_read(spark: SparkSession, path: str) -> int:
    """One more than the widest header has, so that every over-long line shows."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    heads = lines.where("block_start = 0").groupBy("source_file").agg(F.min_by("value", "row_id").alias("head"))
    separators = F.length("head") - F.length(F.replace("head", F.lit(";")))
    return max(heads.agg(F.max(separators)).first()[0] or 0, len(RAW_FIELDS)) + 2


def read_delivered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the fourteen raw fields of every kept line, with the order key."""
    max_fields = _fields_to_read(spark, path)
    lines = (
        spark.read.schema(_schema(max_fields))
        .option("sep", ";")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("nullValue", _NO_NULL_TEXT)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            *[F.col(f"f{i}") for i in range(max_fields)],
        )
    )
    # Number of fields on the line: the position of its last present field.
    present = [F.when(F.col(f"f{i}").isNotNull(), F.lit(i + 1)) for i in range(max_fields)]
    counted = lines.withColumn("fields", F.greatest(*present))
    # A file's header is the first row of the split that starts the file.
    first = (
        counted.where(F.col("block_start") == 0)
        .groupBy("source_file")
        .agg(F.min_by("fields", "row_id").alias("width"), F.min("row_id").alias("header_id"))
    )
    usable = first.where(F.col("width") >= len(RAW_FIELDS))
    joined = join_small(counted, usable, "source_file", "inner")
    is_data = ~((F.col("block_start") == 0) & (F.col("row_id") == F.col("header_id"))) & (
        F.col("fields") <= F.col("width")
    )
    # A field exists only on a data line and within the header's width, so
    # the header and skipped lines carry no field at all. Stated this way, a
    # later check on the fields (such as the cleaning check that fails a job
    # on a broken number) gives the same answer wherever the optimizer
    # places it relative to the join.
    return joined.where(is_data).select(
        *ORDER_KEY,
        *[
            F.when(is_data & (F.col("width") > F.lit(i)) & (F.col(f"f{i}") != F.lit("")), F.col(f"f{i}")).alias(name)
            for i, name in enumerate(RAW_FIELDS)
        ],
    )
