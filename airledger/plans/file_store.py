"""A table that grows file by file, with a record of the files it has taken in.

Layout under ``root``: each run appends a folder ``run=<id>`` to every table and,
last of all, its list of files to ``files``. Readers see only runs whose list is
there, so a run that was stopped halfway leaves nothing visible and is simply
repeated, and a file that is on a list is never taken in again. What a stopped run
wrote stays unread in its folder until the storage's owner removes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

FILES_SCHEMA = "file_name string, status string"


class FileStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _stored(self, table: str, schema) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.root}/{table}")
        except AnalysisException:  # nothing was appended yet
            return self.spark.createDataFrame([], schema).withColumn("run", F.lit(""))

    def files(self) -> DataFrame:
        """``(file_name, status)`` of every file taken in."""
        return self._stored("files", FILES_SCHEMA).select("file_name", "status")

    def new(self, rows: DataFrame, file_col: str) -> DataFrame:
        """The rows of files that are not on record."""
        return rows.join(self.files().select(F.col("file_name").alias(file_col)), file_col, "left_anti")

    def append(self, tables: dict[str, DataFrame], files: DataFrame) -> None:
        """Add rows to tables and put their files on record, visible all at once."""
        run = f"run=r{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/{name}/{run}")
        files.select("file_name", "status").write.parquet(f"{self.root}/files/{run}")

    def read(self, table: str, like: DataFrame) -> DataFrame:
        """The rows of all finished runs, with the columns of ``like``."""
        finished = self._stored("files", FILES_SCHEMA).select("run").distinct()
        return self._stored(table, like.schema).join(finished, "run", "left_semi").select(*like.columns)
