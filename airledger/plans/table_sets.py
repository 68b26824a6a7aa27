"""Several tables that change together.

Every refresh writes a new folder with all its tables and, last of all, one row that
names the folder. Readers take the newest folder so named, so they see all tables of
one refresh or all of the one before, also while a refresh runs or after one has
stopped halfway. Folders of earlier refreshes stay for readers that still use them;
how long to keep them is up to the storage's owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class TableSets:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _published(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/published")
        except AnalysisException:  # nothing was published yet
            return None

    def _newest(self) -> tuple[int, str | None]:
        published = self._published()
        row = published.agg(F.max(F.struct("number", "folder")).alias("last")).first() if published else None
        return (row.last.number, row.last.folder) if row and row.last else (0, None)

    def current(self) -> str | None:
        """The folder that holds the tables readers should see, if there is one."""
        folder = self._newest()[1]
        return f"{self.root}/{folder}" if folder else None

    def new_folder(self) -> str:
        """A folder for the tables of the next refresh, hidden until it is published."""
        return f"{self.root}/tables-{uuid.uuid4().hex}"

    def publish(self, folder: str) -> None:
        """Make a finished folder the current one."""
        row = [(self._newest()[0] + 1, folder.rsplit("/", 1)[1])]
        self.spark.createDataFrame(row, "number long, folder string").coalesce(1).write.mode("append").parquet(f"{self.root}/published")
