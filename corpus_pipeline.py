"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each is a function of ``(spark, docs,
tables_folder)`` over all documents its predecessor kept; all but the last return
the columns of ``docs``. ``run`` writes each result as Parquet to the shared
checkpoint folder and reads it back for the next one, so a lost executor costs no
finished step.

All steps treat rows one by one, whatever their ids: null and repeated ids are fine,
and null texts count as empty. The steps that return documents keep all their columns,
whatever their names. An empty table stays empty.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.exact_dedup import exact_duplicates
from airledger.llm.mixing import repeat_documents
from airledger.llm.near_dedup import near_duplicates
from airledger.llm.packing import pack_documents
from airledger.llm.quality import fit_quality, score_quality
from airledger.session import release_staged, stage, staged_paths

#: Score from which a document counts as good.
GOOD = 0.5


#: The columns that steps work on.
USED = ("doc_id", "text", "source")


def keeps_columns(function):
    """Give a step neutral names for the columns it does not use, and restore them after,
    so that no column of the documents can clash with one of the step's own."""

    @wraps(function)
    def step(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [c if c in USED else f"column {k}" for k, c in enumerate(docs.columns)]
        return function(spark, docs.toDF(*names), folder).toDF(*docs.columns)

    return step


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number per row, which tells rows apart whatever their ids."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _only_kept(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows, without their numbers, that the verdicts on those numbers keep."""
    dropped = verdicts.where(~F.col("kept")).select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").drop("_row")


@keeps_columns
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier learnt from ``labels`` finds poor. Without
    labels all stay. Documents without a text are judged as empty ones."""
    weights = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, weights).where(F.col("quality_score") >= GOOD).select(*docs.columns)


@keeps_columns
def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each text, letters A-Z in either case being equal; null is empty text."""
    rows = _numbered(docs)
    return _only_kept(rows, exact_duplicates(rows, id_col="_row"))


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.
    Documents without words are in no group and stay."""
    rows = _numbered(docs)
    return _only_kept(rows, near_duplicates(rows, id_col="_row"))


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents until every source has its target share of words.
    A null source is a source of its own; documents without words stay as they are."""
    return repeat_documents(docs, F.array("source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, one row per piece."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; the packed pieces are read from the last stage's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = staged_paths()
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
        release_staged(spark, keep=[*before, staged_paths()[-1]])
    return docs
