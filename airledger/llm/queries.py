"""Ready-made corpus jobs of ``(spark, tables_folder)``, each over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.byte_pairs import decode_documents, encode_documents
from airledger.llm.exact_dedup import exact_duplicates
from airledger.llm.language_model import score_documents
from airledger.llm.lexical_search import search_documents
from airledger.llm.mixing import mix_documents
from airledger.llm.near_dedup import near_duplicates
from airledger.llm.packing import pack_documents
from airledger.llm.quality import fit_quality, score_quality
from airledger.llm.sharding import shard_documents
from airledger.llm.token_files import read_token_files, write_token_files
from airledger.llm.vector_dedup import near_duplicate_vectors
from airledger.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack_documents(_table(spark, folder, "documents"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token file and list its documents as read back."""
    path = work_dir(spark, "tokens")
    write_token_files(_table(spark, folder, "documents"), path)
    return read_token_files(spark, path)


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources with weights 5, 2, 1 takes."""
    mixed = mix_documents(_table(spark, folder, "documents"), F.array("source"))
    return mixed.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return shard_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a third of the ids is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = fit_quality(docs.where(~held_out), _table(spark, folder, "labels"))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted")
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each group that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents; a seventh of the ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by its terms."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    coded = decode_documents(encode_documents(_table(spark, folder, "documents")))
    return coded.select(
        "doc_id",
        F.shiftright(F.octet_length("ids"), 2).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
