"""Helpers shared by the corpus operators: words and hashes of texts inside
tasks, connected components, and gapless numbering without a single task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.session import stage

#: An odd 64-bit constant that spreads hashes when it multiplies them.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Give freed memory back to the system, which libraries would keep for the next task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
        trim(0)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, a function for ``mapInArrow``, with its memory given back when a task ends; Python workers outlive tasks."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return wrapped


def text_bytes(column: pa.ChunkedArray | pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of a string column, row by row; null reads as empty."""
    for value in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()):
        yield value.as_py() or b""


def words(text: bytes) -> list[bytes]:
    """The words of a text, A-Z in lower case, split at ASCII white space.

    ``bytes`` methods touch ASCII characters only, so other letters and other
    kinds of white space stay as they are.
    """
    return text.lower().split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, count=len(tokens))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component_id)`` of every id in ``links``; the component is its smallest id.

    Alternates the large-star and small-star steps: each points neighbours at
    the smallest id seen, until every id points at the smallest id of its
    component. Links stay a distributed table and each round is staged, so
    neither the driver nor one task ever holds a component.
    """
    high, low = F.greatest(left, right), F.least(left, right)
    edges = stage(links.where(F.col(left) != F.col(right)).select(high.alias("u"), low.alias("v")).distinct(), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(small.union(least).distinct(), "links")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        edges.select("v", "v").distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether every id points at one smaller id, which points at none itself."""
    ends = edges.select(F.col("u").alias("id"), F.lit(True).alias("points")).union(edges.select("v", F.lit(False)))
    counted = ends.groupBy("id").agg(F.count_if("points").alias("out"), F.count_if(~F.col("points")).alias("in"))
    return counted.where("out > 1 or (out = 1 and in > 0)").count() == 0


def number_rows(df: DataFrame, group: str, order: list[Column | str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the given order.

    The rows are dealt to ranges of (group, order), numbered within each range
    and moved up by the rows of the group in earlier ranges, so a group that
    holds most of the table is still spread over many tasks.
    """
    ranged = df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id())
    ranged = stage(ranged, "ranges")
    sizes = ranged.groupBy(group, "_range").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_range").alias("_start_range"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
    )
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    return (
        ranged.withColumn("_within", within)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_start_range")))
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_range", "_group", "_start_range", "_start", "_within")
    )
