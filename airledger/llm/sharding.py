"""Contiguous shards of nearly equal size with the smallest possible largest shard.

Documents with equal texts form one atomic group. Groups lie in the order of a
hash of their text, and shards are contiguous stretches of that order. The
smallest feasible capacity is found by binary search, each candidate checked
greedily: fill a shard until the next group does not fit, then open the next.

The driver never sees all groups. It works on *segments* of the hash order with
their total size, and may at first cut a segment anywhere; the segments in which
the best cuts fall are then split into finer ones by one aggregation over the
groups. Once every cut lies between two real groups the capacity is the optimum
over all groups, because the coarser problems can only be easier.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import number_rows
from airledger.session import stage

#: Pieces into which a segment is split when a cut falls inside it.
SPLIT = 1024
LOW, HIGH = -(2**62), 2**62  # the range of the hash, whose differences fit 64 bits

#: (first hash, end hash, size, single group)
Segment = tuple[int, int, int, bool]


def smallest_capacity(segments: list[Segment], shards: int) -> tuple[int, list[int]]:
    """The smallest largest-shard size and the sizes before each cut.

    Segments of several groups may be cut anywhere, single groups nowhere.
    """
    ends = list(accumulate(s[2] for s in segments))
    total = ends[-1] if ends else 0

    def cuts(capacity: int) -> list[int] | None:
        found, start = [], 0
        for _ in range(shards):
            if start + capacity >= total:
                return found
            k = bisect_right(ends, start + capacity)  # the segment that does not fit whole
            reach = (ends[k - 1] if k else 0) if segments[k][3] else start + capacity
            if reach <= start:
                return None
            found.append(start := reach)
        return None

    low, high = -(-total // shards) - 1, total
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if cuts(middle) is not None else (middle, high)
    return high, cuts(high) or []


def _split(groups: DataFrame, wanted: list[Segment]) -> list[Segment]:
    """The finer segments of the wanted ones, in one aggregation."""
    index = start = width = F.lit(None).cast("long")
    inside = F.lit(False)
    for k, (low, high, _, _) in enumerate(wanted):
        here = (F.col("key") >= low) & (F.col("key") < high)
        inside = inside | here
        index = F.when(here, F.lit(k)).otherwise(index)
        start = F.when(here, F.lit(low)).otherwise(start)
        width = F.when(here, F.lit(-(-(high - low) // SPLIT))).otherwise(width)
    rows = (
        groups.where(inside)
        .select(index.alias("k"), F.floor((F.col("key") - start) / width).alias("piece"), "key", "size")
        .groupBy("k", "piece")
        .agg(F.sum("size").alias("size"), F.count("*").alias("groups"), F.min("key").alias("low"), F.max("key").alias("high"))
        .collect()
    )
    return sorted((r.low, r.high + 1, r.size, r.groups == 1) for r in rows)


def shard_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Hashes at which a new shard begins, for a stored table of ``(key, size)`` groups."""
    segments = _split(groups, [(LOW, HIGH, 0, False)])
    while segments:
        _, cuts = smallest_capacity(segments, shards)
        ends = list(accumulate(s[2] for s in segments))
        at = [bisect_right(ends, cut) for cut in cuts]  # the segment that begins at or holds each cut
        held = {k for k, cut in zip(at, cuts, strict=True) if k and ends[k - 1] != cut or not k and cut}
        # A boundary between segments is a boundary between groups.
        coarse = [segments[k] for k in sorted(held) if not segments[k][3]]
        if not coarse:
            return [segments[k][0] for k in at]
        finer = _split(groups, coarse)
        segments = sorted([s for s in segments if s not in coarse] + finer)
    return []


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. A
    document's size is its UTF-8 bytes plus one; a null text counts as empty.
    Equal texts share a shard, so a text whose copies outweigh a fair share
    makes its shard that large. ``slot`` numbers the documents of a shard from 0
    by id (null ids first; repeated ids in any order). ``law`` is ``bytes``;
    ``grown_shard`` is null because a further shard moves all cuts. Other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftright(F.xxhash64(text), 1).alias("key"),
        ),
        "sizes",
    )
    groups = stage(rows.groupBy("key").agg(F.sum("size").alias("size")), "groups")
    placed = rows.withColumn("shard", _shard_of(F.col("key"), shard_cuts(groups, shards)))
    numbered = number_rows(placed, "shard", ["doc_id"], "slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _shard_of(key: Column, cuts: list[int]) -> Column:
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (key >= F.lit(cut)).cast("int")
    return shard
