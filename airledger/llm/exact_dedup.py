"""Exact deduplication by a tree merge of sorted digest runs.

Every task hashes its texts and turns them into sorted runs: one entry per
distinct digest with the best document id and the number of copies. Runs are
cut by digest range, and in each round the runs of ``FAN_IN`` neighbours meet
in one task, which merges them and keeps the best id per digest. After
log(tasks) rounds one run per digest range is left. Copies collapse inside the
run where they are first seen, so a text that makes up most of the table costs
one entry per run and never meets in one task.

Runs are ordered by the first eight bytes of the digest; entries count as equal
only if all 32 bytes of the SHA-256 agree, which every merge verifies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import text_bytes
from airledger.session import stage

#: Neighbours whose runs one task merges in each round.
FAN_IN = 8
#: Distinct digests that one run of a digest range should hold at the end.
RANGE_ROWS = 500_000
#: Texts hashed before a run is closed, which bounds a task's memory.
RUN_ROWS = 1_000_000

ENTRY = np.dtype([("d0", "<u8"), ("d1", "<u8"), ("d2", "<u8"), ("d3", "<u8"), ("id", "<i8"), ("size", "<i8")])
DIGEST = ["d0", "d1", "d2", "d3"]
RUN_SCHEMA = "digest_range int, run long, entries binary"


def merge_runs(runs: list[np.ndarray], largest: bool) -> np.ndarray:
    """Merge sorted runs into one, with one entry per digest: the best id and all copies.

    The stable sort finds the sorted runs in its input and merges them.
    """
    rows = np.concatenate(runs)
    if not len(rows):
        return rows
    heads = rows["d0"]
    order = np.argsort(heads, kind="stable")
    heads = heads[order]
    if (same := heads[1:] == heads[:-1]).any():
        a, b = rows[order[1:]][same], rows[order[:-1]][same]
        if any((a[d] != b[d]).any() for d in DIGEST[1:]):  # equal heads, other digests: order by all bytes
            order = np.lexsort([rows[d] for d in reversed(DIGEST)])
    rows = rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = np.any([rows[d][1:] != rows[d][:-1] for d in DIGEST], axis=0)
    starts = np.flatnonzero(new)
    merged = rows[starts]
    merged["id"] = (np.maximum if largest else np.minimum).reduceat(rows["id"], starts)
    merged["size"] = np.add.reduceat(rows["size"], starts)
    return merged


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(text.lower()).digest() for text in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], names=["id", "digest"])


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest)``: the SHA-256 of each text with A-Z in lower case; null counts as empty."""
    columns = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(_hash_texts, "id long, digest binary")


def duplicate_groups(digests: DataFrame, keep: str = "largest") -> DataFrame:
    """``(digest, keep_id, group_size)`` of every digest, by the tree merge.

    ``digests`` is read twice, so it should be a stored table. Rows whose id is
    null count as copies but are kept only where a group has no other id.
    """
    largest = keep == "largest"
    worst = np.iinfo(np.int64).min if largest else np.iinfo(np.int64).max
    tasks = max(1, digests.rdd.getNumPartitions())
    ranges = max(1, -(-digests.count() // RANGE_ROWS), int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, waiting, rows = TaskContext.get().partitionId() % tasks, [], 0

        def close() -> pa.RecordBatch:
            run = merge_runs(waiting, largest)
            at = (run["d0"] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            cuts = np.searchsorted(at, np.arange(ranges + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(cuts))
            blocks = [run[cuts[k] : cuts[k + 1]].tobytes() for k in full]
            run_id = np.full(len(full), part, np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(full.astype(np.int32)), pa.array(run_id), pa.array(blocks, pa.binary())],
                names=["digest_range", "run", "entries"],
            )

        for batch in batches:
            entries = np.zeros(batch.num_rows, ENTRY)
            digest = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u8").reshape(-1, 4)
            for k, name in enumerate(DIGEST):
                entries[name] = digest[:, k]
            entries["id"] = batch.column(0).fill_null(worst).to_numpy(zero_copy_only=False)
            entries["size"] = 1
            waiting.append(entries)
            rows += len(entries)
            if rows >= RUN_ROWS:
                yield close()
                waiting, rows = [], 0
        if rows:
            yield close()

    def merge(table: pa.Table) -> pa.Table:
        blocks = [np.frombuffer(x, ENTRY) for x in table["entries"].to_pylist()]
        merged = merge_runs(blocks, largest)
        return pa.table(
            {"digest_range": table["digest_range"][:1], "run": table["run"][:1], "entries": pa.array([merged.tobytes()], pa.binary())}
        )

    level = digests.mapInArrow(runs, RUN_SCHEMA)
    # All runs of a task share its number, so the rounds depend on the tasks alone, however
    # unevenly they are filled. A merge holds one digest range, whatever the number of runs.
    left = max(2, tasks)  # a single task can have several runs, too
    while left > 1:
        level = level.withColumn("run", F.expr(f"run div {FAN_IN}")).groupBy("digest_range", "run")
        level = level.applyInArrow(merge, RUN_SCHEMA)
        left = -(-left // FAN_IN)
    return level.mapInArrow(lambda batches: _entries(batches, worst), "digest binary, keep_id long, group_size long")


def _entries(batches: Iterator[pa.RecordBatch], worst: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(2):
            rows = np.frombuffer(block.as_py(), ENTRY)
            digests = np.ascontiguousarray(np.stack([rows[d] for d in DIGEST], axis=1)).astype(">u8").tobytes()
            ids = np.ascontiguousarray(rows["id"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([digests[k : k + 32] for k in range(0, len(digests), 32)], pa.binary()),
                    pa.array(ids, mask=ids == worst),
                    pa.array(np.ascontiguousarray(rows["size"])),
                ],
                names=["digest", "keep_id", "group_size"],
            )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are identical once A-Z are in lower case; a null
    text counts as empty. Of equal texts the largest (or ``keep="smallest"``)
    id stays. A row with a null id is kept only if its group has no other id;
    rows that repeat both id and text are the same document and share its
    verdict. Other columns of ``docs`` are ignored, whatever their names; an
    empty table gives an empty result.
    """
    digests = stage(text_digests(docs, id_col, text_col), "digests")
    # A group of one needs no partner: only real groups are joined back.
    groups = duplicate_groups(digests, keep).where("group_size > 1")
    joined = digests.join(groups, "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
