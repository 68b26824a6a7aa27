"""Near-duplicate documents by HyperMinHash sketches, verified on full shingle sets.

1. Each text becomes a set of hashed word shingles and a sketch of it. A register
   keeps the smallest hash of its part of the set as a count of leading zeros and
   a few mantissa bits. Texts with equal sets form a class and go on as one.
2. Bands of registers are hashed. Classes that share a band are compared by their
   sketches, with chance collisions of registers taken off; pairs that are surely
   too different go. What is left joins classes to candidate groups.
3. Within a candidate group the full sets decide. Pairs that are already joined by
   other links need no check, so the work stays near the size of the group.
4. Connected components of the verified links are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.cells import Forest, link_buckets, pairs
from airledger.llm.common import SPREAD, connected_components, mix, releasing, text_bytes, word_hashes, words
from airledger.session import stage

#: Bands times registers per band. At a similarity of 0.85 a pair shares no band
#: with a probability of (1 - 0.85 ** 6) ** 32 = 3e-7.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Standard errors by which an estimate must miss the threshold to rule a pair out.
SURE = 5.0
#: Candidate classes up to which their list is sent to every task (one row each).
BROADCAST_ROWS = 1_000_000
#: What the list of candidates says about a row's group, kept next to its shingle set.
CARRIED = ["component_id", "bucket_rows", "minor", "minor_rows"]
SET_SCHEMA = "class_id long, component_id long, bucket_rows long, minor boolean, minor_rows long, shingles binary"

#: For each register, the others in a random order, from which an empty one borrows.
LENDERS = np.argsort(np.random.default_rng(1).random((REGISTERS, REGISTERS)), axis=1)


def shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer."""
    hashes = word_hashes(words(text))
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    rolled = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = mix(rolled * SPREAD + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(rolled)


def sketch(items: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set of hashes; 0 marks an empty register."""
    spread = mix(items ^ SPREAD)
    part = ((spread >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    smallest = np.full(REGISTERS, 2.0)
    np.minimum.at(smallest, part, ((spread & np.uint64(0xFFFFFFFF)).astype(float) + 0.5) / 2**32)
    mantissa, exponent = np.frexp(smallest)  # smallest = mantissa * 2**exponent, mantissa in [0.5, 1)
    packed = ((1 - exponent) << MANTISSA_BITS) | ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return np.where(smallest > 1, 0, packed).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash per band; empty registers borrow from the first filled one of their list."""
    filled = registers > 0
    if not filled.all():
        lender = LENDERS[np.arange(REGISTERS), filled[LENDERS].argmax(axis=1)]
        registers = np.where(filled, registers, registers[lender])
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in registers.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mix(keys * SPREAD + column)
    return keys.view(np.int64)


def surely_apart(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sketches (rows of ``a`` and ``b``) rule out a similarity of ``threshold``."""
    used = ((a > 0) | (b > 0)).sum(axis=1)
    equal = ((a == b) & (a > 0)).sum(axis=1) / used
    chance = 2.0 ** -(MANTISSA_BITS + 1)  # different minima that share zeros and mantissa
    estimate = (equal - chance) / (1 - chance)
    return estimate < threshold - SURE * np.sqrt(threshold * (1 - threshold) / used)


def _sketch_texts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in text_bytes(batch.column(1)):
                items = shingles(text, size)
                if len(items):
                    registers = sketch(items)
                    total = int(np.add.reduce(mix(items)).view(np.int64)), int(np.bitwise_xor.reduce(mix(items * SPREAD)).view(np.int64))
                    rows.append((len(items), *total, registers.tobytes(), band_keys(registers)))
                else:
                    rows.append((0, None, None, None, None))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_shingles", "sum", "xor", "registers", "bands"])

    return run


def _candidate_links(threshold: float):
    def compare(table: pa.Table, cells: np.ndarray) -> pa.Table:
        ids, blocks = table["class_id"].to_numpy(), table["block"].to_numpy()
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        forest = Forest(len(ids))
        for first, second in pairs(cells, blocks):
            first, second = forest.apart(first, second)
            for k in range(0, len(first), 4096):
                a, b = first[k : k + 4096], second[k : k + 4096]
                near = ~surely_apart(registers[a], registers[b], threshold)
                forest.link(a[near], b[near])
        return _as_links(ids, forest)

    return compare


def _verified_links(threshold: int):
    def compare(table: pa.Table, cells: np.ndarray) -> pa.Table:
        ids, blocks = table["class_id"].to_numpy(), table["block"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
        registers = np.stack([sketch(items) for items in sets])
        forest = Forest(len(ids))
        for first, second in pairs(cells, blocks):
            first, second = forest.apart(first, second)
            if len(first):
                near = ~surely_apart(registers[first], registers[second], threshold / 100)
                first, second = first[near], second[near]
            alike = np.array([_similar(sets[a], sets[b], threshold) for a, b in zip(first, second, strict=True)], bool)
            forest.link(first[alike], second[alike])
        return _as_links(ids, forest)

    return compare


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets share at least ``percent`` % of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _as_links(ids: np.ndarray, forest: Forest) -> pa.Table:
    """One link from each linked row to the smallest id of its group.

    A group that many bands find thus gives the same links each time, which count once.
    """
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, forest.group, ids)
    least = least[forest.group]
    linked = ids != least
    return pa.table({"a": least[linked], "b": ids[linked]})


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their shingle sets share at least ``percent`` % of
    their union; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that has it. Texts without words, null texts and
    rows with a null id link with nothing and are kept. Rows that repeat an id
    count as one document, the one whose set hash is smallest, and give one row.
    Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketch_schema = "doc_id long, n_shingles long, sum long, xor long, registers binary, bands array<long>"
    sketched = stage(texts.mapInArrow(releasing(_sketch_texts(shingle_words)), sketch_schema), "sketches")
    one_set = F.min(F.struct("sum", "xor", "n_shingles")).alias("of")
    sets = sketched.where("doc_id is not null").groupBy("doc_id").agg(one_set).select("doc_id", "of.*")

    same_set = ["sum", "xor", "n_shingles"]
    classes = sets.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    classes = stage(classes, "classes")
    known = classes.select(F.col("class_id").alias("doc_id"), *same_set)
    chosen = sketched.join(known, ["doc_id", *same_set]).select(F.col("doc_id").alias("class_id"), "registers", "bands")
    chosen = stage(chosen.dropDuplicates(["class_id"]), "chosen")

    keys = chosen.select("class_id", F.explode("bands").alias("band"))
    registers = chosen.select("class_id", "registers")
    links = link_buckets(keys, "band", "class_id", lambda listed: listed.join(registers, "class_id"), _candidate_links(percent / 100))
    groups = stage(connected_components(links, "a", "b").withColumnRenamed("id", "class_id"), "groups")
    few = groups.count() <= BROADCAST_ROWS

    def with_sets(listed: DataFrame) -> DataFrame:
        # Rows are repeated for the cells of large groups only once they have their sets, never in the list.
        listed = listed.join(known.select(F.col("doc_id").alias("class_id"), "sum"), "class_id").withColumnRenamed("class_id", "doc_id")
        return texts.join(F.broadcast(listed) if few else listed, "doc_id").mapInArrow(releasing(_full_sets(shingle_words)), SET_SCHEMA)

    verified = link_buckets(groups, "component_id", "class_id", with_sets, _verified_links(percent))
    components = connected_components(verified, "a", "b").withColumnRenamed("id", "class_id")

    labels = classes.join(components, "class_id", "left").select(*same_set, F.coalesce("component_id", "class_id").alias("component_id"))
    found = sets.join(labels, same_set, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    unnamed = sketched.where("doc_id is null").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    return found.union(unnamed).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _full_sets(size: int):
    """The shingle sets of candidate rows; of rows that repeat an id, only the chosen one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, text in enumerate(text_bytes(batch.column("text"))):
                items = shingles(text, size)
                if len(items) and int(np.add.reduce(mix(items)).view(np.int64)) == batch.column("sum")[k].as_py():
                    rows.append((k, items.tobytes()))
            kept = batch.take(pa.array([k for k, _ in rows], pa.int64()))
            columns = [*(kept.column(name) for name in ("doc_id", *CARRIED)), pa.array([x for _, x in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["class_id", *CARRIED, "shingles"])

    return run
