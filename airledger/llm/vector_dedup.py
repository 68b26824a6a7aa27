"""Near-duplicate embeddings by cross-polytope hashing, verified by exact cosines.

A fast Hadamard rotation (three rounds of random signs and transform) turns a
vector, and its hash is the axis it then lies closest to. Two such hashes make a
bucket of a table. Each vector also probes the buckets of its second-best axes.
Vectors that meet in a bucket are compared in double precision. A pair that meets
in several buckets counts in the smallest one only, so links can be counted where
they are found and pairs never leave their task. Vectors that are equal once they
have unit length form a class, which is compared as one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.cells import Forest, deal_cells, map_cells, pairs
from airledger.llm.common import connected_components, releasing
from airledger.session import stage

#: Measured at a cosine of 0.9: two vectors share a bucket of a table with two
#: hashes this often; each further hash lowers it by the second figure.
MEET, MEET_MORE = 0.6, 0.6
#: Probability of missing a pair at the threshold that is accepted.
MISS = 1e-4


def table_shape(rows: int, axes: int) -> tuple[int, int]:
    """Hashes per table and number of tables: buckets grow with the rows, tables keep the recall."""
    hashes = max(2, round(math.log(max(rows, 2)) / math.log(2 * axes)))
    meet = MEET * MEET_MORE ** (hashes - 2)
    return hashes, math.ceil(math.log(MISS) / math.log(1 - meet))


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; its length must be a power of two."""
    size, half = rows.shape[1], 1
    while half < size:
        folded = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([folded[:, :, 0] + folded[:, :, 1], folded[:, :, 0] - folded[:, :, 1]], axis=2).reshape(-1, size)
        half *= 2
    return rows / math.sqrt(size)


def bucket_keys(unit: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """The buckets of each vector: for every table its own and one for each hash's second-best axis."""
    axes = 1 << max(1, (unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), axes))
    padded[:, : unit.shape[1]] = unit
    signs = np.random.default_rng(6).choice([-1.0, 1.0], size=(tables, hashes, 3, axes))
    keys = []
    for table in range(tables):
        best, second = [], []
        for flips in signs[table]:
            turned = padded
            for flip in flips:
                turned = hadamard(turned * flip)
            top = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            size = np.take_along_axis(turned, top, axis=1)
            swap = np.abs(size[:, :1]) < np.abs(size[:, 1:])
            code = top * 2 + (size > 0)
            code = np.where(swap, code[:, ::-1], code)
            best.append(code[:, 0])
            second.append(code[:, 1])
        for probe in range(-1, hashes):
            key = np.full(len(unit), table, np.int64)
            for k in range(hashes):
                key = key * (2 * axes) + (second[k] if k == probe else best[k])
            keys.append(key)
    return np.stack(keys, axis=1)


def _hash_vectors(hashes: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
            for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if vec_id is None or not values or None in values:
                    continue
                vector = np.array(values, np.float64)
                largest = np.abs(vector).max()
                if largest > 0 and np.isfinite(largest):
                    vector /= largest  # so that the length neither overflows nor vanishes
                    by_length.setdefault(len(vector), []).append((vec_id, vector / np.sqrt(vector @ vector)))
            for length, rows in by_length.items():
                unit = np.stack([vector for _, vector in rows])
                # Vectors of different lengths are never compared: their keys are moved apart.
                keys = bucket_keys(unit, hashes, tables) * 8191 + length % 8191
                stored = [vector.tobytes() for vector in unit]
                columns = [
                    pa.array([vec_id for vec_id, _ in rows], pa.int64()),
                    pa.array([hashlib.sha256(vector).digest() for vector in stored], pa.binary()),
                    pa.array(stored, pa.binary()),
                    pa.array(list(keys), pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "digest", "unit", "keys"])

    return run


def _compare(threshold: float):
    def compare(table: pa.Table, cells: np.ndarray) -> pa.Table:
        ids, blocks, own = table["id"].to_numpy(), table["block"].to_numpy(), table["key"].to_numpy()
        units = [np.frombuffer(x, np.float64) for x in table["unit"].to_pylist()]
        size = max(map(len, units))
        unit = np.stack([u if len(u) == size else np.pad(u, (0, size - len(u))) for u in units])
        keys, members = np.stack(table["keys"].to_numpy()), table["members"].to_numpy()
        linked, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
        for first, second in pairs(cells, blocks):
            near = np.einsum("ij,ij->i", unit[first], unit[second]) >= threshold
            first, second = first[near], second[near]
            if not len(first):
                continue
            shared = (keys[first][:, :, None] == keys[second][:, None, :]).any(axis=2)
            smallest = np.where(shared, keys[first], np.iinfo(np.int64).max).min(axis=1)
            first, second = first[smallest == own[first]], second[smallest == own[first]]
            np.add.at(linked, first, members[second])
            np.add.at(linked, second, members[first])
            forest.link(*forest.apart(first, second))
        links = np.array(forest.links, np.int64).reshape(-1, 2)
        some = np.flatnonzero(linked)
        return pa.table(
            {
                "a": np.concatenate([ids[some], ids[links[:, 0]]]),
                "b": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ids[links[:, 1]])]),
                "n_links": np.concatenate([linked[some], np.zeros(len(links), np.int64)]),
            }
        )

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Links are pairs found with a cosine of at least ``threshold``; none is below
    it. ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the vector that has it. Null, empty and zero vectors and those with null or
    non-finite components link with nothing, as do vectors of different lengths
    and rows with a null id. Rows that repeat an id count as one vector, the
    smallest, and give one row. Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    single = stage(rows.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    size = single.agg(F.count("*"), F.max(F.size("vector"))).first()
    hashes, tables = table_shape(size[0], 1 << max(1, ((size[1] or 1) - 1).bit_length()))
    hashed = stage(single.mapInArrow(releasing(_hash_vectors(hashes, tables)), "id long, digest binary, unit binary, keys array<long>"), "hashed")
    classes = stage(hashed.groupBy("digest").agg(F.min("id").alias("class_id"), F.count("*").alias("members")), "classes")
    chosen = hashed.join(classes.select(F.col("class_id").alias("id"), "members"), "id").drop("digest")
    met = deal_cells(chosen.select("id", F.explode("keys").alias("key")), "key", "id").join(chosen, "id")
    found = stage(map_cells(met, _compare(threshold), "a long, b long, n_links long"), "found")
    counts = found.where("b is null").groupBy(F.col("a").alias("class_id")).agg(F.sum("n_links").alias("others"))
    components = connected_components(found.where("b is not null"), "a", "b").withColumnRenamed("id", "class_id")
    linked = classes.join(counts, "class_id", "left").join(components, "class_id", "left").select(
        "digest",
        (F.coalesce("others", F.lit(0)) + F.col("members") - 1).alias("n_links"),
        F.coalesce("component_id", "class_id").alias("component_id"),
    )
    labels = hashed.select("id", "digest").join(linked, "digest").drop("digest")
    named = single.select("id").join(labels, "id", "left")
    unnamed = rows.where("id is null").select("id", F.lit(None).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component_id"))
    return named.union(unnamed).select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )
