"""A text quality classifier: logistic regression over hashed word n-grams.

Words are runs of letters and digits or runs of other visible signs, so marks
glued to words count as words of their own. Single words, pairs and words said
again at once are hashed to a fixed number of weights. Training follows the regularised leader (FTRL-Proximal,
one update per document); each trainer task learns from a few thousand documents
and the weights are averaged. A score is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import SPREAD, mix, text_bytes, word_hashes

WORD = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")
#: Hashed weights; the last one is the constant term.
WEIGHTS = 1 << 18
#: Labelled documents to learn from at most, a seeded sample beyond that. This
#: also bounds the labels sent to every task.
TRAINING_DOCUMENTS = 200_000
DOCUMENTS_PER_TRAINER = 5_000
PASSES = 8
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.01
#: Stands for a word that was said one or two words before.
AGAIN = np.uint64(1)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers and values of a text; the values have length one, plus the constant."""
    hashes = word_hashes(WORD.findall(text.lower()))
    again = int((hashes[1:] == hashes[:-1]).sum() + (hashes[2:] == hashes[:-2]).sum())
    grams = np.concatenate([hashes, mix(hashes[:-1] * SPREAD + hashes[1:]), np.full(again, AGAIN)])
    index, counts = np.unique((grams % np.uint64(WEIGHTS - 1)).astype(np.int32), return_counts=True)
    values = np.log1p(counts)
    values /= max(1e-9, np.sqrt((values**2).sum()))
    return np.append(index, WEIGHTS - 1), np.append(values, 1.0)


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int]) -> np.ndarray:
    """FTRL-Proximal over the examples in a seeded order; returns all weights."""
    z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)

    def weights(index: np.ndarray | slice) -> np.ndarray:
        pull, seen = z[index], n[index]
        return np.where(np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) / ((BETA + np.sqrt(seen)) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for k in order.permutation(len(examples)):
            index, values = examples[k]
            w = weights(index)
            gradient = (_sigmoid(w @ values) - labels[k]) * values
            step = (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / ALPHA
            z[index] += gradient - step * w
            n[index] += gradient**2
    return weights(slice(None))


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learnt from the documents that ``labels`` (doc_id, quality 0 or 1) marks.

    Null ids and labels are left out. Without any label all weights are zero and
    every score is one half.
    """
    known = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_quality"))
    rows = known.count()
    if not rows:
        return np.zeros(WEIGHTS, np.float32)
    kept = min(1.0, TRAINING_DOCUMENTS / rows)
    known = known.where(F.pmod(F.xxhash64("_id", F.lit(9)), F.lit(1 << 20)) < int(kept * (1 << 20)))
    trainers = max(1, round(min(rows, TRAINING_DOCUMENTS) / DOCUMENTS_PER_TRAINER))

    def learn(table: pa.Table) -> pa.Table:
        examples = [features(text) for text in text_bytes(table["text"])]
        learnt = train(examples, table["quality"].to_pylist())
        return pa.table({"weights": pa.array([learnt.astype("<f4").tobytes()], pa.binary()), "documents": [len(examples)]})

    marked = docs.join(F.broadcast(known), F.col("doc_id") == F.col("_id")).select(
        F.pmod(F.xxhash64("_id"), F.lit(trainers)).alias("trainer"), F.col("text").cast("string").alias("text"), F.col("_quality").alias("quality")
    )
    learnt = marked.groupBy("trainer").applyInArrow(learn, "weights binary, documents long").collect()
    total = sum(r.documents for r in learnt)
    mean = np.zeros(WEIGHTS)
    for row in learnt:
        mean += np.frombuffer(row.weights, "<f4") * (row.documents / total)
    return mean.astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """All columns of ``docs`` plus ``quality_score``: the probability that its quality is good.

    Null and empty texts get the score of the constant term alone. A column of
    that name in ``docs`` is replaced.
    """
    kept = [c for c in docs.columns if c != "quality_score"]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").cast("string").alias("_scored_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in text_bytes(batch.column(batch.num_columns - 1)):
                index, values = features(text)
                scores.append(float(_sigmoid(weights[index] @ values)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=[*kept, "quality_score"])

    schema = rows.drop("_scored_text").withColumn("quality_score", F.lit(0.0)).schema
    return rows.mapInArrow(run, schema)
