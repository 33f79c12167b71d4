"""Score a text's quality with a factorisation machine.

The features are the text's hashed words, statistics of its structure, and
metadata columns. Every feature has a weight and a short vector; two features
that occur together add the product of their vectors. The sum over all pairs
takes linear time: half of the square of the sum minus the sum of the squares.
The machine is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm import arrow_text
from pricetrail.llm.folds import held_out, sample_per_value

BUCKETS = 1024
#: Kinds of bytes whose shares describe a text's structure.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b"|", b"!", b"#$%&*", b"<>{}[]=/\\")
_KIND = np.full(256, len(KINDS), np.int64)
_KIND[128:] += 1
for _n, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _n
N_KINDS = len(KINDS) + 2


def features(texts: pa.Array, metadata: np.ndarray) -> Iterator[np.ndarray]:
    """Feature rows of the texts in order, some at a time: the words' share by
    bucket at unit length, the structure, and log(1 + x) of the metadata."""
    for row, data, offsets in arrow_text.chunks(texts, 1 << 19):
        n = len(offsets) - 1
        starts, ends, first = arrow_text.word_bounds(data, offsets)
        hashes = arrow_text.word_hashes(data, starts, ends)
        counts = np.diff(first)
        of_word = np.repeat(np.arange(n), counts)
        words = np.bincount(of_word * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=n * BUCKETS)
        words = words.reshape(n, BUCKETS).astype(np.float32)
        of_byte = np.repeat(np.arange(n), np.diff(offsets))
        kinds = np.bincount(of_byte * N_KINDS + _KIND[data], minlength=n * N_KINDS).reshape(n, N_KINDS)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
        some = np.maximum(1, counts)
        structure = np.column_stack((
            np.sqrt(kinds / np.maximum(1, np.diff(offsets))[:, None]),
            np.sqrt(np.bincount(of_word, same, minlength=n) / some), words.max(axis=1) / some,
            np.log1p(np.bincount(of_word, ends - starts, minlength=n) / some), np.log1p(counts)))
        length = np.sqrt((words * words).sum(axis=1, keepdims=True))
        yield np.column_stack((words / np.maximum(1, length), structure, np.log1p(np.maximum(0, metadata[row:row + n])))).astype(np.float32)


@dataclass
class Machine:
    """Bias, weights and vectors, and the means and deviations that features are scaled by."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.deviation, -8, 8)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality of scaled feature rows."""
        pairs = ((x @ self.vectors) ** 2 - (x * x) @ (self.vectors**2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def train(x: np.ndarray, good: np.ndarray, rank: int = 8, epochs: int = 12, rate: float = 0.003, decay: float = 1e-4) -> Machine:
    """Fits a machine with Adam to feature rows and labels 0 or 1."""
    rng = np.random.default_rng(8)
    deviation = x.std(axis=0) + 1e-3
    deviation[:BUCKETS] = max(0.02, float(x[:, :BUCKETS].std())) * 8  # words together weigh about as much as the structure
    m = Machine(0.0, np.zeros(x.shape[1], np.float32), rng.normal(0, 0.01, (x.shape[1], rank)).astype(np.float32), x.mean(axis=0), deviation)
    x = m.scaled(x)
    moments = [[np.zeros(s, np.float32), np.zeros(s, np.float32)] for s in ((), m.weights.shape, m.vectors.shape)]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(good)), max(1, len(good) // 128)):
            step += 1
            b = x[batch]
            error = ((m.score(b) - good[batch]) / len(batch)).astype(np.float32)
            vectors = b.T @ (error[:, None] * (b @ m.vectors)) - m.vectors * ((b * b).T @ error)[:, None]
            for name, g, (first, second) in zip(("bias", "weights", "vectors"), (error.sum(), b.T @ error + decay * m.weights, vectors + decay * m.vectors), moments):
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                setattr(m, name, getattr(m, name) - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8))
    return m


def _numbers(metadata: tuple[str, ...]) -> Column:
    """The metadata columns as one array of numbers, 0 for null."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in metadata]).cast("array<double>")


def _matrix(metadata: pa.Array) -> np.ndarray:
    return np.nan_to_num(np.array(metadata.to_pylist(), float).reshape(len(metadata), -1))


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",), per_label: int = 4000) -> Machine | None:
    """A machine fitted to labels (doc_id, quality 0 or 1), or None if the
    documents have not both. At most `per_label` documents of each label are used,
    and their features are computed where they lie."""
    chosen = sample_per_value(labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")),
                              "quality", "doc_id", per_label)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(features(batch["text"], _matrix(batch["metadata"])))
            packed = [r.astype(np.float16).tobytes() for part in rows for r in part]
            yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(packed, pa.binary())], names=["quality", "features"])

    known = docs.select("doc_id", "text", _numbers(metadata).alias("metadata")).join(F.broadcast(chosen), "doc_id")
    rows = known.select(F.col("quality").cast("int").alias("quality"), "text", "metadata").mapInArrow(extract, "quality int, features binary").collect()
    rows.sort()  # the order in which tasks end must not change the machine
    good = np.array([r["quality"] for r in rows])
    if len(set(good)) < 2:
        return None
    return train(np.stack([np.frombuffer(r["features"], np.float16) for r in rows]).astype(np.float32), good)


def quality_score(machine: Machine | None, metadata: tuple[str, ...] = ("n_chars",)) -> Column:
    """How likely the row's `text` is good, from 0 to 1. A null text counts as empty,
    and an empty one is scored like any other. Without a machine it is always 0.5."""
    if machine is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series, values: pd.Series) -> pd.Series:
        given = np.nan_to_num(np.stack(values.to_numpy()).astype(float)) if len(values) else np.zeros((0, 0))
        parts = [machine.score(machine.scaled(x)) for x in features(pa.array(texts, pa.string(), from_pandas=True), given)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0)).astype(float)

    return score("text", _numbers(metadata))


def score_quality(docs: DataFrame, machine: Machine | None, metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """Adds score (see `quality_score`) and predicted (1 from 0.5 on) to the documents.
    Columns with these names are replaced."""
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    scored = docs.withColumn("_score", quality_score(machine, metadata))
    return scored.select(*kept, F.col("_score").alias("score"), (F.col("_score") >= 0.5).cast("int").alias("predicted"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learns from the labelled documents that are not held out and scores all of
    them: their columns with held_out, score and predicted."""
    machine = learn_quality(docs.where(~held_out()), labels)
    return score_quality(docs.withColumn("held_out", held_out()), machine)
