"""Tell a text's language with a small convolutional network over its bytes.

Filters of several widths slide over windows of fixed length; each keeps its
strongest response in the window, and a softmax over these gives the languages'
probabilities. The network is trained in numpy on a bounded sample of labelled
text. A document is judged by all its windows, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm import arrow_text
from pricetrail.llm.folds import held_out, sample_per_value

WINDOW = 256
WIDTHS = (2, 3, 4)
#: Predicted for a text that is null or has no letter.
UNKNOWN = "und"
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass
class Network:
    """Byte embedding, a filter matrix for each width, and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, languages: list[str], channels: int = 16, size: int = 8) -> "Network":
        rng = np.random.default_rng(5)
        small = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        return cls(languages, small(256, size) * 4, [small(w * size, channels) for w in WIDTHS],
                   small(channels * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Strongest response of every filter, and for each width the columns it saw and where it was."""
        seen = self.embedding[windows]
        out, traces = [], []
        for width, weights in zip(WIDTHS, self.filters):
            places = windows.shape[1] - width + 1
            columns = np.concatenate([seen[:, i:i + places] for i in range(width)], axis=2)
            responses = columns @ weights
            out.append(responses.max(axis=1))
            traces.append((columns, responses))
        return np.concatenate(out, axis=1), traces

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.dense + self.bias
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.dense, self.bias]

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy. Only the windows' strongest places pass any back."""
        pooled, traces = self.pooled(windows)
        error = self.probabilities(pooled)
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        active = np.maximum(pooled, 0)
        back = (error @ self.dense.T) * (pooled > 0)
        embedding, filters = np.zeros_like(self.embedding), []
        size, channels = self.embedding.shape[1], self.filters[0].shape[1]
        for n, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
            columns, responses = traces[n]
            part = back[:, n * channels:(n + 1) * channels]
            places = responses.argmax(axis=1)
            best = np.take_along_axis(columns, places[:, :, None], axis=1)
            filters.append(np.einsum("bfc,bf->cf", best, part))
            into = part[:, :, None] * weights.T[None]
            for i in range(width):
                chars = np.take_along_axis(windows, places + i, axis=1)
                np.add.at(embedding, chars, into[:, :, i * size:(i + 1) * size])
        return [embedding, *filters, active.T @ error, error.sum(axis=0)]


def train(languages: list[str], windows: np.ndarray, target: np.ndarray, epochs: int = 6, rate: float = 0.01) -> Network:
    """Fits a network with Adam on windows of bytes and their language numbers."""
    net, rng = Network.random(languages), np.random.default_rng(6)
    first = [np.zeros_like(p) for p in net.parameters()]
    second = [np.zeros_like(p) for p in net.parameters()]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(target)), max(1, len(target) // 64)):
            step += 1
            for p, g, m, v in zip(net.parameters(), net.gradients(windows[batch], target[batch]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows, zeros after their end: the windows, their rows and lengths."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[:-1][rows] + nth * WINDOW
    lengths = np.minimum(WINDOW, offsets[1:][rows] - starts)
    padded = np.concatenate((_LOWER[data], np.zeros(WINDOW, np.uint8)))
    windows = padded[starts[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW) >= lengths[:, None]] = 0
    return windows, rows, lengths


def learn_languages(docs: DataFrame, per_language: int = 1500) -> Network | None:
    """A network fitted to the given documents' lang, or None if they have none.

    It sees one window, at a place chosen by the document's hash, of at most
    `per_language` documents of each language.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - WINDOW)).cast("int") + 1
    labelled = docs.where("lang is not null and length(text) > 0").select(
        "lang", "doc_id", F.substring("text", place, F.lit(WINDOW)).alias("part"))
    rows = sample_per_value(labelled, "lang", "doc_id", per_language).select("lang", "part").collect()
    rows.sort()  # the order in which tasks end must not change the network
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for window, r in zip(windows, rows):
        part = r["part"].encode()[:WINDOW]
        window[:len(part)] = _LOWER[np.frombuffer(part, np.uint8)]
    return train(languages, windows, np.array([languages.index(r["lang"]) for r in rows]))


def language_of_text(net: Network | None) -> Column:
    """The language of the row's `text` alone: lang_pred and score, its probability.

    A text that is null or has no letter is `und` with score 1; so is every text,
    with score 0, without a network.
    """
    if net is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(texts), len(net.languages)))
        for row, data, offsets in arrow_text.chunks(pa.array(texts, pa.string(), from_pandas=True), 1 << 17):
            windows, rows, lengths = cut_windows(data, offsets)
            for i in range(0, len(windows), 512):
                part = slice(i, i + 512)
                found = net.probabilities(net.pooled(windows[part])[0])
                np.add.at(out, row + rows[part], found * lengths[part, None])
        best = out.argmax(axis=1)
        score = out[np.arange(len(out)), best] / np.maximum(1e-9, out.sum(axis=1))
        return pd.DataFrame({"lang_pred": np.array(net.languages, object)[best], "score": np.clip(score, 0, 1)})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return F.when(letters, predict("text")).otherwise(F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(1.0).alias("score")))


def predict_language(docs: DataFrame, net: Network | None) -> DataFrame:
    """Adds lang_pred and score (see `language_of_text`) to the documents. Columns
    with these names are replaced."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_said", language_of_text(net)).select(*kept, "_said.lang_pred", "_said.score")


def identify_language(docs: DataFrame) -> DataFrame:
    """Learns from the documents that are not held out and predicts all of them:
    their columns with held_out, lang_pred and score."""
    net = learn_languages(docs.where(~held_out()))
    return predict_language(docs.withColumn("held_out", held_out()), net)
