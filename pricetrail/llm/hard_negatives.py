"""Mine hard negatives: rows of another label that score almost like a positive.

The search is a threshold join after L2AP. For a threshold, an inverted index lists
each vector under its leading dimensions only: the rest is left out as soon as it is
too short to reach the threshold by itself. Partial scores are accumulated over the
index. A pair is dropped when the lengths of what remains cannot lift it to the
threshold, and completed otherwise. Thresholds start high and are lowered for the
anchors whose windows of scores are not full yet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.vector_blocks import as_long, compare_blocks, exact, matrix, tail_norms, whole_vectors

#: Dimensions that are listed, or left out, together.
STEP = 8
#: Anchors that are compared at once; bounds the memory for partial scores.
TOGETHER = 32
#: What a threshold is multiplied with when a window is not full.
LOWER = 0.7


class Index:
    """A block of vectors listed under the dimensions that a score of at least
    `reach` times the other vector's length needs."""

    def __init__(self, vectors: np.ndarray, tails: np.ndarray, reach: float):
        listed = (tails[:, :-1] >= reach).sum(axis=1) if reach > 0 else np.full(len(vectors), tails.shape[1] - 1)
        self.order = np.argsort(-listed, kind="stable")  # so that every dimension lists the first rows
        self.vectors, self.listed = vectors[self.order], listed[self.order]
        self.rest = tails[self.order, self.listed]

    def join(self, anchors: np.ndarray, tails: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (anchor, vector) that score at least the anchor's threshold, and their scores."""
        scores = np.zeros((len(anchors), len(self.vectors)), self.vectors.dtype)
        for nth, start in enumerate(range(0, self.vectors.shape[1], STEP)):
            count = np.searchsorted(-self.listed, -nth, "left")  # rows listed under more than nth blocks
            if not count:
                break
            scores[:, :count] += anchors[:, start:start + STEP] @ self.vectors[:count, start:start + STEP].T
        anchor, row = np.nonzero(scores.astype(float) + tails[:, self.listed] * self.rest >= thresholds[:, None])
        found = scores[anchor, row]
        for nth, start in enumerate(range(0, self.vectors.shape[1], STEP)):
            missing = np.flatnonzero(self.listed[row] <= nth)
            part = slice(start, start + STEP)
            found[missing] += (anchors[anchor[missing], part] * self.vectors[row[missing], part]).sum(axis=1)
        enough = found >= thresholds[anchor]
        return anchor[enough], self.order[row[enough]], found[enough]


def fill_windows(vectors: np.ndarray, ids: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: np.ndarray,
                 n: int) -> list[tuple[int, int, int, int]]:
    """(anchor, window, vector, score) of the first n vectors in each window of scores.

    `low` and `high` hold each anchor's windows, ends included; `allowed` (anchor,
    vector) marks the pairs to consider. Higher scores come first, ties by smaller id.
    """
    bounds = range(0, vectors.shape[1], STEP)
    tails, anchor_tails = tail_norms(vectors, bounds), tail_norms(anchors, bounds)
    length = np.maximum(anchor_tails[:, 0], 1e-9)
    most = length * tails[:, 0].max(initial=0) + 1
    floor = np.maximum(low.min(axis=1), -most)
    thresholds = np.maximum(floor, np.minimum(high.max(axis=1), most) * LOWER)
    out, todo = [], np.flatnonzero((low <= high).any(axis=1))
    while len(todo):
        index = Index(vectors, tails, (thresholds[todo] / length[todo]).min())
        anchor, row, score = index.join(anchors[todo], anchor_tails[todo], thresholds[todo])
        kept = allowed[todo[anchor], row]
        anchor, row, score = anchor[kept], row[kept], score[kept]
        order = np.lexsort((ids[row], -score, anchor))
        row, score = row[order], score[order]
        ends = np.searchsorted(anchor[order], np.arange(len(todo) + 1))
        open_ones = []
        for nth, i in enumerate(todo):
            mine = slice(ends[nth], ends[nth + 1])
            firsts = [np.flatnonzero((score[mine] >= a) & (score[mine] <= b))[:n] + ends[nth] for a, b in zip(low[i], high[i])]
            if all(len(f) == n or a > b or thresholds[i] <= max(a, -most[i]) for f, a, b in zip(firsts, low[i], high[i])):
                out += [(i, window, row[j], score[j]) for window, first in enumerate(firsts) for j in first]
            else:
                open_ones.append(i)
        todo = np.array(open_ones, int)
        lower = thresholds[todo] * LOWER
        thresholds[todo] = np.where(lower > 0.1 * most[todo], np.maximum(floor[todo], lower), floor[todo])
    return out


def _search(same_label: bool, n: int, lowest: float):
    """Comparison of a block of rows with a block of anchors: the first n rows of the
    anchor's label, or for each of its positives the first n of other labels."""

    def search(rows: pa.Table, asking: pa.Table, width: int) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(asking):
            vectors, anchors = exact(matrix(rows["vector"], width), matrix(asking["vector"], width))
            ids, own, label = (rows[c].to_numpy() for c in ("vec_id", "row", "label"))
            names, asked = asking["row"].to_numpy(), asking["label"].to_numpy()
            high = [[float("inf")]] * len(names) if same_label else asking["scores"].to_pylist()
            for i in range(0, len(names), TOGETHER):
                part = slice(i, i + TOGETHER)
                most = max(map(len, high[part]))
                # absent windows end below their start
                top = np.array([h + [-1] * (most - len(h)) for h in high[part]], object if vectors.dtype == object else float)
                low = np.full(top.shape, -float("inf")) if same_label else np.where(top < 0, 0, -(-top * lowest // 100))
                allowed = (asked[part, None] == label) == same_label
                allowed &= names[part, None] != own
                found += [(names[i + a], w, ids[r], s) for a, w, r, s in fill_windows(vectors, ids, anchors[part], low, top, allowed, n)]
        anchor, window, vec_id, score = zip(*found) if found else ((),) * 4
        return pa.table({"row": pa.array(anchor, pa.int64()), "window": pa.array(window, pa.int32()), "vec_id": pa.array(vec_id, pa.int64()),
                         "score": pa.array(as_long(np.array(score, object)), pa.int64())})

    return search


def mine_hard_negatives(table: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, lowest: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives the hardest negatives.

    `table` has vec_id, embedding and label; `anchors` is true for the anchors. Scores
    are inner products of the components floor(scale * x), exact up to 64 bits. An
    anchor's positives are the other rows of its label that score highest; negatives
    are the rows of other labels that score highest among those with at least `lowest`
    percent of the positive's score and at most all of it. There are none for a
    positive with a score below 0. Higher scores come first, ties by smaller vec_id.

    Returns anchor_id, positive_id, rank (of the negative, from 1), negative_id,
    positive_score and negative_score. Rows without an id or label, and vectors that
    are null or hold a null or non-finite component, take no part. A shorter vector
    counts as filled up with zeros. Repeated rows are rows of their own.
    """
    labelled = table.where(F.col("label").isNotNull())
    vectors = whole_vectors(labelled, scale, label=F.xxhash64("label"), is_anchor=F.coalesce(anchors, F.lit(False)))
    rows = vectors.select("row", "vec_id", "label", "vector")
    asking = vectors.where("is_anchor").select("row", "vec_id", "label", "vector")
    schema = "row long, window int, vec_id long, score long"
    first = lambda df, n, *keys: df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= n)

    near = first(compare_blocks(rows, asking, _search(True, positives, lowest), schema), positives, "row")
    near = near.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    asking = asking.join(near, "row").withColumn("scores", F.col("positives.score"))
    found = first(compare_blocks(rows, asking.drop("positives"), _search(False, negatives, lowest), schema), negatives, "row", "window")
    chosen = asking.select("row", F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("window", "positive"))
    return chosen.join(found, ["row", "window"]).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
