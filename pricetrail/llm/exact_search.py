"""Exact search for the k vectors with the largest inner product.

Columnar branch and bound: a block of vectors is laid out by dimension. For each
query, scores are accumulated one block of dimensions after the other. What the rest
of two vectors can still add or take is at most the product of the rests' lengths.
Candidates whose highest possible score is below the k-th best lowest possible one
are dropped, and the survivors are moved together before the next dimensions follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.vector_blocks import as_long, compare_blocks, exact, matrix, tail_norms, whole_vectors

#: Dimensions that are added between two rounds of pruning.
STEP = 16


def best_in_block(ids: np.ndarray, query: np.ndarray, k: int, columns: np.ndarray, tails: np.ndarray,
                  query_tails: np.ndarray, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the query's k best vectors, ties by smaller id.

    `columns` holds the vectors by dimension and `tails` their rests' lengths;
    `left_out` marks vectors that are no candidates.
    """
    alive = np.flatnonzero(~left_out)
    scores = np.zeros(len(alive), columns.dtype)
    layout = columns if len(alive) == columns.shape[1] else columns[:, alive]
    for nth, start in enumerate(range(0, len(query), STEP)):
        scores = scores + query[start:start + STEP] @ layout[start:start + STEP]
        if len(alive) > k:
            rest = query_tails[nth + 1] * tails[alive, nth + 1]
            known = scores.astype(float)
            lowest = np.partition(known - rest, -k)[-k]
            stay = known + rest >= lowest - 1e-9 * abs(lowest)
            if stay.sum() < 0.8 * len(alive):  # moving nearly all of them would cost more than it saves
                alive, scores, layout = alive[stay], scores[stay], layout[:, stay]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[best]], scores[best]


def exact_top_k(table: DataFrame, asks: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k vectors with the largest inner product with each asking row's vector.

    `table` has vec_id and embedding; `asks` is true for the rows that ask. Components
    become floor(scale * x), and scores are exact integers; those beyond 64 bits
    become the largest. Returns query_id, rank (from 1), vec_id and score, ties by
    smaller vec_id. A row is no answer to itself; a copy of it is. Rows that ask with
    the same id are answered each. Fewer than k candidates are all returned.

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, take no part. A shorter vector counts as filled up with zeros.
    """
    vectors = whole_vectors(table, scale, asks=F.coalesce(asks, F.lit(False)))

    def search(rows: pa.Table, asking: pa.Table, width: int) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
        if len(rows) and len(asking):
            vectors, queries = exact(matrix(rows["vector"], width), matrix(asking["vector"], width))
            ids, own = rows["vec_id"].to_numpy(), rows["row"].to_numpy()
            columns, bounds = np.ascontiguousarray(vectors.T), range(0, width, STEP)
            tails, query_tails = tail_norms(vectors, bounds), tail_norms(queries, bounds)
            for row, name, query, rest in zip(asking["row"].to_numpy(), asking["vec_id"].to_numpy(), queries, query_tails):
                best, scores = best_in_block(ids, query, k, columns, tails, rest, own == row)
                found.append((np.full(len(best), row), np.full(len(best), name), best, as_long(scores)))
        return pa.table(dict(zip(("row", "query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    asking = vectors.where("asks").select("row", "vec_id", "vector")
    found = compare_blocks(vectors.select("row", "vec_id", "vector"), asking, search, "row long, query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
