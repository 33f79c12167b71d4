"""Vectors of whole numbers, compared block by block.

Searches that must not miss a vector compare every query with every row. Both
tables are dealt to blocks of bounded size, whatever their values, and each pair of
blocks is one group, so the work spreads over any number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.tables import stored

#: Components that a block of rows holds at most (64 MB as Arrow and numpy arrays).
BLOCK = 1 << 19


def whole_vectors(table: DataFrame, scale: int = 256, **columns: Column) -> DataFrame:
    """Stores vec_id, vector (each component x of `embedding` as floor(scale * x)), row
    (a number that tells rows apart, repeated ones too) and the given columns.

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = table.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    return stored(rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"),
                              F.monotonically_increasing_id().alias("row"), *[c.alias(n) for n, c in columns.items()]), "vectors")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def exact(rows: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in a type that adds up their inner products without an error:
    floating point where these stay below 2^52, else Python's integers."""
    largest = np.prod([np.sqrt((m.astype(float) ** 2).sum(axis=1)).max(initial=0) for m in (rows, queries)])
    kind = float if largest < 2**52 else object
    return rows.astype(kind), queries.astype(kind)


def as_long(scores: np.ndarray) -> np.ndarray:
    """Scores as 64-bit integers; larger ones become the largest."""
    return np.array([min(max(int(s), -(2**63)), 2**63 - 1) for s in scores], np.int64) if scores.dtype == object else scores.astype(np.int64)


def tail_norms(vectors: np.ndarray, bounds: range) -> np.ndarray:
    """Length of what each vector holds from each bound on, and 0 for its end. A little
    is added, so that rounding never makes a bound too low."""
    squares = np.add.reduceat(vectors.astype(float) ** 2, list(bounds), axis=1) if len(bounds) else np.zeros((len(vectors), 0))
    tails = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9) + 1e-9
    return np.column_stack((tails, np.zeros(len(vectors))))


def compare_blocks(rows: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table, int], pa.Table], schema: str) -> DataFrame:
    """Calls `compare` with each block of rows, each block of queries and the longest
    vector's length. Both tables need `vector` and `row`."""
    queries = stored(queries, "queries")  # a table of its own: grouping a table with a part of itself loses columns
    size = lambda df: df.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    (n, width), (asked, longest) = size(rows), size(queries)
    width = max(width or 0, longest or 0)
    fit = max(1, BLOCK // max(1, width))
    row_blocks, query_blocks = max(1, -(-n // fit)), max(1, -(-asked // fit))
    others = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # an explicit number of partitions, as small groups that take long must not be merged into few tasks
    spread = lambda df: df.repartition(row_blocks * query_blocks, "row_block", "query_block").groupBy("row_block", "query_block")
    of_rows = rows.withColumn("row_block", F.pmod("row", F.lit(row_blocks)).cast("int")).withColumn("query_block", others(query_blocks))
    of_queries = queries.withColumn("query_block", F.pmod("row", F.lit(query_blocks)).cast("int")).withColumn("row_block", others(row_blocks))
    return spread(of_rows).cogroup(spread(of_queries)).applyInArrow(lambda a, b: compare(a, b, width), schema)
