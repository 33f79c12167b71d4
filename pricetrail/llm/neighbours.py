"""Approximate search for the vectors with the largest inner product.

Vectors lie in balanced posting lists. One more coordinate makes all of them
equally long, so that the largest inner product is the smallest distance. Balanced
k-means on a bounded sample gives the lists' centroids, which form a graph of
neighbours held in memory. A vector near a border is written to several lists. A
query reads the lists with the nearest centroids. How many depends on the table: a
few queries are also answered from all vectors, and enough lists are read to find
nearly all of those answers. Lists above their size are split over tasks, and only
the first few copies of a vector are indexed, as no answer can hold more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.tables import stored


def usable(vector: str) -> Column:
    """True for a vector that is not null or zero and has finite components only."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~bad & F.exists(x, lambda v: v != 0), F.lit(False))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1))


@dataclass
class Centroids:
    """Centres of the posting lists and the graph of each one's nearest others."""

    centres: np.ndarray
    graph: np.ndarray
    norm: float  # the length that the extra coordinate gives to every vector

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, norm: float, degree: int = 16, rounds: int = 10) -> "Centroids":
        rng = np.random.default_rng(9)
        points = _lifted(sample, norm)
        centres = points[rng.permutation(len(points))[:lists]].copy()
        crowd = np.zeros(len(centres))
        for _ in range(rounds):
            d = _distances(points, centres)
            owner = (d + d.mean() * 0.1 * crowd).argmin(axis=1)  # full lists look farther away
            size = np.bincount(owner, minlength=len(centres))
            crowd = size / max(1, size.mean()) - 1
            sums = np.zeros_like(centres)
            np.add.at(sums, owner, points)
            centres = np.where(size[:, None] > 0, sums / np.maximum(1, size)[:, None], centres)
        near = np.argsort(_distances(centres, centres), axis=1)[:, 1:degree + 1]
        ring = (np.arange(len(centres)) + 1)[:, None] % len(centres)  # so that every centroid can be reached
        return cls(centres, np.concatenate((near, ring), axis=1), norm)

    def nearest(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for each point and their distances, nearest first.

        All points walk the graph at once: each expands its nearest centroid not yet
        expanded and keeps the best `beam`, until nothing is left to expand.
        """
        n, beam = len(points), min(beam, len(self.centres))
        start = np.linspace(0, len(self.centres) - 1, beam).astype(int)
        ids = np.tile(start, (n, 1))
        far = np.sqrt(_distances(points, self.centres[start]))
        done = np.zeros_like(ids, bool)
        rows = np.arange(n)[:, None]
        while not done.all():
            at = np.where(done, np.inf, far).argmin(axis=1)
            fresh = self.graph[ids[rows[:, 0], at]]
            done[rows[:, 0], at] = True
            d = np.sqrt(((self.centres[fresh] - points[:, None]) ** 2).sum(axis=2))
            d[(fresh[:, :, None] == ids[:, None]).any(axis=2)] = np.inf
            order = np.sort(fresh, axis=1)
            if (order[:, 1:] == order[:, :-1]).any():  # the ring's next one may also be a neighbour
                d[:, -1][(fresh[:, :-1] == fresh[:, -1:]).any(axis=1)] = np.inf
            ids, far = np.concatenate((ids, fresh), axis=1), np.concatenate((far, d), axis=1)
            done = np.concatenate((done, np.isinf(d)), axis=1)
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            ids, far, done = ids[rows, best], far[rows, best], done[rows, best]
        return ids, far

    def ranked(self, queries: np.ndarray) -> np.ndarray:
        """All centroids for each query, nearest first. Its extra coordinate is 0."""
        return np.argsort(_distances(np.column_stack((queries, np.zeros(len(queries)))), self.centres), axis=1, kind="stable")


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with the coordinate that makes them `norm` long."""
    rest = np.sqrt(np.maximum(0, norm**2 - (vectors**2).sum(axis=1)))
    return np.column_stack((vectors, rest))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _in_lists(rows: DataFrame, centroids: Centroids, beam: int, ratio: float, most: int) -> DataFrame:
    """(list, part, vec_id, vector): each vector once for every list it belongs to,
    at most `most`, those within `ratio` of the nearest."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                some = batch.slice(i, 1024)
                ids, far = centroids.nearest(_lifted(_matrix(some["vector"]), centroids.norm), beam)
                chosen = far <= far[:, :1] * ratio + 1e-12
                chosen[:, most:] = False
                row, nth = np.nonzero(chosen)
                yield _placed(some, "vec_id", row, ids[row, nth], np.zeros(len(row), np.int64))

    return rows.select("vec_id", "vector").mapInArrow(place, "list int, part int, vec_id long, vector array<double>")


def _placed(batch: pa.RecordBatch, key: str, row: np.ndarray, lists: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(lists, pa.int32()), pa.array(part, pa.int32()), batch[key].take(pa.array(row)), batch["vector"].take(pa.array(row))],
        names=["list", "part", key, "vector"])


def _to_read(queries: DataFrame, centroids: Centroids, reads: int, parts: np.ndarray) -> DataFrame:
    """(list, part, key, vector): each query once for every part of its `reads` nearest lists."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, 32_768 // reads)
        for batch in batches:
            for i in range(0, len(batch), step):
                some = batch.slice(i, step)
                lists = centroids.ranked(_matrix(some["vector"]))[:, :reads]
                row, lists = np.repeat(np.arange(len(some)), lists.shape[1]), lists.ravel()
                times = parts[lists]
                part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                yield _placed(some, "key", np.repeat(row, times), np.repeat(lists, times), part)

    return queries.select("key", "vector").mapInArrow(place, "list int, part int, key string, vector array<double>")


def _lists_needed(vectors: DataFrame, postings: DataFrame, queries: DataFrame, centroids: Centroids, k: int, recall: float, probes: int) -> int:
    """How many of its nearest lists a query reads to find the share `recall` of its
    answers, measured on `probes` queries that are compared with every vector."""
    # seeded, as the sample that the centroids fit best is chosen by the plain hash
    chosen = queries.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(probes).select("vec_id", "vector").toArrow()
    if not chosen.num_rows:
        return 1
    own, questions = chosen["vec_id"].to_numpy()[:, None], _matrix(chosen["vector"])

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = np.zeros((len(own), 0), np.int64), np.zeros((len(own), 0))
        for batch in batches:
            if len(batch):
                fresh = np.broadcast_to(batch["vec_id"].to_numpy(), (len(own), len(batch)))
                rough = np.where(fresh == own, -np.inf, questions @ _matrix(batch["vector"]).T)
                ids, scores = np.concatenate((ids, fresh), axis=1), np.concatenate((scores, rough), axis=1)
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                ids, scores = np.take_along_axis(ids, best, axis=1), np.take_along_axis(scores, best, axis=1)
        probe, nth = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(probe, pa.int32()), pa.array(ids[probe, nth]), pa.array(scores[probe, nth])], names=["probe", "vec_id", "score"])

    found = vectors.select("vec_id", "vector").mapInArrow(closest, "probe int, vec_id long, score double")
    nth = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id"))
    true = found.withColumn("nth", nth).where(F.col("nth") <= k)
    holders = postings.select("vec_id", "list").join(true, "vec_id").groupBy("probe", "nth").agg(F.collect_set("list").alias("lists")).collect()
    place = np.argsort(centroids.ranked(questions), axis=1)  # of each list in a query's order
    needed = sorted(min(place[r["probe"], r["lists"]]) + 1 for r in holders)  # at most `probes` times k
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if needed else 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, list_rows: int = 200, max_lists: int = 4096,
                       sample: int = 20_000, part_rows: int = 20_000, recall: float = 0.97, probes: int = 100) -> DataFrame:
    """The k vectors found with the largest inner product with each query.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1), vec_id
    and score (the inner product in double precision), ties by smaller vec_id. A
    query's own row is no answer to it. Vectors that are null or zero, hold a null
    or non-finite component, have no id or another length than most take no part.
    Repeated queries with the same id are answered once. Other columns are not read.

    The index holds every vector; its centroids are fitted to at most `sample` of
    them, chosen by hash. `max_lists` bounds the centroids kept in memory. A query
    reads 32 lists, or more where `probes` of the queries need more to find the
    share `recall` of their answers. The less the vectors cluster, the more that is.
    """
    key = F.concat_ws("/", F.xxhash64("vector"), F.xxhash64("vector", F.lit(1)))
    clean = lambda df: df.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    sizes = clean(vectors).groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("norm")).collect()
    size, n, norm = max(sizes, key=lambda r: (r["n"], r["size"]), default=(0, 0, 0.0))
    asked = clean(queries).where(F.size("vector") == size).withColumn("key", key).dropDuplicates(["vec_id"])
    if not n:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)

    copy = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    indexed = clean(vectors).where(F.size("vector") == size).withColumn("key", key)
    indexed = stored(indexed.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    seen = indexed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()
    centroids = Centroids.fit(_matrix(seen["vector"]), min(max_lists, max(1, seen.num_rows // 8), -(-n // list_rows)), float(np.sqrt(norm)))

    postings = stored(_in_lists(indexed, centroids, 16, 1.15, 6), "postings")
    reads = max(32, _lists_needed(indexed, postings, asked, centroids, k, recall, probes))
    parts = np.ones(len(centroids.centres), np.int64)
    for r in postings.groupBy("list").count().collect():  # at most `max_lists` rows
        parts[r["list"]] = -(-r["count"] // part_rows)
    split = F.create_map(*[F.lit(int(x)) for i in np.flatnonzero(parts > 1) for x in (i, parts[i])]) if (parts > 1).any() else None
    if split is not None:
        postings = postings.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.coalesce(split[F.col("list")], F.lit(1))).cast("int"))
    wanted = _to_read(asked.groupBy("key").agg(F.first("vector").alias("vector")), centroids, reads, parts)

    def best(group: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if group.num_rows and asking.num_rows:
            ids, rows = group["vec_id"].to_numpy(), _matrix(group["vector"])
            names, questions = asking["key"].to_pylist(), _matrix(asking["vector"])
            for i in range(0, len(names), 256):
                rough = questions[i:i + 256] @ rows.T
                limit = np.partition(rough, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]
                for q, (scores, least) in enumerate(zip(rough, limit), i):
                    at = np.flatnonzero(scores >= least - 1e-9 * (1 + abs(least)))
                    exact = (rows[at] * questions[q]).sum(axis=1)
                    found += [(names[q], ids[at[j]], exact[j]) for j in np.lexsort((ids[at], -exact))[:k + 1]]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"key": pa.array(columns[0], pa.string()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    found = postings.groupBy("list", "part").cogroup(wanted.groupBy("list", "part")).applyInArrow(best, "key string, vec_id long, score double")
    order = lambda name: F.row_number().over(Window.partitionBy(name).orderBy(F.desc("score"), "vec_id"))
    top = found.dropDuplicates(["key", "vec_id"]).withColumn("nth", order("key")).where(F.col("nth") <= k + 1).drop("nth")
    answers = asked.select(F.col("vec_id").alias("query_id"), "key").join(top, "key").where("query_id != vec_id")
    return answers.withColumn("rank", order("query_id")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
