"""Exact searches against plain loops over all pairs of whole-number vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import exact_search, hard_negatives, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, label int, score string, row string"


def vectors(n, width=20):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(6, width))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] * 0.2 + rng.normal(size=width) * 0.2], i % 3) for i in range(n)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(40)]  # many copies of one vector
    rows += [(7, rows[1][1], 1), (7, rows[1][1], 1), (None, rows[2][1], 1), (2000, None, 1), (2010, [1.0, None], 0), (2020, [math.nan] * width, 0),
             (2030, [math.inf] * width, 1), (2040, [0.0] * width, 2), (2050, [], 1), (2060, [0.5, -0.5], 0), (2070, rows[3][1], None)]
    return [(*r, "own", "own") for r in rows]


def whole(rows):
    """(id, whole components, label) of the rows that take part."""
    usable = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], [math.floor(256 * x) for x in r[1]], r[2]) for r in usable]


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture(params=[vector_blocks.BLOCK, 1500], ids=["one block", "small blocks"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK", request.param)


@pytest.mark.parametrize("n", [0, 3, 200])
def test_exact_top_k_equals_all_pairs(spark, blocks, n):
    rows = vectors(n) if n else []
    found = exact_search.exact_top_k(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, k=5)
    want, data = [], whole(rows)
    for i, (name, query, _) in enumerate(data):
        if name % 10 == 0:
            best = sorted((-product(query, v), other) for j, (other, v, _) in enumerate(data) if j != i)[:5]
            want += [(name, nth, other, -s) for nth, (s, other) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_huge_components_are_added_exactly(spark):
    rows = [(0, [1e9, 1.0]), (1, [1e4, 1.0]), (2, [1e4, 2.0]), (3, [1e30, 0.0])]
    found = exact_search.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=3)
    near = 10**13 * 256**2
    assert [(r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(3, 2**63 - 1), (2, near + 2 * 256**2), (1, near + 256**2)]


def negatives(rows):
    data = [r for r in whole(rows) if r[2] is not None]
    for i, (name, query, label) in enumerate(data):
        if name % 10:
            continue
        scored = sorted((-product(query, v), other, own) for j, (other, v, own) in enumerate(data) if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            yield from ((name, positive, nth, other, -p, -s) for nth, (s, other, _) in enumerate(fit, 1))


@pytest.mark.parametrize("n", [0, 3, 200])
def test_hard_negatives_equal_all_pairs(spark, blocks, n):
    rows = vectors(n) if n else []
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(negatives(rows))


def test_an_index_lists_no_more_than_a_threshold_needs():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(300, 32)) * np.linspace(100, 1, 32))
    tails = vector_blocks.tail_norms(vectors, range(0, 32, hard_negatives.STEP))
    length = tails[:5, 0]
    index = hard_negatives.Index(vectors, tails, 150)
    assert index.listed.max() < 4
    a, b, score = index.join(vectors[:5], tails[:5], length * 150)
    full = vectors[:5] @ vectors.T
    assert sorted(zip(a, b, score)) == sorted((i, j, full[i, j]) for i, j in zip(*np.nonzero(full >= length[:, None] * 150)))
