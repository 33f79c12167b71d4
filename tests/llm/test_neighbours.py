import numpy as np

from pricetrail.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, key string"


def by_brute_force(rows, queries, k):
    good = [(i, np.array(v, float)) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    good = [(i, v) for i, v in good if len(v) == 8]
    out = {}
    for q, v in good:
        if q in queries:
            out[q] = sorted((-(v * c).sum(), i) for i, c in good if i != q)[:k]
    return out


def answers(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    return out


def test_recall_on_clustered_vectors_of_any_length(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 8)) * 2
    rows = [(i, (centres[i % 60] + rng.normal(size=8)).tolist(), "x") for i in range(6000)]
    table = spark.createDataFrame(rows, SCHEMA)
    rows = [(r["vec_id"], r["embedding"], "x") for r in table.collect()]
    queries = set(range(0, 6000, 50))
    found, true = answers(nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10)), by_brute_force(rows, queries, 10)
    assert found.keys() == true.keys()
    assert sum(len({i for _, i in found[q]} & {i for _, i in true[q]}) for q in true) >= 0.9 * 10 * len(true)


def test_recall_on_many_lists_without_clusters(spark):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(np.random.default_rng(4).normal(size=(8000, 32)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string")
    found = answers(nearest_neighbours(table, table.where("vec_id % 40 = 0"), k=10, list_rows=8))
    vectors = np.array([v for _, v, _ in rows])
    hits = 0
    for q in range(0, 8000, 40):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len({i for _, i in found[q]} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 10 * 200


def test_odd_vectors_and_a_common_one(spark):
    nan, inf = float("nan"), float("inf")
    one = [1.0, 0.5] * 4
    rows = [(i, one, "x") for i in range(100, 900)] + [(i, [float(i), 1.0, 0.0, 0.0, 2.0, 0.0, 0.0, 1.0], "x") for i in range(1, 30)]
    rows += [(40, None, "x"), (41, [0.0] * 8, "x"), (42, [None] + [1.0] * 7, "x"), (43, [nan] + [1.0] * 7, "x"), (44, [inf] + [1.0] * 7, "x"), (45, [1.0], "x"), (None, one, "x"), (46, [], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    queries = {100, 101, 899, 5, 40, 41, 45}
    found = answers(nearest_neighbours(table, table.where(table["vec_id"].isin(queries)), k=20, part_rows=10))
    assert found == by_brute_force(rows, queries, 20)
    few = table.where("vec_id < 4")
    assert {len(v) for v in answers(nearest_neighbours(few, few)).values()} == {2}
    assert nearest_neighbours(table.limit(0), table).count() == 0
