import hashlib

import pytest

from pricetrail.llm import manifest as M

SCHEMA = "id long, lang string, text string, row string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """Top digest of a list, and each one's proof, computed one node at a time."""
    proofs, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 8, len(digests))) for i in range(0, len(digests), 8)]
        for run in runs:
            for n in run:
                for i in groups[n]:
                    proofs[i] += [digests[m] for m in run if m != n]
        groups = [[i for n in run for i in groups[n]] for run in runs]
        digests = [sha("".join(digests[n] for n in run)) for run in runs]
    return digests[0], proofs


def expected(rows):
    """{(id, text): (leaf, subroot, root, proof digest)}"""
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    branches = []
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3])))
        branches.append((own, *tree([leaf(*r[:3]) for r in own])))
    root, above = tree([b[1] for b in branches])
    return sorted((str(r[0]), leaf(*r[:3]), subroot, root, sha("".join(proof + up)))
                  for (own, subroot, proofs), up in zip(branches, above) for r, proof in zip(own, proofs))


def case(n):
    rows = [(i * 7 % 1009, "en" if i % 3 else ["de", "é", "z", None, ""][i % 5], f"Text {i} é", "own") for i in range(n)]
    return rows + [(None, "en", None, "own"), (None, "en", "", "own"), (5, "one", "alone", "own")] + [(3, "en", "again", "own")] * 20


@pytest.mark.parametrize("rows", [case(700), case(0), [(1, None, None, "own")], [(i, "en", "x", "own") for i in range(9)]])
def test_proofs_equal_a_tree_built_one_node_at_a_time(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    digests = docs.select("*", M.digest_of("id", "lang", "text").alias("leaf")).withColumn("claimed", M.F.col("leaf"))
    found = M.verify_rows(digests, "lang", "id").collect()
    got = sorted((str(r["id"]), r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found)
    assert got == expected(rows)
    assert all(r["verified"] and r["row"] == "own" for r in found)


def test_a_changed_row_is_found_and_no_rows_have_no_root(spark):
    docs = spark.createDataFrame(case(100), SCHEMA)
    text = M.F.when(M.F.col("id") % 4 == 0, "changed").otherwise(M.F.col("text"))
    digests = docs.select("id", "lang", M.digest_of("id", "lang", "text").alias("leaf"), M.digest_of("id", "lang", text).alias("claimed"))
    rows = M.verify_rows(digests, "lang", "id").collect()
    assert len(rows) == docs.count() and all(r["verified"] == (r["id"] is None or r["id"] % 4 != 0) for r in rows)
    assert M.build_manifest(digests.limit(0), "lang", "id").root is None
    assert M.verify_rows(digests.limit(0), "lang", "id").count() == 0


def test_requests_for_some_rows(spark):
    docs = spark.createDataFrame(case(300), SCHEMA)
    built = M.build_manifest(docs.select("*", M.digest_of("id", "lang", "text").alias("leaf")), "lang", "id")
    asked = spark.createDataFrame([("=en", 0), ("=en", 77), ("=en", 77), ("", 1), ("=none", 0), ("=en", 100_000)], "branch string, nth long")
    rows = M.prove(built, asked).select(M.fold("leaf").alias("root")).collect()
    assert [r["root"] for r in rows] == [built.root] * 3
