import zlib
from collections import defaultdict

from pricetrail.llm.sharding import shard_documents
from pricetrail.sources.tables import read_input


def check(docs, shards, apart):
    rows = shard_documents(docs, shards=shards).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    expected = [(r["doc_id"], len((r["text"] or "").encode()) + 16, zlib.crc32((r["text"] or "").encode())) for r in docs.collect()]
    assert sorted([(r["doc_id"], r["size"], r["text_crc32"]) for r in rows], key=str) == sorted(expected, key=str)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) <= set(range(shards))
    assert max(sizes.values()) <= apart * sum(sizes.values()) / shards
    return {r["doc_id"]: r["shard"] for r in rows}


def test_sizes_are_near_equal_and_few_documents_move(spark, sf001):
    docs = read_input(spark, sf001, "documents")
    before = check(docs, 4, 1.01)
    after = check(docs, 5, 1.01)
    assert sum(before[i] != after[i] for i in before) < 0.5 * len(before)


def test_one_id_may_hold_most_rows(spark):
    docs = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, id) as doc_id", "'same text' as text", "id as shard")
    check(docs, 8, 1.05)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "no id"), (1, None), (2, ""), (3, "é" * 1000), (3, "é" * 1000)], "doc_id long, text string")
    check(docs, 3, 3)
    assert shard_documents(docs.limit(0), shards=3).count() == 0
