import random
import re

import pyarrow as pa
import pytest

from pricetrail.llm import near_duplicates
from pricetrail.llm.near_duplicates import _sets, group_near_duplicates, signature
from pricetrail.sources.tables import read_input

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, min(len(w), 1))))


def by_brute_force(docs, n):
    """{(id, shingles): least connected id} from all pairs of different sets that share a shingle."""
    sets, holders = {}, {}
    for doc, text in docs:
        sets.setdefault(shingles(text, n), []).append(doc)
    parent = {s: s for s in sets}

    def root(s):
        while parent[s] != s:
            s = parent[s]
        return s

    for s in sets:
        seen = set()
        for x in s:
            for other in holders.setdefault(x, []):
                if other not in seen and min(len(s), len(other)) * 100 >= 80 * max(len(s), len(other)):
                    seen.add(other)
                    if 100 * len(s & other) >= 80 * len(s | other):
                        parent[root(s)] = root(other)
            holders[x].append(s)
    least = {}
    for s, ids in sets.items():
        least[root(s)] = min([i for i in [least.get(root(s)), *ids] if i is not None], default=None)
    named = [(doc, shingles(text, n)) for doc, text in docs]
    return sorted([(doc, len(s), least[root(s)] if s else doc) for doc, s in named], key=str)


def check(docs, n, **settings):
    found = group_near_duplicates(docs, words=n, **settings).collect()
    assert sorted([(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found], key=str) == by_brute_force(
        docs.select("doc_id", "text").collect(), n)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    check(spark.createDataFrame([
        (1, None, 0), (2, "", 0), (3, " \n", 0), (4, "two words", 0), (5, "Two\tWORDS ", 0), (6, "two", 0), (6, "two", 0),
        (9, long, 0), (8, long + " end", 0), (None, "no id at all here", 0), (10, "É é", 0), (11, "é é", 0), (12, "la " * 900, 0), (13, "la " * 50, 0),
    ], "doc_id long, text string, label int"), 4)


def test_chains_and_large_groups(spark):
    pick, texts = random.Random(3), []
    for group in range(6):
        words = [f"g{group}w{i}" for i in range(120)]
        for _ in range(150):  # each copy differs from the last one, so that the ends of a chain have little in common
            texts.append(" ".join(words))
            words[pick.randrange(120)] = f"x{pick.random()}"
    base = [f"b{i}" for i in range(100)]
    for _ in range(300):  # all differ from a common base, at about the limit from each other
        copy = list(base)
        for i in pick.sample(range(100), 2):
            copy[i] = f"y{pick.random()}"
        texts.append(" ".join(copy))
    pick.shuffle(texts)
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4)


@pytest.mark.parametrize("answering, asking", [(near_duplicates.ANSWERING, near_duplicates.ASKING), (60, 70)])
def test_pairs_that_no_leader_connects(spark, monkeypatch, answering, asking):
    """Many pairs in one bucket, where most classes are compared with others than their
    like; with small blocks too, so that a bucket is cut on both sides."""
    monkeypatch.setattr(near_duplicates, "ANSWERING", answering)
    monkeypatch.setattr(near_duplicates, "ASKING", asking)
    words = [f"w{i}" for i in range(20_000)]
    least = {w: signature(s, 1)[0] for w, s in zip(words, _sets(pa.array(words), 1))}
    words.sort(key=least.get)
    shared, own = words[:10], words[10:]  # a text with a shared word has its signature
    random.Random(5).shuffle(own)
    texts = []
    for word in shared:
        for _ in range(100):
            text = " ".join([word, *(own.pop() for _ in range(8))])
            texts += [text, f"{text} {own.pop()}"]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 1, bands=1, rows=1)


def test_given_documents_match_brute_force(spark, sf001):
    check(read_input(spark, sf001, "documents"), 4)


def test_no_documents(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
