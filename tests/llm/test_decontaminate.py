import re
import time

from pricetrail.llm.decontaminate import find_contamination
from pricetrail.sources.tables import read_input

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def by_brute_force(docs, items, window=13):
    """(id, words, words hit, items) of every document, comparing all windows."""
    passages = {}
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            passages.setdefault(tuple(w[i:i + n]), set()).update([str(item)] if item is not None else [])
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(w) - n + 1):
                if (p := tuple(w[i:i + n])) in passages:
                    hit.update(range(i, i + n))
                    found |= passages[p]
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


def check(spark, docs, items):
    found = find_contamination(docs, items)
    rows = [(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect()]
    expected = by_brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert sorted(rows, key=str) == sorted(expected, key=str)
    for r in found.collect():
        assert r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"])


def numbers(a, b):
    return " ".join(f"w{i}" for i in range(a, b))


def test_odd_rows_match_brute_force(spark):
    docs = spark.createDataFrame([
        (1, numbers(0, 60), "x"), (2, numbers(100, 112), "x"), (3, numbers(100, 113).upper() + "!!", "x"),
        (4, None, "x"), (5, "", "x"), (6, "... ,, ", "x"), (7, "say HELLO, world; hello world", "x"), (7, "say HELLO, world; hello world", "x"),
        (None, numbers(95, 140), "x"), (8, "la la " * 40, "x"), (9, "Éa éa " + numbers(20, 33), "x"),
        (10, numbers(0, 4000) + " " + numbers(100, 130) + " " + numbers(100, 120), "x"),
    ], "doc_id long, text string, items string")
    items = spark.createDataFrame([
        (1, numbers(100, 130)), (2, "Hello World"), (3, numbers(100, 113)), (4, "la " * 20), (5, None), (6, "--"),
        (11, numbers(20, 33)), (None, numbers(30, 50)), (12, numbers(20, 33)),
    ], "item_id long, text string")
    check(spark, docs, items)


def test_given_tables_match_brute_force(spark, sf001):
    check(spark, read_input(spark, sf001, "documents"), read_input(spark, sf001, "benchmark"))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    row = find_contamination(docs, items).first()
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (2, 0, False)
    assert find_contamination(docs.limit(0), items).count() == 0


def test_a_long_contaminated_text_takes_linear_time(spark):
    """Made up: a text that is a benchmark item over and over."""
    item = " ".join(f"word{i}" for i in range(40))
    took = []
    for times in (1000, 8000):
        docs = spark.createDataFrame([(1, " ".join([item] * times))], "doc_id long, text string")
        start = time.perf_counter()
        row = find_contamination(docs, spark.createDataFrame([("a", item)], "item_id string, text string")).first()
        took.append(time.perf_counter() - start)
        assert row["n_hit"] == row["n_words"] == 40 * times
    assert took[1] < 8 * took[0] + 10
