import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import language, quality
from pricetrail.sources.tables import read_input


def share(rows, condition):
    return rows.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_language_of_held_out_documents(spark, sf001):
    docs = read_input(spark, sf001, "documents").select("doc_id", "text", "lang")
    found = language.identify_language(docs).where("held_out")
    assert share(found, "lang = lang_pred") > 0.95


def test_quality_of_held_out_documents(spark, sf001):
    labels = read_input(spark, sf001, "labels")
    found = quality.judge_quality(read_input(spark, sf001, "documents"), labels).where("held_out").join(labels, "doc_id")
    assert share(found.where("quality = 1"), "predicted = 1") > 0.95
    assert share(found.where("quality = 0"), "predicted = 0") > 0.7


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([
        (0, None, "en", None, 0.1), (2, "", None, 5, 0.1), (3, "12 + 3 !!", "en", 5, 0.1), (3, "12 + 3 !!", "en", 5, 0.1), (None, "no id", "en", -1, 0.1),
        (5, "das ist ein Satz " * 20_000, "de", 5, 0.1), (6, "das war ein Wort", "de", 5, 0.1), (7, "this is a word", "en", 5, 0.1), (8, "ß", "de", 5, 0.1),
    ], "doc_id long, text string, lang string, n_chars long, score double")


def test_language_of_odd_rows(odd):
    rows = language.identify_language(odd).collect()
    assert len(rows) == 9 and all(0 <= r["score"] <= 1 for r in rows)
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in rows)
    unknown = language.identify_language(odd.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r["lang_pred"] for r in unknown} == {"und"}
    assert language.identify_language(odd.limit(0)).count() == 0


def test_quality_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)] + [(3, 0), (None, 1), (7, None)], "doc_id long, quality int")
    rows = quality.judge_quality(odd, labels).collect()
    assert len(rows) == 9 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert {r["score"] for r in quality.judge_quality(odd, labels.limit(0)).collect()} == {0.5}
    assert quality.judge_quality(odd.limit(0), labels).count() == 0


def test_linear_time_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    x, v, w = rng.normal(size=(5, 7)), rng.normal(size=(7, 3)), rng.normal(size=7)
    machine = quality.Machine(0.3, w, v, np.zeros(7), np.ones(7))
    slow = [0.3 + r @ w + sum(v[i] @ v[j] * r[i] * r[j] for i in range(7) for j in range(i)) for r in x]
    assert np.allclose(machine.score(x), 1 / (1 + np.exp(-np.array(slow))))


def test_network_gradients_match_differences():
    rng = np.random.default_rng(2)
    net = language.Network.random(["a", "b"])
    for p in net.parameters():
        p += rng.normal(0, 0.1, p.shape).astype(np.float32)
    net.embedding, net.dense, net.bias = (a.astype(float) for a in (net.embedding, net.dense, net.bias))
    net.filters = [f.astype(float) for f in net.filters]
    windows, target = rng.integers(0, 256, (6, 20)).astype(np.uint8), np.array([0, 1, 0, 1, 1, 0])
    loss = lambda: -np.log(net.probabilities(net.pooled(windows)[0])[np.arange(6), target]).mean()
    for p, g in zip(net.parameters(), net.gradients(windows, target)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before = p[at]
        p[at] = before + 1e-5
        up = loss()
        p[at] = before - 1e-5
        assert abs((up - loss()) / 2e-5 - g[at]) < 1e-4
        p[at] = before
