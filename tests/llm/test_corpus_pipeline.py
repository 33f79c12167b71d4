"""Every stage of the corpus pipeline on rows made up for the test: null and empty
texts, a missing id, repeated rows, and columns named like the stages' own values."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricetrail.sources import workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, doc string"
GOOD = "the phone in this review has a good screen and its battery lasts for two days number {}"
BAD = "$$$ !!! $$$ 111 ||| ### <<<>>> {} {} {}"


@pytest.fixture(scope="module")
def tables(spark):
    texts = [(i, GOOD.format(" ".join(str(i * k) for k in range(3, 9))) if i % 2 else BAD.format(i, i, i), "en") for i in range(120)]
    texts += [(500, None, "en"), (501, "", "en"), (None, GOOD.format("x y z"), None), (7, texts[7][1], "en")]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or ""), "own", "own", "own") for i, t, lang in texts], SCHEMA)
    folder = workspace.new_lake(spark, "stages")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id < 120").selectExpr("doc_id", "int(doc_id % 2) as quality", "0 as toxic").distinct().write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", GOOD.format(" ".join(str(9 * k) for k in range(3, 9)))), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder


def ids(docs):
    return sorted(((r["doc_id"] is None, r["doc_id"] or 0) for r in docs.collect()))


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_a_stage_leaves_columns_alone_and_takes_empty_tables(spark, tables, stage):
    docs, folder = tables
    kept = stage[1](spark, docs, folder)
    assert kept.schema == docs.schema
    rows = kept.collect()
    assert rows and {(r["score"], r["predicted"], r["doc"]) for r in rows} == {("own", "own", "own")}
    assert stage[1](spark, docs.limit(0), folder).count() == 0


def test_quality_stage_drops_bad_documents(spark, tables):
    docs, folder = tables
    kept = ids(corpus_pipeline.drop_low_quality(spark, docs, folder).where("doc_id < 120 or doc_id is null"))
    assert kept == ids(docs.where("(doc_id < 120 and doc_id % 2 = 1) or doc_id is null"))


def test_language_stage_keeps_all_when_no_language_is_known(spark, tables):
    docs, folder = tables
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert ids(corpus_pipeline.drop_unknown_languages(spark, unnamed, folder)) == ids(docs)
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, folder)
    assert kept.where("text is null or text = ''").count() == 0 and kept.where("doc_id % 2 = 1 or doc_id is null").count() == 62


def test_duplicates_and_contamination_leave(spark, tables):
    docs, folder = tables
    one_each = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert one_each.where("doc_id = 7").count() <= 1
    clean = ids(corpus_pipeline.drop_contaminated(spark, docs, folder))
    assert (False, 9) not in clean and (False, 500) in clean and (False, 501) in clean


def test_packing_stage_places_every_document(spark, tables):
    docs, folder = tables
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), folder).count() == 0
