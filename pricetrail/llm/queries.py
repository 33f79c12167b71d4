"""Each operator applied to a folder of input tables, with production settings.

Every function takes the session and the folder that holds the tables as
`<name>.parquet`, and returns one row per document, page, vector or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm import decontaminate, exact_search, language, near_duplicates, neighbours, packing, quality, sharding, url_filter, warc
from pricetrail.sources.tables import read_input

#: Hosts and paths that the page filter blocks or allows.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontaminate.find_contamination(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def packed_documents(spark: SparkSession, sf_dir: str, ranks_file: str | None = None) -> DataFrame:
    """The place of every document's pieces in training sequences of 1024 tokens."""
    packed = packing.pack(read_input(spark, sf_dir, "documents"), ranks_file or tokenizer("byte_bpe_50k.tiktoken"))
    return packed.drop("ids")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by 4-word shingles."""
    return near_duplicates.group_near_duplicates(read_input(spark, sf_dir, "documents"), words=4).drop("text_key")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from the documents not held out."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return language.identify_language(docs).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels of documents not held out."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text", "n_chars")
    scored = quality.judge_quality(docs, read_input(spark, sf_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, for 40 shards of near equal bytes."""
    placed = sharding.shard_documents(read_input(spark, sf_dir, "documents"), shards=40)
    return placed.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url may be used, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    pages = read_input(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def neighbours_of_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_input(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's record, written to web archives and read back from them."""
    return warc.archive_pages(read_input(spark, sf_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_neighbours_of_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner product with every fiftieth one, in whole numbers."""
    return exact_search.exact_top_k(read_input(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
