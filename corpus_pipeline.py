"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of
input tables. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm import decontaminate, language, near_duplicates, packing, quality, queries
from pricetrail.llm.folds import held_out
from pricetrail.llm.tables import select_rows, stored
from pricetrail.sources.tables import read_input

#: A text whose best language is less likely than this is in none that was learnt.
LEAST_LANGUAGE_SCORE = 0.4


def keep_where(docs: DataFrame, **judged: Column) -> DataFrame:
    """Documents for which every judgement is true. The judgements stand beside the
    whole document, so that no column of it can clash with them."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *[c.alias(name) for name, c in judged.items()])
    return rows.where(" and ".join(judged)).select("doc.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the quality classifier accepts, repeated rows each.

    A null text is judged as an empty one. Without labels of both kinds nothing can
    be learnt, and all documents stay.
    """
    machine = quality.learn_quality(docs.where(~held_out()), read_input(spark, sf_dir, "labels"))
    return keep_where(docs, accepted=quality.quality_score(machine) >= 0.5)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents written in one of the languages that were learnt, repeated
    rows each. Texts that are null or have no letter are in none. Where no document
    names its language nothing can be learnt, and all documents stay.
    """
    net = language.learn_languages(docs.where(~held_out()))
    if net is None:
        return docs
    said = language.language_of_text(net)
    return keep_where(docs, known=(said["lang_pred"] != language.UNKNOWN) & (said["score"] >= LEAST_LANGUAGE_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, repeated rows once. Documents
    without words are copies of nothing but themselves."""
    return select_rows(docs, near_duplicates.group_near_duplicates(docs).where("kept"), once=True)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that don't repeat the benchmark, repeated rows each. Null and
    empty texts repeat nothing."""
    found = decontaminate.find_contamination(docs, read_input(spark, sf_dir, "benchmark"))
    return select_rows(docs, found.where("contaminated"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in training sequences. A null or empty text is an
    end token alone."""
    return packing.pack(docs, queries.tokenizer("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("language identification", drop_unknown_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table, writing and rereading each result."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
