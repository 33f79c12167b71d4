"""Find benchmark passages inside training documents by winnowing.

A text is a sequence of words. Every window of `window` consecutive benchmark
words is a passage; a shorter item is one passage. A window is represented by
the least hash among its `gram`-word grams, so a document and a benchmark item
that share a whole window always share that hash, while neighbouring windows
mostly have the same one and need a single test. A Bloom filter over the
benchmark's hashes drops the windows of clean text inside the scan. What passes
is extended to its full window and joined with the benchmark on the hash of all
its words. Everything runs in built-in functions, and no text is shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm import bloom
from pricetrail.llm.tables import stored, text_key

#: Everything that is not a digit, a lower-case letter or a character beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: str) -> Column:
    """Hashes of the words of a text with A-Z in lower case; null has none."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.array_remove(F.split(lowered, SEPARATORS), ""), lambda word: F.xxhash64(word))


def _grams(words: str, n: int) -> Column:
    """Hash of the n words from each position on."""
    return F.when(F.size(words) >= n, F.transform(
        F.sequence(F.lit(1), F.size(words) - (n - 1)), lambda i: F.xxhash64(F.slice(words, i, n)))
    ).otherwise(F.array().cast("array<bigint>"))


def _least(grams: str, n: int) -> Column:
    """Least of the n hashes from each position on."""
    return F.when(F.size(grams) >= n, F.transform(
        F.sequence(F.lit(1), F.size(grams) - (n - 1)), lambda i: F.array_min(F.slice(grams, i, n)))
    ).otherwise(F.array().cast("array<bigint>"))


def _with_prints(df: DataFrame, length: int, gram: int) -> DataFrame:
    """Adds `prints`: for each window of `length` words in `words`, its least gram hash."""
    n = min(gram, length)
    return df.withColumn("grams", _grams("words", n)).withColumn("prints", _least("grams", length - n + 1)).drop("grams")


def _passages(length: int, starts: Column) -> Column:
    """The windows at these positions, with the hash of all their words."""
    return F.transform(starts, lambda i: F.struct(
        F.lit(length).alias("length"), i.alias("start"), F.get("prints", i).alias("print"),
        F.xxhash64(F.slice("words", i + 1, length)).alias("passage")))


def benchmark_passages(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Each different passage (length, print, passage) with the `items` holding it.
    Items without words have none; an item without an id marks words but is not listed."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), word_hashes("text").alias("words"))
             .where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window))))
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())  # at most `window` values
    every = None
    for length in lengths or [window]:
        found = _with_prints(items.where(F.col("length") == length).drop("length"), length, gram)
        found = found.select("item", F.explode(_passages(length, F.sequence(F.lit(0), F.size("prints") - 1))).alias("p"))
        every = found if every is None else every.unionByName(found)
    return every.groupBy("p.length", "p.print", "p.passage").agg(F.collect_set("item").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = 8,
                       one_in: int = 20) -> DataFrame:
    """Benchmark passages found in each document.

    Returns one row per row of `docs`: doc_id, text_key, n_words, n_hit (words
    inside any passage), spans (start and length of every passage found), items
    (ids of the benchmark items they come from, as sorted strings) and
    contaminated: some word is hit, and at least one in `one_in`.

    A null or wordless text has no words and is clean; so is every document if
    the benchmark is empty. Repeated rows each get their row. Other columns are
    not read.
    """
    spark = docs.sparkSession
    passages = stored(benchmark_passages(benchmark, window, gram), "passages")
    lengths = sorted(r["length"] for r in passages.select("length").distinct().collect())
    prints = passages.select("print").distinct()
    n_words = bloom.words_for(prints.count())
    listed = stored(bloom.build(spark, prints, "print", n_words), "prints")

    rows = docs.select("doc_id", text_key().alias("text_key"), word_hashes("text").alias("words"))
    rows = rows.withColumn("listed", listed.scalar()).withColumn("found", F.array().cast(
        "array<struct<length:int,start:int,print:bigint,passage:bigint>>"))
    for length in lengths:
        rows = _with_prints(rows, length, gram).withColumn("likely", F.filter(
            F.array_distinct("prints"), lambda p: bloom.may_contain(F.col("listed"), p, n_words)))
        starts = F.filter(F.sequence(F.lit(0), F.size("prints") - 1),
                          lambda i: bloom.may_contain(F.col("listed"), F.get("prints", i), n_words))
        rows = rows.withColumn("found", F.when(F.size("likely") > 0, F.concat(
            "found", _passages(length, starts))).otherwise(F.col("found")))
    rows = rows.select("doc_id", "text_key", F.size("words").alias("n_words"), F.posexplode_outer("found").alias("nth", "w"))
    # A document without windows to look up keeps one row, whose key matches nothing and is its own.
    rows = rows.select(
        "doc_id", "text_key", "n_words", (F.coalesce("nth", F.lit(0)) == 0).alias("first"), F.col("w.start").alias("start"),
        F.coalesce("w.length", F.lit(0)).alias("length"), F.coalesce("w.print", "text_key").alias("print"),
        F.coalesce("w.passage", "text_key").alias("passage"))
    rows = rows.join(passages, ["length", "print", "passage"], "left")
    span = F.when(F.col("items").isNotNull(), F.struct("start", "length"))
    found = rows.groupBy("doc_id", "text_key", "n_words").agg(
        F.count_if("first").alias("copies"), F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hit = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return (found.withColumn("n_hit", F.size(hit).cast("long"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"), "n_hit", "spans", "items",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated")))
