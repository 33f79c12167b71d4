"""Judge urls by host and path rules held in Bloom filter cascades.

A rule names a host and a path prefix. Every url yields a few keys, one for each
combination of host labels and path length that some rule has. These keys over
all urls are the whole universe a filter will ever be asked about, so its false
positives can be found beforehand: the first level holds the listed keys, the
second those other keys that pass the first by mistake, the third the listed
keys that pass the second, and so on until no mistake is left. Membership is
then exact, and judging a url takes neither a join nor the rule table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm import bloom
from pricetrail.llm.tables import stored

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without a `://`."""
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(text, URL, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, URL, 2)


def _keys(shapes: list[tuple[int, int]]) -> Column:
    """Host suffix and path prefix joined, for every rule shape (host labels, path characters)."""
    return F.array_distinct(F.array(*[
        F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, size)) for labels, size in shapes]))


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[tuple[DataFrame, int]]:
    """Levels (one-row filter, its words) that together tell exactly which keys
    of `universe` are in `listed`; both have one column `key`."""
    spark = universe.sparkSession
    inside = stored(listed.distinct(), "listed")
    outside = universe.join(inside, "key", "left_anti")
    levels: list[tuple[DataFrame, int]] = []
    size = inside.count()
    while size:
        n_words, salt = bloom.words_for(size), len(levels)
        level = stored(bloom.build(spark, inside, "key", n_words, salt=salt), "level")
        levels.append((level, n_words))
        passed = outside.withColumn("_bloom", level.scalar()).where(
            bloom.may_contain(F.col("_bloom"), F.col("key"), n_words, salt=salt)).select("key").distinct()
        inside, outside = stored(passed, "passed"), inside
        size = inside.count()
    return levels


def _member(key: Column, name: str, levels: list[tuple[DataFrame, int]]) -> Column:
    found = F.lit(False)
    for salt in reversed(range(len(levels))):
        found = bloom.may_contain(F.col(f"_{name}{salt}"), key, levels[salt][1], salt=salt) & ~found
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to the pages, for their column `url`.

    `rules` has host, path and action. A rule fits its host and all subdomains
    if the url's path starts with the rule's path; of those that fit, the one
    with the longest host and path wins. Where none fits, rule is null and the
    verdict `otherwise`. A null url, or one without `://`, fits no rule. Columns
    of `pages` with the names of added ones are replaced.
    """
    host, path = url_parts("url")
    rules = rules.select(F.col("action"), F.concat("host", "path").alias("key"),
                         F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("size"))
    shapes = [(r["labels"], r["size"]) for r in rules.select("labels", "size").distinct().collect()]
    actions = sorted(r["action"] for r in rules.select("action").distinct().collect())
    judged = pages.withColumn("host", host).withColumn("path", path)
    if not shapes:
        return judged.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(otherwise))
    universe = judged.select(F.explode(_keys(shapes)).alias("key"))
    cascades = {a: build_cascade(universe, rules.where(F.col("action") == a).select("key")) for a in actions}
    names = [f"_{n}_" for n in range(len(actions))]
    helpers = {f"_{n}{i}": level.scalar() for n, a in zip(names, actions) for i, (level, _) in enumerate(cascades[a])}

    def fits(key: Column) -> Column:
        verdict = F.lit(None).cast("string")
        for n, a in zip(names, actions):
            verdict = F.when(_member(key, n, cascades[a]), F.lit(a)).otherwise(verdict)
        return F.struct(F.length(key).alias("size"), key.alias("key"), verdict.alias("action"))

    best = F.array_max(F.filter(F.transform(_keys(shapes), fits), lambda x: x["action"].isNotNull()))
    return (judged.withColumns(helpers).withColumn("_best", best).drop(*helpers)
            .withColumn("rule", F.col("_best.key")).withColumn("verdict", F.coalesce("_best.action", F.lit(otherwise)))
            .drop("_best"))
