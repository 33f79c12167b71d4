"""Group documents whose sets of word shingles overlap, by circulant MinHash.

Two permutations make a whole signature. The first scatters the shingles over a
table; the second is the table itself, and its circular shifts are the hash
functions: coordinate k of a shingle at place p is the table's value at p + k, so
all coordinates are one contiguous slice, and a document's signature is the
minimum over its slices. Signatures are cut into bands. Documents that agree in a
band are candidates, and every link is confirmed on the full sets.

Equal sets are one class from the start, so copies cost nothing later. First, the
classes in a band's bucket are compared with a leader rather than with each other,
which connects most groups, of any size, with as many pairs as they have members.
Buckets that still hold several components are then searched in blocks by signature.
That yields groups of classes that may be similar, which are searched on the full
sets. A block returns what it connects rather than its pairs. So no link between
components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm import arrow_text
from pricetrail.llm.tables import select_rows, stored, text_key

#: Places of the circulant table.
UNIVERSE = 1 << 20


@lru_cache(maxsize=1)
def _circulant(width: int) -> np.ndarray:
    """Row p holds the second permutation's values from place p on, around the end."""
    table = np.random.default_rng(11).permutation(UNIVERSE).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((table, table[:width])), width)


def signature(shingles: np.ndarray, width: int) -> np.ndarray:
    """Circulant MinHash of one set. The scattering permutation is the shingles'
    own hash, reduced to a place of the table."""
    rows = _circulant(width)
    least = np.full(width, UNIVERSE, np.int32)
    for i in range(0, len(shingles), 4096):
        places = (shingles[i:i + 4096] >> np.uint64(40)).astype(np.int64) % UNIVERSE
        np.minimum(least, rows[places].min(axis=0), out=least)
    return least


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for _, data, offsets in arrow_text.chunks(column):
        starts, ends, first = arrow_text.word_bounds(data, offsets)
        hashes, first = arrow_text.shingle_hashes(arrow_text.word_hashes(data, starts, ends), first, words)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(hashes[a:b])


def _set_id(shingles: np.ndarray) -> bytes:
    """128 bits that tell a set from any other."""
    other = arrow_text.mixed(shingles ^ np.uint64(0x5851F42D4C957F2D))
    return np.array([shingles.sum(dtype=np.uint64), other.sum(dtype=np.uint64)], np.uint64).tobytes()


def _signed(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_id, band hashes and sketch (the lowest
    byte of each signature coordinate) of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys, sketches = [], [], [], []
            for shingles in _sets(batch["text"], words):
                least = signature(shingles, bands * rows)
                sketches.append(least.astype(np.uint8).tobytes())
                parts = least.reshape(bands, rows).astype(np.uint64)
                key = np.arange(bands, dtype=np.uint64)
                for i in range(rows):
                    key = arrow_text.mixed(key * np.uint64(31) + parts[:, i])
                sizes.append(len(shingles))
                ids.append(_set_id(shingles))
                keys.append(key.view(np.int64))
            flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
            ends = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(ends, flat), pa.array(sketches, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "set_id", "bands", "sketch"])

    rows_in = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return rows_in.mapInArrow(sign, "doc_id long, text_key long, n_shingles long, set_id binary, bands array<long>, sketch binary")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """set_id and all shingle hashes of the documents."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, size = [], [], 0
            for shingles in _sets(batch["text"], words):
                ids.append(_set_id(shingles))
                sets.append(shingles.view(np.int64))
                size += len(shingles)
                if size > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(sets, pa.list_(pa.int64()))], names=["set_id", "shingles"])
                    ids, sets, size = [], [], 0
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(sets, pa.list_(pa.int64()))], names=["set_id", "shingles"])

    return docs.select("text").mapInArrow(build, "set_id binary, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb"))
    right = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "b").join(right, "a")
            .where(common * 100 >= (F.size("sa") + F.size("sb") - common) * percent).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """The least node that each node of the links (a, b) is connected with, as (node, label).

    Every step links each node's neighbours with the least of them, first to the
    larger ones, then to the smaller ones, until each component is a star.
    """
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        around = both(edges)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        large = stored(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        star = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        if star.count() == edges.count() and star.exceptAll(edges).isEmpty():
            return star.select(F.col("a").alias("node"), F.col("b").alias("label"))
        edges = star


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 32, rows: int = 5) -> DataFrame:
    """Connects documents whose sets of `words`-word shingles are at least `percent` alike.

    Returns a row per row of `docs`: doc_id, text_key, n_shingles, component_id
    (the least doc_id it is connected with, itself included) and kept (it has that
    id). A text of fewer words is one shingle; one without words is linked with
    nothing. Repeated rows are all kept or all dropped. A document without an id
    is kept only if no other document of its group has one. Other columns are not
    read. With the default bands, two texts that are exactly `percent` alike are
    overlooked about three times in a million.
    """
    signed = stored(_signed(docs, words, bands, rows), "signed")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("sample"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")
    buckets = classes.select("set_id", F.explode("bands").alias("bucket"))
    pairs = stored(_with_leaders(buckets), "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()  # every class that shares a bucket
    texts = select_rows(docs.select("doc_id", "text"), classes.join(paired, "set_id", "left_semi").select("sample.*"), once=True)
    sets = stored(_full_sets(texts, words), "sets")
    labels = components(_confirmed(pairs, sets, percent))

    buckets = _relabel(buckets.withColumn("label", F.col("set_id")), labels, "label")
    several = buckets.groupBy("bucket").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a != b").select("bucket")
    sketches = classes.select("set_id", "sketch", F.array().cast("array<bigint>").alias("shingles"))
    mixed = stored(buckets.join(several, "bucket").join(sketches, "set_id"), "buckets")
    groups = components(_across_components(mixed, percent, exact=False))
    groups = groups.unionByName(groups.select(F.col("label").alias("node"), "label").distinct())  # the least class is a member too
    likely = _relabel(groups.select(F.xxhash64("label").alias("bucket"), F.col("node").alias("set_id")).withColumn(
        "label", F.col("set_id")), labels, "label").join(sketches.drop("shingles"), "set_id").join(sets, "set_id")
    merged = components(_across_components(stored(likely, "buckets"), percent, exact=True))
    labels = _relabel(labels, merged, "label").unionByName(merged.join(labels, "node", "left_anti"))

    named = signed.select("doc_id", "text_key", "n_shingles", "set_id").withColumn("label", F.col("set_id"))
    named = _relabel(named, labels, "label")
    ids = named.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    ids = ids.withColumnRenamed("label", "_label")
    named = named.join(ids, (F.col("label") == F.col("_label")) & (F.col("n_shingles") > 0), "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def _with_leaders(buckets: DataFrame, salts: int = 64) -> DataFrame:
    """Pairs (a, b) of each class with the first one of its bucket. A bucket is
    split by hash: classes meet the first of their split, and those the first of all."""
    split = F.pmod(F.xxhash64("set_id"), F.lit(salts))
    near = buckets.withColumn("leader", F.min("set_id").over(Window.partitionBy("bucket", split)))
    heads = near.where("set_id = leader").withColumn("leader", F.min("set_id").over(Window.partitionBy("bucket")))
    return near.unionByName(heads).where("set_id != leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common * 100 >= (len(a) + len(b) - common) * percent


#: Most classes of a bucket that answer, and that ask, in one group.
ANSWERING = 1024
ASKING = 8192


def _across_components(buckets: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Looks for similar classes with different labels in each bucket.

    Returns (a, b): with `exact`, labels that a pair of similar full sets connects;
    else classes whose sketches agree almost as much as those of similar sets would,
    within five standard deviations. What is connected already is not returned again,
    so a block returns fewer rows than it has.

    Classes of a bucket's most common label are not compared with each other, so all
    others ask and everyone answers. Both come in blocks of a bounded size, and every
    block that asks meets every block that answers.
    """
    counts = buckets.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    common = counts.groupBy("bucket").agg(
        F.max(F.struct("n", "label"))["label"].alias("common"), F.ceil(F.sum("n") / ANSWERING).alias("blocks"),
        F.greatest(F.lit(1), F.ceil((F.sum("n") - F.max("n")) / ASKING)).alias("asking_blocks"))
    rows = buckets.join(common, "bucket")
    data = ["set_id", "label", "sketch", "shingles"]
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    own = lambda blocks: F.pmod(F.xxhash64("set_id"), blocks)
    answers = rows.select("bucket", own("blocks").alias("block"), each("asking_blocks").alias("asking_block"), *data)
    asking = rows.where("label != common").select("bucket", each("blocks").alias("block"), own("asking_blocks").alias("asking_block"), *data)
    asking = asking.toDF(*asking.columns)  # columns of its own, as both sides come from one table
    share = percent / 100

    def compare(asking: pa.Table, answers: pa.Table) -> pa.Table:
        found, parent = [], {}

        def root(x: bytes) -> bytes:
            while x in parent:
                x = parent[x]
            return x

        if asking.num_rows and answers.num_rows:
            ids, labels = (np.array(answers[c].to_pylist(), object) for c in ("set_id", "label"))
            sketches = np.stack([np.frombuffer(x, np.uint8) for x in answers["sketch"].to_pylist()])
            least = (share - 5 * np.sqrt(share * (1 - share) / sketches.shape[1])) * sketches.shape[1]
            sets = [x.values.to_numpy() for x in answers["shingles"]]
            for set_id, label, sketch, own in zip(*(asking[c] for c in ("set_id", "label", "sketch", "shingles"))):
                label, own = label.as_py(), own.values.to_numpy()
                agree = (sketches == np.frombuffer(sketch.as_py(), np.uint8)).sum(axis=1)
                for i in np.flatnonzero((agree >= least) & (labels != label)):
                    a, b = (label, labels[i]) if exact else (set_id.as_py(), ids[i])
                    if (x := root(a)) != (y := root(b)) and (not exact or _similar(own, sets[i], percent)):
                        parent[max(x, y)] = min(x, y)
                        found.append((a, b))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    keys = ["bucket", "block", "asking_block"]
    return asking.groupBy(*keys).cogroup(answers.groupBy(*keys)).applyInArrow(compare, "a binary, b binary")


def _relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replaces the values of a column by their labels, where they have one."""
    names = labels.select(F.col("node").alias("_node"), F.col("label").alias("_new"))
    return df.join(names, F.col(column) == F.col("_node"), "left").withColumn(
        column, F.coalesce("_new", column)).drop("_node", "_new")
