"""A content-addressed manifest of a table: one digest names all of its rows.

Every row's digest is a leaf. Within a branch (for example a language) runs of
leaves are hashed into parents, level by level, until one digest is left; the
branches' digests are hashed into the root in the same way. The manifest stores a
record for every parent: its digest and its children's.

A row is proven by the digests beside its path. Requests descend from the root:
the record of the current digest names the children, the next digit of the row's
rank selects one, and the others join the path, which is reversed at the end.
Requests below the same parent descend as one until they part.

Levels shrink by the run length, so each is one small job after the first. Rows are
ranked by counting sorted parts; neither a branch nor a run of equal rows, however
large, is gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.tables import stored, with_place

#: Children of a parent.
RUN = 8


def digest_of(*columns: str | Column) -> Column:
    """Lowercase hex SHA-256 of a row: each value as `-` if null, else its number of
    UTF-8 bytes, a colon and the value as text."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest_of_run(digests: Column) -> Column:
    """The parent's digest of a run of digests."""
    return F.sha2(F.array_join(digests, ""), 256)


def ranked(rows: DataFrame, branch: str, *order: str) -> DataFrame:
    """Stores the rows with `nth`, their place from 0 within the branch.

    Rows are sorted by range over all tasks. As each part numbers its rows without
    gaps, a row's place is its distance from the branch's first row in the part,
    plus the branch's rows in earlier parts.
    """
    table = stored(with_place(rows.repartitionByRange(branch, *order).sortWithinPartitions(branch, *order)), "ranked")
    parts = table.groupBy(branch, "part").agg(F.count(F.lit(1)).alias("_rows"), F.min("row").alias("_first"))
    earlier = Window.partitionBy(branch).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")
    return table.join(parts.select(branch, "part", shift.alias("_shift")), [branch, "part"]).withColumn(
        "nth", F.col("row") + F.col("_shift")).drop("part", "row", "_shift")


@dataclass
class Tree:
    """Digests of one or more branches. `levels` holds the records of each level's
    parents (branch, nth, digest, children), the lowest first; `tops` each branch's
    last digest and its height."""

    levels: list[DataFrame]
    tops: DataFrame

    @classmethod
    def build(cls, nodes: DataFrame) -> "Tree":
        """Hashes `nodes` (branch, nth, digest) until one digest is left per branch."""
        levels, tops = [], []
        while True:
            runs = nodes.groupBy("branch", F.floor(F.col("nth") / RUN).alias("nth")).agg(
                F.sort_array(F.collect_list(F.struct("nth", "digest")))["digest"].alias("children"))
            made = stored(runs.withColumn("digest", digest_of_run(F.col("children"))), "manifest")
            alone = (F.col("nth") == 0) & (F.size("children") == 1)  # the branch was down to one digest already
            tops.append(made.where(alone).select("branch", F.col("children")[0].alias("digest"), F.lit(len(levels)).alias("height")))
            nodes = made.where(~alone)
            if nodes.isEmpty():
                return cls(levels, stored(reduce(DataFrame.union, tops), "tops"))
            levels.append(nodes)

    def descend(self, starts: DataFrame, requests: DataFrame) -> DataFrame:
        """Follows requests (branch, nth, other columns) down from `starts` (branch,
        digest, height, path). Adds `digest`, which the path led to, `top`, where it
        started, and `path`, the digests passed by, from the top down."""
        wanted = [requests]
        for _ in self.levels[1:]:
            above = wanted[-1].select("branch", F.floor(F.col("nth") / RUN).alias("nth")).distinct()
            wanted.append(stored(above, "requests"))
        at = lambda level: starts.where(F.col("height") == level).select(
            "branch", F.lit(0).cast("long").alias("parent"), "digest", F.col("digest").alias("top"), "path")
        digit = (F.col("nth") % RUN).cast("int")
        beside = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
                          F.array_join(F.slice("children", digit + 2, F.lit(RUN)), "").alias("right"))
        arrived = requests.join(at(0).drop("parent"), "branch")
        below = None
        for level in range(len(self.levels), 0, -1):
            here = at(level) if below is None else at(level).union(below.select("branch", F.col("nth").alias("parent"), "digest", "top", "path"))
            records = self.levels[level - 1].select("digest", "children").dropDuplicates(["digest"])
            parents = here.join(records, "digest").drop("digest")
            below = wanted[level - 1].withColumn("parent", F.floor(F.col("nth") / RUN)).join(parents, ["branch", "parent"]).select(
                *wanted[level - 1].columns, F.get("children", digit).alias("digest"), "top", F.concat("path", F.array(beside)).alias("path"))
            below = stored(below, "paths") if level > 1 else below  # a plan of all levels would fill the driver
        return arrived if below is None else arrived.unionByName(below)


@dataclass
class Manifest:
    """`rows` (branch, nth, digest and the row's columns in `values`), the tree of every
    branch, the tree of the branches' digests, their places in it, and the root."""

    rows: DataFrame
    branches: Tree
    places: DataFrame
    top: Tree
    root: str | None


def build_manifest(rows: DataFrame, branch: str, order: str, leaf: str = "leaf") -> Manifest:
    """The manifest of rows that have a digest in column `leaf` (see `digest_of`).

    Branches are the values of `branch`, null first, then by their UTF-8 bytes; their
    rows ascend by `order`, null first, and then by digest, so that repeated rows are
    a leaf each and any order of the input gives the same root. No rows: no root.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(branch).cast("string")), F.lit(""))  # null, as '', sorts first
    leaves = stored(rows.select(name.alias("branch"), F.col(order).alias("_order"), F.col(leaf).alias("digest"),
                                F.struct(*rows.columns).alias("values")), "leaves")  # sorting by range reads its input twice
    leaves = ranked(leaves, "branch", "_order", "digest").drop("_order")
    branches = Tree.build(leaves.select("branch", "nth", "digest"))
    places = ranked(branches.tops.select(F.lit("/").alias("root"), F.struct("branch", "height").alias("below"), "digest"), "root", "below")
    places = places.withColumnRenamed("root", "branch")
    top = Tree.build(places.select("branch", "nth", "digest"))
    root = top.tops.first()
    return Manifest(leaves, branches, places, top, root and root["digest"])


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The proof of every requested row (branch, nth), by default of all rows.

    Returns the row's own columns with subroot, its branch's digest, and proof: for
    each level from the leaf to the root the digests left and right of the path, as
    text without gaps. Both are empty where a run has one digest. Requests of rows
    that don't exist give nothing.
    """
    rows = manifest.rows.drop("digest")
    if requests is not None:
        rows = rows.join(requests.select("branch", "nth").distinct(), ["branch", "nth"], "left_semi")
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    tops = manifest.top.descend(manifest.top.tops.withColumn("path", no_path), manifest.places.select("branch", "nth", "below"))
    found = manifest.branches.descend(tops.select("below.branch", "digest", "below.height", "path"), rows)
    return found.select("values.*", F.col("top").alias("subroot"), F.reverse("path").alias("proof"))


def fold(leaf: str | Column, proof: str = "proof") -> Column:
    """The root that a leaf's digest and a proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    """Digest of all digests of a proof, from the leaf's level up, left to right."""
    return digest_of_run(F.transform(proof, lambda step: F.concat(step["left"], step["right"])))


def verify_rows(rows: DataFrame, branch: str, order: str, leaf: str = "leaf", claimed: str = "claimed") -> DataFrame:
    """Checks digests claimed for rows against the manifest of the rows' true digests.

    Returns the rows' columns with subroot, root, proof_sha256, folded_root (from the
    claimed digest and the row's proof) and verified, whether that is the root.
    """
    manifest = build_manifest(rows, branch, order, leaf)
    proven = prove(manifest).withColumn("root", F.lit(manifest.root).cast("string")).withColumn("folded_root", fold(claimed))
    return proven.withColumn("proof_sha256", proof_digest()).withColumn("verified", F.col("folded_root") == F.col("root")).drop("proof")
