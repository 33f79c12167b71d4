"""Runs and snapshots: which rows make up a run's batch, and which snapshot of
each source is its newest.

A "run" is one ``snapshot_at``; all sources searched in a run share it. Sources
miss runs now and then, so each source has its own newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Total order that picks one row per listing in a batch: the greatest wins.
# Rows tied on all four are identical copies.
BATCH_ORDER = ("observed_at", "fingerprint", "url", "source")


def reduce_greatest(df: DataFrame, keys: list[str], order: tuple[str, ...] | list[str] = BATCH_ORDER,
                    least: bool = False) -> DataFrame:
    """One row per ``keys``: the greatest (or least) by ``order``, whole row kept.

    Expressed as max/min of a struct whose leading fields are the ordering
    columns, so the aggregate combines map-side: a listing that holds a large
    share of the rows is reduced within each input partition before the
    shuffle instead of landing whole in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    agg = F.min(packed) if least else F.max(packed)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(
        *[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in order if c not in keys],
        *[F.col(f"_row.{c}").alias(c) for c in rest],
    ).select(*df.columns)


# Tie-break after the batch order, so that every query picks the same row even
# when copies that should be identical are not: then title, then price.
_TIE_BREAK = ("title", "price")


def run_batches(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per run, one silver row per listing id: the greatest by
    (observed_at, fingerprint, url, source). Ids compare exactly.

    ``columns`` narrows the carried row to what the caller needs (besides the
    keys, the ordering columns and the tie-break), so the scan reads fewer
    columns and the shuffle moves narrower rows."""
    if columns is not None:
        keep = {"snapshot_at", "listing_id", *BATCH_ORDER, *_TIE_BREAK, *columns}
        silver = silver.select(*[c for c in silver.columns if c in keep])
    return reduce_greatest(silver, ["snapshot_at", "listing_id"], (*BATCH_ORDER, *_TIE_BREAK))


def merge_batch(silver: DataFrame) -> DataFrame:
    """One row per listing id over all given silver rows, whatever their run."""
    return reduce_greatest(silver, ["listing_id"], (*BATCH_ORDER, *_TIE_BREAK))


def source_snapshots(raw: DataFrame) -> DataFrame:
    """Distinct (source, snapshot_at) pairs with ``recency`` 1 for each source's
    newest snapshot, 2 for the one before, and so on.

    The distinct pairs number sources x runs, so the window over them is small
    whatever the row count.
    """
    pairs = raw.select("source", "snapshot_at").distinct()
    w = Window.partitionBy("source").orderBy(F.col("snapshot_at").desc())
    return pairs.withColumn("recency", F.row_number().over(w))


def latest_per_source(raw: DataFrame) -> DataFrame:
    """(source, snapshot_at) of each source's newest snapshot."""
    return raw.groupBy("source").agg(F.max("snapshot_at").alias("snapshot_at"))


def newest_snapshots(raw: DataFrame) -> DataFrame:
    """All rows of each source's own newest snapshot, unchanged, repeats kept.

    The per-source maximum is a map-side-combined aggregate of one row per
    source; joining it back is a left-semi join on (source, snapshot_at),
    which adaptive execution turns into a broadcast once it has measured the
    aggregate, and keeps as a sort-merge join otherwise.
    """
    return raw.join(latest_per_source(raw), ["source", "snapshot_at"], "left_semi").select(*raw.columns)


def newest_snapshot_pairs(raw: DataFrame) -> list[tuple[str, int]]:
    """Collects (source, snapshot_at in epoch microseconds) of each source's
    newest snapshot: one small row per source, never data rows."""
    rows = latest_per_source(raw).select("source", F.unix_micros("snapshot_at").alias("us")).collect()
    return [(r["source"], r["us"]) for r in rows]


def pairs_frame(spark, pairs: list[tuple[str, int]]) -> DataFrame:
    """The collected (source, snapshot_at) pairs as a small DataFrame."""
    df = spark.createDataFrame(pairs, "source string, us bigint")
    return df.select("source", F.timestamp_micros("us").alias("snapshot_at"))


def snapshot_filter(pairs: list[tuple[str, int]]) -> Column:
    """A literal predicate selecting the given (source, snapshot_at) pairs.

    The literals fold to constants, so the predicate reaches the scan: the
    ``snapshot_at IN (...)`` part becomes a Parquet filter that skips row
    groups by their statistics.
    """
    if not pairs:
        return F.lit(False)
    ts = {us: F.timestamp_micros(F.lit(us)) for us in {p[1] for p in pairs}}
    wanted = [F.struct(F.lit(source).alias("source"), ts[us].alias("snapshot_at")) for source, us in pairs]
    return F.col("snapshot_at").isin(list(ts.values())) & F.struct("source", "snapshot_at").isin(wanted)


def select_newest(raw: DataFrame, pairs: list[tuple[str, int]] | None = None) -> DataFrame:
    """Rows of each source's newest snapshot, with the choice pushed to the
    scan. The per-source maxima (one small row per source) are collected and
    become one literal predicate. ``pairs`` passes maxima collected already."""
    return raw.where(snapshot_filter(newest_snapshot_pairs(raw) if pairs is None else pairs))


def previous_and_newest(raw: DataFrame) -> DataFrame:
    """Per source: ``newest_snapshot_at`` and ``previous_snapshot_at`` (NULL for
    a source with a single snapshot)."""
    ranked = source_snapshots(raw).where(F.col("recency") <= 2)
    return ranked.groupBy("source").agg(
        F.max(F.when(F.col("recency") == 1, F.col("snapshot_at"))).alias("newest_snapshot_at"),
        F.max(F.when(F.col("recency") == 2, F.col("snapshot_at"))).alias("previous_snapshot_at"),
    )


def retained(df: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Rows of recent snapshots (at or after ``as_of - days``) plus, always,
    each source's newest snapshot; rows unchanged, repeats kept.

    The per-source newest comes from a one-row-per-source aggregate joined
    back on (source, snapshot_at)."""
    recent = df.where(F.col("snapshot_at") >= as_of - F.make_interval(days=F.lit(days)))
    newest = df.join(latest_per_source(df), ["source", "snapshot_at"], "left_semi").where(
        F.col("snapshot_at") < as_of - F.make_interval(days=F.lit(days))
    )
    return recent.unionByName(newest)
