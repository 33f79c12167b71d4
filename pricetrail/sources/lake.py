"""The layered lake on plain Parquet: raw and silver snapshots partitioned by
source and snapshot, bronze partitioned by source.

Writes use dynamic partition overwrite, so a batch replaces exactly the
(source[, snapshot]) folders it contains and leaves every other one alone;
writing the same batch twice gives its rows once. ``snapshot`` is the
path-safe UTC stamp ``yyyy-MM-dd_HH-mm-ss`` of ``snapshot_at``.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricetrail.functions.text import snapshot_name, snapshot_time
from pricetrail.schemas import RAW_SCHEMA
from pricetrail.sources import workspace

# Rows per output file; keeps files a reasonable size whatever the partition.
MAX_RECORDS_PER_FILE = 1_000_000


def _writer(df: DataFrame, partition_cols: list[str]):
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_cols)
    )


def with_snapshot(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot", snapshot_name("snapshot_at"))


def write_snapshots(df: DataFrame, root: str, sort_key: str | None = None, rebalance: bool = True) -> None:
    """Writes one folder per (source, snapshot); other snapshots stay.

    Rows are rebalanced by (source, snapshot) with adaptive execution, which
    splits a large source's partition across tasks and merges small ones,
    instead of one task per source. With ``sort_key`` the rows are sorted by it
    inside ordinary files (the layout silver uses for listing ids).

    Rows just read from files that hold one snapshot each need no shuffle: a task
    writes no more files than it reads. Such callers pass ``rebalance=False``.
    """
    out = with_snapshot(df)
    if rebalance:
        out = out.hint("rebalance", "source", "snapshot")
    if sort_key:
        out = out.sortWithinPartitions("source", "snapshot", sort_key)
    _writer(out, ["source", "snapshot"]).parquet(root)


def to_raw(records: DataFrame) -> DataFrame:
    """Conforms records to the raw layout: every raw column as nullable text
    (snapshot_at stays a timestamp); a field the records lack is NULL."""
    have = set(records.columns)
    return records.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in RAW_SCHEMA.fields
    ])


def read_snapshot(spark: SparkSession, root: str, schema: StructType, source: str | None = None,
                  snapshot: str | None = None) -> DataFrame:
    """Reads one snapshot per source: the given ``snapshot`` stamp, or by
    default each source's own newest folder. Only those folders are read; the
    choice comes from the folder listing, not from the data. An error when a
    requested source has no snapshot."""
    folders = snapshot_folders(spark, root)
    if source is not None:
        folders = [f for f in folders if f[0] == source]
    if snapshot is not None:
        chosen = [f for f in folders if f[1] == snapshot]
    else:
        newest: dict[str, str] = {}
        for src, snap in folders:
            if snapshot_time_of(snap) is not None and (src not in newest or snap > newest[src]):
                newest[src] = snap
        chosen = sorted(newest.items())
    if not chosen:
        raise FileNotFoundError(f"no snapshot under {root} for source={source!r} snapshot={snapshot!r}")
    return read_snapshot_folders(spark, root, schema, chosen)


def read_snapshot_folders(spark: SparkSession, root: str, schema: StructType,
                          folders: list[tuple[str, str]]) -> DataFrame:
    """Reads exactly the given (source, snapshot) folders of a lake; a folder
    that holds no rows (an empty snapshot writes none) reads as nothing."""
    if not folders or not workspace.exists(spark, root):
        return spark.createDataFrame([], _with_partitions(schema))
    wanted = [F.struct(F.lit(src).alias("source"), F.lit(snap).alias("snapshot")) for src, snap in folders]
    return read_snapshots(spark, root, schema).where(
        F.col("source").isin([src for src, _ in folders]) & F.struct("source", "snapshot").isin(wanted))


def snapshot_time_of(stamp: str) -> dt.datetime | None:
    """The stamp's time when it is a valid ``yyyy-MM-dd_HH-mm-ss``, else None."""
    try:
        return dt.datetime.strptime(stamp, "%Y-%m-%d_%H-%M-%S")
    except ValueError:
        return None


def _with_partitions(schema: StructType) -> StructType:
    return StructType(
        [f for f in schema.fields if f.name != "source"]
        + [StructField("source", StringType()), StructField("snapshot", StringType())]
    )


def read_snapshots_at(spark: SparkSession, root: str, schema: StructType, paths: list[str]) -> DataFrame:
    return spark.read.schema(_with_partitions(schema)).option("basePath", root).parquet(*paths)


def read_snapshots(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Reads a snapshot lake; ``source`` and ``snapshot`` come from the folders.
    Filters on them prune folders."""
    return read_snapshots_at(spark, root, schema, [root])


def overwrite_sources(df: DataFrame, root: str) -> None:
    """Replaces the bronze rows of the sources in ``df`` only."""
    _writer(df.hint("rebalance", "source"), ["source"]).parquet(root)


def read_sources(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    full = StructType([f for f in schema.fields if f.name != "source"] + [StructField("source", StringType())])
    return spark.read.schema(full).option("basePath", root).parquet(root)


def compact(spark: SparkSession, root: str, out: str, schema: StructType, sort_key: str = "listing_id") -> DataFrame:
    """Rewrites a snapshot lake as few files per (source, snapshot), rows
    unchanged, sorted by ``sort_key`` inside files; returns the rewritten rows.

    The rewrite goes to a new root (never over the one being read)."""
    df = read_snapshots(spark, root, schema)
    write_snapshots(df.drop("snapshot"), out, sort_key)
    return read_snapshots(spark, out, schema)


def append_evolving(df: DataFrame, root: str) -> None:
    """Appends a batch that may carry added columns."""
    df.write.mode("append").parquet(root)


def read_evolving(spark: SparkSession, root: str) -> DataFrame:
    """Reads all batches with their schemas merged; older rows read NULL in
    columns added later."""
    return spark.read.option("mergeSchema", "true").parquet(root)


def snapshot_paths(spark: SparkSession, root: str) -> dict[tuple[str, str], str]:
    """Path of each (source, snapshot) of a snapshot lake, from the listing only.
    Characters that folder names escape are restored in the source."""
    out = {}
    for s in workspace.list_dirs(spark, root):
        if not s.startswith("source="):
            continue
        for t in workspace.list_dirs(spark, f"{root}/{s}"):
            if t.startswith("snapshot="):
                out[unquote(s[len("source="):]), t[len("snapshot="):]] = f"{root}/{s}/{t}"
    return out


def snapshot_folders(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(source, snapshot) folder pairs of a snapshot lake."""
    return list(snapshot_paths(spark, root))


def replace_snapshots(df: DataFrame, root: str, pairs: list[tuple[str, str]], sort_key: str | None = None) -> None:
    """Writes snapshots in place of the given (source, snapshot) ``pairs``.

    A pair that has no rows any more gets an empty file: a partitioned write
    alone would leave its old rows in place."""
    spark = df.sparkSession
    stored = snapshot_paths(spark, root)
    before = {p: stored[p] for p in pairs if p in stored}
    filled = {tuple(r) for r in with_snapshot(df).select("source", "snapshot").distinct().collect()} if before else set()
    write_snapshots(df, root, sort_key)
    for pair, path in before.items():
        if pair not in filled:
            spark.createDataFrame([], df.drop("source").schema).write.mode("overwrite").parquet(path)


def snapshots_in(spark: SparkSession, root: str) -> DataFrame:
    """Valid snapshot folders of a live lake as (source, snapshot, snapshot_at),
    from the folder listing alone; folders whose stamp is not a valid
    ``yyyy-MM-dd_HH-mm-ss`` are skipped."""
    pairs = snapshot_folders(spark, root)
    df = spark.createDataFrame(pairs, "source string, snapshot string")
    return df.withColumn("snapshot_at", snapshot_time("snapshot")).where(F.col("snapshot_at").isNotNull())


def drop_snapshot_folders(spark: SparkSession, root: str, pairs: list[tuple[str, str]], owner_root: str) -> None:
    """Removes (source, snapshot) folders from a lake this run created."""
    paths = snapshot_paths(spark, root)
    for pair in pairs:
        workspace.delete_own(spark, paths[pair], owner_root)
