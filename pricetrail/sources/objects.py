"""Snapshot discovery from an object-store listing of the lake.

The listing is a table of keys (``object_key, size_bytes, last_modified``), so
discovering snapshots is a scan of names: no data file is opened.
A snapshot folder is ``<layer>/<source>/<source>_<yyyy-MM-dd_HH-mm-ss>/...``;
anything else (``_tmp`` suffixes, impossible dates, a missing source prefix,
files directly in a source folder) is skipped by pattern, never by position
alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import snapshot_name, snapshot_time


def list_snapshots(objects: DataFrame) -> DataFrame:
    """One row per valid (layer, source, snapshot_at) with its object count
    and total bytes. Source names keep their case."""
    parts = F.split(F.col("object_key"), "/")
    layer, source, folder = parts[0], parts[1], parts[2]
    prefix_len = F.length(source) + F.lit(1)
    stamp = F.substring(folder, prefix_len + 1, 10_000)
    ok_prefix = F.substring(folder, F.lit(1), prefix_len) == F.concat(source, F.lit("_"))
    keyed = objects.select(
        layer.alias("layer"), source.alias("source"),
        F.when((F.size(parts) >= 4) & ok_prefix, snapshot_time(stamp)).alias("snapshot_at"),
        "size_bytes",
    ).where(F.col("snapshot_at").isNotNull())
    return keyed.groupBy("layer", "source", "snapshot_at").agg(
        F.count(F.lit(1)).alias("object_count"), F.sum("size_bytes").alias("total_bytes")
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Newest valid snapshot per (layer, source), with its folder stamp."""
    latest = snapshots.groupBy("layer", "source").agg(F.max("snapshot_at").alias("snapshot_at"))
    return latest.withColumn("snapshot", snapshot_name("snapshot_at"))


def require_sources(latest: DataFrame, layer: str, sources: list[str]) -> DataFrame:
    """The newest snapshots of the requested sources in one layer; an error
    when any of them has no valid snapshot."""
    found = latest.where((F.col("layer") == layer) & F.col("source").isin(sources))
    have = {r["source"] for r in found.select("source").collect()}
    missing = sorted(set(sources) - have)
    if missing:
        raise LookupError(f"no valid {layer} snapshot for source(s): {', '.join(missing)}")
    return found


def list_sources(snapshots: DataFrame) -> DataFrame:
    """Distinct (layer, source) with at least one valid snapshot."""
    return snapshots.select("layer", "source").distinct()
