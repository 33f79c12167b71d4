"""Moving in from an older lake whose snapshots lie in dated folders with Spanish
column names: ``raw/<source>/<source>_<yyyy-MM-dd_HH-mm-ss>/*.parquet``."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricetrail.functions.text import snapshot_time
from pricetrail.operators import clean
from pricetrail.plans.pipeline import Lake
from pricetrail.plans.recovery import rebuild_gold
from pricetrail.schemas import BRONZE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, REGISTRY_SCHEMA
from pricetrail.sources import lake as L
from pricetrail.sources import workspace

#: The older lake's column names and ours.
COLUMNS = {
    "id": "listing_id",
    "link": "url",
    "titulo": "title",
    "envio": "shipping",
    "condicion": "condition",
    "precio": "price",
    "memoria": "storage",
    "marca": "brand",
    "franquicia": "product_line",
    "modelo": "model",
    "ram": "ram",
    "fingerprint": "fingerprint",
    "ultima_modificacion": "observed_at",
}


def dated_folders(spark: SparkSession, root: str) -> list[str]:
    """Paths of the valid raw snapshots of an older lake. Folders with another prefix
    than their source, an impossible date or more text after it are skipped."""
    found = []
    for source in workspace.list_dirs(spark, f"{root}/raw"):
        for folder in workspace.list_dirs(spark, f"{root}/raw/{source}"):
            if folder.startswith(f"{source}_") and L.snapshot_time_of(folder[len(source) + 1:]):
                found.append(f"{root}/raw/{source}/{folder}")
    return found


def read_dated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All rows of an older lake's valid raw snapshots, in our columns. Source and time
    come from the folder's name, where characters may be escaped as in a url."""
    folders = dated_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no raw snapshot under {root}")
    stored = spark.read.schema(StructType([StructField(c, StringType()) for c in COLUMNS])).parquet(*folders)
    unescaped = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))  # a plus is no space here
    folder = F.element_at(F.split(unescaped(F.col("_metadata.file_path")), "/"), -2)
    rows = stored.select(*[F.col(old).alias(new) for old, new in COLUMNS.items()], folder.alias("_folder"))
    stamp_length = len("yyyy-MM-dd_HH-mm-ss")
    source = F.substring("_folder", F.lit(1), F.length("_folder") - stamp_length - 1)
    return rows.withColumn("source", unescaped(source)).withColumn("snapshot_at", snapshot_time(F.right("_folder", F.lit(stamp_length)))).select(*RAW_COLUMNS)


def import_lake(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    """Imports every raw snapshot of the older lake at ``root`` and rebuilds state,
    registry and report from all raw snapshots that the new lake then holds.

    The older lake is only read. Its files hold one snapshot each, so raw and silver
    snapshots are written without a shuffle. Importing again replaces the same snapshots, so it adds
    nothing. Returns the imported rows as stored.
    """
    L.write_snapshots(read_dated_snapshots(spark, root), lake.raw, rebalance=False)
    stored = L.read_snapshots(spark, lake.raw, RAW_SCHEMA)
    L.write_snapshots(clean.to_silver(stored), lake.silver, sort_key="listing_id", rebalance=False)
    silver = L.read_snapshots(spark, lake.silver, BRONZE_SCHEMA).drop("snapshot")
    rebuild_gold(spark, silver, None, spark.createDataFrame([], REGISTRY_SCHEMA), lake)
    imported = [tuple(unquote(path.rsplit("/", 1)[-1]).rsplit("_", 2)) for path in dated_folders(spark, root)]
    return L.read_snapshot_folders(spark, lake.raw, RAW_SCHEMA, [(source, f"{day}_{time}") for source, day, time in imported]).select(*RAW_COLUMNS)
