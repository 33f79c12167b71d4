"""Reading the input tables and keeping versioned gold tables on Parquet.

A gold table (state, registry, report) is a folder of versions ``v=<n>``;
each run writes a complete new version and readers take the newest one whose
write committed (it has ``_SUCCESS``). A failed write therefore leaves the
previous version current, and nothing is overwritten in place, which matters
because overwriting a path the same plan reads destroys the input first.
One writer per table is assumed. Tables that must change together take their
current version from a publication instead (see ``pricetrail.plans.pipeline.Lake``).

Keyed tables can be bucketed by their key. Each version is then registered in
the session catalog as a bucketed Parquet table over its folder (again in a
later session, from the folder alone), so a join on the key reads the table
already hash-partitioned: merging a batch into the state shuffles only the
batch, and the state, however large, never moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetrail.sources import workspace


# Version folders written by this process: the only ones it may remove.
_written: set[str] = set()


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class VersionedTable:
    """A table whose every write is a new committed version, optionally
    bucketed by a key column into ``buckets`` buckets."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, bucket_key: str | None = None,
                 buckets: int | None = None, published: Callable[[], int | None] | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.published = published
        self.bucket_key = bucket_key
        self.buckets = self._stored_buckets() or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _table_name(self, v: int) -> str:
        tag = hashlib.sha1(self.path.encode()).hexdigest()[:12]
        return f"pricetrail_{tag}_v{v:08d}"

    def _register(self, v: int) -> str:
        """Registers a bucketed version in the session catalog (idempotent)."""
        name = self._table_name(v)
        if not self.spark.catalog.tableExists(name):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                f"CLUSTERED BY (`{self.bucket_key}`) SORTED BY (`{self.bucket_key}`) INTO {self.buckets} BUCKETS "
                f"LOCATION '{self._dir(v)}'"
            )
        return name

    def _stored_buckets(self) -> int | None:
        """The table's bucket count, fixed at its first write and kept as a
        marker folder name beside the versions."""
        for name in workspace.list_dirs(self.spark, self.path):
            if name.startswith("_buckets=") and name[len("_buckets="):].isdigit():
                return int(name[len("_buckets="):])
        return None

    def _versions(self) -> list[int]:
        out = []
        for name in workspace.list_dirs(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                out.append(int(name[2:]))
        return sorted(out)

    def committed_versions(self) -> list[int]:
        return [v for v in self._versions() if workspace.exists(self.spark, f"{self._dir(v)}/_SUCCESS")]

    def _dir(self, v: int) -> str:
        return f"{self.path}/v={v:08d}"

    def current_version(self) -> int | None:
        if self.published:
            return self.published()
        vs = self.committed_versions()
        return vs[-1] if vs else None

    def ensure(self) -> "VersionedTable":
        """Creates an empty first version unless a committed one exists."""
        if self.current_version() is None:
            self.write(self.spark.createDataFrame([], self.schema))
        return self

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"table {self.path} has no committed version")
        if self.bucket_key:
            return self.spark.table(self._register(v)).select(*self.schema.fieldNames())
        return self.spark.read.schema(self.schema).parquet(self._dir(v))

    def write(self, df: DataFrame) -> int:
        """Writes ``df`` as the next version and returns its number. The new
        version becomes current only when the write commits."""
        existing = self._versions()
        v = (existing[-1] + 1) if existing else 0
        if self.bucket_key:
            if self._stored_buckets() is None:
                workspace.make_dir(self.spark, f"{self.path}/_buckets={self.buckets}")
            if not existing:  # later versions come from a join on the key, one task per bucket
                df = df.repartition(self.buckets, self.bucket_key)
            (
                df.select(*self.schema.fieldNames()).write.mode("errorifexists").format("parquet")
                .bucketBy(self.buckets, self.bucket_key).sortBy(self.bucket_key)
                .option("path", self._dir(v)).saveAsTable(self._table_name(v))
            )
        else:
            df.write.mode("errorifexists").parquet(self._dir(v))
        _written.add(self._dir(v))
        return v

    def drop_version(self, v: int) -> bool:
        """Removes a version's catalog entry, and its files if this process wrote
        them. Files of earlier processes stay; False tells that they do."""
        if self.bucket_key:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._table_name(v)}")
        if self._dir(v) in _written:
            workspace.delete_own(self.spark, self._dir(v), self.path)
            _written.discard(self._dir(v))
        return not workspace.exists(self.spark, self._dir(v))
