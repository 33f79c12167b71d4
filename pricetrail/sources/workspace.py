"""Where jobs keep the tables they write, and file-system helpers.

Jobs write under the session's checkpoint directory (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which a cluster points at shared
storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; an error if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # named in the session's settings but not yet applied to the context
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name shared storage for jobs that write tables")


def new_folder(parent: str) -> str:
    """The name of a folder below ``parent`` that does not exist yet."""
    return f"{parent}/{uuid.uuid4().hex[:12]}"


def new_lake(spark: SparkSession, label: str = "lake") -> str:
    """A fresh, empty folder under the checkpoint directory for one job run."""
    return new_folder(f"{checkpoint_root(spark)}/pricetrail/{label}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def delete_own(spark: SparkSession, path: str, owner_root: str) -> None:
    """Deletes ``path`` recursively; only ever called on folders below a lake
    this process created in the same run (``owner_root``)."""
    if not path.startswith(owner_root.rstrip("/") + "/"):
        raise ValueError(f"refusing to delete {path}: not inside {owner_root}")
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file whole or not at all; an error when it exists already."""
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"{path} was written by someone else")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []
