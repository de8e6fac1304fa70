"""Where intermediate tables are landed.

Long chains (parse -> clean -> many results) are cut by writing the
intermediate table as Parquet and reading it back.  The folder is the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir`` (or the one set
with ``SparkContext.setCheckpointDir``), so a lost executor never loses a
landed table and every later result reads columnar files instead of
recomputing the lineage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when no shared folder is known for landing intermediate tables."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Only a single-machine (``local``) session without a configured folder
    gets a fresh private one, because there every task sees the same disk; a
    cluster session without ``spark.checkpoint.dir`` is an error.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise WorkspaceNotConfigured(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmgrid-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one landed table; never reused, so runs cannot collide."""
    base = (root or shared_folder(spark)).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


#: Spark then deletes the shuffle files of a query when it ends, not whenever the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return the re-read table; the shuffles behind it are not kept."""
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode(mode).option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def land(df: DataFrame, name: str, root: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the re-read table."""
    return _write(df, new_location(df.sparkSession, name, root), mode)


@contextmanager
def staged(df: DataFrame, name: str, root: str | None = None) -> Iterator[DataFrame]:
    """A landed copy of ``df`` for the length of a ``with`` block, deleted when the block succeeds.

    When the block fails the copy stays, so rows that were being moved are not lost.
    """
    spark = df.sparkSession
    path = new_location(spark, name, root)
    yield _write(df, path)
    copy = spark._jvm.org.apache.hadoop.fs.Path(path)
    copy.getFileSystem(spark._jsc.hadoopConfiguration()).delete(copy, True)


def folder_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and time of the last change of a landed table, asked of its file system without reading it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    content = files.getContentSummary(place)
    return content.getLength(), content.getFileCount(), files.getFileStatus(place).getModificationTime()
