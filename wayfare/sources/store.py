"""Where loaded tables live: folders of Parquet on shared storage.

Parquet has no transactions, so a set of tables is published in two steps: every
table is written to its own folder (Spark's committer marks a finished write with
``_SUCCESS``), then a ``_published`` marker is written last. Readers only trust a
store whose marker exists, so a run that stops midway never looks complete, and
a rerun resumes from the tables that did finish (every step is deterministic).

Writing a stage and reading it back also cuts the lineage, so plans do not grow
with each step or batch.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; jobs keep their state there.

    A session that runs on this machine alone may leave it unset; it then gets a new
    temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="wayfare-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on shared storage")
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root."""
    return f"{work_root(spark)}/wayfare/{name}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """A folder of Parquet tables published together."""

    MARKER = "_published"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str, schema=None) -> DataFrame:
        """Read table ``name``; with ``schema`` given, an empty partitioned table reads too."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, resume: bool = True,
              partition_by: tuple[str, ...] = (), gather: bool = True) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back.

        With ``resume``, a table that a previous attempt finished is reused.
        ``partition_by`` lays the table out in one folder per value of those
        columns, so filters on them skip whole folders. Rows are brought together by
        them first, so that a folder gets few files, and a large one several tasks. Without
        ``gather`` they are written as they lie, which suits rows that a join has just shuffled.
        """
        if not (resume and self.has(name)):
            if partition_by:
                w = (df.hint("rebalance", *partition_by) if gather else df).write.partitionBy(*partition_by)
            else:
                w = df.write
            w.mode("overwrite").parquet(self.path(name), compression="zstd")
        return self.read(name, df.schema if partition_by else None)

    @property
    def published(self) -> bool:
        return self.has(self.MARKER)

    def publish(self) -> None:
        """Mark every table of the store complete."""
        self.spark.createDataFrame([(self.root,)], "root string") \
            .coalesce(1).write.mode("overwrite").json(self.path(self.MARKER))
