"""Structured Streaming plumbing shared by the travel stream jobs.

Raw feeds are read as file streams with their declared schemas. Each
micro-batch is handed to ``foreachBatch``, whose output is keyed by the batch
id: a batch writes its own folder and then a commit marker, and readers only
see committed batches. Spark's checkpoint replays an unfinished batch with the
same id and the same data after a restart, so a replay rewrites the same folder
and changes nothing. No watermark is used: the travel rules accept a message
however late it arrives.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.schema import FeedSpec
from wayfare.sources.feeds import feed_path
from wayfare.sources.store import path_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def feed_stream(spark: SparkSession, data_dir: str, spec: FeedSpec,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a stream of rows.

    ``<data_dir>/<feed>.parquet`` may be one file (new files of that name are
    picked up) or a folder of part files (each new part is picked up).
    """
    path = feed_path(data_dir, spec.feed)
    reader = spark.readStream.schema(spec.raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{spec.feed}.parquet").parquet(data_dir)


def envelope(rows: DataFrame, feed: str) -> DataFrame:
    """Rows of one feed as (feed, seq, payload) so several feeds can share one stream."""
    return rows.select(F.lit(feed).alias("feed"), "seq",
                       F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("payload"))


def open_envelopes(batch: DataFrame, spec: FeedSpec) -> DataFrame:
    """The rows of one feed back from a micro-batch of envelopes."""
    return batch.where(F.col("feed") == spec.feed) \
        .select(F.from_json("payload", spec.raw_schema).alias("m")).select("m.*")


class BatchLog:
    """Append-only tables written one micro-batch at a time, with commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:010d}"

    def committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self._marker(batch_id)}/_SUCCESS")

    def append(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1) \
            .write.mode("overwrite").json(self._marker(batch_id))

    def committed_ids(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        ids = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                ids.append(int(name))
        return sorted(ids)

    def read(self, name: str, schema) -> DataFrame:
        """Rows of every committed micro-batch; micro-batches finish in order."""
        ids = self.committed_ids()
        path = f"{self.root}/{name}"
        if not ids or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path).where(F.col("batch_id") <= ids[-1]).drop("batch_id")

    def read_batch(self, name: str, batch_id: int) -> DataFrame:
        """The rows one micro-batch appended, committed or not."""
        return self.spark.read.parquet(f"{self.root}/{name}/batch_id={batch_id}")


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything the sources hold now, in micro-batches, then stop."""
    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    w.start().awaitTermination()
