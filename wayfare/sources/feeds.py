"""Reading the raw travel feeds.

Each feed is one Parquet table. It is read with its declared schema (never
inferred), so a column missing from a file reads as NULL and a wrong type fails
fast. A message is one distinct ``seq``: redelivered copies share it and carry
identical values, so they collapse to one row.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.schema import FEEDS, FeedSpec


def feed_path(data_dir: str, feed: str) -> str:
    return f"{data_dir.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    """All rows of one raw feed, copies included."""
    return spark.read.schema(spec.raw_schema).parquet(feed_path(data_dir, spec.feed))


def feeds_version(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of the feeds is added, removed or written again.

    Only the listing is read: each file's path, size and time.
    """
    paths = [feed_path(data_dir, spec.feed) for spec in FEEDS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    n, digest = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{n}-{digest}"


def distinct_messages(rows: DataFrame, beside: str | None = None, *more: str) -> DataFrame:
    """One row per ``seq`` (and per value of the columns ``more``, where feeds are mixed).

    Copies of a message are identical, so any copy stands for it. The
    de-duplication aggregates map-side before the shuffle, so a message
    delivered many times costs no more than once after the first stage.

    ``beside`` names the column that the rows are joined by next. Copies agree in it, so
    rows are laid out by it and one shuffle serves both the de-duplication and the join.
    """
    if beside is None:
        return rows.dropDuplicates(["seq", *more])
    return rows.repartition(beside).dropDuplicates([beside, "seq", *more])


@dataclass(frozen=True)
class Feeds:
    """The eight raw feeds of one batch, as rows (copies not yet removed)."""

    tier_plans: DataFrame
    providers: DataFrame
    travellers: DataFrame
    trips: DataFrame
    bookings: DataFrame
    activity_details: DataFrame
    hotel_details: DataFrame
    transport_details: DataFrame

    def get(self, feed: str) -> DataFrame:
        return getattr(self, feed)

    def where(self, condition: Column) -> "Feeds":
        """The same feeds restricted to the rows meeting ``condition`` (usually on seq)."""
        return replace(self, **{f.name: getattr(self, f.name).where(condition) for f in fields(self)})

    def only(self, *names: str) -> "Feeds":
        """The same feeds, with every feed not named emptied."""
        return replace(self, **{f.name: (getattr(self, f.name) if f.name in names
                                         else getattr(self, f.name).limit(0))
                                for f in fields(self)})


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(**{spec.feed: read_feed(spark, data_dir, spec) for spec in FEEDS})


def empty_feeds(spark: SparkSession) -> Feeds:
    return Feeds(**{spec.feed: spark.createDataFrame([], spec.raw_schema) for spec in FEEDS})
