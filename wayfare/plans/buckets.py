"""Bookings and their details laid out by booking, so that they join where they lie.

Both sides of a join on ``booking_id`` are stored in the same number of buckets,
hashed and sorted by that key. Spark then joins bucket with bucket: it moves neither
the bookings nor the details, however often reports combine them. Each table is
shuffled once, when it is written.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from wayfare.plans.load import LoadedState
from wayfare.sources.store import TableStore

KEY = "booking_id"
#: Bookings that one bucket, and thus one task of a join, holds on average, and the fewest buckets.
BUCKET_ROWS, FEWEST = 250_000, 8


def bucket_count(n_bookings: int) -> int:
    """Buckets for so many bookings. A task holds a whole bucket, so more bookings make more buckets, not larger ones."""
    return max(FEWEST, -(-n_bookings // BUCKET_ROWS))


def bucketed_table(spark: SparkSession, store: TableStore, name: str, rows: DataFrame, buckets: int) -> DataFrame:
    """``rows`` as a table of ``buckets`` files by booking, written below ``store`` once.

    The session's catalog has to know a bucketed table, so it is registered under a name
    made from its folder. A later session registers the files that are there.
    """
    part = f"{name}-in-{buckets}-buckets"
    table = f"wayfare_{name}_{hashlib.sha1(store.path(part).encode()).hexdigest()[:16]}"
    written = store.has(part)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in rows.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) "
                  f"INTO {buckets} BUCKETS LOCATION '{store.path(part)}'")
    if not written:
        rows.repartition(buckets, KEY).write.insertInto(table, overwrite=True)
    return spark.table(table)


@dataclass(frozen=True)
class StateByBooking(LoadedState):
    """A loaded state whose bookings, and details of every kind, are read from equal buckets."""

    bucketed_details: DataFrame

    def details(self) -> DataFrame:
        return self.bucketed_details


def by_booking(spark: SparkSession, state: LoadedState, store: TableStore, buckets: int | None = None) -> StateByBooking:
    """``state`` laid out by booking; by default the number of buckets follows the number of bookings."""
    buckets = buckets or bucket_count(state.bookings.count())
    tables = {f.name: getattr(state, f.name) for f in fields(LoadedState)}
    tables["bookings"] = bucketed_table(spark, store, "bookings", state.bookings, buckets)
    return StateByBooking(**tables, bucketed_details=bucketed_table(spark, store, "details", state.details(), buckets))
