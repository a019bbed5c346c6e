"""A load that stops midway is never published, and a rerun ends with the same tables."""

import os

import pytest

from compare import rows_of_spark
from data import data_root
from wayfare.plans.load import LoadedState, apply_batch
from wayfare.sources.feeds import read_feeds
from wayfare.sources.store import TableStore


class Stopped(Exception):
    pass


def test_stopped_load_resumes_to_the_same_tables(spark, scratch):
    feeds = read_feeds(spark, os.path.join(data_root(), "sf0.001"))
    store = TableStore(spark, f"{scratch}/stopped")
    writes = {"n": 0}
    real_write = store.write

    def stop_after_twelve(name, df, **kw):
        writes["n"] += 1
        if writes["n"] > 12:
            raise Stopped(name)
        return real_write(name, df, **kw)

    store.write = stop_after_twelve
    with pytest.raises(Stopped):
        apply_batch(spark, feeds, store)
    assert not store.published
    del store.write

    resumed = apply_batch(spark, feeds, store)
    assert store.published
    clean = apply_batch(spark, feeds, TableStore(spark, f"{scratch}/clean"))
    for table in ("clients", "bookings", "activity_details", "hotel_details", "transport_details",
                  "quarantine", "guard_log"):
        assert rows_of_spark(getattr(resumed, table)) == rows_of_spark(getattr(clean, table)), table
    again = LoadedState.read(store)
    assert rows_of_spark(again.bookings) == rows_of_spark(clean.bookings)
