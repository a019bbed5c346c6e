"""Stored tables are compressed well, as each load writes and reads many of them."""

import os

from wayfare.sources.store import TableStore


def test_tables_are_stored_with_zstd(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.write("numbers", spark.range(3)).count() == 3
    assert all(f.endswith(".zstd.parquet") for f in os.listdir(store.path("numbers")) if f.startswith("part-"))
