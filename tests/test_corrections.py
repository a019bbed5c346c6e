"""Corrections reach the stored tables once and leave the rest of each row alone."""

import os

from compare import diff, rows_of_spark
from data import data_root
from wayfare import jobs
from wayfare.plans.corrections import apply_corrections
from wayfare.plans.load import LoadedState
from wayfare.sources.store import TableStore


def test_corrections_change_only_logged_values(spark, scratch):
    loaded = jobs._loaded_store(spark, os.path.join(data_root(), "sf0.001"))
    before = LoadedState.read(loaded)
    store = TableStore(spark, os.path.join(scratch, "corrected"))
    after, log = apply_corrections(before, loaded, store)
    logged = {(r.table_name, r.key_value, r.column_name): (r.old_value, r.new_value) for r in log.collect()}
    assert logged
    for table, feed, key in (("tiers", "tier_plans", "tier"), ("clients", "travellers", "client_id"),
                             ("bookings", "bookings", "booking_id")):
        old, new = ({str(r[key]): r for r in getattr(s, table).selectExpr(
            *[f"CAST({c} AS STRING) {c}" for c in before.__dict__[table].columns]).collect()} for s in (before, after))
        assert old.keys() == new.keys()
        changed = {(feed, k, c): (old[k][c], new[k][c]) for k in old for c in old[k].asDict()
                   if c not in ("booked_year", "owner_id") and old[k][c] != new[k][c]}
        assert changed == {k: v for k, v in logged.items() if k[0] == feed}
    again, log_again = apply_corrections(before, loaded, store)
    assert rows_of_spark(log_again) == rows_of_spark(log)
    assert rows_of_spark(again.bookings) == rows_of_spark(after.bookings), diff(
        rows_of_spark(again.bookings), rows_of_spark(after.bookings))
