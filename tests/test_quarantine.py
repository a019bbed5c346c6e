"""Every message ends in exactly one place: a loaded table or the quarantine."""

import os

import pytest
from pyspark.sql import functions as F

from data import data_root
from wayfare import jobs

RULES = {"type", "length", "required", "allowed", "range", "reference", "lookup", "key", "capability"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accepted_plus_rejected_is_every_message(spark, folder):
    data = os.path.join(data_root(), folder)
    report = {r.table_name: r for r in jobs.batch_load_all(spark, data).collect()}
    raw = {r.table_name: r.n_messages for r in jobs.redelivered_rows(spark, data).collect()}
    summary = {}
    for r in jobs.rejection_summary(spark, data).collect():
        assert r.rule in RULES
        summary[r.table_name] = summary.get(r.table_name, 0) + r.n_rejected
    state = jobs.loaded_state(spark, data)
    loaded = {"tier_plans": state.tiers, "providers": state.providers, "travellers": state.clients,
              "trips": state.trips, "bookings": state.bookings, "activity_details": state.activity_details,
              "hotel_details": state.hotel_details, "transport_details": state.transport_details}
    for table, r in report.items():
        assert r.accepted + r.rejected == r.n_messages == raw[table]
        assert summary.get(table, 0) == r.rejected
        assert loaded[table].count() == r.accepted
    q = jobs.quarantine_report(spark, data)
    assert q.count() == q.select("table_name", "seq").distinct().count()


def test_loaded_keys_are_unique(spark):
    data = os.path.join(data_root(), "odd")
    s = jobs.loaded_state(spark, data)
    for df, key in ((s.tiers, "tier"), (s.providers, "provider_id"), (s.clients, "client_id"),
                    (s.trips, "trip_id"), (s.bookings, "booking_id")):
        assert df.groupBy(key).count().where(F.col("count") > 1).count() == 0
        assert df.where(F.col(key).isNull()).count() == 0
