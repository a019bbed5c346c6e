"""Bookings that moved are looked up once, though they are taken from one provider and added to another."""

from types import SimpleNamespace

from wayfare.plans.revenue import RevenueSummary, record_batch
from wayfare.plans.load import STATE_SCHEMAS
from wayfare.sources.store import TableStore


def test_moved_bookings_are_stored_before_they_are_summed(spark, scratch):
    store, summary = TableStore(spark, f"{scratch}/batch"), RevenueSummary(spark, f"{scratch}/revenue")
    store.write("bookings", spark.createDataFrame([], STATE_SCHEMAS["bookings"]))
    store.write("moved_bookings", spark.createDataFrame([(1, 5)], "booking_id long, provider_id long"))
    earlier = spark.sql("select id as booking_id, timestamp_ntz'2024-01-01' as booked_at, 4L as provider_id, cast(10 as decimal(8,2)) as price from range(3)")
    record_batch(summary, 1, SimpleNamespace(bookings=earlier), store)
    assert summary.store.read("moved-1").count() == 1
    assert sorted((r.provider_id, r.bookings_change, int(r.revenue_change)) for r in summary.changes(range(1, 2)).collect()) == [(4, -1, -10), (5, 1, 10)]
