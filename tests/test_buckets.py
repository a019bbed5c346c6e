"""Reports over tables laid out by booking equal those over the tables as loaded."""

import os

from compare import rows_of_spark
from data import data_root
from wayfare import jobs
from wayfare.plans import reports
from wayfare.plans.buckets import bucket_count, by_booking, bucketed_table
from wayfare.sources.store import TableStore


def test_same_results_for_any_number_of_buckets(spark, scratch):
    state = jobs.loaded_state(spark, os.path.join(data_root(), "odd"))
    for n in (1, 5):
        laid_out = by_booking(spark, state, TableStore(spark, scratch), n)
        for report in (reports.trip_service_mix, reports.bookings_without_details, reports.repeated_details):
            assert rows_of_spark(report(laid_out)) == rows_of_spark(report(state))


def test_a_later_session_finds_the_files(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (1, "c")], "booking_id long, note string")
    store = TableStore(spark, scratch)
    assert bucketed_table(spark, store, "notes", rows, 3).count() == 3
    name = next(t.name for t in spark.catalog.listTables() if t.name.startswith("wayfare_notes_"))
    spark.sql(f"DROP TABLE {name}")  # as in a new session, whose catalog does not know it
    assert rows_of_spark(bucketed_table(spark, store, "notes", rows.limit(0), 3)) == rows_of_spark(rows)


def test_more_bookings_do_not_make_larger_buckets():
    sizes = [n / bucket_count(n) for n in (1_700_000, 17_000_000, 100_000_000)]
    assert max(sizes) <= 250_000 and max(sizes) < 1.2 * min(sizes)
