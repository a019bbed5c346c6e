"""A trip's bookings and details are brought together once, and its providers counted in one pass."""

from pyspark.sql import functions as F

from wayfare.operators.providers import provider_consolidation
from wayfare.plans.reports import trip_provider_counts

PROVIDERS = "provider_id long, name string, capabilities string, seq long"


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_trips_are_walked_after_one_shuffle(spark):
    details = spark.createDataFrame([(1, "A", 1, 7)], "seq long, kind string, booking_id long, trip_id long")
    bookings = spark.createDataFrame([(1, 7, 3), (2, 7, 4)], "booking_id long, trip_id long, provider_id long")
    providers = F.broadcast(spark.createDataFrame([(3, "p", "A", 1), (4, "q", "AH", 2)], PROVIDERS))
    checks, moves = provider_consolidation(details, bookings, providers)
    assert _exchanges(checks) == 1 and moves.collect() == [(1, 4)]


def test_providers_of_a_trip_are_counted_without_copies_of_its_bookings(spark):
    class State:
        bookings = spark.createDataFrame([(1, 2, 3), (1, 4, 3), (1, None, 3), (5, None, None)],
                                         "trip_id long, booked_provider_id long, provider_id long")
    counts = trip_provider_counts(State)
    assert sorted(map(tuple, counts.collect())) == [(1, 3, 2, 1), (5, 1, 0, 0)]
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()
