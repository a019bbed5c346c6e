"""Details are checked without carrying their addresses along."""

from wayfare.plans.load import check_details, conform_details
from wayfare.sources.feeds import empty_feeds


def test_details_of_all_kinds_meet_their_bookings_in_one_shuffle(spark):
    """Two exchanges: the details by booking, and the bookings they meet there."""
    bookings = spark.createDataFrame([(1, 7, 3)], "booking_id long, trip_id long, provider_id long")
    plan = check_details(conform_details(empty_feeds(spark)), bookings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
