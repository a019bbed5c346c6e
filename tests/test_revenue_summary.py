"""The stored revenue sums follow bookings that are added, moved and corrected."""

from compare import rows_of_spark
from wayfare.plans.revenue import RevenueSummary

SCHEMA = "booked_at timestamp_ntz, provider_id long, price decimal(8,2)"


def test_steps_add_up_and_are_recorded_once(spark, scratch):
    def bookings(*rows):
        return spark.createDataFrame(rows, "booked_at string, provider_id long, price string").selectExpr(
            "cast(booked_at as timestamp_ntz) booked_at", "provider_id", "cast(price as decimal(8,2)) price")

    summary, none = RevenueSummary(spark, scratch), spark.createDataFrame([], SCHEMA)
    first = bookings(("2023-05-01", 1, "10.00"), ("2023-06-01", 1, "2.50"), ("2024-01-01", None, "7.00"), ("2024-01-01", 3, None))
    summary.record(1, first, none)
    summary.record(2, bookings(("2023-05-01", 2, "10.00")), bookings(("2023-05-01", 1, "10.00")))
    summary.record(2, first, none)  # already recorded
    summary.record(3, bookings(("2024-01-01", None, "7.00")), bookings(("2024-01-01", None, "7.00")))
    steps = summary.changes(range(1, 4)).selectExpr("step", "year", "provider_id", "bookings_change", "cast(revenue_change as string)")
    assert {tuple(r) for r in steps.collect()} == {
        (1, 2023, 1, 2, "12.50"), (1, 2024, None, 1, "7.00"), (2, 2023, 1, -1, "-10.00"), (2, 2023, 2, 1, "10.00")}
    by_year = summary.revenue(range(1, 4), "year")
    assert rows_of_spark(by_year) == rows_of_spark(spark.sql("VALUES (2023, 2L, 12.50), (2024, 1L, 7.00)"))
