"""The owner of an activity is known from its booking; trips are not read for it."""

import os

from data import data_root
from wayfare import jobs


def test_trips_are_not_read_for_the_owner(spark):
    report = jobs.activity_bookings_with_client(spark, os.path.join(data_root(), "sf0.001"))
    assert report.count() > 0
    assert not [f for f in report.inputFiles() if "/trips/" in f]
