"""Only rows with a correction take part in correcting."""

from wayfare.plans.corrections import corrected_keys, corrected_rows
from wayfare.schema import TRIPS

CHECKED = "trip_id long, client_id long, seq long, rule string"


def test_only_keys_with_a_correction_are_compared(spark):
    checked = spark.createDataFrame([(1, 5, 1, None), (1, 6, 2, "key"), (1, 7, 3, "key"), (2, 5, 4, None), (None, 5, 5, "key"),
                                     (3, 5, 6, "reference")], CHECKED)
    stored = checked.where("rule is null")
    keys = corrected_keys(checked, TRIPS)
    assert [tuple(r) for r in keys.collect()] == [(1,)]
    (row,) = corrected_rows(stored, checked, TRIPS, keys).collect()
    assert (row.trip_id, row.new.client_id, [tuple(c) for c in row.changes]) == (1, 7, [("client_id", "5", "7")])
