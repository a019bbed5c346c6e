"""Only bookings that share a key are compared with each other."""

from wayfare.operators.rules import claim_keys, hold_keys, shared_keys
from wayfare.plans.load import check_bookings
from wayfare.schema import BOOKINGS

PROVIDERS = "provider_id long, name string, capabilities string, seq long"
CHECKED = "booking_id long, seq long, rule string"


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _booking_inputs(spark):
    """Made-up messages: a copy, a key named twice, a missing key, and unknown parents."""
    rows = [(1, "2024-01-01", "5", 1, 0, 7, 3, 10), (1, "2024-01-01", "5", 1, 0, 7, 3, 10), (1, "2024-01-02", "6", 1, 0, 7, 3, 11),
            (2, "2024-01-01", "x", 1, 0, 7, 3, 12), (2, "2024-01-01", "5", 1, 0, 7, 3, 13), (None, "2024-01-01", "5", 1, 0, 7, 3, 14),
            (3, "2024-01-01", "5", 1, 0, 99, 3, 15), (4, "2024-01-01", "5", 1, 0, 7, 99, 16), (5, "2024-01-01", "5", 1, 0, None, 3, 17),
            (6, "2024-01-01", None, 1, 0, 8, None, 18)]
    return (spark.createDataFrame(rows, BOOKINGS.raw_schema), spark.createDataFrame([(7, 1), (8, 2)], "trip_id long, client_id long"),
            spark.createDataFrame([(3, "p", "A", 1)], PROVIDERS), spark.createDataFrame([(1, "PLUS"), (2, None)], "client_id long, tier string"))


def test_comparing_only_shared_keys_gives_the_same_verdicts(spark):
    rows, *parents = _booking_inputs(spark)
    shared = shared_keys(rows, "booking_id")
    assert sorted(r.booking_id for r in shared.collect()) == [1, 2]
    columns = ("seq", "rule", "kept_seq", "owner_id", "owner_tier", "lookup_reason")

    def verdicts(**kw):
        return sorted(map(tuple, check_bookings(rows, *parents, None, **kw).select(*columns).collect()))
    assert verdicts(shared=shared) == verdicts()
    assert {s: r for s, r, *_ in verdicts(shared=shared)} == {
        10: None, 11: "key", 12: "type", 13: None, 14: "key", 15: "reference", 16: "reference", 17: "lookup", 18: "lookup"}


def test_stored_rows_share_keys_too(spark):
    new = spark.createDataFrame([(1, 5, None), (2, 6, None)], CHECKED)
    held = spark.createDataFrame([(2, 1)], "booking_id long, seq long")
    assert [r.booking_id for r in shared_keys(new, "booking_id", held).collect()] == [2]
    alone = new.where("booking_id = 1")
    assert hold_keys(alone, "booking_id").select("seq", "rule", "kept_seq").collect() \
        == claim_keys(alone, "booking_id").select("seq", "rule", "kept_seq").collect()


def test_bookings_are_checked_in_one_shuffle(spark):
    """Two exchanges: the bookings by trip, and the trips they meet there."""
    rows, trips, providers, clients = _booking_inputs(spark)
    checked = check_bookings(rows, trips, providers.hint("broadcast"), clients.hint("broadcast"), None, claim=False)
    assert _exchanges(checked) == 2


def test_keys_of_copies_are_shared_too(spark):
    """So bookings whose key is named once need no search for copies."""
    rows = spark.createDataFrame([(1, 5), (1, 5), (2, 6), (None, 7), (None, 7)], "booking_id long, seq long")
    assert [r.booking_id for r in shared_keys(rows, "booking_id").collect()] == [1]


def test_copies_of_a_message_without_a_key_count_once(spark):
    rows, *parents = _booking_inputs(spark)
    rows = rows.unionByName(rows.where("booking_id is null"))
    checked = check_bookings(rows, *parents, None, shared=shared_keys(rows, "booking_id"))
    assert [r.rule for r in checked.where("seq = 14").collect()] == ["key"]
