"""The fewest providers of made-up trips, compared with trying every set of providers."""

import random
from collections import defaultdict
from itertools import combinations

from wayfare.plans.load import LoadedState
from wayfare.plans.trip_providers import trip_provider_plan


def _fewest(bookings, offers):
    """bookings: [(provider, kinds)]. The size of the smallest set of the trip's providers that serves all."""
    own = sorted({p for p, _ in bookings})
    for n in range(1, len(own) + 1):
        for chosen in combinations(own, n):
            if all(p in chosen or kinds and any(offers[q] and set(kinds) <= set(offers[q]) for q in chosen) for p, kinds in bookings):
                return n


def test_plans_are_valid_and_as_small_as_possible(spark):
    rnd = random.Random(4)
    offers = {p: rnd.choice([None, "A", "H", "T", "AH", "AT", "HT", "AHT", "A", "H", "T"]) for p in range(40)}
    trips, bookings, details = defaultdict(list), [], []
    for trip in range(300):
        for _ in range(rnd.randint(1, 9)):
            b, p, kinds = len(bookings), rnd.choice([None, *range(40)]), rnd.choice(["", "A", "H", "T", "A", "H", "T", "AH", "HT", "AHT"])
            bookings.append((b, trip, p))
            if p is not None:
                details += [(b, k) for k in kinds for _ in range(rnd.randint(1, 2))]
                trips[trip].append((p, kinds))
    kinds_of = defaultdict(set)
    for b, k in details:
        kinds_of[b].add(k)

    class Tables(LoadedState):
        def details(self):
            return spark.createDataFrame(details, "booking_id long, kind string")

    empty = vars(LoadedState.empty(spark))
    state = Tables(**{**empty, "providers": spark.createDataFrame(list(offers.items()), "provider_id long, capabilities string"),
                      "bookings": spark.createDataFrame(bookings, "booking_id long, trip_id long, provider_id long")})
    planned = defaultdict(set)
    got = trip_provider_plan(state).collect()
    assert sorted(r.booking_id for r in got) == [b for b, _, p in bookings if p is not None]
    for r in got:
        planned[r.trip_id].add(r.planned_provider_id)
        assert r.planned_provider_id == r.provider_id or kinds_of[r.booking_id] and kinds_of[r.booking_id] <= set(offers[r.planned_provider_id])
    for r in got:
        own = {p for p, _ in trips[r.trip_id]}
        assert planned[r.trip_id] <= own and r.n_providers == len(own)
        assert r.n_planned == len(planned[r.trip_id]) == _fewest(trips[r.trip_id], offers)
    assert any(r.n_planned < r.n_providers for r in got)
    assert trip_provider_plan(LoadedState.empty(spark)).isEmpty()
