"""The per-trip fold agrees with the row-by-row model on many random trips at once.

Trips are independent, so hundreds of random trips share one Spark run. They mix
NULL providers, NULL capabilities, repeated details, several kinds per booking
and trips with one provider (which skip the fold).
"""

import random

import pytest

from model import consolidate
from wayfare.operators.providers import provider_consolidation

CODES = ["A", "H", "T", "AH", "AT", "HT", "AHT", None]


def _random_world(seed, n_trips=300):
    rnd = random.Random(seed)
    caps = {p: rnd.choice(CODES) for p in range(1, 13)}
    bookings, details = {}, []
    seq, bid = 0, 0
    for trip in range(1, n_trips + 1):
        pool = rnd.sample(sorted(caps), rnd.randint(1, 4))
        ids = []
        for _ in range(rnd.randint(1, 8)):
            bid += 1
            provider = None if rnd.random() < 0.05 else rnd.choice(pool)
            bookings[bid] = (trip, provider)
            ids.append(bid)
        for _ in range(rnd.randint(0, 12)):
            seq += rnd.randint(1, 3)
            details.append((seq, rnd.choice("AHT"), rnd.choice(ids)))
    rnd.shuffle(details)
    return caps, bookings, details


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_fold_matches_model_on_random_trips(spark, seed):
    caps, bookings, details = _random_world(seed)
    # The loader only passes details whose booking has a provider; the rest are lookup rejections.
    passing = [d for d in details if bookings[d[2]][1] is not None]
    final, outcomes = consolidate(bookings, caps, passing)

    b = spark.createDataFrame([(k, t, p) for k, (t, p) in bookings.items()],
                              "booking_id long, trip_id long, provider_id long")
    p = spark.createDataFrame([(k, v) for k, v in caps.items()], "provider_id long, capabilities string")
    d = spark.createDataFrame(passing, "seq long, kind string, booking_id long")
    checks, moves = provider_consolidation(d, b, p)

    got_checks = {r.seq: (r.provider_id, r.accepted) for r in checks.collect()}
    assert got_checks == outcomes
    moved = {r.booking_id: r.provider_id for r in moves.collect()}
    assert moved == {k: v for k, v in final.items() if v != bookings[k][1]}
