"""The year-by-year replay agrees with a plain Python replay of the same bookings."""

import os
from decimal import ROUND_HALF_UP, Decimal

from data import data_root
from wayfare import jobs

CAP = Decimal("999.99")


def _tier(spend):
    return "ELITE" if spend > 10000 else "PLUS" if spend > 5000 else "BASIC"


def test_replay_matches_python(spark):
    data = os.path.join(data_root(), "sf0.001")
    state = jobs.loaded_state(spark, data)
    loaded = {r.client_id: r for r in jobs.load_travellers(spark, data).collect()}
    rates = {r.tier: r.cashback_pct for r in state.tiers.collect()}
    owner = {r.trip_id: r.client_id for r in state.trips.collect()}
    bookings = [(owner[r.trip_id], r.booked_at.year, r.price) for r in state.bookings.collect()]
    by_client = {}
    for c, y, p in bookings:
        by_client.setdefault(c, {}).setdefault(y, []).append(p)
    want = {}
    for c, years in by_client.items():
        wallet, unknown, total = loaded[c].wallet, loaded[c].wallet is None, Decimal(0)
        for y in sorted(years):
            prior = sum((p or Decimal(0)) for p in years.get(y - 1, []))
            tier = loaded[c].tier if y == min(years) else _tier(prior)
            rate = rates.get(tier)
            credits = [None if p is None or rate is None else
                       (p * rate / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for p in years[y]]
            year_unknown = any(x is None for x in credits)
            unknown = unknown or year_unknown
            total += sum(x for x in credits if x is not None)
            w = None if unknown else min(CAP, wallet + total)
            want[(c, y)] = (tier, len(years[y]), None if year_unknown else sum(credits), w)
    got = {(r.client_id, r.year): (r.tier, r.n_bookings, r.credited, r.wallet)
           for r in jobs.yearly_retier_replay(spark, data).collect()}
    assert got == want
