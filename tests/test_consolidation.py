"""Provider consolidation agrees with a row-by-row model of its rules."""

import os

import pytest

from compare import duckdb_over
from data import data_root
from model import consolidate, model_state
from wayfare import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fold_matches_row_by_row_model(spark, folder):
    data = os.path.join(data_root(), folder)
    bookings, (final, outcomes), _ = model_state(duckdb_over(data))
    got = {r.booking_id: r.provider_id for r in jobs.provider_consolidation(spark, data).collect()}
    assert got == final
    accepted = {r.seq for r in jobs.ingest_details(spark, data).collect()}
    assert accepted == {s for s, (_, ok) in outcomes.items() if ok}
    rejected = {}
    for seq, (p, ok) in outcomes.items():
        if not ok and p is not None:
            rejected[p] = rejected.get(p, 0) + 1
    by_provider = {}
    for r in jobs.guard_rejections_by_provider(spark, data).collect():
        by_provider[r.provider_id] = by_provider.get(r.provider_id, 0) + r.n_rejected
    assert by_provider == rejected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trips_never_gain_providers(spark, folder):
    data = os.path.join(data_root(), folder)
    rows = jobs.trip_provider_counts(spark, data).collect()
    assert rows and all(r.providers_after <= r.providers_before for r in rows)


def test_model_is_sequential_within_a_trip():
    # Both providers of the trip offer transport only: the first booking moves to the
    # second one's provider, which leaves the second without a candidate; no swap.
    final, _ = consolidate({7: (1, 4), 8: (1, 6)}, {4: "T", 6: "T"}, [(1, "T", 7), (2, "T", 8)])
    assert final == {7: 6, 8: 6}
