"""A row-by-row model of provider consolidation, written straight from its rules.

The validation rules come from the SQL statement of the loaded state; the model
then walks the surviving details in seq order, one at a time, keeping every
booking's current provider in a dict. It is slow and obviously sequential, which
is what makes it a useful check of the set-based Spark fold.
"""

from __future__ import annotations

from wayfare.plans.sql_statements import LOADED_STATE_CTES


def consolidate(bookings, capabilities, details):
    """bookings: {booking_id: (trip_id, provider_id)}; capabilities: {provider_id: code or None};
    details: iterable of (seq, kind, booking_id). Returns (final providers, outcomes)
    where outcomes maps seq to (provider checked, accepted)."""
    current = {b: p for b, (_, p) in bookings.items()}
    by_trip = {}
    for b, (t, _) in bookings.items():
        by_trip.setdefault(t, []).append(b)
    for t in by_trip:
        by_trip[t].sort()
    outcomes = {}
    for seq, kind, b in sorted(details):
        trip = bookings[b][0]
        p = current[b]
        pc = capabilities.get(p)
        ok = p is not None and (pc is None or kind in pc)
        outcomes[seq] = (p, ok)
        if not ok:
            continue
        for other in by_trip[trip]:
            q = current[other]
            qc = capabilities.get(q)
            if q is not None and q != p and qc is not None and kind in qc:
                current[b] = q
                break
    return current, outcomes


def model_state(con):
    """Run the model over the feeds registered in a DuckDB connection."""
    bookings = {b: (t, p) for b, t, p in con.execute(
        LOADED_STATE_CTES + " SELECT booking_id, trip_id, provider_id FROM acc_bookings").fetchall()}
    caps = dict(con.execute(LOADED_STATE_CTES + " SELECT provider_id, capabilities FROM acc_providers").fetchall())
    details = con.execute(LOADED_STATE_CTES + " SELECT seq, kind, booking_id FROM dt_f WHERE rule IS NULL").fetchall()
    return bookings, consolidate(bookings, caps, details), details
