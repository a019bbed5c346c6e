"""Cashback and the wallet ledger agree with a plain Python replay on random bookings."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from wayfare.operators.loyalty import credit_wallets, owner_credits, wallet_ledger

CAP = Decimal("999.99")
RATES = {"BASIC": Decimal(2), "PLUS": Decimal(5), "ELITE": Decimal(10), "ODD": None}


def _world(seed):
    rnd = random.Random(seed)
    clients = []
    for c in range(1, 41):
        wallet = None if rnd.random() < 0.1 else Decimal(rnd.choice(["0.00", "12.34", "990.00", "999.99"]))
        clients.append((c, wallet, rnd.choice(list(RATES))))
    bookings = []
    seqs = rnd.sample(range(1, 10 ** 6), 400)
    for b in range(1, 401):
        price = None if rnd.random() < 0.03 else Decimal(rnd.randint(0, 200000)) / 100 + Decimal("0.05") * rnd.randint(0, 1)
        price = None if price is None else price.quantize(Decimal("0.01"))
        bookings.append((b, seqs[b - 1], price, rnd.randint(1, 40)))
    return clients, bookings


def _credit(price, rate):
    if price is None or rate is None:
        return None
    return (price * rate / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("seed", [1, 2])
def test_wallets_and_ledger_match_python(spark, seed):
    clients, bookings = _world(seed)
    cdf = spark.createDataFrame(clients, "client_id long, wallet decimal(5,2), tier string")
    tdf = spark.createDataFrame([(k, v) for k, v in RATES.items()], "tier string, cashback_pct decimal(3,0)")
    trips = spark.createDataFrame([(c, c) for c, _, _ in clients], "trip_id long, client_id long")
    bdf = spark.createDataFrame([(b, s, p, c) for b, s, p, c in bookings],
                                "booking_id long, seq long, price decimal(8,2), trip_id long")
    credits = owner_credits(bdf, trips, cdf, tdf)

    tier = {c: t for c, _, t in clients}
    start = {c: w for c, w, _ in clients}
    want_wallet, want_after = dict(start), {}
    unknown = {c: w is None for c, w, _ in clients}
    running = {c: Decimal(0) for c, _, _ in clients}
    for b, s, p, c in sorted(bookings, key=lambda x: x[1]):
        cr = _credit(p, RATES[tier[c]])
        unknown[c] = unknown[c] or cr is None
        running[c] += cr or 0
        want_after[b] = None if unknown[c] else min(CAP, start[c] + running[c])
        want_wallet[c] = want_after[b]

    got_wallet = {r.client_id: r.wallet for r in credit_wallets(cdf, credits).collect()}
    assert got_wallet == want_wallet
    for bucket in (4, 1 << 20):
        got_after = {r.booking_id: r.wallet_after for r in wallet_ledger(credits, cdf, bucket=bucket).collect()}
        assert got_after == want_after
