"""A small agency's bookings, loaded batch by batch.

Names, e-mails and addresses are made up for the test.
"""

import datetime as dt
from dataclasses import fields, replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from wayfare.operators import loyalty
from wayfare.plans import reports
from wayfare.plans.load import apply_batch, merge_batches
from wayfare.schema import FEED_BY_NAME
from wayfare.sources.feeds import Feeds
from wayfare.sources.store import TableStore

TIER_OF = {1: "BASIC", 2: "PLUS", 3: "ELITE", 4: "BASIC", 5: "PLUS", 6: "ELITE"}
CAPS = {1: "AT", 2: "H", 3: "HT", 4: "A", 5: "AHT"}
OWNER_OF = {10: 2, 11: 3, 12: 4}
SEED_BOOKINGS = [  # booking, trip, year, price, provider, kind of its detail
    (100, 10, 2021, 300, 1, "T"), (101, 10, 2021, 450, 3, "H"), (102, 10, 2022, 210, 4, "A"),
    (103, 11, 2022, 1250, 5, "A"), (104, 11, 2022, 75, 5, "T"),
    (105, 12, 2022, 640, 2, "H"), (106, 12, 2022, 99, 5, "A"),
]


class Batch:
    """Builds raw feed rows with increasing seq numbers."""

    seq = 0

    def __init__(self):
        self.rows = {f: [] for f in FEED_BY_NAME}

    def add(self, feed, *values):
        Batch.seq += 1
        self.rows[feed].append((*values, Batch.seq))
        return self

    def tier(self, name, fee, pct):
        return self.add("tier_plans", name, fee, pct)

    def tiers(self):
        return self.tier("BASIC", "8", "1").tier("PLUS", "18", "4").tier("ELITE", "35", "8")

    def client(self, cid, tier, wallet="0.00"):
        return self.add("travellers", cid, f"Nom{cid}", f"Prenom{cid}", f"c{cid}@example.com",
                        "1980-01-01", "Ville", wallet, tier, "2020-01-01")

    def provider(self, pid, caps, name=None):
        return self.add("providers", pid, name or f"Prest{pid}", caps)

    def trip(self, tid, cid):
        return self.add("trips", tid, cid)

    def booking(self, bid, price, trip, provider, when="1994-09-02 10:00:00"):
        return self.add("bookings", bid, when, price, 1, 0, trip, provider)

    def detail(self, kind, bid):
        if kind == "A":
            return self.add("activity_details", bid, "2023-06-01", f"{bid} rue des Tests")
        if kind == "H":
            return self.add("hotel_details", bid, "2023-06-05", "2023-06-01", f"{bid} hotel des Tests")
        return self.add("transport_details", bid, "2023-06-01", "2023-06-09", "gare A", "gare B")

    def feeds(self, spark):
        return Feeds(**{f: spark.createDataFrame(r, FEED_BY_NAME[f].raw_schema) for f, r in self.rows.items()})


def seed_batch():
    b = Batch().tiers()
    for c, tier in TIER_OF.items():
        b.client(c, tier)
    for p, code in CAPS.items():
        b.provider(p, code)
    for t, owner in OWNER_OF.items():
        b.trip(t, owner)
    for bid, trip, year, price, provider, _ in SEED_BOOKINGS:
        b.booking(bid, str(price), trip, provider, f"{year}-03-01 09:00:00")
    for kind in ("T", "H", "A"):
        for row in SEED_BOOKINGS:
            if row[-1] == kind:
                b.detail(kind, row[0])
    return b


class Run:
    def __init__(self, spark, scratch):
        self.spark, self.scratch, self.n, self.state = spark, scratch, 0, None

    def apply(self, batch):
        self.n += 1
        self.state = apply_batch(self.spark, batch.feeds(self.spark),
                                 TableStore(self.spark, f"{self.scratch}/b{self.n}"), self.state)
        return self.state

    def wallets(self):
        return {r.client_id: r.wallet for r in self.state.clients.collect()}

    def providers(self):
        return {r.booking_id: r.provider_id for r in self.state.bookings.collect()}


@pytest.fixture
def seeded(spark, scratch):
    run = Run(spark, scratch)
    run.apply(seed_batch())
    return run


def test_seed_loads_without_rejections(seeded):
    assert seeded.state.quarantine.count() == 0


def test_seed_consolidation_moves(seeded):
    moves = {r.booking_id: (r.from_provider, r.to_provider)
             for r in reports.consolidation_moves(seeded.state).collect()}
    assert moves == {100: (1, 3), 105: (2, 5)}


def test_seed_cashback(seeded):
    none = Decimal("0.00")
    assert seeded.wallets() == {1: none, 2: Decimal("38.40"), 3: Decimal("106.00"), 4: Decimal("7.39"),
                                5: none, 6: none}


def test_seed_reports(seeded):
    s = seeded.state
    assert {r.tier: r.n_clients for r in reports.clients_per_tier(s).collect()} == {"BASIC": 2, "PLUS": 2, "ELITE": 2}
    assert [r.client_id for r in reports.clients_with_all_services(s).collect()] == [2]
    assert reports.clients_with_every_activity(s).count() == 0
    assert {r.year: r.revenue for r in reports.revenue_by_year(s).collect()} == \
        {2021: Decimal("750.00"), 2022: Decimal("2274.00")}
    assert {(r.provider_id, r.n_bookings, r.revenue) for r in reports.provider_revenue(s).collect()} == {
        (3, 2, Decimal("750.00")), (4, 1, Decimal("210.00")), (5, 4, Decimal("2064.00"))}
    top = reports.top_wallet_in_tier(s).collect()
    assert [(r.last_name, r.wallet) for r in top] == [("Nom3", Decimal("106.00"))]
    names = {r.booking_id: r.client_name for r in reports.activity_bookings_with_client(s).collect()}
    assert names == {102: "Nom2 Prenom2", 103: "Nom3 Prenom3", 106: "Nom4 Prenom4"}
    assert [(r.client_id, r.total_spend) for r in reports.client_total_spend(s).collect()] == [
        (3, Decimal("1325.00")), (2, Decimal("960.00")), (4, Decimal("739.00"))]


def test_batches_on_top_of_each_other(seeded, spark, scratch):
    run = seeded
    # A new booking moves to a provider of its trip; a new detail moves an earlier booking.
    run.apply(Batch().booking(110, "125", 11, 1).booking(111, "60", 12, 1).detail("T", 110).detail("A", 106))
    p = run.providers()
    assert (p[110], p[111], p[106]) == (5, 1, 1)
    w = run.wallets()
    assert (w[2], w[3], w[4]) == (Decimal("38.40"), Decimal("116.00"), Decimal("7.99"))
    # The cap.
    run.apply(Batch().trip(13, 6).booking(112, "20000", 13, 1))
    assert run.wallets()[6] == Decimal("999.99")
    first = reports.first_providers_capabilities(run.state).collect()
    assert [r.capabilities for r in first] == ["AT", "H", "HT"]
    # Nobody has spent anything in 2023, so re-tiering makes everyone BASIC.
    as_of = dt.date(2023, 12, 1)
    s = run.state
    run.state = replace(s, clients=loyalty.retier_clients(s.clients, s.trips, s.bookings, as_of))
    assert {r.tier for r in run.state.clients.collect()} == {"BASIC"}
    # Merging the batches changes nothing, and later ones go on from there.
    merged = merge_batches(run.state, TableStore(spark, f"{scratch}/merged"))
    for f in fields(merged):
        assert rows_of_spark(getattr(merged, f.name)) == rows_of_spark(getattr(run.state, f.name)), f.name
    run.state = merged
    # New bookings earn the BASIC rate; re-tiering then promotes their owners.
    b = Batch().trip(14, 5).trip(15, 1)
    for bid, price, trip in ((113, "7000", 14), (114, "3500", 14), (115, "5200", 15)):
        b.booking(bid, price, trip, 2, "2023-06-20 12:00:00")
    s = run.apply(b)
    retiered = {r.client_id: (r.tier, r.wallet)
                for r in loyalty.retier_clients(s.clients, s.trips, s.bookings, as_of).collect()}
    assert {c: r for c, r in retiered.items() if r[0] != "BASIC"} == \
        {5: ("ELITE", Decimal("105.00")), 1: ("PLUS", Decimal("52.00"))}


def _one_client(tier="BASIC", wallet="0.00", caps=None):
    b = Batch().tiers()
    b.client(1, tier, wallet)
    for pid, code in (caps or {1: "AHT"}).items():
        b.provider(pid, code)
    return b.trip(100, 1)


def test_rounding_happens_per_booking(spark, scratch):
    b = _one_client()
    for i in range(3):
        b.booking(200 + i, "0.50", 100, 1)
    run = Run(spark, scratch)
    run.apply(b)
    assert run.wallets()[1] == Decimal("0.03")


def test_rounding_into_overflow_caps(spark, scratch):
    run = Run(spark, scratch)
    run.apply(_one_client("ELITE", "999.00").booking(200, "12.44", 100, 1))
    assert run.wallets()[1] == Decimal("999.99")


def test_null_price_makes_wallet_unknown(spark, scratch):
    run = Run(spark, scratch)
    run.apply(_one_client().booking(200, None, 100, 1).booking(201, "50", 100, 1))
    assert run.state.bookings.count() == 2
    assert run.wallets()[1] is None


def test_tier_boundaries_are_strict(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("5000.00", "5000.01", "10000.00", "10000.01")],
                               "spend decimal(18,2)")
    got = [r.t for r in df.select(loyalty.tier_for_spend(F.col("spend")).alias("t")).collect()]
    assert got == ["BASIC", "PLUS", "PLUS", "ELITE"]


def test_incapable_provider_is_rejected_without_moving(spark, scratch):
    b = _one_client(caps={1: "T", 2: "H"}).booking(200, "10", 100, 1).booking(201, "10", 100, 2)
    b.detail("H", 200)
    run = Run(spark, scratch)
    run.apply(b)
    assert [r.rule for r in run.state.quarantine.collect()] == ["capability"]
    assert run.providers() == {200: 1, 201: 2}


def test_null_capabilities_accept_and_null_provider_rejects(spark, scratch):
    b = _one_client(caps={1: None}).booking(200, "10", 100, 1).booking(201, "10", 100, None)
    b.detail("A", 200).detail("A", 201)
    run = Run(spark, scratch)
    run.apply(b)
    assert run.state.activity_details.select("booking_id").collect()[0].booking_id == 200
    assert [r.rule for r in run.state.quarantine.collect()] == ["lookup"]


def test_first_candidate_is_on_the_lowest_booking(spark, scratch):
    b = _one_client(caps={1: "T", 2: "T", 3: "T"})
    b.booking(200, "10", 100, 1).booking(201, "10", 100, 2).booking(202, "10", 100, 3).detail("T", 202)
    run = Run(spark, scratch)
    run.apply(b)
    assert run.providers()[202] == 1


def test_guard_reads_the_provider_after_a_move(spark, scratch):
    b = _one_client(caps={1: "HT", 2: "T"})
    b.booking(200, "10", 100, 1).booking(201, "10", 100, 2).detail("T", 200).detail("H", 200)
    run = Run(spark, scratch)
    run.apply(b)
    assert run.providers()[200] == 2
    assert [r.rule for r in run.state.quarantine.collect()] == ["capability"]


def test_duplicate_key_keeps_first_valid_message(spark, scratch):
    b = _one_client().booking(200, "-1", 100, 1).booking(200, "20", 100, 1).booking(200, "30", 100, 1)
    run = Run(spark, scratch)
    run.apply(b)
    assert [r.price for r in run.state.bookings.collect()] == [Decimal("20.00")]
    assert sorted(r.rule for r in run.state.quarantine.collect()) == ["key", "range"]


def test_repeated_detail_and_empty_divisor(spark, scratch):
    b = _one_client().booking(200, "10", 100, 1).detail("A", 200).detail("A", 200)
    run = Run(spark, scratch)
    run.apply(b)
    s = run.state
    assert len(reports.activity_bookings_with_client(s).collect()) == 2
    assert [r.n_copies for r in reports.repeated_details(s).collect()] == [2]
    empty = replace(s, activity_details=s.activity_details.limit(0))
    assert reports.clients_with_every_activity(empty).count() == s.clients.count()


def test_null_tier_and_null_total(spark, scratch):
    b = _one_client().client(2, None).client(3, "BASIC").trip(101, 3).booking(300, None, 101, 1)
    b.booking(200, "10", 100, 1)
    run = Run(spark, scratch)
    run.apply(b)
    per_tier = {r.tier: r.n_clients for r in reports.clients_per_tier(run.state).collect()}
    assert per_tier[None] == 0
    spend = reports.client_total_spend(run.state).collect()
    assert spend[0].client_id == 3 and spend[0].total_spend is None
