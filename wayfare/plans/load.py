"""Loading batches of raw messages into the typed travel tables.

A batch is applied in the order parents, bookings, details:

1. tier plans, providers, travellers and trips are conformed, checked against
   their parents, and claim their keys;
2. bookings are checked likewise, plus the lookups of their trip's owner and the
   owner's tier; each accepted booking credits its owner's wallet;
3. details of the three kinds are checked, guarded against their booking's
   current provider, and consolidated trip by trip.

Every message ends either in a typed table or in the quarantine with the first
rule it broke. Each step is written to a :class:`TableStore` and read back, which
cuts the lineage and lets a stopped run resume; the store is marked published
only when every table is complete.

``apply_batch`` takes the state earlier batches left and writes only what is new:
the batch's own rows, plus the wallets and providers it changed in earlier ones. What
a batch writes thus follows its own size, not the history's. Each batch adds a
union and two joins to the state's plan, so a long chain is merged now and then with
:func:`merge_batches`.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.operators.loyalty import MONEY8, credit, credit_wallets
from wayfare.operators.providers import provider_consolidation
from wayfare.operators.rules import claim_keys, conform, first_rule, hold_keys, key_set, quarantine_rows, shared_keys
from wayfare.schema import (BOOKINGS, DETAIL_SPECS, FEEDS, PROVIDERS, QUARANTINE_SCHEMA, TIER_PLANS,
                            TRAVELLERS, TRIPS, FeedSpec)
from wayfare.sources.feeds import Feeds, distinct_messages
from wayfare.sources.store import TableStore

L, S = T.LongType(), T.StringType()


def _with_seq(schema: T.StructType, *extra: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in extra])


def _detail_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType([T.StructField("seq", L, True)] + list(spec.typed_schema.fields))


# Schemas of the tables a loaded state keeps. Each row keeps the seq of the
# message it came from; bookings also keep the provider they were booked with, their
# trip's owner, the cashback they earned, and their booking year, by which the table is
# partitioned.
STATE_SCHEMAS = {
    "tiers": _with_seq(TIER_PLANS.typed_schema, ("seq", L)),
    "providers": _with_seq(PROVIDERS.typed_schema, ("seq", L)),
    "clients": _with_seq(TRAVELLERS.typed_schema, ("seq", L)),
    "trips": _with_seq(TRIPS.typed_schema, ("seq", L)),
    "bookings": _with_seq(BOOKINGS.typed_schema, ("seq", L), ("booked_provider_id", L),
                          ("owner_id", L), ("credit", MONEY8), ("booked_year", T.IntegerType())),
    "activity_details": _detail_schema(DETAIL_SPECS["A"]),
    "hotel_details": _detail_schema(DETAIL_SPECS["H"]),
    "transport_details": _detail_schema(DETAIL_SPECS["T"]),
    "quarantine": QUARANTINE_SCHEMA,
    "guard_log": T.StructType([T.StructField(n, t, True) for n, t in [
        ("seq", L), ("kind", S), ("booking_id", L), ("trip_id", L), ("provider_id", L),
        ("accepted", T.BooleanType())]]),
}

DETAIL_TABLES = {"A": "activity_details", "H": "hotel_details", "T": "transport_details"}

# Bookings are laid out by booking year: yearly spend and re-tiering read only
# the years they need.
BY_YEAR = ("booked_year",)


@dataclass(frozen=True)
class LoadedState:
    """The typed travel tables after one or more batches.

    clients hold wallets after cashback; bookings hold their current provider
    (after consolidation) and the one they were booked with. ``guard_log`` keeps
    the outcome of the capability check of every detail that reached it.
    """

    tiers: DataFrame
    providers: DataFrame
    clients: DataFrame
    trips: DataFrame
    bookings: DataFrame
    activity_details: DataFrame
    hotel_details: DataFrame
    transport_details: DataFrame
    quarantine: DataFrame
    guard_log: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "LoadedState":
        return cls(**{n: spark.createDataFrame([], s) for n, s in STATE_SCHEMAS.items()})

    @classmethod
    def read(cls, store: TableStore, before: "LoadedState | None" = None) -> "LoadedState":
        """The state after the batch of ``store``, which was applied to ``before``."""
        own = cls(**{f.name: store.read(f.name, STATE_SCHEMAS[f.name]) for f in fields(cls)})
        if before is None:
            return own
        before = replace(before,
                         clients=_changed(before.clients, store.read("credited_clients"), "client_id", "wallet"),
                         bookings=_changed(before.bookings, store.read("moved_bookings"), "booking_id", "provider_id"))
        return cls(**{f.name: getattr(before, f.name).unionByName(getattr(own, f.name)) for f in fields(cls)})

    def details(self) -> DataFrame:
        """Accepted details of every kind: seq, kind, booking_id."""
        parts = [getattr(self, DETAIL_TABLES[k]).select("seq", F.lit(k).alias("kind"), "booking_id")
                 for k in ("A", "H", "T")]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _accepted(checked: DataFrame, spec: FeedSpec) -> DataFrame:
    return checked.where(F.col("rule").isNull()) \
        .select(*[c.name for c in spec.typed_schema.fields], "seq")


def _changed(table: DataFrame, changes: DataFrame, key: str, column: str) -> DataFrame:
    """``table`` with the values of ``changes`` (key, column), which may be NULL, in place of its own."""
    new = changes.select(key, F.struct(column).alias("_new"))
    value = F.when(F.col("_new").isNotNull(), F.col(f"_new.{column}")).otherwise(F.col(column))
    return table.join(new, key, "left").withColumn(column, value).select(*table.columns)


def clients_as_loaded(store: TableStore) -> DataFrame:
    """The clients that the batch of ``store`` accepted, before any cashback."""
    return _accepted(store.read("checked_travellers"), TRAVELLERS)


def bookings_as_loaded(store: TableStore) -> DataFrame:
    """The bookings that the batch of ``store`` accepted, with the providers they were booked with."""
    return _accepted(store.read("checked_bookings"), BOOKINGS)


# ---------------------------------------------------------------- parents

def check_tier_plans(rows: DataFrame, stored: DataFrame, with_failures: bool = False) -> DataFrame:
    """Every tier-plan message with its typed values, first rule broken and kept_seq."""
    return claim_keys(conform(distinct_messages(rows), TIER_PLANS, with_failures), "tier", stored)


def check_providers(rows: DataFrame, stored: DataFrame, with_failures: bool = False) -> DataFrame:
    return claim_keys(conform(distinct_messages(rows), PROVIDERS, with_failures), "provider_id", stored)


def check_travellers(rows: DataFrame, tiers: DataFrame, stored: DataFrame,
                     with_failures: bool = False) -> DataFrame:
    """Travellers; a non-NULL tier must name an accepted tier exactly.

    The accepted tiers are at most the three allowed names, so they are broadcast.
    """
    c = conform(distinct_messages(rows), TRAVELLERS, with_failures) \
        .join(F.broadcast(key_set(tiers, "tier", "tier_known")), "tier", "left")
    c = c.withColumn("rule", first_rule(
        F.col("rule"), ("reference", F.col("tier").isNotNull() & F.col("tier_known").isNull())))
    return claim_keys(c, "client_id", stored)


def check_trips(rows: DataFrame, clients: DataFrame, stored: DataFrame) -> DataFrame:
    c = conform(distinct_messages(rows), TRIPS) \
        .join(key_set(clients, "client_id", "client_known"), "client_id", "left")
    c = c.withColumn("rule", first_rule(
        F.col("rule"), ("reference", F.col("client_id").isNotNull() & F.col("client_known").isNull())))
    return claim_keys(c, "trip_id", stored)


# ---------------------------------------------------------------- bookings

def check_bookings(rows: DataFrame, trips: DataFrame, providers: DataFrame, clients: DataFrame,
                   stored: DataFrame | None, with_failures: bool = False, claim: bool = True,
                   shared: DataFrame | None = None) -> DataFrame:
    """Bookings with references, the owner and tier lookups, and (with ``claim``) the key.

    Adds trip_known, provider_known, owner_id, owner_tier and lookup_reason
    ('no trip', 'no owner' or 'no tier'). ``shared`` may give the booking ids that several rows
    name (see :func:`shared_keys`); then only those rows are compared with each other.
    """
    def checked(messages: DataFrame) -> DataFrame:
        return _with_lookups(conform(messages, BOOKINGS, with_failures), trips, providers, clients)

    if shared is not None:
        alone = rows.where(F.col("booking_id").isNotNull()).join(shared, "booking_id", "left_anti")
        rivals = rows.join(shared.withColumn("_shared", F.lit(True)), "booking_id", "left") \
            .where(F.col("booking_id").isNull() | F.col("_shared")).drop("_shared")
        return hold_keys(checked(alone.repartition("trip_id")), "booking_id") \
            .unionByName(claim_keys(checked(distinct_messages(rivals, "trip_id")), "booking_id", stored))
    c = checked(distinct_messages(rows, "trip_id"))
    return claim_keys(c, "booking_id", stored) if claim else c


def _with_lookups(c: DataFrame, trips: DataFrame, providers: DataFrame, clients: DataFrame) -> DataFrame:
    """Conformed bookings with their references and lookups, and the first rule broken so far."""
    # Owners are looked up for the trips, which are fewer than their bookings.
    o = clients.select(F.col("client_id").alias("owner_id"), F.col("tier").alias("owner_tier"))
    t = trips.select("trip_id", F.col("client_id").alias("owner_id"), F.lit(True).alias("trip_known")).join(o, "owner_id", "left")
    c = c.join(t, "trip_id", "left") \
        .join(key_set(providers, "provider_id", "provider_known"), "provider_id", "left")
    reason = F.when(F.col("trip_id").isNull(), F.lit("no trip")) \
        .when(F.col("owner_id").isNull(), F.lit("no owner")) \
        .when(F.col("owner_tier").isNull(), F.lit("no tier"))
    c = c.withColumn("lookup_reason", F.when(F.col("trip_known") | F.col("trip_id").isNull(), reason))
    return c.withColumn("rule", first_rule(
        F.col("rule"),
        ("reference", F.col("trip_id").isNotNull() & F.col("trip_known").isNull()),
        ("reference", F.col("provider_id").isNotNull() & F.col("provider_known").isNull()),
        ("lookup", F.col("lookup_reason").isNotNull())))


def accepted_bookings(checked: DataFrame, tiers: DataFrame) -> DataFrame:
    """The newly accepted bookings as the bookings table keeps them, each with its owner and credit.

    Uses the owner and tier the lookups found; the tier table is at most three rows.
    """
    rate = F.broadcast(tiers.select(F.col("tier").alias("owner_tier"), F.col("cashback_pct").alias("rate")))
    return checked.where(F.col("rule").isNull()).join(rate, "owner_tier", "left") \
        .withColumns({"booked_provider_id": F.col("provider_id"), "booked_year": F.year("booked_at"),
                      "credit": credit(F.col("price"), F.col("rate"))}) \
        .select(*STATE_SCHEMAS["bookings"].fieldNames())


# ---------------------------------------------------------------- details

def conform_details(feeds: Feeds, with_failures: bool = False) -> dict[str, DataFrame]:
    """Each detail feed conformed: seq, booking_id, typed values, rule. Copies are still there."""
    return {k: conform(feeds.get(spec.feed), spec, with_failures)
            for k, spec in DETAIL_SPECS.items()}


def check_details(conformed: dict[str, DataFrame], bookings: DataFrame) -> DataFrame:
    """Row rules, the booking reference and the provider lookup of every detail.

    Returns seq, kind, booking_id, rule, repeated (whether the message came more than once),
    booking_known, booking_provider, trip_id (of the booking) and lookup_reason ('no booking' or
    'no provider'). Only these few columns are shuffled.
    """
    parts = [c.select("seq", F.lit(k).alias("kind"), "booking_id", "rule") for k, c in conformed.items()]
    d = parts[0].unionByName(parts[1]).unionByName(parts[2]).repartition("booking_id") \
        .groupBy("booking_id", "seq", "kind", "rule").agg((F.count("*") > 1).alias("repeated"))
    b = bookings.select("booking_id", "trip_id", F.col("provider_id").alias("booking_provider"),
                        F.lit(True).alias("booking_known"))
    d = d.join(b, "booking_id", "left")
    reason = F.when(F.col("booking_id").isNull(), F.lit("no booking")) \
        .when(F.col("booking_known") & F.col("booking_provider").isNull(), F.lit("no provider"))
    d = d.withColumn("lookup_reason", reason)
    return d.withColumn("rule", first_rule(
        F.col("rule"),
        ("reference", F.col("booking_id").isNotNull() & F.col("booking_known").isNull()),
        ("lookup", F.col("lookup_reason").isNotNull())))


def accepted_details(rows: DataFrame, spec: FeedSpec, refused: DataFrame, repeated: DataFrame) -> DataFrame:
    """The details of one feed that pass, one row per message, as their table keeps them.

    ``refused`` has the seq of every message that fails although its own values are right, and
    ``repeated`` that of every message that came more than once. Both are few, so that all other
    rows, with their addresses, are written from where they are read.
    """
    once = conform(rows, spec).where(F.col("rule").isNull()).join(refused, "seq", "left_anti").join(repeated, "seq", "left_anti")
    copies = rows.join(repeated, "seq", "left_semi").join(refused, "seq", "left_anti")
    return once.unionByName(conform(distinct_messages(copies), spec)).select(*_detail_schema(spec).fieldNames())


# ---------------------------------------------------------------- a batch

def apply_batch(spark: SparkSession, feeds: Feeds, store: TableStore,
                state: LoadedState | None = None) -> LoadedState:
    """Apply one batch of messages to ``state`` (empty by default) and publish what it adds.

    A key already stored blocks a new message with that key; consolidation sees the
    bookings of every batch so far. Files of earlier batches stay as they are: credits
    of their clients and moves of their bookings are written as changes.
    """
    if store.published:
        return LoadedState.read(store, state)
    w = store.write

    def stored(name: str) -> DataFrame | None:
        return getattr(state, name) if state else None

    def all_of(name: str, new: DataFrame) -> DataFrame:
        """The stored rows with the new ones. The first batch has only its own, whose size Spark knows."""
        return stored(name).unionByName(new) if state else new

    ct = w("checked_tier_plans", check_tier_plans(feeds.tier_plans, stored("tiers")))
    tiers = all_of("tiers", w("tiers", _accepted(ct, TIER_PLANS)))
    cp = w("checked_providers", check_providers(feeds.providers, stored("providers")))
    providers = all_of("providers", w("providers", _accepted(cp, PROVIDERS)))
    cc = w("checked_travellers", check_travellers(feeds.travellers, tiers, stored("clients")))
    new_clients = _accepted(cc, TRAVELLERS)
    clients = all_of("clients", new_clients)
    cr = w("checked_trips", check_trips(feeds.trips, clients, stored("trips")))
    trips = all_of("trips", w("trips", _accepted(cr, TRIPS)))

    shared = w("shared_booking_ids", shared_keys(feeds.bookings, "booking_id", stored("bookings")))
    cb = w("checked_bookings", check_bookings(feeds.bookings, trips, providers, clients, stored("bookings"), shared=shared))
    new_bookings = accepted_bookings(cb, tiers)
    bookings = all_of("bookings", new_bookings)
    credits = new_bookings.select(F.col("owner_id").alias("client_id"), "credit")
    w("clients", credit_wallets(new_clients, credits))

    # Parsed twice: for the checks, which take no addresses along, and for the tables of those that pass.
    cd = w("checked_details", check_details(conform_details(feeds), bookings))
    survivors = cd.where(F.col("rule").isNull()).select("seq", "kind", "booking_id", "trip_id")
    checks, moves = provider_consolidation(survivors, bookings, providers, materialize=w)
    guard = w("guard_log", checks)
    w("bookings", _changed(new_bookings, moves, "booking_id", "provider_id"), partition_by=BY_YEAR, gather=False)
    if state is not None:
        w("credited_clients", credit_wallets(state.clients.join(credits, "client_id", "left_semi"), credits)
          .select("client_id", "wallet"))
        w("moved_bookings", moves.join(new_bookings, "booking_id", "left_anti"))

    late = F.col("rule").isin("reference", "lookup") | (F.col("rule").isNotNull() & F.col("repeated"))
    listed = {"refused_details": cd.where(late).select("seq", "kind").unionByName(guard.where(~F.col("accepted")).select("seq", "kind")),
              "repeated_messages": cd.where(F.col("rule").isNull() & F.col("repeated")).select("seq", "kind")}
    # Sorted lists take little room, so they stay small enough to be sent to every task.
    refused, repeated = (w(name, rows.hint("rebalance", "kind").sortWithinPartitions("kind", "seq"), partition_by=("kind",), gather=False)
                         for name, rows in listed.items())
    for k, table in DETAIL_TABLES.items():
        spec = DETAIL_SPECS[k]
        w(table, accepted_details(feeds.get(spec.feed), spec, *(m.where(F.col("kind") == k).select("seq") for m in (refused, repeated))))

    rejected = [quarantine_rows(ct, "tier_plans"), quarantine_rows(cp, "providers"),
                quarantine_rows(cc, "travellers"), quarantine_rows(cr, "trips"),
                quarantine_rows(cb, "bookings")]
    kind_feed = F.when(F.col("kind") == "A", "activity_details") \
        .when(F.col("kind") == "H", "hotel_details").otherwise("transport_details")
    rejected.append(cd.where(F.col("rule").isNotNull())
                    .select(kind_feed.alias("table_name"), "seq", "rule"))
    rejected.append(guard.where(~F.col("accepted"))
                    .select(kind_feed.alias("table_name"), "seq", F.lit("capability").alias("rule")))
    batch_quarantine = rejected[0]
    for r in rejected[1:]:
        batch_quarantine = batch_quarantine.unionByName(r)
    bq = w("quarantine", batch_quarantine)

    counts = [store.read(f"checked_{f}").select(F.lit(f).alias("table_name"), "seq")
              for f in ("tier_plans", "providers", "travellers", "trips", "bookings")]
    counts.append(cd.select(kind_feed.alias("table_name"), "seq"))
    messages = counts[0]
    for c in counts[1:]:
        messages = messages.unionByName(c)
    per_table = messages.groupBy("table_name").agg(F.count("*").alias("n_messages"))
    rej = bq.groupBy("table_name").agg(F.count("*").alias("rejected"))
    names = spark.createDataFrame([(f.feed,) for f in FEEDS], "table_name string")
    report = names.join(per_table, "table_name", "left").join(rej, "table_name", "left") \
        .select("table_name",
                F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
                F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"))
    report = report.select("table_name", "n_messages",
                           (F.col("n_messages") - F.col("rejected")).alias("accepted"), "rejected")
    w("load_report", report)

    store.publish()
    return LoadedState.read(store, state)


def merge_batches(state: LoadedState, store: TableStore) -> LoadedState:
    """Write the tables of several batches as one store, from which later batches go on."""
    if not store.published:
        for f in fields(state):
            store.write(f.name, getattr(state, f.name), partition_by=BY_YEAR if f.name == "bookings" else ())
        store.publish()
    return LoadedState.read(store)
