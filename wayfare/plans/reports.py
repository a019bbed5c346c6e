"""Reports over a loaded state.

Every report is a DataFrame built from the loaded tables: clients hold wallets
after cashback and tiers as loaded, bookings hold their provider after
consolidation (and the one they were booked with), and the detail tables hold
the accepted details. Sums of money stay in decimals; counts of non-NULL prices
follow SQL's ``count(column)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.operators.loyalty import MONEY5
from wayfare.plans.load import LoadedState
from wayfare.schema import WALLET_CAP

SPEND = T.DecimalType(18, 2)
CLIENT_COLUMNS = ["client_id", "last_name", "first_name", "email", "birth_date", "city",
                  "wallet", "tier", "subscribed_on"]


def _revenue(col: str = "price"):
    return F.sum(col).cast(SPEND).alias("revenue")


def owned_bookings(state: LoadedState) -> DataFrame:
    """Accepted bookings with their trip owner's client_id."""
    return state.bookings.withColumnRenamed("owner_id", "client_id")


def owned_details(state: LoadedState) -> DataFrame:
    """Accepted details (seq, kind, booking_id) with trip_id and owner client_id."""
    return state.details().join(owned_bookings(state).select("booking_id", "trip_id", "client_id"), "booking_id")


def booking_kinds(state: LoadedState) -> DataFrame:
    """One row per (booking_id, kind) among accepted details, with the number of details."""
    return state.details().groupBy("booking_id", "kind").agg(F.count("*").alias("n_details"))


# ---------------------------------------------------------------- clients

def clients_per_tier(state: LoadedState) -> DataFrame:
    """Clients per tier value; a NULL-tier group counts its non-NULL tiers, so shows 0."""
    return state.clients.groupBy("tier").agg(F.count("tier").alias("n_clients"))


def clients_per_city(state: LoadedState) -> DataFrame:
    """Clients per city exactly as written (no case or accent folding); NULL is its own group."""
    return state.clients.groupBy("city").agg(F.count("*").alias("n_clients"))


def clients_with_all_services(state: LoadedState) -> DataFrame:
    """Clients holding accepted activity, hotel and transport details across their trips."""
    kinds = owned_details(state).select("client_id", "kind").distinct()
    full = kinds.groupBy("client_id").agg(F.count("*").alias("n")).where(F.col("n") == 3)
    return state.clients.join(full, "client_id", "left_semi").select(*CLIENT_COLUMNS)


def clients_with_every_activity(state: LoadedState) -> DataFrame:
    """Relational division: clients owning the booking of every accepted activity.

    The owners of all activities are reduced to two scalars (how many, and the
    smallest): with none, every client qualifies; with exactly one, that client;
    otherwise nobody. Both are scalar subqueries, so no client is ever paired
    with an activity.
    """
    owners = owned_details(state).where(F.col("kind") == "A").select("client_id").distinct()
    n_owners = owners.agg(F.count("*")).scalar()
    only_owner = owners.agg(F.min("client_id")).scalar()
    return state.clients.where((n_owners == 0) | ((n_owners == 1) & (F.col("client_id") == only_owner))) \
        .select(*CLIENT_COLUMNS)


def client_service_coverage(state: LoadedState) -> DataFrame:
    """Per client owning accepted details, whether they booked an activity, a hotel and a transport."""
    k = owned_details(state).select("client_id", "kind").distinct()
    cov = k.groupBy("client_id").agg(
        F.max((F.col("kind") == "A").cast("int")).alias("a"),
        F.max((F.col("kind") == "H").cast("int")).alias("h"),
        F.max((F.col("kind") == "T").cast("int")).alias("t"))
    return cov.join(state.clients.select("client_id"), "client_id", "left_semi") \
        .select("client_id", (F.col("a") == 1).alias("has_activity"),
                (F.col("h") == 1).alias("has_hotel"), (F.col("t") == 1).alias("has_transport"))


def inactive_travellers(state: LoadedState) -> DataFrame:
    """Clients owning no trip that carries an accepted booking (clients without trips included)."""
    active = owned_bookings(state).select("client_id")
    return state.clients.join(active, "client_id", "left_anti") \
        .select("client_id", "last_name", "first_name", "tier")


def client_total_spend(state: LoadedState) -> DataFrame:
    """All-time spend per client with bookings, highest first and unknown (NULL) totals first."""
    spend = owned_bookings(state).groupBy("client_id").agg(F.sum("price").cast(SPEND).alias("total_spend"))
    return spend.join(state.clients.select("client_id", "last_name", "first_name"), "client_id") \
        .select("client_id", "last_name", "first_name", "total_spend") \
        .orderBy(F.desc_nulls_first("total_spend"), F.asc("client_id"))


def client_spend_by_year(state: LoadedState) -> DataFrame:
    """Accepted bookings and their spend per client and booking year; spend is NULL if every price is."""
    return owned_bookings(state).groupBy("client_id", F.year("booked_at").alias("year")) \
        .agg(F.count("*").alias("n_bookings"), F.sum("price").cast(SPEND).alias("spend"))


def top_wallet_in_tier(state: LoadedState, tier: str = "ELITE") -> DataFrame:
    """Clients of ``tier`` whose wallet equals the tier's largest; ties kept."""
    members = state.clients.where(F.col("tier") == tier)
    top = members.agg(F.max("wallet").alias("top"))
    return members.join(F.broadcast(top), members["wallet"] == top["top"]) \
        .select("last_name", "first_name", "wallet")


def top_wallet_per_tier(state: LoadedState) -> DataFrame:
    """For each tier, the clients holding its largest wallet.

    There are at most three accepted tier names, so the per-tier maxima are broadcast.
    """
    c = state.clients.where(F.col("tier").isNotNull() & F.col("wallet").isNotNull())
    top = c.groupBy("tier").agg(F.max("wallet").alias("top"))
    return c.join(F.broadcast(top), "tier").where(F.col("wallet") == F.col("top")) \
        .select("tier", "client_id", "wallet")


def cashback_liability_by_tier(state: LoadedState) -> DataFrame:
    """Wallet totals per tier as loaded, with the number of unknown (NULL) and capped wallets."""
    cap = F.lit(WALLET_CAP).cast(MONEY5)
    return state.clients.groupBy("tier").agg(
        F.count("*").alias("n_clients"),
        F.sum("wallet").cast(T.DecimalType(15, 2)).alias("total_wallet"),
        F.count(F.when(F.col("wallet").isNull(), 1)).alias("n_null_wallets"),
        F.count(F.when(F.col("wallet") == cap, 1)).alias("n_capped"))


def wallets_at_cap(state: LoadedState) -> DataFrame:
    """Clients whose wallet reached the cap, with their number of accepted bookings."""
    cap = F.lit(WALLET_CAP).cast(MONEY5)
    n = owned_bookings(state).groupBy("client_id").agg(F.count("*").alias("n_bookings"))
    return state.clients.where(F.col("wallet") == cap).join(n, "client_id", "left") \
        .select("client_id", "tier", F.coalesce("n_bookings", F.lit(0)).cast("long").alias("n_bookings"))


# ---------------------------------------------------------------- revenue

def revenue_by_year(state: LoadedState) -> DataFrame:
    """Revenue by calendar year of booking; late messages count in the year they were booked."""
    return state.bookings.groupBy(F.year("booked_at").alias("year")).agg(_revenue())


def revenue_by_month(state: LoadedState) -> DataFrame:
    """Bookings and revenue by month of booking (the month's first day)."""
    month = F.trunc(F.to_date("booked_at"), "month").alias("month")
    return state.bookings.groupBy(month).agg(F.count("*").alias("n_bookings"), _revenue())


def revenue_by_tier(state: LoadedState) -> DataFrame:
    """Bookings and revenue per tier (as loaded) of the trip owner."""
    b = owned_bookings(state).join(state.clients.select("client_id", "tier"), "client_id")
    return b.groupBy("tier").agg(F.count("*").alias("n_bookings"), _revenue())


def provider_revenue(state: LoadedState) -> DataFrame:
    """Priced bookings and revenue per current provider; a NULL provider is its own group."""
    return state.bookings.groupBy("provider_id") \
        .agg(F.count("price").alias("n_bookings"), _revenue())


def revenue_by_year_and_provider(state: LoadedState) -> DataFrame:
    """Priced bookings and revenue per booking year and current provider."""
    return state.bookings.groupBy(F.year("booked_at").alias("year"), "provider_id") \
        .agg(F.count("price").alias("n_bookings"), _revenue())


def provider_revenue_by_kind(state: LoadedState) -> DataFrame:
    """Each booking counts once under every kind of its accepted details."""
    bk = booking_kinds(state).select("booking_id", "kind")
    b = state.bookings.select("booking_id", "provider_id", "price").join(bk, "booking_id")
    return b.where(F.col("provider_id").isNotNull()).groupBy("provider_id", "kind") \
        .agg(F.count("*").alias("n_bookings"), _revenue())


# ---------------------------------------------------------------- trips and bookings

def trip_service_mix(state: LoadedState) -> DataFrame:
    """Per trip with bookings: its bookings, how many carry each kind of service, and its total price."""
    flags = booking_kinds(state).groupBy("booking_id").agg(
        F.max((F.col("kind") == "A").cast("int")).alias("a"),
        F.max((F.col("kind") == "H").cast("int")).alias("h"),
        F.max((F.col("kind") == "T").cast("int")).alias("t"))
    b = state.bookings.select("booking_id", "trip_id", "price").join(flags, "booking_id", "left")
    per_trip = b.groupBy("trip_id").agg(
        F.count("*").alias("n_bookings"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("n_activity"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("n_hotel"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("n_transport"),
        F.sum("price").cast(SPEND).alias("total_price"))
    return per_trip.join(state.trips.select("trip_id", "client_id"), "trip_id") \
        .select("trip_id", "client_id", "n_bookings", "n_activity", "n_hotel", "n_transport",
                "total_price")


def bookings_without_details(state: LoadedState) -> DataFrame:
    """Accepted bookings that received no accepted detail (such bookings never move)."""
    return state.bookings.join(state.details().select("booking_id"), "booking_id", "left_anti") \
        .select("booking_id", "trip_id", "provider_id")


def bookings_with_several_kinds(state: LoadedState) -> DataFrame:
    """Bookings whose accepted details span two or three kinds, with the kinds in A, H, T order."""
    bk = booking_kinds(state)
    order = F.array_join(F.array_sort(F.collect_list("kind")), "")
    return bk.groupBy("booking_id").agg(
        F.count("*").alias("n_kinds"), order.alias("kinds"),
        F.sum("n_details").cast("long").alias("n_details")) \
        .where(F.col("n_kinds") >= 2).select("booking_id", "kinds", "n_details")


def repeated_details(state: LoadedState) -> DataFrame:
    """Accepted details repeating the same kind, booking and stored values under other seqs."""
    def values(table, kind, cols):
        return getattr(state, table).select(
            "seq", F.lit(kind).alias("kind"), "booking_id",
            F.array(*[F.col(c).cast("string") for c in cols]).alias("vals"))
    d = values("activity_details", "A", ["activity_date", "address"]) \
        .unionByName(values("hotel_details", "H", ["departure_date", "arrival_date", "address"])) \
        .unionByName(values("transport_details", "T", ["departure_date", "return_date",
                                                      "departure_address", "return_address"]))
    g = d.groupBy("kind", "booking_id", "vals").agg(
        F.min("seq").alias("first_seq"), F.count("*").alias("n_copies"))
    return g.where(F.col("n_copies") >= 2).select("kind", "booking_id", "first_seq", "n_copies")


def largest_trips(state: LoadedState, k: int = 10) -> DataFrame:
    """Trips with the k largest booking counts, ties at the cut kept.

    Only the k largest counts travel to one task (a top-k), and the cut comes
    back as a scalar subquery.
    """
    counts = state.bookings.groupBy("trip_id").agg(F.count("*").alias("n_bookings"))
    cut = counts.orderBy(F.desc("n_bookings")).limit(k).agg(F.min("n_bookings")).scalar()
    return counts.where(F.col("n_bookings") >= cut) \
        .join(state.trips.select("trip_id", "client_id"), "trip_id") \
        .select("trip_id", "client_id", "n_bookings")


def provider_reach(state: LoadedState) -> DataFrame:
    """Per current provider: accepted bookings, distinct trips and distinct trip owners (exact)."""
    b = owned_bookings(state).where(F.col("provider_id").isNotNull())
    return b.groupBy("provider_id").agg(
        F.count("*").alias("n_bookings"),
        F.countDistinct("trip_id").alias("n_trips"),
        F.countDistinct("client_id").alias("n_clients"))


def idle_providers(state: LoadedState) -> DataFrame:
    """Accepted providers that are the current provider of no accepted booking."""
    used = state.bookings.select("provider_id").where(F.col("provider_id").isNotNull())
    return state.providers.join(used, "provider_id", "left_anti") \
        .select("provider_id", "name", "capabilities")


def first_providers_capabilities(state: LoadedState, n: int = 3) -> DataFrame:
    """Capability codes of the accepted providers with the lowest ids."""
    return state.providers.orderBy("provider_id").limit(n).select("provider_id", "capabilities")


def provider_consolidation(state: LoadedState) -> DataFrame:
    """Every accepted booking with its provider after consolidation."""
    return state.bookings.select("booking_id", "trip_id", "provider_id")


def consolidation_moves(state: LoadedState) -> DataFrame:
    """Bookings whose provider consolidation changed, from the provider as booked to the final one."""
    b = state.bookings
    return b.where(F.col("booked_provider_id").isNotNull() &
                   ~F.col("booked_provider_id").eqNullSafe(F.col("provider_id"))) \
        .select("booking_id", "trip_id", F.col("booked_provider_id").alias("from_provider"),
                F.col("provider_id").alias("to_provider"))


def trip_provider_counts(state: LoadedState) -> DataFrame:
    """Per trip: accepted bookings and distinct providers before and after consolidation.

    Each booking is shuffled once; counting both kinds of providers as distinct values would copy it three times.
    """
    providers = {"providers_before": "booked_provider_id", "providers_after": "provider_id"}
    return state.bookings.select("trip_id", *providers.values()).repartition("trip_id").groupBy("trip_id").agg(
        F.count("*").alias("n_bookings"),
        *[F.size(F.collect_set(c)).cast("long").alias(name) for name, c in providers.items()])


def guard_rejections_by_provider(state: LoadedState) -> DataFrame:
    """Details rejected by the capability check, per provider checked (after earlier moves) and kind."""
    g = state.guard_log.where(~F.col("accepted") & F.col("provider_id").isNotNull())
    return g.groupBy("provider_id", "kind").agg(F.count("*").alias("n_rejected"))


def activity_bookings_with_client(state: LoadedState) -> DataFrame:
    """Every accepted activity detail with its date, address and the owner's "last first" name."""
    names = state.clients.select(
        "client_id", F.concat(F.col("last_name"), F.lit(" "), F.col("first_name")).alias("client_name"))
    return state.activity_details.select("booking_id", "activity_date", "address") \
        .join(owned_bookings(state).select("booking_id", "client_id"), "booking_id") \
        .join(names, "client_id", "left") \
        .select("booking_id", "activity_date", "address", "client_name")


def trip_itineraries(state: LoadedState) -> DataFrame:
    """Every trip's activities, hotels and transports in order of date, with traveller and provider.

    Dates may be stored in either order; the earlier one starts the stop. Stops are
    numbered by start, then by arrival of the detail.
    """
    none = F.lit(None).cast("string")

    def stops(details: DataFrame, kind: str, one: str, other: str, address: str, back: Column) -> DataFrame:
        return details.select("seq", F.lit(kind).alias("kind"), "booking_id", F.least(one, other).alias("starts_on"),
                              F.greatest(one, other).alias("ends_on"), F.col(address).alias("address"), back.alias("return_address"))

    every = stops(state.activity_details, "A", "activity_date", "activity_date", "address", none) \
        .unionByName(stops(state.hotel_details, "H", "departure_date", "arrival_date", "address", none)) \
        .unionByName(stops(state.transport_details, "T", "departure_date", "return_date", "departure_address", F.col("return_address")))
    names = state.clients.select("client_id", F.concat("last_name", F.lit(" "), "first_name").alias("client_name"))
    by_date = Window.partitionBy("trip_id").orderBy("starts_on", "seq", "kind")
    return every.join(state.bookings.select("booking_id", "trip_id", "provider_id"), "booking_id") \
        .join(state.trips.select("trip_id", "client_id"), "trip_id").join(names, "client_id", "left") \
        .join(state.providers.select("provider_id", F.col("name").alias("provider_name")), "provider_id", "left") \
        .select("trip_id", F.row_number().over(by_date).cast("long").alias("stop"), "kind", "booking_id", "starts_on", "ends_on",
                "address", "return_address", "client_name", "provider_name")


def hotel_guests_per_night(state: LoadedState) -> DataFrame:
    """Hotel bookings and guests that each provider houses each night.

    A stay covers the nights from the earlier of its dates to the day before the
    later one. A booking counts once a night, however many details cover it.
    """
    first, last = F.least("departure_date", "arrival_date"), F.date_sub(F.greatest("departure_date", "arrival_date"), 1)
    nights = state.hotel_details.where("departure_date != arrival_date") \
        .select("booking_id", F.explode(F.sequence(first, last)).alias("night")).distinct()
    guests = F.coalesce("adults", F.lit(0)) + F.coalesce("children", F.lit(0))
    return nights.join(state.bookings.select("booking_id", "provider_id", guests.cast("long").alias("guests")), "booking_id") \
        .groupBy("provider_id", "night").agg(F.count("*").alias("n_bookings"), F.sum("guests").alias("guests"))


# ---------------------------------------------------------------- estimates

def approx_travellers_per_provider(state: LoadedState, log_entries: int = 14) -> DataFrame:
    """Distinct clients per provider, estimated with theta sketches.

    Sketches combine map-side, so the shuffle carries one sketch per provider
    and task, whatever the number of bookings. A sketch keeps up to
    ``2 ** log_entries`` clients, and counts up to that are exact.
    """
    b = owned_bookings(state).where(F.col("provider_id").isNotNull())
    return b.groupBy("provider_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("client_id", log_entries)).cast("double").alias("n_clients_est"))


def approx_spend_quantiles_by_tier(state: LoadedState, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of all-time client spend per tier (rank error 1/accuracy)."""
    spend = owned_bookings(state).groupBy("client_id").agg(F.sum("price").alias("total_spend")) \
        .where(F.col("total_spend").isNotNull())
    s = spend.join(state.clients.select("client_id", "tier"), "client_id")
    q = F.percentile_approx(F.col("total_spend").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return s.groupBy("tier").agg(q.alias("q")).select(
        "tier", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def approx_top_providers(state: LoadedState, share: float = 0.01) -> DataFrame:
    """Providers holding at least ``share`` of accepted bookings with a provider.

    Per-provider counts combine map-side, so only one row per provider and task
    is shuffled; the total is a scalar subquery over those counts.
    """
    b = state.bookings.where(F.col("provider_id").isNotNull())
    counts = b.groupBy("provider_id").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("provider_id", (F.col("n") / total).cast("double").alias("share_est")) \
        .where(F.col("share_est") >= share)


# ---------------------------------------------------------------- operations

def provider_guard_rates(state: LoadedState) -> DataFrame:
    """Per provider checked by the capability guard: details checked, rejected, and the rejected share.

    A high share points at providers whose capability codes do not match what
    travellers book with them.
    """
    g = state.guard_log.where(F.col("provider_id").isNotNull())
    return g.groupBy("provider_id").agg(
        F.count("*").alias("n_checked"),
        F.count(F.when(~F.col("accepted"), 1)).alias("n_rejected")) \
        .withColumn("reject_share", (F.col("n_rejected") / F.col("n_checked")).cast("double"))


def cashback_by_month(state: LoadedState) -> DataFrame:
    """Cashback credited per month of booking: bookings, the sum of known credits, unknown credits.

    Shows how the wallet liability grows; a credit is unknown when the price or
    the owner's rate is.
    """
    return state.bookings.groupBy(F.trunc(F.to_date("booked_at"), "month").alias("month")).agg(
        F.count("*").alias("n_bookings"),
        F.sum("credit").cast(SPEND).alias("credited"),
        F.count(F.when(F.col("credit").isNull(), 1)).alias("n_unknown"))
