"""Loyalty rules: cashback into a capped wallet, and yearly re-tiering.

Each booking credits its trip owner's wallet with price x rate / 100, where the
rate is the cashback percentage of the owner's tier when the booking is loaded.
Every credit is rounded half up to cents on its own, and the wallet never passes
999.99. Credits are never negative, so capping once after summing equals capping
after each booking, and the order of bookings does not matter. A NULL price, rate
or wallet makes the wallet unknown (NULL) from then on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.parse import cents
from wayfare.schema import ELITE_THRESHOLD, PLUS_THRESHOLD, WALLET_CAP

MONEY5 = T.DecimalType(5, 2)
MONEY8 = T.DecimalType(8, 2)
SPEND = T.DecimalType(18, 2)


def credit(price: Column, rate: Column) -> Column:
    """Cashback of one booking, rounded half up to cents; NULL if either is NULL."""
    return cents(price * rate / F.lit(100)).cast(MONEY8)


def capped(wallet: Column) -> Column:
    """The wallet limited to the cap, computed before narrowing to decimal(5,2).

    ``least`` skips NULLs, so an unknown wallet is kept unknown explicitly.
    """
    return F.when(wallet.isNotNull(), F.least(wallet, F.lit(WALLET_CAP).cast(MONEY5))).cast(MONEY5)


def owner_credits(bookings: DataFrame, trips: DataFrame, clients: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per accepted booking: booking_id, seq, client_id (trip owner) and credit.

    ``bookings`` needs booking_id, seq, price, trip_id. The rate is that of the
    owner's tier in ``clients``; ``tiers`` has at most one row per tier name,
    so it is broadcast.
    """
    rate = F.broadcast(tiers.select("tier", F.col("cashback_pct").alias("rate")))
    return bookings.select("booking_id", "seq", "price", "trip_id") \
        .join(trips.select("trip_id", "client_id"), "trip_id") \
        .join(clients.select("client_id", "tier"), "client_id") \
        .join(rate, "tier", "left") \
        .select("booking_id", "seq", "client_id", credit(F.col("price"), F.col("rate")).alias("credit"))


def credit_wallets(clients: DataFrame, credits: DataFrame) -> DataFrame:
    """Apply credits (client_id, credit) to the clients' wallets.

    Clients without a credit keep their wallet. The sum combines map-side, so a
    client with a huge share of bookings costs one row per task in the shuffle.
    """
    per_client = credits.groupBy("client_id").agg(
        F.sum("credit").alias("_credit"),
        F.max(F.col("credit").isNull().cast("int")).alias("_unknown"))
    joined = clients.join(per_client, "client_id", "left")
    new_wallet = F.when(F.col("_unknown") == 1, F.lit(None).cast(MONEY5)) \
        .otherwise(capped(F.col("wallet") + F.col("_credit")))
    wallet = F.when(F.col("_unknown").isNull(), F.col("wallet")).otherwise(new_wallet)
    return joined.withColumn("wallet", wallet.cast(MONEY5)).drop("_credit", "_unknown") \
        .select(*clients.columns)


def credit_changes(added: DataFrame, removed: DataFrame) -> DataFrame:
    """What a change of bookings (owner_id, credit) does to each owner's credits.

    Returns client_id, credit (the sum of known credits), n and unknown (their numbers).
    Such changes add up, so credits can be kept as a log of them.
    """
    parts = [b.select(F.col("owner_id").alias("client_id"), F.coalesce("credit", F.lit(0)).alias("credit"),
                      F.col("credit").isNull().cast("long").alias("unknown"), F.lit(sign).cast("long").alias("n"))
             for b, sign in ((added, 1), (removed, -1))]
    return parts[0].unionByName(parts[1]).groupBy("client_id").agg(
        F.sum(F.col("credit") * F.col("n")).cast(T.DecimalType(28, 2)).alias("credit"), F.sum("n").alias("n"),
        F.sum(F.col("unknown") * F.col("n")).alias("unknown"))


def apply_credit_changes(clients: DataFrame, changes: DataFrame) -> DataFrame:
    """``clients`` as loaded, with their wallets after all ``changes`` that :func:`credit_changes` gave."""
    sums = changes.groupBy("client_id").agg(*[F.sum(c).alias(f"_{c}") for c in ("credit", "n", "unknown")])
    wallet = F.when(F.coalesce("_n", F.lit(0)) == 0, F.col("wallet")) \
        .when(F.col("_unknown") == 0, capped(F.col("wallet") + F.col("_credit"))).cast(MONEY5)
    return clients.join(sums, "client_id", "left").withColumn("wallet", wallet).select(*clients.columns)


def cashback_accrual(clients: DataFrame, trips: DataFrame, bookings: DataFrame, tiers: DataFrame) -> DataFrame:
    """Clients with wallets credited by the given (newly accepted) bookings."""
    return credit_wallets(clients, owner_credits(bookings, trips, clients, tiers))


# Width of a seq bucket in the running wallet. A bucket holds at most this many
# messages, since seq is unique per message, so no window partition grows past it
# however many bookings one client has.
LEDGER_BUCKET = 1 << 20


def wallet_ledger(credits: DataFrame, clients: DataFrame, bucket: int = LEDGER_BUCKET) -> DataFrame:
    """The owner's wallet right after each booking, applying bookings in seq order.

    ``credits``: booking_id, seq, client_id, credit. The running sum is split in
    two levels so no window holds a whole client: totals per (client, seq bucket)
    are summed first, and each booking then adds its bucket's prefix to a running
    sum inside its bucket.
    """
    c = credits.withColumn("_b", F.floor(F.col("seq") / F.lit(bucket)))
    per_bucket = c.groupBy("client_id", "_b").agg(
        F.sum("credit").alias("_bsum"),
        F.max(F.col("credit").isNull().cast("int")).alias("_bnull"))
    w_client = Window.partitionBy("client_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        "client_id", "_b",
        F.coalesce(F.sum("_bsum").over(w_client), F.lit(0).cast(SPEND)).alias("_before"),
        F.coalesce(F.max("_bnull").over(w_client), F.lit(0)).alias("_null_before"))
    w_in = Window.partitionBy("client_id", "_b").orderBy("seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = c.select(
        "booking_id", "seq", "client_id", "credit", "_b",
        F.sum("credit").over(w_in).alias("_run"),
        F.max(F.col("credit").isNull().cast("int")).over(w_in).alias("_null_run"))
    start = clients.select("client_id", F.col("wallet").alias("_w0"))
    out = running.join(prefix, ["client_id", "_b"]).join(start, "client_id", "left")
    unknown = (F.col("_null_run") == 1) | (F.col("_null_before") == 1) | F.col("_w0").isNull()
    after = F.when(unknown, F.lit(None).cast(MONEY5)) \
        .otherwise(capped(F.col("_w0") + F.col("_before") + F.col("_run")))
    return out.select("booking_id", "seq", "client_id", "credit", after.alias("wallet_after"))


def year_start(as_of: dt.date | str) -> Column:
    return F.trunc(F.lit(str(as_of)).cast("date"), "year")


def tier_for_spend(spend: Column) -> Column:
    """ELITE above 10,000, PLUS above 5,000, otherwise BASIC; both bounds strict."""
    return F.when(spend > F.lit(ELITE_THRESHOLD).cast(SPEND), F.lit("ELITE")) \
        .when(spend > F.lit(PLUS_THRESHOLD).cast(SPEND), F.lit("PLUS")) \
        .otherwise(F.lit("BASIC"))


def next_tier_gap(spend: Column, tier: Column) -> Column:
    """Smallest amount in cents that lifts ``spend`` past the next threshold."""
    step = F.lit("0.01").cast(SPEND)
    return F.when(tier == "BASIC", (F.lit(PLUS_THRESHOLD).cast(SPEND) + step - spend)) \
        .when(tier == "PLUS", (F.lit(ELITE_THRESHOLD).cast(SPEND) + step - spend)) \
        .cast(SPEND)


def yearly_spend(clients: DataFrame, trips: DataFrame, bookings: DataFrame, as_of) -> DataFrame:
    """client_id, spend since 1 January of as_of's year (no upper bound; NULL price counts 0).

    When bookings carry their booking year (the partition column of the loaded
    table), the filter also names it, so earlier years are never read. When they carry
    their owner, trips are not read either.
    """
    if "booked_year" in bookings.columns:
        bookings = bookings.where(F.col("booked_year") >= F.year(year_start(as_of)))
    spent = bookings.where(F.col("booked_at") >= year_start(as_of).cast("timestamp_ntz"))
    if "owner_id" in bookings.columns:
        spent = spent.withColumn("client_id", F.col("owner_id"))
    else:
        spent = spent.join(trips.select("trip_id", "client_id"), "trip_id")
    spent = spent.groupBy("client_id").agg(F.sum(F.coalesce("price", F.lit(0).cast(MONEY8))).alias("spend"))
    return clients.select("client_id").join(spent, "client_id", "left") \
        .select("client_id", F.coalesce("spend", F.lit(0).cast(SPEND)).cast(SPEND).alias("spend"))


def tier_reassignment(clients: DataFrame, trips: DataFrame, bookings: DataFrame, as_of) -> DataFrame:
    """client_id, spend, tier: every client re-tiered from this year's spend."""
    s = yearly_spend(clients, trips, bookings, as_of)
    return s.select("client_id", "spend", tier_for_spend(F.col("spend")).alias("tier"))


def retier_clients(clients: DataFrame, trips: DataFrame, bookings: DataFrame, as_of) -> DataFrame:
    """The client table with every tier recomputed; wallets and dates unchanged."""
    return with_tiers(clients, tier_reassignment(clients, trips, bookings, as_of))


def with_tiers(clients: DataFrame, tiers: DataFrame) -> DataFrame:
    """The client table with the tiers that ``tiers`` (client_id, tier) gives."""
    t = tiers.select("client_id", F.col("tier").alias("_new"))
    return clients.join(t, "client_id", "left").withColumn("tier", F.col("_new")) \
        .select(*clients.columns)
