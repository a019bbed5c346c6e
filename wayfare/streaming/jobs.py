"""Stream forms of the loading rules.

Booking (or detail) messages arrive on file streams while the parent tables
were loaded once. Each micro-batch validates its messages against the parents
and appends them, with the rule each broke, to a log keyed by batch id. The
results are views over the committed log, so they do not depend on how the
messages were grouped into micro-batches or in which order they arrived:

* a redelivered seq counts once;
* per booking id the valid message with the lowest seq wins, so a lower seq
  arriving later displaces the one accepted before (which then counts as a key
  rejection);
* late messages are credited however old their booking time (no watermark).

``stream_ingest`` takes the messages of all eight feeds and checks again only what each
micro-batch touches.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.operators import loyalty
from wayfare.operators.loyalty import apply_credit_changes, credit_changes
from wayfare.operators.providers import capability_guard
from wayfare.operators.rules import claim_keys
from wayfare.plans.arrivals import CREDIT_SCHEMA, Arrivals
from wayfare.plans.batches import bookings_with_owner_wallet
from wayfare.plans.load import LoadedState, apply_batch, check_bookings, check_details, conform_details
from wayfare.schema import BOOKINGS, DETAIL_SPECS, FEEDS
from wayfare.sources.feeds import Feeds, empty_feeds, read_feeds
from wayfare.sources.keyed_log import KeyedLog
from wayfare.sources.store import TableStore
from wayfare.streaming.engine import BatchLog, envelope, feed_stream, open_envelopes, run_available

PARENTS = ("tier_plans", "providers", "travellers", "trips")
SPEND = T.DecimalType(18, 2)

MESSAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("seq", T.LongType()), ("booking_id", T.LongType()), ("booked_at", T.TimestampNTZType()),
    ("price", T.DecimalType(8, 2)), ("trip_id", T.LongType()), ("provider_id", T.LongType()),
    ("owner_id", T.LongType()), ("rule", T.StringType()), ("credit", T.DecimalType(8, 2))]])

GUARD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("seq", T.LongType()), ("kind", T.StringType()), ("booking_id", T.LongType()),
    ("provider_id", T.LongType()), ("accepted", T.BooleanType())]])


def load_once(spark: SparkSession, data_dir: str, root: str, *feeds: str) -> LoadedState:
    """Load the named feeds of ``data_dir`` as one batch (skipped when already published)."""
    return apply_batch(spark, read_feeds(spark, data_dir).only(*feeds), TableStore(spark, f"{root}/static"))


# ---------------------------------------------------------------- booking messages

def _log_bookings(spark: SparkSession, parents: LoadedState, log: BatchLog, after=None):
    rate = F.broadcast(parents.tiers.select(F.col("tier").alias("owner_tier"),
                                            F.col("cashback_pct").alias("rate")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        checked = check_bookings(batch, parents.trips, parents.providers, parents.clients, None, claim=False)
        messages = checked.join(rate, "owner_tier", "left").select(
            *MESSAGE_SCHEMA.fieldNames()[:-1], loyalty.credit(F.col("price"), F.col("rate")).alias("credit"))
        log.append("messages", batch_id, messages)
        log.append("quarantine", batch_id, log.read_batch("messages", batch_id)
                   .where(F.col("rule").isNotNull()).select("seq", "rule"))
        if after is not None:
            after(batch_id)
        log.commit(batch_id)
    return handle


WINNER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("entity", T.LongType()), ("seq", T.LongType()), ("owner_id", T.LongType()), ("credit", T.DecimalType(8, 2))]])
WALLET_SCHEMA = T.StructType([T.StructField("entity", T.LongType(), True), T.StructField("client_id", T.LongType(), True),
                              T.StructField("wallet_before", T.DecimalType(5, 2), True),
                              T.StructField("wallet", T.DecimalType(5, 2), True)])


def wallet_log(spark: SparkSession, root: str) -> KeyedLog:
    """What a cashback stream remembers.

    ``winners``: the message that holds each booking id, with its owner and credit.
    ``credits``: changes of each client's credits. ``wallets``: changed wallets, with the
    wallet before; each client's records form a chain.
    """
    return KeyedLog(spark, f"{root}/wallets", 16, {"winners": WINNER_SCHEMA, "credits": CREDIT_SCHEMA, "wallets": WALLET_SCHEMA})


def _wallet_updates(parents: LoadedState, log: BatchLog, kept: KeyedLog):
    """After each micro-batch, move the credits of the booking ids it won.

    Only the booking ids it names and the clients it touches are looked up, however
    many messages came before. A lower seq takes a booking over, and with it the credit.
    """
    def update(batch_id: int) -> None:
        valid = log.read_batch("messages", batch_id).where(F.col("rule").isNull() & F.col("booking_id").isNotNull())
        lowest = valid.groupBy(F.col("booking_id").alias("entity")).agg(F.min_by(F.struct("seq", "owner_id", "credit"), "seq").alias("new"))
        lowest = kept.put("lowest", batch_id, lowest)
        held = kept.read("winners", lowest.select("entity"), batch_id - 1).groupBy("entity") \
            .agg(F.max_by(F.struct("seq", "owner_id", "credit"), "batch_id").alias("old"))
        won = kept.put("won", batch_id, lowest.join(held, "entity", "left").where("old is null or new.seq < old.seq"))
        kept.put("winners", batch_id, won.select("entity", "new.*"))
        changes = credit_changes(won.select("new.*"), won.where("old is not null").select("old.*"))
        touched = kept.put("credits", batch_id, changes.withColumn("entity", F.col("client_id"))).select("entity")

        clients = parents.clients.join(touched.withColumnRenamed("entity", "client_id"), "client_id", "left_semi")
        before, after = (apply_credit_changes(clients, kept.read("credits", touched, upto)).select("client_id", "wallet")
                         for upto in (batch_id - 1, batch_id))
        changed = before.withColumnRenamed("wallet", "wallet_before").join(after, "client_id") \
            .where(~F.col("wallet").eqNullSafe(F.col("wallet_before")))
        kept.put("wallets", batch_id, changed.withColumn("entity", F.col("client_id")))
        kept.commit(batch_id)
    return update


def current_clients(parents: LoadedState, kept: KeyedLog) -> DataFrame:
    """The client table with the credits of every finished micro-batch."""
    return apply_credit_changes(parents.clients, kept.read("credits"))


def booking_outcomes(log: BatchLog) -> DataFrame:
    """Every logged booking message once, with its final rule (key included)."""
    m = log.read("messages", MESSAGE_SCHEMA).dropDuplicates(["seq"])
    return claim_keys(m, "booking_id")


def _booking_stream_log(spark: SparkSession, data_dir: str, root: str,
                        max_files_per_trigger: int | None = None,
                        wallets: bool = False) -> tuple[LoadedState, BatchLog]:
    parents = load_once(spark, data_dir, root, *PARENTS)
    log = BatchLog(spark, f"{root}/log")
    stream = feed_stream(spark, data_dir, BOOKINGS, max_files_per_trigger)
    after = _wallet_updates(parents, log, wallet_log(spark, root)) if wallets else None
    run_available(stream, _log_bookings(spark, parents, log, after), f"{root}/checkpoint")
    return parents, log


def stream_cashback(spark: SparkSession, data_dir: str, root: str, **kw) -> DataFrame:
    """Client wallets kept current from a stream of booking messages.

    Every micro-batch logs how it changed its clients' credits; the table is the clients
    as loaded with all changes applied.
    """
    parents, _ = _booking_stream_log(spark, data_dir, root, wallets=True, **kw)
    return current_clients(parents, wallet_log(spark, root)).select("client_id", "wallet")


def stream_wallet_changes(spark: SparkSession, data_dir: str, root: str, **kw) -> DataFrame:
    """The net change of every wallet that a stream of booking messages changed.

    Every micro-batch publishes one record per changed wallet under its batch id, once,
    for systems downstream; here each client's records are netted.
    """
    _booking_stream_log(spark, data_dir, root, wallets=True, **kw)
    net = wallet_log(spark, root).read("wallets").groupBy("client_id").agg(
        F.min_by("wallet_before", "batch_id").alias("wallet_before"),
        F.max_by("wallet", "batch_id").alias("wallet_after"))
    return net.where(~F.col("wallet_before").eqNullSafe(F.col("wallet_after"))) \
        .withColumn("change", (F.col("wallet_after") - F.col("wallet_before")).cast("decimal(5,2)"))


QUARANTINE_SCHEMA = T.StructType([T.StructField("seq", T.LongType(), True),
                                  T.StructField("rule", T.StringType(), True)])


def stream_quarantine(spark: SparkSession, data_dir: str, root: str, **kw) -> DataFrame:
    """Rejected booking messages: those each micro-batch set aside, plus key losers.

    Every micro-batch appends the messages breaking a rule before the key to
    the quarantine table. Key rejections can change when a lower seq arrives
    later, so they are taken from the log of valid messages when read.
    """
    _, log = _booking_stream_log(spark, data_dir, root, **kw)
    set_aside = log.read("quarantine", QUARANTINE_SCHEMA).dropDuplicates(["seq"])
    key_losers = booking_outcomes(log).where(F.col("rule") == "key").select("seq", "rule")
    return set_aside.unionByName(key_losers)


def stream_revenue_by_year(spark: SparkSession, data_dir: str, root: str, **kw) -> DataFrame:
    _, log = _booking_stream_log(spark, data_dir, root, **kw)
    w = booking_outcomes(log).where(F.col("rule").isNull())
    return w.groupBy(F.year("booked_at").alias("year")).agg(F.sum("price").cast(SPEND).alias("revenue"))


def stream_provider_bookings(spark: SparkSession, data_dir: str, root: str, **kw) -> DataFrame:
    _, log = _booking_stream_log(spark, data_dir, root, **kw)
    w = booking_outcomes(log).where(F.col("rule").isNull())
    return w.groupBy("provider_id").agg(F.count("price").alias("n_bookings"),
                                        F.sum("price").cast(SPEND).alias("revenue"))


def stream_tier_spend(spark: SparkSession, data_dir: str, root: str, as_of, **kw) -> DataFrame:
    parents, log = _booking_stream_log(spark, data_dir, root, **kw)
    w = booking_outcomes(log).where(F.col("rule").isNull()).select("trip_id", "booked_at", "price")
    return loyalty.tier_reassignment(parents.clients, parents.trips, w, as_of)


# ---------------------------------------------------------------- detail messages

def stream_capability_guard(spark: SparkSession, data_dir: str, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Guard arriving details against the providers of bookings loaded once (as booked)."""
    static = load_once(spark, data_dir, root, *PARENTS, "bookings")
    log = BatchLog(spark, f"{root}/log")
    specs = list(DETAIL_SPECS.values())
    stream = envelope(feed_stream(spark, data_dir, specs[0], max_files_per_trigger), specs[0].feed)
    for spec in specs[1:]:
        stream = stream.unionByName(envelope(feed_stream(spark, data_dir, spec, max_files_per_trigger), spec.feed))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        feeds = replace(empty_feeds(spark), **{s.feed: open_envelopes(batch, s) for s in specs})
        checked = check_details(conform_details(feeds), static.bookings)
        reachable = checked.where(F.col("rule").isNull() |
                                  ((F.col("rule") == "lookup") & (F.col("lookup_reason") == "no provider")))
        log.append("guard", batch_id, capability_guard(reachable.select("seq", "kind", "booking_id"),
                                                       static.bookings, static.providers))
        log.commit(batch_id)

    run_available(stream, handle, f"{root}/checkpoint")
    return log.read("guard", GUARD_SCHEMA).dropDuplicates(["seq"])


# ---------------------------------------------------------------- every feed

def stream_ingest(spark: SparkSession, data_dir: str, root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """All eight feeds as streams, with the loaded tables current after each micro-batch.

    What counts is each message's seq, not when it arrived, and a micro-batch costs what
    the keys and trips it touches cost; see ``plans.arrivals``. A replayed micro-batch
    changes nothing.
    """
    stream = None
    for spec in FEEDS:
        s = envelope(feed_stream(spark, data_dir, spec, max_files_per_trigger), spec.feed)
        stream = s if stream is None else stream.unionByName(s)
    tables = Arrivals(spark, f"{root}/tables")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.apply(Feeds(**{spec.feed: open_envelopes(batch, spec) for spec in FEEDS}), batch_id)

    run_available(stream, handle, f"{root}/checkpoint")
    return bookings_with_owner_wallet(tables.clients(), tables.table("bookings"))
