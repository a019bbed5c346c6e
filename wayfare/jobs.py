"""Job entry points: each takes a Spark session and the folder holding the raw
feeds (one ``<feed>.parquet`` per feed) and returns its result as a DataFrame.

Most reports read the loaded state of one whole batch load. That load runs once
per application and data folder: its tables are published under the session's
checkpoint folder (``spark.checkpoint.dir``), and later jobs read them back
instead of reloading.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import loyalty
from wayfare.operators.providers import capability_guard as guard_pass
from wayfare.operators.providers import provider_capabilities as capabilities_of
from wayfare.plans import batches, buckets, catalog, corrections, quality, reports, revenue, trip_providers
from wayfare.plans.load import LoadedState, apply_batch, bookings_as_loaded, clients_as_loaded
from wayfare.schema import TRAVELLERS
from wayfare.sources.feeds import feeds_version, read_feeds
from wayfare.sources.store import TableStore, work_root
from wayfare.streaming import jobs as streams

DEFAULT_AS_OF = dt.date(2024, 7, 1)


def _digest(*parts) -> str:
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:16]


def batch_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The store of the whole-batch load of ``data_dir`` as its files are now."""
    return TableStore(spark, f"{work_root(spark)}/wayfare/batch-{_digest(data_dir, feeds_version(spark, data_dir))}")


def loaded_state(spark: SparkSession, data_dir: str) -> LoadedState:
    """Load every feed of ``data_dir`` as one batch (once), and return the state."""
    store = batch_store(spark, data_dir)
    if store.published:
        return LoadedState.read(store)
    return apply_batch(spark, read_feeds(spark, data_dir), store)


def _loaded_store(spark: SparkSession, data_dir: str) -> TableStore:
    loaded_state(spark, data_dir)
    return batch_store(spark, data_dir)


# ---------------------------------------------------------------- loading

def batch_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one whole batch and report messages, accepted and rejected per raw feed."""
    return _loaded_store(spark, data_dir).read("load_report")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected message of the whole batch load with the first rule it broke."""
    return loaded_state(spark, data_dir).quarantine


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per raw feed and rule."""
    return quality.rejection_summary(loaded_state(spark, data_dir).quarantine)


def load_tier_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted tier plans: tier, fee and cashback percentage."""
    return loaded_state(spark, data_dir).tiers.select("tier", "fee", "cashback_pct")


def load_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted providers with name and capabilities exactly as given."""
    return loaded_state(spark, data_dir).providers.select("provider_id", "name", "capabilities")


def load_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clients as loaded, wallets before any cashback."""
    return clients_as_loaded(_loaded_store(spark, data_dir)) \
        .select(*TRAVELLERS.typed_schema.fieldNames())


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted trips and their owners."""
    return loaded_state(spark, data_dir).trips.select("trip_id", "client_id")


def ingest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted bookings with the provider they were booked with."""
    return loaded_state(spark, data_dir).bookings.select(
        "booking_id", "booked_at", "price", "adults", "children", "trip_id",
        F.col("booked_provider_id").alias("provider_id"))


def ingest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted details of every kind: seq, kind and booking_id."""
    return loaded_state(spark, data_dir).details()


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct messages and redelivered copies per raw feed."""
    return quality.redelivered_rows(read_feeds(spark, data_dir))


# ---------------------------------------------------------------- quality views

def conform_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date and timestamp text of the raw feeds, parsed, with malformed text flagged."""
    return quality.conform_dates(read_feeds(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every money, percentage and head-count value of the raw feeds, parsed, with bad text flagged."""
    return quality.conform_types(read_feeds(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages leaving a required column NULL or empty."""
    return quality.check_not_null(read_feeds(spark, data_dir))


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier names and capability codes outside their fixed lists."""
    return quality.check_allowed_values(read_feeds(spark, data_dir))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed numbers outside their allowed ranges."""
    return quality.check_range(read_feeds(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that lost their key (NULL, or held by a lower seq), with the seq that holds it."""
    return quality.check_primary_key(_loaded_store(spark, data_dir))


def rejection_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The faults behind messages rejected for a missing parent, with what each one blocks."""
    return quality.rejection_root_causes(_loaded_store(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """References of otherwise valid messages that match no accepted parent."""
    return quality.check_foreign_key(_loaded_store(spark, data_dir))


def lookup_exactly_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and details whose required lookups (trip, owner, tier; booking, provider) find nothing."""
    return quality.lookup_exactly_one(_loaded_store(spark, data_dir))


# ---------------------------------------------------------------- business rules

def cashback_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets after crediting every accepted booking (the load writes the client table)."""
    return loaded_state(spark, data_dir).clients.select("client_id", "wallet")


def wallet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted booking, its cashback credit and the owner's wallet right after it, in seq order."""
    store = _loaded_store(spark, data_dir)
    credits = reports.owned_bookings(LoadedState.read(store)).select("booking_id", "seq", "client_id", "credit")
    return loyalty.wallet_ledger(credits, clients_as_loaded(store))


def tier_reassignment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Re-tier every client from this year's spend; writes the re-tiered client table."""
    store = _loaded_store(spark, data_dir)
    s = LoadedState.read(store)
    tiers = store.write(f"tiers_{as_of}", loyalty.tier_reassignment(s.clients, s.trips, s.bookings, as_of))
    store.write(f"clients_retiered_{as_of}", loyalty.with_tiers(s.clients, tiers))
    return tiers


def spend_to_next_tier(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per client, this year's spend, the tier it earns and the amount still needed for the next tier."""
    s = loaded_state(spark, data_dir)
    t = loyalty.tier_reassignment(s.clients, s.trips, s.bookings, as_of)
    return t.select("client_id", "spend", "tier",
                    loyalty.next_tier_gap(F.col("spend"), F.col("tier")).alias("to_next"))


def tier_transitions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clients counted by tier as loaded and tier recomputed from this year's spend."""
    s = loaded_state(spark, data_dir)
    t = loyalty.tier_reassignment(s.clients, s.trips, s.bookings, as_of).select("client_id", F.col("tier").alias("new_tier"))
    return s.clients.select("client_id", F.col("tier").alias("old_tier")).join(t, "client_id") \
        .groupBy("old_tier", "new_tier").agg(F.count("*").alias("n_clients"))


def provider_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capability code of each provider id named by the raw booking feed."""
    s = loaded_state(spark, data_dir)
    return capabilities_of(read_feeds(spark, data_dir).bookings, s.providers)


def capability_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass guard of each detail that passed its row checks, providers as booked."""
    store = _loaded_store(spark, data_dir)
    checked = store.read("checked_details")
    no_provider = (F.col("rule") == "lookup") & (F.col("lookup_reason") == "no provider")
    d = checked.where(F.col("rule").isNull() | no_provider).select("seq", "kind", "booking_id")
    return guard_pass(d, bookings_as_loaded(store), store.read("providers"))


def provider_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted booking with its provider after consolidation."""
    return reports.provider_consolidation(loaded_state(spark, data_dir))


def consolidation_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings moved by consolidation, with the provider as booked and the final one."""
    return reports.consolidation_moves(loaded_state(spark, data_dir))


def trip_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct providers per trip before and after consolidation."""
    return reports.trip_provider_counts(loaded_state(spark, data_dir))


def first_providers_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capability codes of the three accepted providers with the lowest ids."""
    return reports.first_providers_capabilities(loaded_state(spark, data_dir))


def guard_rejections_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capability rejections per provider checked and kind."""
    return reports.guard_rejections_by_provider(loaded_state(spark, data_dir))


# ---------------------------------------------------------------- reports

def _report(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(loaded_state(spark, data_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


def _report_by_booking(fn):
    """A report that joins or groups by booking, over tables laid out by booking (once per load)."""
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(buckets.by_booking(spark, loaded_state(spark, data_dir), batch_store(spark, data_dir)))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


clients_per_tier = _report(reports.clients_per_tier)
clients_per_city = _report(reports.clients_per_city)
clients_with_all_services = _report(reports.clients_with_all_services)
clients_with_every_activity = _report(reports.clients_with_every_activity)
client_service_coverage = _report(reports.client_service_coverage)
inactive_travellers = _report(reports.inactive_travellers)
client_total_spend = _report(reports.client_total_spend)
client_spend_by_year = _report(reports.client_spend_by_year)
top_wallet_in_tier = _report(reports.top_wallet_in_tier)
top_wallet_per_tier = _report(reports.top_wallet_per_tier)
cashback_liability_by_tier = _report(reports.cashback_liability_by_tier)
wallets_at_cap = _report(reports.wallets_at_cap)
revenue_by_year = _report(reports.revenue_by_year)
revenue_by_month = _report(reports.revenue_by_month)
revenue_by_tier = _report(reports.revenue_by_tier)
provider_revenue = _report(reports.provider_revenue)
revenue_by_year_and_provider = _report(reports.revenue_by_year_and_provider)
provider_revenue_by_kind = _report(reports.provider_revenue_by_kind)
trip_service_mix = _report_by_booking(reports.trip_service_mix)
bookings_without_details = _report_by_booking(reports.bookings_without_details)
bookings_with_several_kinds = _report_by_booking(reports.bookings_with_several_kinds)
repeated_details = _report_by_booking(reports.repeated_details)
largest_trips = _report(reports.largest_trips)
provider_reach = _report(reports.provider_reach)
idle_providers = _report(reports.idle_providers)
activity_bookings_with_client = _report(reports.activity_bookings_with_client)
approx_travellers_per_provider = _report(reports.approx_travellers_per_provider)
approx_spend_quantiles_by_tier = _report(reports.approx_spend_quantiles_by_tier)
approx_top_providers = _report(reports.approx_top_providers)
provider_guard_rates = _report(reports.provider_guard_rates)
cashback_by_month = _report(reports.cashback_by_month)
trip_itineraries = _report(reports.trip_itineraries)
hotel_guests_per_night = _report(reports.hotel_guests_per_night)


def replacement_providers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each booked service still to come, the provider on the same trip that can take over."""
    return trip_providers.replacement_providers(loaded_state(spark, data_dir), as_of)


trip_provider_plan = _report(trip_providers.trip_provider_plan)


# ---------------------------------------------------------------- several batches

def incremental_load(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    """Load the feeds as two batches split by seq; final provider and owner wallet per booking."""
    return batches.incremental_load(spark, read_feeds(spark, data_dir),
                                    f"{work_root(spark)}/wayfare/incremental-{_digest(data_dir, feeds_version(spark, data_dir), split)}", split)


def interleaved_retier_load(spark: SparkSession, data_dir: str, split: int | None = None,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load a first batch, re-tier every client, then load the rest at the new rates."""
    return batches.interleaved_retier_load(
        spark, read_feeds(spark, data_dir),
        f"{work_root(spark)}/wayfare/interleaved-{_digest(data_dir, feeds_version(spark, data_dir), split, as_of)}", split, as_of)


def late_parent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half the parents late, and list the messages whose verdict they changed."""
    return batches.late_parent_load(spark, read_feeds(spark, data_dir),
                                    f"{work_root(spark)}/wayfare/late-parents-{_digest(data_dir, feeds_version(spark, data_dir))}")


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of three batches added to and changed in the eight tables, read back as they stood after it."""
    return batches.table_history(spark, read_feeds(spark, data_dir),
                                 f"{work_root(spark)}/wayfare/history-{_digest(data_dir, feeds_version(spark, data_dir))}")


def yearly_retier_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashback replayed year by year with each client's tier re-derived at every year start."""
    return batches.yearly_retier_replay(loaded_state(spark, data_dir), _loaded_store(spark, data_dir))


def _corrected(spark: SparkSession, data_dir: str) -> tuple[LoadedState, DataFrame]:
    loaded = _loaded_store(spark, data_dir)
    store = TableStore(spark, f"{loaded.root}-corrected")
    return corrections.apply_corrections(LoadedState.read(loaded), loaded, store)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections that the load turned away, and log every value they changed."""
    return _corrected(spark, data_dir)[1]


def corrected_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets that are wrong because a booking or its trip was corrected after its cashback, and by how much."""
    return corrections.corrected_wallets(loaded_state(spark, data_dir), _loaded_store(spark, data_dir), _corrected(spark, data_dir)[0])


def revenue_changes(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    """What two loads of bookings, provider moves and corrections each change in the revenue per year and provider."""
    return revenue.revenue_changes(spark, read_feeds(spark, data_dir),
                                   f"{work_root(spark)}/wayfare/revenue-{_digest(data_dir, feeds_version(spark, data_dir), split)}", split)


# ---------------------------------------------------------------- catalog tables

def create_travel_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the eight empty typed tables in a new database, parents first."""
    return catalog.create_travel_tables(spark, catalog.new_database(spark))


def publish_travel_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the loaded tables to the catalog and return a register of all bookings read back by SQL."""
    catalog.publish_travel_tables(spark, loaded_state(spark, data_dir))
    return spark.sql(catalog.BOOKING_REGISTER)


def sql_capability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted details that their booking's final provider cannot serve, found with a SQL function."""
    state = loaded_state(spark, data_dir)
    catalog.publish_travel_tables(spark, state)
    spark.sql(catalog.PROVIDER_CAPABILITY)
    return spark.sql(catalog.UNSERVED_DETAILS, details=state.details())


def truncate_travel_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the tables from a batch load, then empty them, children first."""
    db = catalog.new_database(spark)
    catalog.create_travel_tables(spark, db)
    catalog.save_state(spark, db, loaded_state(spark, data_dir))
    return catalog.truncate_travel_tables(spark, db)


def drop_travel_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the tables and the quarantine from a batch load, then drop them, children first."""
    db = catalog.new_database(spark)
    catalog.create_travel_tables(spark, db)
    catalog.save_state(spark, db, loaded_state(spark, data_dir))
    return catalog.drop_travel_tables(spark, db)


# ---------------------------------------------------------------- streams

def _stream_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder of one stream job: its checkpoint, log and results (reused on restart)."""
    return f"{work_root(spark)}/wayfare/stream-{name}-{_digest(data_dir)}"


def stream_cashback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client wallets kept current from a stream of booking messages."""
    return streams.stream_cashback(spark, data_dir, _stream_root(spark, "cashback", data_dir))


def stream_wallet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clients whose wallets a stream of booking messages changed, and by how much."""
    return streams.stream_wallet_changes(spark, data_dir, _stream_root(spark, "wallet-changes", data_dir))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected booking messages of a stream, each with the rule it broke."""
    return streams.stream_quarantine(spark, data_dir, _stream_root(spark, "quarantine", data_dir))


def stream_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per booking year over a stream of booking messages."""
    return streams.stream_revenue_by_year(spark, data_dir, _stream_root(spark, "revenue", data_dir))


def stream_provider_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced bookings and revenue per provider as booked, over a stream of booking messages."""
    return streams.stream_provider_bookings(spark, data_dir, _stream_root(spark, "providers", data_dir))


def stream_tier_spend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """This year's spend and earned tier per client, over a stream of booking messages."""
    return streams.stream_tier_spend(spark, data_dir, _stream_root(spark, f"tiers-{as_of}", data_dir), as_of)


def stream_capability_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving details checked against the providers of bookings loaded once."""
    return streams.stream_capability_guard(spark, data_dir, _stream_root(spark, "guard", data_dir))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight feeds as streams applied to the loaded state; final provider and owner wallet per booking."""
    return streams.stream_ingest(spark, data_dir, _stream_root(spark, "ingest", data_dir))
