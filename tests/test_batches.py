"""Several batches, catalog tables and the estimating reports."""

import math
import os

import pytest
from pyspark.sql import functions as F
from data import data_root
from wayfare import jobs
from wayfare.plans import catalog, reports
from wayfare.plans.load import apply_batch
from wayfare.sources.feeds import read_feeds
from wayfare.sources.store import TableStore

DATA = "sf0.001"


def _dir(folder=DATA):
    return os.path.join(data_root(), folder)


def test_second_batch_writes_only_what_it_adds(spark, scratch):
    feeds = read_feeds(spark, _dir())
    split = feeds.bookings.selectExpr("percentile(seq, 0.95)").first()[0]
    first_store, second_store = (TableStore(spark, f"{scratch}/{n}") for n in ("first", "second"))
    first = apply_batch(spark, feeds.where(F.col("seq") < split), first_store)

    def files():
        return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns
                for d, _, names in os.walk(f"{scratch}/first") for n in names}

    before = files()
    state = apply_batch(spark, feeds.where(F.col("seq") >= split), second_store, first)
    assert files() == before
    for table in ("bookings", "hotel_details", "quarantine", "guard_log"):
        added = second_store.read(table)
        assert added.where(F.col("seq") < split).isEmpty()
        assert getattr(state, table).count() == first_store.read(table).count() + added.count()


def test_catalog_tables_lifecycle(spark):
    db = catalog.new_database(spark)
    created = catalog.create_travel_tables(spark, db).collect()
    assert [r.table_name for r in created] == catalog.table_names() and all(r.n_rows == 0 for r in created)
    with pytest.raises(Exception):
        catalog.create_travel_tables(spark, db)
    catalog.save_state(spark, db, jobs.loaded_state(spark, _dir()))
    spark.sql(f"DROP TABLE {db}.travel_hotel_details")
    truncated = catalog.truncate_travel_tables(spark, db).collect()
    assert "travel_hotel_details" not in [r.table_name for r in truncated]
    assert all(r.n_rows == 0 for r in truncated) and len(truncated) == 7
    dropped = catalog.drop_travel_tables(spark, db).collect()
    assert [r.table_name for r in dropped][0] == "travel_quarantine"
    assert not any(spark.catalog.tableExists(f"{db}.{t}") for t in catalog.table_names())


def test_estimates_within_bounds(spark):
    state = jobs.loaded_state(spark, _dir("sf0.01"))
    exact = {r.provider_id: r.n_clients for r in reports.provider_reach(state).collect()}
    est = {r.provider_id: r.n_clients_est for r in reports.approx_travellers_per_provider(state).collect()}
    assert set(est) == set(exact)
    for p, n in exact.items():
        assert (est[p] == n) if n < 100 else abs(est[p] - n) <= 0.05 * n
    counts = {r.provider_id: r.n for r in state.bookings.where(F.col("provider_id").isNotNull())
              .groupBy("provider_id").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    top = {r.provider_id: r.share_est for r in reports.approx_top_providers(state).collect()}
    assert {p for p, n in counts.items() if n / total >= 0.01} <= set(top)
    assert all(counts[p] / total >= 0.005 and abs(s - counts[p] / total) <= 0.001 for p, s in top.items())
    spend = {}
    for r in reports.client_total_spend(state).join(state.clients.select("client_id", "tier"), "client_id").collect():
        if r.total_spend is not None:
            spend.setdefault(r.tier, []).append(float(r.total_spend))
    for r in reports.approx_spend_quantiles_by_tier(state).collect():
        values = sorted(spend[r.tier])
        n = len(values)
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            lo = values[min(max(math.floor((q - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= got <= hi
