"""Physical plans stay in the JVM, pair nothing with everything, and push work to the scan."""

import os

import pytest

from data import data_root
from wayfare import jobs
from wayfare.plans import quality
from wayfare.sources.feeds import read_feeds

JOBS = ("client_total_spend", "clients_with_all_services", "clients_with_every_activity", "largest_trips",
        "revenue_by_year", "provider_reach", "wallet_ledger", "spend_to_next_tier", "tier_reassignment", "approx_top_providers",
        "approx_travellers_per_provider", "trip_service_mix", "check_foreign_key", "capability_guard")
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_pairing(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_yearly_filter_reaches_the_scan(spark):
    plan = _plan(jobs.spend_to_next_tier(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(booked_at), GreaterThanOrEqual(booked_at" in plan


def test_report_reads_only_its_columns(spark):
    plan = _plan(jobs.revenue_by_year(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<booked_at:timestamp_ntz,price:decimal(8,2)>" in plan


@pytest.mark.parametrize("name", ("trip_service_mix", "bookings_without_details", "bookings_with_several_kinds"))
def test_bookings_meet_their_details_without_a_shuffle(spark, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Bucketed: true" in plan and "Exchange hashpartitioning(booking_id" not in plan


def test_each_feed_is_parsed_in_one_scan(spark):
    feeds = read_feeds(spark, os.path.join(data_root(), "sf0.001"))
    for parsed, n_feeds in ((quality.conform_dates(feeds), 5), (quality.conform_types(feeds), 3)):
        plan = parsed._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == n_feeds
