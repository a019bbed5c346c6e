"""Stream jobs equal their batch jobs, whatever the grouping and order of arrival,
and a restart picks up only what is new."""

import os
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from compare import diff, rows_of_spark
from data import data_root
from wayfare import jobs
from wayfare.plans import reports
from wayfare.plans.load import apply_batch
from wayfare.sources.feeds import read_feeds
from wayfare.sources.store import TableStore
from wayfare.streaming import jobs as streams

PARENTS = ("tier_plans", "providers", "travellers", "trips")
DETAILS = ("activity_details", "hotel_details", "transport_details")


def _split_feed(src, dst_dir, feed, parts, lowest_last=True):
    """Write a feed as part files, later files holding lower seq numbers."""
    table = pq.read_table(os.path.join(src, f"{feed}.parquet")).sort_by("seq")
    os.makedirs(os.path.join(dst_dir, f"{feed}.parquet"), exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if lowest_last:
        chunks.reverse()
    return [(os.path.join(dst_dir, f"{feed}.parquet", f"part-{i:03d}.parquet"), c)
            for i, c in enumerate(chunks)]


def _write(path, table):
    pq.write_table(table, path)
    time.sleep(0.05)


@pytest.fixture
def source(scratch):
    src = os.path.join(data_root(), "sf0.001")
    dst = os.path.join(scratch, "feeds")
    os.makedirs(dst)
    for f in PARENTS:
        pq.write_table(pq.read_table(os.path.join(src, f"{f}.parquet")), os.path.join(dst, f"{f}.parquet"))
    pending = {f: _split_feed(src, dst, f, 3) for f in ("bookings",) + DETAILS}
    return dst, pending


def _batch(spark, data_dir, scratch, name):
    return apply_batch(spark, read_feeds(spark, data_dir), TableStore(spark, os.path.join(scratch, name)))


def test_stream_cashback_equals_batch_and_restarts(spark, scratch, source):
    data_dir, pending = source
    for path, t in pending["bookings"][:2]:
        _write(path, t)
    root = os.path.join(scratch, "stream")
    streams.stream_cashback(spark, data_dir, root, max_files_per_trigger=1)
    path, t = pending["bookings"][2]
    _write(path, t)
    got = rows_of_spark(streams.stream_cashback(spark, data_dir, root, max_files_per_trigger=1))
    for feed in DETAILS:
        for p, tt in pending[feed]:
            _write(p, tt)
    want = rows_of_spark(_batch(spark, data_dir, scratch, "batch").clients.select("client_id", "wallet"))
    assert got == want, diff(got, want)
    again = rows_of_spark(streams.stream_cashback(spark, data_dir, root, max_files_per_trigger=1))
    assert again == got


def test_booking_streams_equal_batch(spark, scratch, source):
    data_dir, pending = source
    for feed in ("bookings",) + DETAILS:
        for p, t in pending[feed]:
            _write(p, t)
    state = _batch(spark, data_dir, scratch, "batch")
    kw = dict(max_files_per_trigger=1)
    q = rows_of_spark(streams.stream_quarantine(spark, data_dir, os.path.join(scratch, "q"), **kw))
    want_q = rows_of_spark(state.quarantine.where("table_name = 'bookings'").select("seq", "rule"))
    assert q == want_q, diff(q, want_q)
    y = rows_of_spark(streams.stream_revenue_by_year(spark, data_dir, os.path.join(scratch, "y"), **kw))
    assert y == rows_of_spark(reports.revenue_by_year(state))
    p = rows_of_spark(streams.stream_provider_bookings(spark, data_dir, os.path.join(scratch, "p"), **kw))
    as_booked = state.bookings.withColumn("provider_id", state.bookings["booked_provider_id"])
    assert p == rows_of_spark(reports.provider_revenue(replace(state, bookings=as_booked)))


def test_wallet_changes_form_a_chain_and_are_published_once(spark, scratch, source):
    data_dir, pending = source
    root = os.path.join(scratch, "changes")
    for path, t in pending["bookings"]:
        _write(path, t)
        net = rows_of_spark(streams.stream_wallet_changes(spark, data_dir, root))
    wallets = streams.wallet_log(spark, root).read("wallets").collect()
    last = {}
    for r in sorted(wallets, key=lambda r: r.batch_id):
        assert last.get(r.client_id, r.wallet_before) == r.wallet_before != r.wallet
        last[r.client_id] = r.wallet
    assert len({r.batch_id for r in wallets}) == 3
    assert rows_of_spark(streams.stream_wallet_changes(spark, data_dir, root)) == net
    assert net == rows_of_spark(streams.stream_wallet_changes(spark, data_dir, os.path.join(scratch, "at-once")))


def test_stream_capability_guard_equals_batch(spark):
    data = os.path.join(data_root(), "sf0.001")
    assert rows_of_spark(jobs.stream_capability_guard(spark, data)) == rows_of_spark(jobs.capability_guard(spark, data))
