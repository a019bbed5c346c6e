"""Text that only looks like a value up to a trailing control character is malformed, and never stops a load."""

import os

import pytest
from data import data_root
from pyspark.sql import functions as F
from wayfare import jobs
from wayfare.functions.parse import parse_date, parse_decimal, parse_timestamp
from wayfare.plans.load import apply_batch
from wayfare.sources.feeds import read_feeds
from wayfare.sources.store import TableStore

ENDINGS = ["\n", "\r\n", "\t", "\x00", " "]


@pytest.mark.parametrize("text,parse", [
    ("12", lambda c: parse_decimal(c, 5, 2)), ("2023-01-01", parse_date), ("2023-01-01", parse_timestamp),
    ("2023-01-01 10:00:00", parse_timestamp)])
def test_trailing_control_characters_are_bad(spark, text, parse):
    rows = spark.createDataFrame([(text + e,) for e in ENDINGS], "t string")
    value, bad = parse(F.col("t"))
    assert [tuple(r) for r in rows.select(value, bad).collect()] == [(None, True)] * len(ENDINGS)


def test_such_a_booking_is_quarantined(spark, scratch):
    feeds = read_feeds(spark, os.path.join(data_root(), "sf0.001"))
    # A made-up delivery: one booking's time ends with a line break.
    seq = feeds.bookings.where("booked_at is not null").agg(F.min("seq")).first()[0]
    broken = feeds.bookings.withColumn("booked_at", F.when(F.col("seq") == seq, "2023-01-01\n").otherwise(F.col("booked_at")))
    state = apply_batch(spark, type(feeds)(**{**feeds.__dict__, "bookings": broken}), TableStore(spark, scratch + "/state"))
    assert state.quarantine.where((F.col("table_name") == "bookings") & (F.col("seq") == seq)).first()["rule"] == "type"


def test_a_changed_feed_is_loaded_again(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    for feed, rows in read_feeds(spark, source).__dict__.items():
        rows.write.parquet(f"{scratch}/{feed}.parquet")
    before = jobs.ingest_bookings(spark, scratch).count()
    spark.read.parquet(f"{source}/bookings.parquet").where("seq % 2 = 0").write.mode("overwrite").parquet(f"{scratch}/bookings.parquet")
    assert jobs.ingest_bookings(spark, scratch).count() < before
