"""Revenue per booking year and provider, kept current by adding up changes.

Each step (a batch, or corrections) stores what it changed, summed by year and
provider, and nothing else. Reports add up these sums and never read the bookings again.
A booking that moves to another provider, or whose price is corrected, is taken from one group and
added to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.plans.batches import median_seq
from wayfare.plans.corrections import corrected_keys, corrected_rows
from wayfare.plans.load import STATE_SCHEMAS, LoadedState, apply_batch
from wayfare.schema import BOOKINGS, DETAIL_SPECS
from wayfare.sources.feeds import Feeds
from wayfare.sources.store import TableStore

SUM = T.DecimalType(18, 2)


class RevenueSummary:
    """A log of changes to the number and sum of priced bookings, one table for each step."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def record(self, step: int, added: DataFrame, removed: DataFrame) -> None:
        """Store what replacing bookings ``removed`` by ``added`` (booked_at, provider_id, price) changes.

        A step that is already stored is left as it is, so repeating it changes nothing.
        """
        parts = [rows.where("price is not null").select(F.year("booked_at").alias("year"), "provider_id", "price", F.lit(sign).alias("n"))
                 for rows, sign in ((added, 1), (removed, -1))]
        sums = parts[0].unionByName(parts[1]).groupBy("year", "provider_id").agg(
            F.sum("n").alias("bookings_change"), F.sum(F.col("price") * F.col("n")).cast(SUM).alias("revenue_change"))
        self.store.write(f"step-{step}", sums.where("bookings_change != 0 or revenue_change != 0"))

    def changes(self, steps: range) -> DataFrame:
        """step, year, provider_id, bookings_change and revenue_change of the given steps."""
        parts = [self.store.read(f"step-{n}").select(F.lit(n).alias("step"), "*") for n in steps]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def revenue(self, steps: range, *by: str) -> DataFrame:
        """Priced bookings and their revenue after ``steps``, by ``year``, ``provider_id`` or both."""
        return self.changes(steps).groupBy(*by).agg(F.sum("bookings_change").alias("n_bookings"), F.sum("revenue_change").cast(SUM).alias("revenue")) \
            .where("n_bookings != 0")


def record_batch(summary: RevenueSummary, step: int, before: LoadedState | None, store: TableStore) -> None:
    """Record what the batch of ``store`` did: its own bookings, and its moves of those ``before`` it."""
    columns = ("booked_at", "provider_id", "price")
    added = store.read("bookings", STATE_SCHEMAS["bookings"]).select(*columns)
    removed = added.limit(0)
    if before is not None:
        moves = store.read("moved_bookings").withColumnRenamed("provider_id", "to")
        moved = summary.store.write(f"moved-{step}", before.bookings.select("booking_id", *columns).join(moves, "booking_id"))
        added = added.unionByName(moved.select("booked_at", F.col("to").alias("provider_id"), "price"))
        removed = moved.select(*columns)
    summary.record(step, added, removed)


def revenue_changes(spark: SparkSession, feeds: Feeds, root: str, split: int | None = None) -> DataFrame:
    """Load parents with half of the bookings, the other half, and the details; then apply late corrections.

    Returns what each of the four steps changed in the revenue summary: step, year,
    provider_id, bookings_change and revenue_change. ``split`` is the first seq of the second half.
    """
    split = median_seq(feeds.bookings) if split is None else split
    summary, details = RevenueSummary(spark, f"{root}/revenue"), [s.feed for s in DETAIL_SPECS.values()]
    early, late = feeds.where(F.col("seq") < split).bookings, feeds.where(F.col("seq") >= split).bookings
    parents = feeds.only("tier_plans", "providers", "travellers", "trips")
    batches = [Feeds(**{**vars(parents), "bookings": early}), Feeds(**{**vars(feeds.only()), "bookings": late}), feeds.only(*details)]
    state, stores = None, []
    for step, batch in enumerate(batches, 1):
        stores.append(TableStore(spark, f"{root}/batch-{step}"))
        before, state = state, apply_batch(spark, batch, stores[-1], state)
        record_batch(summary, step, before, stores[-1])

    checked = stores[0].read("checked_bookings").unionByName(stores[1].read("checked_bookings"))
    store = TableStore(spark, f"{root}/corrections")
    keys = store.write("corrected_keys", corrected_keys(checked, BOOKINGS))
    held = store.write("bookings_to_correct", state.bookings.select(*BOOKINGS.typed_schema.fieldNames()).join(keys, "booking_id", "left_semi"))
    corrected = store.write("corrected_bookings", corrected_rows(held, checked, BOOKINGS, keys))
    replaced = held.join(corrected, "booking_id", "left_semi")
    summary.record(4, corrected.select("new.*"), replaced)
    return summary.changes(range(1, 5))
