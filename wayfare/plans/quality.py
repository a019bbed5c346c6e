"""Data-quality views of the raw feeds and of a batch load.

They explain the quarantine: which text failed to parse, which required values
were missing, which codes fell outside their lists, which references and
lookups found nothing, and which keys were already taken.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.parse import parse_count, parse_date, parse_decimal, parse_timestamp
from wayfare.operators.rules import conform
from wayfare.schema import FEEDS, FEED_BY_NAME
from wayfare.sources.feeds import Feeds, distinct_messages
from wayfare.sources.store import TableStore


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def redelivered_rows(feeds: Feeds) -> DataFrame:
    """Rows, distinct messages and redelivered copies per raw feed."""
    parts = [feeds.get(f.feed).agg(F.count("*").alias("n_rows"),
                                   F.countDistinct("seq").alias("n_messages"))
             .select(F.lit(f.feed).alias("table_name"), "n_rows", "n_messages")
             for f in FEEDS]
    return _union(parts).withColumn("n_redelivered", F.col("n_rows") - F.col("n_messages"))


# Date and timestamp columns of the raw feeds, and the fixed-point columns with
# their precision and scale.
DATE_COLUMNS = (("travellers", "birth_date"), ("travellers", "subscribed_on"),
                ("bookings", "booked_at"), ("activity_details", "activity_date"),
                ("hotel_details", "departure_date"), ("hotel_details", "arrival_date"),
                ("transport_details", "departure_date"), ("transport_details", "return_date"))
NUMBER_COLUMNS = (("tier_plans", "fee", 5, 2), ("tier_plans", "cashback_pct", 3, 0),
                  ("travellers", "wallet", 5, 2), ("bookings", "price", 8, 2),
                  ("bookings", "adults", 3, 0), ("bookings", "children", 3, 0))


def _parsed(feeds: Feeds, columns: dict[tuple[str, str], tuple[Column, Column]], kind: T.DataType) -> DataFrame:
    """The text, value and fault of each of ``columns`` (table, column); every feed is read once."""
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"), value.cast(kind).alias("value"), bad.alias("bad"))
                  for (t, c), (value, bad) in columns.items() if t == table]
        parts.append(distinct_messages(feeds.get(table)).select(F.lit(table).alias("table_name"), "seq", F.inline(F.array(*values))))
    return _union(parts)


def conform_dates(feeds: Feeds) -> DataFrame:
    return _parsed(feeds, {(t, c): (parse_timestamp if c == "booked_at" else parse_date)(F.col(c)) for t, c in DATE_COLUMNS}, T.TimestampNTZType())


def conform_types(feeds: Feeds) -> DataFrame:
    return _parsed(feeds, {(t, c): parse_count(F.col(c), p) if c in ("adults", "children") else parse_decimal(F.col(c), p, s)
                           for t, c, p, s in NUMBER_COLUMNS}, T.DecimalType(8, 2))


def row_failures(feeds: Feeds, names: tuple[str, ...]) -> DataFrame:
    """Every broken row rule of the named feeds: table_name, seq, rule, column_name, value."""
    parts = []
    for name in names:
        c = conform(distinct_messages(feeds.get(name)), FEED_BY_NAME[name], with_failures=True)
        parts.append(c.select(F.lit(name).alias("table_name"), "seq", F.explode("failures").alias("f"))
                     .select("table_name", "seq", "f.rule", "f.column_name", "f.value"))
    return _union(parts)


def check_not_null(feeds: Feeds) -> DataFrame:
    names = ("travellers", "providers", "bookings", "activity_details", "hotel_details", "transport_details")
    return row_failures(feeds, names).where(F.col("rule") == "required") \
        .select("table_name", "seq", "column_name")


def check_allowed_values(feeds: Feeds) -> DataFrame:
    return row_failures(feeds, ("tier_plans", "providers")).where(F.col("rule") == "allowed") \
        .select("table_name", "seq", "column_name", "value")


def check_range(feeds: Feeds) -> DataFrame:
    return row_failures(feeds, ("tier_plans", "travellers", "bookings")).where(F.col("rule") == "range") \
        .select("table_name", "seq", "column_name", F.col("value").cast(T.DecimalType(8, 2)).alias("value"))


# Rules that come after the row rules: a message that broke only these passed its row rules.
_LATER_RULES = ("reference", "lookup", "key", "capability")


def _passes_row_rules():
    return F.col("rule").isNull() | F.col("rule").isin(*_LATER_RULES)


def check_foreign_key(store: TableStore) -> DataFrame:
    """Non-NULL references, of messages passing their row rules, that match no accepted parent."""
    def refs(checked, table, column, known, kind=None):
        c = store.read(checked).where(_passes_row_rules())
        if kind:
            c = c.where(F.col("kind") == kind)
        return c.where(F.col(column).isNotNull() & F.col(known).isNull()) \
            .select(F.lit(table).alias("table_name"), "seq", F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"))
    return _union([
        refs("checked_travellers", "travellers", "tier", "tier_known"),
        refs("checked_trips", "trips", "client_id", "client_known"),
        refs("checked_bookings", "bookings", "trip_id", "trip_known"),
        refs("checked_bookings", "bookings", "provider_id", "provider_known"),
        refs("checked_details", "activity_details", "booking_id", "booking_known", "A"),
        refs("checked_details", "hotel_details", "booking_id", "booking_known", "H"),
        refs("checked_details", "transport_details", "booking_id", "booking_known", "T"),
    ])


def check_primary_key(store: TableStore) -> DataFrame:
    """Messages that lost their key, with the seq that holds it."""
    keys = (("tier_plans", "tier"), ("providers", "provider_id"), ("travellers", "client_id"),
            ("trips", "trip_id"), ("bookings", "booking_id"))
    return _union([
        store.read(f"checked_{t}").where(F.col("rule") == "key")
        .select(F.lit(t).alias("table_name"), "seq", F.col(k).cast("string").alias("key_value"),
                F.when(F.col(k).isNotNull(), F.col("kept_seq")).alias("kept_seq"))
        for t, k in keys])


def lookup_exactly_one(store: TableStore) -> DataFrame:
    kind_feed = F.when(F.col("kind") == "A", "activity_details") \
        .when(F.col("kind") == "H", "hotel_details").otherwise("transport_details")
    b = store.read("checked_bookings").where(F.col("rule") == "lookup") \
        .select(F.lit("bookings").alias("table_name"), "seq", F.col("lookup_reason").alias("reason"))
    d = store.read("checked_details").where(F.col("rule") == "lookup") \
        .select(kind_feed.alias("table_name"), "seq", F.col("lookup_reason").alias("reason"))
    return b.unionByName(d)


def rejection_summary(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("table_name", "rule").agg(F.count("*").alias("n_rejected"))


def rejection_root_causes(store: TableStore) -> DataFrame:
    """The faults behind messages rejected for a missing parent, and what each one blocks.

    References run from details to bookings, trips, travellers and tiers, so the faults
    are handed down one table at a time. A parent that was never accepted is judged by its
    earliest message; if there is none, the fault is that it was never sent.
    """
    root = F.lit(None).cast("struct<root_table: string, root_key: string, rule: string>")

    def rejected(table: str) -> DataFrame:
        return store.read(f"checked_{table}").where(F.col("rule").isNotNull()).withColumn("root", root)

    def first_faults(rows: DataFrame, table: str, key: str) -> DataFrame:
        own = F.struct(F.lit(table).alias("root_table"), F.col(key).cast("string").alias("root_key"), "rule")
        return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_parent")) \
            .agg(F.min_by(F.coalesce("root", own), "seq").alias("_fault"))

    def trace(rows: DataFrame, column: str, faults: DataFrame, table: str, blocked=F.lit(True)) -> DataFrame:
        never = F.struct(F.lit(table).alias("root_table"), F.col(column).cast("string").alias("root_key"),
                         F.lit("never sent").alias("rule"))
        by_this = (F.col("rule") == "reference") & blocked
        return rows.join(faults, F.when(by_this, F.col(column)) == F.col("_parent"), "left") \
            .withColumn("root", F.when(by_this, F.coalesce("_fault", never)).otherwise(F.col("root"))) \
            .drop("_parent", "_fault")

    tiers = first_faults(rejected("tier_plans"), "tier_plans", "tier")
    travellers = trace(rejected("travellers"), "tier", tiers, "tier_plans")
    trips = trace(rejected("trips"), "client_id", first_faults(travellers, "travellers", "client_id"), "travellers")
    no_trip = F.col("trip_id").isNotNull() & F.col("trip_known").isNull()
    bookings = trace(rejected("bookings"), "trip_id", first_faults(trips, "trips", "trip_id"), "trips", no_trip)
    providers = first_faults(rejected("providers"), "providers", "provider_id")
    bookings = trace(bookings, "provider_id", providers, "providers", ~no_trip)
    details = trace(rejected("details"), "booking_id", first_faults(bookings, "bookings", "booking_id"), "bookings")

    nothing = F.lit(None).cast("decimal(8,2)")
    blocked = _union([rows.where(F.col("root").isNotNull() & (F.col("rule") == "reference"))
                      .select("root.*", F.lit(int(rows is bookings)).alias("booking"),
                              (F.col("price") if rows is bookings else nothing).alias("price"))
                      for rows in (travellers, trips, bookings, details)])
    return blocked.groupBy("root_table", "root_key", "rule").agg(
        F.count("*").alias("n_blocked"), F.sum("booking").alias("n_bookings"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(18,2)").alias("blocked_price"))
