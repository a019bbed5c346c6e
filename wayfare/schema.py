"""Schemas of the raw feeds and of the loaded travel tables, with the loading rules.

Every raw feed is a table of messages: each row carries ``seq``, its arrival number.
Rows sharing a ``seq`` are copies of one message delivered twice. Values arrive as
text (except ids, head counts and ``seq``); the loaded tables hold typed values.

The rules beside each column are declarative: ``plans.load`` turns them into Spark
column expressions, and the quarantine reports the first rule a message broke.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Order in which the rules are checked; a rejected message reports the first it broke.
RULES = ("type", "length", "required", "allowed", "range",
         "reference", "lookup", "key", "capability")

# Loyalty tier names, and the capability codes of providers over
# A (activity), H (hotel) and T (transport).
TIER_NAMES = ("BASIC", "PLUS", "ELITE")
CAPABILITY_CODES = ("A", "H", "T", "AH", "AT", "HT", "AHT")

# Service kinds, one per detail feed.
KINDS = ("A", "H", "T")

# Wallets never exceed the largest value of a NUMERIC(5,2) column.
WALLET_CAP = "999.99"

# Yearly spend thresholds for re-tiering; both are strict lower bounds.
PLUS_THRESHOLD = "5000"
ELITE_THRESHOLD = "10000"


@dataclass(frozen=True)
class ColumnRule:
    """How one raw column is parsed and checked.

    parse: "id" (long, kept), "text", "date", "timestamp", or ("decimal", p, s)
    for text holding a fixed-point number, or ("count", p) for an integer head
    count that must fit p digits.
    bound: a range rule over the parsed value, e.g. (">", "0") or ("between", "0", "100").
    """

    name: str
    parse: object = "text"
    max_length: int | None = None
    required: bool = False
    allowed: tuple[str, ...] | None = None
    bound: tuple | None = None


@dataclass(frozen=True)
class FeedSpec:
    """A raw feed and the typed table it loads into."""

    feed: str
    table: str
    key: str | None
    columns: tuple[ColumnRule, ...]
    raw_schema: T.StructType
    typed_schema: T.StructType
    references: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent table, parent key)


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I = T.StringType(), T.LongType(), T.IntegerType()
MONEY5 = T.DecimalType(5, 2)
MONEY8 = T.DecimalType(8, 2)
COUNT3 = T.DecimalType(3, 0)
SPEND = T.DecimalType(18, 2)

TIER_PLANS = FeedSpec(
    feed="tier_plans", table="tiers", key="tier",
    columns=(
        ColumnRule("tier", "text", max_length=15, allowed=TIER_NAMES),
        ColumnRule("fee", ("decimal", 5, 2), bound=(">", "0")),
        ColumnRule("cashback_pct", ("decimal", 3, 0), bound=("between", "0", "100")),
    ),
    raw_schema=_struct([("tier", S), ("fee", S), ("cashback_pct", S), ("seq", L)]),
    typed_schema=_struct([("tier", S), ("fee", MONEY5), ("cashback_pct", COUNT3)]),
)

PROVIDERS = FeedSpec(
    feed="providers", table="providers", key="provider_id",
    columns=(
        ColumnRule("provider_id", "id"),
        ColumnRule("name", "text", max_length=15, required=True),
        ColumnRule("capabilities", "text", allowed=CAPABILITY_CODES),
    ),
    raw_schema=_struct([("provider_id", L), ("name", S), ("capabilities", S), ("seq", L)]),
    typed_schema=_struct([("provider_id", L), ("name", S), ("capabilities", S)]),
)

TRAVELLERS = FeedSpec(
    feed="travellers", table="clients", key="client_id",
    columns=(
        ColumnRule("client_id", "id"),
        ColumnRule("last_name", "text", max_length=15, required=True),
        ColumnRule("first_name", "text", max_length=15, required=True),
        ColumnRule("email", "text", max_length=50, required=True),
        ColumnRule("birth_date", "date"),
        ColumnRule("city", "text", max_length=15),
        ColumnRule("wallet", ("decimal", 5, 2), bound=(">=", "0")),
        ColumnRule("tier", "text"),
        ColumnRule("subscribed_on", "date", required=True),
    ),
    raw_schema=_struct([("client_id", L), ("last_name", S), ("first_name", S), ("email", S),
                        ("birth_date", S), ("city", S), ("wallet", S), ("tier", S),
                        ("subscribed_on", S), ("seq", L)]),
    typed_schema=_struct([("client_id", L), ("last_name", S), ("first_name", S), ("email", S),
                          ("birth_date", T.DateType()), ("city", S), ("wallet", MONEY5),
                          ("tier", S), ("subscribed_on", T.DateType())]),
    references=(("tier", "tiers", "tier"),),
)

TRIPS = FeedSpec(
    feed="trips", table="trips", key="trip_id",
    columns=(ColumnRule("trip_id", "id"), ColumnRule("client_id", "id")),
    raw_schema=_struct([("trip_id", L), ("client_id", L), ("seq", L)]),
    typed_schema=_struct([("trip_id", L), ("client_id", L)]),
    references=(("client_id", "clients", "client_id"),),
)

BOOKINGS = FeedSpec(
    feed="bookings", table="bookings", key="booking_id",
    columns=(
        ColumnRule("booking_id", "id"),
        ColumnRule("booked_at", "timestamp", required=True),
        ColumnRule("price", ("decimal", 8, 2), bound=(">=", "0")),
        ColumnRule("adults", ("count", 3), bound=(">", "0")),
        ColumnRule("children", ("count", 3), bound=(">=", "0")),
        ColumnRule("trip_id", "id"),
        ColumnRule("provider_id", "id"),
    ),
    raw_schema=_struct([("booking_id", L), ("booked_at", S), ("price", S), ("adults", I),
                        ("children", I), ("trip_id", L), ("provider_id", L), ("seq", L)]),
    typed_schema=_struct([("booking_id", L), ("booked_at", T.TimestampNTZType()),
                          ("price", MONEY8), ("adults", COUNT3), ("children", COUNT3),
                          ("trip_id", L), ("provider_id", L)]),
    references=(("trip_id", "trips", "trip_id"), ("provider_id", "providers", "provider_id")),
)

ACTIVITY_DETAILS = FeedSpec(
    feed="activity_details", table="activity_details", key=None,
    columns=(
        ColumnRule("booking_id", "id"),
        ColumnRule("activity_date", "date", required=True),
        ColumnRule("address", "text", max_length=200, required=True),
    ),
    raw_schema=_struct([("booking_id", L), ("activity_date", S), ("address", S), ("seq", L)]),
    typed_schema=_struct([("booking_id", L), ("activity_date", T.DateType()), ("address", S)]),
    references=(("booking_id", "bookings", "booking_id"),),
)

HOTEL_DETAILS = FeedSpec(
    feed="hotel_details", table="hotel_details", key=None,
    columns=(
        ColumnRule("booking_id", "id"),
        ColumnRule("departure_date", "date", required=True),
        ColumnRule("arrival_date", "date", required=True),
        ColumnRule("address", "text", max_length=200, required=True),
    ),
    raw_schema=_struct([("booking_id", L), ("departure_date", S), ("arrival_date", S),
                        ("address", S), ("seq", L)]),
    typed_schema=_struct([("booking_id", L), ("departure_date", T.DateType()),
                          ("arrival_date", T.DateType()), ("address", S)]),
    references=(("booking_id", "bookings", "booking_id"),),
)

TRANSPORT_DETAILS = FeedSpec(
    feed="transport_details", table="transport_details", key=None,
    columns=(
        ColumnRule("booking_id", "id"),
        ColumnRule("departure_date", "date", required=True),
        ColumnRule("return_date", "date", required=True),
        ColumnRule("departure_address", "text", max_length=200, required=True),
        ColumnRule("return_address", "text", max_length=200, required=True),
    ),
    raw_schema=_struct([("booking_id", L), ("departure_date", S), ("return_date", S),
                        ("departure_address", S), ("return_address", S), ("seq", L)]),
    typed_schema=_struct([("booking_id", L), ("departure_date", T.DateType()),
                          ("return_date", T.DateType()), ("departure_address", S),
                          ("return_address", S)]),
    references=(("booking_id", "bookings", "booking_id"),),
)

# Detail feeds by the kind of service they describe.
DETAIL_SPECS = {"A": ACTIVITY_DETAILS, "H": HOTEL_DETAILS, "T": TRANSPORT_DETAILS}

# Parent feeds first, then bookings, then details: the order a batch is applied in.
FEEDS = (TIER_PLANS, PROVIDERS, TRAVELLERS, TRIPS, BOOKINGS,
         ACTIVITY_DETAILS, HOTEL_DETAILS, TRANSPORT_DETAILS)
FEED_BY_NAME = {f.feed: f for f in FEEDS}

# The typed tables of a loaded state, parents before children.
TABLES = ("tiers", "clients", "trips", "providers", "bookings",
          "activity_details", "transport_details", "hotel_details")
TYPED_SCHEMAS = {f.table: f.typed_schema for f in FEEDS}

QUARANTINE_SCHEMA = _struct([("table_name", S), ("seq", L), ("rule", S)])
