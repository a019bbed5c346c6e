"""Provider rules: capability lookup, the capability guard, and consolidation.

A provider offers a set of service kinds, written as a code over A (activity),
H (hotel) and T (transport). A detail of kind k may only be attached to a booking
whose current provider offers k (NULL capabilities are unknown and pass). When it
is, the booking moves to another provider already on the same trip that also
offers k, the one on the lowest booking id, so that each trip ends up with no more
providers than it started with.

Consolidation is sequential within a trip: a move changes the candidates of the
next detail. Trips are independent, so a trip is the unit of parallelism. Bookings
and details are brought together by trip, sorted by arrival and
walked in order, so the time for a trip grows with its details and a task holds
only one trip's current providers. Of the bookings without a detail, only the
lowest of each provider is kept, as no other can ever be chosen.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.parse import contains_kind


def provider_capabilities(provider_ids: DataFrame, providers: DataFrame) -> DataFrame:
    """Capability code of each provider id, NULL when the id is unknown.

    ``provider_ids`` has a ``provider_id`` column; ``providers`` is the loaded table.
    """
    ids = provider_ids.select("provider_id").where(F.col("provider_id").isNotNull()).distinct()
    return ids.join(providers.select("provider_id", "capabilities"), "provider_id", "left")


def capability_guard(details: DataFrame, bookings: DataFrame, providers: DataFrame) -> DataFrame:
    """Single-pass check of each detail against its booking's provider as it stands.

    ``details``: seq, kind, booking_id. Returns seq, kind, booking_id,
    provider_id, accepted. A NULL provider fails; NULL capabilities pass.
    """
    caps = providers.select("provider_id", "capabilities")
    joined = details.join(bookings.select("booking_id", "provider_id"), "booking_id", "left") \
        .join(caps, "provider_id", "left")
    accepted = F.col("provider_id").isNotNull() & F.coalesce(
        contains_kind(F.col("capabilities"), F.col("kind")), F.lit(True))
    return joined.select("seq", "kind", "booking_id", "provider_id", accepted.alias("accepted"))


def _as_is(name: str, df: DataFrame) -> DataFrame:
    return df


WALK_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in [
    ("row_type", T.StringType()), ("seq", T.LongType()), ("kind", T.StringType()),
    ("booking_id", T.LongType()), ("trip_id", T.LongType()), ("provider_id", T.LongType()),
    ("accepted", T.BooleanType())]])
WALK_TYPES = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]


def _walk_trips(batches):
    """Fold rows sorted by trip, then bookings (by id) before details (by seq).

    Per trip it keeps each booking's current provider, the capabilities of the
    trip's providers, and for every provider a heap of the booking ids it holds
    (stale entries are skipped when they surface). A detail's candidate is the
    capable provider, other than the booking's own, whose lowest held booking
    id is smallest. Of a provider's bookings without a detail, only the first is kept.
    Emits one 'check' row per detail and one 'move' row per booking whose provider changed.
    """
    trip = None
    at, start, caps, held, spare = {}, {}, {}, {}, set()

    def moves():
        return [("move", None, None, b, trip, q, None) for b, q in at.items() if q != start[b]]

    def as_rows(found):
        columns = zip(*found) if found else [()] * len(WALK_TYPES)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, WALK_TYPES)], names=WALK_SCHEMA.fieldNames())

    for batch in batches:
        out = []
        columns = [c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns]
        for of_trip, part, order, b, provider, provided, capabilities, kind, has_detail in zip(*columns):
            if of_trip != trip:
                out.extend(moves())
                trip, at, start, caps, held, spare = of_trip, {}, {}, {}, {}, set()
            if part == 0:
                q = provider if provided else None
                if not has_detail:
                    if q is None or q in spare:
                        continue
                    spare.add(q)
                at[b] = start[b] = q
                if q is not None:
                    caps[q] = capabilities
                    heapq.heappush(held.setdefault(q, []), b)
                continue
            p = at.get(b)
            ok = p is not None and (caps.get(p) is None or kind in caps[p])
            out.append(("check", order, kind, b, trip, p, ok))
            if not ok:
                continue
            best = None
            for q, heap in held.items():
                if q == p or caps.get(q) is None or kind not in caps[q]:
                    continue
                while heap and at.get(heap[0]) != q:
                    heapq.heappop(heap)
                if heap and (best is None or heap[0] < best[0]):
                    best = (heap[0], q)
            if best is not None:
                at[b] = best[1]
                heapq.heappush(held[best[1]], b)
        yield as_rows(out)
    yield as_rows(moves())


def provider_consolidation(details: DataFrame, bookings: DataFrame, providers: DataFrame,
                           materialize=_as_is) -> tuple[DataFrame, DataFrame]:
    """Guard and consolidate details, trip by trip, in seq order.

    details:   seq, kind, booking_id of details that passed their row checks, and
               trip_id, if it is known already.
    bookings:  booking_id, trip_id, provider_id (current) of every accepted booking.
    providers: the loaded provider table.

    Returns ``(checks, moves)``. ``checks`` has one row per detail: seq, kind,
    booking_id, trip_id, provider_id (the booking's provider when the detail was
    checked) and accepted. ``moves`` has booking_id and provider_id for every
    booking whose provider changed.

    ``materialize(name, df)`` may store an intermediate result and return it
    read back (for example to a table store); both outputs then share one
    walk over the trips instead of repeating it.
    """
    if "trip_id" not in details.columns:
        details = details.join(bookings.select("booking_id", "trip_id"), "booking_id")
    walked = materialize("trip_walks", _walk_rows(details, bookings, providers).mapInArrow(_walk_trips, WALK_SCHEMA))
    checks = walked.where(F.col("row_type") == "check") \
        .select("seq", "kind", "booking_id", "trip_id", "provider_id", "accepted")
    return checks, walked.where(F.col("row_type") == "move").select("booking_id", "provider_id")


def _walk_rows(details: DataFrame, bookings: DataFrame, providers: DataFrame) -> DataFrame:
    """The bookings and details of each trip with details, together and in the order they are walked.

    Both are shuffled by trip once; all that follows happens where they lie.
    """
    booked = bookings.select("booking_id", "trip_id", "provider_id") \
        .join(providers.select("provider_id", "capabilities"), "provider_id", "left") \
        .select("trip_id", F.lit(0).alias("part"), F.col("booking_id").alias("ord"), "booking_id", "provider_id",
                "capabilities", F.lit(None).cast("string").alias("kind"))
    asked = details.select("trip_id", F.lit(1).alias("part"), F.col("seq").alias("ord"), "booking_id",
                           F.lit(None).cast("long").alias("provider_id"), F.lit(None).cast("string").alias("capabilities"), "kind")
    has_detail = F.max("part").over(Window.partitionBy("trip_id", "booking_id")) == 1
    return booked.unionByName(asked).repartition("trip_id") \
        .withColumn("has_detail", has_detail) \
        .withColumn("walked", F.max("part").over(Window.partitionBy("trip_id")) == 1).where("walked") \
        .select("trip_id", "part", "ord", "booking_id", F.coalesce("provider_id", F.lit(0).cast("long")).alias("provider_id"),
                F.col("provider_id").isNotNull().alias("provided"), "capabilities", "kind", "has_detail") \
        .sortWithinPartitions("trip_id", "part", "ord")
