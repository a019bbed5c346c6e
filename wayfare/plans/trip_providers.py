"""Who else on a trip could serve a booking, and the fewest providers a trip can do with.

A set of service kinds is a number with one bit for each kind, so there are eight sets.
A provider ``offers`` one of them (none if its capabilities are unknown) and a
booking ``needs`` that of its accepted details. Both plans work on sums over these
sets, which combine before the shuffle, so a trip of any size is no burden to a task.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.parse import contains_kind
from wayfare.plans.load import LoadedState

KIND_BITS = {"A": 1, "H": 2, "T": 4}
SETS = range(1, 8)

#: Every choice of sets of which none holds another. A best plan relies on the providers of one of them.
CHOICES = [sets for n in range(4) for sets in combinations(SETS, n)
           if not any(a & b in (a, b) for a, b in combinations(sets, 2))]


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), number)


def _bits(numbers) -> int:
    return sum(1 << n for n in numbers)


def _offers(providers: DataFrame) -> DataFrame:
    """The set that each provider offers; none if its capabilities are NULL."""
    has = [F.when(contains_kind(F.col("capabilities"), F.lit(k)), bit).otherwise(0) for k, bit in KIND_BITS.items()]
    return providers.select("provider_id", reduce(Column.__add__, has).alias("offers"))


def _needs() -> Column:
    return F.bit_or(reduce(lambda c, k: c.when(F.col("kind") == k, KIND_BITS[k]), KIND_BITS, F)).alias("needs")


# ---------------------------------------------------------------- replacements

def _last_dates(state: LoadedState) -> DataFrame:
    """Accepted details: booking_id, kind and the latest of their dates."""
    parts = [(state.activity_details, "A", F.col("activity_date")),
             (state.hotel_details, "H", F.greatest("departure_date", "arrival_date")),
             (state.transport_details, "T", F.greatest("departure_date", "return_date"))]
    return reduce(DataFrame.unionByName, [d.select("booking_id", F.lit(k).alias("kind"), last.alias("last")) for d, k, last in parts])


def replacement_providers(state: LoadedState, as_of) -> DataFrame:
    """For each booking with a service on or after ``as_of``, who on its trip can take over all of it.

    Of the capable providers, that of the lowest booking is taken, as in consolidation. For each
    trip and set of kinds the first two providers are enough, as only one can be the
    booking's own. ``replacement_id`` is NULL where nobody can take over.
    """
    due = _last_dates(state).groupBy("booking_id").agg(_needs(), F.max("last").alias("last")) \
        .where(F.col("last") >= F.lit(str(as_of)).cast("date")).drop("last")
    due = state.bookings.select("booking_id", F.col("owner_id").alias("client_id"), "provider_id", "price", "trip_id").join(due, "booking_id")
    within = F.array(*[F.array(*[F.lit(s) for s in SETS if s & o == s]).cast("array<int>") for o in range(8)])
    first = Window.partitionBy("trip_id", "needs").orderBy("lowest")
    able = state.bookings.where("provider_id is not null").groupBy("trip_id", "provider_id").agg(F.min("booking_id").alias("lowest")) \
        .join(_offers(state.providers), "provider_id") \
        .select("trip_id", "provider_id", "lowest", F.explode(F.get(within, F.col("offers"))).alias("needs")) \
        .withColumn("place", F.row_number().over(first)).where("place <= 2") \
        .groupBy("trip_id", "needs").agg(*[F.max(F.when(F.col("place") == i, F.col("provider_id"))).alias(name)
                                           for i, name in ((1, "first"), (2, "second"))])
    other = F.when(F.col("first").eqNullSafe(F.col("provider_id")), F.col("second")).otherwise(F.col("first"))
    return due.join(able, ["trip_id", "needs"], "left") \
        .select("booking_id", "client_id", "provider_id", "price", other.alias("replacement_id"))


# ---------------------------------------------------------------- fewest providers

def _served_by(choice: tuple[int, ...], needs: int) -> int:
    """The set of ``choice`` whose provider takes bookings with these needs; 0 if none can."""
    return next((s for s in choice if needs and s & needs == needs), 0)


def trip_provider_plan(state: LoadedState) -> DataFrame:
    """Every booking with a provider, and the one that serves it when its trip uses as few as possible.

    A booking stays where it is or goes to a provider of its trip that offers all it needs;
    without accepted details it stays. A plan that relies on certain sets being offered
    has to keep the providers of all bookings that none of these sets covers, and one provider
    for each set that those do not offer already. The best plan is the smallest over all
    choices of sets, so it is exact.
    """
    needs = state.details().groupBy("booking_id").agg(_needs())
    bookings = state.bookings.where("provider_id is not null").select("booking_id", "trip_id", "provider_id") \
        .join(needs, "booking_id", "left").fillna(0, ["needs"])
    providers = bookings.groupBy("trip_id", "provider_id").agg(F.bit_or(_bit(F.col("needs"))).alias("serves")) \
        .join(_offers(state.providers), "provider_id")

    covered = [_bits(n for n in SETS if _served_by(c, n)) for c in CHOICES]
    sums = []
    for i, sets in enumerate(covered):
        stays = F.col("serves").bitwiseAND(F.lit(~sets)) != 0
        sums += [F.count_if(stays).alias(f"n{i}"), F.bit_or(F.when(stays, _bit(F.col("offers"))).otherwise(0)).alias(f"offered{i}")]
    plans = []
    for i, choice in enumerate(CHOICES):
        more = F.lit(_bits(choice)).bitwiseAND(F.bitwise_not(f"offered{i}"))
        plans.append(F.when(more.bitwiseAND(F.bitwise_not("offered")) == 0,
                            F.struct((F.col(f"n{i}") + F.bit_count(more)).alias("n_planned"), F.lit(i).alias("choice"))))
    best = providers.groupBy("trip_id").agg(F.count("*").alias("n_providers"), F.bit_or(_bit(F.col("offers"))).alias("offered"), *sums) \
        .select("trip_id", "n_providers", F.array_min(F.array(*plans)).alias("best")).select("trip_id", "n_providers", "best.*")

    def of_choice(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("choice"))

    kept = providers.join(best, "trip_id").withColumn("stays", F.col("serves").bitwiseAND(F.bitwise_not(of_choice(covered))) != 0)
    # For each set, the provider that others go to: one that stays anyway, if there is one.
    takers = kept.groupBy("trip_id").agg(F.array(*[
        F.min(F.when(F.col("offers") == s, F.struct(~F.col("stays"), "provider_id")))["provider_id"] for s in SETS]).alias("takers"))
    chosen = of_choice([_bits(c) for c in CHOICES]).bitwiseAND(_bit(F.col("offers"))) != 0
    own = F.get("takers", F.col("offers") - 1).eqNullSafe(F.col("provider_id"))
    kept = kept.join(takers, "trip_id").withColumn("stays", F.col("stays") | chosen & own)
    taker = F.get("takers", F.get(of_choice([[_served_by(c, n) for n in range(8)] for c in CHOICES]), F.col("needs")) - 1)
    return bookings.join(kept, ["trip_id", "provider_id"]).select(
        "booking_id", "trip_id", "provider_id", F.when(F.col("stays"), F.col("provider_id")).otherwise(taker).alias("planned_provider_id"),
        "n_providers", "n_planned")
