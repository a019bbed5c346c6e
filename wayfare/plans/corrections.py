"""Corrections: messages turned away because an earlier one holds their key.

The load keeps the first valid message of a key. A later one is often a deliberate
correction, so it can be applied afterwards: the columns in which it differs from the
accepted message are overwritten, all others keep what the load made of them, such as
credited wallets and moved providers.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.loyalty import MONEY5, credit_wallets, owner_credits
from wayfare.plans.load import BY_YEAR, STATE_SCHEMAS, LoadedState, clients_as_loaded
from wayfare.schema import FEEDS, FeedSpec
from wayfare.sources.store import TableStore


def corrected_keys(checked: DataFrame, spec: FeedSpec) -> DataFrame:
    """The keys that have a correction. They are few; stored first, they spare all other rows a shuffle."""
    return checked.where((F.col("rule") == "key") & F.col(spec.key).isNotNull()).select(spec.key).distinct()


def corrected_rows(stored: DataFrame, checked: DataFrame, spec: FeedSpec, keys: DataFrame) -> DataFrame:
    """The stored rows that have a correction, with ``changes``: column, old and new value as text.

    ``keys`` are those of :func:`corrected_keys`. ``new`` holds the corrected values. Of several
    corrections the latest counts.
    """
    stored, checked = (rows.join(keys, spec.key, "left_semi") for rows in (stored, checked))
    columns = [c for c in spec.typed_schema.fieldNames() if c != spec.key]
    values = F.struct(*columns)
    corrections = checked.where((F.col("rule") == "key") & F.col(spec.key).isNotNull()) \
        .groupBy(spec.key).agg(F.max_by(values, "seq").alias("correction"))
    accepted = checked.where(F.col("rule").isNull()).select(spec.key, values.alias("accepted"))
    rows = stored.join(corrections.join(accepted, spec.key), spec.key)
    new = {c: F.when(F.col(f"correction.{c}").eqNullSafe(F.col(f"accepted.{c}")), F.col(c))
           .otherwise(F.col(f"correction.{c}")) for c in columns}
    changes = F.array(*[F.when(~new[c].eqNullSafe(F.col(c)), F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"),
        new[c].cast("string").alias("new_value"))) for c in columns])
    return rows.select(spec.key, F.struct(*[new[c].alias(c) for c in columns]).alias("new"),
                       F.array_compact(changes).alias("changes"))


def apply_corrections(state: LoadedState, loaded: TableStore, store: TableStore) -> tuple[LoadedState, DataFrame]:
    """Write the corrected tables to ``store``; return them and the log of changed values.

    ``loaded`` is the store of the load that made ``state``. No rule runs again: corrected
    rows earn no cashback and move no provider. A store that is already published is
    returned as it is, so applying the corrections twice changes nothing.
    """
    tables, keys, logs = {}, {}, []
    for spec in (s for s in FEEDS if s.key):
        schema = STATE_SCHEMAS[spec.table]
        by = BY_YEAR if spec.table == "bookings" else ()
        if not store.published:
            stored, checked = getattr(state, spec.table), loaded.read(f"checked_{spec.feed}")
            keys[spec.table] = store.write(f"corrected_keys_{spec.table}", corrected_keys(checked, spec))
            corrected = store.write(f"corrected_{spec.table}", corrected_rows(stored, checked, spec, keys[spec.table]))
            # Only rows that are corrected, or whose trip is, take part in the joins below.
            marks = {spec.key: keys[spec.table]} | ({"trip_id": keys["trips"]} if by else {})
            marked, touched = stored, F.lit(False)
            for column, of in marks.items():
                marked = marked.join(of.withColumn(f"_{column}", F.lit(True)), column, "left")
                touched = touched | F.col(f"_{column}").isNotNull()
            rows = marked.where(touched).select(*stored.columns).join(corrected.select(spec.key, "new"), spec.key, "left")
            rows = rows.withColumns({c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c))
                                     for c in spec.typed_schema.fieldNames() if c != spec.key})
            if by:
                owners = tables["trips"].select("trip_id", F.col("client_id").alias("owner_id"))
                rows = rows.drop("owner_id").join(owners, "trip_id", "left") \
                    .withColumn("booked_year", F.year("booked_at"))
            rows = marked.where(~touched).select(*schema.fieldNames()).unionByName(rows.select(*schema.fieldNames()))
            store.write(spec.table, rows, partition_by=by, gather=False)
        tables[spec.table] = store.read(spec.table, schema)
        logs.append(store.read(f"corrected_{spec.table}").select(
            F.lit(spec.feed).alias("table_name"), F.col(spec.key).cast("string").alias("key_value"),
            F.inline("changes")))
    if not store.published:
        store.publish()
    return replace(state, **tables), reduce(DataFrame.unionByName, logs)


def corrected_wallets(state: LoadedState, loaded: TableStore, corrected: LoadedState) -> DataFrame:
    """Clients whose wallet would differ had their bookings and trips been right from the start.

    ``corrected`` are the tables after :func:`apply_corrections`. Tiers, rates and the wallets
    to start from stay as loaded. A booking whose corrected trip has no owner, or one without a
    tier, credits nobody. Returns client_id, wallet, wallet_due and their difference.
    """
    clients = clients_as_loaded(loaded)
    credits = owner_credits(corrected.bookings, corrected.trips, clients.where("tier is not null"), state.tiers)
    due = credit_wallets(clients, credits).select("client_id", F.col("wallet").alias("wallet_due"))
    return state.clients.select("client_id", "wallet").join(due, "client_id") \
        .where(~F.col("wallet").eqNullSafe(F.col("wallet_due"))) \
        .select("client_id", "wallet", "wallet_due", (F.col("wallet_due") - F.col("wallet")).cast(MONEY5).alias("difference"))
