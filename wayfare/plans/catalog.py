"""The travel tables as catalog tables: create, fill, truncate and drop.

Tables are created parents before children and removed children before parents,
so no child ever outlives its parent. A missing table is skipped when emptying
or dropping; any other error surfaces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wayfare.plans.load import LoadedState
from wayfare.schema import QUARANTINE_SCHEMA, TABLES, TYPED_SCHEMAS
from wayfare.sources.store import new_folder, work_root

PREFIX = "travel_"
QUARANTINE_TABLE = "travel_quarantine"


def table_names() -> list[str]:
    """The eight typed tables, parents first."""
    return [PREFIX + t for t in TABLES]


def new_database(spark: SparkSession) -> str:
    """A new, empty database located under the session's checkpoint folder."""
    name = f"wayfare_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work_root(spark)}/wayfare/catalog/{name}'")
    return name


def _report(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, n_rows long")


def create_travel_tables(spark: SparkSession, database: str) -> DataFrame:
    """Create the eight empty typed Parquet tables; an existing one is an error."""
    for t in TABLES:
        spark.catalog.createTable(f"{database}.{PREFIX}{t}", source="parquet", schema=TYPED_SCHEMAS[t])
    return _report(spark, [(PREFIX + t, spark.table(f"{database}.{PREFIX}{t}").count()) for t in TABLES])


def save_state(spark: SparkSession, database: str, state: LoadedState) -> None:
    """Append a loaded state to the tables, parents first, and write the quarantine table."""
    for t in TABLES:
        cols = TYPED_SCHEMAS[t].fieldNames()
        getattr(state, t).select(*cols).write.insertInto(f"{database}.{PREFIX}{t}")
    if not spark.catalog.tableExists(f"{database}.{QUARANTINE_TABLE}"):
        spark.catalog.createTable(f"{database}.{QUARANTINE_TABLE}", source="parquet", schema=QUARANTINE_SCHEMA)
    state.quarantine.select(*QUARANTINE_SCHEMA.fieldNames()).write.insertInto(f"{database}.{QUARANTINE_TABLE}")


def publish_travel_tables(spark: SparkSession, state: LoadedState) -> None:
    """Publish a loaded state as the eight tables of the current database.

    Each table's rows are written to a new folder before the table points there, so
    readers see the old rows or the new ones, never a part.
    """
    for t in TABLES:
        name, path = PREFIX + t, new_folder(spark, f"published-{t}")
        getattr(state, t).select(*TYPED_SCHEMAS[t].fieldNames()).write.parquet(path)
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=path, source="parquet", schema=TYPED_SCHEMAS[t])


#: Every booking with its owner, tier, provider and number of details, from the published tables.
BOOKING_REGISTER = """
WITH details AS (
  SELECT booking_id, count(*) AS n FROM (
    SELECT booking_id FROM travel_activity_details
    UNION ALL SELECT booking_id FROM travel_hotel_details
    UNION ALL SELECT booking_id FROM travel_transport_details)
  GROUP BY booking_id)
SELECT b.booking_id, b.booked_at, b.price, c.client_id, concat(c.last_name, ' ', c.first_name) AS client_name,
       c.tier, t.cashback_pct, c.wallet, b.provider_id, p.name AS provider_name, coalesce(d.n, 0L) AS n_details
FROM travel_bookings b
JOIN travel_trips r ON r.trip_id = b.trip_id
JOIN travel_clients c ON c.client_id = r.client_id
LEFT JOIN travel_tiers t ON t.tier = c.tier
LEFT JOIN travel_providers p ON p.provider_id = b.provider_id
LEFT JOIN details d ON d.booking_id = b.booking_id"""

#: A function for SQL users: the capability code of a provider, NULL for an unknown one.
PROVIDER_CAPABILITY = """
CREATE OR REPLACE TEMPORARY FUNCTION provider_capability(id BIGINT) RETURNS STRING
RETURN (SELECT max(capabilities) FROM travel_providers WHERE provider_id = id)"""

#: Accepted details that their booking's final provider cannot serve.
UNSERVED_DETAILS = """
SELECT * FROM (
  SELECT d.seq, d.kind, d.booking_id, b.provider_id, provider_capability(b.provider_id) AS capabilities
  FROM {details} d JOIN travel_bookings b ON b.booking_id = d.booking_id)
WHERE instr(capabilities, kind) = 0"""


def truncate_travel_tables(spark: SparkSession, database: str) -> DataFrame:
    """Remove every row of the existing tables, children first; schemas stay."""
    rows = []
    for name in reversed(table_names()):
        full = f"{database}.{name}"
        if spark.catalog.tableExists(full):
            spark.sql(f"TRUNCATE TABLE {full}")
            rows.append((name, spark.table(full).count()))
    return _report(spark, rows)


def drop_travel_tables(spark: SparkSession, database: str) -> DataFrame:
    """Drop the tables and the quarantine, children first; report each one's rows before."""
    rows = []
    for name in [QUARANTINE_TABLE] + list(reversed(table_names())):
        full = f"{database}.{name}"
        if spark.catalog.tableExists(full):
            n = spark.table(full).count()
            spark.sql(f"DROP TABLE {full}")
            rows.append((name, n))
    return _report(spark, rows)
