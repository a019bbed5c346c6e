"""The loading rules and reports restated as plain SQL (DuckDB dialect).

These queries run over the raw feeds registered as views under their feed names
and state, independently of the Spark code, what the loading jobs accept and
what the reports return. The test suite compares the two. Consolidation, which
is sequential within a trip, is stated as a recursive query that steps through
each trip's details in seq order.
"""

from __future__ import annotations


def _text(c: str) -> str:
    return f"nullif({c}, '')"


def _number(c: str, p: int, s: int) -> str:
    t = _text(c)
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN try_cast({t} AS DECIMAL({p},{s})) END)"


def _number_bad(c: str, p: int, s: int) -> str:
    return f"({_text(c)} IS NOT NULL AND {_number(c, p, s)} IS NULL)"


def _date(c: str) -> str:
    t = _text(c)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"


def _date_bad(c: str) -> str:
    return f"({_text(c)} IS NOT NULL AND {_date(c)} IS NULL)"


def _timestamp(c: str) -> str:
    t = _text(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)")


def _timestamp_bad(c: str) -> str:
    return f"({_text(c)} IS NOT NULL AND {_timestamp(c)} IS NULL)"


def _count(c: str) -> str:
    return f"(CASE WHEN abs({c}) < 1000 THEN CAST({c} AS DECIMAL(3,0)) END)"


def _count_bad(c: str) -> str:
    return f"({c} IS NOT NULL AND abs({c}) >= 1000)"


# Every CTE of the loaded state, up to (not including) the final SELECT.
# Copies of a message are identical rows, so DISTINCT leaves one row per seq.
LOADED_STATE_CTES = f"""
WITH
tp_r AS (
  SELECT seq, {_text('tier')} AS tier, {_number('fee', 5, 2)} AS fee,
         {_number('cashback_pct', 3, 0)} AS cashback_pct,
         CASE WHEN {_number_bad('fee', 5, 2)} OR {_number_bad('cashback_pct', 3, 0)} THEN 'type'
              WHEN length({_text('tier')}) > 15 THEN 'length'
              WHEN {_text('tier')} NOT IN ('BASIC', 'PLUS', 'ELITE') THEN 'allowed'
              WHEN {_number('fee', 5, 2)} <= 0 OR {_number('cashback_pct', 3, 0)} < 0
                   OR {_number('cashback_pct', 3, 0)} > 100 THEN 'range' END AS r0
  FROM (SELECT DISTINCT * FROM tier_plans)),
tp_f AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0 WHEN tier IS NULL OR seq <> kept_seq THEN 'key' END AS rule
  FROM (SELECT *, min(seq) FILTER (WHERE r0 IS NULL) OVER (PARTITION BY tier) AS kept_seq FROM tp_r)),
acc_tiers AS (SELECT tier, fee, cashback_pct, seq FROM tp_f WHERE rule IS NULL),

pv_r AS (
  SELECT seq, provider_id, {_text('name')} AS name, {_text('capabilities')} AS capabilities,
         CASE WHEN length({_text('name')}) > 15 THEN 'length'
              WHEN {_text('name')} IS NULL THEN 'required'
              WHEN {_text('capabilities')} NOT IN ('A', 'H', 'T', 'AH', 'AT', 'HT', 'AHT') THEN 'allowed' END AS r0
  FROM (SELECT DISTINCT * FROM providers)),
pv_f AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0 WHEN provider_id IS NULL OR seq <> kept_seq THEN 'key' END AS rule
  FROM (SELECT *, min(seq) FILTER (WHERE r0 IS NULL) OVER (PARTITION BY provider_id) AS kept_seq FROM pv_r)),
acc_providers AS (SELECT provider_id, name, capabilities, seq FROM pv_f WHERE rule IS NULL),

tv_c AS (
  SELECT seq, client_id, {_text('last_name')} AS last_name, {_text('first_name')} AS first_name,
         {_text('email')} AS email, {_date('birth_date')} AS birth_date, {_text('city')} AS city,
         {_number('wallet', 5, 2)} AS wallet, {_text('tier')} AS tier, {_date('subscribed_on')} AS subscribed_on,
         ({_date_bad('birth_date')} OR {_date_bad('subscribed_on')} OR {_number_bad('wallet', 5, 2)}) AS bad_type
  FROM (SELECT DISTINCT * FROM travellers)),
tv_r AS (
  SELECT *, CASE WHEN bad_type THEN 'type'
                 WHEN length(last_name) > 15 OR length(first_name) > 15 OR length(city) > 15
                      OR length(email) > 50 THEN 'length'
                 WHEN last_name IS NULL OR first_name IS NULL OR email IS NULL OR subscribed_on IS NULL THEN 'required'
                 WHEN wallet < 0 THEN 'range'
                 WHEN tier IS NOT NULL AND tier NOT IN (SELECT tier FROM acc_tiers) THEN 'reference' END AS r0
  FROM tv_c),
tv_f AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0 WHEN client_id IS NULL OR seq <> kept_seq THEN 'key' END AS rule
  FROM (SELECT *, min(seq) FILTER (WHERE r0 IS NULL) OVER (PARTITION BY client_id) AS kept_seq FROM tv_r)),
acc_clients_loaded AS (
  SELECT client_id, last_name, first_name, email, birth_date, city, wallet, tier, subscribed_on, seq
  FROM tv_f WHERE rule IS NULL),

tr_r AS (
  SELECT seq, trip_id, client_id,
         CASE WHEN client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM acc_clients_loaded)
              THEN 'reference' END AS r0
  FROM (SELECT DISTINCT * FROM trips)),
tr_f AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0 WHEN trip_id IS NULL OR seq <> kept_seq THEN 'key' END AS rule
  FROM (SELECT *, min(seq) FILTER (WHERE r0 IS NULL) OVER (PARTITION BY trip_id) AS kept_seq FROM tr_r)),
acc_trips AS (SELECT trip_id, client_id, seq FROM tr_f WHERE rule IS NULL),

bk_c AS (
  SELECT seq, booking_id, {_timestamp('booked_at')} AS booked_at, {_number('price', 8, 2)} AS price,
         {_count('adults')} AS adults, {_count('children')} AS children, trip_id, provider_id,
         ({_timestamp_bad('booked_at')} OR {_number_bad('price', 8, 2)} OR {_count_bad('adults')}
          OR {_count_bad('children')}) AS bad_type,
         {_text('booked_at')} IS NULL AS no_time
  FROM (SELECT DISTINCT * FROM bookings)),
bk_j AS (
  SELECT b.*, t.trip_id IS NOT NULL AS trip_known, t.client_id AS owner_id,
         p.provider_id IS NOT NULL AS provider_known, c.tier AS owner_tier
  FROM bk_c b
  LEFT JOIN acc_trips t ON b.trip_id = t.trip_id
  LEFT JOIN acc_providers p ON b.provider_id = p.provider_id
  LEFT JOIN acc_clients_loaded c ON t.client_id = c.client_id),
bk_r AS (
  SELECT *, CASE WHEN bad_type THEN 'type'
                 WHEN no_time THEN 'required'
                 WHEN price < 0 OR adults <= 0 OR children < 0 THEN 'range'
                 WHEN (trip_id IS NOT NULL AND NOT trip_known)
                      OR (provider_id IS NOT NULL AND NOT provider_known) THEN 'reference'
                 WHEN trip_id IS NULL OR owner_id IS NULL OR owner_tier IS NULL THEN 'lookup' END AS r0,
            CASE WHEN trip_id IS NULL THEN 'no trip' WHEN owner_id IS NULL THEN 'no owner'
                 WHEN owner_tier IS NULL THEN 'no tier' END AS reason
  FROM bk_j),
bk_f AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0 WHEN booking_id IS NULL OR seq <> kept_seq THEN 'key' END AS rule
  FROM (SELECT *, min(seq) FILTER (WHERE r0 IS NULL) OVER (PARTITION BY booking_id) AS kept_seq FROM bk_r)),
acc_bookings AS (
  SELECT booking_id, booked_at, price, adults, children, trip_id, provider_id, seq, owner_id, owner_tier
  FROM bk_f WHERE rule IS NULL),

credits AS (
  SELECT b.booking_id, b.seq, b.owner_id AS client_id,
         CAST(round(b.price * t.cashback_pct * 0.01, 2) AS DECIMAL(8,2)) AS credit
  FROM acc_bookings b LEFT JOIN acc_tiers t ON t.tier = b.owner_tier),
per_client AS (
  SELECT client_id, sum(credit) AS total, bool_or(credit IS NULL) AS unknown FROM credits GROUP BY client_id),
acc_clients AS (
  SELECT c.client_id, c.last_name, c.first_name, c.email, c.birth_date, c.city,
         CAST(CASE WHEN p.client_id IS NULL THEN c.wallet
                   WHEN p.unknown OR c.wallet IS NULL THEN NULL
                   ELSE least(c.wallet + p.total, 999.99) END AS DECIMAL(5,2)) AS wallet,
         c.tier, c.subscribed_on, c.seq
  FROM acc_clients_loaded c LEFT JOIN per_client p ON c.client_id = p.client_id),
owned AS (
  SELECT b.*, t.client_id FROM acc_bookings b JOIN acc_trips t ON b.trip_id = t.trip_id),

dt_c AS (
  SELECT seq, 'A' AS kind, 'activity_details' AS table_name, booking_id,
         CASE WHEN {_date_bad('activity_date')} THEN 'type'
              WHEN length(address) > 200 THEN 'length'
              WHEN {_text('activity_date')} IS NULL OR {_text('address')} IS NULL THEN 'required' END AS r0
  FROM (SELECT DISTINCT * FROM activity_details)
  UNION ALL
  SELECT seq, 'H', 'hotel_details', booking_id,
         CASE WHEN {_date_bad('departure_date')} OR {_date_bad('arrival_date')} THEN 'type'
              WHEN length(address) > 200 THEN 'length'
              WHEN {_text('departure_date')} IS NULL OR {_text('arrival_date')} IS NULL
                   OR {_text('address')} IS NULL THEN 'required' END
  FROM (SELECT DISTINCT * FROM hotel_details)
  UNION ALL
  SELECT seq, 'T', 'transport_details', booking_id,
         CASE WHEN {_date_bad('departure_date')} OR {_date_bad('return_date')} THEN 'type'
              WHEN length(departure_address) > 200 OR length(return_address) > 200 THEN 'length'
              WHEN {_text('departure_date')} IS NULL OR {_text('return_date')} IS NULL
                   OR {_text('departure_address')} IS NULL OR {_text('return_address')} IS NULL THEN 'required' END
  FROM (SELECT DISTINCT * FROM transport_details)),
dt_f AS (
  SELECT d.*, b.booking_id IS NOT NULL AS booking_known, b.provider_id AS booking_provider,
         CASE WHEN d.r0 IS NOT NULL THEN d.r0
              WHEN d.booking_id IS NOT NULL AND b.booking_id IS NULL THEN 'reference'
              WHEN d.booking_id IS NULL OR b.provider_id IS NULL THEN 'lookup' END AS rule,
         CASE WHEN d.booking_id IS NULL THEN 'no booking'
              WHEN b.booking_id IS NOT NULL AND b.provider_id IS NULL THEN 'no provider' END AS reason
  FROM dt_c d LEFT JOIN acc_bookings b ON d.booking_id = b.booking_id)
"""

LOAD_TIER_PLANS_SQL = LOADED_STATE_CTES + "SELECT tier, fee, cashback_pct FROM acc_tiers"

LOAD_PROVIDERS_SQL = LOADED_STATE_CTES + "SELECT provider_id, name, capabilities FROM acc_providers"

LOAD_TRAVELLERS_SQL = LOADED_STATE_CTES + """
SELECT client_id, last_name, first_name, email, birth_date, city, wallet, tier, subscribed_on
FROM acc_clients_loaded"""

LOAD_TRIPS_SQL = LOADED_STATE_CTES + "SELECT trip_id, client_id FROM acc_trips"

INGEST_BOOKINGS_SQL = LOADED_STATE_CTES + """
SELECT booking_id, CAST(booked_at AS TIMESTAMP) AS booked_at, price, adults, children, trip_id, provider_id
FROM acc_bookings"""

CASHBACK_ACCRUAL_SQL = LOADED_STATE_CTES + "SELECT client_id, wallet FROM acc_clients"

WALLET_LEDGER_SQL = LOADED_STATE_CTES + """
SELECT r.booking_id, r.seq, r.client_id, r.credit,
       CAST(CASE WHEN r.any_unknown OR c.wallet IS NULL THEN NULL
                 ELSE least(c.wallet + r.running, 999.99) END AS DECIMAL(5,2)) AS wallet_after
FROM (SELECT *, sum(credit) OVER w AS running, bool_or(credit IS NULL) OVER w AS any_unknown
      FROM credits WINDOW w AS (PARTITION BY client_id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) r
JOIN acc_clients_loaded c ON c.client_id = r.client_id"""

_SPEND_2024 = """
spend AS (
  SELECT c.client_id, CAST(coalesce(s.spend, 0) AS DECIMAL(18,2)) AS spend
  FROM acc_clients c LEFT JOIN (
    SELECT client_id, sum(coalesce(price, 0)) AS spend FROM owned
    WHERE booked_at >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY client_id) s ON c.client_id = s.client_id),
tiered AS (
  SELECT client_id, spend, CASE WHEN spend > 10000 THEN 'ELITE' WHEN spend > 5000 THEN 'PLUS'
                                ELSE 'BASIC' END AS tier FROM spend)"""

TIER_REASSIGNMENT_SQL = LOADED_STATE_CTES + "," + _SPEND_2024 + "\nSELECT client_id, spend, tier FROM tiered"

SPEND_TO_NEXT_TIER_SQL = LOADED_STATE_CTES + "," + _SPEND_2024 + """
SELECT client_id, spend, tier,
       CAST(CASE WHEN tier = 'BASIC' THEN 5000.01 - spend WHEN tier = 'PLUS' THEN 10000.01 - spend END
            AS DECIMAL(18,2)) AS to_next
FROM tiered"""

TIER_TRANSITIONS_SQL = LOADED_STATE_CTES + "," + _SPEND_2024 + """
SELECT c.tier AS old_tier, t.tier AS new_tier, count(*) AS n_clients
FROM acc_clients c JOIN tiered t ON c.client_id = t.client_id GROUP BY 1, 2"""

PROVIDER_CAPABILITIES_SQL = LOADED_STATE_CTES + """
SELECT b.provider_id, p.capabilities
FROM (SELECT DISTINCT provider_id FROM bookings WHERE provider_id IS NOT NULL) b
LEFT JOIN acc_providers p ON b.provider_id = p.provider_id"""

CAPABILITY_GUARD_SQL = LOADED_STATE_CTES + """
SELECT d.seq, d.kind, d.booking_id, d.booking_provider AS provider_id,
       (d.booking_provider IS NOT NULL AND coalesce(strpos(p.capabilities, d.kind) > 0, true)) AS accepted
FROM (SELECT * FROM dt_f WHERE r0 IS NULL AND booking_known) d
LEFT JOIN acc_providers p ON d.booking_provider = p.provider_id"""

FIRST_PROVIDERS_CAPABILITIES_SQL = LOADED_STATE_CTES + """
SELECT provider_id, capabilities FROM acc_providers ORDER BY provider_id LIMIT 3"""

CLIENTS_PER_TIER_SQL = LOADED_STATE_CTES + "SELECT tier, count(tier) AS n_clients FROM acc_clients GROUP BY tier"

CLIENTS_PER_CITY_SQL = LOADED_STATE_CTES + "SELECT city, count(*) AS n_clients FROM acc_clients GROUP BY city"

INACTIVE_TRAVELLERS_SQL = LOADED_STATE_CTES + """
SELECT client_id, last_name, first_name, tier FROM acc_clients c
WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.client_id = c.client_id)"""

CLIENT_TOTAL_SPEND_SQL = LOADED_STATE_CTES + """
SELECT o.client_id, c.last_name, c.first_name, CAST(sum(o.price) AS DECIMAL(18,2)) AS total_spend
FROM owned o JOIN acc_clients c ON o.client_id = c.client_id
GROUP BY 1, 2, 3 ORDER BY total_spend DESC NULLS FIRST"""

CLIENT_SPEND_BY_YEAR_SQL = LOADED_STATE_CTES + """
SELECT client_id, CAST(year(booked_at) AS INTEGER) AS year, count(*) AS n_bookings,
       CAST(sum(price) AS DECIMAL(18,2)) AS spend
FROM owned GROUP BY 1, 2"""

TOP_WALLET_IN_TIER_SQL = LOADED_STATE_CTES + """
SELECT last_name, first_name, wallet FROM acc_clients
WHERE tier = 'ELITE' AND wallet = (SELECT max(wallet) FROM acc_clients WHERE tier = 'ELITE')"""

TOP_WALLET_PER_TIER_SQL = LOADED_STATE_CTES + """
SELECT c.tier, c.client_id, c.wallet FROM acc_clients c
JOIN (SELECT tier, max(wallet) AS top FROM acc_clients WHERE tier IS NOT NULL GROUP BY tier) m
  ON c.tier = m.tier AND c.wallet = m.top"""

CASHBACK_LIABILITY_BY_TIER_SQL = LOADED_STATE_CTES + """
SELECT tier, count(*) AS n_clients, CAST(sum(wallet) AS DECIMAL(15,2)) AS total_wallet,
       count(*) FILTER (WHERE wallet IS NULL) AS n_null_wallets,
       count(*) FILTER (WHERE wallet = 999.99) AS n_capped
FROM acc_clients GROUP BY tier"""

WALLETS_AT_CAP_SQL = LOADED_STATE_CTES + """
SELECT c.client_id, c.tier, count(o.booking_id) AS n_bookings
FROM acc_clients c LEFT JOIN owned o ON o.client_id = c.client_id
WHERE c.wallet = 999.99 GROUP BY 1, 2"""

REVENUE_BY_YEAR_SQL = LOADED_STATE_CTES + """
SELECT CAST(year(booked_at) AS INTEGER) AS year, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM acc_bookings GROUP BY 1"""

REVENUE_BY_MONTH_SQL = LOADED_STATE_CTES + """
SELECT CAST(date_trunc('month', booked_at) AS DATE) AS month, count(*) AS n_bookings,
       CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM acc_bookings GROUP BY 1"""

REVENUE_BY_TIER_SQL = LOADED_STATE_CTES + """
SELECT c.tier, count(*) AS n_bookings, CAST(sum(o.price) AS DECIMAL(18,2)) AS revenue
FROM owned o JOIN acc_clients c ON o.client_id = c.client_id GROUP BY 1"""

LARGEST_TRIPS_SQL = LOADED_STATE_CTES + """,
counts AS (SELECT trip_id, count(*) AS n_bookings FROM acc_bookings GROUP BY trip_id)
SELECT c.trip_id, t.client_id, c.n_bookings FROM counts c JOIN acc_trips t ON c.trip_id = t.trip_id
WHERE c.n_bookings >= (SELECT min(n_bookings) FROM (SELECT n_bookings FROM counts
                                                    ORDER BY n_bookings DESC LIMIT 10))"""

REDELIVERED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, count(DISTINCT seq) AS n_messages, "
    f"count(*) - count(DISTINCT seq) AS n_redelivered FROM {t}"
    for t in ("tier_plans", "providers", "travellers", "trips", "bookings",
              "activity_details", "hotel_details", "transport_details"))

_DATE_COLUMNS = (("travellers", "birth_date"), ("travellers", "subscribed_on"),
                 ("activity_details", "activity_date"), ("hotel_details", "departure_date"),
                 ("hotel_details", "arrival_date"), ("transport_details", "departure_date"),
                 ("transport_details", "return_date"))

CONFORM_DATES_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, seq, '{c}' AS column_name, {c} AS text, "
     f"CAST({_date(c)} AS TIMESTAMP) AS value, {_date_bad(c)} AS bad FROM (SELECT DISTINCT * FROM {t})"
     for t, c in _DATE_COLUMNS]
    + [f"SELECT 'bookings', seq, 'booked_at', booked_at, CAST({_timestamp('booked_at')} AS TIMESTAMP), "
       f"{_timestamp_bad('booked_at')} FROM (SELECT DISTINCT * FROM bookings)"])

_NUMBER_COLUMNS = (("tier_plans", "fee", 5, 2), ("tier_plans", "cashback_pct", 3, 0),
                   ("travellers", "wallet", 5, 2), ("bookings", "price", 8, 2))

CONFORM_TYPES_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, seq, '{c}' AS column_name, {c} AS text, "
     f"CAST({_number(c, p, s)} AS DECIMAL(8,2)) AS value, {_number_bad(c, p, s)} AS bad "
     f"FROM (SELECT DISTINCT * FROM {t})" for t, c, p, s in _NUMBER_COLUMNS]
    + [f"SELECT 'bookings', seq, '{c}', CAST({c} AS VARCHAR), CAST({_count(c)} AS DECIMAL(8,2)), {_count_bad(c)} "
       f"FROM (SELECT DISTINCT * FROM bookings)" for c in ("adults", "children")])

_REQUIRED = (("travellers", ("last_name", "first_name", "email", "subscribed_on")),
             ("providers", ("name",)), ("bookings", ("booked_at",)),
             ("activity_details", ("activity_date", "address")),
             ("transport_details", ("departure_date", "return_date", "departure_address", "return_address")),
             ("hotel_details", ("departure_date", "arrival_date", "address")))

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, seq, '{c}' AS column_name FROM (SELECT DISTINCT * FROM {t}) "
    f"WHERE {_text(c)} IS NULL" for t, cols in _REQUIRED for c in cols)

CHECK_ALLOWED_VALUES_SQL = f"""
SELECT 'tier_plans' AS table_name, seq, 'tier' AS column_name, tier AS value FROM (SELECT DISTINCT * FROM tier_plans)
WHERE {_text('tier')} NOT IN ('BASIC', 'PLUS', 'ELITE')
UNION ALL
SELECT 'providers', seq, 'capabilities', capabilities FROM (SELECT DISTINCT * FROM providers)
WHERE {_text('capabilities')} NOT IN ('A', 'H', 'T', 'AH', 'AT', 'HT', 'AHT')"""

CHECK_RANGE_SQL = f"""
SELECT * FROM (
  SELECT 'tier_plans' AS table_name, seq, 'fee' AS column_name, CAST({_number('fee', 5, 2)} AS DECIMAL(8,2)) AS value
  FROM (SELECT DISTINCT * FROM tier_plans) WHERE {_number('fee', 5, 2)} <= 0
  UNION ALL
  SELECT 'tier_plans', seq, 'cashback_pct', CAST({_number('cashback_pct', 3, 0)} AS DECIMAL(8,2))
  FROM (SELECT DISTINCT * FROM tier_plans) WHERE NOT ({_number('cashback_pct', 3, 0)} BETWEEN 0 AND 100)
  UNION ALL
  SELECT 'travellers', seq, 'wallet', CAST({_number('wallet', 5, 2)} AS DECIMAL(8,2))
  FROM (SELECT DISTINCT * FROM travellers) WHERE {_number('wallet', 5, 2)} < 0
  UNION ALL
  SELECT 'bookings', seq, 'price', CAST({_number('price', 8, 2)} AS DECIMAL(8,2))
  FROM (SELECT DISTINCT * FROM bookings) WHERE {_number('price', 8, 2)} < 0
  UNION ALL
  SELECT 'bookings', seq, 'adults', CAST({_count('adults')} AS DECIMAL(8,2))
  FROM (SELECT DISTINCT * FROM bookings) WHERE {_count('adults')} <= 0
  UNION ALL
  SELECT 'bookings', seq, 'children', CAST({_count('children')} AS DECIMAL(8,2))
  FROM (SELECT DISTINCT * FROM bookings) WHERE {_count('children')} < 0)"""

CHECK_PRIMARY_KEY_SQL = LOADED_STATE_CTES + """
SELECT 'tier_plans' AS table_name, seq, tier AS key_value, CASE WHEN tier IS NOT NULL THEN kept_seq END AS kept_seq
FROM tp_f WHERE rule = 'key'
UNION ALL SELECT 'providers', seq, CAST(provider_id AS VARCHAR), CASE WHEN provider_id IS NOT NULL THEN kept_seq END
FROM pv_f WHERE rule = 'key'
UNION ALL SELECT 'travellers', seq, CAST(client_id AS VARCHAR), CASE WHEN client_id IS NOT NULL THEN kept_seq END
FROM tv_f WHERE rule = 'key'
UNION ALL SELECT 'trips', seq, CAST(trip_id AS VARCHAR), CASE WHEN trip_id IS NOT NULL THEN kept_seq END
FROM tr_f WHERE rule = 'key'
UNION ALL SELECT 'bookings', seq, CAST(booking_id AS VARCHAR), CASE WHEN booking_id IS NOT NULL THEN kept_seq END
FROM bk_f WHERE rule = 'key'"""

CHECK_FOREIGN_KEY_SQL = LOADED_STATE_CTES + """
SELECT 'travellers' AS table_name, seq, 'tier' AS column_name, tier AS value FROM tv_r WHERE r0 = 'reference'
UNION ALL SELECT 'trips', seq, 'client_id', CAST(client_id AS VARCHAR) FROM tr_r WHERE r0 = 'reference'
UNION ALL SELECT 'bookings', seq, 'trip_id', CAST(trip_id AS VARCHAR) FROM bk_r
  WHERE (r0 IS NULL OR r0 IN ('reference', 'lookup')) AND trip_id IS NOT NULL AND NOT trip_known
UNION ALL SELECT 'bookings', seq, 'provider_id', CAST(provider_id AS VARCHAR) FROM bk_r
  WHERE (r0 IS NULL OR r0 IN ('reference', 'lookup')) AND provider_id IS NOT NULL AND NOT provider_known
UNION ALL SELECT table_name, seq, 'booking_id', CAST(booking_id AS VARCHAR) FROM dt_f WHERE rule = 'reference'"""

LOOKUP_EXACTLY_ONE_SQL = LOADED_STATE_CTES + """
SELECT 'bookings' AS table_name, seq, reason FROM bk_r WHERE r0 = 'lookup'
UNION ALL SELECT table_name, seq, reason FROM dt_f WHERE rule = 'lookup'"""

STREAM_PROVIDER_BOOKINGS_SQL = LOADED_STATE_CTES + """
SELECT provider_id, count(price) AS n_bookings, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM acc_bookings GROUP BY provider_id"""

STREAM_QUARANTINE_SQL = LOADED_STATE_CTES + "SELECT seq, rule FROM bk_f WHERE rule IS NOT NULL"


# Provider consolidation as a recursive query: every trip with surviving details
# steps through them in seq order, carrying the current provider and
# capabilities of each of its bookings (in booking id order) as two lists.
CONSOLIDATED_STATE_CTES = LOADED_STATE_CTES.replace("WITH\n", "WITH RECURSIVE\n", 1) + """,
surv AS (
  SELECT d.seq, d.kind, d.booking_id, b.trip_id,
         row_number() OVER (PARTITION BY b.trip_id ORDER BY d.seq) AS step
  FROM dt_f d JOIN acc_bookings b ON d.booking_id = b.booking_id
  WHERE d.rule IS NULL),
trip_bk AS (
  SELECT b.trip_id, list(b.booking_id ORDER BY b.booking_id) AS ids,
         list(b.provider_id ORDER BY b.booking_id) AS prov0,
         list(p.capabilities ORDER BY b.booking_id) AS caps0
  FROM acc_bookings b LEFT JOIN acc_providers p ON b.provider_id = p.provider_id
  WHERE b.trip_id IN (SELECT trip_id FROM surv)
  GROUP BY b.trip_id),
fold(trip_id, step, prov, caps, seq, checked, ok) AS (
  SELECT trip_id, CAST(0 AS BIGINT), prov0, caps0, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
         CAST(NULL AS BOOLEAN)
  FROM trip_bk
  UNION ALL
  SELECT trip_id, step,
         CASE WHEN ok AND cand > 0
              THEN list_transform(prov, lambda x, j: CASE WHEN j = i THEN prov[cand] ELSE x END) ELSE prov END,
         CASE WHEN ok AND cand > 0
              THEN list_transform(caps, lambda x, j: CASE WHEN j = i THEN caps[cand] ELSE x END) ELSE caps END,
         seq, p, ok
  FROM (
    SELECT *,
           coalesce(list_position(list_transform(prov, lambda x, j:
               coalesce(x <> p AND strpos(caps[j], kind) > 0, false)), true), 0) AS cand,
           (p IS NOT NULL AND coalesce(strpos(pc, kind) > 0, true)) AS ok
    FROM (
      SELECT f.trip_id, s.step, f.prov, f.caps, s.seq, s.kind, list_position(t.ids, s.booking_id) AS i,
             f.prov[list_position(t.ids, s.booking_id)] AS p, f.caps[list_position(t.ids, s.booking_id)] AS pc
      FROM fold f
      JOIN surv s ON s.trip_id = f.trip_id AND s.step = f.step + 1
      JOIN trip_bk t ON t.trip_id = f.trip_id))),
last_fold AS (
  SELECT f.trip_id, f.prov FROM fold f
  JOIN (SELECT trip_id, max(step) AS step FROM fold GROUP BY trip_id) m
    ON f.trip_id = m.trip_id AND f.step = m.step),
moved AS (
  SELECT unnest(t.ids) AS booking_id, unnest(l.prov) AS provider_id
  FROM last_fold l JOIN trip_bk t ON l.trip_id = t.trip_id),
final_bookings AS (
  SELECT b.booking_id, b.booked_at, b.price, b.trip_id,
         CASE WHEN m.booking_id IS NULL THEN b.provider_id ELSE m.provider_id END AS provider_id,
         b.provider_id AS booked_provider_id, b.seq
  FROM acc_bookings b LEFT JOIN moved m ON b.booking_id = m.booking_id),
guard_steps AS (
  SELECT f.seq, s.kind, s.booking_id, s.trip_id, f.checked AS provider_id, f.ok AS accepted
  FROM fold f JOIN surv s ON f.seq = s.seq WHERE f.step > 0),
acc_details AS (SELECT seq, kind, booking_id FROM guard_steps WHERE accepted),
owned_final AS (SELECT b.*, t.client_id FROM final_bookings b JOIN acc_trips t ON b.trip_id = t.trip_id),
owned_details AS (
  SELECT d.seq, d.kind, d.booking_id, b.trip_id, t.client_id
  FROM acc_details d JOIN acc_bookings b ON d.booking_id = b.booking_id
  JOIN acc_trips t ON b.trip_id = t.trip_id),
quarantine AS (
  SELECT 'tier_plans' AS table_name, seq, rule FROM tp_f WHERE rule IS NOT NULL
  UNION ALL SELECT 'providers', seq, rule FROM pv_f WHERE rule IS NOT NULL
  UNION ALL SELECT 'travellers', seq, rule FROM tv_f WHERE rule IS NOT NULL
  UNION ALL SELECT 'trips', seq, rule FROM tr_f WHERE rule IS NOT NULL
  UNION ALL SELECT 'bookings', seq, rule FROM bk_f WHERE rule IS NOT NULL
  UNION ALL SELECT table_name, seq, rule FROM dt_f WHERE rule IS NOT NULL
  UNION ALL SELECT CASE kind WHEN 'A' THEN 'activity_details' WHEN 'H' THEN 'hotel_details'
                             ELSE 'transport_details' END, seq, 'capability'
            FROM guard_steps WHERE NOT accepted)"""

_CLIENT_COLUMNS = "c.client_id, c.last_name, c.first_name, c.email, c.birth_date, c.city, c.wallet, c.tier, c.subscribed_on"

PROVIDER_CONSOLIDATION_SQL = CONSOLIDATED_STATE_CTES + "\nSELECT booking_id, trip_id, provider_id FROM final_bookings"

CONSOLIDATION_MOVES_SQL = CONSOLIDATED_STATE_CTES + """
SELECT booking_id, trip_id, booked_provider_id AS from_provider, provider_id AS to_provider
FROM final_bookings
WHERE booked_provider_id IS NOT NULL AND provider_id IS DISTINCT FROM booked_provider_id"""

INGEST_DETAILS_SQL = CONSOLIDATED_STATE_CTES + "\nSELECT seq, kind, booking_id FROM acc_details"

TRIP_PROVIDER_COUNTS_SQL = CONSOLIDATED_STATE_CTES + """
SELECT trip_id, count(*) AS n_bookings, count(DISTINCT booked_provider_id) AS providers_before,
       count(DISTINCT provider_id) AS providers_after
FROM final_bookings GROUP BY trip_id"""

IDLE_PROVIDERS_SQL = CONSOLIDATED_STATE_CTES + """
SELECT provider_id, name, capabilities FROM acc_providers p
WHERE NOT EXISTS (SELECT 1 FROM final_bookings b WHERE b.provider_id = p.provider_id)"""

PROVIDER_REVENUE_SQL = CONSOLIDATED_STATE_CTES + """
SELECT provider_id, count(price) AS n_bookings, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM final_bookings GROUP BY provider_id"""

REVENUE_BY_YEAR_AND_PROVIDER_SQL = CONSOLIDATED_STATE_CTES + """
SELECT CAST(year(booked_at) AS INTEGER) AS year, provider_id, count(price) AS n_bookings,
       CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM final_bookings GROUP BY 1, 2"""

PROVIDER_REVENUE_BY_KIND_SQL = CONSOLIDATED_STATE_CTES + """
SELECT b.provider_id, k.kind, count(*) AS n_bookings, CAST(sum(b.price) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT booking_id, kind FROM acc_details) k JOIN final_bookings b ON k.booking_id = b.booking_id
WHERE b.provider_id IS NOT NULL GROUP BY 1, 2"""

BOOKINGS_WITHOUT_DETAILS_SQL = CONSOLIDATED_STATE_CTES + """
SELECT booking_id, trip_id, provider_id FROM final_bookings b
WHERE NOT EXISTS (SELECT 1 FROM acc_details d WHERE d.booking_id = b.booking_id)"""

BOOKINGS_WITH_SEVERAL_KINDS_SQL = CONSOLIDATED_STATE_CTES + """
SELECT booking_id, string_agg(DISTINCT kind, '' ORDER BY kind) AS kinds, count(*) AS n_details
FROM acc_details GROUP BY booking_id HAVING count(DISTINCT kind) >= 2"""

REPEATED_DETAILS_SQL = CONSOLIDATED_STATE_CTES + """,
vals AS (
  SELECT d.seq, d.kind, d.booking_id, [a.activity_date, a.address] AS v
  FROM acc_details d JOIN (SELECT DISTINCT * FROM activity_details) a ON d.kind = 'A' AND a.seq = d.seq
  UNION ALL
  SELECT d.seq, d.kind, d.booking_id, [h.departure_date, h.arrival_date, h.address]
  FROM acc_details d JOIN (SELECT DISTINCT * FROM hotel_details) h ON d.kind = 'H' AND h.seq = d.seq
  UNION ALL
  SELECT d.seq, d.kind, d.booking_id, [t.departure_date, t.return_date, t.departure_address, t.return_address]
  FROM acc_details d JOIN (SELECT DISTINCT * FROM transport_details) t ON d.kind = 'T' AND t.seq = d.seq)
SELECT kind, booking_id, min(seq) AS first_seq, count(*) AS n_copies
FROM vals GROUP BY kind, booking_id, v HAVING count(*) >= 2"""

CLIENT_SERVICE_COVERAGE_SQL = CONSOLIDATED_STATE_CTES + """
SELECT client_id, bool_or(kind = 'A') AS has_activity, bool_or(kind = 'H') AS has_hotel,
       bool_or(kind = 'T') AS has_transport
FROM owned_details GROUP BY client_id"""

CLIENTS_WITH_ALL_SERVICES_SQL = CONSOLIDATED_STATE_CTES + f"""
SELECT {_CLIENT_COLUMNS} FROM acc_clients c
WHERE c.client_id IN (SELECT client_id FROM owned_details GROUP BY client_id HAVING count(DISTINCT kind) = 3)"""

CLIENTS_WITH_EVERY_ACTIVITY_SQL = CONSOLIDATED_STATE_CTES + f"""
SELECT {_CLIENT_COLUMNS} FROM acc_clients c
WHERE NOT EXISTS (SELECT 1 FROM owned_details d WHERE d.kind = 'A' AND d.client_id <> c.client_id)"""

TRIP_SERVICE_MIX_SQL = CONSOLIDATED_STATE_CTES + """,
flags AS (
  SELECT booking_id, bool_or(kind = 'A') AS a, bool_or(kind = 'H') AS h, bool_or(kind = 'T') AS t
  FROM acc_details GROUP BY booking_id)
SELECT b.trip_id, t.client_id, count(*) AS n_bookings,
       count(*) FILTER (WHERE f.a) AS n_activity, count(*) FILTER (WHERE f.h) AS n_hotel,
       count(*) FILTER (WHERE f.t) AS n_transport, CAST(sum(b.price) AS DECIMAL(18,2)) AS total_price
FROM final_bookings b JOIN acc_trips t ON b.trip_id = t.trip_id
LEFT JOIN flags f ON f.booking_id = b.booking_id
GROUP BY b.trip_id, t.client_id"""

ACTIVITY_BOOKINGS_WITH_CLIENT_SQL = CONSOLIDATED_STATE_CTES + """
SELECT d.booking_id, CAST(a.activity_date AS DATE) AS activity_date, a.address,
       c.last_name || ' ' || c.first_name AS client_name
FROM acc_details d
JOIN (SELECT DISTINCT * FROM activity_details) a ON d.kind = 'A' AND a.seq = d.seq
JOIN acc_bookings b ON b.booking_id = d.booking_id
JOIN acc_trips t ON t.trip_id = b.trip_id
LEFT JOIN acc_clients c ON c.client_id = t.client_id"""

GUARD_REJECTIONS_BY_PROVIDER_SQL = CONSOLIDATED_STATE_CTES + """
SELECT provider_id, kind, count(*) AS n_rejected FROM guard_steps
WHERE NOT accepted AND provider_id IS NOT NULL GROUP BY 1, 2"""

PROVIDER_REACH_SQL = CONSOLIDATED_STATE_CTES + """
SELECT provider_id, count(*) AS n_bookings, count(DISTINCT trip_id) AS n_trips,
       count(DISTINCT client_id) AS n_clients
FROM owned_final WHERE provider_id IS NOT NULL GROUP BY provider_id"""

QUARANTINE_REPORT_SQL = CONSOLIDATED_STATE_CTES + "\nSELECT table_name, seq, rule FROM quarantine"

REJECTION_SUMMARY_SQL = CONSOLIDATED_STATE_CTES + """
SELECT table_name, rule, count(*) AS n_rejected FROM quarantine GROUP BY 1, 2"""

BATCH_LOAD_ALL_SQL = CONSOLIDATED_STATE_CTES + ",\nmessages AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT seq) AS n_messages FROM {t}"
    for t in ("tier_plans", "providers", "travellers", "trips", "bookings",
              "activity_details", "hotel_details", "transport_details")) + """)
SELECT m.table_name, m.n_messages, m.n_messages - coalesce(q.n, 0) AS accepted, coalesce(q.n, 0) AS rejected
FROM messages m LEFT JOIN (SELECT table_name, count(*) AS n FROM quarantine GROUP BY 1) q
  ON q.table_name = m.table_name"""

BOOKINGS_WITH_OWNER_WALLET_SQL = CONSOLIDATED_STATE_CTES + """
SELECT b.booking_id, b.trip_id, b.provider_id, c.wallet AS owner_wallet
FROM final_bookings b LEFT JOIN acc_trips t ON b.trip_id = t.trip_id
LEFT JOIN acc_clients c ON c.client_id = t.client_id"""


YEARLY_RETIER_REPLAY_SQL = LOADED_STATE_CTES + """,
yb AS (SELECT client_id, CAST(year(booked_at) AS INTEGER) AS year, price FROM owned),
yspend AS (SELECT client_id, year, sum(coalesce(price, 0)) AS spend FROM yb GROUP BY 1, 2),
ytier AS (
  SELECT s.client_id, s.year,
         CASE WHEN s.year = min(s.year) OVER (PARTITION BY s.client_id) THEN c.tier
              WHEN coalesce(p.spend, 0) > 10000 THEN 'ELITE'
              WHEN coalesce(p.spend, 0) > 5000 THEN 'PLUS' ELSE 'BASIC' END AS tier
  FROM yspend s LEFT JOIN yspend p ON p.client_id = s.client_id AND p.year = s.year - 1
  JOIN acc_clients_loaded c ON c.client_id = s.client_id),
ycredit AS (
  SELECT y.client_id, y.year, y.tier, count(*) AS n_bookings,
         sum(CAST(round(b.price * t.cashback_pct * 0.01, 2) AS DECIMAL(8,2))) AS total,
         bool_or(b.price IS NULL OR t.cashback_pct IS NULL) AS unknown
  FROM yb b JOIN ytier y ON y.client_id = b.client_id AND y.year = b.year
  LEFT JOIN acc_tiers t ON t.tier = y.tier
  GROUP BY 1, 2, 3)
SELECT c.client_id, c.year, c.tier, c.n_bookings,
       CAST(CASE WHEN c.unknown THEN NULL ELSE c.total END AS DECIMAL(18,2)) AS credited,
       CAST(CASE WHEN bool_or(c.unknown) OVER w OR l.wallet IS NULL THEN NULL
                 ELSE least(l.wallet + sum(c.total) OVER w, 999.99) END AS DECIMAL(5,2)) AS wallet
FROM ycredit c JOIN acc_clients_loaded l ON l.client_id = c.client_id
WINDOW w AS (PARTITION BY c.client_id ORDER BY c.year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

PROVIDER_GUARD_RATES_SQL = CONSOLIDATED_STATE_CTES + """
SELECT provider_id, count(*) AS n_checked, count(*) FILTER (WHERE NOT accepted) AS n_rejected,
       CAST(count(*) FILTER (WHERE NOT accepted) AS DOUBLE) / count(*) AS reject_share
FROM guard_steps WHERE provider_id IS NOT NULL GROUP BY provider_id"""

CASHBACK_BY_MONTH_SQL = LOADED_STATE_CTES + """
SELECT CAST(date_trunc('month', b.booked_at) AS DATE) AS month, count(*) AS n_bookings,
       CAST(sum(c.credit) AS DECIMAL(18,2)) AS credited, count(*) FILTER (WHERE c.credit IS NULL) AS n_unknown
FROM acc_bookings b JOIN credits c ON c.booking_id = b.booking_id GROUP BY 1"""

STREAM_WALLET_CHANGES_SQL = LOADED_STATE_CTES + """
SELECT client_id, l.wallet AS wallet_before, c.wallet AS wallet_after, c.wallet - l.wallet AS change
FROM acc_clients c JOIN acc_clients_loaded l USING (client_id) WHERE c.wallet IS DISTINCT FROM l.wallet"""

# Table, checked rows, accepted rows as stored after the load, key and correctable columns.
_CORRECTABLE = (
    ("tier_plans", "tp_f", "acc_tiers", "tier", ("fee", "cashback_pct")),
    ("providers", "pv_f", "acc_providers", "provider_id", ("name", "capabilities")),
    ("travellers", "tv_f", "acc_clients", "client_id",
     ("last_name", "first_name", "email", "birth_date", "city", "wallet", "tier", "subscribed_on")),
    ("trips", "tr_f", "acc_trips", "trip_id", ("client_id",)),
    ("bookings", "bk_f", "stored_bookings", "booking_id",
     ("booked_at", "price", "adults", "children", "trip_id", "provider_id")))

APPLY_CORRECTIONS_SQL = CONSOLIDATED_STATE_CTES + """,
stored_bookings AS (
  SELECT b.* REPLACE (f.provider_id AS provider_id) FROM acc_bookings b JOIN final_bookings f USING (booking_id))
""" + " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, CAST(n.{key} AS VARCHAR) AS key_value, '{c}' AS column_name,
       CAST(s.{c} AS VARCHAR) AS old_value, CAST(n.{c} AS VARCHAR) AS new_value
FROM {checked} n JOIN {checked} a ON a.{key} = n.{key} AND a.rule IS NULL JOIN {stored} s ON s.{key} = n.{key}
WHERE n.seq = (SELECT max(seq) FROM {checked} m WHERE m.{key} = n.{key} AND m.rule = 'key')
  AND n.{c} IS DISTINCT FROM a.{c} AND n.{c} IS DISTINCT FROM s.{c}"""
    for table, checked, stored, key, columns in _CORRECTABLE for c in columns)

# Bookings after the load with the latest correction of each, and trips likewise.
_CORRECTED_BOOKINGS = """,
fixes AS (
  SELECT n.*, a.booked_at AS booked_at_0, a.price AS price_0, a.trip_id AS trip_0, a.provider_id AS provider_0
  FROM (SELECT * FROM bk_f WHERE rule = 'key' AND booking_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY seq DESC) = 1) n
  JOIN bk_f a ON a.booking_id = n.booking_id AND a.rule IS NULL),
fixed_bookings AS (
  SELECT b.booking_id, b.seq,
         CASE WHEN f.booked_at IS DISTINCT FROM f.booked_at_0 THEN f.booked_at ELSE b.booked_at END AS booked_at,
         CASE WHEN f.price IS DISTINCT FROM f.price_0 THEN f.price ELSE b.price END AS price,
         CASE WHEN f.trip_id IS DISTINCT FROM f.trip_0 THEN f.trip_id ELSE b.trip_id END AS trip_id,
         CASE WHEN f.provider_id IS DISTINCT FROM f.provider_0 THEN f.provider_id ELSE b.provider_id END AS provider_id
  FROM final_bookings b LEFT JOIN fixes f ON f.booking_id = b.booking_id)"""

CORRECTED_WALLETS_SQL = CONSOLIDATED_STATE_CTES + _CORRECTED_BOOKINGS + """,
fixed_trips AS (
  SELECT t.trip_id, CASE WHEN n.trip_id IS NULL THEN t.client_id ELSE n.client_id END AS client_id
  FROM acc_trips t LEFT JOIN (SELECT * FROM tr_f WHERE rule = 'key' AND trip_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY seq DESC) = 1) n ON n.trip_id = t.trip_id),
due AS (
  SELECT c.client_id, sum(CAST(round(b.price * p.cashback_pct * 0.01, 2) AS DECIMAL(8,2))) AS credit,
         bool_or(b.price IS NULL OR p.cashback_pct IS NULL) AS unknown
  FROM fixed_bookings b JOIN fixed_trips t ON t.trip_id = b.trip_id JOIN acc_clients_loaded c ON c.client_id = t.client_id
  JOIN acc_tiers p ON p.tier = c.tier GROUP BY c.client_id),
wallets AS (
  SELECT c.client_id, c.wallet, CAST(CASE WHEN d.client_id IS NULL THEN l.wallet WHEN d.unknown OR l.wallet IS NULL THEN NULL
                                          ELSE least(l.wallet + d.credit, 999.99) END AS DECIMAL(5,2)) AS wallet_due
  FROM acc_clients c JOIN acc_clients_loaded l ON l.client_id = c.client_id LEFT JOIN due d ON d.client_id = c.client_id)
SELECT client_id, wallet, wallet_due, wallet_due - wallet FROM wallets WHERE wallet IS DISTINCT FROM wallet_due"""

REVENUE_CHANGES_SQL = CONSOLIDATED_STATE_CTES + _CORRECTED_BOOKINGS + """,
half AS (
  SELECT seq AS split FROM (SELECT DISTINCT seq FROM bookings)
  QUALIFY row_number() OVER (ORDER BY seq) = (count(*) OVER () + 1) // 2),
entries AS (
  SELECT CASE WHEN seq < split THEN 1 ELSE 2 END AS step, booked_at, booked_provider_id AS provider_id, price, 1 AS n FROM final_bookings, half
  UNION ALL SELECT 3, booked_at, booked_provider_id, price, -1 FROM final_bookings
  UNION ALL SELECT 3, booked_at, provider_id, price, 1 FROM final_bookings
  UNION ALL SELECT 4, booked_at, provider_id, price, -1 FROM final_bookings
  UNION ALL SELECT 4, booked_at, provider_id, price, 1 FROM fixed_bookings)
SELECT step, year(booked_at), provider_id, sum(n), sum(price * n)
FROM entries WHERE price IS NOT NULL GROUP BY ALL HAVING sum(n) <> 0 OR sum(price * n) <> 0"""

REPLACEMENT_PROVIDERS_SQL = CONSOLIDATED_STATE_CTES + f""",
dates AS (
  SELECT seq, 'A' AS kind, {_date('activity_date')} AS last FROM activity_details
  UNION SELECT seq, 'H', greatest({_date('departure_date')}, {_date('arrival_date')}) FROM hotel_details
  UNION SELECT seq, 'T', greatest({_date('departure_date')}, {_date('return_date')}) FROM transport_details),
coming AS (
  SELECT booking_id, list(DISTINCT kind) AS kinds FROM acc_details JOIN dates USING (seq, kind)
  GROUP BY booking_id HAVING max(last) >= DATE '2024-07-01')
SELECT b.booking_id, b.client_id, b.provider_id, b.price,
       (SELECT arg_min(o.provider_id, o.booking_id) FROM final_bookings o JOIN acc_providers p ON p.provider_id = o.provider_id
        WHERE o.trip_id = b.trip_id AND o.provider_id <> b.provider_id
          AND (NOT list_contains(c.kinds, 'A') OR contains(p.capabilities, 'A'))
          AND (NOT list_contains(c.kinds, 'H') OR contains(p.capabilities, 'H'))
          AND (NOT list_contains(c.kinds, 'T') OR contains(p.capabilities, 'T')))
FROM owned_final b JOIN coming c ON c.booking_id = b.booking_id"""

# Every message with its key and, if a missing parent blocks it, that parent; then each chain is followed up.
REJECTION_ROOT_CAUSES_SQL = LOADED_STATE_CTES.replace("WITH\n", "WITH RECURSIVE\n", 1) + """,
sent AS (
  SELECT 'tier_plans' AS tab, tier AS k, seq, rule, NULL AS up_tab, NULL AS up_k, NULL AS price FROM tp_f
  UNION ALL SELECT 'providers', CAST(provider_id AS VARCHAR), seq, rule, NULL, NULL, NULL FROM pv_f
  UNION ALL SELECT 'travellers', CAST(client_id AS VARCHAR), seq, rule, 'tier_plans', tier, NULL FROM tv_f
  UNION ALL SELECT 'trips', CAST(trip_id AS VARCHAR), seq, rule, 'travellers', CAST(client_id AS VARCHAR), NULL FROM tr_f
  UNION ALL SELECT 'bookings', CAST(booking_id AS VARCHAR), seq, rule,
    CASE WHEN trip_id IS NULL OR trip_known THEN 'providers' ELSE 'trips' END,
    CAST(CASE WHEN trip_id IS NULL OR trip_known THEN provider_id ELSE trip_id END AS VARCHAR), price FROM bk_f
  UNION ALL SELECT table_name, NULL, seq, rule, 'bookings', CAST(booking_id AS VARCHAR), NULL FROM dt_f),
firsts AS (SELECT * FROM sent WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY tab, k ORDER BY seq) = 1),
walk AS (
  SELECT tab, seq, price, up_tab, up_k FROM sent WHERE rule = 'reference'
  UNION ALL
  SELECT w.tab, w.seq, w.price, f.up_tab, f.up_k
  FROM walk w JOIN firsts f ON f.tab = w.up_tab AND f.k = w.up_k WHERE f.rule = 'reference')
SELECT w.up_tab AS root_table, w.up_k AS root_key, coalesce(f.rule, 'never sent') AS rule, count(*) AS n_blocked,
       count(*) FILTER (WHERE w.tab = 'bookings') AS n_bookings,
       CAST(coalesce(sum(w.price), 0) AS DECIMAL(18,2)) AS blocked_price
FROM walk w LEFT JOIN firsts f ON f.tab = w.up_tab AND f.k = w.up_k
WHERE f.rule IS DISTINCT FROM 'reference' GROUP BY ALL"""

_CATALOG_TABLES = ("travel_tiers", "travel_clients", "travel_trips", "travel_providers", "travel_bookings",
                   "travel_activity_details", "travel_transport_details", "travel_hotel_details")

CREATE_TRAVEL_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(0 AS BIGINT) AS n_rows" for t in _CATALOG_TABLES)

TRUNCATE_TRAVEL_TABLES_SQL = CREATE_TRAVEL_TABLES_SQL

DROP_TRAVEL_TABLES_SQL = CONSOLIDATED_STATE_CTES + """
SELECT 'travel_tiers' AS table_name, (SELECT count(*) FROM acc_tiers) AS n_rows
UNION ALL SELECT 'travel_clients', (SELECT count(*) FROM acc_clients)
UNION ALL SELECT 'travel_trips', (SELECT count(*) FROM acc_trips)
UNION ALL SELECT 'travel_providers', (SELECT count(*) FROM acc_providers)
UNION ALL SELECT 'travel_bookings', (SELECT count(*) FROM final_bookings)
UNION ALL SELECT 'travel_activity_details', (SELECT count(*) FROM acc_details WHERE kind = 'A')
UNION ALL SELECT 'travel_transport_details', (SELECT count(*) FROM acc_details WHERE kind = 'T')
UNION ALL SELECT 'travel_hotel_details', (SELECT count(*) FROM acc_details WHERE kind = 'H')
UNION ALL SELECT 'travel_quarantine', (SELECT count(*) FROM quarantine)"""


def all_queries() -> dict[str, str]:
    """Query name to its SQL."""
    return {
        "load_tier_plans": LOAD_TIER_PLANS_SQL,
        "load_providers": LOAD_PROVIDERS_SQL,
        "load_travellers": LOAD_TRAVELLERS_SQL,
        "load_trips": LOAD_TRIPS_SQL,
        "ingest_bookings": INGEST_BOOKINGS_SQL,
        "cashback_accrual": CASHBACK_ACCRUAL_SQL,
        "wallet_ledger": WALLET_LEDGER_SQL,
        "tier_reassignment": TIER_REASSIGNMENT_SQL,
        "spend_to_next_tier": SPEND_TO_NEXT_TIER_SQL,
        "tier_transitions": TIER_TRANSITIONS_SQL,
        "provider_capabilities": PROVIDER_CAPABILITIES_SQL,
        "capability_guard": CAPABILITY_GUARD_SQL,
        "first_providers_capabilities": FIRST_PROVIDERS_CAPABILITIES_SQL,
        "clients_per_tier": CLIENTS_PER_TIER_SQL,
        "clients_per_city": CLIENTS_PER_CITY_SQL,
        "inactive_travellers": INACTIVE_TRAVELLERS_SQL,
        "client_total_spend": CLIENT_TOTAL_SPEND_SQL,
        "client_spend_by_year": CLIENT_SPEND_BY_YEAR_SQL,
        "top_wallet_in_tier": TOP_WALLET_IN_TIER_SQL,
        "top_wallet_per_tier": TOP_WALLET_PER_TIER_SQL,
        "cashback_liability_by_tier": CASHBACK_LIABILITY_BY_TIER_SQL,
        "wallets_at_cap": WALLETS_AT_CAP_SQL,
        "revenue_by_year": REVENUE_BY_YEAR_SQL,
        "revenue_by_month": REVENUE_BY_MONTH_SQL,
        "revenue_by_tier": REVENUE_BY_TIER_SQL,
        "largest_trips": LARGEST_TRIPS_SQL,
        "redelivered_rows": REDELIVERED_ROWS_SQL,
        "conform_dates": CONFORM_DATES_SQL,
        "conform_types": CONFORM_TYPES_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_allowed_values": CHECK_ALLOWED_VALUES_SQL,
        "check_range": CHECK_RANGE_SQL,
        "check_primary_key": CHECK_PRIMARY_KEY_SQL,
        "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
        "lookup_exactly_one": LOOKUP_EXACTLY_ONE_SQL,
        "stream_cashback": CASHBACK_ACCRUAL_SQL,
        "stream_revenue_by_year": REVENUE_BY_YEAR_SQL,
        "stream_provider_bookings": STREAM_PROVIDER_BOOKINGS_SQL,
        "stream_quarantine": STREAM_QUARANTINE_SQL,
        "stream_tier_spend": TIER_REASSIGNMENT_SQL,
        "stream_capability_guard": CAPABILITY_GUARD_SQL,
        "provider_consolidation": PROVIDER_CONSOLIDATION_SQL,
        "consolidation_moves": CONSOLIDATION_MOVES_SQL,
        "ingest_details": INGEST_DETAILS_SQL,
        "trip_provider_counts": TRIP_PROVIDER_COUNTS_SQL,
        "idle_providers": IDLE_PROVIDERS_SQL,
        "provider_revenue": PROVIDER_REVENUE_SQL,
        "revenue_by_year_and_provider": REVENUE_BY_YEAR_AND_PROVIDER_SQL,
        "provider_revenue_by_kind": PROVIDER_REVENUE_BY_KIND_SQL,
        "bookings_without_details": BOOKINGS_WITHOUT_DETAILS_SQL,
        "bookings_with_several_kinds": BOOKINGS_WITH_SEVERAL_KINDS_SQL,
        "repeated_details": REPEATED_DETAILS_SQL,
        "client_service_coverage": CLIENT_SERVICE_COVERAGE_SQL,
        "clients_with_all_services": CLIENTS_WITH_ALL_SERVICES_SQL,
        "clients_with_every_activity": CLIENTS_WITH_EVERY_ACTIVITY_SQL,
        "trip_service_mix": TRIP_SERVICE_MIX_SQL,
        "activity_bookings_with_client": ACTIVITY_BOOKINGS_WITH_CLIENT_SQL,
        "guard_rejections_by_provider": GUARD_REJECTIONS_BY_PROVIDER_SQL,
        "provider_reach": PROVIDER_REACH_SQL,
        "quarantine_report": QUARANTINE_REPORT_SQL,
        "rejection_summary": REJECTION_SUMMARY_SQL,
        "batch_load_all": BATCH_LOAD_ALL_SQL,
        "incremental_load": BOOKINGS_WITH_OWNER_WALLET_SQL,
        "stream_ingest": BOOKINGS_WITH_OWNER_WALLET_SQL,
        "create_travel_tables": CREATE_TRAVEL_TABLES_SQL,
        "truncate_travel_tables": TRUNCATE_TRAVEL_TABLES_SQL,
        "drop_travel_tables": DROP_TRAVEL_TABLES_SQL,
        "yearly_retier_replay": YEARLY_RETIER_REPLAY_SQL,
        "provider_guard_rates": PROVIDER_GUARD_RATES_SQL,
        "cashback_by_month": CASHBACK_BY_MONTH_SQL,
        "stream_wallet_changes": STREAM_WALLET_CHANGES_SQL,
        "apply_corrections": APPLY_CORRECTIONS_SQL,
        "corrected_wallets": CORRECTED_WALLETS_SQL,
        "revenue_changes": REVENUE_CHANGES_SQL,
        "replacement_providers": REPLACEMENT_PROVIDERS_SQL,
        "rejection_root_causes": REJECTION_ROOT_CAUSES_SQL,
    }
