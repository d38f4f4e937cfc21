"""DuckDB SQL for the silver and gold tables and the reports built on them.

Each statement reads the raw feeds registered as views under their own names (``raw_payments``,
``raw_flight_booking``...) and states independently of the Spark code what a job returns. The silver
and gold definitions are common table expressions shared by the report statements.
"""

from __future__ import annotations


# SQL expression builders shared by the statements below (plain expressions, so every statement is a
# single self-contained SELECT).
def _code(x: str) -> str:
    return f"upper(regexp_replace({x}, '[^a-zA-Z0-9]', '', 'g'))"


def _key(code: str, day: str) -> str:
    return f"md5({_code(code)} || '_' || {day})"


def _ms(ts: str) -> str:
    return f"make_timestamp(((epoch_us({ts}) + 500) // 1000) * 1000)"


def _iso(x: str) -> str:
    return _ms(f"TRY_CAST(replace(trim({x}), 'T', ' ') AS TIMESTAMP)")


def _int(x: str, kind: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_matches(trim({x}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({x}) AS {kind}) END"


def _digits(x: str) -> str:
    return f"TRY_CAST(regexp_replace({x}, '[^0-9]', '', 'g') AS INTEGER)"


def _json_text(j: str, field: str) -> str:
    return (
        f"CASE WHEN json_type({j}, '{field}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN json_extract_string({j}, '{field}') END"
    )


SILVER_PAYMENTS = f"""
SELECT payment_id,
       CASE WHEN length(payment_id) >= 5 THEN TRY_CAST(right(payment_id, 5) AS INTEGER) END AS booking_id,
       {_iso("payment_date")} AS payment_date,
       {_json_text("payment_data", "$.currency")} AS currency,
       {_json_text("payment_data", "$.transaction_type")} AS transaction_type,
       TRY_CAST({_json_text("payment_data", "$.amount")} AS DECIMAL(10,2)) AS amount
FROM raw_payments
WHERE payment_id IS NOT NULL AND payment_data IS NOT NULL AND json_valid(payment_data)
"""

SILVER_COIN_CHANGE = """
SELECT CAST(TRY_CAST(trim(date_used) AS DATE) AS TIMESTAMP) AS change_date, currency_type,
       CASE WHEN rate = 0 THEN CAST(0 AS DECIMAL(10,5)) ELSE TRY_CAST(1.0 / rate AS DECIMAL(10,5)) END AS coin_value
FROM (
    SELECT date_used, 'USD' AS currency_type, ILS_to_USD AS rate FROM raw_coin_change
    UNION ALL
    SELECT date_used, 'EUR', ILS_to_EUR FROM raw_coin_change
) WHERE date_used IS NOT NULL AND rate IS NOT NULL
"""

SILVER_CHECK_IN = f"""
SELECT {_key("flight_number", "trim(departure_date)")} AS flight_id,
       id AS booking_id,
       CASE
         WHEN try_strptime(trim(check_in_date), '%Y-%m-%d') IS NULL THEN NULL
         WHEN (trim(check_in_time) LIKE '%AM%' OR trim(check_in_time) LIKE '%PM%') THEN
           CASE WHEN regexp_matches(trim(check_in_time), '^(0?[1-9]|1[0-2]):[0-5]?[0-9] (AM|PM)$')
                THEN strptime(trim(check_in_date) || ' ' || trim(check_in_time), '%Y-%m-%d %I:%M %p') END
         WHEN regexp_matches(trim(check_in_time), '^([01]?[0-9]|2[0-3]):[0-5]?[0-9]$')
           THEN strptime(trim(check_in_date) || ' ' || trim(check_in_time), '%Y-%m-%d %H:%M')
       END AS check_in_date
FROM raw_check_in
WHERE flight_number IS NOT NULL AND departure_date IS NOT NULL AND check_in_date IS NOT NULL AND check_in_time IS NOT NULL
"""

SILVER_UPDATES = f"""
SELECT {_key("flight_number", "trim(departure_date)")} AS flight_id,
       upper(trim(status)) AS status,
       {_iso("new_departure_date")} AS new_departure_date,
       {_iso("update_time")} AS update_time
FROM raw_updates
WHERE flight_number IS NOT NULL AND departure_date IS NOT NULL AND new_departure_date IS NOT NULL AND update_time IS NOT NULL
"""

def _booking_day(legacy: bool = False) -> str:
    day_first = "'%Y-%m-%d 00:00:00.000'" if legacy else "'%Y-%m-%d'"
    return f"""
CASE WHEN regexp_matches(trim(D_D), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN trim(D_D)
     WHEN regexp_matches(trim(D_D), '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') THEN strftime(try_strptime(trim(D_D), '%d-%m-%Y'), {day_first})
     WHEN regexp_matches(trim(D_D), '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN replace(trim(D_D), '/', '-') END
"""


def _booking_detail(source: str, legacy: bool = False) -> str:
    """Cleaned booking rows of ``source`` with the paid currency and the helper columns ``route``,
    ``departure_day`` and ``arrival``."""
    return f"""
SELECT b.*, c.currency_type
FROM (
    SELECT {_digits("booking_id")} AS booking_id, {_digits("user_id")} AS user_id,
           {_key("F_N", _booking_day(legacy))} AS flight_id, upper(trim(destination)) AS destination,
           {_int("passenger_count")} AS passenger_count, TRY_CAST(trim(price) AS DECIMAL(10,2)) AS price,
           {_iso("booking_date")} AS booking_date, {_code("F_N")} AS route,
           TRY_CAST({_booking_day()} AS DATE) AS departure_day, date AS arrival
    FROM {source}
    WHERE F_N IS NOT NULL AND D_D IS NOT NULL
      AND (regexp_matches(trim(D_D), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
           OR regexp_matches(trim(D_D), '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$')
           OR regexp_matches(trim(D_D), '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$'))
) b
LEFT JOIN (
    SELECT booking_id, min(currency) AS currency_type FROM silver_payments
    WHERE booking_id IS NOT NULL AND currency IS NOT NULL GROUP BY booking_id
) c ON b.booking_id = c.booking_id
"""


BOOKING_COLUMNS = "booking_id, user_id, flight_id, destination, passenger_count, price, booking_date, currency_type"
SILVER_BOOKING_DETAIL = _booking_detail("raw_flight_booking")
SILVER_FLIGHT_BOOKING = f"SELECT {BOOKING_COLUMNS} FROM silver_booking_detail"

_SCHEDULE_DAY = """
CASE WHEN split_part(trim(departuredate), ' ', 1) LIKE '%/%'
     THEN CAST(try_strptime(split_part(trim(departuredate), ' ', 1), '%d/%m/%Y') AS DATE)
     ELSE CAST(try_strptime(split_part(trim(departuredate), ' ', 1), '%Y-%m-%d') AS DATE) END
"""
_SCHEDULE_TIME_OK = "regexp_matches(coalesce(trim(departuretime), ''), '^([01]?[0-9]|2[0-3]):([0-5][0-9])$')"

SILVER_FLIGHT_SCHEDULE = f"""
SELECT DISTINCT {_key("flight_number", "strftime(departure_date, '%Y-%m-%d')")} AS flight_id, flight_number,
       departure_airport, destination_airport, airline_name, departure_date
FROM (
    SELECT {_code("flightnumber")} AS flight_number,
           coalesce(upper(trim(departure)), 'UNKNOWN') AS departure_airport,
           coalesce(upper(trim(destination)), 'UNKNOWN') AS destination_airport,
           coalesce(upper(trim(airline)), 'UNKNOWN') AS airline_name,
           CAST({_SCHEDULE_DAY} AS TIMESTAMP)
             + CASE WHEN {_SCHEDULE_TIME_OK}
                    THEN to_minutes(CAST(split_part(trim(departuretime), ':', 1) AS INTEGER) * 60
                                    + CAST(split_part(trim(departuretime), ':', 2) AS INTEGER))
                    ELSE INTERVAL 0 MINUTE END AS departure_date
    FROM raw_flight_schedule
    WHERE flightnumber IS NOT NULL AND departuredate IS NOT NULL
)
"""

_FLIGHT_DAY = (
    "strftime(CAST(TRY_CAST(replace(coalesce(nullif(trim(departure), ''), nullif(trim(date), '')), 'T', ' ') "
    "AS TIMESTAMP) AS DATE), '%Y-%m-%d')"
)

SILVER_FLIGHTS = f"""
SELECT f.flight_id, f.flight_number, f.departure_timestamp,
       CAST(coalesce(s.seats, 0) AS BIGINT) AS total_seats,
       f.fuel_consumption, f.fuel_price_per_liter, f.crew_members
FROM (
    SELECT {_key("number", "day")} AS flight_id, {_code("number")} AS flight_number,
           CAST(CAST(day AS DATE) AS TIMESTAMP) AS departure_timestamp,
           {_int("fuel_consumption")} AS fuel_consumption,
           TRY_CAST(trim(fuel_price_per_liter) AS DECIMAL(10,4)) AS fuel_price_per_liter,
           {_int("crew_members")} AS crew_members
    FROM (
        SELECT *, {_FLIGHT_DAY} AS day
        FROM raw_flights
        WHERE number IS NOT NULL AND (departure IS NOT NULL OR date IS NOT NULL)
    )
) f
LEFT JOIN (
    SELECT flight_id, sum(passenger_count) AS seats FROM silver_flight_booking WHERE flight_id IS NOT NULL GROUP BY flight_id
) s ON f.flight_id = s.flight_id
"""

GOLD_FLIGHTS = """
SELECT s.flight_id, s.flight_number, s.departure_date, s.departure_airport, s.destination_airport, s.airline_name,
       f.total_seats, f.fuel_consumption, f.fuel_price_per_liter, f.crew_members,
       u.status, u.update_time, u.new_departure_date
FROM silver_flight_schedule s
LEFT JOIN silver_flights f ON s.flight_id = f.flight_id
LEFT JOIN latest_update u ON s.flight_id = u.flight_id
"""

LATEST_UPDATE = """
SELECT flight_id, status, update_time, new_departure_date FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id
        ORDER BY update_time DESC NULLS LAST, new_departure_date DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM silver_updates WHERE flight_id IS NOT NULL
) WHERE rn = 1
"""

GOLD_BOOKING = f"""
SELECT b.booking_id, b.user_id, b.flight_id, b.passenger_count, b.currency_type AS original_currency_type,
       b.booking_date, ci.check_in_date,
       CAST(round(b.price * coalesce(r.coin_value, 1), 2) AS DECIMAL(18,2)) AS flight_price_ils,
       CAST(coalesce(p.n, 0) AS BIGINT) AS num_of_payments,
       date_sub('minute', ci.check_in_date, g.departure_date) AS checkin_to_departure_minutes,
       date_sub('hour', b.booking_date, ci.check_in_date) AS from_booking_to_check_in_hours,
       g.destination_airport AS destination
FROM silver_flight_booking b
LEFT JOIN (SELECT booking_id, count(*) AS n FROM silver_payments WHERE booking_id IS NOT NULL GROUP BY booking_id) p
       ON b.booking_id = p.booking_id
LEFT JOIN (SELECT DISTINCT booking_id AS id_text, check_in_date, {_int("booking_id", "BIGINT")} AS k FROM silver_check_in) ci
       ON CAST(b.booking_id AS BIGINT) = ci.k
LEFT JOIN silver_coin_change r
       ON b.currency_type = r.currency_type AND CAST(CAST(b.booking_date AS DATE) AS TIMESTAMP) = r.change_date
LEFT JOIN gold_flights g ON b.flight_id = g.flight_id
"""

_CTES = {
    "silver_payments": SILVER_PAYMENTS,
    "silver_coin_change": SILVER_COIN_CHANGE,
    "silver_check_in": SILVER_CHECK_IN,
    "silver_updates": SILVER_UPDATES,
    "silver_booking_detail": SILVER_BOOKING_DETAIL,
    "silver_flight_booking": SILVER_FLIGHT_BOOKING,
    "silver_flight_schedule": SILVER_FLIGHT_SCHEDULE,
    "silver_flights": SILVER_FLIGHTS,
    "latest_update": LATEST_UPDATE,
    "gold_flights": GOLD_FLIGHTS,
    "gold_booking": GOLD_BOOKING,
    "daily_rates": "SELECT change_date, currency_type, min(coin_value) AS coin_value FROM silver_coin_change GROUP BY ALL",
    "priced": """
        SELECT d.*, CAST(round(d.price * coalesce(r.coin_value, 1), 2) AS DECIMAL(18,2)) AS price_ils
        FROM silver_booking_detail d LEFT JOIN daily_rates r
          ON d.currency_type = r.currency_type AND CAST(CAST(d.booking_date AS DATE) AS TIMESTAMP) = r.change_date""",
    "departures": """
        SELECT flight_id, min(departure_date) AS departure FROM silver_flight_schedule
        WHERE flight_id IS NOT NULL GROUP BY flight_id""",
    "delays": """
        SELECT d.flight_id, d.departure AS scheduled, u.status, u.new_departure_date,
               date_sub('minute', d.departure, u.new_departure_date) AS delay_minutes
        FROM departures d JOIN latest_update u ON d.flight_id = u.flight_id""",
    "checked_keys": f"""
        SELECT DISTINCT k FROM (SELECT {_int("booking_id", "BIGINT")} AS k FROM silver_check_in) WHERE k IS NOT NULL""",
    "fuel_cost": """
        SELECT flight_id, CAST(max(CAST(fuel_consumption AS DECIMAL(10,0)) * fuel_price_per_liter) AS DECIMAL(21,4)) AS fuel_cost,
               count(*) AS rows
        FROM silver_flights WHERE flight_id IS NOT NULL GROUP BY flight_id""",
    "load_factor": f"""
        SELECT c.flight_id, c.capacity, CAST(coalesce(b.booked, 0) AS BIGINT) AS booked,
               CASE WHEN c.capacity <> 0 THEN coalesce(b.booked, 0) / c.capacity END AS load_factor
        FROM (SELECT flight_id, max(capacity) AS capacity FROM (
                SELECT {_key("number", _FLIGHT_DAY)} AS flight_id, {_int("total_seats")} AS capacity
                FROM raw_flights WHERE number IS NOT NULL AND (departure IS NOT NULL OR date IS NOT NULL))
              WHERE flight_id IS NOT NULL GROUP BY flight_id) c
        LEFT JOIN (SELECT flight_id, sum(passenger_count) AS booked FROM silver_flight_booking
                   WHERE flight_id IS NOT NULL GROUP BY flight_id) b ON c.flight_id = b.flight_id""",
    "asof_priced": """
        SELECT b.booking_id, b.currency_type, b.booking_date, b.price, CAST(u.d AS TIMESTAMP) AS rate_day, u.rate,
               CASE WHEN b.currency_type IS NULL OR b.currency_type = 'ILS' THEN CAST(b.price AS DECIMAL(18,2))
                    WHEN u.rate IS NOT NULL THEN CAST(round(b.price * u.rate, 2) AS DECIMAL(18,2)) END AS price_ils
        FROM (SELECT * FROM silver_flight_booking WHERE booking_date IS NOT NULL) b
        ASOF LEFT JOIN (SELECT currency_type, CAST(change_date AS DATE) AS d, min(coin_value) AS rate FROM silver_coin_change
                        WHERE coin_value > 0 AND change_date IS NOT NULL GROUP BY ALL) u
          ON b.currency_type = u.currency_type AND CAST(b.booking_date AS DATE) >= u.d""",
}

_DEDUP_WINNERS = """
SELECT * FROM raw_flight_booking
QUALIFY row_number() OVER (
    PARTITION BY TRY_CAST(regexp_replace(booking_id, '[^0-9]', '', 'g') AS INTEGER)
    ORDER BY date DESC NULLS LAST, price DESC NULLS LAST, booking_date DESC NULLS LAST, booking_id DESC NULLS LAST,
             user_id DESC NULLS LAST, destination DESC NULLS LAST, F_N DESC NULLS LAST, D_D DESC NULLS LAST,
             passenger_count DESC NULLS LAST, batch DESC NULLS LAST) = 1
"""

_LATEST_CHECK_IN = f"""
SELECT TRY_CAST(l.k AS INTEGER) AS booking_id, l.flight_id, l.check_in_date, n.check_ins
FROM (
    SELECT k, flight_id, check_in_date FROM (
        SELECT {_int("booking_id", "BIGINT")} AS k, flight_id, check_in_date FROM silver_check_in)
    WHERE k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY check_in_date DESC NULLS LAST, flight_id NULLS FIRST) = 1
) l
JOIN (
    SELECT k, count(DISTINCT check_in_date) AS check_ins FROM (
        SELECT {_int("booking_id", "BIGINT")} AS k, check_in_date FROM silver_check_in)
    WHERE k IS NOT NULL GROUP BY k
) n ON l.k = n.k
"""

REPORTS = {
    "refund_rate_by_route": """
        SELECT r.flight_number, strftime(p.payment_date, '%Y-%m') AS month, count(*) AS payments,
               count(*) FILTER (WHERE p.transaction_type = 'refund') AS refunds,
               CAST(sum(CASE WHEN p.transaction_type = 'refund' THEN p.amount END) AS DECIMAL(20,2)) AS refunded_amount,
               count(*) FILTER (WHERE p.transaction_type = 'refund') / count(*) AS refund_share
        FROM silver_payments p
        LEFT JOIN (SELECT DISTINCT booking_id, route AS flight_number FROM silver_booking_detail
                   WHERE booking_id IS NOT NULL) r ON p.booking_id = r.booking_id
        WHERE p.payment_date IS NOT NULL
        GROUP BY 1, 2""",
    "rate_source_disagreement": """
        SELECT currency_type, change_date, count(*) AS copies, min(coin_value) AS min_value, max(coin_value) AS max_value,
               CAST(max(coin_value) - min(coin_value) AS DECIMAL(10,5)) AS spread
        FROM silver_coin_change WHERE change_date IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) > 1 AND min(coin_value) <> max(coin_value)""",
    "route_load_factor_trend": f"""
        SELECT flight_number, CAST(date_trunc('week', departure) AS DATE) AS week, count(*) AS flights,
               CAST(sum(capacity) AS BIGINT) AS seats, CAST(sum(coalesce(booked, 0)) AS BIGINT) AS booked,
               CASE WHEN sum(capacity) > 0 THEN sum(coalesce(booked, 0)) / sum(capacity) END AS load_factor
        FROM (
            SELECT o.flight_id, max(o.capacity) AS capacity, min(o.flight_number) AS flight_number,
                   min(o.departure) AS departure, any_value(b.booked) AS booked
            FROM (SELECT {_key("number", _FLIGHT_DAY)} AS flight_id, {_code("number")} AS flight_number,
                         {_int("total_seats")} AS capacity, CAST(CAST({_FLIGHT_DAY} AS DATE) AS TIMESTAMP) AS departure
                  FROM raw_flights WHERE number IS NOT NULL AND (departure IS NOT NULL OR date IS NOT NULL)) o
            LEFT JOIN (SELECT flight_id, sum(passenger_count) AS booked FROM silver_flight_booking
                       WHERE flight_id IS NOT NULL GROUP BY flight_id) b ON o.flight_id = b.flight_id
            WHERE o.flight_id IS NOT NULL GROUP BY o.flight_id)
        WHERE departure IS NOT NULL
        GROUP BY 1, 2""",
    "payment_method_mix": """
        SELECT month, transaction_type, payments, amount, payments / sum(payments) OVER (PARTITION BY month) AS share
        FROM (SELECT strftime(payment_date, '%Y-%m') AS month, transaction_type, count(*) AS payments,
                     CAST(sum(amount) AS DECIMAL(20,2)) AS amount
              FROM silver_payments WHERE payment_date IS NOT NULL GROUP BY 1, 2)""",
    "stale_status_flights": """
        SELECT d.flight_id, d.departure AS scheduled, u.status, u.update_time
        FROM departures d JOIN latest_update u ON d.flight_id = u.flight_id
        WHERE d.departure < (SELECT max(update_time) FROM silver_updates)
          AND NOT coalesce(u.status IN ('DEPARTED', 'CANCELLED'), false)""",
    "revenue_by_airline": """
        SELECT a.airline_name, count(*) AS bookings, CAST(sum(p.passenger_count) AS BIGINT) AS passengers,
               CAST(sum(p.price_ils) AS DECIMAL(28,2)) AS revenue
        FROM priced p LEFT JOIN (SELECT DISTINCT flight_id, airline_name FROM silver_flight_schedule
                                 WHERE flight_id IS NOT NULL) a ON p.flight_id = a.flight_id
        GROUP BY a.airline_name""",
    "revenue_by_month": """
        SELECT strftime(booking_date, '%Y-%m') AS month, count(*) AS bookings,
               CAST(sum(passenger_count) AS BIGINT) AS passengers, CAST(sum(price_ils) AS DECIMAL(28,2)) AS revenue
        FROM priced WHERE booking_date IS NOT NULL GROUP BY 1""",
    "revenue_by_route": """
        SELECT route AS flight_number, count(*) AS bookings, CAST(sum(passenger_count) AS BIGINT) AS passengers,
               CAST(sum(price_ils) AS DECIMAL(28,2)) AS revenue,
               CAST(round(CAST(sum(price_ils) AS DOUBLE) / nullif(count(price_ils), 0), 2) AS DECIMAL(18,2)) AS avg_price
        FROM priced GROUP BY route""",
    "top_destinations_by_passengers": """
        SELECT CAST(row_number() OVER (ORDER BY passengers DESC NULLS LAST, bookings DESC, destination) AS INTEGER) AS "rank",
               destination, passengers, bookings
        FROM (SELECT destination, CAST(sum(passenger_count) AS BIGINT) AS passengers, count(*) AS bookings
              FROM silver_flight_booking WHERE destination IS NOT NULL AND destination <> '' GROUP BY destination)
        QUALIFY "rank" <= 10""",
    "busiest_departure_days": """
        SELECT CAST(row_number() OVER (ORDER BY passengers DESC NULLS LAST, flights DESC, day) AS INTEGER) AS "rank",
               day, passengers, flights
        FROM (SELECT departure_day AS day, CAST(sum(passenger_count) AS BIGINT) AS passengers,
                     count(DISTINCT flight_id) AS flights
              FROM silver_booking_detail WHERE departure_day IS NOT NULL GROUP BY 1)
        QUALIFY "rank" <= 20""",
    "booking_lead_time_histogram": """
        SELECT CASE WHEN l < 0 THEN '<0' WHEN l <= 6 THEN '0-6' WHEN l <= 13 THEN '7-13' WHEN l <= 29 THEN '14-29'
                    WHEN l <= 59 THEN '30-59' WHEN l <= 89 THEN '60-89' WHEN l <= 179 THEN '90-179' ELSE '180+' END AS bucket,
               count(*) AS bookings
        FROM (SELECT date_sub('day', b.booking_date, d.departure) AS l
              FROM silver_flight_booking b JOIN departures d ON b.flight_id = d.flight_id
              WHERE b.booking_date IS NOT NULL)
        GROUP BY 1""",
    "checkin_hour_histogram": """
        SELECT date_sub('hour', c.check_in_date, d.departure) AS hours_before, count(*) AS check_ins
        FROM silver_check_in c JOIN departures d ON c.flight_id = d.flight_id GROUP BY 1""",
    "destination_monthly_trend": """
        SELECT * FROM (
        WITH m AS (SELECT destination, year(departure_day) * 12 + month(departure_day) - 1 AS mi,
                          CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS passengers
                   FROM silver_booking_detail
                   WHERE destination IS NOT NULL AND destination <> '' AND departure_day IS NOT NULL GROUP BY 1, 2)
        SELECT a.destination, strftime(make_date(CAST(a.mi // 12 AS INTEGER), CAST(a.mi % 12 + 1 AS INTEGER), 1), '%Y-%m') AS month,
               a.passengers, CAST(coalesce(p.passengers, 0) AS BIGINT) AS previous,
               CAST(a.passengers - coalesce(p.passengers, 0) AS BIGINT) AS change
        FROM m a LEFT JOIN m p ON a.destination = p.destination AND p.mi = a.mi - 1)""",
    "rolling_7day_revenue": """
        SELECT * FROM (
        WITH d AS (SELECT destination, CAST(booking_date AS DATE) AS day,
                          CAST(coalesce(sum(price_ils), 0) AS DECIMAL(28,2)) AS revenue
                   FROM priced WHERE booking_date IS NOT NULL GROUP BY 1, 2)
        SELECT a.destination, a.day, a.revenue, CAST(sum(b.revenue) AS DECIMAL(28,2)) AS rolling_7d
        FROM d a JOIN d b ON a.destination IS NOT DISTINCT FROM b.destination
                         AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
        GROUP BY a.destination, a.day, a.revenue)""",
    "cancelled_flight_revenue": """
        SELECT flight_id, count(*) AS bookings, CAST(sum(passenger_count) AS BIGINT) AS passengers,
               CAST(sum(price_ils) AS DECIMAL(28,2)) AS revenue
        FROM priced WHERE flight_id IN (SELECT flight_id FROM silver_updates WHERE status = 'CANCELLED')
        GROUP BY flight_id""",
    "top_users_by_spend": """
        SELECT CAST(row_number() OVER (ORDER BY spend DESC, bookings DESC, user_id) AS INTEGER) AS "rank",
               user_id, spend, bookings
        FROM (SELECT user_id, CAST(coalesce(sum(price_ils), 0) AS DECIMAL(28,2)) AS spend,
                     count(DISTINCT booking_id) AS bookings
              FROM priced WHERE user_id IS NOT NULL GROUP BY user_id)
        QUALIFY "rank" <= 100""",
    "user_booking_summary": """
        SELECT * FROM (
        WITH base AS (SELECT * FROM priced WHERE user_id IS NOT NULL),
        fav AS (SELECT user_id, destination FROM (
                    SELECT user_id, destination, count(*) AS n FROM base
                    WHERE destination IS NOT NULL AND destination <> '' GROUP BY 1, 2)
                QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, destination) = 1)
        SELECT b.user_id, count(DISTINCT b.booking_id) AS bookings, CAST(sum(b.passenger_count) AS BIGINT) AS passengers,
               CAST(sum(b.price_ils) AS DECIMAL(28,2)) AS spend, min(b.booking_date) AS first_booking,
               max(b.booking_date) AS last_booking, any_value(f.destination) AS top_destination
        FROM base b LEFT JOIN fav f ON b.user_id = f.user_id GROUP BY b.user_id)""",
    "user_cohort_retention": """
        SELECT * FROM (
        WITH a AS (SELECT DISTINCT user_id, year(booking_date) * 12 + month(booking_date) - 1 AS m
                   FROM silver_flight_booking WHERE user_id IS NOT NULL AND booking_date IS NOT NULL),
        f AS (SELECT user_id, min(m) AS c FROM a GROUP BY 1),
        s AS (SELECT c, count(*) AS n FROM f GROUP BY 1)
        SELECT strftime(make_date(CAST(f.c // 12 AS INTEGER), CAST(f.c % 12 + 1 AS INTEGER), 1), '%Y-%m') AS cohort,
               CAST(a.m - f.c AS INTEGER) AS month_offset, s.n AS cohort_size, count(*) AS active_users,
               count(*) / s.n AS retention
        FROM a JOIN f ON a.user_id = f.user_id JOIN s ON s.c = f.c
        GROUP BY f.c, a.m - f.c, s.n)""",
    "repeat_route_customers": """
        SELECT user_id, route AS flight_number, count(DISTINCT flight_id) AS trips,
               min(CASE WHEN flight_id IS NOT NULL THEN departure_day END) AS first_day,
               max(CASE WHEN flight_id IS NOT NULL THEN departure_day END) AS last_day
        FROM silver_booking_detail WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT flight_id) >= 3""",
    "flight_load_factor": "SELECT * FROM load_factor",
    "overbooked_flights": """
        SELECT flight_id, capacity, booked, CAST(booked - capacity AS BIGINT) AS excess
        FROM load_factor WHERE capacity IS NOT NULL AND booked > capacity""",
    "flight_margin": """
        SELECT s.flight_id, CAST(coalesce(r.revenue, 0) AS DECIMAL(28,2)) AS revenue, f.fuel_cost,
               CAST(CAST(coalesce(r.revenue, 0) AS DECIMAL(28,2)) - f.fuel_cost AS DECIMAL(31,4)) AS margin
        FROM (SELECT DISTINCT flight_id FROM silver_flight_schedule WHERE flight_id IS NOT NULL) s
        LEFT JOIN (SELECT flight_id, sum(price_ils) AS revenue FROM priced WHERE flight_id IS NOT NULL GROUP BY 1) r
               ON s.flight_id = r.flight_id
        LEFT JOIN fuel_cost f ON s.flight_id = f.flight_id""",
    "flight_delay_minutes": "SELECT * FROM delays",
    "on_time_rate_by_airline": """
        SELECT a.airline_name, count(*) AS flights, count(*) FILTER (WHERE d.delay_minutes > 15) AS delayed,
               1.0 - count(*) FILTER (WHERE d.delay_minutes > 15) / count(*) AS on_time_share
        FROM delays d JOIN (SELECT DISTINCT flight_id, airline_name FROM silver_flight_schedule) a
          ON d.flight_id = a.flight_id
        GROUP BY a.airline_name""",
    "checkin_rate_per_flight": """
        SELECT flight_id, count(DISTINCT booking_id) AS bookings,
               count(DISTINCT CASE WHEN booking_id IN (SELECT k FROM checked_keys) THEN booking_id END) AS checked_in,
               count(DISTINCT CASE WHEN booking_id IN (SELECT k FROM checked_keys) THEN booking_id END)
                 / count(DISTINCT booking_id) AS checkin_rate
        FROM silver_flight_booking
        WHERE flight_id IN (SELECT flight_id FROM silver_flight_schedule WHERE flight_id IS NOT NULL)
        GROUP BY flight_id""",
    "no_show_bookings": """
        SELECT DISTINCT b.booking_id, b.flight_id, d.departure AS departure_date
        FROM silver_flight_booking b JOIN departures d ON b.flight_id = d.flight_id
        WHERE d.departure < (SELECT max(booking_date) FROM silver_flight_booking)
          AND NOT EXISTS (SELECT 1 FROM checked_keys k WHERE k.k = b.booking_id)""",
    "flights_missing_operations": """
        SELECT DISTINCT flight_id, flight_number, departure_date FROM silver_flight_schedule s
        WHERE NOT EXISTS (SELECT 1 FROM silver_flights f WHERE f.flight_id = s.flight_id)""",
    "schedule_destination_backfill": """
        SELECT DISTINCT * FROM (
            SELECT * FROM silver_flight_schedule WHERE destination_airport IS DISTINCT FROM 'UNKNOWN'
            UNION ALL
            SELECT s.flight_id, s.flight_number, s.departure_airport, b.destination, s.airline_name, s.departure_date
            FROM silver_flight_schedule s
            LEFT JOIN (SELECT DISTINCT flight_id, destination FROM silver_flight_booking) b ON s.flight_id = b.flight_id
            WHERE s.destination_airport = 'UNKNOWN')""",
    "daily_rate_changes": """
        SELECT currency_type, change_date, coin_value, lag(coin_value) OVER w AS previous_value,
               CAST(coin_value - lag(coin_value) OVER w AS DOUBLE) / CAST(lag(coin_value) OVER w AS DOUBLE) * 100 AS change_pct
        FROM daily_rates WHERE coin_value <> 0 AND change_date IS NOT NULL
        WINDOW w AS (PARTITION BY currency_type ORDER BY change_date)""",
    "rate_gaps": """
        SELECT c.currency_type, c.day FROM (
            SELECT cur.currency_type, CAST(unnest(generate_series(s.f, s.l, INTERVAL 1 DAY)) AS DATE) AS day
            FROM (SELECT CAST(min(change_date) AS DATE) AS f, CAST(max(change_date) AS DATE) AS l
                  FROM silver_coin_change WHERE change_date IS NOT NULL) s,
                 (VALUES ('USD'), ('EUR')) cur(currency_type)) c
        WHERE NOT EXISTS (SELECT 1 FROM silver_coin_change r WHERE r.currency_type = c.currency_type
                          AND CAST(r.change_date AS DATE) = c.day AND r.coin_value > 0)""",
    "flight_key_orphans": """
        SELECT feed, count(*) AS rows, count(*) FILTER (WHERE NOT hit) AS orphans,
               CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE NOT hit) / count(*) END AS orphan_share
        FROM (
            SELECT feed, coalesce(flight_id IN (SELECT flight_id FROM silver_flight_schedule WHERE flight_id IS NOT NULL), false) AS hit
            FROM (SELECT 'bookings' AS feed, flight_id FROM silver_flight_booking
                  UNION ALL SELECT 'check_ins', flight_id FROM silver_check_in
                  UNION ALL SELECT 'updates', flight_id FROM silver_updates
                  UNION ALL SELECT 'flights', flight_id FROM silver_flights))
        GROUP BY feed""",
    "bookings_without_payment": """
        SELECT booking_id, count(*) AS bookings, CAST(sum(price) AS DECIMAL(20,2)) AS price_total
        FROM silver_flight_booking b
        WHERE NOT EXISTS (SELECT 1 FROM silver_payments p WHERE p.booking_id = b.booking_id)
        GROUP BY booking_id""",
    "check_ins_without_booking": f"""
        SELECT booking_id, flight_id, check_in_date FROM silver_check_in c
        WHERE NOT EXISTS (SELECT 1 FROM silver_flight_booking b
                          WHERE CAST(b.booking_id AS BIGINT) = {_int("c.booking_id", "BIGINT")})""",
    "foreign_bookings_missing_rate": """
        SELECT currency_type, problem, count(*) AS bookings FROM (
            SELECT b.currency_type,
                   CASE WHEN r.n IS NULL THEN 'no_rate' WHEN r.z = r.n THEN 'zero_rate' END AS problem
            FROM silver_flight_booking b
            LEFT JOIN (SELECT currency_type, change_date, count(*) AS n, count(*) FILTER (WHERE coin_value = 0) AS z
                       FROM silver_coin_change GROUP BY ALL) r
              ON b.currency_type = r.currency_type AND CAST(CAST(b.booking_date AS DATE) AS TIMESTAMP) = r.change_date
            WHERE b.currency_type IS NOT NULL AND b.currency_type <> 'ILS')
        WHERE problem IS NOT NULL GROUP BY ALL""",
    "payment_reconciliation": """
        SELECT l.booking_id, l.price, CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid,
               CAST(coalesce(p.n, 0) AS BIGINT) AS payments,
               CAST(coalesce(p.paid, 0) - l.price AS DECIMAL(21,2)) AS difference,
               CASE WHEN coalesce(p.n, 0) = 0 THEN 'unpaid' WHEN l.price IS NULL THEN 'unknown'
                    WHEN coalesce(p.paid, 0) = l.price THEN 'paid' WHEN coalesce(p.paid, 0) < l.price THEN 'under'
                    ELSE 'over' END AS status
        FROM (SELECT booking_id, price FROM silver_flight_booking
              QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY booking_date DESC NULLS LAST, price DESC NULLS LAST) = 1) l
        LEFT JOIN (SELECT booking_id, sum(amount) AS paid, count(*) AS n FROM silver_payments
                   WHERE booking_id IS NOT NULL GROUP BY 1) p ON l.booking_id = p.booking_id""",
    "latest_check_in_per_booking": _LATEST_CHECK_IN,
    "deduplicate_bookings": f"SELECT {BOOKING_COLUMNS} FROM ({_booking_detail('(' + _DEDUP_WINNERS + ')')})",
    "legacy_key_bookings": f"SELECT {BOOKING_COLUMNS} FROM ({_booking_detail('raw_flight_booking', legacy=True)})",
    "raw_quality_report": """
        SELECT 'raw_payments' AS table_name, count(*) AS total_rows,
               count(*) FILTER (WHERE payment_id IS NULL OR payment_data IS NULL) AS dropped_rows FROM raw_payments
        UNION ALL SELECT 'raw_coin_change', count(*), count(*) FILTER (WHERE date_used IS NULL) FROM raw_coin_change
        UNION ALL SELECT 'raw_check_in', count(*), count(*) FILTER (WHERE flight_number IS NULL OR departure_date IS NULL
               OR check_in_date IS NULL OR check_in_time IS NULL) FROM raw_check_in
        UNION ALL SELECT 'raw_updates', count(*), count(*) FILTER (WHERE flight_number IS NULL OR departure_date IS NULL
               OR new_departure_date IS NULL OR update_time IS NULL) FROM raw_updates
        UNION ALL SELECT 'raw_flight_booking', count(*), count(*) FILTER (WHERE F_N IS NULL OR D_D IS NULL OR NOT (
               regexp_matches(trim(D_D), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
               OR regexp_matches(trim(D_D), '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
               OR regexp_matches(trim(D_D), '^[0-9]{4}/[0-9]{2}/[0-9]{2}$'))) FROM raw_flight_booking
        UNION ALL SELECT 'raw_flight_schedule', count(*), count(*) FILTER (WHERE flightnumber IS NULL OR departuredate IS NULL)
               FROM raw_flight_schedule
        UNION ALL SELECT 'raw_flights', count(*), count(*) FILTER (WHERE number IS NULL OR (departure IS NULL AND date IS NULL))
               FROM raw_flights""",
    "booking_rate_asof": "SELECT booking_id, currency_type, booking_date, rate_day, rate, price_ils FROM asof_priced",
    "foreign_revenue_exposure": """
        SELECT strftime(booking_date, '%Y-%m') AS month, currency_type, count(*) AS bookings,
               CAST(sum(price) AS DECIMAL(20,2)) AS foreign_total, CAST(sum(price_ils) AS DECIMAL(28,2)) AS ils_total,
               count(*) FILTER (WHERE price_ils IS NULL AND price IS NOT NULL) AS unconverted
        FROM asof_priced WHERE currency_type IS NOT NULL AND currency_type <> 'ILS' GROUP BY 1, 2""",
    "price_outliers_by_route": """
        SELECT * FROM (
        WITH u AS (SELECT booking_id, route AS flight_number, CAST(price_ils AS DOUBLE) / passenger_count AS unit
                   FROM priced WHERE price_ils IS NOT NULL AND passenger_count > 0),
        s AS (SELECT flight_number, avg(unit) AS m, stddev_pop(unit) AS sd FROM u GROUP BY 1)
        SELECT u.booking_id, u.flight_number, u.unit AS unit_price, (u.unit - s.m) / s.sd AS z
        FROM u JOIN s ON u.flight_number = s.flight_number WHERE s.sd > 0 AND abs(u.unit - s.m) > 3 * s.sd)""",
    "status_timeline": """
        SELECT flight_id, list(status ORDER BY update_time, status NULLS FIRST) AS statuses, count(*) AS updates,
               min(update_time) AS first_update, max(update_time) AS last_update
        FROM (SELECT DISTINCT flight_id, update_time, status FROM silver_updates) GROUP BY flight_id""",
    "airport_reachability": """
        SELECT * FROM (
        WITH RECURSIVE e AS (
            SELECT DISTINCT departure_airport AS s, destination_airport AS d FROM silver_flight_schedule
            WHERE departure_airport NOT IN ('UNKNOWN', '') AND destination_airport NOT IN ('UNKNOWN', '')
              AND departure_airport <> destination_airport),
        r(origin, destination, hops) AS (
            SELECT s, d, 1 FROM e
            UNION
            SELECT r.origin, e.d, r.hops + 1 FROM r JOIN e ON r.destination = e.s
            WHERE r.hops < (SELECT count(*) FROM e))
        SELECT origin, destination, CAST(min(hops) AS INTEGER) AS hops FROM r WHERE origin <> destination GROUP BY 1, 2)""",
    "warehouse_refresh": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows FROM {src}"
        for t, src in [
            ("silver_payments", "silver_payments"), ("silver_coin_change", "silver_coin_change"),
            ("silver_check_in", "silver_check_in"), ("silver_updates", "silver_updates"),
            ("silver_flight_schedule", "silver_flight_schedule"), ("silver_flight_booking", "silver_flight_booking"),
            ("silver_flights", "silver_flights"), ("gold_payments", "silver_payments"),
            ("gold_coin_change", "silver_coin_change"), ("gold_updates", "silver_updates"),
            ("gold_flights", "gold_flights"), ("gold_booking", "gold_booking"),
        ]
    ),

    "revenue_by_destination": """
        SELECT destination, CAST(sum(flight_price_ils) AS DECIMAL(28,2)) AS revenue
        FROM gold_booking GROUP BY destination ORDER BY revenue DESC NULLS LAST""",
    "revenue_known_destinations": """
        SELECT * FROM (SELECT destination, CAST(sum(flight_price_ils) AS DECIMAL(28,2)) AS revenue
        FROM gold_booking GROUP BY destination) WHERE destination IS NOT NULL AND revenue IS NOT NULL
        ORDER BY revenue DESC NULLS LAST""",
    "avg_price_ils": """
        SELECT CAST(round(avg(flight_price_ils), 2) AS DECIMAL(18,2)) AS avg_price_ils FROM gold_booking""",
    "avg_days_before_trip": """
        SELECT round(avg(from_booking_to_check_in_hours) / 24.0, 2) AS avg_days_before_trip FROM gold_booking""",
    "payment_distribution": """
        SELECT num_of_payments, count(*) AS bookings FROM gold_booking GROUP BY num_of_payments ORDER BY num_of_payments""",
    "scan_bronze_batches": """
        SELECT 'bookings' AS feed, CAST(batch AS VARCHAR) AS batch, count(*) AS rows FROM raw_flight_booking GROUP BY batch
        UNION ALL
        SELECT 'payments', CAST(batch AS VARCHAR), count(*) FROM raw_payments GROUP BY batch""",
    "flight_fuel_cost": """
        SELECT flight_id, CAST(max(CAST(fuel_consumption AS DECIMAL(10,0)) * fuel_price_per_liter) AS DECIMAL(21,4)) AS fuel_cost,
               count(*) AS rows
        FROM silver_flights WHERE flight_id IS NOT NULL GROUP BY flight_id""",
    "schedule_conflicts": """
        SELECT flight_id, count(*) AS versions, count(DISTINCT departure_date) AS departure_times,
               count(DISTINCT destination_airport) AS destinations, count(DISTINCT airline_name) AS airlines
        FROM silver_flight_schedule GROUP BY flight_id HAVING count(*) > 1""",
    "payments_without_booking": """
        SELECT payment_id, booking_id, currency, amount FROM silver_payments p
        WHERE NOT EXISTS (SELECT 1 FROM silver_flight_booking b WHERE b.booking_id = p.booking_id)""",
    "currency_mix_by_month": """
        SELECT strftime(payment_date, '%Y-%m') AS month, upper(trim(currency)) AS currency, count(*) AS payments,
               count(*) FILTER (WHERE transaction_type = 'refund') AS refunds, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
        FROM silver_payments WHERE payment_date IS NOT NULL GROUP BY ALL""",
    "booking_id_conflicts": """
        SELECT booking_id, count(*) AS copies,
               count(DISTINCT (user_id, flight_id, destination, passenger_count, price, booking_date, currency_type)) AS versions,
               count(DISTINCT price) AS prices
        FROM silver_flight_booking GROUP BY booking_id HAVING count(*) > 1""",
}


# Query names whose result is one of the tables above, as it stands after a first load.
TABLES = [
    "silver_payments", "silver_coin_change", "silver_check_in", "silver_updates", "silver_flight_booking",
    "silver_flight_schedule", "silver_flights", "gold_flights", "gold_booking",
]


def _with_ctes(body: str) -> str:
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in _CTES.items())
    return f"WITH {ctes}\n{body}"


def statements() -> dict[str, str]:
    """Query name -> one self-contained DuckDB SELECT statement."""
    out = {name: _with_ctes(f"SELECT * FROM {name}") for name in TABLES}
    for snapshot, source in (("gold_payments", "silver_payments"), ("gold_coin_change", "silver_coin_change"), ("gold_updates", "silver_updates")):
        out[snapshot] = _with_ctes(f"SELECT * FROM {source}")
    for name, body in REPORTS.items():
        out[name] = _with_ctes(body)
    return out
