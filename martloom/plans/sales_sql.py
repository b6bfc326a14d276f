"""DuckDB SQL equivalents of the sales plans."""

from martloom.plans.airline_sql import (
    FLIGHTS_BETWEEN_CITIES,
    FLOWN_SECONDS,
    LEGS,
    MONTH,
    utc_date,
    amount_or_zero,
)

BOOKING_CURVE = f"""
SELECT *, CAST(sum(legs) OVER earlier AS BIGINT) AS legs_so_far,
       sum(legs) OVER earlier / sum(legs) OVER (PARTITION BY fare_conditions) AS share_so_far
FROM (SELECT fare_conditions,
             CAST({utc_date("scheduled_departure")} - {utc_date("book_date")} AS INTEGER) AS days_ahead,
             count(*) AS legs, {amount_or_zero("sum(amount)")} AS revenue
      FROM {LEGS} JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref)
      JOIN flights USING (flight_id)
      WHERE book_date IS NOT NULL GROUP BY ALL)
WINDOW earlier AS (PARTITION BY fare_conditions ORDER BY days_ahead DESC)"""

FLIGHT_LOAD_FACTOR = f"""
WITH classes AS (
    SELECT flight_id, aircraft_code, fare_conditions, count(ticket_no) AS legs
    FROM flights LEFT JOIN {LEGS} USING (flight_id) GROUP BY ALL),
loads AS (
    SELECT flight_id, CAST(sum(legs) AS BIGINT) AS legs,
           (SELECT count(*) FROM seats s WHERE s.aircraft_code = c.aircraft_code) AS seats,
           sum(greatest(0, legs - (
               SELECT count(*) FROM seats s
               WHERE s.aircraft_code = c.aircraft_code AND s.fare_conditions = c.fare_conditions
           ))) FILTER (fare_conditions IS NOT NULL) AS excess
    FROM classes c GROUP BY flight_id, aircraft_code)
SELECT flight_id, seats, legs, legs / nullif(seats, 0) AS load_factor,
       if(seats > 0, CAST(coalesce(excess, 0) AS BIGINT), NULL) AS oversold
FROM loads"""

ROUTE_REVENUE_ROLLUP = f"""
SELECT CAST(3 - bit_count(grouping(departure_city, arrival_city, month)) AS INTEGER) AS level,
       departure_city, arrival_city, month, count(DISTINCT flight_id) AS flights,
       count(ticket_no) AS legs, {amount_or_zero("sum(amount)")} AS revenue
FROM (SELECT *, {MONTH} AS month FROM {FLIGHTS_BETWEEN_CITIES} WHERE status = 'Arrived')
LEFT JOIN {LEGS} USING (flight_id)
GROUP BY ROLLUP (departure_city, arrival_city, month) HAVING count(*) > 0"""

FLEET_MONTHLY_USAGE = f"""
SELECT model, month, count(*) AS flights, CAST(sum(legs) AS BIGINT) AS legs,
       CAST(sum(greatest(flown, 0)) AS BIGINT) AS flown_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS flight_share
FROM (SELECT flight_id, model, {MONTH} AS month, {FLOWN_SECONDS} AS flown, count(ticket_no) AS legs
      FROM flights JOIN aircrafts USING (aircraft_code) LEFT JOIN {LEGS} USING (flight_id)
      WHERE status = 'Arrived' GROUP BY ALL)
GROUP BY model, month"""

TOP_FLIGHTS_PER_CITY = f"""
SELECT city,
       CAST(row_number() OVER (PARTITION BY city ORDER BY revenue DESC, flight_id) AS INTEGER)
           AS place,
       flight_id, legs, revenue
FROM (SELECT city, flight_id, count(*) AS legs, CAST(sum(amount) AS DECIMAL(20, 2)) AS revenue
      FROM flights JOIN airports ON airport_code = departure_airport JOIN {LEGS} USING (flight_id)
      WHERE status = 'Arrived' GROUP BY ALL HAVING count(amount) > 0)
QUALIFY place <= 3"""

ROUTE_YIELD = f"""
SELECT departure_airport, arrival_airport, legs, revenue,
       2 * 6371 * asin(sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS km,
       revenue / nullif(legs * km, 0) AS revenue_per_km
FROM (SELECT departure_airport, arrival_airport, count(ticket_no) AS legs,
             {amount_or_zero("sum(amount)")} AS revenue
      FROM flights LEFT JOIN {LEGS} USING (flight_id) WHERE status = 'Arrived' GROUP BY ALL)
LEFT JOIN airports a ON a.airport_code = departure_airport
LEFT JOIN airports b ON b.airport_code = arrival_airport"""

BOOKING_COHORTS = f"""
SELECT cohort, month, count(DISTINCT passenger_id) AS passengers,
       passengers / first(passengers) OVER (PARTITION BY cohort ORDER BY month) AS retention
FROM (SELECT passenger_id, strftime({utc_date("book_date")}, '%Y-%m') AS month,
             min(month) OVER (PARTITION BY passenger_id) AS cohort
      FROM tickets JOIN bookings USING (book_ref)
      WHERE passenger_id IS NOT NULL AND book_date IS NOT NULL)
GROUP BY cohort, month"""
