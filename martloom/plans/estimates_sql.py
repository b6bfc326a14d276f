"""DuckDB reference queries that compute exact values for the approximate metrics."""

from martloom.plans.airline_sql import utc_date

_PASSENGER_LEGS = """
SELECT * FROM ticket_flights JOIN tickets USING (ticket_no) JOIN flights USING (flight_id)
WHERE passenger_id IS NOT NULL"""

EXACT_ROUTE_PASSENGERS = f"""
SELECT departure_airport, arrival_airport, count(*) AS legs,
       count(DISTINCT passenger_id) AS passengers
FROM ({_PASSENGER_LEGS}) GROUP BY ALL"""

EXACT_ROLLING_PASSENGERS = f"""
WITH flown AS (
    SELECT DISTINCT passenger_id, {utc_date("actual_departure")} AS flown_on FROM ({_PASSENGER_LEGS})
    WHERE status = 'Arrived' AND actual_departure IS NOT NULL)
SELECT day, count(*) FILTER (flown_on = day) AS passengers_1d,
       count(DISTINCT passenger_id) AS passengers_30d
FROM (SELECT DISTINCT flown_on AS day FROM flown) JOIN flown ON flown_on BETWEEN day - 29 AND day
GROUP BY day"""

SORTED_FARES = """
SELECT departure_airport, fare_conditions, list(amount ORDER BY amount) AS fares
FROM ticket_flights JOIN flights USING (flight_id) WHERE amount IS NOT NULL GROUP BY ALL"""

HOT_KEYS = """
SELECT column_name, value, count(*) AS estimate
FROM (SELECT 'ticket_flights.flight_id', CAST(flight_id AS VARCHAR) FROM ticket_flights
      UNION ALL SELECT 'tickets.passenger_id', passenger_id FROM tickets
      UNION ALL SELECT 'flights.departure_airport', departure_airport FROM flights
     ) cells (column_name, value)
WHERE value IS NOT NULL GROUP BY column_name, value
QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY column_name)"""
