"""DuckDB reference queries for the leg jobs."""

from martloom.plans.airline_sql import (
    DESTINATIONS,
    FLOWN_SECONDS,
    LEGS,
    ORIGINS,
    utc_date,
)

VALIDATED_LEGS = """
SELECT *, CASE WHEN ticket_no NOT IN (SELECT ticket_no FROM tickets) THEN 'unknown_ticket'
               WHEN flight_id NOT IN (SELECT flight_id FROM flights) THEN 'unknown_flight'
               WHEN amount IS NULL OR amount < 0 THEN 'bad_amount' END AS reason
FROM (SELECT *, count(*) AS copies FROM ticket_flights GROUP BY ALL)"""

LEG_FACTS = f"""
SELECT legs.*, book_ref, passenger_id, status, departure_city, arrival_city, model,
       {FLOWN_SECONDS} AS flown_seconds, {utc_date("actual_departure")} AS date_actual_departure
FROM {LEGS} LEFT JOIN tickets USING (ticket_no) LEFT JOIN flights USING (flight_id)
LEFT JOIN {ORIGINS} USING (departure_airport) LEFT JOIN {DESTINATIONS} USING (arrival_airport)
LEFT JOIN aircrafts USING (aircraft_code)"""
