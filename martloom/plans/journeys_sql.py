"""DuckDB SQL equivalents of the journey plans."""

from martloom.plans.airline_sql import LEGS
from martloom.plans.report.measures_sql import CITY_LINKS

_ORDER = "ORDER BY scheduled_departure, flight_id"

_ORDERED_LEGS = f"""
SELECT *, lag(flights) OVER (PARTITION BY ticket_no {_ORDER}) AS inbound
FROM {LEGS} JOIN flights USING (flight_id)"""

_CONNECTIONS = f"""
SELECT * FROM ({_ORDERED_LEGS})
WHERE inbound.arrival_airport = departure_airport
  AND scheduled_departure
      BETWEEN inbound.scheduled_arrival AND inbound.scheduled_arrival + INTERVAL 24 HOUR"""

TICKET_ITINERARIES = f"""
SELECT ticket_no, CAST(count(*) AS INTEGER) AS legs,
       string_agg(departure_airport || '-' || arrival_airport, ',' {_ORDER}) AS itinerary,
       min(scheduled_departure) AS first_departure,
       last(scheduled_arrival {_ORDER}) AS last_arrival,
       CAST(count(*) FILTER (inbound.arrival_airport <> departure_airport) AS INTEGER) AS breaks,
       first(departure_airport {_ORDER}) = last(arrival_airport {_ORDER}) AS round_trip,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS amount
FROM ({_ORDERED_LEGS}) GROUP BY ticket_no"""

MISSED_CONNECTIONS = f"""
SELECT departure_airport AS airport_code, count(*) AS connections,
       count(*) FILTER (outcome = 1) AS cancelled, count(*) FILTER (outcome = 2) AS undecided,
       count(*) FILTER (outcome = 3) AS missed, count(*) FILTER (outcome = 4) AS made
FROM (SELECT departure_airport,
             CASE WHEN 'Cancelled' IN (status, inbound.status) THEN 1
                  WHEN inbound.actual_arrival IS NULL OR actual_departure IS NULL THEN 2
                  WHEN actual_departure < inbound.actual_arrival + INTERVAL 30 MINUTE THEN 3
                  ELSE 4 END AS outcome
      FROM ({_CONNECTIONS}))
GROUP BY departure_airport"""

UNSERVED_CITY_DEMAND = f"""
SELECT city1, city2, CAST(sum(uses) AS BIGINT) AS transfers,
       first(via ORDER BY uses DESC, via) AS main_airport
FROM (SELECT least(a.city, b.city) AS city1, greatest(a.city, b.city) AS city2,
             departure_airport AS via, count(*) AS uses
      FROM ({_CONNECTIONS})
      JOIN airports a ON a.airport_code = inbound.departure_airport
      JOIN airports b ON b.airport_code = arrival_airport
      WHERE a.city <> b.city GROUP BY ALL)
ANTI JOIN ({CITY_LINKS}) USING (city1, city2)
GROUP BY city1, city2"""
