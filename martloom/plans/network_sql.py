"""DuckDB SQL equivalents of the network plans that can be expressed in SQL."""

from martloom.plans.airline_sql import FLYABLE
from martloom.plans.report.measures_sql import CITY_LINKS

CITY_HOP_DISTANCES = f"""
WITH RECURSIVE links AS ({CITY_LINKS}),
reached (city1, city2, hops) USING KEY (city1, city2) AS (
    SELECT DISTINCT city, city, 0 FROM airports
    UNION ALL
    SELECT DISTINCT r.city1, l.city2, r.hops + 1
    FROM reached r JOIN links l ON l.city1 = r.city2
    ANTI JOIN recurring.reached known ON known.city1 = r.city1 AND known.city2 = l.city2)
SELECT * FROM (
    SELECT DISTINCT a.city AS city1, b.city AS city2
    FROM airports a JOIN airports b ON a.city < b.city)
LEFT JOIN reached USING (city1, city2)"""

EARLIEST_ARRIVALS = f"""
WITH RECURSIVE stops (airport_code, arrival, ready) AS (
    SELECT airport_code, TIMESTAMPTZ '2016-09-13 00:00:00+00', TIMESTAMPTZ '2016-09-13 00:00:00+00'
    FROM airports WHERE city = 'Москва'
    UNION
    SELECT arrival_airport, scheduled_arrival, scheduled_arrival + INTERVAL 45 MINUTE
    FROM stops JOIN flights ON departure_airport = airport_code AND scheduled_departure >= ready
    WHERE {FLYABLE})
SELECT airport_code, min(arrival) AS earliest_arrival
FROM airports LEFT JOIN stops USING (airport_code) GROUP BY airport_code"""
