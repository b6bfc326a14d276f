"""DuckDB SQL equivalents of the operations plans."""

from martloom.plans.airline_sql import NOT_CANCELLED, utc_date, seconds_between
from martloom.plans.report.measures_sql import DEPARTURES

ROUTE_PUNCTUALITY = f"""
SELECT departure_airport, arrival_airport, count(*) AS flights,
       count(*) FILTER (status = 'Cancelled') AS cancelled, count(delay) AS measured,
       count(*) FILTER (delay > 900) AS late, avg(delay) AS mean_delay,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_delay
FROM (SELECT *, if(status = 'Arrived', {seconds_between("scheduled_arrival", "actual_arrival")}, NULL)
                AS delay
      FROM flights)
GROUP BY departure_airport, arrival_airport"""

CITY_DAILY_DEPARTURES = f"""
WITH flown AS (
    SELECT flight_id, city, {utc_date("actual_departure")} AS day
    FROM ({DEPARTURES}) JOIN airports ON airport_code = departure_airport),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM flown)
SELECT city, day, count(flight_id) AS departures,
       if(count(*) OVER week = 7, avg(count(flight_id)) OVER week, NULL) AS mean_7d
FROM (SELECT DISTINCT city, day FROM airports, calendar) LEFT JOIN flown USING (city, day)
GROUP BY city, day
WINDOW week AS (PARTITION BY city ORDER BY day ROWS 6 PRECEDING)"""

ONWARD_CONNECTIONS = f"""
WITH flying AS (SELECT * FROM flights WHERE {NOT_CANCELLED})
SELECT a.flight_id, count(b.flight_id) AS onward_flights,
       count(DISTINCT b.arrival_airport) AS onward_airports,
       first(b.flight_id ORDER BY b.scheduled_departure, b.flight_id) AS next_flight_id
FROM flying a LEFT JOIN flying b
  ON b.departure_airport = a.arrival_airport AND b.arrival_airport <> a.departure_airport
 AND b.flight_id <> a.flight_id
 AND b.scheduled_departure >= a.scheduled_arrival + INTERVAL 45 MINUTE
 AND b.scheduled_departure < a.scheduled_arrival + INTERVAL 4 HOUR
GROUP BY a.flight_id"""
