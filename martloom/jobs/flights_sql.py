"""DuckDB reference queries for the flight jobs."""

from martloom.plans.airline_sql import FLIGHT_COLUMNS, utc_date

MERGED_FLIGHTS = f"""
SELECT {FLIGHT_COLUMNS}, false AS is_deleted FROM flights_v
UNION ALL SELECT {FLIGHT_COLUMNS}, true FROM flights ANTI JOIN flights_v USING (flight_id)"""

PARTITION_ACTIONS = f"""
SELECT {utc_date("actual_departure")} AS date_actual_departure,
       count(*) FILTER (was) AS rows_before, count(*) FILTER (stays) AS rows_after,
       CASE WHEN NOT bool_or(was) THEN 'added' WHEN NOT bool_or(stays) THEN 'dropped'
            WHEN bool_and(was AND stays) THEN 'kept' ELSE 'replaced' END AS action
FROM (SELECT {FLIGHT_COLUMNS}, bool_or(stored) AS was, bool_or(NOT stored) AS stays
      FROM (SELECT {FLIGHT_COLUMNS}, true AS stored FROM flights
            UNION ALL SELECT {FLIGHT_COLUMNS}, false FROM flights_v)
      GROUP BY ALL)
GROUP BY 1"""
