"""DuckDB SQL equivalents of the data quality checks."""

from martloom.plans.airline_sql import FLIGHT_COLUMNS, LEGS, amount_or_zero

INTEGRITY_AUDIT = """
SELECT 'booking_without_ticket' AS rule, count(*) AS checked,
       count(*) FILTER (book_ref NOT IN (SELECT book_ref FROM tickets)) AS failed FROM bookings
UNION ALL SELECT 'ticket_unknown_booking', count(*),
       count(*) FILTER (book_ref NOT IN (SELECT book_ref FROM bookings)) FROM tickets
UNION ALL SELECT 'ticket_without_leg', count(*),
       count(*) FILTER (ticket_no NOT IN (SELECT ticket_no FROM ticket_flights)) FROM tickets
UNION ALL SELECT 'leg_unknown_ticket', count(*),
       count(*) FILTER (ticket_no NOT IN (SELECT ticket_no FROM tickets)) FROM ticket_flights
UNION ALL SELECT 'leg_unknown_flight', count(*),
       count(*) FILTER (flight_id NOT IN (SELECT flight_id FROM flights)) FROM ticket_flights
UNION ALL SELECT 'leg_repeated', count(*),
       count(*) - count(DISTINCT (ticket_no, flight_id)) FROM ticket_flights
UNION ALL SELECT 'flight_unknown_airport', count(*),
       count(*) FILTER (departure_airport NOT IN (SELECT airport_code FROM airports)
                        OR arrival_airport NOT IN (SELECT airport_code FROM airports)) FROM flights
UNION ALL SELECT 'flight_unknown_aircraft', count(*),
       count(*) FILTER (aircraft_code IS NULL
                        OR aircraft_code NOT IN (SELECT aircraft_code FROM aircrafts)) FROM flights
UNION ALL SELECT 'flight_arrived_without_times', count(*),
       count(*) FILTER (status = 'Arrived'
                        AND (actual_departure IS NULL OR actual_arrival IS NULL)) FROM flights
UNION ALL SELECT 'flight_negative_duration', count(*),
       count(*) FILTER (actual_arrival < actual_departure) FROM flights"""

BOOKING_TOTAL_MISMATCHES = f"""
SELECT *, total_amount - legs_amount AS difference
FROM (SELECT book_ref, total_amount, count(flight_id) AS legs, {amount_or_zero("sum(amount)")} AS legs_amount
      FROM bookings LEFT JOIN tickets USING (book_ref) LEFT JOIN {LEGS} USING (ticket_no)
      GROUP BY ALL)
WHERE total_amount IS DISTINCT FROM legs_amount"""

_CHANGED_COLUMNS = ", ".join(
    f"if(f.{name} IS DISTINCT FROM v.{name}, '{name}', NULL)"
    for name in sorted(map(str.strip, FLIGHT_COLUMNS.split(",")))
)

FLIGHTS_SNAPSHOT_DIFF = f"""
SELECT flight_id, change, if(change = 'update', differing, NULL) AS changed_columns,
       old_status, new_status
FROM (SELECT flight_id, f.status AS old_status, v.status AS new_status,
             CASE WHEN f.flight_id IS NULL THEN 'insert' WHEN v.flight_id IS NULL THEN 'delete'
                  ELSE 'update' END AS change,
             concat_ws(',', {_CHANGED_COLUMNS}) AS differing
      FROM flights f FULL JOIN flights_v v USING (flight_id))
WHERE differing <> ''"""
