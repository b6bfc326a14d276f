"""DuckDB SQL equivalents of the passenger plans."""

from martloom.plans.airline_sql import (
    FLOWN_SECONDS,
    FLYABLE,
    LEGS,
    PASSENGER_LINE,
    format_duration,
    amount_or_zero,
)

_BOOKING_PASSENGERS = (
    "SELECT DISTINCT book_ref, passenger_id FROM tickets WHERE passenger_id IS NOT NULL"
)

PASSENGER_TOTALS = f"""
SELECT *, {format_duration("flown_seconds")} AS flying_time FROM (
    SELECT passenger_id, count(DISTINCT book_ref) AS bookings,
           count(DISTINCT ticket_no) AS tickets, count(flight_id) AS legs,
           {amount_or_zero("sum(amount) FILTER (status <> 'Cancelled')")} AS spent,
           CAST(coalesce(sum({FLOWN_SECONDS}) FILTER (status = 'Arrived' AND {FLOWN_SECONDS} >= 0), 0) AS BIGINT)
               AS flown_seconds
    FROM tickets LEFT JOIN {LEGS} USING (ticket_no) LEFT JOIN flights USING (flight_id)
    WHERE passenger_id IS NOT NULL GROUP BY passenger_id)"""

PASSENGER_LIST = f"""
SELECT ticket_no, row_number() OVER (ORDER BY booking_size DESC, line, ticket_no) AS position,
       booking_size, line
FROM (SELECT ticket_no, count(*) OVER (PARTITION BY book_ref) AS booking_size,
             {PASSENGER_LINE} AS line
      FROM tickets)"""

TICKET_CONTACTS = r"""
SELECT ticket_no,
       CASE WHEN regexp_full_match(coalesce(contact_data, ''), '[ \t\r\n]*') THEN 'missing'
            WHEN contact IS NULL THEN 'malformed' ELSE 'parsed' END AS state,
       CASE WHEN json_type(contact, '$.phone') = 'VARCHAR'
            THEN nullif(regexp_replace(contact ->> 'phone', '[^0-9]', '', 'g'), '') END AS phone,
       CASE WHEN json_type(contact, '$.email') = 'VARCHAR'
            THEN nullif(lower(trim(contact ->> 'email', ' ')), '') END AS email
FROM (SELECT *, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS contact
      FROM (SELECT *, TRY_CAST(contact_data AS JSON) AS parsed FROM tickets))"""

REPEAT_PARTIES = """
SELECT array_to_string(members, '|') AS party, CAST(len(members) AS INTEGER) AS party_size,
       count(*) AS bookings, min(book_ref) AS first_book_ref
FROM (SELECT book_ref, list(passenger_id ORDER BY passenger_id) AS members
      FROM tickets WHERE passenger_id IS NOT NULL GROUP BY book_ref)
WHERE len(members) >= 2 GROUP BY members HAVING count(*) >= 2"""

CO_TRAVELLER_PAIRS = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY passenger_id) AS bookings FROM ({_BOOKING_PASSENGERS}))
SELECT a.passenger_id AS passenger_a, b.passenger_id AS passenger_b, count(*) AS shared,
       a.bookings AS bookings_a, b.bookings AS bookings_b
FROM members a JOIN members b ON a.book_ref = b.book_ref AND a.passenger_id < b.passenger_id
GROUP BY ALL HAVING count(*) >= 2"""

PASSENGER_OVERLAPPING_FLIGHTS = f"""
WITH booked AS (
    SELECT DISTINCT passenger_id, flight_id, scheduled_departure, scheduled_arrival
    FROM tickets JOIN ticket_flights USING (ticket_no) JOIN flights USING (flight_id)
    WHERE passenger_id IS NOT NULL AND {FLYABLE}),
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM booked b
        WHERE b.passenger_id = a.passenger_id AND b.flight_id <> a.flight_id
          AND b.scheduled_departure < a.scheduled_arrival
          AND a.scheduled_departure < b.scheduled_arrival) AS clashes
    FROM booked a)
SELECT passenger_id, count(*) AS flights, count(*) FILTER (clashes) AS overlapping,
       min(scheduled_departure) FILTER (clashes) AS first_departure
FROM marked GROUP BY passenger_id HAVING bool_or(clashes)"""
