"""DuckDB SQL implementations of the report's measures."""

from martloom.plans.airline_sql import (
    FLIGHTS_BETWEEN_CITIES,
    FLOWN_SECONDS,
    PASSENGER_LINE,
    format_duration,
    utc_date,
    seconds_between,
)

TABLE_COUNTS = """
SELECT (SELECT count(*) FROM tickets) AS tickets, (SELECT count(*) FROM bookings) AS bookings"""

MEAN_BOOKING_SIZE = f"""
SELECT tickets / nullif(bookings, 0) AS mean_size, tickets // nullif(bookings, 0) AS whole_part
FROM ({TABLE_COUNTS})"""

BOOKING_SIZES = (
    "SELECT book_ref, count(*) AS booking_size FROM tickets GROUP BY book_ref"
)

LARGEST_BOOKING_SIZE = (
    f"SELECT max(booking_size) AS booking_size FROM ({BOOKING_SIZES})"
)

LARGE_BOOKINGS = f"""
SELECT * FROM ({BOOKING_SIZES})
WHERE booking_size * (SELECT count(*) FROM bookings) > (SELECT count(*) FROM tickets)"""

TICKETS_BY_BOOKING_SIZE = (
    "SELECT * FROM tickets QUALIFY count(*) OVER (PARTITION BY book_ref) = 3"
)

PASSENGER_LISTS = f"""
SELECT book_ref,
       coalesce(list(passenger_id ORDER BY passenger_id) FILTER (passenger_id IS NOT NULL), [])
           AS passengers
FROM ({TICKETS_BY_BOOKING_SIZE}) GROUP BY book_ref"""

PASSENGER_LIST_COUNTS = f"""
SELECT passengers, count(*) AS bookings FROM ({PASSENGER_LISTS}) GROUP BY passengers"""

PASSENGER_LINES = f"SELECT ticket_no, book_ref, {PASSENGER_LINE} AS line FROM tickets"

TICKET_LEG_COUNTS = """
SELECT ticket_no, book_ref, passenger_id, count(*) AS legs
FROM tickets JOIN ticket_flights USING (ticket_no) GROUP BY ALL"""

TICKET_TOTALS = f"""
SELECT tickets.*, count(*) AS legs,
       CAST(sum(amount) FILTER (status <> 'Cancelled') AS DECIMAL(20, 2)) AS spent,
       CAST(sum({FLOWN_SECONDS}) FILTER (status = 'Arrived') AS BIGINT) AS flown_seconds
FROM tickets JOIN ticket_flights USING (ticket_no) LEFT JOIN flights USING (flight_id)
GROUP BY ALL"""

FLYING_TIMES = f"""
SELECT *, {format_duration("flown_seconds")} AS flying_time
FROM (SELECT passenger_id, passenger_name, contact_data,
             CAST(sum({FLOWN_SECONDS}) AS BIGINT) AS flown_seconds
      FROM tickets JOIN ticket_flights USING (ticket_no) JOIN flights USING (flight_id)
      WHERE status = 'Arrived' GROUP BY ALL)
WHERE flown_seconds IS NOT NULL"""

TIMETABLE = """
SELECT flight_id, flight_no, departure_airport AS origin, scheduled_departure AS leaves_at,
       arrival_airport AS destination, scheduled_arrival AS lands_at
FROM flights"""

DATED_FLIGHTS = (
    f"SELECT *, {utc_date('actual_departure')} AS date_actual_departure FROM flights"
)

COMPLETED_FLIGHTS = "SELECT * FROM flights WHERE status = 'Arrived'"

UNCANCELLED_FLIGHTS = "SELECT * FROM flights WHERE status <> 'Cancelled'"

DEPARTURES = f"{UNCANCELLED_FLIGHTS} AND actual_departure IS NOT NULL"

DEPARTURE_DAYS = (
    f"SELECT flight_id, {utc_date('actual_departure')} AS day FROM ({DEPARTURES})"
)

DAILY_DEPARTURES = (
    f"SELECT day, count(*) AS flights FROM ({DEPARTURE_DAYS}) GROUP BY day"
)

PERIOD_DEPARTURES = f"""
{DEPARTURES} AND {utc_date("actual_departure")} BETWEEN DATE '2016-09-01' AND DATE '2016-09-30'"""

CITY_DEPARTURES = f"""
{PERIOD_DEPARTURES}
AND departure_airport IN (SELECT airport_code FROM airports WHERE city = 'Москва')"""

CITY_DEPARTURE_RATE = f"""
SELECT count(*) AS flights, count(*) // 30 AS per_day FROM ({CITY_DEPARTURES})"""

FLIGHT_DURATIONS = f"""
SELECT flight_id, departure_airport,
       {seconds_between("scheduled_departure", "scheduled_arrival")} AS scheduled_seconds,
       {FLOWN_SECONDS} AS flown_seconds
FROM ({COMPLETED_FLIGHTS})"""

FLIGHT_DEVIATIONS = f"""
SELECT flight_id, abs(flown_seconds) - scheduled_seconds AS deviation_seconds
FROM ({FLIGHT_DURATIONS})"""

NET_DEVIATION = f"""
SELECT CAST(sum(deviation_seconds) AS BIGINT) AS net_seconds FROM ({FLIGHT_DEVIATIONS})"""

CITY_MEAN_DURATIONS = f"""
SELECT city, sum(flown_seconds) / count(*) AS mean_seconds
FROM ({FLIGHT_DURATIONS}) JOIN airports ON airport_code = departure_airport GROUP BY city"""

LONG_HAUL_CANDIDATES = (
    f"SELECT * FROM ({CITY_MEAN_DURATIONS}) WHERE mean_seconds > 10800"
)

LONG_HAUL_LEADERS = f"""
SELECT * FROM ({LONG_HAUL_CANDIDATES} ORDER BY mean_seconds DESC, city LIMIT 5) ORDER BY city"""

FLIGHT_SALES = """
SELECT flight_id, count(*) AS legs, CAST(sum(amount) AS DECIMAL(20, 2)) AS revenue
FROM ticket_flights GROUP BY flight_id"""

BEST_SELLING_FLIGHT = f"""
SELECT sales.* FROM ({FLIGHT_SALES}) sales JOIN flights USING (flight_id)
WHERE status = 'Arrived' ORDER BY revenue DESC NULLS LAST, flight_id LIMIT 1"""

ROUTE_CITIES = f"""
SELECT DISTINCT arrival_airport, departure_airport, departure_city, arrival_city
FROM {FLIGHTS_BETWEEN_CITIES}"""

CITY_ROUTES = (
    f"SELECT DISTINCT departure_city, arrival_city FROM {FLIGHTS_BETWEEN_CITIES}"
)

CITY_LINKS = f"""
SELECT departure_city AS city1, arrival_city AS city2 FROM ({CITY_ROUTES})
UNION SELECT arrival_city, departure_city FROM ({CITY_ROUTES})"""

LINKED_CITY_PAIRS = f"SELECT * FROM ({CITY_LINKS}) WHERE city1 < city2"

UNLINKED_CITY_PAIRS = f"""
SELECT a.city AS city1, b.city AS city2 FROM airports a JOIN airports b ON a.city < b.city
EXCEPT ({CITY_LINKS})"""

LEAST_LINKED_CITIES = f"""
SELECT city1 AS city, count(*) AS neighbours FROM ({CITY_LINKS}) GROUP BY city1
QUALIFY rank() OVER (ORDER BY neighbours) = 1"""

CITIES_UNLINKED_TO = f"""
SELECT if(city1 = 'Москва', city2, city1) AS city FROM ({UNLINKED_CITY_PAIRS})
WHERE 'Москва' IN (city1, city2)"""
