"""DuckDB SQL implementations of the report's questions."""

from martloom.plans.airline_sql import (
    FLIGHTS_BETWEEN_CITIES,
    FLOWN_SECONDS,
    PASSENGER_LINE,
    format_duration,
    utc_date,
)
from martloom.plans.report import measures_sql as measures


def _format_answer(
    query: str, question_id: int, response: str, *extra_cols: str
) -> str:
    columns = ", ".join(
        [
            f"{question_id} AS id",
            f"CAST({response} AS VARCHAR) AS response",
            *extra_cols,
        ]
    )
    return f"SELECT {columns} FROM ({query})"


def _max_legs_query(group_cols: str) -> str:
    return f"""
    SELECT count(*) AS legs FROM tickets JOIN ticket_flights USING (ticket_no)
    GROUP BY {group_cols} ORDER BY legs DESC LIMIT 1"""


def _extreme_passengers_query(value_expr: str, condition: str, agg_func: str) -> str:
    return f"""
    WITH counted AS (
        SELECT passenger_id, passenger_name, contact_data, {value_expr} AS value
        FROM tickets JOIN ticket_flights USING (ticket_no) JOIN flights USING (flight_id)
        WHERE {condition}),
    per_passenger AS (SELECT sum(value) AS total FROM counted GROUP BY passenger_id)
    SELECT passenger_id, passenger_name, contact_data, sum(value) AS total FROM counted
    GROUP BY ALL HAVING sum(value) = (SELECT {agg_func}(total) FROM per_passenger)"""


MAX_BOOKING_SIZE = _format_answer(measures.LARGEST_BOOKING_SIZE, 1, "booking_size")

BOOKINGS_ABOVE_MEAN = _format_answer(measures.LARGE_BOOKINGS, 2, "count(*)")

REPEATED_LARGEST_PARTIES = _format_answer(
    """
    SELECT party FROM (
        SELECT list(passenger_id ORDER BY passenger_id) FILTER (passenger_id IS NOT NULL) AS party
        FROM tickets GROUP BY book_ref QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1)
    GROUP BY party HAVING count(*) > 1""",
    3,
    "count(*)",
)

THREE_PERSON_BOOKINGS = _format_answer(
    measures.TICKETS_BY_BOOKING_SIZE, 4, PASSENGER_LINE
)

MAX_LEGS_PER_BOOKING = _format_answer(_max_legs_query("book_ref"), 5, "legs")

MAX_LEGS_PER_BOOKING_PASSENGER = _format_answer(
    _max_legs_query("book_ref, passenger_id"), 6, "legs"
)

MAX_LEGS_PER_PASSENGER = _format_answer(_max_legs_query("passenger_id"), 7, "legs")

LOWEST_SPENDERS = _format_answer(
    _extreme_passengers_query("amount", "status <> 'Cancelled'", "min"),
    8,
    "concat_ws('|', passenger_id, passenger_name, contact_data, total)",
)

LONGEST_FLYERS = _format_answer(
    _extreme_passengers_query(FLOWN_SECONDS, "status = 'Arrived'", "max"),
    9,
    f"concat_ws('|', passenger_id, passenger_name, contact_data, {format_duration('total::BIGINT')})",
)

MULTI_AIRPORT_CITIES = _format_answer(
    "SELECT city, count(*) AS airports FROM airports GROUP BY city HAVING count(*) > 1",
    10,
    "city",
    "airports",
)

LEAST_CONNECTED_CITIES = _format_answer(
    measures.LEAST_LINKED_CITIES, 11, "city", "neighbours"
)

UNCONNECTED_CITY_PAIRS = _format_answer(
    measures.UNLINKED_CITY_PAIRS, 12, "city1 || '|' || city2", "city1", "city2"
)

CITIES_WITHOUT_DIRECT_LINK = _format_answer(measures.CITIES_UNLINKED_TO, 13, "city")

MODEL_MOST_FLIGHTS = _format_answer(
    """
    SELECT model, count(*) AS flights FROM flights JOIN aircrafts USING (aircraft_code)
    WHERE status = 'Arrived' GROUP BY model ORDER BY count(*) DESC, model LIMIT 1""",
    14,
    "model",
    "flights",
)

MODEL_MOST_PASSENGERS = _format_answer(
    """
    SELECT model, count(*) AS legs
    FROM ticket_flights JOIN flights USING (flight_id) JOIN aircrafts USING (aircraft_code)
    WHERE status = 'Arrived' GROUP BY model ORDER BY legs DESC, model LIMIT 1""",
    15,
    "model",
    "legs",
)

NET_SCHEDULE_DEVIATION = _format_answer(
    measures.NET_DEVIATION, 16, "net_seconds // 60", "net_seconds"
)

DESTINATIONS_ON_DAY = _format_answer(
    f"""
    SELECT arrival_city, count(*) AS flights FROM {FLIGHTS_BETWEEN_CITIES}
    WHERE status = 'Arrived' AND departure_city = 'Санкт-Петербург'
      AND {utc_date("actual_departure")} = DATE '2016-09-13'
    GROUP BY arrival_city""",
    17,
    "arrival_city",
    "flights",
)

HIGHEST_REVENUE_FLIGHT = _format_answer(
    measures.BEST_SELLING_FLIGHT, 18, "flight_id", "revenue"
)

QUIETEST_DAY = _format_answer(
    f"{measures.DAILY_DEPARTURES} ORDER BY count(*), day LIMIT 1", 19, "day", "flights"
)

MEAN_DAILY_DEPARTURES = _format_answer(
    measures.CITY_DEPARTURE_RATE, 20, "per_day", "flights"
)

LONG_HAUL_CITIES = _format_answer(
    measures.LONG_HAUL_LEADERS, 21, "city", "mean_seconds"
)

ALL_ANSWERS = "\nUNION ALL ".join(
    f"SELECT id, response FROM ({query})"
    for query in (
        MAX_BOOKING_SIZE,
        BOOKINGS_ABOVE_MEAN,
        REPEATED_LARGEST_PARTIES,
        THREE_PERSON_BOOKINGS,
        MAX_LEGS_PER_BOOKING,
        MAX_LEGS_PER_BOOKING_PASSENGER,
        MAX_LEGS_PER_PASSENGER,
        LOWEST_SPENDERS,
        LONGEST_FLYERS,
        MULTI_AIRPORT_CITIES,
        LEAST_CONNECTED_CITIES,
        UNCONNECTED_CITY_PAIRS,
        CITIES_WITHOUT_DIRECT_LINK,
        MODEL_MOST_FLIGHTS,
        MODEL_MOST_PASSENGERS,
        NET_SCHEDULE_DEVIATION,
        DESTINATIONS_ON_DAY,
        HIGHEST_REVENUE_FLIGHT,
        QUIETEST_DAY,
        MEAN_DAILY_DEPARTURES,
        LONG_HAUL_CITIES,
    )
)
