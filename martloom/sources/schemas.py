"""Declared schemas for the warehouse tables.

``companies`` is omitted because its schema is wide and evolving, so it is always read as stored.
"""

_FLIGHT_SCHEDULE_COLUMNS = "scheduled_departure timestamp, scheduled_arrival timestamp"
_FLIGHT_STATUS_COLUMNS = "status string, aircraft_code string, actual_departure timestamp, actual_arrival timestamp"

SCHEMAS = {
    "airports": (
        "airport_code string, airport_name string, city string, "
        "longitude double, latitude double, timezone string"
    ),
    "aircrafts": "aircraft_code string, model string, range_km int",
    "seats": "aircraft_code string, seat_no string, fare_conditions string",
    "flights": (
        f"flight_id bigint, flight_no string, {_FLIGHT_SCHEDULE_COLUMNS}, "
        f"departure_airport string, arrival_airport string, {_FLIGHT_STATUS_COLUMNS}"
    ),
    "flights_v": (
        f"flight_id bigint, flight_no string, {_FLIGHT_SCHEDULE_COLUMNS}, "
        "departure_airport string, departure_airport_name string, departure_city string, "
        "arrival_airport string, arrival_airport_name string, arrival_city string, "
        f"{_FLIGHT_STATUS_COLUMNS}"
    ),
    "bookings": "book_ref string, book_date timestamp, total_amount decimal(10,2)",
    "tickets": (
        "ticket_no string, book_ref string, passenger_id string, passenger_name string, "
        "contact_data string"
    ),
    "ticket_flights": (
        "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(10,2)"
    ),
    "api_responses": (
        "response_id bigint, endpoint string, inn string, fetched_at timestamp, "
        "http_status int, body string"
    ),
}
