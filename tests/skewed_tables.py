"""Write skewed copies of the tables, where each key has one hot value covering many rows."""

import duckdb

from martloom.sources.tables import TABLE_NAMES

_HUB_AIRPORT_SQL = "(SELECT min(airport_code) FROM airports WHERE city = 'Москва')"
_HOT_TICKET_SQL = "(SELECT min(ticket_no) FROM tickets)"


def _inject_hot_key(column: str, hot_value_sql: str, hash_key: str) -> str:
    return f"if(hash({hash_key}, '{column}') % 3 = 0, {hot_value_sql}, {column}) AS {column}"


def _inject_nulls(column: str, hash_key: str) -> str:
    return f"if(hash({hash_key}, '{column}') % 17 = 0, NULL, {column}) AS {column}"


_FLIGHT_REPLACEMENTS = [
    _inject_hot_key("departure_airport", _HUB_AIRPORT_SQL, "flight_id"),
    _inject_hot_key("arrival_airport", _HUB_AIRPORT_SQL, "flight_id"),
    *(
        _inject_nulls(name, "flight_id")
        for name in ("status", "aircraft_code", "actual_arrival")
    ),
]
_REPLACEMENTS_BY_TABLE = {
    "flights": _FLIGHT_REPLACEMENTS,
    "flights_v": _FLIGHT_REPLACEMENTS,
    "seats": [_inject_nulls("fare_conditions", "seat_no")],
    "bookings": [
        _inject_nulls("book_date", "book_ref"),
        _inject_nulls("total_amount", "book_ref"),
    ],
    "tickets": [
        _inject_hot_key(
            "book_ref", "(SELECT min(book_ref) FROM bookings)", "ticket_no"
        ),
        _inject_hot_key(
            "passenger_id",
            "if(hash(ticket_no) % 9 = 0, NULL, '0000 000000')",
            "ticket_no",
        ),
        _inject_nulls("passenger_name", "ticket_no"),
    ],
    "companies": [
        _inject_hot_key("inn", "' 7700000000'", "guid"),
        _inject_nulls("update_date", "guid"),
    ],
    "api_responses": [
        _inject_hot_key("inn", "'7700000000'", "response_id"),
        _inject_nulls("body", "response_id"),
    ],
}

# Add a hot flight with every ticket, a hot ticket on every flight, and one heavily duplicated leg.
_SKEWED_LEGS_SQL = f"""
WITH extra AS (
    SELECT ticket_no, (SELECT min(flight_id) FROM flights) AS flight_id FROM tickets
    UNION SELECT {_HOT_TICKET_SQL}, flight_id FROM flights),
legs AS (
    FROM ticket_flights
    UNION ALL SELECT *, NULL, NULL FROM extra ANTI JOIN ticket_flights USING (ticket_no, flight_id))
FROM legs UNION ALL
SELECT legs.* FROM legs, range(1500)
WHERE ticket_no = {_HOT_TICKET_SQL} AND flight_id = (SELECT max(flight_id) FROM flights)"""


def write_skewed_copy(source_dir: str, target_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        for name in TABLE_NAMES:
            replace_clause = (
                f"REPLACE ({', '.join(_REPLACEMENTS_BY_TABLE[name])})"
                if name in _REPLACEMENTS_BY_TABLE
                else ""
            )
            query = (
                _SKEWED_LEGS_SQL
                if name == "ticket_flights"
                else f"SELECT * {replace_clause} FROM {name}"
            )
            connection.execute(f"COPY ({query}) TO '{target_dir}/{name}.parquet'")
