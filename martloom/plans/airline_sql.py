"""DuckDB SQL fragments shared by the airline reference queries."""


def utc_date(timestamp: str) -> str:
    """Return SQL for a timestamp's UTC date, regardless of the DuckDB session time zone."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for ``end`` minus ``start``, each floored to whole seconds."""
    return f"CAST(floor(epoch({end})) - floor(epoch({start})) AS BIGINT)"


def format_duration(seconds: str) -> str:
    """Return SQL that formats a duration in seconds as HH:MM:SS."""
    return f"printf('%02d:%02d:%02d', {seconds} // 3600, {seconds} // 60 % 60, {seconds} % 60)"


def amount_or_zero(total: str) -> str:
    """Return SQL that casts a total amount to a decimal, replacing null with 0."""
    return f"CAST(coalesce({total}, 0) AS DECIMAL(20, 2))"


FLOWN_SECONDS = seconds_between("actual_departure", "actual_arrival")
MONTH = f"strftime({utc_date('scheduled_departure')}, '%Y-%m')"
PASSENGER_LINE = "concat_ws('|', book_ref, passenger_id, passenger_name, contact_data)"
NOT_CANCELLED = "status IS DISTINCT FROM 'Cancelled'"
FLYABLE = f"{NOT_CANCELLED} AND scheduled_arrival > scheduled_departure"
FLIGHT_COLUMNS = """
flight_id, flight_no, scheduled_departure, scheduled_arrival, departure_airport, arrival_airport,
status, aircraft_code, actual_departure, actual_arrival"""

LEGS = "(SELECT DISTINCT * FROM ticket_flights) legs"
ORIGINS = "(SELECT airport_code AS departure_airport, city AS departure_city FROM airports) origins"
DESTINATIONS = (
    "(SELECT airport_code AS arrival_airport, city AS arrival_city FROM airports) ends"
)
FLIGHTS_BETWEEN_CITIES = f"""
flights JOIN {ORIGINS} USING (departure_airport) JOIN {DESTINATIONS} USING (arrival_airport)"""
