"""DuckDB reference queries for the basic load jobs."""

TICKETS = "SELECT * FROM tickets"

BOOKINGS = "SELECT * FROM bookings"
