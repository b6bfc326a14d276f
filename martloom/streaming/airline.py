"""Streaming jobs that incrementally update the airline tables.

None of these streams uses a watermark. Rows can arrive weeks late and legs can be redelivered
after any delay, so evicting state would produce incorrect results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martloom.functions.numbers import sum_money
from martloom.functions.times import seconds_between, utc_day
from martloom.plans import airline
from martloom.streaming.matching import append_joined_facts
from martloom.streaming.outputs import Output, append_stream, upsert_stream
from martloom.streaming.repeats import deduplicate_stream

_LEG_KEY = ["ticket_no", "flight_id"]


def _deduplicate_legs(legs: DataFrame) -> DataFrame:
    return deduplicate_stream(legs.select(*_LEG_KEY, "amount"), _LEG_KEY)


def land_flights(flights: DataFrame, output: Output) -> StreamingQuery:
    """Append incoming flights to a table partitioned by actual departure date."""
    return append_stream(
        airline.with_departure_date(flights), output, [airline.DEPARTURE_DATE]
    )


def track_daily_departures(
    flights: DataFrame, airports: DataFrame, output: Output
) -> StreamingQuery:
    """Upsert the departure count, late departure count and maximum delay per city and day."""
    delay_seconds = seconds_between("scheduled_departure", "actual_departure")
    daily_stats = (
        airline.with_city(flights.filter(airline.has_departed()), airports, "departure")
        .groupBy(
            F.col("departure_city").alias("city"),
            utc_day("actual_departure").alias("day"),
        )
        .agg(
            F.count("*").alias("departures"),
            F.count_if(delay_seconds > airline.LATE_AFTER_SECONDS).alias("late"),
            F.max(delay_seconds).alias("max_delay"),
        )
    )
    return upsert_stream(daily_stats, output, ["city", "day"])


def track_flight_revenue(
    legs: DataFrame, flights: DataFrame, output: Output
) -> StreamingQuery:
    """Upsert the number of legs sold and the revenue per flight, ignoring duplicate legs."""
    totals = (
        _deduplicate_legs(legs)
        .groupBy("flight_id")
        .agg(F.count("*").alias("legs"), sum_money("amount").alias("revenue"))
    )

    def with_status(batch_df: DataFrame) -> DataFrame:
        # Join after aggregating, when even the placeholder flight is a single row.
        enriched_df = batch_df.join(
            flights.select("flight_id", "status"), "flight_id", "left"
        )
        return enriched_df.select("flight_id", "status", "legs", "revenue")

    return upsert_stream(totals, output, ["flight_id"], prepare=with_status)


def match_ticket_legs(
    tickets: DataFrame, legs: DataFrame, output: Output
) -> StreamingQuery:
    """Append each leg joined to its ticket's booking and passenger, once both rows have arrived."""
    ticket_details = tickets.select("ticket_no", "book_ref", "passenger_id")
    return append_joined_facts(
        _deduplicate_legs(legs), ticket_details, "ticket_no", output
    )


def track_booking_windows(
    bookings: DataFrame, output: Output, length: str = "24 hours", step: str = "6 hours"
) -> StreamingQuery:
    """Upsert the booking count and total amount for sliding windows aligned to UTC midnight."""
    window_totals = (
        bookings.groupBy(F.window("book_date", length, step))
        .agg(F.count("*").alias("bookings"), sum_money("total_amount").alias("amount"))
        .select("window.start", "window.end", "bookings", "amount")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )
    return upsert_stream(window_totals, output, ["window_start"])
