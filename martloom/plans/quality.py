"""Data quality checks to run on the airline tables before relying on their metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.numbers import MONEY_TOTAL_TYPE, sum_or_zero
from martloom.operators.combine import union_all
from martloom.operators.profile import compute_key_coverage
from martloom.operators.sizes import hint_hash_join
from martloom.operators.snapshots import diff_snapshots
from martloom.plans import airline
from martloom.sources.tables import Source, read_table

_RULE_SCHEMA = "struct<rule: string, checked: bigint, failed: bigint>"


def _unpivot_rule_counts(counts: DataFrame, **rules: tuple[str, str]) -> DataFrame:
    """Unpivot one row of counts into a row per rule, given each rule's (checked, failed) columns."""
    rule_structs = [
        F.struct(F.lit(rule), checked_column, failed_column).cast(_RULE_SCHEMA)
        for rule, (checked_column, failed_column) in rules.items()
    ]
    return counts.select(F.inline(F.array(*rule_structs)))


def _evaluate_flight_rules(
    flights: DataFrame, airports: DataFrame, aircrafts: DataFrame
) -> DataFrame:
    flights_with_cities = airline.with_cities(flights, airports, "left")
    enriched_flights = airline.with_model(flights_with_cities, aircrafts, "left")
    departure = F.col("actual_departure")
    arrival = F.col("actual_arrival")
    failure_conditions = {
        "flight_unknown_airport": F.isnull("departure_city") | F.isnull("arrival_city"),
        "flight_unknown_aircraft": F.isnull("model"),
        "flight_arrived_without_times": airline.has_arrived()
        & (departure.isNull() | arrival.isNull()),
        "flight_negative_duration": arrival < departure,
    }
    counts = enriched_flights.agg(
        F.count("*").alias("flights"),
        *(
            F.count_if(condition).alias(rule)
            for rule, condition in failure_conditions.items()
        ),
    )
    return _unpivot_rule_counts(
        counts, **{rule: ("flights", rule) for rule in failure_conditions}
    )


def integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the checked and failed rows for each of the ten integrity rules."""
    bookings, tickets, legs, flights, airports, aircrafts = (
        read_table(spark, source, name) for name in airline.AIRLINE_TABLES
    )
    leg_counts = legs.groupBy("ticket_no", "flight_id").agg(
        F.count("*").alias("copies")
    )
    duplicate_counts = leg_counts.agg(
        sum_or_zero("copies").alias("legs"),
        sum_or_zero(F.col("copies") - 1).alias("repeats"),
    )
    orphan_columns = ("children", "orphans")
    childless_columns = ("parents", "childless")
    return union_all(
        [
            _unpivot_rule_counts(
                compute_key_coverage(tickets, bookings, "book_ref"),
                booking_without_ticket=childless_columns,
                ticket_unknown_booking=orphan_columns,
            ),
            _unpivot_rule_counts(
                compute_key_coverage(legs, tickets, "ticket_no"),
                ticket_without_leg=childless_columns,
                leg_unknown_ticket=orphan_columns,
            ),
            _unpivot_rule_counts(
                compute_key_coverage(legs, flights, "flight_id"),
                leg_unknown_flight=orphan_columns,
            ),
            _unpivot_rule_counts(duplicate_counts, leg_repeated=("legs", "repeats")),
            _evaluate_flight_rules(flights, airports, aircrafts),
        ]
    )


def booking_total_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings whose recorded total is null or differs from the sum of their leg fares."""
    ticket_fares = airline.Legs(spark, source).fares_per_ticket()
    booking_fares = (
        hint_hash_join(
            read_table(spark, source, "tickets").select("ticket_no", "book_ref")
        )
        .join(ticket_fares, "ticket_no")
        .groupBy("book_ref")
        .agg(F.sum("legs").alias("legs"), F.sum("fares").alias("fares"))
    )
    recorded_total = F.col("total_amount")
    fare_total = F.zeroifnull("fares").cast(MONEY_TOTAL_TYPE)
    return (
        read_table(spark, source, "bookings")
        .join(booking_fares, "book_ref", "left")
        .filter(~recorded_total.eqNullSafe(fare_total))
        .select(
            "book_ref",
            recorded_total,
            F.zeroifnull("legs").alias("legs"),
            fare_total.alias("legs_amount"),
            (recorded_total - fare_total).alias("difference"),
        )
    )


def flights_snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return flights inserted, deleted or updated in the source's live view since the snapshot."""
    snapshot = read_table(spark, source, "flights")
    live_view = read_table(spark, source, "flights_v")
    return diff_snapshots(snapshot, live_view, "flight_id").select(
        "flight_id",
        "change",
        "changed_columns",
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
    )
