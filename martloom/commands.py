"""Registry of CLI commands. Each function's parameters become its command's options."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from martloom.jobs import companies as company_jobs
from martloom.jobs import documents, flights, legs, loads, report, service, snapshots
from martloom.models import closures, delays, demand, fares, identities, segments
from martloom.plans import (
    companies,
    dossiers,
    estimates,
    journeys,
    network,
    operations,
    ownership,
    passengers,
    quality,
    rebooking,
    responses,
    sales,
)
from martloom.plans.report.questions import QUESTIONS
from martloom.sinks.compaction import compact_table
from martloom.sources.tables import Source, read_table
from martloom.streaming import airline as airline_streams
from martloom.streaming import companies as company_streams
from martloom.streaming.calls import track_recoveries
from martloom.streaming.inbox import read_table_stream
from martloom.streaming.outputs import Output


def stream_flights(spark: SparkSession, inbox: str, output: Output) -> StreamingQuery:
    """Stream rows of the flight view into a table partitioned by departure date."""
    return airline_streams.land_flights(
        read_table_stream(spark, inbox, "flights_v"), output
    )


def stream_departures(
    spark: SparkSession, source: Source, inbox: str, output: Output
) -> StreamingQuery:
    """Maintain daily departure and delay counts per city from a stream of flights."""
    flight_stream = read_table_stream(spark, inbox, "flights")
    airports = read_table(spark, source, "airports")
    return airline_streams.track_daily_departures(flight_stream, airports, output)


def stream_revenue(
    spark: SparkSession, source: Source, inbox: str, output: Output
) -> StreamingQuery:
    """Maintain legs sold and revenue per flight from a stream of legs."""
    leg_stream = read_table_stream(spark, inbox, "ticket_flights")
    flights_df = read_table(spark, source, "flights")
    return airline_streams.track_flight_revenue(leg_stream, flights_df, output)


def stream_ticket_legs(
    spark: SparkSession, ticket_inbox: str, leg_inbox: str, output: Output
) -> StreamingQuery:
    """Join the ticket stream to the leg stream."""
    ticket_stream = read_table_stream(spark, ticket_inbox, "tickets")
    leg_stream = read_table_stream(spark, leg_inbox, "ticket_flights")
    return airline_streams.match_ticket_legs(ticket_stream, leg_stream, output)


def stream_bookings(spark: SparkSession, inbox: str, output: Output) -> StreamingQuery:
    """Maintain 24-hour sliding window totals from a stream of bookings."""
    return airline_streams.track_booking_windows(
        read_table_stream(spark, inbox, "bookings"), output
    )


def stream_profiles(spark: SparkSession, inbox: str, output: Output) -> StreamingQuery:
    """Maintain each company's latest profile from a stream of service responses."""
    return company_streams.track_profiles(
        read_table_stream(spark, inbox, "api_responses"), output
    )


def stream_recoveries(
    spark: SparkSession, inbox: str, output: Output
) -> StreamingQuery:
    """Track failed service calls in the response stream and when each request next succeeded."""
    return track_recoveries(read_table_stream(spark, inbox, "api_responses"), output)


# Jobs write their own output tables.
JOBS = {
    "report": report.publish_answers,
    "copy-flights": snapshots.copy_flight_tables,
    "copy-companies": snapshots.copy_company_table,
    "attach-table": loads.attach_table,
    "load-table": loads.load_table,
    "load-database": loads.load_into_new_database,
    "append-bookings": loads.append_new_bookings,
    "flights-by-date": flights.publish_by_date,
    "refresh-flights": flights.refresh_by_date,
    "upsert-flights": flights.upsert,
    "load-legs": legs.validated_load,
    "leg-facts": legs.publish_fact_mart,
    "passenger-sketches": legs.publish_passenger_sketches,
    "stage-companies": company_jobs.stage_register,
    "current-companies": company_jobs.publish_current_records,
    "company-mart": company_jobs.publish_company_mart,
    "fetch": service.fetch_pending,
    "check-responses": service.quarantine_responses,
    "profiles": service.publish_profiles,
    "joined-profiles": service.publish_joined_profiles,
    "fetch-profiles": service.fetch_profiles,
    "flat-tables": documents.publish_flat_tables,
    "child-tables": documents.publish_child_tables,
    "append-documents": documents.load_by_month,
    "compact": compact_table,
    "stream-flights": stream_flights,
    "stream-departures": stream_departures,
    "stream-revenue": stream_revenue,
    "stream-ticket-legs": stream_ticket_legs,
    "stream-bookings": stream_bookings,
    "stream-profiles": stream_profiles,
    "stream-recoveries": stream_recoveries,
}

# Analyses only return a DataFrame, which the CLI shows or saves.
ANALYSES = {
    function.__name__.replace("_", "-"): function
    for function in (
        *QUESTIONS,
        quality.integrity_audit,
        quality.booking_total_mismatches,
        quality.flights_snapshot_diff,
        passengers.passenger_totals,
        passengers.passenger_list,
        passengers.ticket_contacts,
        passengers.repeat_parties,
        passengers.co_traveller_pairs,
        passengers.co_traveller_groups,
        passengers.passenger_overlapping_flights,
        journeys.ticket_itineraries,
        journeys.missed_connections,
        journeys.unserved_city_demand,
        rebooking.cancelled_leg_rebooking,
        sales.booking_curve,
        sales.flight_load_factor,
        sales.route_revenue_rollup,
        sales.fleet_monthly_usage,
        sales.top_flights_per_city,
        sales.route_yield,
        sales.booking_cohorts,
        operations.route_punctuality,
        operations.city_daily_departures,
        operations.onward_connections,
        network.city_hop_distances,
        network.airport_hub_rank,
        network.earliest_arrivals,
        estimates.route_passengers,
        estimates.fare_quantiles,
        estimates.hot_keys,
        companies.yearly_financials,
        companies.industry_leaders,
        companies.column_profile,
        responses.inferred_paths,
        responses.expanded_scores,
        responses.company_phones,
        responses.wide_registrations,
        responses.flat_registrations,
        responses.field_drift,
        responses.document_changes,
        dossiers.pending_requests,
        dossiers.register_vs_service,
        dossiers.status_history,
        dossiers.statements,
        dossiers.ultimate_parents,
        dossiers.holdings,
        ownership.beneficial_owners,
        ownership.affiliates,
        delays.predict_delays,
        fares.predict_fares,
        demand.forecast_city_demand,
        segments.passenger_segments,
        closures.predict_closures,
        identities.match_identities,
    )
}
