"""Compare every plan and job that can be expressed in SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from martloom.jobs import companies as company_jobs
from martloom.jobs import companies_sql as company_jobs_sql
from martloom.jobs import documents as document_jobs
from martloom.jobs import flights as flight_jobs
from martloom.jobs import (
    documents_sql,
    flights_sql,
    legs_sql,
    loads,
    loads_sql,
    service_sql,
)
from martloom.jobs import legs as leg_jobs
from martloom.jobs import report as report_job
from martloom.jobs import service as service_jobs
from martloom.plans import (
    companies,
    companies_sql,
    dossiers,
    dossiers_sql,
    estimates,
    estimates_sql,
    journeys,
    journeys_sql,
    network,
    network_sql,
    operations,
    operations_sql,
    ownership,
    ownership_sql,
    passengers,
    passengers_sql,
    quality,
    quality_sql,
    responses,
    responses_sql,
    sales,
    sales_sql,
)
from martloom.plans.report import measures, measures_sql, questions, questions_sql
from martloom.session import session_settings
from tests.comparing import assert_matches_sql
from tests.conftest import NO_BROADCAST_CONF, NON_UTC_TIME_ZONE_CONF

# Skipped on the skewed tables: plain copies, and parts of the report, which runs there as a whole.
PARTIAL_QUERIES = {
    questions.max_booking_size: questions_sql.MAX_BOOKING_SIZE,
    questions.bookings_above_mean: questions_sql.BOOKINGS_ABOVE_MEAN,
    questions.repeated_largest_parties: questions_sql.REPEATED_LARGEST_PARTIES,
    questions.three_person_bookings: questions_sql.THREE_PERSON_BOOKINGS,
    questions.max_legs_per_booking: questions_sql.MAX_LEGS_PER_BOOKING,
    questions.max_legs_per_booking_passenger: questions_sql.MAX_LEGS_PER_BOOKING_PASSENGER,
    questions.max_legs_per_passenger: questions_sql.MAX_LEGS_PER_PASSENGER,
    questions.lowest_spenders: questions_sql.LOWEST_SPENDERS,
    questions.longest_flyers: questions_sql.LONGEST_FLYERS,
    questions.multi_airport_cities: questions_sql.MULTI_AIRPORT_CITIES,
    questions.least_connected_cities: questions_sql.LEAST_CONNECTED_CITIES,
    questions.unconnected_city_pairs: questions_sql.UNCONNECTED_CITY_PAIRS,
    questions.cities_without_direct_link: questions_sql.CITIES_WITHOUT_DIRECT_LINK,
    questions.model_most_flights: questions_sql.MODEL_MOST_FLIGHTS,
    questions.model_most_passengers: questions_sql.MODEL_MOST_PASSENGERS,
    questions.net_schedule_deviation: questions_sql.NET_SCHEDULE_DEVIATION,
    questions.destinations_on_day: questions_sql.DESTINATIONS_ON_DAY,
    questions.highest_revenue_flight: questions_sql.HIGHEST_REVENUE_FLIGHT,
    questions.quietest_day: questions_sql.QUIETEST_DAY,
    questions.mean_daily_departures: questions_sql.MEAN_DAILY_DEPARTURES,
    questions.long_haul_cities: questions_sql.LONG_HAUL_CITIES,
    loads.attach_table: loads_sql.TICKETS,
    loads.append_new_bookings: loads_sql.BOOKINGS,
    loads.load_table: loads_sql.TICKETS,
    loads.load_into_new_database: loads_sql.BOOKINGS,
    measures.mean_booking_size: measures_sql.MEAN_BOOKING_SIZE,
    measures.timetable: measures_sql.TIMETABLE,
    measures.dated_flights: measures_sql.DATED_FLIGHTS,
    measures.completed_flights: measures_sql.COMPLETED_FLIGHTS,
    measures.uncancelled_flights: measures_sql.UNCANCELLED_FLIGHTS,
    measures.period_departures: measures_sql.PERIOD_DEPARTURES,
    measures.departures: measures_sql.DEPARTURES,
    measures.linked_city_pairs: measures_sql.LINKED_CITY_PAIRS,
    measures.large_bookings: measures_sql.LARGE_BOOKINGS,
    measures.ticket_leg_counts: measures_sql.TICKET_LEG_COUNTS,
    measures.ticket_totals: measures_sql.TICKET_TOTALS,
    measures.route_cities: measures_sql.ROUTE_CITIES,
    measures.city_departures: measures_sql.CITY_DEPARTURES,
    measures.tickets_by_booking_size: measures_sql.TICKETS_BY_BOOKING_SIZE,
    measures.unlinked_city_pairs: measures_sql.UNLINKED_CITY_PAIRS,
    measures.booking_sizes: measures_sql.BOOKING_SIZES,
    measures.table_counts: measures_sql.TABLE_COUNTS,
    measures.largest_booking_size: measures_sql.LARGEST_BOOKING_SIZE,
    measures.flight_sales: measures_sql.FLIGHT_SALES,
    measures.net_deviation: measures_sql.NET_DEVIATION,
    measures.city_mean_durations: measures_sql.CITY_MEAN_DURATIONS,
    measures.passenger_lists: measures_sql.PASSENGER_LISTS,
    measures.passenger_list_counts: measures_sql.PASSENGER_LIST_COUNTS,
    measures.daily_departures: measures_sql.DAILY_DEPARTURES,
    measures.long_haul_candidates: measures_sql.LONG_HAUL_CANDIDATES,
    measures.city_routes: measures_sql.CITY_ROUTES,
    measures.best_selling_flight: measures_sql.BEST_SELLING_FLIGHT,
    measures.long_haul_leaders: measures_sql.LONG_HAUL_LEADERS,
    measures.least_linked_cities: measures_sql.LEAST_LINKED_CITIES,
    measures.city_links: measures_sql.CITY_LINKS,
    measures.cities_unlinked_to: measures_sql.CITIES_UNLINKED_TO,
    measures.passenger_lines: measures_sql.PASSENGER_LINES,
    measures.flying_times: measures_sql.FLYING_TIMES,
    measures.departure_days: measures_sql.DEPARTURE_DAYS,
    measures.flight_durations: measures_sql.FLIGHT_DURATIONS,
    measures.flight_deviations: measures_sql.FLIGHT_DEVIATIONS,
    measures.city_departure_rate: measures_sql.CITY_DEPARTURE_RATE,
    questions.all_answers: questions_sql.ALL_ANSWERS,
}

FULL_QUERIES = {
    companies.staged_companies: companies_sql.STAGED_COMPANIES,
    companies.yearly_financials: companies_sql.YEARLY_FINANCIALS,
    companies.industry_leaders: companies_sql.INDUSTRY_LEADERS,
    companies.column_profile: companies_sql.COLUMN_PROFILE,
    company_jobs.stage_register: companies_sql.STAGED_COMPANIES,
    company_jobs.publish_current_records: company_jobs_sql.CURRENT_RECORDS,
    company_jobs.publish_company_mart: company_jobs_sql.COMPANY_MART,
    document_jobs.load_analytics: documents_sql.ANALYTICS_HISTORY,
    dossiers.pending_requests: dossiers_sql.PENDING_REQUESTS,
    dossiers.register_vs_service: dossiers_sql.REGISTER_VS_SERVICE,
    dossiers.statements: dossiers_sql.STATEMENTS,
    dossiers.status_history: dossiers_sql.STATUS_HISTORY,
    dossiers.ultimate_parents: dossiers_sql.ULTIMATE_PARENTS,
    dossiers.holdings: dossiers_sql.HOLDINGS,
    estimates.hot_keys: estimates_sql.HOT_KEYS,
    flight_jobs.publish_by_date: measures_sql.DATED_FLIGHTS,
    flight_jobs.upsert: flights_sql.MERGED_FLIGHTS,
    flight_jobs.refresh_by_date: flights_sql.PARTITION_ACTIONS,
    journeys.ticket_itineraries: journeys_sql.TICKET_ITINERARIES,
    journeys.missed_connections: journeys_sql.MISSED_CONNECTIONS,
    journeys.unserved_city_demand: journeys_sql.UNSERVED_CITY_DEMAND,
    leg_jobs.validated_load: legs_sql.VALIDATED_LEGS,
    leg_jobs.publish_fact_mart: legs_sql.LEG_FACTS,
    network.city_hop_distances: network_sql.CITY_HOP_DISTANCES,
    network.earliest_arrivals: network_sql.EARLIEST_ARRIVALS,
    operations.route_punctuality: operations_sql.ROUTE_PUNCTUALITY,
    operations.city_daily_departures: operations_sql.CITY_DAILY_DEPARTURES,
    operations.onward_connections: operations_sql.ONWARD_CONNECTIONS,
    ownership.affiliates: ownership_sql.AFFILIATES,
    passengers.passenger_list: passengers_sql.PASSENGER_LIST,
    passengers.passenger_totals: passengers_sql.PASSENGER_TOTALS,
    passengers.ticket_contacts: passengers_sql.TICKET_CONTACTS,
    passengers.repeat_parties: passengers_sql.REPEAT_PARTIES,
    passengers.co_traveller_pairs: passengers_sql.CO_TRAVELLER_PAIRS,
    passengers.passenger_overlapping_flights: passengers_sql.PASSENGER_OVERLAPPING_FLIGHTS,
    quality.flights_snapshot_diff: quality_sql.FLIGHTS_SNAPSHOT_DIFF,
    quality.integrity_audit: quality_sql.INTEGRITY_AUDIT,
    quality.booking_total_mismatches: quality_sql.BOOKING_TOTAL_MISMATCHES,
    report_job.publish_answers: questions_sql.ALL_ANSWERS,
    responses.inferred_paths: responses_sql.INFERRED_PATHS,
    responses.expanded_scores: responses_sql.EXPANDED_SCORES,
    responses.wide_registrations: responses_sql.WIDE_REGISTRATIONS,
    responses.company_phones: responses_sql.COMPANY_PHONES,
    responses.flat_registrations: responses_sql.FLAT_REGISTRATIONS,
    responses.field_drift: responses_sql.FIELD_DRIFT,
    sales.booking_curve: sales_sql.BOOKING_CURVE,
    sales.flight_load_factor: sales_sql.FLIGHT_LOAD_FACTOR,
    sales.route_revenue_rollup: sales_sql.ROUTE_REVENUE_ROLLUP,
    sales.fleet_monthly_usage: sales_sql.FLEET_MONTHLY_USAGE,
    sales.top_flights_per_city: sales_sql.TOP_FLIGHTS_PER_CITY,
    sales.route_yield: sales_sql.ROUTE_YIELD,
    sales.booking_cohorts: sales_sql.BOOKING_COHORTS,
    service_jobs.publish_profiles: service_sql.PROFILES,
    service_jobs.publish_joined_profiles: service_sql.JOINED_PROFILES,
    service_jobs.quarantine_responses: service_sql.CLASSIFIED_RESPONSES,
}

REFERENCE_QUERIES = PARTIAL_QUERIES | FULL_QUERIES


def assert_scalable_plan(df):
    physical_plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("Cartesian", "Broadcast", "BatchEvalPython"):
        assert operator not in physical_plan


def compare_selected_plans(request, spark, data_dir):
    """Compare the plan of each selected test that uses the calling fixture with its reference SQL.

    Comparisons run concurrently to keep all cores busy. Return a future per plan that resolves to
    the plan's result or raises its exception.
    """

    def run_and_compare(plan):
        result_df = plan(spark, data_dir)
        assert_matches_sql(result_df, REFERENCE_QUERIES[plan], data_dir)
        return result_df

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    plans = [test.callspec.params["plan"] for test in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        return {plan: pool.submit(run_and_compare, plan) for plan in plans}


@pytest.fixture(scope="module")
def sample_outcomes(request, spark, sample_tables):
    return compare_selected_plans(request, spark, sample_tables)


@pytest.fixture(scope="module")
def skewed_outcomes(request, spark, skewed_tables):
    """Run the comparisons on skewed tables, checking the physical plan before every write."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable_plan(df)
        original_init(writer, df)

    with session_settings(
        spark, NO_BROADCAST_CONF | NON_UTC_TIME_ZONE_CONF
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        return compare_selected_plans(request, spark, skewed_tables)


@pytest.mark.parametrize("plan", REFERENCE_QUERIES)
def test_matches_sql_on_sample_tables(sample_outcomes, plan):
    sample_outcomes[plan].result()


@pytest.mark.parametrize("plan", FULL_QUERIES)
def test_matches_sql_with_scalable_plan_on_skewed_tables(skewed_outcomes, plan):
    assert_scalable_plan(skewed_outcomes[plan].result())
