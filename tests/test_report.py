"""Edge case tests for the report queries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martloom.plans.report import measures, questions
from tests.building import (
    make_airports,
    timestamp_at,
    make_tickets,
    flight,
    make_leg,
    make_source,
)
from tests.comparing import collect_sorted


@pytest.fixture
def ask(spark):
    def collect_responses(question, *args, **tables):
        answer_df = question(spark, make_source(spark, **tables), *args)
        return [response for (response,) in collect_sorted(answer_df, "response")]

    return collect_responses


def test_empty_tables_return_only_global_aggregates(spark):
    answers = collect_sorted(questions.all_answers(spark, make_source(spark)))
    assert answers == [(1, None), (2, "0"), (3, "0"), (16, None), (20, "0")]


def test_bookings_without_tickets_lower_the_mean(ask):
    tickets = make_tickets(a=["p", "q"], b=["r"])
    for book_refs, expected in [("abcd", "2"), ("abc", "1"), ("", "0")]:
        bookings = [(book_ref,) for book_ref in book_refs]
        assert ask(
            questions.bookings_above_mean, tickets=tickets, bookings=bookings
        ) == [expected]


def test_party_comparison_ignores_order_and_null_ids_but_not_duplicates(ask):
    tickets = make_tickets(
        a=["p", "q", None],
        b=[None, "q", "p"],
        c=["p", "p", "q"],
        d=["p", "q", "q"],
        e=[None] * 3,
        f=[None] * 3,
        small=["x"],
        again=["x"],
    )
    assert ask(questions.repeated_largest_parties, tickets=tickets) == ["2"]


def test_passenger_with_two_contacts_sets_minimum_spend_but_is_excluded(ask):
    tables = {
        "flights": [flight(1)],
        "ticket_flights": [make_leg("1", 1), make_leg("2", 1), make_leg("3", 1, 30)],
    }
    other_ticket = ("3", "z", "B", "BOB", "b")
    two_contacts = [
        ("1", "x", "A", "ANN", "old"),
        ("2", "y", "A", "ANN", "new"),
        other_ticket,
    ]
    no_contact = [("1", "x", "A", "ANN"), ("2", "y", "A", "ANN"), other_ticket]
    assert ask(questions.lowest_spenders, tickets=two_contacts, **tables) == []
    assert ask(questions.lowest_spenders, tickets=no_contact, **tables) == [
        "A|ANN|20.00"
    ]


def test_duplicate_legs_are_counted_separately(ask):
    tables = {
        "tickets": make_tickets(a=["p"]),
        "ticket_flights": [make_leg("a0", 1)] * 2,
    }
    assert ask(questions.max_legs_per_passenger, **tables) == ["2"]
    flights = [flight(1, lands=50.5)]
    assert ask(questions.longest_flyers, flights=flights, **tables) == ["p|101:00:00"]


def test_connectivity_handles_intra_city_flights_and_isolated_cities(ask):
    tables = {
        "airports": make_airports(A="a", A2="a", B="b", C="c"),
        "flights": [
            flight(1, "A-B", status="Cancelled"),
            flight(2, "A-A2"),
            flight(3, "C-?"),
        ],
    }
    assert ask(questions.least_connected_cities, **tables) == ["b"]
    assert ask(questions.unconnected_city_pairs, **tables) == ["a|c", "b|c"]
    assert ask(questions.cities_without_direct_link, "b", **tables) == ["c"]
    assert ask(questions.cities_without_direct_link, "nowhere", **tables) == []


def test_deviations_cancel_out_and_truncate_toward_zero(ask):
    flights = [
        flight(1, actual_arrival=timestamp_at(1, minutes=10)),
        flight(2, actual_arrival=timestamp_at(1, minutes=-11.5)),
        flight(3, actual_departure=timestamp_at(1), actual_arrival=timestamp_at(0)),
        flight(4, actual_arrival=None),
    ]
    assert ask(questions.net_schedule_deviation, flights=flights) == ["-1"]


@pytest.mark.usefixtures("far_time_zone")
def test_day_start_is_inclusive_and_end_is_exclusive(ask):
    flights = [flight(1, "A-B", 0), flight(2, "A-C", 24), flight(3, "A-D", -0.001)]
    airports = make_airports(A="a", B="b", C="c", D="d")
    assert ask(
        questions.destinations_on_day, "a", flights=flights, airports=airports
    ) == ["b"]
    assert ask(questions.quietest_day, flights=flights) == ["2016-09-12"]


def test_revenue_ties_are_broken_by_lowest_numeric_flight_id(ask):
    legs = [make_leg("t", 10), make_leg("t", 9), make_leg("t", 1, None)]
    flights = [flight(1), flight(9), flight(10)]
    assert ask(
        questions.highest_revenue_flight, flights=flights, ticket_flights=legs
    ) == ["9"]


def test_daily_departures_are_averaged_over_the_full_period(ask):
    tables = {
        "flights": [flight(n) for n in range(59)],
        "airports": make_airports(A="a"),
    }
    assert ask(questions.mean_daily_departures, "a", **tables) == ["1"]
    period = dt.date(2016, 9, 12), dt.date(2016, 9, 14)
    assert ask(questions.mean_daily_departures, "a", *period, **tables) == ["29"]
    with pytest.raises(ValueError, match="empty"):
        ask(questions.mean_daily_departures, "a", *reversed(period), **tables)


def test_long_haul_cities_count_null_duration_flights_and_sort_by_name(spark):
    hours = {"A": 4, "B": 3, "C": 5, "D": 4, "E": 9}
    flights = [flight(n, f"{code}-Z", 0, hours[code]) for n, code in enumerate(hours)]
    source = make_source(
        spark,
        flights=[*flights, flight(9, "A-Z", actual_arrival=None)],
        airports=make_airports(**{code: code.lower() for code in hours}),
    )
    assert collect_sorted(measures.long_haul_candidates(spark, source), "city") == [
        ("c",),
        ("d",),
        ("e",),
    ]
    top_cities_df = measures.long_haul_leaders(spark, source, count=2)
    assert [row.city for row in top_cities_df.collect()] == ["c", "e"]


@pytest.mark.usefixtures("far_time_zone")
def test_timestamp_ntz_and_double_inputs_are_cast(spark):
    departure_ntz = F.lit("2016-09-13 00:00:00").cast("timestamp_ntz")
    source = make_source(
        spark,
        flights=[flight(1)],
        tickets=make_tickets(a=["p"]),
        ticket_flights=[make_leg("a0", 1)],
    )
    source["flights"] = source["flights"].withColumn("actual_departure", departure_ntz)
    source["ticket_flights"] = source["ticket_flights"].withColumn(
        "amount", F.lit(0.1) + 0.2
    )
    assert questions.quietest_day(spark, source).first().response == "2016-09-13"
    assert questions.lowest_spenders(spark, source).first().response == "p|0.30"
