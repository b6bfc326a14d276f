"""Test edge cases in the airline and company plans."""

import pytest

from martloom.plans import dossiers, journeys, operations, passengers, responses, sales
from tests.building import (
    make_airports,
    timestamp_at,
    make_tickets,
    document,
    flight,
    make_leg,
    response,
    make_source,
)
from tests.comparing import collect_sorted

# Synthetic ticket numbers, many of which would collide, change or fail in a plain numeric cast.
EDGE_CASE_TICKET_NUMBERS = [
    *("7", "07", "0000000000007", "17", "2", "0", "00", "9" * 18, "9" * 19, "0" * 40),
    *(
        "",
        " 7",
        "7 ",
        "7\n",
        "+7",
        "-7",
        "7.0",
        "7e0",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
        "x7",
        None,
    ),
]


def test_contacts_are_normalized_without_partially_parsing_malformed_json(spark):
    # Synthetic contacts; some are deliberately malformed.
    contacts = {
        '{"phone": "+7 (000) 12", "email": " A@B.example "}': (
            "parsed",
            "700012",
            "a@b.example",
        ),
        '{"Phone": "1", "phone": "n/a", "email": " "}': ("parsed", None, None),
        " \t\n": ("missing", None, None),
        '{"phone": "1"': ("malformed", None, None),
        '{"phone": "1"} and more': ("malformed", None, None),
        '[{"phone": "1"}]': ("malformed", None, None),
    }
    source = make_source(
        spark, tickets=[(text, "b", None, None, text) for text in contacts]
    )
    result = passengers.ticket_contacts(spark, source).collect()
    assert {row[0]: row[1:] for row in result} == contacts


def test_flight_overlap_excludes_adjacent_and_includes_nested_intervals(spark):
    intervals = [(0, 1), (1, 9), (2, 3), (4, 5), (9, 10)]
    source = make_source(
        spark,
        flights=[flight(n, "A-B", *interval) for n, interval in enumerate(intervals)],
        tickets=make_tickets(a=["p", "q", "q"]),
        ticket_flights=[
            *(make_leg("a0", n) for n in range(5)),
            make_leg("a1", 1),
            make_leg("a2", 1),
        ],
    )
    assert collect_sorted(passengers.passenger_overlapping_flights(spark, source)) == [
        ("p", 5, 3, timestamp_at(1))
    ]


def test_connection_boundary_conditions(spark):
    onward_flights = [
        flight(1, "B-C", 1),
        flight(2, "B-C", 1.5),
        flight(3, "B-C", 25, actual_departure=None),
        flight(4, "B-C", 2, status="Cancelled"),
        flight(5, "B-C", 25.001),
        flight(6, "X-C", 2),
    ]
    legs = [make_leg(str(n), flight_id) for n in range(1, 7) for flight_id in (0, n, n)]
    airports = make_airports(A="a", B="b", C="c")
    source = make_source(
        spark,
        flights=[flight(0), *onward_flights],
        ticket_flights=legs,
        airports=airports,
    )
    assert collect_sorted(journeys.missed_connections(spark, source)) == [
        ("B", 4, 1, 1, 1, 1)
    ]
    assert collect_sorted(journeys.unserved_city_demand(spark, source)) == [
        ("a", "c", 4, "B")
    ]


@pytest.mark.usefixtures("as_if_large", "far_time_zone")
@pytest.mark.parametrize("hot_tickets", [[], ["07", "x7", None]])
def test_connections_avoid_ticket_collisions_and_handle_incomplete_flights(
    spark, hot_tickets
):
    flights = [
        flight(1, "A-B", scheduled_departure=None),
        flight(2, "B-C", 25, scheduled_arrival=None),
        flight(2, "B-C", 25, scheduled_arrival=None),
        flight(3, "C-D", 26),
        *(
            flight(flight_id, "X-Y", flight_id, departure_airport=None)
            for flight_id in range(100, 400)
        ),
    ]
    tickets = [*EDGE_CASE_TICKET_NUMBERS, *map(str, range(100, 200))]
    legs = [
        make_leg(ticket, flight_id)
        for ticket in tickets
        for flight_id in (1, 1, 2, 3, None)
    ]
    legs += [
        make_leg(ticket, flight_id)
        for ticket in hot_tickets
        for flight_id in range(100, 400)
    ]
    airports = make_airports(A="a", B="b", C="c", D="d")
    source = make_source(spark, flights=flights, ticket_flights=legs, airports=airports)
    count = len(tickets)
    assert collect_sorted(journeys.missed_connections(spark, source)) == [
        ("B", count, 0, 0, 0, count)
    ]
    assert collect_sorted(journeys.unserved_city_demand(spark, source)) == [
        ("a", "c", count, "B")
    ]
    assert (
        collect_sorted(journeys.unserved_city_demand(spark, make_source(spark))) == []
    )


def test_itinerary_legs_are_ordered_by_schedule(spark):
    flights = [flight(3, "A-B", 0, 9), flight(1, "C-D", 2), flight(2, "D-A", 2)]
    legs = [
        *(make_leg("t", n) for n in (1, 1, 3, 8)),
        make_leg("t", 2, None),
        make_leg("u", 1, None),
    ]
    source = make_source(spark, flights=flights, ticket_flights=legs)
    result = journeys.ticket_itineraries(spark, source)
    assert collect_sorted(result) == [
        ("t", 3, "A-B,C-D,D-A", timestamp_at(0), timestamp_at(3), 1, True, 20),
        ("u", 1, "C-D", timestamp_at(2), timestamp_at(3), 0, False, None),
    ]


def test_itineraries_preserve_ticket_numbers(spark):
    legs = [
        make_leg(ticket, flight_id)
        for ticket in EDGE_CASE_TICKET_NUMBERS
        for flight_id in (1, 2, 2, None)
    ]
    source = make_source(
        spark, flights=[flight(1), flight(2, "B-C", 2)], ticket_flights=legs
    )
    result = collect_sorted(
        journeys.ticket_itineraries(spark, source), "ticket_no", "itinerary"
    )
    assert len(result) == len(EDGE_CASE_TICKET_NUMBERS)
    assert dict(result) == dict.fromkeys(EDGE_CASE_TICKET_NUMBERS, "A-B,B-C")
    assert collect_sorted(journeys.ticket_itineraries(spark, make_source(spark))) == []


@pytest.mark.usefixtures("far_time_zone")
def test_itineraries_handle_incomplete_and_duplicate_flights(spark):
    flights = [
        flight(1, scheduled_departure=None),
        flight(2, scheduled_arrival=None, departure_airport=None),
        flight(3, "A-B", 900, scheduled_arrival=timestamp_at(microseconds=1)),
        *(flight(4, "A-B", 0, 3), flight(4, "B-A", 0, 2), flight(4, "B-A", 0, 2)),
    ]
    legs = [make_leg(str(flight_id), flight_id) for flight_id in (1, 2, 3, 4)]
    source = make_source(spark, flights=flights, ticket_flights=legs)
    assert collect_sorted(journeys.ticket_itineraries(spark, source)) == [
        ("1", 1, "A-B", None, timestamp_at(1), 0, False, 10),
        ("2", 1, "B", timestamp_at(0), None, 0, None, 10),
        ("3", 1, "A-B", timestamp_at(900), timestamp_at(microseconds=1), 0, False, 10),
        ("4", 2, "B-A,A-B", timestamp_at(0), timestamp_at(3), 0, True, 20),
    ]


def test_overselling_is_counted_per_class(spark):
    fares = ["Economy", "Business", "Business", "Comfort", None, None]
    source = make_source(
        spark,
        seats=[
            ("X", "1", "Economy"),
            ("X", "2", "Economy"),
            ("X", "3", "Business"),
            ("X", "4"),
        ],
        flights=[flight(1, aircraft_code="X"), flight(2), flight(3, aircraft_code="X")],
        ticket_flights=[
            *(make_leg(str(n), 1, fare=fare) for n, fare in enumerate(fares)),
            make_leg("t", 2),
        ],
    )
    load_factors = collect_sorted(sales.flight_load_factor(spark, source))
    assert load_factors == [(1, 4, 6, 1.5, 2), (2, 0, 1, None, None), (3, 4, 0, 0.0, 0)]


def test_delay_percentiles_are_not_interpolated(spark):
    delays = [-60, 0, 0, 0, 10, 20, 30, 900, 901, 5000]
    flights = [
        flight(n, actual_arrival=timestamp_at(1, seconds=delay))
        for n, delay in enumerate(delays)
    ]
    source = make_source(
        spark, flights=[*flights, flight(99, "B-A", status="Cancelled")]
    )
    assert collect_sorted(operations.route_punctuality(spark, source)) == [
        ("A", "B", 10, 0, 10, 2, 680.1, 10, 901),
        ("B", "A", 1, 1, 0, 0, None, None, None),
    ]


def test_daily_departures_and_revenue_rollup_are_empty_without_flights(spark):
    source = make_source(spark, airports=make_airports(A="a"))
    assert collect_sorted(operations.city_daily_departures(spark, source)) == []
    assert collect_sorted(sales.route_revenue_rollup(spark, source)) == []


def test_reverting_to_earlier_status_starts_new_version(spark):
    statuses = [None, None, "open", "closed", "open", "open"]
    log = [
        response(n, [document(org={"status": {"text": s}})])
        for n, s in enumerate(statuses)
    ]
    source = make_source(
        spark, api_responses=[*log, log[2], response(7, []), response(8, "cut {")]
    )
    assert collect_sorted(dossiers.status_history(spark, source).drop("inn")) == [
        (1, None, timestamp_at(0), timestamp_at(2), 2),
        (2, "open", timestamp_at(2), timestamp_at(3), 1),
        (3, "closed", timestamp_at(3), timestamp_at(4), 1),
        (4, "open", timestamp_at(4), None, 2),
    ]


def test_statements_keep_last_line_value_even_if_null(spark):
    def make_form(year, *lines):
        entries = [line and {"code": line[0], "value": line[1]} for line in lines]
        return {"year": year, "lines": entries}

    null_year_form = make_form(None, (2110, 9))
    first = document(
        forms=[make_form(2020, (2110, 1), (2120, 2), (2400, 3)), None, null_year_form]
    )
    second = document(
        forms=[
            make_form(2020, (2110, 4), None, (2110, 5), (2120, None)),
            {"year": 2021},
        ]
    )
    source = make_source(
        spark, api_responses=[response(1, [first, second], endpoint="buh")]
    )
    assert collect_sorted(dossiers.statements(spark, source).drop("inn", "ogrn")) == [
        (2020, 5, None, 3, None),
        (2021, None, None, None, None),
    ]


def test_field_drift_uses_last_value_of_duplicate_key(spark):
    log = [
        response(1, '{"a": 1, "a": "1", "b": {"c": 1, "c": 2}}'),
        response(2, "[{}]"),
    ]
    drift = responses.field_drift(spark, make_source(spark, api_responses=log * 2))
    result = collect_sorted(drift, "field", "kind", "documents", "share")
    assert result == [("a", "string", 1, 0.5), ("b", "object", 1, 0.5)]
