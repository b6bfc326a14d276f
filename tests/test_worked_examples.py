"""Tests for ties, nulls and boundary conditions with hand-calculated expected results."""

import datetime as dt
from decimal import Decimal

import pytest

from martloom.jobs import companies as company_jobs
from martloom.jobs import legs, service
from martloom.plans import companies, dossiers, operations, passengers, quality, sales
from martloom.plans.report import measures, questions
from tests.building import (
    make_airports,
    timestamp_at,
    make_tickets,
    document,
    flight,
    make_df,
    make_leg,
    response,
    make_source,
)
from tests.comparing import collect_sorted

OCTOBER_OFFSET_HOURS = 18 * 24
FINANCIAL_COLUMNS = [f"revenue_{year}" for year in range(2015, 2022)] + [
    f"taxes_{y}" for y in range(2017, 2022)
]
COMPANIES_SCHEMA = (
    "inn string, update_date timestamp, guid string, company_name string, head_name string, "
    "status_type string, employee_count int, phone string, okato_region_code string, "
    "main_okved_code string, "
    + ", ".join(f"{name} decimal(18, 2)" for name in FINANCIAL_COLUMNS)
)


def company(inn, updated=0, **values):
    amounts = {
        name: Decimal(values[name]) for name in FINANCIAL_COLUMNS if name in values
    }
    return (
        {"inn": inn, "update_date": None if updated is None else timestamp_at(updated)}
        | values
        | amounts
    )


def make_source_with_companies(spark, rows, api_responses=()):
    return make_source(spark, api_responses=api_responses) | {
        "companies": make_df(spark, COMPANIES_SCHEMA, rows)
    }


@pytest.fixture(scope="module")
def airline(spark):
    """Build airline source tables that cover edge cases.

    Two aircraft codes map to the model Big. Flight 2 arrives before it departs, and flight 3 is
    scheduled at the start of October.
    """
    big_1, big_2, small = ({"aircraft_code": code} for code in ("b1", "b2", "s"))
    coordinates = [
        {"latitude": 0.0, "longitude": 0.0},
        {},
        {"latitude": 0.0, "longitude": 90.0},
        {},
    ]
    airports = make_airports(A="a", A2="a", B="b", Z="z")
    return make_source(
        spark,
        airports=[
            airport | coords
            for airport, coords in zip(airports, coordinates, strict=True)
        ],
        aircrafts=[("b1", "Big"), ("b2", "Big"), ("s", "Small")],
        flights=[
            flight(1, "A-B", 0, 2, **big_1),
            flight(2, "A2-B", 23.5, actual_arrival=timestamp_at(23), **small),
            flight(3, "A-B", OCTOBER_OFFSET_HOURS, actual_departure=None, **big_2),
            flight(4, "A-X", 144, **small),
            flight(5, "B-A", 48, status="Cancelled"),
            flight(6, "B-A", 48, status=None, **big_1),
        ],
        bookings=[
            ("k", timestamp_at(microseconds=-1), Decimal(65)),
            ("l", timestamp_at(OCTOBER_OFFSET_HOURS), Decimal("57.01")),
            ("m", None, None),
            ("free", timestamp_at(), Decimal(0)),
        ],
        tickets=make_tickets(k=["p", "q"], l=["p", None], m=["r"], lost=["q"]),
        ticket_flights=[
            *[make_leg("k0", 1, 30)] * 2,
            make_leg("k1", 1, None, None),
            make_leg("k1", 2, 30),
            make_leg("k1", 5, 5),
            make_leg("l0", 3, 30),
            make_leg("l0", 4, 20),
            make_leg("l0", 6, 7),
            make_leg("m0", 99, 1),
            make_leg("stray", 4, 10),
        ],
    )


def test_booking_curve(spark, airline):
    assert collect_sorted(sales.booking_curve(spark, airline)) == [
        (None, 1, 1, 0, 1, 1.0),
        ("Economy", -16, 1, 7, 6, 1.0),
        ("Economy", -12, 1, 20, 5, 5 / 6),
        ("Economy", 0, 1, 30, 4, 4 / 6),
        ("Economy", 1, 2, 60, 3, 3 / 6),
        ("Economy", 3, 1, 5, 1, 1 / 6),
    ]


def test_route_revenue_rollup(spark, airline):
    assert collect_sorted(sales.route_revenue_rollup(spark, airline)) == [
        (0, None, None, None, 3, 4, 90),
        (1, "a", None, None, 3, 4, 90),
        (2, "a", "b", None, 3, 4, 90),
        (3, "a", "b", "2016-09", 2, 3, 60),
        (3, "a", "b", "2016-10", 1, 1, 30),
    ]
    assert collect_sorted(sales.route_revenue_rollup(spark, make_source(spark))) == []


def test_fleet_monthly_usage(spark, airline):
    assert collect_sorted(sales.fleet_monthly_usage(spark, airline)) == [
        ("Big", "2016-09", 1, 2, 7200, 1 / 3),
        ("Big", "2016-10", 1, 1, 0, 1.0),
        ("Small", "2016-09", 2, 3, 3600, 2 / 3),
    ]


def test_top_flights_breaks_revenue_ties_by_flight_id(spark, airline):
    actual = collect_sorted(sales.top_flights_per_city(spark, airline))
    assert actual == [("a", 1, 1, 2, 30), ("a", 2, 2, 1, 30), ("a", 3, 3, 1, 30)]


def test_route_yield_over_a_quarter_of_the_equator(spark, airline):
    distance_km = pytest.approx(10_007.5, abs=1)
    yield_per_km = pytest.approx(20 / 10_007.5, rel=1e-3)
    assert collect_sorted(sales.route_yield(spark, airline)) == [
        ("A", "B", 3, 60, distance_km, yield_per_km),
        ("A", "X", 2, 30, None, None),
        ("A2", "B", 1, 30, None, None),
    ]


def test_booking_cohorts(spark, airline):
    actual = collect_sorted(sales.booking_cohorts(spark, airline))
    assert actual == [("2016-09", "2016-09", 2, 1.0), ("2016-09", "2016-10", 1, 0.5)]


def test_weekly_rolling_mean_is_null_until_seventh_day(spark, airline):
    counts_by_city = {"a": [2, 0, 0, 0, 0, 0, 1], "b": [0] * 7, "z": [0] * 7}
    assert collect_sorted(operations.city_daily_departures(spark, airline)) == [
        (
            city,
            dt.date(2016, 9, 13 + day),
            count,
            sum(daily_counts) / 7 if day == 6 else None,
        )
        for city, daily_counts in counts_by_city.items()
        for day, count in enumerate(daily_counts)
    ]


def test_passenger_totals(spark, airline):
    assert collect_sorted(passengers.passenger_totals(spark, airline)) == [
        ("p", 2, 2, 4, 80, 10_800, "03:00:00"),
        ("q", 2, 2, 3, 30, 7200, "02:00:00"),
        ("r", 1, 1, 1, 0, 0, "00:00:00"),
    ]


def test_unmatched_join_key_nulls_only_dependent_columns(spark, airline):
    facts_df = legs.publish_fact_mart(spark, airline)
    assert facts_df.count() == 9
    assert collect_sorted(
        facts_df.filter("flight_id IN (2, 99) OR ticket_no = 'stray'").drop(
            "fare_conditions"
        )
    ) == [
        (
            "k1",
            2,
            30,
            "k",
            "q",
            "Arrived",
            "a",
            "b",
            "Small",
            -1800,
            dt.date(2016, 9, 13),
        ),
        ("m0", 99, 1, "m", "r", None, None, None, None, None, None),
        (
            "stray",
            4,
            10,
            None,
            None,
            "Arrived",
            "a",
            None,
            "Small",
            3600,
            dt.date(2016, 9, 19),
        ),
    ]


def test_integrity_audit(spark, airline):
    assert collect_sorted(quality.integrity_audit(spark, airline)) == [
        ("booking_without_ticket", 4, 1),
        ("flight_arrived_without_times", 6, 1),
        ("flight_negative_duration", 6, 1),
        ("flight_unknown_aircraft", 6, 1),
        ("flight_unknown_airport", 6, 1),
        ("leg_repeated", 10, 1),
        ("leg_unknown_flight", 10, 1),
        ("leg_unknown_ticket", 10, 1),
        ("ticket_unknown_booking", 6, 1),
        ("ticket_without_leg", 6, 2),
    ]


def test_booking_total_mismatches_detects_one_kopeck_difference(spark, airline):
    actual = collect_sorted(quality.booking_total_mismatches(spark, airline))
    assert actual == [
        ("l", Decimal("57.01"), 3, 57, Decimal("0.01")),
        ("m", None, 1, 1, None),
    ]


def test_model_ties_are_broken_alphabetically(spark, airline):
    assert collect_sorted(questions.model_most_flights(spark, airline)) == [
        (14, "Big", 2)
    ]
    assert collect_sorted(questions.model_most_passengers(spark, airline)) == [
        (15, "Big", 4)
    ]
    tied_source = airline | {"ticket_flights": airline["ticket_flights"].distinct()}
    assert collect_sorted(questions.model_most_passengers(spark, tied_source)) == [
        (15, "Big", 3)
    ]


def test_mean_booking_size_is_not_truncated(spark, airline):
    assert collect_sorted(measures.mean_booking_size(spark, airline)) == [(1.5, 1)]


def test_ticket_contacts_ignores_non_string_values(spark):
    # Synthetic contact data.
    contact_payloads = [
        '{"phone":{"a1":23},"email":true}',
        '{"phone":1.5e3}',
        '{"phone":"+1 2","email":"true"}',
    ]
    tickets = [
        (str(i), "b", None, None, payload) for i, payload in enumerate(contact_payloads)
    ]
    actual = collect_sorted(
        passengers.ticket_contacts(spark, make_source(spark, tickets=tickets))
    )
    assert [row[1:] for row in actual] == [
        *[("parsed", None, None)] * 2,
        ("parsed", "12", "true"),
    ]


def test_responses_are_classified_by_first_matching_rule(spark):
    # Synthetic response bodies, some intentionally malformed.
    bodies = [
        " \n",
        "[{}] x",
        "[{}, null]",
        " [ ] ",
        [document(), document(ogrn=None)],
        document(),
    ]
    responses = [response(i, body) for i, body in enumerate(bodies)]
    responses += [
        response(6, None, http_status=None),
        *[response(7, document(), http_status=503)] * 2,
    ]
    actual = collect_sorted(
        service.quarantine_responses(spark, make_source(spark, api_responses=responses))
    )
    assert [row[3:] for row in actual] == [
        ("blank", None),
        *[("malformed", None)] * 2,
        ("not_found", 0),
        ("missing_key", 2),
        ("ok", 1),
        ("no_answer", None),
        ("http_error", None),
    ]


def test_growth_requires_positive_prior_year_revenue(spark):
    rows = [
        company("1", None, revenue_2017=9),
        company(" 1", revenue_2015=4, revenue_2016=1, taxes_2017=-1),
        company("1 ", revenue_2016=2, revenue_2018=0, revenue_2019=5),
        company(" ", revenue_2015=1),
    ]
    assert collect_sorted(
        companies.yearly_financials(spark, make_source_with_companies(spark, rows))
    ) == [
        ("1", 2015, 4, None, None),
        ("1", 2016, 2, None, 0.5),
        ("1", 2017, None, -1, None),
        ("1", 2018, 0, None, None),
        ("1", 2019, 5, None, None),
    ]


def test_industry_share_denominator_includes_companies_outside_top_five(spark):
    revenues = {"1": 10, "10": 10, "2": 10, "3": 10, "4": 10, "5": 50, "6": 0}
    group_keys = {"okato_region_code": "r", "main_okved_code": "i"}
    rows = [
        company(inn, revenue_2021=revenue, **group_keys)
        for inn, revenue in revenues.items()
    ]
    rows += [
        company("6", -1, revenue_2021=99, **group_keys),
        company("7", revenue_2021=99),
    ]
    leaders_df = companies.industry_leaders(
        spark, make_source_with_companies(spark, rows)
    )
    expected = [
        (1, "5", 0.5),
        (2, "1", 0.1),
        (3, "10", 0.1),
        (4, "2", 0.1),
        (5, "3", 0.1),
    ]
    assert collect_sorted(leaders_df, "place", "inn", "share") == expected


def test_reconciles_register_and_service_statuses(spark):
    statuses = [
        ("1", "a"),
        ("1", "b"),
        ("1", None),
        ("2", "b "),
        ("3", None),
        ("4", "b"),
    ]
    rows = [company(inn, status_type=status) for inn, status in statuses]
    responses = [
        response(n, document(org={"status": {"text": "b"}}), str(n))
        for n in range(1, 6)
    ]
    source = make_source_with_companies(
        spark,
        [*rows, company("1", None, status_type="z")],
        [*responses, response(9, [], "4")],
    )
    match_statuses = [
        row[-1] for row in collect_sorted(dossiers.register_vs_service(spark, source))
    ]
    assert match_statuses == [
        "same",
        "different",
        "unknown",
        "only_register",
        "only_service",
    ]


def test_holdings_require_majority_ownership(spark):
    ownership = {
        "a": ("top", 50.5),
        "b": ("a", 100),
        "c": ("a", 50),
        "d": ("e", 60),
        "e": ("d", 60),
    }
    responses = [
        response(i, {"founders": [{"inn": owner, "share": share}]}, inn, "egrDetails")
        for i, (inn, (owner, share)) in enumerate(ownership.items())
    ]
    rows = [company("b", revenue_2021=7), company("c", revenue_2021=1), company("a")]
    assert collect_sorted(
        dossiers.holdings(spark, make_source_with_companies(spark, rows, responses))
    ) == [("top", 2, 2, 1, 7)]


def test_company_mart_falls_back_to_register_for_missing_service_fields(spark):
    register_fields = {
        "company_name": "Reg",
        "employee_count": 3,
        "revenue_2021": 8,
        "phone": "(2) 0, x,1",
    }
    rows = [
        company(inn, status_type=status, **register_fields)
        for inn in "12"
        for status in "ab"
    ]

    def make_financial_statements(*revenues):
        lines = [{"code": 2110, "value": revenue} for revenue in revenues]
        return {"forms": [{"year": 2021, "lines": lines}, None, {"year": 2021}]}

    bodies = [
        ("1", "req", {"org": {"status": {"text": "open"}}, "trader": {"fio": "Fio"}}),
        ("1", "analytics", {"staff": 40}),
        ("1", "buh", make_financial_statements(5, 2**63 - 1)),
        ("1", "contacts", {"phones": ["+1", None, "3"]}),
        ("2", "req", []),
        ("2", "analytics", {"staff": "40"}),
        ("2", "buh", make_financial_statements(5, None)),
        ("3", "req", {}),
        ("4", "contacts", {"phones": ["5"]}),
    ]
    responses = [
        response(i, body, inn, endpoint)
        for i, (inn, endpoint, body) in enumerate(bodies)
    ]
    assert collect_sorted(
        company_jobs.publish_company_mart(
            spark, make_source_with_companies(spark, rows, responses)
        )
    ) == [
        ("1", True, True, "Fio", "open", 40, 2**63 - 1, "1,20,3"),
        ("2", True, False, "Reg", "b", 3, 8, "1,20"),
        ("3", False, True, None, None, None, None, None),
    ]
