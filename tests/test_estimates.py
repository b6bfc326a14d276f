"""Compare approximate aggregates with exact results."""

import bisect

import pytest

from martloom.jobs.legs import publish_passenger_sketches
from martloom.plans import estimates, estimates_sql
from tests.building import timestamp_at, make_tickets, flight, make_leg, make_source
from tests.comparing import collect_sorted, run_sql


def query_exact_rows(sql, data_dir):
    return sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def test_route_passengers_are_within_five_percent(spark, larger_tables):
    approx = collect_sorted(estimates.route_passengers(spark, larger_tables))
    exact = query_exact_rows(estimates_sql.EXACT_ROUTE_PASSENGERS, larger_tables)
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert [row[3] for row in approx] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_rolling_passengers_are_within_five_percent(spark, larger_tables):
    approx = collect_sorted(publish_passenger_sketches(spark, larger_tables))
    exact = query_exact_rows(estimates_sql.EXACT_ROLLING_PASSENGERS, larger_tables)
    for (day, *counts), (exact_day, *exact_counts) in zip(approx, exact, strict=True):
        assert (day, counts) == (
            exact_day,
            pytest.approx(exact_counts, rel=0.05, abs=2),
        )


def test_rolling_window_spans_thirty_calendar_days(spark):
    days = [0, 29, 30]
    source = make_source(
        spark,
        flights=[flight(day, leaves=24 * day) for day in days],
        tickets=make_tickets(a=["", "p", "q", None]),
        ticket_flights=[
            make_leg("a0", 0),
            make_leg("a1", 29),
            make_leg("a2", 30),
            make_leg("a3", 30),
        ],
    )
    dates = [timestamp_at(days=day).date() for day in days]
    actual = collect_sorted(publish_passenger_sketches(spark, source))
    assert actual == [(dates[0], 1, 1), (dates[1], 1, 2), (dates[2], 1, 2)]


def test_fare_quantiles_are_observed_fares_within_rank_tolerance(spark, larger_tables):
    groups = run_sql(estimates_sql.SORTED_FARES, larger_tables).to_pylist()
    actual = {
        row[:2]: row for row in estimates.fare_quantiles(spark, larger_tables).collect()
    }
    assert len(actual) == len(groups)
    for group in groups:
        fares, row = (
            group["fares"],
            actual[group["departure_airport"], group["fare_conditions"]],
        )
        assert row.legs == len(fares)
        for quantile, fare in (0.5, row.p50), (0.9, row.p90), (0.99, row.p99):
            min_rank = bisect.bisect_left(fares, fare) + 1
            max_rank = bisect.bisect_right(fares, fare)
            tolerance = 0.005 * len(fares) + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * len(fares) <= max_rank + tolerance
