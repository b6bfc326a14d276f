"""Test rebooking against a sequential reference implementation."""

import datetime as dt
import random
from collections import Counter

import pytest

from martloom.operators import queues
from martloom.plans.rebooking import cancelled_leg_rebooking
from martloom.sources.tables import read_table
from tests.building import flight, make_leg, make_source
from tests.comparing import collect_sorted


def rebook_sequentially(spark, source):
    def read_rows(name):
        return read_table(spark, source, name).toArrow().to_pylist()

    def get_route(row):
        return row["departure_airport"], row["arrival_airport"]

    legs = sorted(
        {(row["ticket_no"], row["flight_id"]) for row in read_rows("ticket_flights")}
    )
    capacity = Counter(row["aircraft_code"] for row in read_rows("seats"))
    sold = Counter(f for _, f in legs)
    flights = sorted(
        read_rows("flights"),
        key=lambda row: (row["scheduled_departure"], row["flight_id"]),
    )
    departures = {row["flight_id"]: row["scheduled_departure"] for row in flights}
    active_flights = [row for row in flights if row["status"] != "Cancelled"]
    free_seats = {
        row["flight_id"]: capacity[row["aircraft_code"]] - sold[row["flight_id"]]
        for row in active_flights
    }
    for cancelled in (row for row in flights if row["status"] == "Cancelled"):
        old_id = cancelled["flight_id"]
        same_route_ids = [
            row["flight_id"]
            for row in active_flights
            if get_route(row) == get_route(cancelled)
        ]
        candidate_ids = [
            n
            for n in same_route_ids
            if dt.timedelta(0)
            <= departures[n] - departures[old_id]
            <= dt.timedelta(hours=72)
        ]
        for ticket in (ticket for ticket, flight_id in legs if flight_id == old_id):
            if (
                new_id := next((n for n in candidate_ids if free_seats[n] > 0), None)
            ) is None:
                yield ticket, old_id, None, None
            else:
                free_seats[new_id] -= 1
                yield ticket, old_id, new_id, int(departures[new_id].timestamp()) - int(
                    departures[old_id].timestamp()
                )


@pytest.mark.usefixtures("as_if_large")
def test_rebooking_on_busy_route_with_ties_and_skewed_cancellations(spark, monkeypatch):
    monkeypatch.setattr(queues, "MOVES_PER_BLOCK", 5)
    rng = random.Random(5)
    flights = [
        flight(
            flight_id,
            rng.choice(["A-B", "A-B", "A-B", "B-A", "A-C"]),
            rng.randrange(60) * 24 + rng.choice([0, 0, 1e-7]),
            status=(
                rng.choice(["Cancelled", "Scheduled", None])
                if flight_id
                else "Cancelled"
            ),
            aircraft_code=rng.choice(["small"] * 20 + ["large", "unknown", None]),
        )
        for flight_id in range(400)
    ]
    legs = [
        make_leg(f"t{rng.randrange(999)}", n % 3 and rng.randrange(410))
        for n in range(2400)
    ]
    seats = [
        (code, str(n))
        for code, capacity in {"small": 6, "large": 140}.items()
        for n in range(capacity)
    ]
    source = make_source(spark, flights=flights, ticket_flights=legs, seats=seats)
    result = collect_sorted(cancelled_leg_rebooking(spark, source))
    assert result == sorted(rebook_sequentially(spark, source))
    assert {None, 0, 72 * 3600} <= {row[3] for row in result}


def test_rebooking_on_sample_tables(spark, sample_tables):
    result = collect_sorted(cancelled_leg_rebooking(spark, sample_tables))
    assert result and result == sorted(rebook_sequentially(spark, sample_tables))
