"""Check Spark's physical plans for the optimizations the queries rely on."""

import re

import pytest

from martloom.plans import airline, companies, journeys, sales
from martloom.plans.report import measures, questions
from martloom.session import session_settings


@pytest.fixture
def explained(spark, tiny_tables, capsys):
    def get_physical_plan(plan, mode="simple"):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plan(spark, tiny_tables).explain(mode=mode)
        return capsys.readouterr().out

    return get_physical_plan


def test_date_range_filter_is_pushed_down(explained):
    physical_plan = explained(questions.destinations_on_day)
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", physical_plan))
    assert "EqualTo(status,Arrived)" in pushed_filters
    assert "GreaterThanOrEqual(actual_departure" in pushed_filters
    assert "LessThan(actual_departure" in pushed_filters


def test_unused_columns_are_pruned(explained):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", explained(questions.max_legs_per_booking)
    )
    assert sorted(schemas) == ["ticket_no:string", "ticket_no:string,book_ref:string"]


@pytest.mark.parametrize(
    "plan", [sales.top_flights_per_city, companies.industry_leaders]
)
def test_window_group_limit_is_applied_before_shuffle(explained, plan):
    assert re.search(r"WindowGroupLimit .* Partial", explained(plan))


def test_top_one_query_avoids_global_sort(explained):
    physical_plan = explained(measures.best_selling_flight)
    assert "TakeOrderedAndProject" in physical_plan
    assert "rangepartitioning" not in physical_plan


def test_leg_deduplication_and_ticket_aggregation_share_one_shuffle(explained):
    physical_plan = explained(
        lambda spark, source: airline.Legs(spark, source).fares_per_ticket()
    )
    assert physical_plan.count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "plan", [journeys.ticket_itineraries, journeys.unserved_city_demand]
)
def test_journeys_shuffle_tickets_as_numbers_and_arrivals_as_durations(explained, plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", explained(plan, "formatted"))
    shuffled_columns = set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
    assert not shuffled_columns & {"ticket_no", "scheduled_arrival"}
    assert shuffled_columns >= {"ticket_digits", "duration"}
