"""The report's 21 questions.

Every answer has the question's number in ``id`` and text in ``response``. Some add the figure
that decided it. Where one row must be picked from a tie, the smallest key wins.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.fingerprint import multiset_fingerprint
from martloom.functions.numbers import divide_truncating
from martloom.functions.text import join_fields
from martloom.functions.times import in_time_range
from martloom.operators.combine import union_all
from martloom.plans import airline
from martloom.plans.report import measures
from martloom.scratch import materialize
from martloom.session import run_concurrently
from martloom.sources.tables import Source, read_table


def _format_answer(
    rows: DataFrame, number: int, response: Column | str, *figures: str
) -> DataFrame:
    text = (F.col(response) if isinstance(response, str) else response).cast("string")
    return rows.select(F.lit(number).alias("id"), text.alias("response"), *figures)


def max_booking_size(spark: SparkSession, source: Source) -> DataFrame:
    """1. The most tickets in one booking."""
    return _format_answer(
        measures.largest_booking_size(spark, source), 1, "booking_size"
    )


def bookings_above_mean(spark: SparkSession, source: Source) -> DataFrame:
    """2. How many bookings have more tickets than the mean booking."""
    return _format_answer(measures.large_bookings(spark, source), 2, F.count("*"))


def repeated_largest_parties(spark: SparkSession, source: Source) -> DataFrame:
    """3. How many passenger lists occur more than once among the largest bookings.

    The largest booking can be of any size, so lists are compared by fingerprint and never built.
    """
    party = multiset_fingerprint(F.col("passenger_id"))
    repeats_by_size = (
        read_table(spark, source, "tickets")
        .groupBy("book_ref")
        .agg(F.count("*").alias("size"), party.alias("party"))
        .groupBy("size", "party")
        .agg(F.count("*").alias("bookings"))
        .groupBy("size")
        .agg(F.count_if(F.col("bookings") > 1).alias("repeated"))
    )
    return _format_answer(
        repeats_by_size, 3, F.coalesce(F.max_by("repeated", "size"), F.lit(0))
    )


def three_person_bookings(
    spark: SparkSession, source: Source, size: int = measures.BOOKING_SIZE
) -> DataFrame:
    """4. The passengers and contacts of all bookings with exactly ``size`` tickets."""
    tickets = measures.tickets_by_booking_size(spark, source, size)
    return _format_answer(tickets, 4, airline.passenger_line())


def _answer_max_legs(
    spark: SparkSession, source: Source, number: int, *group: str
) -> DataFrame:
    totals = measures.ticket_leg_counts(spark, source).groupBy(*group)
    most = totals.agg(F.sum("legs").alias("legs")).agg(F.max("legs").alias("legs"))
    return _format_answer(most.dropna(), number, "legs")


def max_legs_per_booking(spark: SparkSession, source: Source) -> DataFrame:
    """5. The most legs in one booking."""
    return _answer_max_legs(spark, source, 5, "book_ref")


def max_legs_per_booking_passenger(spark: SparkSession, source: Source) -> DataFrame:
    """6. The most legs of one passenger within one booking."""
    return _answer_max_legs(spark, source, 6, "book_ref", "passenger_id")


def max_legs_per_passenger(spark: SparkSession, source: Source) -> DataFrame:
    """7. The most legs of one passenger. All tickets without an id count as one passenger."""
    return _answer_max_legs(spark, source, 7, "passenger_id")


def _find_extreme_passengers(
    totals: DataFrame, measure: str, extreme: Callable[[str], Column]
) -> DataFrame:
    """The identities whose own total equals the extreme among the totals per passenger id.

    A passenger whose total is spread over several names or contacts can therefore set the record
    and still not be listed.
    """
    per_passenger = totals.groupBy("passenger_id").agg(F.sum(measure).alias(measure))
    return totals.filter(F.col(measure) == per_passenger.agg(extreme(measure)).scalar())


def lowest_spenders(spark: SparkSession, source: Source) -> DataFrame:
    """8. The passengers who spent least on flights that were not cancelled."""
    holders = _find_extreme_passengers(
        measures.sum_by_identity(spark, source, "spent"), "spent", F.min
    )
    return _format_answer(holders, 8, join_fields(*measures.IDENTITY_COLUMNS, "spent"))


def longest_flyers(spark: SparkSession, source: Source) -> DataFrame:
    """9. The passengers with the most actual flying time."""
    holders = _find_extreme_passengers(
        measures.flying_times(spark, source), "flown_seconds", F.max
    )
    return _format_answer(
        holders, 9, join_fields(*measures.IDENTITY_COLUMNS, "flying_time")
    )


def multi_airport_cities(spark: SparkSession, source: Source) -> DataFrame:
    """10. The cities with more than one airport."""
    per_city = read_table(spark, source, "airports").groupBy("city")
    several = per_city.agg(F.count("*").alias("airports")).filter(F.col("airports") > 1)
    return _format_answer(several, 10, "city", "airports")


def least_connected_cities(spark: SparkSession, source: Source) -> DataFrame:
    """11. The cities with the fewest directly connected cities, among those that have any."""
    return _format_answer(
        measures.least_linked_cities(spark, source), 11, "city", "neighbours"
    )


def unconnected_city_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """12. The pairs of cities with no direct flight in either direction."""
    pairs = measures.unlinked_city_pairs(spark, source)
    return _format_answer(pairs, 12, join_fields("city1", "city2"), "city1", "city2")


def cities_without_direct_link(
    spark: SparkSession, source: Source, city: str = measures.HOME_CITY
) -> DataFrame:
    """13. The cities with no direct flight to or from ``city``."""
    return _format_answer(measures.cities_unlinked_to(spark, source, city), 13, "city")


def _find_top_model(
    spark: SparkSession, source: Source, flights: DataFrame, measure: str
) -> DataFrame:
    total = F.sum(measure).alias(measure)
    per_code = flights.groupBy("aircraft_code").agg(total)
    models = airline.with_model(per_code, read_table(spark, source, "aircrafts"))
    return models.groupBy("model").agg(total).orderBy(F.desc(measure), "model").limit(1)


def model_most_flights(spark: SparkSession, source: Source) -> DataFrame:
    """14. The aircraft model with the most completed flights."""
    flights = measures.completed_flights(spark, source).withColumn("flights", F.lit(1))
    return _format_answer(
        _find_top_model(spark, source, flights, "flights"), 14, "model", "flights"
    )


def model_most_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """15. The aircraft model with the most legs on completed flights."""
    sales = measures.flight_sales(spark, source)
    flights = measures.completed_flights(spark, source).join(sales, "flight_id")
    return _format_answer(
        _find_top_model(spark, source, flights, "legs"), 15, "model", "legs"
    )


def net_schedule_deviation(spark: SparkSession, source: Source) -> DataFrame:
    """16. The whole minutes by which completed flights together outlasted their schedule."""
    minutes = divide_truncating(F.col("net_seconds"), 60)
    return _format_answer(
        measures.net_deviation(spark, source), 16, minutes, "net_seconds"
    )


def destinations_on_day(
    spark: SparkSession,
    source: Source,
    city: str = measures.DAY_TRIP_CITY,
    day: dt.date = measures.DAY_TRIP_DATE,
) -> DataFrame:
    """17. The cities reached by completed flights that left ``city`` on a UTC day."""
    that_day = in_time_range("actual_departure", day, day + dt.timedelta(days=1))
    completed = measures.completed_flights(spark, source).filter(that_day)
    flights = measures.filter_by_departure_city(spark, source, completed, city)
    reached = airline.with_city(
        flights, read_table(spark, source, "airports"), "arrival"
    )
    counts = reached.groupBy("arrival_city").agg(F.count("*").alias("flights"))
    return _format_answer(counts, 17, "arrival_city", "flights")


def highest_revenue_flight(spark: SparkSession, source: Source) -> DataFrame:
    """18. The completed flight with the largest revenue."""
    return _format_answer(
        measures.best_selling_flight(spark, source), 18, "flight_id", "revenue"
    )


def quietest_day(spark: SparkSession, source: Source) -> DataFrame:
    """19. The UTC day with the fewest departures, among those that have any."""
    quietest = (
        measures.daily_departures(spark, source).orderBy("flights", "day").limit(1)
    )
    return _format_answer(quietest, 19, "day", "flights")


def mean_daily_departures(
    spark: SparkSession,
    source: Source,
    city: str = measures.HOME_CITY,
    start: dt.date = measures.PERIOD_START,
    end: dt.date = measures.PERIOD_END,
) -> DataFrame:
    """20. The whole number of departures per day from ``city`` in a period."""
    rate = measures.city_departure_rate(spark, source, city, start, end)
    return _format_answer(rate, 20, "per_day", "flights")


def long_haul_cities(
    spark: SparkSession,
    source: Source,
    seconds: int = measures.LONG_HAUL_SECONDS,
    count: int = measures.LONG_HAUL_CITIES,
) -> DataFrame:
    """21. Up to ``count`` cities whose departures last longest on average, above ``seconds``."""
    leaders = measures.long_haul_leaders(spark, source, seconds, count)
    return _format_answer(leaders, 21, "city", "mean_seconds")


QUESTIONS = (
    max_booking_size,
    bookings_above_mean,
    repeated_largest_parties,
    three_person_bookings,
    max_legs_per_booking,
    max_legs_per_booking_passenger,
    max_legs_per_passenger,
    lowest_spenders,
    longest_flyers,
    multi_airport_cities,
    least_connected_cities,
    unconnected_city_pairs,
    cities_without_direct_link,
    model_most_flights,
    model_most_passengers,
    net_schedule_deviation,
    destinations_on_day,
    highest_revenue_flight,
    quietest_day,
    mean_daily_departures,
    long_haul_cities,
)

_SHARED_MEASURES = (
    measures.booking_sizes,
    measures.ticket_totals,
    measures.flight_sales,
    measures.city_links,
)
# Spark plans a query anew after each of its stages, which is slow for all questions in one union.
_QUESTIONS_PER_QUERY = 3


def all_answers(spark: SparkSession, source: Source) -> DataFrame:
    """The ``(id, response)`` rows of all 21 questions, in no order.

    The measures that several questions need are computed once. Tickets are thus joined to their
    legs once instead of five times, and the route network is derived once instead of three times.
    """
    tables = {name: read_table(spark, source, name) for name in airline.AIRLINE_TABLES}

    def computed(measure: measures.Plan) -> tuple[str, DataFrame]:
        return measure.__name__, materialize(measure(spark, tables), measure.__name__)

    def answered(questions: Sequence[measures.Plan]) -> DataFrame:
        return union_all(
            question(spark, tables).select("id", "response") for question in questions
        )

    tables.update(run_concurrently(spark, computed, _SHARED_MEASURES))
    tables["ticket_leg_counts"] = tables["ticket_totals"]
    # The one answer that grows with the tickets is not stored, so it is written only once.
    short = batched(
        (q for q in QUESTIONS if q is not three_person_bookings), _QUESTIONS_PER_QUERY
    )
    stored = run_concurrently(
        spark, lambda some: materialize(answered(some), "answers"), short
    )
    return union_all([*stored, answered([three_person_bookings])])
