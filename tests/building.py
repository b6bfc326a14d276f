"""Builders for small test tables. All names, numbers and contact details in tests are synthetic."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martloom.sources.schemas import SCHEMAS

BASE_TIMESTAMP = dt.datetime(2016, 9, 13, tzinfo=dt.UTC)


def timestamp_at(hours: float = 0, **timedelta_kwargs: float) -> dt.datetime:
    """Return a timestamp offset from 2016-09-13 00:00 UTC."""
    return BASE_TIMESTAMP + dt.timedelta(hours=hours, **timedelta_kwargs)


def make_records(columns: list[str], rows: list) -> list[dict]:
    """Build records from dicts or tuples of the leading columns. Omitted columns represent null."""
    return [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=False))
        for row in rows
    ]


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        make_records(spark_schema.names, rows), to_arrow_schema(spark_schema)
    )


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_source(spark: SparkSession, **tables: list) -> dict[str, DataFrame]:
    """Build a source from the given rows. Unspecified tables are empty."""
    return {
        name: make_df(spark, schema, tables.get(name, []))
        for name, schema in SCHEMAS.items()
    }


def make_airports(**city_by_code: str) -> list[dict]:
    return [{"airport_code": code, "city": city} for code, city in city_by_code.items()]


def flight(
    flight_id: int,
    route: str = "A-B",
    leaves: float = 0,
    lands: float | None = None,
    **overrides,
) -> dict:
    """Build a flight that arrived on schedule by default. Times are offsets in hours."""
    origin, destination = route.split("-")
    departure = timestamp_at(leaves)
    arrival = timestamp_at(leaves + 1 if lands is None else lands)
    return {
        "flight_id": flight_id,
        "departure_airport": origin,
        "arrival_airport": destination,
        "scheduled_departure": departure,
        "scheduled_arrival": arrival,
        "actual_departure": departure,
        "actual_arrival": arrival,
        "status": "Arrived",
    } | overrides


def make_leg(
    ticket_no: str,
    flight_id: int,
    amount: int | None = 10,
    fare: str | None = "Economy",
):
    return ticket_no, flight_id, fare, None if amount is None else Decimal(amount)


def make_tickets(**passengers_by_booking: list) -> list[tuple]:
    """Build one ticket per passenger ID in each booking."""
    return [
        (f"{book_ref}{index}", book_ref, passenger_id)
        for book_ref, passenger_ids in passengers_by_booking.items()
        for index, passenger_id in enumerate(passenger_ids)
    ]


def response(
    response_id: int, body, inn: str = "1", endpoint: str = "req", **overrides
) -> dict:
    """Build a response whose fetch time increases with its ID. Non-text bodies are JSON-encoded."""
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "inn": inn,
        "fetched_at": timestamp_at(response_id),
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    } | overrides


def document(inn: str = "1", **fields) -> dict:
    return {"inn": inn, "ogrn": f"o{inn}", "focusHref": f"h{inn}"} | fields
