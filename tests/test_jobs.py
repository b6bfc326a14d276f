"""Test the tables that jobs write to the catalog, as well as the rows they return."""

import pytest
from pyspark.sql import functions as F

from martloom.jobs import companies, documents, legs, loads, service
from martloom.operators.columns import SchemaError
from tests.building import (
    make_tickets,
    document,
    flight,
    make_leg,
    response,
    make_source,
)
from tests.comparing import collect_sorted


def test_invalid_legs_are_quarantined_with_first_failure_reason(spark, database):
    rows = [
        *[make_leg("a0", 1, 0, None)] * 2,
        make_leg("a0", 2, -1),
        make_leg("a0", 3),
        make_leg("x", 3),
    ]
    flights = [flight(1), flight(2)]
    source = make_source(
        spark, tickets=make_tickets(a=["p"]), flights=flights, ticket_flights=rows
    )
    legs.validated_load(spark, source, f"{database}.legs")
    assert collect_sorted(spark.table(f"{database}.legs")) == [("a0", 1, None, 0, 2)]
    quarantined = collect_sorted(
        spark.table(f"{database}.legs_quarantine"), "flight_id", "reason"
    )
    assert quarantined == [
        (2, "bad_amount"),
        (3, "unknown_flight"),
        (3, "unknown_ticket"),
    ]


def test_invalid_leg_schema_raises_before_writing(spark, database):
    source = make_source(spark)
    invalid_legs = (
        source["ticket_flights"].withColumn("amount", F.lit(1.5)).drop("flight_id")
    )
    source["ticket_flights"] = invalid_legs
    with pytest.raises(SchemaError, match=r"flight_id .* missing; amount .* double"):
        legs.validated_load(spark, source, f"{database}.legs")
    assert not spark.catalog.listTables(database)


def test_overlapping_batches_do_not_duplicate_bookings(spark, database):
    for batch in "ab", "bc":
        source = make_source(spark, bookings=[(book_ref,) for book_ref in batch])
        saved = loads.append_new_bookings(spark, source, f"{database}.t")
    assert collect_sorted(saved, "book_ref") == [("a",), ("b",), ("c",)]


def test_current_records_keep_all_columns(spark, tiny_tables, database):
    companies.publish_current_records(spark, tiny_tables, f"{database}.t")
    column_count = len(spark.read.parquet(f"{tiny_tables}/companies.parquet").columns)
    assert len(spark.table(f"{database}.t").columns) == column_count + 1


def test_profiles_keep_unknown_fields_and_corrupt_bodies(spark, database):
    # Synthetic response bodies; one is deliberately truncated.
    log = [
        response(
            1, [document("1", novel={"deep": [1]}, org={"heads": [None]})] * 2, "1"
        ),
        response(2, document("2"), "2"),
        response(3, '[{"inn": "2"', "2"),
        response(4, " \n", "3"),
        response(5, [], "4"),
        response(6, "busy", "1", http_status=429),
    ]
    for _ in range(2):
        source = make_source(spark, api_responses=log)
        saved = service.publish_profiles(spark, source, f"{database}.t")
    assert collect_sorted(saved, "inn", "heads", "capital", "corrupt_record") == [
        (None, None, None, '[{"inn": "2"'),
        *[("1", 1, None, None)] * 2,
    ]
    assert collect_sorted(spark.table(f"{database}.t"), "novel.deep") == [
        (None,),
        ([1],),
        ([1],),
    ]


def test_keys_that_differ_only_in_case_are_all_saved(spark, database):
    log = [response(1, document(INN="other", list=[{"A": 1, "a": 2}]))]
    service.publish_profiles(
        spark, make_source(spark, api_responses=log), f"{database}.t"
    )
    saved = collect_sorted(spark.table(f"{database}.t"), "inn", "INN__2", "list")
    assert saved == [("1", "other", [{"A": 1, "a__2": 2}])]


def test_profiles_from_multiple_endpoints_can_be_flattened(spark):
    log = [
        response(1, document(updated="a")),
        response(2, document(updated="b", phones=["x", "y"]), endpoint="more/contacts"),
        response(3, document("2"), "2"),
    ]
    source = make_source(spark, api_responses=log)
    endpoints = ["req", "more/contacts"]
    flattened = service.publish_profiles(spark, source, endpoints=endpoints, flat=True)
    result = collect_sorted(
        flattened, "inn", "req_updated", "more_contacts_updated", "phones"
    )
    assert result == [("1", "a", "b", "x"), ("1", "a", "b", "y")]


@pytest.mark.parametrize(
    "job",
    [
        service.publish_profiles,
        service.publish_joined_profiles,
        documents.publish_flat_tables,
        documents.load_analytics,
    ],
)
def test_empty_response_log_returns_no_rows(spark, job):
    assert collect_sorted(job(spark, make_source(spark))) == []


@pytest.mark.parametrize(
    "endpoints", [["req", "contacts", "buh"], ["buh", "contacts", "req"]]
)
def test_joined_profile_reads_each_field_from_correct_endpoint(spark, endpoints):
    org = {"Name": "other", "name": {"short": "S"}}
    bodies = {
        "req": [document(org=org, phones=None, contacts_phones=1), document(ogrn=None)],
        "contacts": [document(phones=["a", None], updated="c"), document(ogrn=None)],
        "buh": [document(org=1, forms=[]), document(), document("2")],
    }
    log = [
        response(n, body, endpoint=name)
        for n, (name, body) in enumerate(bodies.items())
    ]
    joined = service.publish_joined_profiles(
        spark, make_source(spark, api_responses=log), None, endpoints
    )
    assert [row[3:] for row in collect_sorted(joined)] == [
        ("S", 2, None, "c", None),
        ("S", 2, 0, "c", None),
    ]


def test_document_with_conflicting_schema_does_not_corrupt_others(spark, database):
    bodies = [
        document(
            "1", org={"capital": 2**53 + 1, "heads": [1, 2], "name": {"short": "S"}}
        ),
        document(
            "2", org={"capital": 2.0, "heads": "[1]", "name": "N"}, corrupt_record="own"
        ),
    ]
    source = make_source(spark, api_responses=[response(1, bodies)])
    saved = service.publish_profiles(spark, source, f"{database}.t")
    result = collect_sorted(
        saved, "inn", "capital", "heads", "short_name", "corrupt_record"
    )
    assert result == [("1", 2**53 + 1, 2, "S", None), ("2", 2, None, None, None)]
    assert collect_sorted(spark.table(f"{database}.t"), "corrupt_record__2") == [
        (None,),
        ("own",),
    ]
