"""Streaming tests that stop each query after every input batch and replay its last micro-batch on restart."""

import re
import shutil
from dataclasses import replace
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from martloom.operators.columns import SchemaError
from martloom.scratch import unique_name
from martloom.session import session_settings
from martloom.sinks import partitions
from martloom.sources.schemas import SCHEMAS
from martloom.streaming import airline, calls, companies, matching
from martloom.streaming.inbox import read_table_stream
from martloom.streaming.outputs import Output
from tests.building import (
    make_airports,
    make_arrow_table,
    timestamp_at,
    make_tickets,
    document,
    flight,
    make_leg,
    response,
    make_source,
)
from tests.comparing import collect_sorted


class StreamHarness:
    def __init__(self, spark, base_dir, database):
        self.spark, self.folder = spark, base_dir
        self.output = Output(
            f"{database}.t", str(base_dir / "first"), state_partitions=2, buckets=4
        )

    def stream(self, table):
        (self.folder / table).mkdir(exist_ok=True)
        return read_table_stream(self.spark, str(self.folder / table), table)

    def deliver(self, table, rows):
        (self.folder / table).mkdir(exist_ok=True)
        file = self.folder / table / unique_name("delivery")
        pyarrow.parquet.write_table(make_arrow_table(SCHEMAS[table], rows), file)

    def run(self, start_query):
        """Run a streaming query to completion and return its output table.

        The next run uses a copy of the checkpoint without the last commit, forcing a replay.
        """
        start_query(self.output).awaitTermination()
        checkpoint = Path(self.output.checkpoint)
        replay_checkpoint = self.folder / unique_name("checkpoint")
        last_batch_id = max(
            int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
        )

        def ignore_last_commit(directory, _):
            return (
                [str(last_batch_id), f".{last_batch_id}.crc"]
                if directory.endswith("commits")
                else []
            )

        shutil.copytree(checkpoint, replay_checkpoint, ignore=ignore_last_commit)
        self.output = replace(self.output, checkpoint=str(replay_checkpoint))
        self.spark.catalog.refreshTable(self.output.table)
        return self.spark.table(self.output.table).drop("bucket_of_4")


@pytest.fixture
def rig(spark, tmp_path, database, far_time_zone):
    return StreamHarness(spark, tmp_path, database)


def test_late_flight_records_are_added_to_existing_partitions(rig):
    for rows in [flight(1), flight(2, leaves=900)], [
        flight(3),
        flight(4, actual_departure=None),
    ]:
        rig.deliver("flights_v", rows)
        result_df = rig.run(partial(airline.land_flights, rig.stream("flights_v")))
    dates = collect_sorted(result_df, "flight_id", "date_actual_departure")
    assert dates == [
        (1, timestamp_at().date()),
        (2, timestamp_at(900).date()),
        (3, timestamp_at().date()),
        (4, None),
    ]
    assert all("/date_actual_departure=" in file for file in result_df.inputFiles())


def test_daily_departures_include_late_data(spark, rig):
    airports_df = make_source(spark, airports=make_airports(A="a"))["airports"]
    batches = (
        [
            flight(1, actual_departure=timestamp_at(0.25)),
            flight(2, leaves=901, actual_departure=timestamp_at(900)),
        ],
        [
            flight(3, actual_departure=timestamp_at(seconds=901)),
            flight(4, status=None),
            flight(5, "X-A"),
        ],
    )
    for rows in batches:
        rig.deliver("flights", rows)
        result_df = rig.run(
            partial(airline.track_daily_departures, rig.stream("flights"), airports_df)
        )
    assert collect_sorted(result_df) == [
        ("a", timestamp_at().date(), 2, 1, 901),
        ("a", timestamp_at(900).date(), 1, 0, -3600),
    ]


def test_flight_revenue_deduplicates_legs_across_batches(spark, rig):
    flights_df = make_source(spark, flights=[flight(1)])["flights"]
    for rows in (
        [make_leg("a", 1), make_leg("a", 1)],
        [make_leg("b", 1), make_leg("a", 2, None)],
        [make_leg("a", 1)],
    ):
        rig.deliver("ticket_flights", rows)
        legs_df = rig.stream("ticket_flights")
        result_df = rig.run(partial(airline.track_flight_revenue, legs_df, flights_df))
    assert collect_sorted(result_df) == [(1, "Arrived", 2, 20), (2, None, 1, 0)]
    assert spark.catalog.getTable(rig.output.table).tableType == "MANAGED"


@pytest.mark.usefixtures("as_if_large")
def test_skewed_ticket_key_is_automatically_distributed_across_tasks(spark, rig):
    rig.deliver("tickets", make_tickets(a=["p"]))
    start_query = partial(
        airline.match_ticket_legs, rig.stream("tickets"), rig.stream("ticket_flights")
    )
    start_query(rig.output).awaitTermination()
    rig.deliver(
        "ticket_flights", [make_leg("a0", flight_id) for flight_id in range(4000)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows_per_file_df = rig.run(start_query).groupBy(F.input_file_name()).count()
    row_counts = [row["count"] for row in rows_per_file_df.collect()]
    assert sum(row_counts) == 4000 and max(row_counts) < 4000 / 3


def test_legs_and_tickets_join_regardless_of_arrival_order(rig):
    start_query = partial(
        airline.match_ticket_legs, rig.stream("tickets"), rig.stream("ticket_flights")
    )
    rig.deliver("tickets", make_tickets(a=["p"], idle=["q"]))
    rig.deliver(
        "ticket_flights",
        [make_leg("b0", 1, None), make_leg("never", 1), make_leg("a0", 3)],
    )
    rig.run(start_query)
    rig.deliver("tickets", make_tickets(b=[None]))
    rig.deliver("ticket_flights", [make_leg("a0", 2), make_leg("b0", 1, None)])
    rig.run(start_query)
    matched = collect_sorted(
        rig.run(start_query),
        "ticket_no",
        "flight_id",
        "book_ref",
        "passenger_id",
        "amount",
    )
    assert matched == [
        ("a0", 2, "a", "p", 10),
        ("a0", 3, "a", "p", 10),
        ("b0", 1, "b", None, None),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_join_handles_null_keys_duplicate_tickets_and_empty_batches(
    spark, rig, broadcast_limit
):
    batches = (
        (
            [(None, "x", "p"), ("bare",), ()],
            [make_leg(None, 1), make_leg("bare", None), make_leg("a0", 1), ()],
        ),
        (make_tickets(a=["p"]), []),
        ([], []),
        ([*make_tickets(a=["q"]), ("bare",)], [make_leg("a0", 1), make_leg("a0", 2)]),
    )
    start_query = partial(
        airline.match_ticket_legs, rig.stream("tickets"), rig.stream("ticket_flights")
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        for tickets, legs in batches:
            rig.deliver("tickets", tickets)
            rig.deliver("ticket_flights", legs)
            result_df = rig.run(start_query)
    assert collect_sorted(
        result_df, "ticket_no", "flight_id", "book_ref", "passenger_id"
    ) == [
        *(
            ("a0", flight_id, "a", passenger)
            for flight_id in (1, 2)
            for passenger in "pq"
        ),
        ("bare", None, None, None),
    ]
    early_legs_df = spark.table(f"{rig.output.table}__early")
    assert collect_sorted(early_legs_df, "ticket_no", "flight_id") == [
        (None, None),
        (None, 1),
        ("a0", 1),
    ]


@pytest.fixture
def explained_matching(spark, rig, monkeypatch, capsys):
    def wrap_with_explain(write_fn):
        def explain_and_write(df, name):
            df.explain()
            return write_fn(df, name)

        return explain_and_write

    def capture_incremental_batch_plans():
        tickets_df = rig.stream("tickets")
        legs_df = rig.stream("ticket_flights")
        rig.deliver("tickets", make_tickets(a=["p"]))
        airline.match_ticket_legs(tickets_df, legs_df, rig.output).awaitTermination()
        for name in "materialize", "overwrite_partitions":
            monkeypatch.setattr(
                matching, name, wrap_with_explain(getattr(matching, name))
            )
        rig.deliver("ticket_flights", [make_leg("a0", 1), make_leg("b0", 1)])
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            airline.match_ticket_legs(
                tickets_df, legs_df, rig.output
            ).awaitTermination()
        return capsys.readouterr().out

    return capture_incremental_batch_plans


@pytest.mark.usefixtures("as_if_large")
def test_new_legs_are_scanned_once_with_filter_pushdown(explained_matching):
    scans = re.findall(r"FileScan parquet \[.*", explained_matching())
    leg_scans = [scan for scan in scans if "fact:struct" in scan]
    assert len(leg_scans) == 1
    assert "EqualTo(__side,fact)" in leg_scans[0]


def test_small_leg_batch_prefilters_tickets_with_broadcast_semi_join(
    explained_matching,
):
    assert re.search(r"BroadcastHashJoin .* LeftSemi", explained_matching())


def test_each_booking_is_in_four_sliding_windows(rig):
    first_batch = [("a", timestamp_at(6), Decimal(5)), ("undated", None, Decimal(7))]
    for rows in first_batch, [("late", timestamp_at(5.99), None)]:
        rig.deliver("bookings", rows)
        result_df = rig.run(
            partial(airline.track_booking_windows, rig.stream("bookings"))
        )
    expected = {-18: (1, 0), -12: (2, 5), -6: (2, 5), 0: (2, 5), 6: (1, 5)}
    assert collect_sorted(result_df) == [
        (timestamp_at(hour), timestamp_at(hour + 24), *metrics)
        for hour, metrics in expected.items()
    ]


def test_only_newer_valid_response_replaces_profile(rig):
    named_doc = document(org={"name": {"short": "Old"}})
    batches = (
        [response(5, [named_doc, named_doc]), response(6, named_doc, "2")],
        [response(4, document("9")), response(7, "cut {"), response(8, [], "2")],
    )
    for rows in batches:
        rig.deliver("api_responses", rows)
        result_df = rig.run(
            partial(companies.track_profiles, rig.stream("api_responses"))
        )
    assert collect_sorted(result_df) == [
        ("1", 5, timestamp_at(5), 2, "o1", "Old", None),
        ("2", 8, timestamp_at(8), 0, None, None, None),
    ]


def test_rejects_existing_table_with_mismatched_schema(spark, rig):
    spark.range(3).write.saveAsTable(rig.output.table)
    with pytest.raises(SchemaError, match="exists"):
        companies.track_profiles(rig.stream("api_responses"), rig.output)
    assert spark.table(rig.output.table).count() == 3


def test_upsert_rewrites_one_bucket_and_recovers_from_failed_overwrite(
    spark, rig, monkeypatch
):
    def drop_bucket_and_fail(df, table):
        partitions.drop_partitions(df.select("bucket_of_4").distinct(), table)
        raise OSError("stopped")

    rig.deliver("api_responses", [response(n, document(), str(n)) for n in range(40)])
    companies.track_profiles(rig.stream("api_responses"), rig.output).awaitTermination()
    original_files = set(spark.table(rig.output.table).inputFiles())
    rig.deliver("api_responses", [response(99, document(), "0")])
    start_query = partial(companies.track_profiles, rig.stream("api_responses"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(partitions, "overwrite_partitions", drop_bucket_and_fail)
        rig.run(start_query)
    result_df = rig.run(start_query)
    assert collect_sorted(result_df, "response_id") == [
        (n,) for n in (*range(1, 40), 99)
    ]
    assert len(original_files - set(result_df.inputFiles())) == 1


def test_failures_recover_within_a_week_and_expired_successes_are_evicted(spark, rig):
    def make_call(response_id, hours, status, inn="1", **offsets):
        return response(
            response_id,
            None,
            inn,
            fetched_at=timestamp_at(hours, **offsets),
            http_status=status,
        )

    batches = (
        [
            make_call(1, 168, 200),
            make_call(2, 0, None),
            make_call(3, 0, 503, microseconds=-1),
            make_call(4, 168, 429),
        ],
        [
            make_call(2, 0, None),
            make_call(5, 100, 503),
            make_call(6, 100, 503, "2"),
            make_call(7, 130, 503),
        ],
        [make_call(8, 120, 200), make_call(9, 2000, 200), make_call(10, 2001, 503)],
    )
    for rows in batches:
        rig.deliver("api_responses", rows)
        rig.run(partial(calls.track_recoveries, rig.stream("api_responses")))
    result_df = rig.run(partial(calls.track_recoveries, rig.stream("api_responses")))
    expected = {
        2: timestamp_at(120),
        3: timestamp_at(120),
        4: None,
        5: timestamp_at(120),
        6: None,
        7: timestamp_at(168),
        10: None,
    }
    assert collect_sorted(result_df, "response_id", "recovered_at") == list(
        expected.items()
    )
    success_state_df = spark.table(f"{rig.output.table}__successes")
    assert set(collect_sorted(success_state_df, "fetched_at")) == {
        (timestamp_at(2000),)
    }


def test_one_week_recovery_window_is_inclusive(rig):
    failures = [
        response(n, None, fetched_at=timestamp_at(microseconds=-n), http_status=503)
        for n in (0, 1)
    ]
    rig.deliver("api_responses", [*failures, response(168, None)])
    result_df = rig.run(partial(calls.track_recoveries, rig.stream("api_responses")))
    assert collect_sorted(result_df, "response_id", "recovered_at") == [
        (0, timestamp_at(168)),
        (1, None),
    ]
