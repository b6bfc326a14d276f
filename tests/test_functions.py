import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from martloom.functions import documents, text, times
from martloom.functions.fingerprint import multiset_fingerprint
from martloom.functions.numbers import clamp, divide_truncating
from tests.building import timestamp_at, make_df


def evaluate(spark, data_type, values, column_fn):
    df = make_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    return [
        row[0] for row in df.orderBy("n").select(column_fn(F.col("value"))).collect()
    ]


def test_format_duration_does_not_wrap_hours(spark):
    actual = evaluate(
        spark, "bigint", [0, 3599, 360_061, 3600 * 10**9, None], times.format_duration
    )
    assert actual == ["00:00:00", "00:59:59", "100:01:01", "1000000000:00:00", None]


@pytest.mark.usefixtures("far_time_zone")
def test_calendar_fields_are_utc(spark):
    timestamps = [
        timestamp_at(microseconds=-1),
        timestamp_at(),
        dt.datetime(1969, 12, 31, 23, tzinfo=dt.UTC),
        None,
    ]
    expected_dates = [
        dt.date(2016, 9, 12),
        dt.date(2016, 9, 13),
        dt.date(1969, 12, 31),
        None,
    ]
    assert evaluate(spark, "timestamp", timestamps, times.utc_day) == expected_dates
    assert evaluate(spark, "timestamp", timestamps, times.utc_hour) == [23, 0, 23, None]
    assert evaluate(spark, "timestamp", timestamps[2:], times.utc_month) == [
        "1969-12",
        None,
    ]


def test_seconds_between_truncates_timestamps_before_subtracting(spark):
    start = times.timestamp_literal(timestamp_at(seconds=0.9))
    end_times = [
        timestamp_at(seconds=1.1),
        timestamp_at(seconds=0.1),
        timestamp_at(seconds=-0.1),
    ]
    actual = evaluate(
        spark, "timestamp", end_times, lambda end: times.seconds_between(start, end)
    )
    assert actual == [1, 0, -1]


def test_division_is_exact_and_truncates_toward_zero(spark):
    actual = evaluate(
        spark, "bigint", [-90, 119, 2**62 + 60], lambda n: divide_truncating(n, 60)
    )
    assert actual == [-1, 1, (2**62 + 60) // 60]


def test_clamp_preserves_null(spark):
    assert evaluate(spark, "int", [-5, 1, 9, None], lambda n: clamp(n, 0, 3)) == [
        0,
        1,
        3,
        None,
    ]


def test_join_fields_skips_nulls_but_keeps_empty_strings(spark):
    actual = evaluate(
        spark, "string", [None, "", "x|y"], lambda v: text.join_fields(F.lit("a"), v)
    )
    assert actual == ["a", "a|", "a|x|y"]


def test_fingerprints_are_equal_only_for_equal_multisets(spark):
    groups = {
        "base": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), (None, None), ("a", None)],
        "null moved": [(None, "a"), ("b", "c")],
        "repeated": [("a", None), ("a", None), ("b", "c")],
        "recombined": [("a", "c"), ("b", None)],
    }
    rows = [(name, *values) for name, members in groups.items() for values in members]
    df = make_df(spark, "name string, x string, y string", rows)
    fingerprints = dict(
        df.groupBy("name").agg(multiset_fingerprint(df.x, df.y)).collect()
    )
    assert fingerprints["base"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == 4


def count_documents(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    elements = parsed if isinstance(parsed, list) else [parsed]
    return (
        len(elements)
        if all(isinstance(element, dict) for element in elements)
        else None
    )


def test_document_validation_matches_strict_json_parser(spark):
    # All of these bodies are synthetic, and most are deliberately malformed.
    bodies = [
        *(
            None,
            "",
            " \n",
            "[]",
            " [ ] ",
            "{}",
            "null",
            "1",
            '"text"',
            "<html>",
            "[null]",
            "[[]]",
        ),
        *(
            '[{"a":1},2]',
            '[""]',
            '["{}"]',
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":1,}',
        ),
        *(
            "{} x",
            "{}{}",
            "{},{}",
            "[{}],[{}]",
            "[{}]]",
            '{"a":1,"a":2}',
            '{"a":"\t"}',
            "\ufeff{}",
        ),
        '[{}],[{"__end_of_text":"0"}]]',
        '{"__end_of_text":{"nested":[1]}}',
    ]
    valid_json = '[{"a": [1, -2.5e3, null], "b": {"c": "q\\"\\u0416"}},\n {"d": true}]'
    rng = random.Random(7)
    for _ in range(3000):
        offset = rng.randrange(len(valid_json))
        inserted = rng.choice(["", *'[]{}",:\\ 0e-'])
        bodies.append(
            valid_json[:offset]
            + inserted
            + valid_json[offset + rng.choice([0, 1, 2, 99]) :]
        )
    parsed_bodies = evaluate(spark, "string", bodies, documents.checked_documents)
    actual = [None if parsed is None else len(parsed) for parsed in parsed_bodies]
    assert dict(zip(bodies, actual, strict=True)) == {
        body: count_documents(body) for body in bodies
    }


def test_field_kinds_distinguishes_quoted_from_unquoted_values(spark):
    non_string_fields = {"n": 12, "t": True, "o": {}, "l": [], "z": None}
    fields = non_string_fields | {"q": "12", "w": "true", "j": '{"a":"'}
    body = json.dumps(fields | {"long": '\\"' * 20_000, "": ""})
    ((json_types,),) = evaluate(spark, "string", [body], documents.field_kinds)
    assert dict(json_types) == {
        **dict.fromkeys(["q", "w", "j", "long", ""], "string"),
        **{"n": "number", "t": "boolean", "o": "object", "l": "array", "z": "null"},
    }
