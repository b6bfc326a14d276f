"""Tests for tables built from JSON with unknown schemas. The inline documents are synthetic."""

import json
import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from martloom.jobs import documents as jobs
from martloom.operators.columns import SchemaError
from martloom.plans import responses
from martloom.plans.responses_sql import LATEST_USABLE, USABLE_RESPONSES
from tests.building import response, make_source
from tests.comparing import collect_sorted, run_sql

MIXED_TYPE_DOCUMENTS = {
    "arrays": [{"k": 1, "p": ["a", "b", "c"]}, {"k": 2, "p": "[1, 2]"}, {"p": None}],
    "objects": [{"k": 1, "o": {"x": [1, 2]}}, {"k": 2, "o": "a"}, {"e": {}, "n": None}],
    "all": [
        {"m": [{"a": [1, 2]}, 3, [[], {"b": {}}, {"a": 4}]]},
        {"m": {"c": [5, 6]}},
        {"m": True},
    ],
    "keyless": [{"e": {}, "l": [{}, {}]}, {"e": 1}],
    "req": [{}],
    "REQ": [{"a": 1}],
    "он": [{"b": 1}],
    "мы": [{"c": 1}],
}


def make_response_source(spark, bodies_by_endpoint):
    rows = [
        (endpoint, body)
        for endpoint, bodies in bodies_by_endpoint.items()
        for body in bodies
    ]
    api_responses = [
        response(n, body, str(n), endpoint) for n, (endpoint, body) in enumerate(rows)
    ]
    return make_source(spark, api_responses=api_responses)


def flat_size(value):
    if isinstance(value, dict):
        return math.prod(map(flat_size, value.values()))
    return sum(map(flat_size, value)) if isinstance(value, list) and value else 1


def iter_field_types(value, path=()):
    """Yield the flattened field name and type of each value."""
    yield "_".join(path), type(value)
    if isinstance(value, list):
        for element in value:
            yield from iter_field_types(element, path)
    elif isinstance(value, dict):
        for key, child in value.items():
            yield from iter_field_types(child, (*path, key))


def iter_array_lengths(value, path):
    """Yield the flattened name and length of each array."""
    if isinstance(value, dict):
        for key, child in value.items():
            yield from iter_array_lengths(child, f"{path}_{key}")
    elif isinstance(value, list):
        yield path, len(value)
        for element in value:
            yield from iter_array_lengths(element, path)


@pytest.fixture(scope="module")
def documents(sample_tables):
    query = f"SELECT endpoint, unnest(documents) AS doc FROM ({LATEST_USABLE})"
    docs_by_endpoint = defaultdict(list)
    for row in run_sql(query, sample_tables).to_pylist():
        docs_by_endpoint[row["endpoint"]].append(json.loads(row["doc"]))
    return docs_by_endpoint


def test_child_tables_have_one_row_per_document_or_element(
    spark, sample_tables, documents
):
    expected = defaultdict(int)
    for endpoint, docs in documents.items():
        for name, length in iter_array_lengths(docs, endpoint):
            expected[name] += length
    summary_df = jobs.publish_child_tables(spark, sample_tables)
    assert collect_sorted(summary_df, "name", "rows") == sorted(expected.items())


def expected_flattened_tables(docs_by_endpoint):
    for endpoint, docs in sorted(docs_by_endpoint.items()):
        field_types = defaultdict(set)
        for name, value_type in iter_field_types(docs):
            field_types[name] |= {value_type} - {list, type(None)}
        leaf_columns = sorted(
            name for name in field_types if field_types[name] != {dict}
        )
        yield endpoint, len(docs), flat_size(docs), ",".join(leaf_columns)


def test_flat_tables_match_source_documents(spark, sample_tables, documents, database):
    expected = list(expected_flattened_tables(documents))
    assert (
        collect_sorted(jobs.publish_flat_tables(spark, sample_tables, database))
        == expected
    )
    assert spark.table(f"{database}.analytics").count() == expected[0][2]


def test_flat_tables_handle_mixed_types_and_edge_case_endpoint_names(spark, database):
    summary_df = jobs.publish_flat_tables(
        spark, make_response_source(spark, MIXED_TYPE_DOCUMENTS), database
    )
    assert collect_sorted(summary_df) == list(
        expected_flattened_tables(MIXED_TYPE_DOCUMENTS)
    )
    assert len(spark.catalog.listTables(database)) == len(MIXED_TYPE_DOCUMENTS)
    object_rows = collect_sorted(spark.table(f"{database}.objects"), "k", "o", "o_x")
    assert object_rows == [
        (None, None, None),
        (1, None, 1),
        (1, None, 2),
        (2, "a", None),
    ]


def test_duplicate_keys_keep_last_value_in_mixed_type_field(spark, database):
    bodies = ['{"o": {"x": 1, "y": 2, "y": 3}}', '{"o": "a"}']
    jobs.publish_flat_tables(
        spark, make_response_source(spark, {"t": bodies}), database
    )
    assert collect_sorted(spark.table(f"{database}.t")) == [
        (None, 1, 3),
        ("a", None, None),
    ]


def test_creates_child_table_for_mixed_array_and_scalar_field(spark, database):
    jobs.publish_child_tables(
        spark, make_response_source(spark, MIXED_TYPE_DOCUMENTS), database
    )
    elements = collect_sorted(
        spark.table(f"{database}.arrays_p"), "response_id", "p_index", "p"
    )
    assert elements == [(0, 0, "a"), (0, 1, "b"), (0, 2, "c"), (1, 0, "[1, 2]")]


def test_flattened_name_collision_raises_before_any_write(spark, database):
    api_responses = [
        response(1, {"a": 1}, endpoint="fine"),
        response(2, {"a": {"b": 1}, "a_b": 2}),
    ]
    with pytest.raises(SchemaError, match="a_b"):
        jobs.publish_flat_tables(
            spark, make_source(spark, api_responses=api_responses), database
        )
    assert not spark.catalog.listTables(database)


def test_schema_evolution_is_independent_of_load_order(spark, database):
    bodies = [
        [{"n": 1, "s": 12, "late": None, "deep": {"a": [1]}, "position": "own"}, {}],
        {"n": 2, "deep": {"b": True}, "new": [{"x": 1}]},
        {"n": 0.5, "s": 1.5, "late": 7},
        {"s": "many"},
    ]
    batches = [
        make_source(spark, api_responses=[response(900 * n, body)] * 2)
        for n, body in enumerate(bodies)
    ]
    results, file_sets = [], []
    for name, order in {"forwards": (0, 1, 2, 3, 0), "backwards": (3, 2, 1, 0)}.items():
        for index in order:
            table_df = jobs.append_documents(
                batches[index]["api_responses"], f"{database}.{name}"
            )
            file_sets.append(set(table_df.inputFiles()))
        results.append((table_df.dtypes, collect_sorted(table_df)))
    assert results[0] == results[1]
    assert file_sets[0] < file_sets[1] and file_sets[3] == file_sets[4]
    assert collect_sorted(
        table_df, "response_id", "position", "n", "s", "late", "deep.b", "position__2"
    ) == [
        (0, 1, 1.0, "12", None, None, "own"),
        (0, 2, None, None, None, None, None),
        (900, 1, 2.0, None, None, True, None),
        (1800, 1, 0.5, "1.5", 7, None, None),
        (2700, 1, None, "many", None, None, None),
    ]


def test_document_changes_reports_only_value_differences(spark):
    bodies = [
        '{"n": 50.0, "t": "\\u0416", "l": [{"x": 1e2}, true], "e": [], "z": -0.0, "s": "7"}',
        '[{"s": 7, "z": 0, "l": [{"x": 100}, "true"], "t": "Ж", "n": 50, "e": null}, {"n": 1}]',
        "[]",
        "cut {",
        '{"n": 0.10, "l": [{"x": {"y": ""}}], "t": "Ж", "z": 0, "s": 7}',
    ]
    api_responses = [
        response(response_id, body) for response_id, body in enumerate(bodies)
    ] * 2
    changes_df = responses.document_changes(
        spark, make_source(spark, api_responses=api_responses)
    )
    assert [row[2:] for row in collect_sorted(changes_df)] == [
        (4, 1, "l[0].x", "100", None),
        (4, 1, "l[0].x.y", None, ""),
        (4, 1, "l[1]", "true", None),
        (4, 1, "n", "50", "0.1"),
    ]


def leaves(value, path=""):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from leaves(child, f"{path}.{key}")
    elif isinstance(value, list):
        for index, child in enumerate(value):
            yield from leaves(child, f"{path}[{index}]")
    elif value is not None:
        yield path[1:], (
            value if isinstance(value, str) else json.dumps(value).removesuffix(".0")
        )


@pytest.mark.usefixtures("as_if_large")
def test_document_changes_with_skewed_company_key(spark, skewed_tables):
    first_docs_sql = f"""SELECT endpoint, inn, response_id, r.documents[1] FROM ({USABLE_RESPONSES}) r
                 WHERE len(r.documents) > 0 ORDER BY endpoint, inn, fetched_at, response_id"""
    snapshots = [
        list(row.values()) for row in run_sql(first_docs_sql, skewed_tables).to_pylist()
    ]
    expected = []
    for before, after in pairwise(snapshots):
        old, new = (
            dict(leaves(json.loads(snapshot[3]))) for snapshot in (before, after)
        )
        changed_paths = [
            path
            for path in old | new
            if before[:2] == after[:2] and old.get(path) != new.get(path)
        ]
        expected += [
            (*after[:3], before[2], path, old.get(path), new.get(path))
            for path in changed_paths
        ]
    assert expected and Counter(
        collect_sorted(responses.document_changes(spark, skewed_tables))
    ) == Counter(expected)
