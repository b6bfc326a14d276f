import json

import pytest

from martloom.operators import json_schema, nested
from martloom.operators.columns import SchemaError, rename_columns
from martloom.operators.combine import join_many
from martloom.operators.json_columns import DocumentColumns
from martloom.operators.json_schema import infer_paths, infer_shapes
from martloom.operators.profile import find_frequent_values, profile_columns
from martloom.operators.snapshots import diff_snapshots
from tests.building import make_df
from tests.comparing import collect_sorted


def test_flattening_structs_preserves_column_order_and_special_names(spark):
    schema = "first int, s struct<`a.b`: int, In: struct<x: int>>, m map<string, int>"
    df = make_df(spark, schema, [(1, {"a.b": 2, "In": {"x": 3}}), (4, None)])
    assert nested.flatten_structs(df, depth=1).columns == [
        "first",
        "s_a.b",
        "s_In",
        "m",
    ]
    flat_df = nested.flatten_nested(df)
    assert flat_df.columns == ["first", "s_a.b", "s_In_x", "m"]
    assert collect_sorted(flat_df) == [(1, 2, 3, None), (4, None, None, None)]


def test_sibling_arrays_explode_to_cartesian_product_without_dropping_rows(spark):
    schema = "id int, a array<int>, b array<array<int>>"
    df = make_df(
        spark, schema, [(1, [1, 2], [[7, 8], [9]]), (2, [], None), (3, [None], [[]])]
    )
    flat_rows = collect_sorted(nested.flatten_nested(df))
    assert flat_rows[:6] == [(1, a, b) for a in (1, 2) for b in (7, 8, 9)]
    assert flat_rows[6:] == [(2, None, None), (3, None, None)]
    assert nested.flatten_nested(df, keep=["b"]).count() == 4


def test_split_arrays_preserves_elements_and_indexes(spark):
    schema = "id int, s struct<x: int, a: array<int>>, b array<array<int>>"
    df = make_df(spark, schema, [(1, {"x": 5, "a": [3, None]}, [[], [8, 9]]), (2,)])
    tables = dict(nested.split_arrays(df, "t", ["id"]))
    assert tables["t_b_item"].columns == ["id", "b_index", "b_item_index", "b_item"]
    assert {name: collect_sorted(table) for name, table in tables.items()} == {
        "t": [(1, 5), (2, None)],
        "t_s_a": [(1, 0, 3), (1, 1, None)],
        "t_b": [(1, 0), (1, 1)],
        "t_b_item": [(1, 1, 0, 8), (1, 1, 1, 9)],
    }


@pytest.mark.parametrize(
    "schema", ["a struct<b:int>, a_b int", "a array<struct<b:int>>, A_B int"]
)
def test_flattening_rejects_column_name_collisions(spark, schema):
    with pytest.raises(SchemaError, match="a_b"):
        nested.flatten_nested(make_df(spark, schema, []))


def test_optional_fields_handle_mixed_types_nulls_and_missing_paths(spark):
    body = (
        '[{"org": {"mixed": {"l": [1, 2]}, "empty": null}}, {"org": {"mixed": "text"}}]'
    )
    json_df = make_df(spark, "kind string, body string", [("e", body)])
    columns = DocumentColumns.of(infer_shapes(json_df, "kind", "body")["e"])
    result_df = columns.parse(json_df, "body").select(
        columns.length("org.mixed.l"),
        columns.length("org.empty"),
        columns.value("trader.fio"),
    )
    assert tuple(result_df.first()) == (2, None, None)


def test_renaming_is_simultaneous_and_case_sensitive(spark):
    df = make_df(spark, "a int, b int, D int, `Имя` int", [])
    mapping = {"a": "b", "b": "c", "d": "x", "z": "y", "Имя": "imya"}
    assert rename_columns(df, mapping).columns == ["b", "c", "D", "imya"]
    with pytest.raises(SchemaError):
        rename_columns(df, {"a": "B"})


def test_join_many_prefixes_only_shared_columns(spark):
    tables = {
        "x": make_df(
            spark, "k int, seen int, own int", [(1, 10, 0), (1, 11, 0), (2,), (None,)]
        ),
        "y": make_df(spark, "k int, seen int", [(1, 20), (None, 21)]),
    }
    joined_df = join_many(tables, ["k"])
    assert joined_df.columns == ["k", "x_seen", "own", "y_seen"]
    assert collect_sorted(joined_df) == [(1, 10, 0, 20), (1, 11, 0, 20)]


@pytest.fixture
def texts(spark):
    first = {
        "n": 1,
        "wide": 1,
        "mixed": {"below": [1]},
        "none": None,
        "empty": [],
        "a.b": True,
    }
    second = {
        "n": 2**63 - 1,
        "wide": 1.0,
        "mixed": "x",
        "huge": 2**63,
        "deep": [[{"k": 1}], None],
    }
    rows = [
        ("e", json.dumps([first])),
        ("e", json.dumps(second, indent=1)),
        ("none", "[]"),
    ]
    return make_df(
        spark, "kind string, body string", [*rows, ("twice", '{"a":"x","a":{}}')]
    )


def test_infer_paths_merges_types_across_documents(texts):
    paths_df = infer_paths(texts, "kind", "body")
    assert {
        path: data_type for kind, path, data_type in paths_df.collect() if kind == "e"
    } == {
        "n": "bigint",
        "wide": "double",
        "huge": "double",
        "mixed": "string",
        "none": "string",
        "a.b": "boolean",
        "empty": "array",
        "empty[]": "string",
        "deep": "array",
        "deep[]": "array",
        "deep[][]": "struct",
        "deep[][].k": "bigint",
    }


def test_inferred_schemas_use_writable_types(texts):
    schemas = infer_shapes(texts, "kind", "body")
    assert {
        name: schema.data_type().simpleString() for name, schema in schemas.items()
    } == {
        "e": (
            "struct<a.b:boolean,deep:array<array<struct<k:bigint>>>,empty:array<string>,"
            "huge:double,mixed:variant,n:bigint,none:string,wide:double>"
        ),
        "twice": "struct<a:string>",
    }


def test_schema_inference_rejects_too_many_paths(texts, monkeypatch):
    monkeypatch.setattr(json_schema, "MOST_PATHS", 10)
    with pytest.raises(SchemaError, match="paths"):
        infer_shapes(texts, "kind", "body")


def test_snapshot_diff_is_null_safe(spark):
    schema = "k int, b string, a string"
    old_df = make_df(spark, schema, [(1, None, None), (2, "x", None), (3, None, None)])
    new_df = make_df(spark, schema, [(1, None, None), (2, "x ", ""), (4, None, None)])
    changes = collect_sorted(
        diff_snapshots(old_df, new_df, "k"), "k", "change", "changed_columns"
    )
    assert changes == [(2, "update", "a,b"), (3, "delete", None), (4, "insert", None)]


def test_profile_handles_null_columns_and_empty_tables(spark):
    schema = "text string, gap string, n int"
    df = make_df(
        spark, schema, [("  ", None, 1), ("\t", None, 1), ("🛫🛫🛫", None), ("",)]
    )
    assert collect_sorted(profile_columns(df)) == [
        ("gap", 4, 4, 0, 0, None),
        ("n", 4, 2, 1, None, None),
        ("text", 4, 0, 4, 2, 3),
    ]
    assert (
        collect_sorted(profile_columns(make_df(spark, schema, [])), "row_count")
        == [(0,)] * 3
    )


def test_frequent_values_are_exact_at_the_threshold(spark):
    values = [*range(1000, 1971), *[1] * 10, *[2] * 9, *[3] * 10, *[None] * 500]
    df = make_df(spark, "v int", [(value,) for value in values])
    assert collect_sorted(find_frequent_values(df, "v", 0.01)) == [(1, 10), (3, 10)]
    assert (
        collect_sorted(find_frequent_values(make_df(spark, "v int", []), "v", 0.01))
        == []
    )
