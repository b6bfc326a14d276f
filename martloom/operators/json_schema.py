"""Infer nested schemas from all JSON documents in a column, for many groups at once.

The JVM parses the JSON strings and groups them by schema. Python traverses only one representative
of each schema, and Spark merges the inferred types by path.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from martloom.operators.columns import SchemaError
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A path is a list of segments: ".<key>" for an object field, or this marker for an array element.
_ARRAY_SEGMENT = "[]"
_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "variant": VariantType(),
}
_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    bool: "boolean",
    float: "double",
    str: "string",
}
# Type name for an integer that fits in a bigint but may lose precision as a double.
_LARGE_INT = "wide"
_LARGE_NUMBER_PATTERN = r"[:,\[]\s*+-?\d{16}"

# More distinct paths than this means keys are being used as data and cannot each become a column.
MOST_PATHS = 100_000

PathSegments = tuple[str, ...]


@dataclass(frozen=True)
class Shape:
    """A schema tree node: the types observed at a path (``kinds``) and its children (``below``)."""

    kinds: frozenset[str] = frozenset()
    below: Mapping[str, "Shape"] = field(default_factory=dict)

    @classmethod
    def of_paths(cls, paths: Iterable[tuple[PathSegments, Iterable[str]]]) -> Self:
        """Build a schema tree from ``(path, type names)`` pairs."""
        root_types, child_paths = set(), defaultdict(list)
        for steps, type_names in paths:
            if steps:
                child_paths[steps[0]].append((steps[1:], type_names))
            else:
                root_types.update(type_names)
        return cls(
            frozenset(root_types),
            {step: cls.of_paths(child_paths[step]) for step in sorted(child_paths)},
        )

    def paths(
        self, steps: PathSegments = ()
    ) -> Iterator[tuple[PathSegments, list[str]]]:
        """Yield every path in this subtree with its observed types."""
        yield steps, sorted(self.kinds)
        for step, child in self.below.items():
            yield from child.paths((*steps, step))

    @classmethod
    def from_json(cls, text: str) -> Self:
        return cls.of_paths(json.loads(text))

    def to_json(self) -> str:
        return json.dumps(list(self.paths()))

    def __or__(self, other: Self) -> Self:
        return self.of_paths([*self.paths(), *other.paths()])

    @property
    def fields(self) -> dict[str, Self]:
        return {
            step[1:]: child
            for step, child in self.below.items()
            if step != _ARRAY_SEGMENT
        }

    @property
    def element(self) -> Self:
        return self.below[_ARRAY_SEGMENT]

    def only(self, *type_names: str) -> Self:
        """Return a copy restricted to the given types, which must not include arrays."""
        return type(self)(
            frozenset(type_names),
            {f".{key}": child for key, child in self.fields.items()},
        )

    @property
    def kind(self) -> str:
        """The common type that represents all observed values without loss."""
        type_names = {"bigint" if name == _LARGE_INT else name for name in self.kinds}
        if len(type_names) == 1:
            return type_names.pop()
        if type_names & {"struct", "array"}:
            return "variant"
        return "double" if self.kinds == {"bigint", "double"} else "string"

    def data_type(self) -> DataType:
        """Return the Spark type. Empty structs become strings because files cannot store them."""
        if self.kind == "array":
            return ArrayType(self.element.data_type())
        if self.kind == "struct" and self.fields:
            return StructType(
                [
                    StructField(key, child.data_type())
                    for key, child in self.fields.items()
                ]
            )
        return _SCALAR_TYPES.get(self.kind, StringType())

    def is_regular(self) -> bool:
        """Return whether all objects in this subtree map to structs and all arrays to arrays."""
        irregular = self.kind == "variant" or (
            self.kind == "struct" and not self.fields
        )
        return not irregular and all(
            child.is_regular() for child in self.below.values()
        )

    def leaves(self) -> list[PathSegments]:
        """Return the key paths of leaf fields, ignoring array nesting.

        A field is a leaf if it ever holds a scalar or never holds an object.
        """
        types_by_path = defaultdict(set)
        for steps, type_names in self.paths():
            types_by_path[
                tuple(step[1:] for step in steps if step != _ARRAY_SEGMENT)
            ].update(type_names)
        return [
            path
            for path, type_names in types_by_path.items()
            if type_names - {"array"} != {"struct"}
        ]


def _infer_value_type(value: object) -> str | None:
    if type(value) is not int:
        return _TYPE_NAMES.get(type(value))
    if abs(value) <= 2**53:
        return "bigint"
    return _LARGE_INT if -(2**63) <= value < 2**63 else "double"


def _walk(
    value: object, steps: PathSegments
) -> Iterator[tuple[PathSegments, str | None]]:
    yield steps, _infer_value_type(value)
    if isinstance(value, dict):
        for key, child in value.items():
            # JSON allows escaped unpaired surrogates, which Spark strings cannot represent.
            yield from _walk(
                child, (*steps, "." + key.encode(errors="replace").decode())
            )
    elif isinstance(value, list):
        for element in value or [None]:
            yield from _walk(element, (*steps, _ARRAY_SEGMENT))


def _extract_path_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each batch of ``(group, text)`` rows to its distinct ``(group, steps, kind)`` rows."""
    schema = pa.schema(
        {"group": pa.string(), "steps": pa.list_(pa.string()), "kind": pa.string()}
    )
    for batch in batches:
        seen = set()
        for row in batch.to_pylist():
            parsed = json.loads(row["text"])
            for document in parsed if isinstance(parsed, list) else [parsed]:
                seen.update(
                    (row["group"], steps, type_name)
                    for steps, type_name in _walk(document, ())
                )
        rows = [dict(zip(schema.names, record, strict=True)) for record in seen]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _aggregate_types_by_path(texts: DataFrame, group: str, text: str) -> DataFrame:
    """Aggregate types into ``kinds`` per group and path, including paths under mixed types."""
    variant_schema = F.schema_of_variant(F.try_parse_json(text))
    # The variant schema omits the contents of mixed arrays and the magnitude of numbers, and is
    # null for documents with duplicate keys. Group those documents by their raw text instead.
    concrete_schemas = F.filter(
        F.array(variant_schema), lambda schema: ~schema.contains("VARIANT")
    )
    dedup_key = F.coalesce(
        F.when(~F.col(text).rlike(_LARGE_NUMBER_PATTERN), F.get(concrete_schemas, 0)),
        F.col(text),
    )
    samples_df = texts.groupBy(F.col(group).alias("group"), dedup_key).agg(
        F.min(text).alias("text")
    )
    return (
        samples_df.select("group", "text")
        .mapInArrow(
            _extract_path_types, "`group` string, steps array<string>, kind string"
        )
        .groupBy("group", "steps")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _ancestor_paths(steps: Column) -> Column:
    return F.transform(steps, lambda _, index: F.slice(steps, 1, index))


def infer_paths(texts: DataFrame, group: str, text: str) -> DataFrame:
    """Return one row per group and ``path`` (e.g. ``org.heads[].fio``) with its ``data_type``.

    Mixed integers and floats widen to double. Other mixed types and all-null paths become strings
    with no descendant paths. Every input string must contain valid JSON documents.
    """
    is_numeric = (
        F.size(F.array_except("kinds", F.lit(["bigint", _LARGE_INT, "double"]))) == 0
    )
    data_type = (
        F.when(F.size("kinds") == 0, "string")
        .when(
            is_numeric,
            F.when(F.array_contains("kinds", "double"), "double").otherwise("bigint"),
        )
        .when(F.size("kinds") == 1, F.get("kinds", 0))
        .otherwise("string")
    )
    typed_df = _aggregate_types_by_path(texts, group, text).withColumn(
        "data_type", data_type
    )
    steps = F.col("steps")
    string_paths_df = typed_df.filter(F.col("data_type") == "string").select(
        "group", steps.alias("above")
    )
    excluded_df = typed_df.select(
        "group", steps, F.explode(_ancestor_paths(steps)).alias("above")
    ).join(string_paths_df, ["group", "above"], "left_semi")
    path = F.substr(F.array_join(steps, ""), F.lit(2))
    return (
        typed_df.join(excluded_df, ["group", "steps"], "left_anti")
        .filter(F.size(steps) > 0)
        .select(F.col("group").alias(group), path.alias("path"), "data_type")
    )


def infer_shapes(texts: DataFrame, group: str, text: str) -> dict[str, Shape]:
    """Infer a schema tree for each group that has at least one document.

    Raises ``SchemaError`` if there are more than ``MOST_PATHS`` paths in total.
    """
    paths = (
        _aggregate_types_by_path(texts, group, text)
        .orderBy("group")
        .limit(MOST_PATHS + 1)
        .collect()
    )
    if len(paths) > MOST_PATHS:
        raise SchemaError(f"The documents have more than {MOST_PATHS} different paths")
    return dict(
        Shape.of_paths(
            ((name, *steps), type_names) for name, steps, type_names in paths
        ).below
    )
