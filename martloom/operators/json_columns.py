"""Parse JSON documents with an inferred schema into columns and look up their fields.

Not every JSON key can be used as a column name: keys may differ only by case (``inn`` and ``INN``),
collide with an existing column, or need a prefix in a join. Fields are therefore always resolved by
their original key, never by guessing the column name.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from martloom.functions.documents import parse_documents
from martloom.functions.text import column
from martloom.operators.columns import deduplicate_names
from martloom.operators.json_schema import Shape
from martloom.operators.nested import OWN_VALUE
from martloom.session import session_settings


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that allows duplicate keys in variant values.

    Write parsed documents inside it, or Spark drops mixed-type fields that contain a duplicate key.
    """
    return session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def _to_storable_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    renamed = zip(deduplicate_names(data_type.names), data_type, strict=True)
    return StructType(
        [
            StructField(name, _to_storable_type(field.dataType))
            for name, field in renamed
        ]
    )


def _cast_to_storable(value: Column, data_type: DataType) -> Column:
    return (
        value
        if _to_storable_type(data_type) == data_type
        else value.cast(_to_storable_type(data_type))
    )


def _cast_variant(variant: Column, shape: Shape) -> Column:
    return _cast_to_storable(variant.try_cast(shape.data_type()), shape.data_type())


def _get_child_fields(value: Column, shape: Shape) -> dict[str, tuple[Column, Shape]]:
    """Map each JSON key of a struct or variant value to its column and shape."""
    if shape.kind == "variant" and shape.fields:
        value = _cast_variant(value, shape.only("struct"))
    named_fields = zip(
        shape.fields.items(), deduplicate_names(shape.fields), strict=True
    )
    return {
        key: (value[name], child_shape) for (key, child_shape), name in named_fields
    }


def _normalize_value(value: Column, shape: Shape) -> Column:
    """Normalize a possibly mixed-type value to plain structs, arrays and scalars."""
    if shape.is_regular():
        return value
    if shape.kind == "array":
        return F.transform(
            value, lambda element: _normalize_value(element, shape.element)
        )
    if "array" in shape.kinds:
        element_shape = shape.element | shape.only(*shape.kinds - {"array"})
        singleton_array = F.when(
            value.isNotNull() & ~F.is_variant_null(value), F.array(value)
        )
        elements = F.coalesce(value.try_cast(ArrayType(VariantType())), singleton_array)
        return F.transform(
            elements,
            lambda element: _normalize_value(
                _cast_variant(element, element_shape), element_shape
            ),
        )
    children = zip(
        deduplicate_names(shape.fields),
        _get_child_fields(value, shape).values(),
        strict=True,
    )
    fields = [_normalize_value(*child).alias(name) for name, child in children]
    if shape.kind == "variant":
        is_scalar = value.try_cast("map<string, variant>").isNull()
        fields.insert(0, F.when(is_scalar, value.cast("string")).alias(OWN_VALUE))
    return F.struct(*fields)


@dataclass(frozen=True)
class DocumentColumns:
    """Maps the top-level ``fields`` of JSON documents to their column ``names``."""

    fields: Mapping[str, Shape]
    names: Sequence[str]

    @classmethod
    def of(
        cls, shape: Shape, *, texts: Sequence[str] = (), taken: Sequence[str] = ()
    ) -> Self:
        """Build the mapping for ``shape``, avoiding the column names in ``taken``.

        Keys in ``texts`` are always included as string columns.
        """
        fields = (
            dict.fromkeys(texts, Shape()) | shape.fields | dict.fromkeys(texts, Shape())
        )
        return cls(fields, deduplicate_names(fields, taken))

    def parse(
        self,
        df: DataFrame,
        json_col: str,
        *passthrough_cols: str,
        index: str | None = None
    ) -> DataFrame:
        """Parse the valid JSON in ``json_col`` into one row per document.

        Document fields follow ``passthrough_cols`` and the optional ``index`` position column.
        """
        schema = StructType(
            [StructField(key, shape.data_type()) for key, shape in self.fields.items()]
        )
        documents = _cast_to_storable(
            parse_documents(F.col(json_col), schema), ArrayType(schema)
        )
        exploded = df.select(
            *passthrough_cols,
            F.posexplode(documents).alias(index or "__index", "__document")
        )
        name_pairs = zip(_to_storable_type(schema).names, self.names, strict=True)
        leading_cols = [*passthrough_cols, index] if index else passthrough_cols
        return exploded.select(
            *leading_cols,
            *(F.col("__document")[field].alias(name) for field, name in name_pairs)
        )

    def _top(self) -> dict[str, tuple[Column, Shape]]:
        named_fields = zip(self.fields.items(), self.names, strict=True)
        return {key: (column(name), shape) for (key, shape), name in named_fields}

    def _find(self, path: str) -> tuple[Column, Shape]:
        children = self._top()
        for key in path.split("."):
            field = children.get(key, (F.lit(None), Shape()))
            children = _get_child_fields(*field)
        return field

    def value(self, path: str, data_type: str = "string") -> Column:
        """Return the scalar at a dotted key path, or null if it is missing or can't be cast."""
        value, shape = self._find(path)
        if (shape.kind, data_type) == ("double", "string"):
            integer_string = value.try_cast("decimal(38, 0)").cast("string")
            return F.coalesce(
                F.when(value == F.rint(value), integer_string), value.cast("string")
            )
        if (shape.kind, data_type) == ("string", "bigint"):
            value = value.try_cast("decimal(38, 18)")
        return (F.lit(None) if shape.kind in ("struct", "array") else value).try_cast(
            data_type
        )

    def length(self, path: str) -> Column:
        """Return the length of the array at a dotted key path, or null if there is no array."""
        value, shape = self._find(path)
        if shape.kind == "variant":
            value = value.try_cast(ArrayType(VariantType()))
        return (
            F.array_size(value) if "array" in shape.kinds else F.lit(None).cast("int")
        )

    def regular(self, df: DataFrame) -> DataFrame:
        """Normalize mixed-type columns so that they can be flattened.

        Non-array values mixed with arrays become single-element arrays. Objects mixed with scalars
        become structs that store the scalar as a string in the ``OWN_VALUE`` field. Objects with
        no keys are dropped.
        """
        top_fields = zip(self.names, self._top().values(), strict=True)
        normalized = {
            name: _normalize_value(*field)
            for name, field in top_fields
            if not field[1].is_regular()
        }
        return df.withColumns(normalized) if normalized else df
