"""Flatten nested columns by traversing the schema. No shuffle is required."""

import math
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from martloom.functions.text import column
from martloom.operators.columns import require_unique_names

# A struct field with this name takes its parent's name when flattened.
OWN_VALUE = "__own_value"


def _opened(
    name: str, value: Column, data_type: DataType, depth: float
) -> Iterator[tuple[str, Column, DataType]]:
    if depth > 0 and isinstance(data_type, StructType):
        for field in data_type:
            child_name = name if field.name == OWN_VALUE else f"{name}_{field.name}"
            yield from _opened(child_name, value[field.name], field.dataType, depth - 1)
    else:
        yield name, value, data_type


def flatten_structs(df: DataFrame, depth: float = math.inf) -> DataFrame:
    """Flatten structs up to ``depth`` levels into ``parent_child`` columns, keeping column order.

    Arrays and maps are left intact, so the row count is unchanged. Name collisions raise an error.
    """
    leaves = [
        leaf
        for field in df.schema
        for leaf in _opened(field.name, column(field.name), field.dataType, depth)
    ]
    require_unique_names((name for name, _, _ in leaves), "Flattening")
    return df.select(*(value.alias(name) for name, value, _ in leaves))


def explode_array(df: DataFrame, col_name: str) -> DataFrame:
    """Explode an array column. A null or empty array produces one row with a null value."""
    return df.withColumn(col_name, F.explode_outer(column(col_name)))


def flatten_nested(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Recursively flatten structs and explode arrays without dropping any rows.

    Sibling arrays produce a Cartesian product. To limit the row count, use ``keep`` to list the
    flattened names of arrays that should not be exploded.
    """
    flat_df = flatten_structs(df)
    for field in flat_df.schema:
        if isinstance(field.dataType, ArrayType) and field.name not in keep:
            return flatten_nested(explode_array(flat_df, field.name), keep)
    return flat_df


def split_arrays(
    df: DataFrame, root_name: str, keys: Sequence[str]
) -> Iterator[tuple[str, DataFrame]]:
    """Normalize nested rows into named flat tables: a root table and one child table per array.

    ``keys`` must be unique. A child table has one row per element, keyed by its parent's keys and
    ``<array>_index``. This avoids the Cartesian product of sibling arrays in ``flatten_nested``.
    """

    def build_tables(
        table_name: str, nested_df: DataFrame, table_keys: Sequence[str]
    ) -> Iterator:
        flat_df = flatten_structs(nested_df)
        array_cols = [
            field.name
            for field in flat_df.schema
            if isinstance(field.dataType, ArrayType)
        ]
        yield table_name, flat_df.drop(*array_cols)
        for array_col in array_cols:
            # Add a suffix to avoid a name collision when an array is nested directly in another.
            element_col = (
                f"{array_col}_item" if f"{array_col}_index" in table_keys else array_col
            )
            index_col = f"{element_col}_index"
            elements = F.posexplode(column(array_col)).alias(index_col, element_col)
            child_df = flat_df.select(*map(column, table_keys), elements)
            yield from build_tables(
                f"{root_name}_{element_col}", child_df, [*table_keys, index_col]
            )

    return build_tables(root_name, df, keys)


def flattened_row_count(df: DataFrame) -> Column:
    """Compute how many rows ``flatten_nested`` would produce per input row, without exploding."""
    one = F.lit(1).cast("bigint")

    def array_row_counts(value: Column, data_type: DataType) -> Iterator[Column]:
        for _, leaf, leaf_type in _opened("", value, data_type, math.inf):
            if isinstance(leaf_type, ArrayType):
                yield F.greatest(count_exploded_rows(leaf, leaf_type.elementType), one)

    def count_exploded_rows(array: Column, element_type: DataType) -> Column:
        return F.aggregate(
            array,
            one - 1,
            lambda acc, x: acc
            + math.prod(array_row_counts(x, element_type), start=one),
        )

    row_counts = (
        count
        for field in df.schema
        for count in array_row_counts(column(field.name), field.dataType)
    )
    return math.prod(row_counts, start=one)
