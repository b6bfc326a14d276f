"""Unions and joins across multiple tables."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from martloom.operators.columns import deduplicate_names
from martloom.operators.skew import HotKeys, skewed_join


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, keeping duplicate rows."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def resolve_joined_names(
    tables: Mapping[str, DataFrame],
    join_keys: Sequence[str],
    reserved: Sequence[str] = (),
) -> dict[str, list[str]]:
    """Return each table's output column names after ``join_many``, in their original order."""
    name_counts = Counter(
        name.lower() for table in tables.values() for name in table.columns
    )
    preferred_names = {
        (prefix, name): name if name_counts[name.lower()] == 1 else f"{prefix}_{name}"
        for prefix in sorted(tables)
        for name in tables[prefix].columns
        if name not in join_keys
    }
    resolved_names = dict(
        zip(
            preferred_names,
            deduplicate_names(preferred_names.values(), [*join_keys, *reserved]),
            strict=True,
        )
    )
    return {
        prefix: [resolved_names.get((prefix, name), name) for name in table.columns]
        for prefix, table in tables.items()
    }


def join_many(
    tables: Mapping[str, DataFrame],
    join_keys: Sequence[str],
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Inner-join named tables on ``join_keys``. Null keys never match and duplicate keys fan out.

    Non-key columns that appear in multiple tables are prefixed with the table name. Names that
    still collide, or are ``reserved``, get a numeric suffix.
    """
    names = resolve_joined_names(tables, join_keys, reserved)
    renamed_tables = [table.toDF(*names[prefix]) for prefix, table in tables.items()]
    hot_keys = HotKeys(renamed_tables[0], *join_keys)
    return reduce(
        lambda left, right: skewed_join(left, right, join_keys, hot=hot_keys),
        renamed_tables,
    )
