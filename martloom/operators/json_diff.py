"""Schemaless diff of the leaf values of two JSON documents, at any depth."""

import json
from collections.abc import Iterator
from decimal import Decimal
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_CHANGE_COLUMNS = ("path", "old_value", "new_value")
_CHANGES_PER_BATCH = 10_000


def _normalize_number(text: str) -> str:
    digits = format(Decimal(text) or Decimal(0), "f")
    return digits.rstrip("0").removesuffix(".") if "." in digits else digits


def _extract_leaves(body: str) -> dict[tuple[str, ...], str]:
    """Return the scalars of the first document in ``body`` as strings, keyed by path."""
    parsed = json.loads(
        body, parse_int=_normalize_number, parse_float=_normalize_number
    )
    leaves = {}
    stack = [((), parsed[0] if isinstance(parsed, list) else parsed)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += (((*path, f".{key}"), child) for key, child in value.items())
        elif isinstance(value, list):
            stack += (
                ((*path, f"[{index}]"), child) for index, child in enumerate(value)
            )
        elif value is not None:
            leaves[path] = value if isinstance(value, str) else json.dumps(value)
    return leaves


def _iter_changes(old_bodies: pa.Array, new_bodies: pa.Array) -> Iterator[tuple]:
    for row_index, bodies in enumerate(zip(old_bodies, new_bodies, strict=True)):
        old_leaves, new_leaves = (_extract_leaves(body.as_py()) for body in bodies)
        for path in sorted(
            {path for path, _ in old_leaves.items() ^ new_leaves.items()}
        ):
            change = "".join(path)[1:], old_leaves.get(path), new_leaves.get(path)
            # JSON can contain escaped unpaired surrogates, which Spark strings can't represent.
            yield row_index, *(
                text and text.encode(errors="replace") for text in change
            )


def _diff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *passthrough_cols, old_bodies, new_bodies = batch.columns
        for changes in batched(
            _iter_changes(old_bodies, new_bodies), _CHANGES_PER_BATCH
        ):
            row_indices, *change_cols = zip(*changes, strict=True)
            columns = [
                values.take(pa.array(row_indices)) for values in passthrough_cols
            ]
            columns += [pa.array(values, pa.string()) for values in change_cols]
            yield pa.record_batch(columns, [*batch.schema.names[:-2], *_CHANGE_COLUMNS])


def diff_json_leaves(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Return a row with ``path``, ``old_value`` and ``new_value`` for each leaf that differs.

    ``old_col`` and ``new_col`` must hold valid JSON bodies with at least one document, and only the
    first document of each is compared. All other columns are passed through.

    Paths have the form ``org.heads[0].fio``. Numbers use plain notation without trailing zeros, and
    nulls and empty containers are treated as missing. Identical bodies are dropped before parsing.
    """
    passthrough_schema = df.drop(old_col, new_col).schema
    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL(", ".join(f"{n} string" for n in _CHANGE_COLUMNS)),
        ]
    )
    changed = df.filter(F.col(old_col) != F.col(new_col)).select(
        *passthrough_schema.names, old_col, new_col
    )
    return changed.mapInArrow(_diff_batches, schema)
