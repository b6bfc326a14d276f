"""Column renaming and schema validation."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a table's schema is incompatible with the requested operation."""


def require_unique_names(names: Iterable[str], operation: str) -> None:
    """Raise ``SchemaError`` on duplicate names, ignoring case as catalogs and file formats do."""
    names = list(names)
    name_counts = Counter(name.lower() for name in names)
    duplicates = sorted({name for name in names if name_counts[name.lower()] > 1})
    if duplicates:
        raise SchemaError(f"{operation} makes names collide: {', '.join(duplicates)}")


def deduplicate_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Suffix duplicate or reserved names with ``__2``, ``__3`` and so on, ignoring case."""
    seen = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name}__{suffix}" for suffix in count(2)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names


def sanitize_table_names(labels: Iterable[str]) -> dict[str, str]:
    """Map each label to a unique table name, such as ``affiliates/req`` to ``affiliates_req``.

    A checksum is appended where the sanitized name alone would be ambiguous.
    """
    names = {label: re.sub(r"\W", "_", label, flags=re.ASCII) for label in labels}
    name_counts = Counter(name.lower() for name in names.values())
    for label, name in names.items():
        if not (label and label.isascii()) or (
            name_counts[name.lower()] > 1 and label != name.lower()
        ):
            names[label] = (
                f"{name.strip('_') or 'named'}_{zlib.crc32(label.encode()):08x}"
            )
    require_unique_names(names.values(), "Naming")
    return names


def require_columns(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously by exact name, allowing unmapped columns and unused entries."""
    names = [mapping.get(name, name) for name in df.columns]
    require_unique_names(names, "Renaming")
    return df.toDF(*names)
