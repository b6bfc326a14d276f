"""Strict parsing of JSON documents, given as a single object or an array of objects."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from martloom.functions.text import WHITESPACE

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_SENTINEL_FIELD = "__end_of_text"
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def starts_with_json_object(text: Column) -> Column:
    """Return whether the first non-whitespace character is ``{``."""
    return F.ltrim(text, F.lit(WHITESPACE)).startswith("{")


def _wrap_in_array(text: Column) -> Column:
    return F.when(
        starts_with_json_object(text), F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)


def checked_documents(text: Column, fields: Sequence[str] = ()) -> Column:
    """Parse each document into a struct with ``fields`` as strings. Invalid input returns null.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the text
    is wrapped in an array that ends with a sentinel holding the text's hash. The sentinel is
    parsed as the second element only if the whole text is exactly one JSON value.
    """
    is_single_object = starts_with_json_object(text)
    text_hash = F.xxhash64(text).cast("string")
    envelope_json = F.concat(
        F.lit("["),
        _wrap_in_array(text),
        F.lit(f',[{{"{_SENTINEL_FIELD}":"'),
        text_hash,
        F.lit('"}]]'),
    )
    document_schema = StructType(
        [StructField(name, StringType()) for name in (*fields, _SENTINEL_FIELD)]
    )

    def unwrap_if_valid(envelope: Column) -> Column:
        documents = F.get(envelope, 0)
        sentinel = F.get(F.get(envelope, 1), 0)
        fully_parsed = (F.size(envelope) == 2) & (
            sentinel[_SENTINEL_FIELD] == text_hash
        )
        only_objects = F.forall(documents, lambda element: element.isNotNull())
        return F.when(
            fully_parsed
            & only_objects
            & ((F.size(documents) == 1) | ~is_single_object),
            documents,
        )

    # Pass the parsed value to a lambda so the JSON is parsed once, not once per condition.
    parsed = F.from_json(
        envelope_json, ArrayType(ArrayType(document_schema)), _STRICT_JSON_OPTIONS
    )
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def is_valid_document_json(text: Column) -> Column:
    """Return whether the whole text is a valid JSON object or a possibly empty array of objects."""
    return checked_documents(text).isNotNull()


def parse_documents(text: Column, schema: StructType | str) -> Column:
    """Parse valid JSON into an array of structs. Fields with a mismatched type become null."""
    array_schema = (
        f"array<struct<{schema}>>" if isinstance(schema, str) else ArrayType(schema)
    )
    return F.from_json(text, array_schema, _STRICT_JSON_OPTIONS)


def split_json_documents(text: Column) -> Column:
    """Split valid JSON into an array with one JSON string per document."""
    return F.from_json(_wrap_in_array(text), "array<string>", _STRICT_JSON_OPTIONS)


def _prefix_json_strings(text: Column) -> Column:
    """Prefix every JSON string with "s", since Spark reads "12" and 12 as the same string."""
    return F.regexp_replace(text, _JSON_STRING_PATTERN, '"s$1"')


def _extract_typed_fields(
    text: Column, fields: Sequence[str], convert: Callable[[Column], Column]
) -> Column:
    def convert_fields(document: Column) -> Column:
        return F.struct(*(convert(document[f"s{name}"]).alias(name) for name in fields))

    return F.transform(
        checked_documents(_prefix_json_strings(text), [f"s{name}" for name in fields]),
        convert_fields,
    )


def extract_string_fields(text: Column, fields: Sequence[str]) -> Column:
    """Extract fields like ``checked_documents``, with null for non-string JSON values."""
    return _extract_typed_fields(
        text, fields, lambda v: F.when(v.startswith("s"), F.substr(v, F.lit(2)))
    )


def extract_integer_fields(text: Column, fields: Sequence[str]) -> Column:
    """Extract fields like ``checked_documents``, as bigints. Non-integer JSON values are null."""
    return _extract_typed_fields(text, fields, lambda value: value.try_cast("bigint"))


def field_kinds(text: Column) -> Column:
    """Return the ordered top-level ``(field, kind)`` pairs of each document in valid JSON."""
    documents = F.from_json(
        _prefix_json_strings(_wrap_in_array(text)),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )

    def describe_field(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char.isNull(), "null")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"), json_type.alias("kind")
        )

    return F.transform(
        documents, lambda fields: F.transform(F.map_entries(fields), describe_field)
    )
