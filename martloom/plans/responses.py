"""Read the company-data API response log and parse its JSON documents.

A response is *usable* if its status is 200 and its entire body is a JSON object or a possibly
empty array of objects. Those objects are its *documents*. Companies are fetched repeatedly,
so most plans need only the latest usable response for each endpoint and requested ``inn``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martloom.functions.documents import (
    checked_documents,
    field_kinds,
    is_valid_document_json,
    parse_documents,
)
from martloom.operators import nested
from martloom.operators.json_diff import diff_json_leaves
from martloom.operators.json_schema import infer_paths
from martloom.operators.ordered import OrderedGroups, previous_row
from martloom.operators.ranking import latest_per_key
from martloom.operators.sizes import repartition_if_small
from martloom.operators.skew import lookup_join
from martloom.scratch import materialize
from martloom.sources.tables import Source, read_table

ENDPOINTS = ("req", "contacts", "buh", "analytics", "egrDetails")
DOCUMENT_KEYS = ("inn", "ogrn", "focusHref")
FETCH_ORDER = ("fetched_at", "response_id")

# Documented schema of the "req" endpoint: registration data for an organisation or sole trader.
_REGISTRATION_SCHEMA = """
    focusHref: string, inn: string, ogrn: string,
    org: struct<
        address: struct<city: string, regionCode: string, street: string>,
        branches: array<struct<city: string, phones: array<string>>>,
        capital: bigint,
        heads: array<struct<fio: string, position: string>>,
        kpp: string,
        name: struct<`full`: string, short: string>,
        registered: string,
        status: struct<dissolved: boolean, text: string>
    >,
    trader: struct<fio: string, registered: string>
"""
_SCORES_SCHEMA = """
    inn: string, ogrn: string,
    scores: struct<risk: double, courts: struct<cases: bigint, lost: bigint>>
"""
_PHONES_SCHEMA = "inn: string, ogrn: string, updated: string, phones: array<string>"


def is_successful() -> Column:
    """Check whether a response has HTTP status 200, regardless of its body."""
    return F.col("http_status") == 200


def is_usable() -> Column:
    """Check whether a response is successful and contains valid documents or an empty array."""
    return is_successful() & is_valid_document_json(F.col("body"))


def parse_first_document(schema: str) -> Column:
    """Parse a usable response's first document into columns, producing no row if it has none."""
    return F.inline(F.slice(parse_documents(F.col("body"), schema), 1, 1))


def read_responses(
    spark: SparkSession, source: Source, endpoints: Sequence[str] | None = None
) -> DataFrame:
    """Read the response log, optionally filtered to ``endpoints``."""
    responses = read_table(spark, source, "api_responses")
    return (
        responses
        if endpoints is None
        else responses.filter(F.col("endpoint").isin(*endpoints))
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched response for each endpoint and requested ``inn``."""
    return latest_per_key(responses, ["endpoint", "inn"], FETCH_ORDER)


def read_latest_usable(
    spark: SparkSession, source: Source, endpoints: Sequence[str] | None = None
) -> DataFrame:
    """Read the latest usable response for each endpoint and requested ``inn``."""
    return get_latest_responses(
        read_responses(spark, source, endpoints).filter(is_usable()).drop("http_status")
    )


def read_successful_responses(
    spark: SparkSession, source: Source, endpoints: Sequence[str] | None = None
) -> DataFrame:
    """Read successful responses, repartitioning small inputs so that parsing uses all cores."""
    successful = (
        read_responses(spark, source, endpoints)
        .filter(is_successful())
        .drop("http_status")
    )
    return repartition_if_small(successful, "endpoint", "inn")


def with_document_count(responses: DataFrame) -> DataFrame:
    """Add a ``documents`` column with each body's document count, or null if it is invalid."""
    # The generator blocks predicate pushdown, so filtering on the count doesn't reparse the body.
    document_count = F.array_size(checked_documents(F.col("body")))
    return responses.withColumn("documents", F.explode(F.array(document_count)))


def materialize_latest_bodies(
    spark: SparkSession, source: Source, endpoints: Sequence[str] | None = None
) -> DataFrame:
    """Materialize the latest usable response bodies and their ``documents`` counts for reuse."""
    responses = with_document_count(read_successful_responses(spark, source, endpoints))
    latest = get_latest_responses(responses.dropna(subset="documents"))
    return materialize(
        latest.select("endpoint", "response_id", "body", "documents"), "bodies"
    )


def explode_documents(responses: DataFrame, schema: StructType | str) -> DataFrame:
    """Explode usable responses into one row per document, with a column per top-level field."""
    return responses.select(F.inline(parse_documents(F.col("body"), schema)))


def inferred_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each endpoint's schema as paths and types from all of its usable responses."""
    responses = with_document_count(read_successful_responses(spark, source)).filter(
        F.col("documents") > 0
    )
    return infer_paths(responses, "endpoint", "body")


def expanded_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each company's latest scores by one level, leaving ``courts`` as a struct."""
    scores = explode_documents(
        read_latest_usable(spark, source, ["analytics"]), _SCORES_SCHEMA
    )
    return nested.flatten_structs(scores, depth=1)


def company_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the phones in each company's latest contacts, emitting a null if there are none."""
    contacts = explode_documents(
        read_latest_usable(spark, source, ["contacts"]), _PHONES_SCHEMA
    )
    return nested.explode_array(contacts, "phones")


def wide_registrations(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per latest registration, flattening structs without exploding arrays."""
    return nested.flatten_structs(
        explode_documents(
            read_latest_usable(spark, source, ["req"]), _REGISTRATION_SCHEMA
        )
    )


def flat_registrations(spark: SparkSession, source: Source) -> DataFrame:
    """Fully flatten the latest registrations to one row per company head and branch phone."""
    return nested.flatten_nested(
        explode_documents(
            read_latest_usable(spark, source, ["req"]), _REGISTRATION_SCHEMA
        )
    )


def field_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report schema drift: when and how often each endpoint's top-level fields had each type.

    Bodies are reduced to layouts (field names and value types) before the shuffle, and only the
    few distinct layouts are exploded into fields.
    """
    layouts = materialize(
        repartition_if_small(read_responses(spark, source), "response_id")
        .filter(is_usable())
        .select("endpoint", *FETCH_ORDER, field_kinds(F.col("body")).alias("layouts"))
        .distinct()
        .select("endpoint", "fetched_at", F.explode("layouts").alias("layout"))
        .groupBy("endpoint", "layout")
        .agg(
            F.count("*").alias("documents"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        ),
        "layouts",
    )
    reversed_layout = F.reverse("layout")
    last_entry_per_field = F.filter(
        reversed_layout,
        lambda entry, i: F.array_position(reversed_layout["field"], entry["field"])
        == i + 1,
    )
    field_stats = (
        layouts.select("*", F.inline(last_entry_per_field))
        .groupBy("endpoint", "field", "kind")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    endpoint_totals = layouts.groupBy("endpoint").agg(F.sum("documents").alias("total"))
    share = (F.col("documents") / F.col("total")).alias("share")
    return lookup_join(field_stats, endpoint_totals, "endpoint").select(
        "endpoint", "field", "kind", "documents", share, "first_seen", "last_seen"
    )


def document_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the leaf values that changed between consecutive documents per endpoint and company."""
    responses = with_document_count(read_successful_responses(spark, source)).filter(
        F.col("documents") > 0
    )
    ordered_groups = OrderedGroups.of(
        responses.distinct(), ["endpoint", "inn"], FETCH_ORDER
    )
    with_previous = ordered_groups.scan(
        previous=previous_row("response_id", "body")
    ).rows()
    body_pairs = with_previous.select(
        "endpoint",
        "inn",
        "response_id",
        F.col("previous.response_id").alias("previous_id"),
        F.col("previous.body").alias("previous_body"),
        "body",
    )
    return diff_json_leaves(body_pairs, "previous_body", "body")
