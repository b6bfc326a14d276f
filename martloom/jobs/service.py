"""Jobs that call the company data API and load its responses into warehouse tables."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martloom.functions.documents import checked_documents
from martloom.functions.text import is_blank
from martloom.operators import nested
from martloom.operators.columns import sanitize_table_names
from martloom.operators.combine import join_many, resolve_joined_names
from martloom.operators.json_columns import DocumentColumns, allow_duplicate_keys
from martloom.operators.json_schema import Shape, infer_shapes
from martloom.plans import responses
from martloom.plans.dossiers import build_all_requests, pending_requests
from martloom.plans.responses import DOCUMENT_KEYS
from martloom.scratch import materialize, scratch_table, unique_name
from martloom.sinks.tables import (
    append_to_table,
    get_or_create_table,
    replace_table,
    replace_tables,
)
from martloom.sources.http import HttpServiceConfig, fetch
from martloom.sources.schemas import SCHEMAS
from martloom.sources.tables import Source, read_table

CORRUPT_RECORD = "corrupt_record"


def fetch_pending(
    spark: SparkSession,
    source: Source,
    service: HttpServiceConfig,
    log_table: str,
    endpoints: Sequence[str] = responses.ENDPOINTS,
    tasks: int | None = None,
) -> DataFrame:
    """Call the API for each registered company that has no usable response in ``log_table``.

    Every call is appended to the log, including failures, so reruns fetch only what is missing.
    """
    log_df = get_or_create_table(
        spark, log_table, StructType.fromDDL(SCHEMAS["api_responses"])
    )
    tables = {
        "companies": read_table(spark, source, "companies"),
        "api_responses": log_df,
    }
    requests_df = pending_requests(spark, tables, endpoints).select("endpoint", "inn")
    first_id = (log_df.agg(F.max("response_id")).first()[0] or 0) + 1
    responses_df = fetch(requests_df, service, tasks=tasks)
    with_ids_df = responses_df.withColumn(
        "response_id", F.monotonically_increasing_id() + first_id
    )
    return append_to_table(with_ids_df.select(*log_df.columns), log_table)


def quarantine_responses(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Deduplicate responses, then write valid ones to ``target`` and the rest to ``quarantine``.

    Returns the ``verdict`` and ``documents`` count of every response in either table.
    """
    target = target or scratch_table(spark, "responses")
    body, keys = F.col("body"), F.col("keys")
    has_missing_key = F.greatest(
        *(F.exists(keys[name], F.isnull) for name in DOCUMENT_KEYS)
    )
    verdict = (
        F.when(F.isnull("http_status"), "no_answer")
        .when(~responses.is_successful(), "http_error")
        .when(is_blank(body), "blank")
        .when(keys.isNull(), "malformed")
        .when(F.size(keys) == 0, "not_found")
        .when(has_missing_key, "missing_key")
        .otherwise("ok")
    )
    classified_df = materialize(
        responses.read_responses(spark, source)
        .distinct()
        .withColumn(
            "keys",
            F.when(responses.is_successful(), checked_documents(body, DOCUMENT_KEYS)),
        )
        .withColumns({"verdict": verdict, "documents": F.array_size(keys)})
        .drop("keys"),
        "judged_responses",
    )
    is_valid = F.col("verdict") == "ok"
    quarantine = quarantine or f"{target}_quarantine"
    outputs = {
        target: classified_df.filter(is_valid),
        quarantine: classified_df.filter(~is_valid),
    }
    valid_df, invalid_df = replace_tables(spark, outputs)
    return valid_df.union(invalid_df).select(
        "response_id", "endpoint", "inn", "verdict", "documents"
    )


class _ProfileBuilder:
    """Parses each endpoint's documents with an inferred schema and joins them on the shared keys."""

    def __init__(self, bodies_df: DataFrame, endpoints: Sequence[str]):
        valid_df = bodies_df.filter(F.col("documents") > 0)
        shapes = infer_shapes(valid_df, "endpoint", "body")
        prefixes = sanitize_table_names(endpoints)
        endpoint_columns = {
            e: DocumentColumns.of(shapes.get(e, Shape()), texts=DOCUMENT_KEYS)
            for e in endpoints
        }
        tables = {
            prefixes[endpoint]: columns.parse(
                valid_df.filter(F.col("endpoint") == endpoint), "body"
            )
            for endpoint, columns in endpoint_columns.items()
        }
        names = resolve_joined_names(tables, DOCUMENT_KEYS, [CORRUPT_RECORD])
        self._columns = {
            e: replace(endpoint_columns[e], names=names[prefixes[e]]) for e in endpoints
        }
        self.rows = join_many(tables, DOCUMENT_KEYS, [CORRUPT_RECORD])

    def __getitem__(self, endpoint: str) -> DocumentColumns:
        """Return an endpoint's column mapping, which is empty if the endpoint isn't enabled."""
        return self._columns.get(endpoint) or DocumentColumns.of(Shape())

    def regular(self, df: DataFrame) -> DataFrame:
        """Normalize ``self.rows``, or a saved copy of it, for flattening."""
        return reduce(
            lambda acc, columns: columns.regular(acc), self._columns.values(), df
        )

    def short_name(self) -> Column:
        return self["req"].value("org.name.short").alias("short_name")


def _write_parsed_table(parsed_df: DataFrame, table: str) -> DataFrame:
    with allow_duplicate_keys(parsed_df.sparkSession):
        return replace_table(parsed_df, table)


def publish_profiles(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    endpoints: Sequence[str] = ("req",),
    flat: bool = False,
) -> DataFrame:
    """Overwrite the target table with each company's latest profile, nested or ``flat``.

    A response that can't be parsed as JSON documents becomes a row with only ``corrupt_record`` set.
    Returns the main registration fields of each saved row, or the full table if ``flat`` is set.
    """
    successful_df = responses.read_successful_responses(spark, source, endpoints)
    bodies_df = materialize(
        responses.with_document_count(
            responses.get_latest_responses(successful_df).select("endpoint", "body")
        )
    )
    profiles = _ProfileBuilder(bodies_df, endpoints)
    corrupt_df = bodies_df.filter(F.isnull("documents") & ~is_blank(F.col("body")))
    output_df = profiles.rows.unionByName(
        corrupt_df.select(F.col("body").alias(CORRUPT_RECORD)), allowMissingColumns=True
    )
    target = target or scratch_table(spark, "company_profiles")
    if flat:
        return _write_parsed_table(
            nested.flatten_nested(profiles.regular(output_df)), target
        )
    registration = profiles["req"]
    return _write_parsed_table(output_df, target).select(
        *DOCUMENT_KEYS,
        profiles.short_name(),
        registration.value("org.status.dissolved", "boolean").alias("dissolved"),
        registration.value("org.capital", "bigint").alias("capital"),
        registration.value("trader.fio").alias("trader_fio"),
        registration.length("org.heads").alias("heads"),
        registration.length("org.branches").alias("branches"),
        CORRUPT_RECORD,
    )


def publish_joined_profiles(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    endpoints: Sequence[str] = ("req", "contacts", "buh"),
) -> DataFrame:
    """Overwrite the target table with nested profiles of companies found in all ``endpoints``.

    Invalid responses are skipped for the latest usable one, so one bad call can't drop a company.
    Returns a summary of each saved profile.
    """
    profiles = _ProfileBuilder(
        responses.materialize_latest_bodies(spark, source, endpoints), endpoints
    )
    return _write_parsed_table(
        profiles.rows, target or scratch_table(spark, "joined_profiles")
    ).select(
        *DOCUMENT_KEYS,
        profiles.short_name(),
        profiles["contacts"].length("phones").alias("phones"),
        profiles["buh"].length("forms").alias("forms"),
        profiles["contacts"].value("updated").alias("contacts_updated"),
        profiles["buh"].value("updated").alias("buh_updated"),
    )


def fetch_profiles(
    spark: SparkSession,
    source: Source,
    service: HttpServiceConfig,
    target: str | None = None,
    flat_target: str | None = None,
    failures_target: str | None = None,
    endpoints: Sequence[str] = responses.ENDPOINTS,
    tasks: int | None = None,
) -> DataFrame:
    """Call all ``endpoints`` for every registered company and write nested and flat profile tables.

    Failed requests and malformed bodies go to a third table without failing the job. The flat and
    failures tables are named after ``target`` by default. Returns a summary of each saved profile.
    """
    responses_df = fetch(
        build_all_requests(spark, source, endpoints), service, tasks=tasks
    )
    responses_df = materialize(responses.with_document_count(responses_df), "bodies")
    profiles = _ProfileBuilder(responses_df, endpoints)
    target = target or scratch_table(spark, "profiles")
    saved_df = _write_parsed_table(profiles.rows, target)
    failures_df = responses_df.filter(F.isnull("documents")).drop("documents")
    extra_outputs = {
        flat_target
        or f"{target}_flat": nested.flatten_nested(profiles.regular(saved_df)),
        failures_target or f"{target}_failures": failures_df,
    }
    replace_tables(spark, extra_outputs)
    summary = F.struct(
        *DOCUMENT_KEYS,
        profiles.short_name(),
        profiles["analytics"].value("scores.risk", "double").alias("risk"),
        profiles["egrDetails"].length("founders").alias("founders"),
        profiles["contacts"].length("phones").alias("phones"),
        profiles["buh"].length("forms").alias("forms"),
    )
    summary_col = unique_name("overview")
    normalized_df = profiles.regular(saved_df.withColumn(summary_col, summary))
    return normalized_df.select(
        f"{summary_col}.*", nested.flattened_row_count(normalized_df).alias("flat_rows")
    )
