"""Company status, financial statements, ownership and pending requests from API responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.documents import extract_integer_fields, parse_documents
from martloom.functions.numbers import sum_or_zero
from martloom.operators.graphs import find_roots
from martloom.operators.ordered import OrderedGroups, next_row, previous_row, sum_before
from martloom.operators.ranking import latest_per_key
from martloom.plans import responses
from martloom.plans.companies import (
    VERSION_ORDER,
    read_identified_companies,
    latest_value,
)
from martloom.scratch import materialize
from martloom.sources.tables import Source

# Line codes of the standard accounting forms.
STATEMENT_LINES = {"revenue": 2110, "cost": 2120, "profit": 2400, "assets": 1600}
MAJORITY_PERCENT = 50

_STATUS_SCHEMA = "org: struct<status: struct<text: string>>"
_FORMS_SCHEMA = """
    ogrn: string,
    forms: array<struct<year: int, lines: array<struct<code: bigint, value: bigint>>>>
"""
_NAMES_SCHEMA = """
    org: struct<name: struct<short: string>, status: struct<text: string>>,
    trader: struct<fio: string>
"""
_FOUNDERS_SCHEMA = "founders: array<struct<inn: string, share: double>>"


def build_all_requests(
    spark: SparkSession, source: Source, endpoints: Sequence[str]
) -> DataFrame:
    """Return every combination of ``endpoint`` and registered company ``inn``."""
    companies = read_identified_companies(spark, source).select("inn").distinct()
    return companies.select(
        F.explode(F.lit(sorted(set(endpoints)))).alias("endpoint"), "inn"
    )


def pending_requests(
    spark: SparkSession, source: Source, endpoints: Sequence[str] = responses.ENDPOINTS
) -> DataFrame:
    """Return requests for registered companies with no usable response, with attempt history."""
    all_requests = build_all_requests(spark, source, endpoints)
    attempts = responses.read_responses(spark, source, endpoints).select(
        "endpoint",
        "inn",
        *responses.FETCH_ORDER,
        "http_status",
        responses.is_usable().alias("usable"),
    )
    history = (
        attempts.distinct()
        .groupBy("endpoint", "inn")
        .agg(
            F.bool_or("usable").alias("done"),
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max_by("http_status", F.struct(*responses.FETCH_ORDER)).alias(
                "last_status"
            ),
        )
    )
    request_states = all_requests.join(history, ["endpoint", "inn"], "left").fillna(
        {"done": False, "attempts": 0}
    )
    return request_states.filter(~F.col("done")).drop("done")


def _extract_statuses(registrations: DataFrame) -> DataFrame:
    """Extract ``status`` from each usable response's first document, skipping empty responses."""
    return registrations.select(
        "*", responses.parse_first_document(_STATUS_SCHEMA)
    ).select("inn", *responses.FETCH_ORDER, F.col("org.status.text").alias("status"))


def register_vs_service(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each company's register status with its latest API status, adding a ``verdict``."""
    register = (
        read_identified_companies(spark, source)
        .groupBy("inn")
        .agg(
            latest_value("status_type").alias("register_status"),
            F.lit(True).alias("in_register"),
        )
    )
    service = _extract_statuses(
        responses.read_latest_usable(spark, source, ["req"])
    ).select(
        "inn", F.col("status").alias("service_status"), F.lit(True).alias("in_service")
    )
    statuses_match = F.col("register_status") == F.col("service_status")
    verdict = (
        F.when(F.isnull("in_service"), "only_register")
        .when(F.isnull("in_register"), "only_service")
        .when(statuses_match.isNull(), "unknown")
        .when(statuses_match, "same")
        .otherwise("different")
    )
    joined = register.join(service, "inn", "full")
    return joined.select(
        "inn", "register_status", "service_status", verdict.alias("verdict")
    )


def status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history per company, collapsing consecutive fetches of equal status."""
    usable_responses = responses.read_responses(spark, source, ["req"]).filter(
        responses.is_usable()
    )
    statuses = _extract_statuses(usable_responses).distinct()
    previous = F.col("previous")
    change_flag = (
        previous.isNull() | ~previous["status"].eqNullSafe(F.col("status"))
    ).cast("int")
    fetches = (
        OrderedGroups.of(statuses, ["inn"], responses.FETCH_ORDER)
        .scan(previous=previous_row("status"), next=next_row("fetched_at"))
        .scan(earlier_runs=sum_before(change_flag))
    )
    version = (F.col("earlier_runs") + change_flag).cast("int")
    return (
        fetches.rows()
        .groupBy("inn", version.alias("version"), "status")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.when(F.count("next") == F.count("*"), F.max("next.fetched_at")).alias(
                "valid_to"
            ),
            F.count("*").alias("responses"),
        )
    )


def statements(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot statement lines by company and year, keeping the last duplicate line in the body."""
    documents = parse_documents(F.col("body"), _FORMS_SCHEMA)
    forms = (
        responses.read_latest_usable(spark, source, ["buh"])
        .select("inn", F.posexplode(documents).alias("document_no", "document"))
        .select("*", F.posexplode("document.forms").alias("form_no", "form"))
        .select(
            "inn", "document.ogrn", "form.year", "form.lines", "document_no", "form_no"
        )
        .filter(F.col("year").isNotNull())
    )
    aggregations = []
    for name, code in STATEMENT_LINES.items():
        position_from_end = F.array_position(F.reverse("lines.code"), code).cast("int")
        line = F.get(F.reverse("lines"), position_from_end - 1)
        position_in_body = F.when(line.isNotNull(), F.struct("document_no", "form_no"))
        aggregations.append(F.max_by(line["value"], position_in_body).alias(name))
    return forms.groupBy("inn", "ogrn", "year").agg(*aggregations)


def read_latest_founders(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``founders`` array from the latest document for each requested ``inn``."""
    latest_responses = responses.read_latest_usable(spark, source, ["egrDetails"])
    return latest_responses.select(
        "inn", responses.parse_first_document(_FOUNDERS_SCHEMA)
    )


def ultimate_parents(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each company's ultimate parent by majority ownership, or null if there is a cycle."""
    majority_owners = F.filter(
        "founders",
        lambda owner: owner["inn"].isNotNull() & (owner["share"] > MAJORITY_PERCENT),
    )
    parent = F.get(majority_owners, 0)["inn"].alias("parent")
    companies = materialize(
        read_latest_founders(spark, source).select("inn", parent), "owners"
    )
    roots = find_roots(companies.dropna()).withColumnRenamed("node", "inn")
    is_independent = F.isnull("parent")
    return companies.join(roots, "inn", "left").select(
        "inn",
        "parent",
        F.when(is_independent, F.col("inn"))
        .otherwise(F.col("root"))
        .alias("ultimate_parent"),
        F.when(is_independent, 0).otherwise(F.col("depth").cast("int")).alias("depth"),
    )


def holdings(spark: SparkSession, source: Source, year: int = 2021) -> DataFrame:
    """Return the count, maximum depth and total revenue of each ultimate parent's subsidiaries.

    ``reporting`` counts the subsidiaries whose revenue for ``year`` is in the register.
    """
    versions_by_company = read_identified_companies(spark, source).groupBy("inn")
    revenues = versions_by_company.agg(latest_value(f"revenue_{year}").alias("revenue"))
    return (
        ultimate_parents(spark, source)
        .filter(F.col("depth") > 0)
        .join(revenues, "inn", "left")
        .groupBy("ultimate_parent")
        .agg(
            F.count("*").alias("subsidiaries"),
            F.max("depth").alias("levels"),
            F.count("revenue").alias("reporting"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def _read_latest_service_fields(
    spark: SparkSession, source: Source, year: int
) -> DataFrame:
    """Pivot the latest usable responses to one row per ``inn`` with a column for each endpoint."""

    def get_first_document(schema: str) -> Column:
        return F.get(parse_documents(F.col("body"), schema), 0)

    forms = F.filter(
        get_first_document(_FORMS_SCHEMA)["forms"], lambda form: form["year"] == year
    )
    lines = F.flatten(F.array_compact(forms["lines"]))
    revenue_lines = F.filter(
        lines, lambda line: line["code"] == STATEMENT_LINES["revenue"]
    )
    endpoint_fields = {
        "req": get_first_document(_NAMES_SCHEMA),
        "analytics": F.get(extract_integer_fields(F.col("body"), ["staff"]), 0)[
            "staff"
        ],
        "buh": F.try_element_at(revenue_lines, F.lit(-1))["value"],
        "contacts": get_first_document("phones: array<string>")["phones"],
    }
    aggregations = (
        F.max(F.when(F.col("endpoint") == name, endpoint_fields[name])).alias(name)
        for name in endpoint_fields
    )
    return (
        responses.read_latest_usable(spark, source, list(endpoint_fields))
        .groupBy("inn")
        .agg(*aggregations)
    )


def merge_company_records(
    spark: SparkSession, source: Source, year: int = 2021
) -> DataFrame:
    """Build one current record per company from API values, falling back to the register."""
    revenue_column = f"revenue_{year}"
    order_columns = list(
        dict.fromkeys(
            [*VERSION_ORDER, "status_type", "employee_count", "phone", revenue_column]
        )
    )
    versions = read_identified_companies(spark, source).select("inn", *order_columns)
    register = latest_per_key(versions, ["inn"], order_columns).withColumn(
        "listed", F.lit(True)
    )
    joined = register.join(
        _read_latest_service_fields(spark, source, year), "inn", "full"
    )
    raw_phones = F.flatten(F.array_compact(F.array("contacts", F.split("phone", ","))))
    normalized_phones = F.transform(
        raw_phones, lambda phone: F.regexp_replace(phone, "[^0-9]", "")
    )
    phones = F.array_join(
        F.sort_array(F.array_distinct(F.array_remove(normalized_phones, ""))), ","
    )
    return joined.filter(F.col("listed") | F.isnotnull("req")).select(
        "inn",
        F.isnotnull("listed").alias("in_register"),
        F.isnotnull("req").alias("in_service"),
        F.coalesce("req.org.name.short", "req.trader.fio", "company_name").alias(
            "name"
        ),
        F.coalesce("req.org.status.text", "status_type").alias("status"),
        F.coalesce("analytics", "employee_count").alias("staff"),
        F.coalesce(F.col("buh").cast("decimal(21, 2)"), revenue_column).alias(
            revenue_column
        ),
        F.nullif(phones, F.lit("")).alias("phones"),
    )
