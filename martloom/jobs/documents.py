"""Jobs that save the web service's JSON documents as tables, inferring their schemas."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.documents import split_json_documents
from martloom.functions.times import utc_month
from martloom.operators import nested
from martloom.operators.columns import (
    SchemaError,
    sanitize_table_names,
    require_unique_names,
)
from martloom.operators.combine import union_all
from martloom.operators.json_columns import DocumentColumns, allow_duplicate_keys
from martloom.operators.json_schema import Shape, infer_shapes
from martloom.plans import responses
from martloom.scratch import (
    materialize_and_measure,
    create_scratch_database,
    scratch_table,
)
from martloom.sinks.tables import (
    append_to_table,
    try_evolve_schema,
    recover_interrupted_replace,
    replace_table,
    replace_tables,
    quote_identifier,
)
from martloom.sources.tables import Source

# All-null placeholder column for tables with an empty schema, which can't be written to files.
NO_FIELDS = "no_fields"

_DOCUMENT_KEY = ("response_id", "position")
# These precede the document fields in an incrementally loaded table. The last is the partition key.
_PROVENANCE_COLUMNS = (*_DOCUMENT_KEY, "fetched_at", "json", "month")


def _read_latest_documents(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, dict[str, Shape]]:
    """Return the latest usable bodies that contain a document, and each endpoint's shape."""
    bodies = responses.materialize_latest_bodies(spark, source).filter(
        F.col("documents") > 0
    )
    return bodies, infer_shapes(bodies, "endpoint", "body")


def _publish_tables(
    spark: SparkSession, tables: Sequence[tuple[str, DataFrame]], database: str | None
) -> DataFrame:
    """Replace named tables, and return each one's ``name``, ``rows`` and sorted ``columns``."""
    if len(dict(tables)) < len(tables):
        raise SchemaError(
            f"Two tables would have one name: {sorted(name for name, _ in tables)}"
        )
    database, sanitized_names = database or create_scratch_database(
        spark
    ), sanitize_table_names(dict(tables))
    placeholder = F.lit(None).cast("string").alias(NO_FIELDS)
    dfs_by_table = {
        f"{database}.{sanitized_names[name]}": (
            df if df.columns else df.select(placeholder)
        )
        for name, df in tables
    }
    with allow_duplicate_keys(spark):
        saved_dfs = replace_tables(spark, dfs_by_table)
    summaries = [
        saved_df.agg(F.lit(name), F.count("*"), F.lit(",".join(sorted(df.columns))))
        for (name, df), saved_df in zip(tables, saved_dfs, strict=True)
    ]
    if not summaries:
        return spark.createDataFrame([], "name string, rows bigint, columns string")
    return union_all(summary.toDF("name", "rows", "columns") for summary in summaries)


def publish_flat_tables(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Replace one fully flattened table per endpoint, named after it, using the inferred schema.

    All schemas are validated before any write. Returns each table's row count and columns.
    """
    bodies, shapes = _read_latest_documents(spark, source)

    def flatten_endpoint(endpoint: str) -> DataFrame:
        require_unique_names(map("_".join, shapes[endpoint].leaves()), "Flattening")
        columns = DocumentColumns.of(shapes[endpoint])
        documents = columns.parse(bodies.filter(F.col("endpoint") == endpoint), "body")
        return nested.flatten_nested(columns.regular(documents))

    summaries = _publish_tables(
        spark, [(endpoint, flatten_endpoint(endpoint)) for endpoint in shapes], database
    )
    document_counts = bodies.groupBy("endpoint").agg(
        F.sum("documents").alias("documents")
    )
    return document_counts.join(
        summaries.toDF("endpoint", "flat_rows", "flat_columns"), "endpoint"
    )


def publish_child_tables(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Replace a parent table for each endpoint's documents and a child table for each array.

    Sibling arrays, such as a company's heads and branches, produce one row per element here
    instead of the Cartesian product in the flat tables. ``response_id`` and ``document_index``
    are the join keys from a child row to its document. Returns each table's row count and columns.
    """
    bodies, shapes = _read_latest_documents(spark, source)
    keys = ("response_id", "document_index")

    def normalize_endpoint(endpoint: str) -> Iterator[tuple[str, DataFrame]]:
        columns = DocumentColumns.of(shapes[endpoint], taken=keys)
        endpoint_bodies = bodies.filter(F.col("endpoint") == endpoint)
        documents = columns.parse(endpoint_bodies, "body", keys[0], index=keys[1])
        return nested.split_arrays(columns.regular(documents), endpoint, keys)

    return _publish_tables(
        spark,
        [table for name in shapes for table in normalize_endpoint(name)],
        database,
    )


def _get_table_shape(df: DataFrame) -> Shape:
    if "json" not in df.columns or "shape" not in df.schema["json"].metadata:
        raise SchemaError(
            "The target exists, but it isn't a table of appended documents"
        )
    return Shape.from_json(df.schema["json"].metadata["shape"])


def _build_nested_table(raw_documents: DataFrame, shape: Shape) -> DataFrame:
    parsed_df = DocumentColumns.of(shape, taken=_PROVENANCE_COLUMNS).parse(
        raw_documents, "json", *_PROVENANCE_COLUMNS
    )
    return parsed_df.withMetadata("json", {"shape": shape.to_json()})


def append_documents(batch_df: DataFrame, table: str) -> DataFrame:
    """Append the documents in a batch of responses to a nested table, evolving its schema.

    Documents already in the table are skipped. Adding fields is a metadata-only change. If a
    field's type changes, the table is rebuilt from each document's stored raw JSON. This avoids
    data loss from repeated casts and makes the result independent of batch order.
    """
    spark = batch_df.sparkSession
    exploded = F.posexplode(split_json_documents(F.col("body"))).alias(
        "position", "json"
    )
    raw_documents, metrics = materialize_and_measure(
        batch_df.filter(responses.is_usable())
        .select("response_id", "fetched_at", exploded)
        .withColumns(
            {"position": F.col("position") + 1, "month": utc_month("fetched_at")}
        )
        .distinct(),
        "load",
        months=F.collect_set("month"),
    )
    shape = infer_shapes(raw_documents.withColumn("all", F.lit("")), "all", "json").get(
        "", Shape()
    )
    write_table = partial(replace_table, partition_by=_PROVENANCE_COLUMNS[-1:])
    if recover_interrupted_replace(spark, table):
        existing_df = spark.table(quote_identifier(table))
        shape |= _get_table_shape(existing_df)
        overlapping_partitions = existing_df.filter(
            F.col("month").isin(metrics["months"])
        )
        raw_documents = raw_documents.join(
            overlapping_partitions, list(_DOCUMENT_KEY), "left_anti"
        )
        if try_evolve_schema(
            spark, table, _build_nested_table(raw_documents, shape).schema
        ):
            write_table = append_to_table
        else:
            raw_documents = raw_documents.unionByName(
                existing_df.select(*_PROVENANCE_COLUMNS)
            )
    with allow_duplicate_keys(spark):
        return write_table(_build_nested_table(raw_documents, shape), table)


def load_by_month(
    spark: SparkSession, source: Source, target: str, endpoint: str = "analytics"
) -> DataFrame:
    """Append an endpoint's usable responses to a nested table, in one batch per UTC month."""
    responses_df = responses.read_responses(spark, source, [endpoint])
    month_col = utc_month("fetched_at")
    months = sorted(
        row[0] for row in responses_df.select(month_col).distinct().collect()
    )
    for batch_df in [responses_df.filter(month_col == month) for month in months] or [
        responses_df
    ]:
        saved_df = append_documents(batch_df, target)
    return saved_df


def load_analytics(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load company scores in monthly batches, and return the main fields of each version."""
    analytics_df = load_by_month(
        spark, source, target or scratch_table(spark, "analytics")
    )
    columns = DocumentColumns.of(
        _get_table_shape(analytics_df), taken=_PROVENANCE_COLUMNS
    )
    return analytics_df.select(
        *_DOCUMENT_KEY,
        "fetched_at",
        columns.value("inn").alias("inn"),
        columns.value("scores.risk", "double").alias("risk"),
        columns.value("scores.courts.cases", "bigint").alias("cases"),
        columns.value("staff").alias("staff"),
        columns.value("oldRating").alias("oldRating"),
        columns.value("massAddress", "boolean").alias("massAddress"),
    )
