"""Incrementally update company profiles from a stream of API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martloom.functions.documents import parse_documents
from martloom.plans import responses
from martloom.streaming.outputs import Output, upsert_stream

_PROFILE_SCHEMA = "ogrn: string, org: struct<name: struct<short: string>, status: struct<text: string>>"


def _get_latest_profiles(usable: DataFrame) -> DataFrame:
    first_document = F.get("parsed", 0)
    return (
        responses.get_latest_responses(usable)
        .withColumn("parsed", parse_documents(F.col("body"), _PROFILE_SCHEMA))
        .select(
            "inn",
            "response_id",
            "fetched_at",
            F.array_size("parsed").alias("documents"),
            first_document["ogrn"].alias("ogrn"),
            first_document["org"]["name"]["short"].alias("short_name"),
            first_document["org"]["status"]["text"].alias("status"),
        )
    )


def track_profiles(log: DataFrame, output: Output) -> StreamingQuery:
    """Upsert each company's latest usable registration, ignoring stale and duplicate responses."""
    usable = log.filter((F.col("endpoint") == "req") & responses.is_usable())
    return upsert_stream(
        usable,
        output,
        ["inn"],
        version=responses.FETCH_ORDER,
        prepare=_get_latest_profiles,
    )
