"""Identity resolution: determine which tickets belong to the same person.

A valid document number takes precedence over name and contact details. Different numbers always
mean different people, since relatives can share a name and a phone. Tickets without a document are
resolved by *match keys*, such as name plus email. Each key is mapped to a single person and
ambiguous keys are discarded, which avoids pairwise comparison of tickets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.text import romanize
from martloom.operators.graphs import connected_components
from martloom.operators.overlap import build_overlap_keys
from martloom.operators.skew import lookup_join, skewed_join
from martloom.plans.passengers import with_contacts
from martloom.scratch import materialize
from martloom.sources.tables import Source, read_table

PLACEHOLDER_NAMES = ("NAME PENDING",)
# Rewrites a national phone number, with or without its trunk prefix, to international format.
_NATIONAL_PHONE_REWRITE = (r"^8?(\d{10})$", "7$1")
# A document number is a placeholder if it has at least this many distinct names and no token
# appears in more than half of them.
_UNRELATED_NAMES_THRESHOLD = 4

# Match key types in priority order, with the attributes that must all be equal for each.
_MATCH_KEYS = {
    "name_and_email": ("name", "email"),
    "name_and_phone": ("name", "phone"),
    "name_and_companion": ("name", "companion"),
    "similar_name_and_email": ("sound", "email"),
    "email": ("email",),
}
_COMPANION_MATCH_KEY = "name_and_companion"
# Families share emails, so email-only matching applies only to tickets without a name.
_EMAIL_ONLY_MATCH_KEY = "email"
# Keys that are reliable enough to link two tickets when neither has a document.
_STRONG_MATCH_KEYS = ("name_and_email", "name_and_phone")
# Relatives with the same name share these keys, so they must not match a person who already has
# a ticket in the booking.
_HOUSEHOLD_MATCH_KEYS = ("name_and_phone", _COMPANION_MATCH_KEY)


def _normalize_name_tokens(name: Column) -> Column:
    """Split a name into sorted, uppercase Latin tokens to ignore script, case and word order."""
    return F.sort_array(
        F.regexp_extract_all(romanize(name), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _extract_identity_attributes(
    tickets: DataFrame, placeholder_names: Sequence[str]
) -> DataFrame:
    """Return the normalized identity attributes of each ticket's passenger."""
    tokens = F.col("words")
    is_placeholder = tokens.isNotNull() & tokens.isin(
        [_normalize_name_tokens(F.lit(n)) for n in placeholder_names]
    )
    name = F.when(~is_placeholder & (F.size(tokens) > 0), F.array_join(tokens, " "))
    soundex_codes = F.sort_array(F.transform(tokens, lambda token: F.soundex(token)))
    document_number = F.upper(F.regexp_replace("passenger_id", r"[^\p{L}\p{N}]", ""))
    # A valid document number has a nonzero digit and is not a single repeated character.
    is_valid_document = document_number.rlike("[1-9]") & ~document_number.rlike(
        r"^(.)\1{3,}+$"
    )
    passengers = with_contacts(tickets).withColumn(
        "words", _normalize_name_tokens(F.col("passenger_name"))
    )
    return passengers.select(
        "ticket_no",
        "book_ref",
        F.when(is_valid_document, document_number).alias("document"),
        name.alias("name"),
        F.when(name.isNotNull(), F.array_join(soundex_codes, " ")).alias("sound"),
        F.when(~is_placeholder, F.col("email")).alias("email"),
        F.regexp_replace("phone", *_NATIONAL_PHONE_REWRITE).alias("phone"),
    )


def _nullify_shared_documents(attributes: DataFrame) -> DataFrame:
    """Set ``document`` to null where it looks valid but is shared by many unrelated names."""
    document_names = attributes.select("document", "sound").dropna().distinct()
    exploded_tokens = F.posexplode(F.array_distinct(F.split("sound", " "))).alias(
        "place", "word"
    )
    shared_documents = (
        document_names.select("document", exploded_tokens)
        .groupBy("document", "word")
        .agg(F.count("*").alias("uses"), F.count_if(F.col("place") == 0).alias("names"))
        .groupBy("document")
        .agg(F.max("uses").alias("uses"), F.sum("names").alias("names"))
        .filter(
            (F.col("names") >= _UNRELATED_NAMES_THRESHOLD)
            & (2 * F.col("uses") <= F.col("names"))
        )
    )
    joined = lookup_join(
        attributes, materialize(shared_documents, "placeholders"), "document", "left"
    )
    valid_document = F.when(F.isnull("names"), F.col("document"))
    return joined.withColumn("document", valid_document).select(attributes.columns)


def _explode_match_keys(attributes: DataFrame, key_types: Sequence[str]) -> DataFrame:
    """Return one row per ticket and match key type, skipping keys with a null attribute."""

    def build_match_key(key_type: str) -> Column:
        # Unlike concat_ws, concat makes the whole key null if any attribute is null.
        parts = [
            part
            for attr in _MATCH_KEYS[key_type]
            for part in (F.col(attr), F.lit("\n"))
        ]
        return F.struct(
            F.lit(list(_MATCH_KEYS).index(key_type)).alias("rank"),
            F.lit(key_type).alias("kind"),
            F.concat(*parts, F.lit(key_type)).alias("clue"),
        )

    match_keys = F.inline(F.array(*map(build_match_key, key_types)))
    return attributes.select(
        "ticket_no", "book_ref", "document", "name", match_keys
    ).dropna(subset="clue")


def _select_best_matches(
    query_keys: DataFrame, reference_keys: DataFrame, documented: DataFrame
) -> DataFrame:
    """Match each query ticket to a ``person`` using its highest-priority unambiguous key."""
    unambiguous_keys = (
        reference_keys.groupBy("clue")
        .agg(F.min("document").alias("person"), F.max("document").alias("rival"))
        .filter(F.col("person") == F.col("rival"))
    )
    booking_members = documented.select(
        "book_ref", F.col("document").alias("person"), F.lit(True).alias("household")
    )
    is_household_key = F.col("kind").isin(*_HOUSEHOLD_MATCH_KEYS)
    candidates = lookup_join(
        materialize(query_keys, "clues"), unambiguous_keys, "clue"
    ).withColumn("household", is_household_key)
    best_match = F.min(F.struct("rank", "kind", "person"))
    return materialize(
        lookup_join(
            materialize(candidates, "offers"),
            booking_members.distinct(),
            booking_members.columns,
            "left_anti",
        )
        .groupBy("ticket_no", "book_ref")
        .agg(best_match["person"].alias("person"), best_match["kind"].alias("kind")),
        "matches",
    )


def _match_to_documents(attributes: DataFrame) -> DataFrame:
    """Match tickets without a document by contact details, falling back to travel companions."""
    documented = attributes.dropna(subset="document")
    undocumented = attributes.filter(F.isnull("document"))
    key_types = [
        key_type for key_type in _MATCH_KEYS if key_type != _COMPANION_MATCH_KEY
    ]
    query_keys = _explode_match_keys(undocumented, key_types).filter(
        F.isnull("name") | (F.col("kind") != _EMAIL_ONLY_MATCH_KEY)
    )
    contact_matches = _select_best_matches(
        query_keys, _explode_match_keys(documented, key_types), documented
    )
    matched_members = contact_matches.select("book_ref", "person")
    booking_members = documented.select("book_ref", "document").union(matched_members)
    overlap_keys = build_overlap_keys(booking_members).withColumnRenamed(
        "group", "book_ref"
    )

    def build_companion_keys(tickets: DataFrame, key_col: str) -> DataFrame:
        companions = overlap_keys.select("book_ref", F.col(key_col).alias("companion"))
        return _explode_match_keys(
            skewed_join(tickets, companions, "book_ref"), [_COMPANION_MATCH_KEY]
        )

    unmatched = undocumented.join(contact_matches, "ticket_no", "left_anti")
    companion_matches = _select_best_matches(
        build_companion_keys(unmatched, "seeks"),
        build_companion_keys(documented, "offers"),
        documented,
    )
    return contact_matches.union(companion_matches).drop("book_ref")


def _cluster_unmatched_tickets(attributes: DataFrame) -> DataFrame:
    """Cluster tickets transitively by strong match keys, with ``first_ticket`` as cluster ID."""
    match_keys = _explode_match_keys(attributes, _STRONG_MATCH_KEYS).select(
        "ticket_no", "clue"
    )
    first_tickets = match_keys.groupBy("clue").agg(F.min("ticket_no").alias("first"))
    clusters = connected_components(
        lookup_join(match_keys, first_tickets, "clue").drop("clue")
    )
    return clusters.drop("size").toDF("ticket_no", "first_ticket")


def match_identities(
    spark: SparkSession,
    source: Source,
    placeholder_names: Sequence[str] = PLACEHOLDER_NAMES,
) -> DataFrame:
    """Return each ticket's ``person_id``, with the rule that matched it in ``matched_by``.

    Tickets are never merged on name alone. If a ticket isn't resolved to a document and exactly one
    known person has the same name, that person is reported in ``namesake`` for manual review.
    """
    extracted = _extract_identity_attributes(
        read_table(spark, source, "tickets"), placeholder_names
    )
    attributes = materialize(
        _nullify_shared_documents(materialize(extracted, "traits")), "traits"
    )
    matches = _match_to_documents(attributes)
    unmatched = attributes.filter(F.isnull("document")).join(
        matches, "ticket_no", "left_anti"
    )
    person_id = F.coalesce(
        F.concat(F.lit("document:"), F.coalesce("document", "person")),
        F.concat(F.lit("ticket:"), F.coalesce("first_ticket", "ticket_no")),
    )
    matched_by = (
        F.when(F.isnotnull("document"), "document")
        .when(F.isnotnull("person"), F.col("kind"))
        .when(F.isnotnull("first_ticket"), "other_ticket")
        .otherwise("nothing")
    )
    unique_document = F.when(F.min("document") == F.max("document"), F.min("document"))
    name_lookup = attributes.groupBy("name").agg(
        F.concat(F.lit("document:"), unique_document).alias("namesake")
    )
    return (
        attributes.join(matches, "ticket_no", "left")
        .join(_cluster_unmatched_tickets(unmatched), "ticket_no", "left")
        .join(
            lookup_join(unmatched.select("ticket_no", "name"), name_lookup, "name"),
            "ticket_no",
            "left",
        )
        .select(
            "ticket_no",
            person_id.alias("person_id"),
            matched_by.alias("matched_by"),
            "namesake",
        )
    )
