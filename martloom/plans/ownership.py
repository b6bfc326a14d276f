"""Beneficial ownership and affiliations between companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.operators.overlap import count_peers
from martloom.operators.skew import lookup_join
from martloom.operators.stakes import compute_ultimate_stakes
from martloom.plans.companies import read_identified_companies
from martloom.plans.dossiers import read_latest_founders
from martloom.scratch import materialize
from martloom.sources.tables import Source

_LINK_TYPES = ("by_head", "by_address", "by_founder")
_ANY_LINK = "affiliates"


def _read_founders(spark: SparkSession, source: Source) -> DataFrame:
    exploded_founders = F.inline("founders").alias("holder", "share")
    return read_latest_founders(spark, source).select("inn", exploded_founders)


def beneficial_owners(
    spark: SparkSession, source: Source, least: float = 0.24999
) -> DataFrame:
    """Return owners whose combined direct and indirect ``stake`` in a company is ``least`` or more.

    The default threshold is effectively 25%. Multiple shares of the same holder are summed, and a
    company's shares are normalized if they total more than 100%.
    """
    valid_founders = _read_founders(spark, source).filter(
        F.isnotnull("holder") & (F.col("share") > 0)
    )
    holder_percents = materialize(
        valid_founders.groupBy("inn", "holder").agg(F.sum("share").alias("share"))
    )
    denominators = holder_percents.groupBy("inn").agg(
        F.greatest(F.sum("share"), F.lit(100)).alias("whole")
    )
    fraction = F.col("share") / F.col("whole")
    shares = lookup_join(holder_percents, denominators, "inn").select(
        "inn", "holder", fraction
    )
    return compute_ultimate_stakes(shares, least).withColumnRenamed("company", "inn")


def affiliates(spark: SparkSession, source: Source) -> DataFrame:
    """For each company, count others that share a current or former head, address or founder.

    ``affiliates`` counts companies with any link type, and ``closed_affiliates`` the subset with an
    inactive record. Mass registration addresses are counted in full without generating all pairs
    of their companies.
    """
    registry = read_identified_companies(spark, source)
    is_closed = F.bool_or(F.col("is_active").eqNullSafe(False)).alias("closed")
    companies = materialize(registry.groupBy("inn").agg(is_closed), "companies")
    registry_links = F.create_map(
        F.lit(_LINK_TYPES[0]), "head_name", F.lit(_LINK_TYPES[1]), "legal_address"
    )
    link_values = (
        registry.select("inn", F.explode(registry_links).alias("link", "value"))
        .union(
            _read_founders(spark, source).select("inn", F.lit(_LINK_TYPES[2]), "holder")
        )
        .filter(F.col("value") != "")
        .distinct()
    )
    # Emit each value twice: once for its own link type and once for the overall count.
    categories = F.explode(F.array("link", F.lit(_ANY_LINK)))
    categorized_links = link_values.join(companies, "inn").withColumn(
        "count", categories
    )
    memberships = categorized_links.select(
        F.struct("count", "link", "value").alias("group"),
        F.struct("count", "inn", "closed").alias("member"),
    )
    peer_counts = count_peers(
        materialize(memberships, "memberships"), lambda member: member["closed"]
    )
    agg_specs = {name: (name, "peers") for name in (*_LINK_TYPES, _ANY_LINK)}
    agg_specs["closed_affiliates"] = _ANY_LINK, "marked_peers"
    totals = peer_counts.groupBy("member.inn").agg(
        *(
            F.sum(F.when(F.col("member.count") == category, F.col(metric))).alias(name)
            for name, (category, metric) in agg_specs.items()
        )
    )
    return companies.select("inn").join(totals, "inn", "left").fillna(0)
