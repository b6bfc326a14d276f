"""Compute ultimate ownership stakes through holding chains and cycles of any length.

Each iteration replaces every holder that is itself a company with that company's holders. This
doubles the path length covered, so even near-total cross-holdings converge in a few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.skew import lookup_join, skewed_join
from martloom.scratch import materialize, materialize_and_measure

# Intercompany holdings below this threshold are lost to rounding in a double-precision sum.
_NEGLIGIBLE_STAKE = 1e-16
# After this many doublings, the sum over a cycle equals its infinite series in double precision.
_MAX_ITERATIONS = 64


def _prune_holdings(holdings: DataFrame, min_stake: float) -> DataFrame:
    """Flag ultimate owners' holdings as ``final`` and drop owners who can't reach ``min_stake``.

    For any path into a company, an owner's stake is bounded by their fraction of the shares not
    held by other companies. This avoids propagating millions of small shareholders to subsidiaries.
    """
    companies = holdings.select(
        F.col("company").alias("holder"), F.lit(False).alias("final")
    )
    flagged = lookup_join(holdings, companies.distinct(), "holder", "left").fillna(
        {"final": True}
    )
    flagged = materialize(flagged, "holdings")
    is_final = F.col("final")
    share = F.col("share")
    terminal_share = F.greatest(
        1 - F.zeroifnull(F.sum(F.when(~is_final, share))),
        F.sum(F.when(is_final, share)),
    )
    terminal_shares = flagged.groupBy("company").agg(terminal_share.alias("ending"))
    candidate_owners = (
        lookup_join(flagged.filter(is_final), terminal_shares, "company")
        .groupBy("holder")
        .agg(F.sum(share / F.col("ending")).alias("most"))
        .filter(F.col("most") >= min_stake * (1 - 1e-6))
    )
    candidate_holdings = lookup_join(
        flagged.filter(is_final), candidate_owners, "holder", "left_semi"
    )
    return flagged.filter(~is_final).unionByName(candidate_holdings)


def compute_ultimate_stakes(holdings: DataFrame, min_stake: float) -> DataFrame:
    """Return ``(company, owner, stake)`` for every stake of at least ``min_stake``.

    ``holdings`` must have distinct ``(company, holder, share)`` rows, with each company's shares
    summing to at most 1. An ultimate owner has no holders of its own. A stake is the product of
    the shares along an ownership path, summed over all paths.
    """
    holdings = materialize(holdings.toDF("company", "holder", "share"), "holdings")
    stakes = materialize(_prune_holdings(holdings, min_stake), "stakes")
    is_final, share = F.col("final"), F.col("share")
    for _ in range(_MAX_ITERATIONS):
        upstream_stakes = stakes.select(
            F.col("company").alias("holder"), F.struct("*").alias("above")
        )
        indirect_stakes = skewed_join(
            stakes.filter(~is_final), upstream_stakes, "holder"
        ).select(
            "company",
            "above.holder",
            "above.final",
            (share * F.col("above.share")).alias("share"),
            F.col("above.final").alias("gained"),
        )
        updated_stakes = (
            stakes.filter(is_final)
            .withColumn("gained", F.lit(False))
            .unionByName(indirect_stakes)
            .groupBy("company", "holder", "final")
            .agg(F.sum(share).alias("share"), F.bool_or("gained").alias("gained"))
            .filter(is_final | (share >= _NEGLIGIBLE_STAKE))
        )
        stakes, metrics = materialize_and_measure(
            updated_stakes,
            "stakes",
            gained=F.count_if("gained"),
            open=F.count_if(~is_final),
        )
        # If no path reached an owner, longer paths can't either: only closed cycles remain.
        if not (metrics["gained"] and metrics["open"]):
            break
    qualifying_stakes = stakes.filter(is_final & (share >= min_stake))
    return qualifying_stakes.select(
        "company", F.col("holder").alias("owner"), share.alias("stake")
    )
