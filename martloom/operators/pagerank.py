"""Weighted PageRank by power iteration with reduced rank extrapolation (Sidi, 2008).

The scores solve ``x = 1 + damping * P'x`` and are normalized to sum to 1, which redistributes the
score of dangling nodes. Each iteration is a join and an aggregation. Every few iterations, the
scores are replaced by the linear combination of iterates that minimizes the residual. This removes
slowly decaying errors, e.g. from rank sinks, that would otherwise take over a hundred iterations.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.operators.skew import HotKeys, lookup_join
from martloom.scratch import materialize, materialize_and_measure

STEPS_PER_EXTRAPOLATION = 8


def _propagate_scores(
    scores_df: DataFrame, links_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the next iteration's score column. Null-share self-loops preserve the earlier columns."""
    step_cols = scores_df.columns[1:]
    previous_scores = (
        F.expr(f"sum(if(share IS NULL, {name}, NULL))").alias(name)
        for name in step_cols
    )
    incoming_score = F.zeroifnull(F.sum(F.col(step_cols[-1]) * F.col("share")))
    by_target = lookup_join(links_df, scores_df, "node", hot=hot_keys).groupBy(
        F.col("target").alias("node")
    )
    return by_target.agg(
        *previous_scores, (1.0 + incoming_score).alias(f"step{len(step_cols)}")
    )


def _solve_min_norm_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for weights summing to 1 that minimize the norm of the vectors' weighted sum."""
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms) + 1e-14 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray, terms: Sequence[str]) -> Column:
    return sum(
        F.expr(term) * weight
        for term, weight in zip(terms, weights.tolist(), strict=True)
    )


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-11,
) -> DataFrame:
    """Return ``(node, score)`` for unique nodes connected by ``(source, target, weight)`` edges.

    The L1 error is at most ``tolerance``. Only inner products and norms are collected.
    """
    edges_df = materialize(edges_df.toDF("node", "target", "weight"), "edges")
    nodes_df = nodes_df.toDF("node")
    hot_keys = HotKeys(edges_df, "node")
    out_weights_df = edges_df.groupBy("node").agg(F.sum("weight").alias("total"))
    share = (damping * F.col("weight") / F.col("total")).alias("share")
    weighted_df = lookup_join(edges_df, out_weights_df, "node", hot=hot_keys).select(
        "node", "target", share
    )
    links_df = materialize(
        weighted_df.union(nodes_df.select("node", "node", F.lit(None))), "links"
    )

    step_cols = [f"step{i}" for i in range(STEPS_PER_EXTRAPOLATION + 1)]
    deltas = [f"({after} - {before})" for before, after in pairwise(step_cols)]
    inner_products = ", ".join(
        f"sum({left} * {right})" for left in deltas for right in deltas
    )
    scores_df, estimate = nodes_df, F.lit(1.0)
    # Each iteration scales the error by at most the damping factor, so this bound is sufficient.
    for _ in range(
        math.ceil(
            math.log(tolerance * (1 - damping), damping) / STEPS_PER_EXTRAPOLATION
        )
    ):
        scores_df = scores_df.select("node", estimate.alias(step_cols[0]))
        for _ in deltas:
            scores_df = _propagate_scores(scores_df, links_df, hot_keys)
        estimate = F.col(step_cols[-1])
        scores_df, metrics = materialize_and_measure(
            scores_df,
            "scores",
            products=F.expr(f"array({inner_products})"),
            residual=F.sum(F.abs(F.expr(deltas[-1]))),
            allowed=F.sum(estimate) * (tolerance * (1 - damping) / 2),
        )
        if not metrics["residual"] or metrics["residual"] <= metrics["allowed"]:
            break
        weights = _solve_min_norm_weights(
            np.reshape(metrics["products"], (len(deltas), -1))
        )
        residual = scores_df.agg(F.sum(F.abs(_weighted_sum(weights, deltas)))).first()[
            0
        ]
        if residual < metrics["residual"]:
            estimate = _weighted_sum(weights, step_cols[1:])
        if residual <= metrics["allowed"]:
            break
    return scores_df.select(
        "node", (estimate / scores_df.agg(F.sum(estimate)).scalar()).alias("score")
    )
