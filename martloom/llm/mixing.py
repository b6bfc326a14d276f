"""Mix data sources to target weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target word count, those that minimise KL
divergence from the corpus are exponential in the Lagrange multipliers, one per constraint. The
multipliers are found by minimising the convex dual with Newton's method. Sources are disjoint, so
their block of the Hessian is diagonal: their multipliers stay in a DataFrame, however many there
are, and only the few additional constraints need a dense linear solve. The rates are then rounded
to an integer number of copies per document.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import chain, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.corpus import key_columns, releasing_shuffles, extract_words
from martloom.operators.ordered import OrderedGroups, sum_before, with_row_number
from martloom.operators.skew import HotKeys, lookup_join
from martloom.scratch import materialize, materialize_and_measure

Weights = Sequence[float] | Mapping[str, float]

_ADDED_COLUMNS = ("size", "source_size", "target", "rate", "copies")
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 100
# A capped rate has zero curvature. Retain this fraction so that every Newton step stays finite.
_CAPPED_CURVATURE = 0.01


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = chain.from_iterable(
            (name, float(weight)) for name, weight in weights.items()
        )
        source_weight = F.try_element_at(
            F.create_map(*map(F.lit, entries)), F.col("source")
        )
        return materialize(
            sources.withColumn("weight", F.zeroifnull(source_weight)), "sources"
        )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    ranked = with_row_number(sources, [F.col("source").asc_nulls_last()])
    return ranked.withColumn(
        "weight", weight_array[(F.col("position") - 1) % len(weights)]
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from sources that hit their cap."""
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_copies)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(max_words, weight * scale))
        scale = next_scale


def _sampling_rate(cell: Column, multipliers: np.ndarray, max_copies: int) -> Column:
    """Compute a cell's rate from its source's ``tilt`` and its matching conditions' multipliers."""
    terms = (
        cell["meets"][i] * float(multiplier) for i, multiplier in enumerate(multipliers)
    )
    return F.least(F.exp(sum(terms, F.col("tilt"))), F.lit(float(max_copies)))


def _solve_sampling_rates(
    sources: DataFrame, shares: Sequence[float], max_copies: int
) -> DataFrame:
    """Return one row per stratum in ``cells``, with the ``rate`` that satisfies all targets."""
    constraints = range(len(shares))
    multipliers = np.zeros(len(shares))

    def sum_words(*conditions: int, derivative: bool = True) -> Column:
        """Sum a source's expected word count, or its derivative, over the matching cells."""

        def add_cell(acc: Column, cell: Column) -> Column:
            rate = _sampling_rate(cell, multipliers, max_copies)
            if derivative:
                rate = F.when(rate < max_copies, rate).otherwise(
                    rate * _CAPPED_CURVATURE
                )
            indicators = (cell["meets"][index] for index in conditions)
            return acc + math.prod(indicators, start=cell["size"] * rate)

        return F.aggregate("cells", F.lit(0.0), add_cell)

    target = F.col("target")
    state = sources.withColumn("tilt", F.when(target > 0, 0.0).otherwise(-math.inf))
    for _ in range(_MAX_ITERATIONS):
        residual = target - sum_words(derivative=False)
        curvature = F.when(target > 0, sum_words())
        metrics = {
            "error": F.max(F.try_divide(F.abs(residual), target)),
            "words": F.sum(target),
        }
        metrics["reach"] = F.max(F.abs(residual) / curvature)
        for i in constraints:
            metrics[f"lack{i}"] = F.sum(
                target * shares[i] - sum_words(i, derivative=False)
            )
            metrics[f"served{i}"] = F.sum(sum_words(i) * residual / curvature)
        for i, j in product(constraints, constraints):
            complement = sum_words(i, j) - sum_words(i) * sum_words(j) / curvature
            metrics[f"schur{i}_{j}"] = F.sum(complement)
        state, stats = materialize_and_measure(state, "multipliers", **metrics)

        share_residuals = np.array([stats[f"lack{i}"] for i in constraints], float)
        if (
            not stats["words"]
            or max([stats["error"], *abs(share_residuals) / stats["words"]])
            < _TOLERANCE
        ):
            cells = state.select("*", F.explode("cells").alias("cell"))
            return cells.withColumn(
                "rate", _sampling_rate(F.col("cell"), multipliers, max_copies)
            )
        schur = [stats[f"schur{i}_{j}"] for i, j in product(constraints, constraints)]
        ridge = _TOLERANCE * stats["words"] * np.eye(len(shares))
        source_terms = np.array([stats[f"served{i}"] for i in constraints])
        deltas = np.linalg.solve(
            np.reshape(schur, ridge.shape) + ridge, share_residuals - source_terms
        )
        # For sums of exponentials, this damping guarantees that the Newton step decreases the dual.
        step_bound = stats["reach"] + abs(deltas).sum()
        damping = math.log1p(step_bound) / step_bound
        cross_term = sum(
            (sum_words(i) * float(deltas[i]) for i in constraints), F.lit(0.0)
        )
        step = F.zeroifnull(damping * (residual - cross_term) / curvature)
        state, multipliers = (
            state.withColumn("tilt", F.col("tilt") + step),
            multipliers + damping * deltas,
        )
    raise ValueError("No rates within max_copies meet both the weights and the shares")


def _compute_rounding_cutoffs(
    doc_groups: DataFrame, rates: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Determine which documents in each cell get one extra copy beyond ``floor(rate)``.

    Documents are selected in ``draw`` order while they fit the remaining word quota, up to
    ``last_draw``. The document closest in size to the shortfall is then added as the ``filler``,
    if it reduces the rounding error.
    """
    rate, size = F.col("rate"), F.col("size")
    quotas = rates.select(
        "cell", ((rate - F.floor(rate)) * F.col("cell_size")).alias("wanted")
    )
    candidates = (
        OrderedGroups.of(doc_groups, ["cell"], ["draw"])
        .scan(before=sum_before(size))
        .rows()
    )
    fits = F.col("before") + size <= F.col("wanted") + 0.5
    candidates = materialize(
        lookup_join(candidates, quotas, "cell", hot=hot_keys).withColumn("fits", fits),
        "queue",
    )
    cutoffs = candidates.groupBy("cell").agg(
        F.max(F.when(F.col("fits") & (size > 0), F.col("draw"))).alias("last_draw"),
        (F.max("wanted") - F.zeroifnull(F.sum(F.when(F.col("fits"), size)))).alias(
            "missing"
        ),
    )
    error = F.abs(F.col("missing") - size)
    filler_candidate = F.when(
        ~F.col("fits") & (error < F.col("missing")), F.struct(error, "draw")
    )
    return (
        lookup_join(candidates, materialize(cutoffs, "cutoffs"), "cell", hot=hot_keys)
        .groupBy("cell", "last_draw")
        .agg(F.min(filler_candidate)["draw"].alias("filler"))
    )


@releasing_shuffles
def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    shares: Sequence[tuple[Column, float]] = (),
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document in the mix, up to ``max_copies``.

    ``weights`` is either a mapping from ``source`` to weight, or a sequence cycled over the
    sources in code point order, nulls last. The total target is ``budget`` times the corpus word
    count. Each entry in ``shares`` pairs a document condition, such as a language filter, with the
    fraction of the mix that must satisfy it.

    Also adds ``size`` in words, ``source_size``, the source's ``target`` and the unrounded
    ``rate``. A source deviates from its target by at most half a document per combination of
    conditions. The result is deterministic for a given ``seed``, regardless of row order.
    Duplicate rows are all counted and get the same number of copies. Null text has size 0, a
    source with no words gets no copies, a null condition is treated as false, and empty input
    produces empty output.
    """
    indicators = F.array(*(condition.eqNullSafe(True) for condition, _ in shares)).cast(
        "array<int>"
    )
    annotated = docs.drop(*_ADDED_COLUMNS).select(
        F.struct("*").alias("row"),
        F.struct("source", indicators.alias("meets")).alias("cell"),
        F.xxhash64(F.lit(seed), *key_columns()).alias("draw"),
        F.size(extract_words()).cast("bigint").alias("size"),
    )
    total_size = F.sum("size").alias("size")
    doc_groups, corpus_stats = materialize_and_measure(
        annotated.groupBy("cell", "draw").agg(total_size), "lots", size=F.sum("size")
    )
    cells = doc_groups.groupBy("cell").agg(total_size).select("cell.*", "size")
    sources = cells.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sort_array(F.collect_list(F.struct("meets", "size"))).alias("cells"),
    )
    targets = _with_targets(
        _with_weights(sources, weights),
        budget * (corpus_stats["size"] or 0),
        max_copies,
    )
    rates = _solve_sampling_rates(
        targets, [share for _, share in shares], max_copies
    ).select(
        F.struct("source", "cell.meets").alias("cell"),
        F.col("cell.size").alias("cell_size"),
        "source_size",
        "target",
        # Round so that residual solver error cannot change a copy count.
        F.round("rate", 8).alias("rate"),
    )
    hot_keys = HotKeys(doc_groups, "cell")
    rules = materialize(
        rates.join(_compute_rounding_cutoffs(doc_groups, rates, hot_keys), "cell"),
        "mixing_rules",
    )
    draw = F.col("draw")
    extra_copy = F.when(
        (draw <= F.col("last_draw")) | (draw == F.col("filler")), 1
    ).otherwise(0)
    plan = lookup_join(annotated, rules, "cell", hot=hot_keys).withColumn(
        "copies", F.floor("rate") + extra_copy
    )
    return plan.select("row.*", *_ADDED_COLUMNS)


def repeat_rows(plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    copies = F.array_repeat(F.struct("*"), F.col("copies").cast("int"))
    return plan.select(F.inline(copies))
