"""Score document quality with heuristic metrics and n-gram similarity to trusted text.

Two multinomial distributions over hashed unigrams and bigrams are fitted in one pass: one on the
trusted documents and one on the whole corpus (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). A document's score is its log-likelihood ratio per n-gram. Everything
runs in Spark SQL, and only bucket counts are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.corpus import WORD_PATTERN, text_or_empty, extract_words
from martloom.scratch import materialize_and_measure

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"

_ADDED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "score",
    "base_failed",
    "kept",
)
# Store log ratios as integer thousandths so that sums are exact and order-independent.
_LOG_RATIO_SCALE = 1000


@dataclass(frozen=True)
class LikelihoodRatios:
    """Log ratio of trusted to raw corpus frequency for each hash bucket, in thousandths."""

    weights: tuple[int, ...]


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so Spark won't recompute it on each use."""
    return F.transform(F.array(value), func)[0]


def _shift_left(items: Column, offset: int) -> Column:
    return F.slice(items, offset + 1, F.size(items))


def _with_ngrams(words: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to the unigram and bigram hashes. The last bigram is padded with null."""
    return _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda unigrams: _let(
            _hash_shifted_pairs(unigrams, unigrams, 1),
            lambda bigrams: func(unigrams, bigrams),
        ),
    )


def _hash_shifted_pairs(left: Column, right: Column, offset: int) -> Column:
    """Hash each ``left[i]`` together with ``right[i + offset]``."""
    return F.zip_with(left, _shift_left(right, offset), lambda x, y: F.xxhash64(x, y))


def _count_repeated_words(unigrams: Column, bigrams: Column) -> Column:
    """Count the words covered by 5-grams that occur more than once in the text."""

    def count_covered_words(starts: Column) -> Column:
        lengths = F.zip_with(
            starts,
            _shift_left(starts, 1),
            lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        duplicate_pairs = F.zip_with(
            sorted_windows,
            _shift_left(sorted_windows, 1),
            lambda x, y: F.when(x["hash"] == y["hash"], F.array(x["at"], y["at"])),
        )
        return F.sort_array(F.flatten(F.array_compact(duplicate_pairs)))

    def count_repeats(windows: Column) -> Column:
        indexed_windows = F.arrays_zip(windows, F.sequence(F.lit(1), F.size(windows)))
        sorted_windows = F.sort_array(
            indexed_windows.cast("array<struct<hash: bigint, at: int>>")
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            _let(_let(sorted_windows, find_duplicate_starts), count_covered_words)
        )

    five_grams = _hash_shifted_pairs(
        _hash_shifted_pairs(bigrams, bigrams, 2), unigrams, 4
    )
    n_full_windows = F.greatest(F.size(unigrams) - (REPEAT_WINDOW - 1), F.lit(0))
    return _let(F.slice(five_grams, 1, n_full_windows), count_repeats)


def _count_duplicate_lines() -> Column:
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        lines,
        lambda nonblank_lines: F.size(nonblank_lines)
        - F.size(F.array_distinct(nonblank_lines)),
    )


def fit_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    bucket_bits: int = 16,
    smoothing: float = 25.0,
    max_trusted: int = 200_000,
) -> LikelihoodRatios:
    """Fit n-gram likelihood ratios of documents with a ``doc_id`` in ``trusted`` to all ``docs``.

    At most ``max_trusted`` trusted ids are sampled by hash, which bounds the broadcast size.
    ``smoothing`` is added to both a bucket's trusted count and the count expected from the raw
    corpus, so a bucket with no observations has zero weight. If there are no trusted documents,
    all weights are zero.
    """
    n_buckets = 2**bucket_bits
    trusted_ids = trusted.select("doc_id").dropna().distinct()
    sample = (
        trusted_ids.orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
        .withColumn("trusted", F.lit(True))
    )
    flagged_docs = docs.select("doc_id", "text").join(
        F.broadcast(sample), "doc_id", "left"
    )
    ngrams = flagged_docs.select(
        "trusted", F.explode(_with_ngrams(extract_words(), F.concat)).alias("hash")
    )
    counts, totals = materialize_and_measure(
        ngrams.groupBy(F.col("hash").bitwiseAND(n_buckets - 1).alias("bucket")).agg(
            F.count("*").alias("raw"), F.count("trusted").alias("target")
        ),
        "ngram_counts",
        raw=F.sum("raw"),
        target=F.sum("target"),
    )
    expected_count = F.col("raw") * ((totals["target"] or 0) / (totals["raw"] or 1))
    log_ratio = F.log((F.col("target") + smoothing) / (expected_count + smoothing))
    weights = dict(
        counts.select(
            "bucket", F.round(log_ratio * _LOG_RATIO_SCALE).cast("int")
        ).collect()
    )
    return LikelihoodRatios(
        tuple(weights.get(bucket, 0) for bucket in range(n_buckets))
    )


def _score_ngrams(ngrams: Column, ratios: LikelihoodRatios) -> Column:
    weights = F.split(F.lit(",".join(map(str, ratios.weights))), ",").cast(
        "array<bigint>"
    )
    bucket_mask = len(ratios.weights) - 1
    total = F.aggregate(
        ngrams,
        F.lit(0).cast("bigint"),
        lambda acc, ngram: acc + weights[ngram.bitwiseAND(bucket_mask)],
    )
    return total / (F.greatest(F.size(ngrams), F.lit(1)) * float(_LOG_RATIO_SCALE))


def evaluate_quality(
    docs: DataFrame, ratios: LikelihoodRatios, threshold: float = -0.08
) -> DataFrame:
    """Add quality metrics, a ``score`` in nats per n-gram, and two filter flags to each document.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of ``SYMBOL_PATTERN`` matches.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line of the text.
    - ``n_repeat_words``: words covered by 5-grams that occur more than once in the text.
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` repeated.
    - ``kept``: not ``base_failed``, and a score of at least ``threshold``.

    Each row is evaluated independently on its full text, so duplicate rows and null ids need no
    special handling. Null or empty text gets zero for every metric and the score, and fails the
    filter. Empty input produces empty output.
    """

    def compute_metrics(words: Column) -> Column:
        return _with_ngrams(
            words,
            lambda unigrams, bigrams: F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
                F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN))
                .cast("bigint")
                .alias("n_symbols"),
                _count_duplicate_lines().cast("bigint").alias("n_dup_lines"),
                _count_repeated_words(unigrams, bigrams)
                .cast("bigint")
                .alias("n_repeat_words"),
                _let(
                    F.concat(unigrams, bigrams),
                    lambda ngrams: _score_ngrams(ngrams, ratios),
                ).alias("score"),
            ),
        )

    # A generator blocks predicate pushdown, which would copy the whole expression into filters.
    with_metrics = docs.drop(*_ADDED_COLUMNS).select(
        "*", F.inline(F.transform(F.array(extract_words()), compute_metrics))
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("score") >= threshold)}
    )


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as good quality and not labelled as toxic."""
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
